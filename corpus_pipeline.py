"""Prepares a corpus of documents for training: from raw texts to tokens, in five stages.

Each stage takes (spark, docs, folder) and returns the documents that go on. `run` writes every
stage's result to the shared folder of spark.checkpoint.dir, so a lost executor costs no stage.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hrlens.llm import byte_bpe, line_dedup, mixing, quality, simhash
from hrlens.llm.storage import stored
from hrlens.sources.tables import table_path


REST = "rest of the row"  # holds the columns that a stage doesn't change, whatever their names


def _packed(docs: DataFrame) -> DataFrame:
    """The text beside all other columns in one."""
    return docs.select("text", F.struct(*(name for name in docs.columns if name != "text")).alias(REST))


def _unpacked(docs: DataFrame, names: list[str], **changed: Column) -> DataFrame:
    changed = {"text": F.col("text")} | changed
    return docs.select(*(changed.get(name, F.col(REST)[name]).alias(name) for name in names))


def good_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leaves out documents that the quality rules together reject."""
    measured = stored(quality.add_text_measures(_packed(docs)), "text-measures")
    return _unpacked(quality.judge(measured).where("kept"), docs.columns)


def without_shared_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Removes lines that ten or more different texts have, such as licences and menus, from all
    but one of them. Documents of which nothing is left go. Copies of a text stay for the next
    stage, which keeps one. A column n_chars is counted again."""
    kept = line_dedup.drop_shared_lines(_packed(docs), keep_one=True).where("n_dropped < n_lines")
    n_chars = {field.name: F.length("text").cast(field.dataType) for field in docs.schema if field.name == "n_chars"}
    return _unpacked(kept, docs.columns, **n_chars)


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group of near-duplicates: the one with the smallest id, or any
    if several rows have that id or none has one."""
    row = "number of the row"  # ids can be null or repeat
    added = {simhash.FINGERPRINT: simhash.fingerprint_column(), row: F.monotonically_increasing_id(), "doc_id": F.col(REST)["doc_id"]}
    numbered = _packed(docs).withColumns(added)
    prints = stored(numbered, "fingerprints")
    groups = simhash.group_near_duplicates(prints.select("doc_id", row, simhash.FINGERPRINT), key=simhash.FINGERPRINT)
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", row)
    first = groups.groupBy("component_id").agg(F.min(order).alias("first")).select(F.col("first")[row].alias(row))
    return _unpacked(prints.join(first, row, "left_semi"), docs.columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Takes documents so that the sources have their target shares of the words.

    The mix takes a number of words from each document. A document goes on once for each time
    that this covers it, and once more with a chance equal to what is left over; the chance is
    drawn from its id, so reruns agree. Rows that share an id go on equally often.
    """
    sizes = stored(docs.select("doc_id", "source", mixing.word_count().alias("size")), "document-sizes")
    chance = F.pmod(F.xxhash64(F.lit("mix"), "doc_id"), F.lit(1 << 30)) / (1 << 30)
    times = F.floor(F.col("taken") / F.greatest("size", F.lit(1)) + chance).cast("int")
    wanted = mixing.mix(sizes).groupBy("doc_id").agg(F.max(times).alias("times")).where("times > 0")
    chosen = _packed(docs).join(wanted, F.col(REST)["doc_id"].eqNullSafe(F.col("doc_id")))  # texts move once
    return _unpacked(chosen.withColumn("time", F.explode(F.array_repeat(F.lit(1), F.col("times")))), docs.columns)


def as_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Encodes the texts. Adds token_ids, n_tokens and whether decoding gives the text again."""
    ranks = byte_bpe.read_ranks(spark, f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.tiktoken")
    coded = byte_bpe.decode(byte_bpe.encode(docs, ranks), ranks)
    same = F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")
    return coded.select("doc_id", "lang", "source", "token_ids", byte_bpe.token_count().alias("n_tokens"), same.alias("decodes"))


STAGES = [
    ("quality rules", good_texts),
    ("line dedup", without_shared_lines),
    ("SimHash near-dedup", one_of_each_group),
    ("source mixing", mixed_sources),
    ("byte-level BPE", as_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the table documents of a folder."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
