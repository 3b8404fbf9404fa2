"""One job for each operator, over the tables documents, embeddings and pages of a folder.

Each takes (spark, folder) and returns one row for each input row, with digests in place of long
texts. The operators in the modules beside this one return the texts, tokens and spans themselves.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hrlens.llm import (
    byte_bpe,
    embedding_dedup,
    html_text,
    language_id,
    line_dedup,
    mixing,
    passages,
    quality,
    repeated_text,
    simhash,
    token_count,
    whitening,
)
from hrlens.llm.storage import stored
from hrlens.sources.tables import table_path


def _read(spark: SparkSession, folder: str, table: str, *columns: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, table)).select(*columns)


def _tokenizer(folder: str | None, name: str) -> str:
    return f"{folder or os.environ['TOKENIZER_DIR']}/{name}"


def near_duplicate_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's fingerprint and the smallest doc_id of its group of near-duplicates."""
    documents = _read(spark, folder, "documents", "doc_id", "text")
    prints = stored(documents.select("doc_id", simhash.fingerprint_column().alias("fingerprint")), "fingerprints")
    as_text = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return simhash.group_near_duplicates(prints).select("doc_id", as_text.alias("fingerprint"), "component_id")


def mix_of_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of all sources takes, at the standard weights."""
    documents = _read(spark, folder, "documents", "doc_id", "source", "text")
    sizes = stored(documents.select("doc_id", "source", mixing.word_count().alias("size")), "document-sizes")
    return mixing.mix(sizes).select("doc_id", "size", "source_size", "target", "taken", "source")


def texts_without_shared_lines(spark: SparkSession, folder: str) -> DataFrame:
    """How many lines each document loses because ten or more have them, and what stays."""
    kept = line_dedup.drop_shared_lines(_read(spark, folder, "documents", "doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's language, predicted by a model that saw two thirds of the documents."""
    documents = _read(spark, folder, "documents", "doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = language_id.fit(documents.where(~held_out))
    found = language_id.identify(documents.drop("lang"), model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "ambiguous")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's measures and whether the quality rules together keep it."""
    measured = quality.add_text_measures(_read(spark, folder, "documents", "doc_id", "text")).drop("text")
    judged = quality.judge(stored(measured, "text-measures"))
    measures = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return judged.select("doc_id", *measures, "base_failed", "kept", "quality")


def similar_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """How many others each embedding is similar to, and its group."""
    return embedding_dedup.link_similar(_read(spark, folder, "embeddings", "vec_id", "embedding"))


def encoded_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Digests of each document's tokens and of the bytes that they decode to.

    `tokenizers` is the folder of the vocabulary files, $TOKENIZER_DIR unless given.
    """
    ranks = byte_bpe.read_ranks(spark, _tokenizer(tokenizers, "byte_bpe_50k.tiktoken"))
    coded = byte_bpe.decode(byte_bpe.encode(_read(spark, folder, "documents", "doc_id", "text"), ranks), ranks)
    return coded.select(
        "doc_id",
        byte_bpe.token_count().alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def token_counts(spark: SparkSession, folder: str, limit: int = 4096, tokenizers: str | None = None) -> DataFrame:
    """Each document's number of tokens, and whether it exceeds a context of `limit` tokens."""
    model = token_count.read_model(spark, _tokenizer(tokenizers, "piece_bpe_32k.model"))
    counted = token_count.add_token_counts(_read(spark, folder, "documents", "doc_id", "text"), model)
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return counted.select("doc_id", n_bytes.alias("n_bytes"), "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of 50 words or more that occur in several documents."""
    return passages.shared_passages(_read(spark, folder, "documents", "doc_id", "text"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of each web page."""
    texts = html_text.extract_text(_read(spark, folder, "pages", "page_id", "url", "html"))
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Each embedding's strongest uncorrelated components, one row for each of them."""
    embeddings = _read(spark, folder, "embeddings", "vec_id", "embedding")
    model = whitening.fit(embeddings)
    explained = F.lit(model.explained() if model else []).cast("array<double>")
    return whitening.whiten(embeddings, model).select(
        "vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")
    ).select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(model.count if model else 0).cast("long").alias("n"),
        F.col("deviation").try_cast("long").alias("deviation"),
        "whitened",
        F.get(explained, F.col("place")).alias("explained"),
        F.lit(model.identity_error if model else None).cast("double").alias("identity_error"),
    )


def texts_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How many words each document loses because 20 in a row occur earlier, and what stays."""
    kept = repeated_text.drop_repeats(_read(spark, folder, "documents", "doc_id", "text"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
