"""Passages that several documents share, by hashes of sparse suffixes.

A suffix array of all texts would hold an entry for every word. This one keeps the suffixes at
positions that the content selects: the run of words with the smallest hash in each window.
Equal passages select equal positions, so every shared passage holds a kept suffix near its
start. Suffixes are grouped by a hash of the words that such a passage must still have after
them. Where two documents share one, the match is extended to the left and right: the hash of each
full-length run around it is compared in turn, and touching runs are merged. Equal hashes of 64 bits
count as equal words.

Texts shorter than a passage, null texts and rows with a null key have no passages. Rows that
share a key count as one document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hrlens.llm.storage import stored

PASSAGE_WORDS = 50
RUN_WORDS = 8  # whose hash selects positions
WINDOW_RUNS = 18
BASE = 0x9E3779B97F4A7C15


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """A hash of every run of `length` words, joined from runs of lengths that are powers of two."""
    power, span, runs = BASE, 1, words
    out, done = np.zeros(len(words) + 1, np.uint64), 0
    while done < length:
        if length & span:
            out = out[: len(runs) - done] * np.uint64(power) + runs[done:]
            done += span
        runs = runs[:-span] * np.uint64(power) + runs[span:]
        power, span = power * power % 2**64, 2 * span
    return out ^ (out >> np.uint64(29))


def word_hashes(text: bytes) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh64_intdigest, text.split()), np.uint64)


def selected_positions(words: np.ndarray) -> np.ndarray:
    """Where the run of words has the smallest hash of a window, in order."""
    order = run_hashes(words, RUN_WORDS) * np.uint64(0xFF51AFD7ED558CCD)
    windows = np.lib.stride_tricks.sliding_window_view(order, WINDOW_RUNS)
    return np.unique(windows.argmin(axis=1) + np.arange(len(windows)))


def _rows(keys: list, places: list[np.ndarray], hashes: list[np.ndarray]) -> pa.RecordBatch:
    key = np.repeat(np.array(keys, np.int64), [len(x) for x in places])
    place, found = (np.concatenate(x) if x else np.zeros(0) for x in (places, hashes))
    return pa.RecordBatch.from_arrays([pa.array(key), pa.array(place.astype(np.int64)), pa.array(found.astype(np.uint64).view(np.int64))], ["doc", "at", "hash"])


def _suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The kept suffixes, with a hash of the words that a passage has after its first window."""
    after = PASSAGE_WORDS - WINDOW_RUNS + 1
    for batch in batches:
        keys, places, hashes = [], [], []
        for key, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            words = word_hashes(text.as_py() or b"")
            if len(words) >= PASSAGE_WORDS:
                own = run_hashes(words, after)
                at = selected_positions(words)
                at = at[at < len(own)]
                keys.append(key), places.append(at), hashes.append(own[at])
        yield _rows(keys, places, hashes)


def _starts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The hashes of all full-length runs that hold a matched suffix near their start."""
    for batch in batches:
        for key, text, matched in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2).to_pylist()):
            own = run_hashes(word_hashes(text.as_py()), PASSAGE_WORDS)
            near = np.unique(np.array(matched)[:, None] - np.arange(WINDOW_RUNS)[None, :])
            near = near[(near >= 0) & (near < len(own))]
            yield _rows([key], [near], [own[near]])


def _shared(rows: DataFrame) -> DataFrame:
    """The rows whose hash occurs in two documents, with one of the others. Counted before it is
    shuffled, so a very common passage costs one row a task. The result is stored: Spark can then
    split a large key of the join. `rows` is read twice."""
    docs = stored(rows.groupBy("hash").agg(F.min("doc").alias("first"), F.max("doc").alias("last")).where("first != last"), "shared-hashes")
    return rows.join(docs, "hash").select("doc", "at", F.when(F.col("doc") == F.col("first"), F.col("last")).otherwise(F.col("first")).alias("other"))


def shared_passages(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row for each passage of 50 words or more that another document has too.

    Returns the key, start_word, n_words and other, the key of one document that shares the
    passage's beginning. Passages that overlap or touch in a document are one. Its links are the
    parts it consists of, each with its own start_word, n_words and other. All documents that
    share a part link to the smallest of them, so links join every two that share one.
    """
    texts = documents.where(F.col(key).isNotNull()).select(F.col(key).cast("long").alias("doc"), F.col(text).cast("binary").alias("text"))
    schema = "doc bigint, at bigint, hash bigint"
    suffixes = stored(texts.mapInArrow(_suffixes, schema), "suffixes")
    matched = _shared(suffixes).groupBy("doc").agg(F.collect_set("at").alias("matched"))
    starts = stored(texts.join(matched, "doc").select("doc", "text", "matched").mapInArrow(_starts, schema), "passage-starts")
    in_order = Window.partitionBy("doc").orderBy("at")
    parts_in_order = Window.partitionBy("doc").orderBy("start_word")
    before = lambda column: F.lag(column).over(in_order)
    new_part = (F.col("at") - before("at") > 1) | (F.col("other") != before("other"))
    new = F.col("start_word") - F.lag("last").over(parts_in_order) > PASSAGE_WORDS
    return (
        _shared(starts)
        .repartition("doc")  # once for all steps below, which would else shuffle the rows twice
        .groupBy("doc", "at")
        .agg(F.min("other").alias("other"))
        .withColumn("new", F.coalesce(new_part, F.lit(True)).cast("int"))
        .withColumn("part", F.sum("new").over(in_order))
        .groupBy("doc", "part")
        .agg(F.min("at").alias("start_word"), F.max("at").alias("last"), F.min("other").alias("other"))
        .withColumn("n_words", F.col("last") - F.col("start_word") + PASSAGE_WORDS)
        .withColumn("new", F.coalesce(new, F.lit(True)).cast("int"))
        .withColumn("passage", F.sum("new").over(parts_in_order))
        .groupBy("doc", "passage")
        .agg(
            (F.max("last") - F.min("start_word") + PASSAGE_WORDS).alias("n_words"),
            F.sort_array(F.collect_list(F.struct("start_word", "n_words", "other"))).alias("links"),
        )
        .select(F.col("doc").alias(key), F.col("links")[0]["start_word"].alias("start_word"), "n_words", F.col("links")[0]["other"].alias("other"), "links")
    )
