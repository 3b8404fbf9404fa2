"""Removal of passages that occur earlier in the corpus, down to single words.

A window is a number of consecutive words. Each has a minimiser: of the short runs of words in it,
the one with the smallest hash. Neighbouring windows mostly share theirs, so they travel as one
string of words to the bucket of that hash. Equal windows meet there, and sorting them shows which
came first. All words of the later ones go.

A text's place in the corpus is that of its key, nulls last. Rows that share key and text are one
document. Null texts have no words.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, groupby

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hrlens.llm.passages import run_hashes, word_hashes
from hrlens.llm.storage import stored

WINDOW_WORDS = 20
RUN_WORDS = 3  # whose hash selects the bucket
#: Strings of a bucket that a task compares in memory. Spark compares the windows of larger ones.
BUCKET_STRINGS = 20_000
#: Strings that a task remembers in order not to send copies.
REMEMBERED = 150_000
ROWS_AT_ONCE = 5000
#: Beginnings of texts that the codec of the strings learns from, and how long they are. The codec
#: makes strings short while they travel and has no effect on results.
SAMPLE_TEXTS, SAMPLE_CHARACTERS = 2000, 3000
CODEC_BYTES = 112_640

PIECE = "bucket int, unnamed boolean, doc bigint, version int, start int, n int, words binary"


def _pieces(text: bytes, window: int) -> Iterator[tuple[int, int, int, bytes]]:
    """A text's runs of windows with a common minimiser: its hash, first word, windows, words."""
    words = text.split()
    if len(words) < window:
        return
    hashes = run_hashes(word_hashes(text), min(RUN_WORDS, window)) * np.uint64(0xFF51AFD7ED558CCD)
    choices = np.lib.stride_tricks.sliding_window_view(hashes, window - min(RUN_WORDS, window) + 1)
    chosen = choices.argmin(axis=1) + np.arange(len(choices))
    starts = np.flatnonzero(np.diff(chosen, prepend=-1))
    for start, end, bucket in zip(starts.tolist(), [*starts[1:].tolist(), len(chosen)], (hashes[chosen[starts]] >> np.uint64(33)).tolist()):
        yield bucket, start, end - start, b" ".join(words[start : end + window - 1])


class Codec:
    """Packs strings of words by what they have in common with a sample. Equal strings stay equal."""

    def __init__(self, learned: bytes):
        shared = zstandard.ZstdCompressionDict(learned) if learned else None
        self.pack = zstandard.ZstdCompressor(dict_data=shared, write_dict_id=False).compress
        self.unpack = zstandard.ZstdDecompressor(dict_data=shared).decompress


def _learn_codec(texts: DataFrame, window: int) -> bytes:
    """What a Codec needs; nothing if the sample has too little to learn from."""
    sample = texts.select(F.substring("text", 1, SAMPLE_CHARACTERS).alias("text")).where("length(text) > 0").limit(SAMPLE_TEXTS).collect()
    pieces = [words for row in sample for *_, words in _pieces(bytes(row.text), window)]
    try:
        return zstandard.train_dictionary(CODEC_BYTES, pieces).as_bytes() if pieces else b""
    except zstandard.ZstdError:
        return b""


def _cut(documents: DataFrame, window: int, learned: bytes) -> DataFrame:
    """The pieces of all texts. Those that the same task sent before, from an earlier place, only
    have repeated windows: they go without words, neighbours as one, spread over all buckets."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sent: dict[bytes, tuple] = {}
        rows, codec = [], Codec(learned)
        for batch in batches:
            for *doc, text in zip(*(c.to_pylist() for c in batch.columns[:3]), batch.column(3)):
                known, end = None, -1  # where the last run of repeated windows starts and ends
                for bucket, start, n, words in _pieces(text.as_py() or b"", window):
                    place, words = (*doc, start), codec.pack(words)
                    if sent.get(words, place) < place:
                        known = start if start > end else known
                        end = start + n
                        if start != known:
                            rows.pop()
                        rows.append((hash((doc[1], known)) % 2**31, *doc, known, end - known, None))
                    else:
                        if len(sent) >= REMEMBERED:
                            sent.clear()
                        sent[words] = place
                        rows.append((bucket, *place, n, words))
                if len(rows) >= ROWS_AT_ONCE:
                    yield from _batches(rows)
                    rows = []
        yield from _batches(rows)

    return documents.mapInArrow(cut, PIECE)


def _batches(rows: list[tuple]) -> Iterator[pa.RecordBatch]:
    types = [pa.int32(), pa.bool_(), pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.binary()]
    names = ["bucket", "unnamed", "doc", "version", "start", "n", "words"]
    for at in range(0, len(rows), ROWS_AT_ONCE):
        columns = zip(*rows[at : at + ROWS_AT_ONCE])
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)


def _repeated_here(pieces: list[tuple], window: int) -> Iterator[tuple]:
    """The runs of windows, among those of a bucket, that start earlier elsewhere in it."""
    windows = []
    for number, (*_, n, words) in enumerate(pieces):
        ends = [0, *accumulate(len(word) + 1 for word in words.split(b" "))]
        windows += [(words[ends[i] : ends[i + window] - 1], number, i) for i in range(n)]
    windows.sort()  # pieces are numbered in order of place
    later = sorted(own[1:] for before, own in zip(windows, windows[1:]) if before[0] == own[0])
    for number, own in groupby(later, lambda found: found[0]):
        bucket, *place, start, _, _ = pieces[number]
        steps = [i for _, i in own]
        breaks = [0, *(k for k in range(1, len(steps)) if steps[k] > steps[k - 1] + 1), len(steps)]
        for low, high in zip(breaks, breaks[1:]):
            yield bucket, *place, start + steps[low], high - low, None


def _compare(pieces: DataFrame, window: int, learned: bytes) -> DataFrame:
    """Repeated runs of windows, without words. The pieces of buckets that are too large come
    back as they are."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        out, unpack = [], Codec(learned).unpack
        unpacked = lambda row: (*row[:-1], row[-1] and unpack(row[-1]))
        for _, bucket in groupby(rows, lambda row: row[0]):
            held, large = [], False
            for row in bucket:
                if held and row == held[-1]:
                    continue  # rows that share key and text
                if large or row[-1] is None:
                    out.append(unpacked(row))
                else:
                    held.append(row)
                if len(held) > BUCKET_STRINGS:
                    out, held, large = out + [*map(unpacked, held)], [], True
                if len(out) >= ROWS_AT_ONCE:
                    yield from _batches(out)
                    out = []
            if len(held) > 1:
                out.extend(_repeated_here([*map(unpacked, held)], window))
        yield from _batches(out)

    return pieces.mapInArrow(compare, PIECE)


def _repeated_windows(pieces: DataFrame, window: int) -> DataFrame:
    """The repeated windows of large buckets. The first place of each is found by an aggregate,
    so one that very many documents have costs a row a task."""
    of_piece = F.expr(f"transform(sequence(0, n - 1), i -> struct(start + i as start, array_join(slice(split(cast(words as string), ' '), i + 1, {window}), ' ') as words))")
    place = ["unnamed", "doc", "version", "start"]
    windows = pieces.select("unnamed", "doc", "version", F.inline(of_piece))
    first = windows.groupBy("words").agg(F.min(F.struct(*place)).alias("first")).select("first.*")
    same = [F.col(f"w.{c}").eqNullSafe(F.col(f"f.{c}")) for c in place]
    return windows.alias("w").join(first.alias("f"), same, "left_anti").select(*place, F.lit(1).alias("n"))


def _identity(key: str, text: str) -> list[Column]:
    """What tells documents apart, in order of their places."""
    number = F.coalesce(F.col(key).cast("long"), F.lit(0).cast("long"))
    return [F.col(key).isNull().alias("unnamed"), number.alias("doc"), F.hash(text).alias("version")]


def find_repeats(documents: DataFrame, window: int, key: str, text: str) -> DataFrame:
    """For each document that repeats earlier windows: key, version (hash of its text), and runs,
    the first word and number of windows of each run of them."""
    plain = documents.select(*_identity(key, text), F.col(text).cast("binary").alias("text"))
    learned = _learn_codec(plain, window)
    in_buckets = _cut(plain, window, learned).repartition("bucket").sortWithinPartitions("bucket", "unnamed", "doc", "version", "start")
    found = stored(_compare(in_buckets, window, learned), "repeated-windows")
    runs = found.where("words IS NULL").select("unnamed", "doc", "version", "start", "n")
    runs = runs.unionByName(_repeated_windows(found.where("words IS NOT NULL"), window))
    return runs.groupBy("unnamed", "doc", "version").agg(F.collect_list(F.struct("start", "n")).alias("runs"))


def drop_repeats(documents: DataFrame, window: int = WINDOW_WORDS, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Remove every word covered by `window` consecutive words that start earlier in the corpus.

    The other words stay, joined by one space. Adds n_words (before) and n_removed. Columns already
    so named are replaced. `documents` is read twice.
    """
    result, runs = "words kept", "repeated runs"  # columns that are dropped again

    @F.arrow_udf("struct<text:binary,n_words:bigint,n_removed:bigint>")
    def keep(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, found in ((t.slice(i, 500), f.slice(i, 500)) for t, f in batches for i in range(0, len(t), 500)):
            out = []
            for body, own in zip(texts, found):
                words = (body.as_py() or b"").split()
                edges = np.zeros(len(words) + 1, np.int64)
                for run in own.as_py() or ():
                    edges[run["start"]] += 1
                    edges[run["start"] + run["n"] + window - 1] -= 1
                kept = [word for word, covered in zip(words, np.cumsum(edges).tolist()) if not covered]
                out.append({"text": b" ".join(kept), "n_words": len(words), "n_removed": len(words) - len(kept)})
            yield pa.array(out, pa.struct({"text": pa.binary(), "n_words": pa.int64(), "n_removed": pa.int64()}))

    repeats = find_repeats(documents, window, key, text).withColumnRenamed("runs", runs)
    named = repeats.select(F.struct("unnamed", "doc", "version").alias(result), runs)
    return (
        documents.withColumn(result, F.struct(*_identity(key, text)))
        .join(named, result, "left")
        .withColumn(result, keep(F.col(text).cast("binary"), F.col(runs)))
        .withColumns({text: F.col(result)["text"].cast("string"), "n_words": F.col(result)["n_words"], "n_removed": F.col(result)["n_removed"]})
        .drop(result, runs)
    )
