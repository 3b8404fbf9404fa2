"""Removal of lines that many documents share.

Lines are known by a 128-bit hash of their key: the line without white space at its ends, with
A-Z in lower case. Spark counts the documents of every key. The keys found often enough go into
shards, each a minimal perfect hash: it maps n keys to the places 0 to n - 1 of one array of
fingerprints and one of counts, in a few bits a key. Documents then look their lines up in those
arrays, so no line is joined. Shards are broadcast in groups of bounded size. If there are
more, the documents pass over one group after the other.

Null and empty texts have one empty line. An empty key is never removed.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hrlens.llm.storage import stored

SPACES = b" \t\n\x0b\x0c\r"
SHARD_KEYS = 250_000  # about so many in a shard
GROUP_KEYS = 8_000_000  # at most about so many broadcast at once, 12 bytes each
BITS_PER_KEY = 2  # of a level of the hash
KEY = "a bigint, b bigint"
WHOLE = "hash of the whole text"  # a column that is dropped again


def line_keys(lines: list[bytes]) -> np.ndarray:
    """The two halves of each key's hash, a row each; an empty key has zeros."""
    keys = (line.strip(SPACES).lower() for line in lines)
    digests = b"".join(xxhash.xxh3_128_digest(key) if key else bytes(16) for key in keys)
    return np.frombuffer(digests, "<u8").reshape(-1, 2)


def _level_place(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    mixed = (keys ^ np.uint64(0x9E3779B97F4A7C15 * (level + 1) % 2**64)) * np.uint64(0xFF51AFD7ED558CCD)
    return (mixed ^ (mixed >> np.uint64(32))) % np.uint64(size)


class PerfectHash:
    """Distinct 64-bit keys to the numbers from 0 to n - 1.

    A level has room for some keys; those that fall on a place alone get it, and the others
    try the next level. A key's number is the count of places taken before its own.
    """

    def __init__(self, keys: np.ndarray):
        self.levels, self.before, found = [], [], 0
        while len(keys):
            size = len(keys) * BITS_PER_KEY + 1
            places = _level_place(keys, len(self.levels), size)
            taken = np.bincount(places, minlength=size) == 1
            self.levels.append(np.packbits(taken))
            self.before.append((size, found))
            found += int(taken.sum())
            keys = keys[~taken[places]]
        self._ranks = None

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_ranks": None}

    def numbers(self, keys: np.ndarray) -> np.ndarray:
        """The numbers of keys; -1 for some that are not among those it was made of."""
        if self._ranks is None:  # running counts are made where they are used, not sent
            self._ranks = [
                np.concatenate([[0], np.cumsum(np.bitwise_count(bits), dtype=np.int64)]) for bits in self.levels
            ]
        out, left = np.full(len(keys), -1, np.int64), np.arange(len(keys))
        for level, (bits, ranks, (size, found)) in enumerate(zip(self.levels, self._ranks, self.before)):
            places = _level_place(keys[left], level, size).astype(np.int64)
            byte, bit = places >> 3, 7 - (places & 7)
            hit = (bits[byte] >> bit) & 1 == 1
            earlier = np.bitwise_count(bits[byte[hit]] >> (bit[hit] + 1).astype(np.uint8))
            out[left[hit]] = found + ranks[byte[hit]] + earlier
            left = left[~hit]
        return out


class LineTable:
    """One shard: a perfect hash, and each key's fingerprint and count at its number. If one text
    keeps each line, also the hash of that text."""

    def __init__(self, a: np.ndarray, b: np.ndarray, counts: np.ndarray, keepers: np.ndarray | None = None):
        firsts = np.unique(a, return_index=True)[1]
        self.hash = PerfectHash(a[firsts])
        # Further keys with the same first half, hardly ever any, stand behind the others.
        twins = np.setdiff1d(np.arange(len(a)), firsts)
        order = np.concatenate([firsts[np.argsort(self.hash.numbers(a[firsts]))], twins])
        self.twins = list(zip(range(len(firsts), len(a)), a[twins], b[twins]))
        self.fingerprints, self.counts = b[order], counts[order].astype(np.int32)
        self.keepers = None if keepers is None else keepers[order]

    def places(self, keys: np.ndarray) -> np.ndarray:
        """Where each key stands in the arrays; -1 for those not in the shard."""
        numbers = self.hash.numbers(keys[:, 0])
        found = np.where(self.fingerprints[numbers] == keys[:, 1], numbers, -1)
        for place, a, b in self.twins:
            found[(keys[:, 0] == a) & (keys[:, 1] == b)] = place
        return found

    def count(self, keys: np.ndarray) -> np.ndarray:
        """Documents of each key; 0 for those not in the shard."""
        places = self.places(keys)
        return np.where(places >= 0, self.counts[places], 0)

    def leaving(self, keys: np.ndarray, wholes: np.ndarray) -> np.ndarray:
        """Whether each key's line leaves its text, whose hash stands at the same place."""
        places = self.places(keys)
        return (places >= 0) & (self.keepers is None or self.keepers[places] != wholes)


def count_lines(documents: DataFrame, least: int, text: str = "text", keep_one: bool = False) -> DataFrame:
    """The hashes of keys that at least so many rows hold, and their number of rows.

    With keep_one, equal texts count once, and keeper is the smallest WHOLE of a key's rows.
    """

    def distinct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 500):
                texts = batch.column(0).slice(start, 500)
                own = [np.unique(line_keys((x.as_py() or b"").split(b"\n")), axis=0) for x in texts]
                keys = np.concatenate(own).view(np.int64)
                some = keys.any(axis=1)
                columns = {"a": keys[some, 0], "b": keys[some, 1]}
                if keep_one:
                    columns["whole"] = np.repeat(batch.column(1).slice(start, 500).to_numpy(), [len(x) for x in own])[some]
                yield pa.RecordBatch.from_pydict(columns)

    body, counts = F.col(text).cast("binary"), [F.count(F.lit(1)).alias("n")]
    if keep_one:
        keys = documents.select(body, WHOLE).mapInArrow(distinct, f"{KEY}, whole bigint").distinct()
        counts.append(F.min("whole").alias("keeper"))
    else:
        keys = documents.select(body).mapInArrow(distinct, KEY)
    return keys.groupBy("a", "b").agg(*counts).where(F.col("n") >= least)


def build_shards(counted: DataFrame, n_shards: int) -> DataFrame:
    """A pickled LineTable for each shard of the counted keys."""
    columns = counted.columns

    def build(frame: pd.DataFrame) -> pd.DataFrame:
        table = LineTable(*(frame[k].to_numpy().astype(np.uint64) for k in columns))
        return pd.DataFrame({"shard": [int(frame["shard"].iloc[0])], "table": [pickle.dumps(table)], "keys": [len(frame)]})

    sharded = counted.withColumn("shard", F.pmod("a", F.lit(n_shards)))
    return sharded.groupBy("shard").applyInPandas(build, "shard bigint, table binary, keys bigint")


def drop_shared_lines(documents: DataFrame, least: int = 10, text: str = "text", keep_one: bool = False) -> DataFrame:
    """Remove every line whose key is in at least `least` documents; the rest stay, joined by \\n.

    With keep_one, equal texts count as one document, and one of the texts that share a line
    keeps it. It is the same one for all lines that the same texts share, so one of many near
    copies stays whole.

    Adds n_lines (before) and n_dropped. Columns already so named are replaced. `documents` is
    read twice.
    """
    if keep_one:  # hashed before any pass changes the text
        documents = documents.withColumn(WHOLE, F.xxhash64(F.coalesce(text, F.lit(""))))
    counted = stored(count_lines(documents, least, text, keep_one), "shared-lines")
    n_shards = max(1, -(-counted.count() // SHARD_KEYS))
    shards = stored(build_shards(counted, n_shards), "line-shards")
    out = documents.withColumns({"n_lines": F.size(F.split(F.coalesce(text, F.lit("")), "\n")).cast("long"), "n_dropped": F.lit(0).cast("long")})
    groups = -(-n_shards * SHARD_KEYS // GROUP_KEYS)
    for group in range(groups):
        if group:
            out = stored(out, "line-pass")
        rows = shards.where(F.pmod("shard", F.lit(groups)) == group).collect()
        out = _drop_lines(out, {row.shard: bytes(row.table) for row in rows}, n_shards, text)
    return out.drop(WHOLE)


def _drop_lines(documents: DataFrame, tables: dict[int, bytes], n_shards: int, text: str) -> DataFrame:
    shared = documents.sparkSession.sparkContext.broadcast(tables)

    @F.arrow_udf("struct<text:binary,n:long>")
    def drop(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        loaded = {shard: pickle.loads(table) for shard, table in shared.value.items()}
        for batch, hashes in batches:
            for start in range(0, len(batch), 500):
                split = [(x.as_py() or b"").split(b"\n") for x in batch.slice(start, 500)]
                keys = line_keys([line for lines in split for line in lines])
                found = np.zeros(len(keys), bool)
                wholes = np.repeat(hashes.slice(start, 500).to_numpy().view(np.uint64), [*map(len, split)])
                shard_of = np.mod(keys[:, 0].view(np.int64), n_shards)
                for shard, table in loaded.items():
                    own = np.flatnonzero(shard_of == shard)
                    found[own] = table.leaving(keys[own], wholes[own])
                texts, dropped = [], []
                for lines, end in zip(split, accumulate(map(len, split))):
                    gone = found[end - len(lines) : end]
                    dropped.append(int(gone.sum()))
                    texts.append(b"\n".join([line for line, out in zip(lines, gone) if not out] if dropped[-1] else lines))
                yield pa.StructArray.from_arrays([pa.array(texts, pa.binary()), pa.array(dropped, pa.int64())], ["text", "n"])

    result = "lines kept"  # a column that is dropped again
    whole = F.col(WHOLE) if WHOLE in documents.columns else F.lit(0).cast("long")
    return (
        documents.withColumn(result, drop(F.col(text).cast("binary"), whole))
        .withColumns({text: F.col(result)["text"].cast("string"), "n_dropped": F.col("n_dropped") + F.col(result)["n"]})
        .drop(result)
    )
