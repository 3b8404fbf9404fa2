"""Byte-level BPE encoding and decoding by prefix dynamic programming.

A byte string has exactly one BPE encoding, and so does each of its prefixes. It is therefore
enough to know, for every prefix, the last token of its encoding: the tokens before it are
the encoding of the shorter prefix. The last token at a position is the only vocabulary entry
that ends there and whose pairing with the last token before it survives merging. The table of
last tokens lets callers append text or re-encode around an edit without starting over.

Null texts encode to no tokens. Malformed UTF-8 is read with replacement characters.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Splits text into the pieces that are encoded separately.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Entries a worker remembers of pieces, of prefixes and of token pairs, twice over.
REMEMBERED = 75_000
#: Pieces of up to so many bytes share their prefixes and are remembered; longer ones get a table
#: of their own each time.
SHORT = 64
#: Texts handed back at a time: token ids take more room than the text.
ROWS_AT_ONCE = 500


def read_ranks(spark: SparkSession, path: str) -> dict[bytes, int]:
    """The vocabulary of a rank file: one base64 token and its rank a line."""
    lines = spark.read.text(path).where("value != ''").collect()
    return {base64.b64decode(token): int(rank) for token, rank in (line.value.split() for line in lines)}


class Remembered(dict):
    """A dictionary that computes missing values. Once full, it forgets those not used lately.
    Values of keys longer than SHORT are never kept, so its size has a bound in bytes, too."""

    def __init__(self, compute, limit: int = REMEMBERED):
        super().__init__()
        self.compute, self.limit, self.older = compute, limit, {}

    def __missing__(self, key):
        value = self.older.get(key)
        if value is None:
            value = self.compute(key)
            if len(key) > SHORT:
                return value
        if len(self) >= self.limit:
            self.older = dict(self)
            self.clear()
        self[key] = value
        return value


class PrefixTable:
    """A piece of text with the last token of each of its prefixes."""

    def __init__(self, codec: Codec, data: bytes = b""):
        self.codec, self.data, self.last = codec, b"", [b""]
        self.append(data)

    def append(self, more: bytes) -> None:
        """Add bytes at the end; no earlier entry changes."""
        self.data += more
        while len(self.last) <= len(self.data):
            self.last.append(self._last_token(len(self.last)))

    def edit(self, start: int, end: int, new: bytes) -> None:
        """Replace data[start:end]. Entries before the edit stay. Those after it are kept too
        once as many positions as the longest token has bytes agree with the old table."""
        tail, old = self.data[end:], self.last[end + 1 :]
        self.data, self.last = self.data[:start], self.last[: start + 1]
        self.append(new)
        same = 0
        self.data += tail
        for k, before in enumerate(old):
            token = self._last_token(len(self.last))
            self.last.append(token)
            same = same + 1 if token == before and len(token) <= k + 1 else 0
            if same >= self.codec.longest:
                self.last.extend(old[k + 1 :])
                break

    def _last_token(self, end: int) -> bytes:
        data, last, packed, survives = self.data, self.last, self.codec.packed, self.codec.survives
        for start in range(max(0, end - self.codec.longest), end):
            token = data[start:end]
            if token in packed and (not start or survives[packed[last[start]] + packed[token]]):
                return token
        raise ValueError(f"byte {data[end - 1]} is not in the vocabulary")

    def tokens(self) -> list[bytes]:
        """The encoding, read backwards from the last token."""
        found, end = [], len(self.data)
        while end:
            found.append(self.last[end])
            end -= len(found[-1])
        return found[::-1]


class Codec:
    """Encodes and decodes texts with one vocabulary of byte strings and ranks."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.ranks, self.longest = ranks, max(map(len, ranks))
        self.by_id = {rank: token for token, rank in ranks.items()}
        self.packed = {token: rank.to_bytes(4, "little") for token, rank in ranks.items()}
        self.pieces = regex.compile(pattern).findall
        #: Whether two tokens, packed, stay as they are when their bytes are encoded together.
        self.survives = Remembered(self._survives)
        #: The packed encoding of every prefix met, shared by all pieces that begin alike.
        self.prefix_ids = Remembered(self._prefix_ids)
        self.piece_ids = Remembered(self._piece_ids)

    def _survives(self, pair: bytes) -> bool:
        tokens = [self.by_id[int.from_bytes(half, "little")] for half in (pair[:4], pair[4:])]
        return self._merged(b"".join(tokens)) == tokens

    def _merged(self, data: bytes) -> list[bytes]:
        """The encoding by repeated merging, for the few bytes of a pair of tokens."""
        rank, none = self.ranks.get, len(self.ranks)
        parts = [data[i : i + 1] for i in range(len(data))]
        ranks = [rank(a + b, none) for a, b in zip(parts, parts[1:])]
        while ranks and (best := min(ranks)) < none:
            k = ranks.index(best)
            parts[k : k + 2] = [parts[k] + parts[k + 1]]
            del ranks[k]
            if k:
                ranks[k - 1] = rank(parts[k - 1] + parts[k], none)
            if k < len(ranks):
                ranks[k] = rank(parts[k] + parts[k + 1], none)
        return parts

    def _piece_ids(self, piece: str) -> bytes:
        data = piece.encode()
        if len(data) <= SHORT:
            return self._prefix_ids(data)
        return b"".join([self.packed[token] for token in PrefixTable(self, data).tokens()])

    def _prefix_ids(self, prefix: bytes) -> bytes:
        """The encoding of a shorter prefix and one last token, which must survive beside it."""
        packed = self.packed
        if prefix in packed:
            return packed[prefix]
        for start in range(1, len(prefix)):
            token = prefix[start:]
            if token in packed:
                before = self.prefix_ids[prefix[:start]]
                if self.survives[before[-4:] + packed[token]]:
                    return before + packed[token]
        raise ValueError(f"byte {prefix[-1]} is not in the vocabulary")

    def encode(self, text: str) -> bytes:
        """Token ids as little-endian unsigned 32-bit integers."""
        return b"".join(map(self.piece_ids.__getitem__, self.pieces(text)))

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.by_id.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def _apply(spark: SparkSession, ranks: dict[bytes, int], column: Column, method: str) -> Column:
    shared = spark.sparkContext.broadcast(ranks)  # as large as the vocabulary file

    @F.arrow_udf("binary")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = Codec(shared.value)
        for batch in batches:
            for start in range(0, len(batch), ROWS_AT_ONCE):
                yield pa.array([_one(codec, method, x.as_buffer()) for x in batch.slice(start, ROWS_AT_ONCE)], pa.binary())

    return run(column)


def _one(codec: Codec, method: str, value: pa.Buffer | None) -> bytes:
    data = value.to_pybytes() if value is not None else b""
    return codec.encode(data.decode("utf-8", "replace")) if method == "encode" else codec.decode(data)


def encode(df: DataFrame, ranks: dict[bytes, int], text: str = "text", ids: str = "token_ids") -> DataFrame:
    """Add the token ids of each text, packed as little-endian unsigned 32-bit integers.

    No special tokens are added or recognised. A column already named `ids` is replaced.
    """
    return df.withColumn(ids, _apply(df.sparkSession, ranks, F.col(text).cast("binary"), "encode"))


def decode(df: DataFrame, ranks: dict[bytes, int], ids: str = "token_ids", out: str = "decoded") -> DataFrame:
    """Add the bytes that packed token ids stand for. Null ids decode to no bytes."""
    return df.withColumn(out, _apply(df.sparkSession, ranks, F.col(ids), "decode"))


def token_count(ids: str = "token_ids") -> Column:
    """How many ids a packed column holds."""
    return (F.octet_length(ids) / 4).cast("long")
