"""Near-duplicate texts by SimHash fingerprints and BK-trees.

A fingerprint bit is 1 if it is set in over half of the hashes of the text's word shingles.
Texts are linked if their fingerprints differ in few bits. Fingerprints within three bits share
at least one of four equal parts, so each part's value is a shard, and a shard's BK-tree
finds its links: a node's children are keyed by their distance from it, and a search follows
only the edges whose key is within the radius of its own distance. A tree is built in the task
that searches it, and large shards are split into several trees, so that none outgrows a task.

Null and empty texts have the fingerprint zero and are linked like any other. Rows with a null
key never represent a group.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hrlens.llm.components import Groups, components, into_cells
from hrlens.llm.storage import stored

SHINGLE_WORDS = 3
RADIUS = 3  # bits
SEED = 42
FINGERPRINT = "fingerprint"


def fingerprint(text: bytes, words_each: int = SHINGLE_WORDS, seed: int = SEED) -> int:
    """The 64-bit fingerprint of a text, A-Z in lower case. Repeated shingles count each time."""
    words = text.lower().split()
    if not words:
        return 0
    words_each = min(words_each, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(words_each))))
    hashes = np.fromiter(map(partial(xxhash.xxh64_intdigest, seed=seed), shingles), "<u8")
    counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 65536):
        octets = hashes[start : start + 65536].view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<u8")[0])


def fingerprint_column(text: str = "text", words_each: int = SHINGLE_WORDS) -> Column:
    """Each text's fingerprint as a signed 64-bit integer."""

    @F.arrow_udf("long")
    def run(texts: pa.Array) -> pa.Array:
        found = [fingerprint(x.as_py() or b"", words_each) for x in texts]
        return pa.array(np.array(found, np.uint64).view(np.int64))

    return run(F.col(text).cast("binary"))


class BKTree:
    """Fingerprints, each beside its children by their distance from it."""

    def __init__(self):
        self.nodes: list[tuple[int, dict[int, int]]] = []

    def add(self, value: int) -> None:
        at = 0 if self.nodes else None
        while at is not None:
            other, children = self.nodes[at]
            distance = (value ^ other).bit_count()
            at = children.get(distance)
            if at is None:
                children[distance] = len(self.nodes)
        self.nodes.append((value, {}))

    def within(self, value: int, radius: int) -> list[int]:
        """The places, in order of adding, of all fingerprints at most `radius` bits away."""
        found, open_nodes = [], [0] if self.nodes else []
        while open_nodes:
            at = open_nodes.pop()
            other, children = self.nodes[at]
            distance = (value ^ other).bit_count()
            if distance <= radius:
                found.append(at)
            open_nodes += [child for edge, child in children.items() if abs(edge - distance) <= radius]
        return found


def _cell_links(rows: list[tuple[int, int, int]], across: bool, radius: int) -> Iterator[tuple[int, int]]:
    """Links that join the (part, fingerprint, id) rows of a cell into groups: of two parts
    with each other, or of one part within itself."""
    tree, ids, groups, first = BKTree(), [], Groups(), rows[0][0]
    for part, value, own in rows:
        if not across or part != first:
            for at in tree.within(value, radius):
                if groups.join(own, ids[at]):
                    yield own, ids[at]
        if not across or part == first:
            tree.add(value)
            ids.append(own)


def _links(classes: DataFrame, radius: int) -> DataFrame:
    """Links between the ids of distinct fingerprints, enough to join their groups."""
    parts = radius + 1
    edges = [64 * i // parts for i in range(parts + 1)]
    pieces = [
        F.struct(F.lit(i).alias("block"), F.shiftrightunsigned(FINGERPRINT, a).bitwiseAND(F.lit((1 << (b - a)) - 1)).alias("value"))
        for i, (a, b) in enumerate(zip(edges, edges[1:]))
    ]
    shards = stored(classes.select("id", FINGERPRINT, F.inline(F.array(*pieces))), "simhash-shards")
    cell = ["block", "value", "low", "high"]
    cells = into_cells(shards, ["block", "value"], FINGERPRINT).repartition(*cell).sortWithinPartitions(*cell, "part")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            for batch in batches:
                yield from zip(*(column.to_pylist() for column in batch.columns))

        found = []
        for key, members in groupby(rows(), lambda row: row[:4]):
            own = [(part, value % 2**64, rep) for *_, part, value, rep in members]
            if len(own) > 1:
                found += _cell_links(own, key[2] != key[3], radius)
            if len(found) > 10_000:
                yield _batch(found)
                found = []
        yield _batch(found)

    return cells.select(*cell, "part", FINGERPRINT, "id").mapInArrow(search, "a bigint, b bigint")


def _batch(links: list[tuple[int, int]]) -> pa.RecordBatch:
    a, b = zip(*links) if links else ((), ())
    return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])


def group_near_duplicates(documents: DataFrame, key: str = "doc_id", radius: int = RADIUS) -> DataFrame:
    """Add component_id: the smallest key that a document reaches over links, itself included.

    `documents` has the column fingerprint and is read twice, so store it first. Fingerprints
    are compared, not documents: any number of exact copies costs one comparison.
    """
    classes = stored(documents.groupBy(FINGERPRINT).agg(F.min(key).alias("id")).where("id IS NOT NULL"), "fingerprints")
    found = components(_links(classes, radius)).withColumnRenamed("component_id", "reached")
    groups = classes.join(found, "id", "left").select(FINGERPRINT, F.coalesce("reached", "id").alias("component_id"))
    return documents.drop("component_id").join(groups, FINGERPRINT, "left").select(*documents.drop("component_id").columns, "component_id")
