"""Near-duplicate embeddings by spherical-cap filters.

A filter is a direction, and it takes the vectors whose cosine with it exceeds a threshold. Two
similar vectors are likely to pass a filter together. The directions come from a product code:
each is one random codeword for the first half of the dimensions beside one for the second. A
vector's filters are then found from two short lists of scores instead of all directions. Directions
of one code resemble each other, so a pair can miss them all; several independent codes are used.

Vectors are long and have many filters, so they don't move with them. Where a filter brings vectors
together, only the sides of some random planes on which they lie are compared. Those that may be
similar meet again, with their numbers, and are compared exactly, in double precision.

Vectors that are null, zero or hold null or non-finite components link with nothing.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hrlens.llm.components import components, into_cells
from hrlens.llm.storage import stored

THRESHOLD = 0.9
CODEWORDS = 256  # for each half of the dimensions
DIRECTIONS = CODEWORDS**2  # of one codebook
BOOKS = 4
#: Threshold of a filter, in standard deviations of a random vector's cosine with it.
CAP = 3.3
SEED = 11
BITS = 128  # random planes whose sides are compared before vectors are
#: How many more planes than expected may part two similar vectors, in standard deviations.
DEVIATIONS = 4.5


def codebooks(dimensions: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Independent codebooks, each the codewords of both halves."""
    draw = np.random.default_rng(SEED)
    return [_codebook(dimensions, draw) for _ in range(BOOKS)]


def _codebook(dimensions: int, draw: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    """The codewords of both halves, so scaled that each pair is a direction of length 1."""
    halves = (draw.normal(size=(CODEWORDS, n)) for n in (dimensions // 2, dimensions - dimensions // 2))
    first, second = (h / np.maximum(np.linalg.norm(h, axis=1, keepdims=True), 1e-300) / np.sqrt(2) for h in halves)
    return first, second


def filters_of(unit: np.ndarray, books: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """The numbers of all filters that a vector of length 1 passes, in order.

    A vector that passes none of a codebook gets the nearest one.
    """
    return np.concatenate([_passed(unit, book) + k * DIRECTIONS for k, book in enumerate(books)])


def _passed(unit: np.ndarray, book: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    half, limit = len(unit) // 2, CAP / np.sqrt(len(unit))
    first, second = book[0] @ unit[:half], book[1] @ unit[half:]
    able = np.flatnonzero(first + second.max() > limit)
    rows, columns = np.nonzero(first[able, None] + second[None, :] > limit)
    if not len(rows):
        return np.array([first.argmax() * CODEWORDS + second.argmax()])
    return able[rows] * CODEWORDS + columns


def _classes(vectors: DataFrame, key: str, vector: str) -> DataFrame:
    """One row for each distinct usable vector: its smallest key and its number of rows."""
    numbers = F.col(vector).cast("array<double>")
    usable = F.forall(numbers, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(numbers, lambda x: x != 0)
    return vectors.where(usable).groupBy(F.col(vector).alias("vector")).agg(F.min(key).alias("id"), F.count(F.lit(1)).alias("copies"))


def _unit(numbers: list[float]) -> np.ndarray:
    x = np.array(numbers, float)
    x /= np.abs(x).max()
    return x / np.linalg.norm(x)


def _sketched(classes: DataFrame) -> DataFrame:
    """Each vector's filters, and on which side of BITS random planes it lies."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        drawn = {}
        for batch in batches:
            found = {"id": batch.column("id").to_pylist(), "length": [], "filters": [], "left": [], "right": []}
            for numbers in batch.column("vector").to_pylist():
                x, n = _unit(numbers), len(numbers)
                if n not in drawn:
                    drawn[n] = codebooks(n), np.random.default_rng(SEED + 1).normal(size=(BITS, n))
                books, planes = drawn[n]
                left, right = np.packbits(planes @ x > 0).view(np.int64).tolist()
                for name, value in (("length", n), ("filters", filters_of(x, books)), ("left", left), ("right", right)):
                    found[name].append(value)
            types = [pa.int64(), pa.int32(), pa.list_(pa.int32()), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(found.values(), types)], [*found])

    return classes.mapInArrow(sketch, "id bigint, length int, filters array<int>, left bigint, right bigint")


def _labels(near: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """The smallest id that each row reaches over near ones."""
    label = ids
    while True:  # each takes the smallest label beside it until none changes
        lower = np.minimum(label, np.where(near, label[None, :], np.iinfo(np.int64).max).min(axis=1))
        if (lower == label).all():
            return label
        label = lower


def _groups(cells: DataFrame, bucket: list[str], columns: list[str], find: Callable[[list[tuple]], list[tuple]], schema: str) -> DataFrame:
    """Call `find` with the rows of each cell that has more than one."""
    cell = [*bucket, "low", "high"]
    in_order = cells.repartition(*cell).sortWithinPartitions(*cell).select(*cell, "part", *columns)
    names = [part.split()[0] for part in schema.split(", ")]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        every = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        for _, members in groupby(every, lambda row: row[: len(cell)]):
            rows = [row[len(bucket) :] for row in members]
            if len(rows) > 1 and (found := find(rows)):
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*found)], names)

    return in_order.mapInArrow(search, schema)


def _other_parts(rows: list[tuple]) -> np.ndarray:
    """Which rows of a cell are to be compared: all others, or those of the other part."""
    low, high = rows[0][:2]
    parts = np.array([row[2] for row in rows])
    return (parts[:, None] != parts[None, :]) if low != high else ~np.eye(len(rows), dtype=bool)


def _candidates(sketches: DataFrame, threshold: float) -> DataFrame:
    """Buckets in which similar vectors meet: columns id and buckets, a sorted list.

    Only ids and signs move here, once for each filter. Vectors of a filter whose signs hardly
    differ form a bucket, named by its smallest id. Most vectors of a tight group get the same
    few buckets from all their filters.
    """
    share = np.arccos(threshold) / np.pi
    most = BITS * share + DEVIATIONS * np.sqrt(BITS * share * (1 - share))

    def find(rows: list[tuple]) -> list[tuple]:
        ids, *signs = (np.array([row[k] for row in rows]) for k in (3, 4, 5))
        left, right = (side.view(np.uint64) for side in signs)
        apart = np.bitwise_count(left[:, None] ^ left).astype(np.int16) + np.bitwise_count(right[:, None] ^ right)
        near = (apart <= most) & _other_parts(rows)
        linked = near.any(axis=1)
        return [*zip(ids[linked].tolist(), _labels(near, ids)[linked].tolist())]

    rows = sketches.select("id", "length", "left", "right", F.explode("filters").alias("filter"))
    cells = into_cells(rows, ["filter", "length"], "id")
    found = _groups(cells, ["filter", "length"], ["id", "left", "right"], find, "id bigint, bucket bigint")
    return found.groupBy("id").agg(F.sort_array(F.collect_set("bucket")).alias("buckets"))


def _compare(rows: list[tuple], threshold: float) -> list[tuple[int, int, int]]:
    """For a cell's linked vectors: id, copies of the others linked here first, smallest id near.

    Rows are (low, high, part, id, copies, vector, earlier buckets). A pair that shares several
    buckets counts at the first of them only.
    """
    units = np.array([_unit(row[5]) for row in rows])
    near = (units @ units.T >= threshold) & _other_parts(rows)
    at = np.flatnonzero(near.any(axis=1))
    if not len(at):
        return []
    near = near[np.ix_(at, at)]
    numbers = {b: k for k, b in enumerate({b for i in at for b in rows[i][6]})}
    earlier = np.zeros((len(at), len(numbers)), np.float32)
    for row, i in zip(earlier, at):
        row[[numbers[b] for b in rows[i][6]]] = 1
    near &= earlier @ earlier.T == 0
    ids, copies = np.array([rows[i][3] for i in at]), np.array([rows[i][4] for i in at])
    linked = near.any(axis=1)
    return [*zip(ids[linked].tolist(), (near @ copies)[linked].tolist(), _labels(near, ids)[linked].tolist())]


def _links(classes: DataFrame, threshold: float) -> DataFrame:
    sketches = stored(_sketched(classes), "vector-sketches")
    candidates = stored(_candidates(sketches, threshold), "vector-buckets")
    rows = classes.join(candidates, "id").select("*", F.size("vector").alias("length"), F.posexplode("buckets").alias("place", "bucket"))
    rows = stored(rows.withColumn("earlier", F.slice("buckets", 1, F.col("place"))).drop("buckets", "place"), "vectors-to-compare")
    columns = ["id", "copies", "vector", "earlier"]
    return _groups(into_cells(rows, ["bucket", "length"], "id"), ["bucket", "length"], columns, lambda own: _compare(own, threshold), "a bigint, n bigint, b bigint")


def link_similar(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", threshold: float = THRESHOLD) -> DataFrame:
    """One row for each vector: key, n_links (other vectors linked directly), component_id
    (smallest key reachable, itself included) and kept (whether that is its own key).

    Equal vectors are compared once. `vectors` is read twice.
    """
    classes = stored(_classes(vectors, key, vector), "distinct-vectors")
    links = stored(_links(classes.select("id", "copies", "vector"), threshold), "vector-links")
    near = links.groupBy(F.col("a").alias("id")).agg(F.sum("n").alias("near"))
    groups = components(links.select("a", "b")).withColumnRenamed("component_id", "reached")
    of_class = classes.join(near, "id", "left").join(groups, "id", "left").select(
        "vector",
        (F.col("copies") - 1 + F.coalesce("near", F.lit(0))).alias("links"),
        F.coalesce("reached", "id").alias("component"),
    )
    own = vectors.select(F.col(key), F.col(vector).alias("vector"))
    return own.join(of_class, "vector", "left").select(
        key,
        F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component", key).alias("component_id"),
        F.col(key).eqNullSafe(F.coalesce("component", key)).alias("kept"),
    )
