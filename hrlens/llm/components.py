"""Groups of linked rows, and the division of buckets into cells of bounded size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hrlens.llm.storage import stored

#: Rows of one bucket that a task holds against as many others.
CELL_ROWS = 2000


class Groups:
    """Disjoint groups of numbers, each known by its smallest."""

    def __init__(self):
        self.parent: dict[int, int] = {}

    def root(self, x: int) -> int:
        path = []
        while (up := self.parent.get(x, x)) != x:
            path.append(x)
            x = up
        for passed in path:
            self.parent[passed] = x
        return x

    def join(self, x: int, y: int) -> bool:
        """Whether x and y were in two groups until now."""
        x, y = sorted((self.root(x), self.root(y)))
        self.parent[y] = x
        return x != y


def into_cells(rows: DataFrame, bucket: list[str], key: str) -> DataFrame:
    """Divide each bucket of more than CELL_ROWS rows into parts, and give each pair of parts a
    cell. Adds part, low and high: a row is in the cells (low, high) that its part belongs to.

    Any two rows of a bucket meet in a cell, and no cell has more than about two parts of rows.
    `rows` is read twice.
    """
    large = rows.groupBy(*bucket).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > CELL_ROWS)
    parts = F.coalesce(F.ceil(F.col("n") / CELL_ROWS), F.lit(1))
    return (
        rows.join(large, bucket, "left")
        .withColumn("part", F.pmod(F.xxhash64(key), parts))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)))
        .withColumns({"low": F.least("part", "other"), "high": F.greatest("part", "other")})
        .drop("n", "other")
    )


def components(links: DataFrame) -> DataFrame:
    """The smallest number that each linked number reaches: columns id and component_id.

    `links` has columns a and b. In every round each number hands its larger neighbours, then
    its smaller ones, to the smallest number beside it. That halves the way to the smallest
    about every second round and never adds links. Numbers without links don't appear.
    """
    edges = stored(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while before != (before := edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()):
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        larger = stored(larger, "links")
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = larger.join(least, "a").where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        edges = stored(smaller.unionByName(least.select("a", F.col("least").alias("b"))).distinct(), "links")
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component_id")).unionByName(
        edges.select(F.col("b").alias("id"), F.col("b").alias("component_id")).distinct()
    )
