"""Lines of links: each id names one next id, and following the links ends somewhere or goes round.

Every step looks up how far the id at the end of a line has come itself, which doubles the length of
all lines. A line of 5,000 links takes 13 steps, and no row ever grows. Each step is
checkpointed to the shared checkpoint folder. Both sides of the joins hold up to one row for each id,
so they are sorted and never broadcast through the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hrlens.sources.tables import ensure_checkpoint_dir


def line_ends(links: DataFrame) -> DataFrame:
    """Where each line ends and after how many links: columns id, end, steps.

    `links` has columns id and next, where next is NULL or one of the ids. Lines that run into a
    loop have no end: both columns are NULL.
    """
    ensure_checkpoint_dir(links.sparkSession)
    moving = F.col("next").isNotNull()
    lines = links.select("id", F.coalesce("next", "id").alias("end"), moving.cast("long").alias("steps"), moving.alias("open")).checkpoint()
    before = 0
    # Ids further from the end are open for longer, so a step that closes none leaves loops only.
    while (now := lines.where("open").count()) != before:
        before = now
        ahead = lines.select(F.col("id").alias("end"), F.col("end").alias("_end"), F.col("steps").alias("_steps"), F.col("open").alias("_open"))
        longer = lines.where("open").join(ahead.hint("merge"), "end").select(
            "id", F.col("_end").alias("end"), (F.col("steps") + F.col("_steps")).alias("steps"), F.col("_open").alias("open")
        )
        lines = lines.where("NOT open").unionByName(longer).checkpoint()
    return lines.select("id", *[F.when(~F.col("open"), F.col(c)).alias(c) for c in ("end", "steps")])


def loops(links: DataFrame) -> DataFrame:
    """The ids on loops, with the loop's smallest id and length: columns id, loop, length.

    Every line of `links` must run into a loop. After enough steps all lines end on one, and each
    id has seen the whole of it.
    """
    ensure_checkpoint_dir(links.sparkSession)
    lines = links.select("id", F.col("next").alias("end"), F.col("id").alias("least")).checkpoint()
    before = None
    while before != (before := lines.agg(F.count_distinct("end"), F.sum(F.col("least").cast("decimal(38,0)"))).first()):
        ahead = lines.select(F.col("id").alias("end"), F.col("end").alias("_end"), F.col("least").alias("_least"))
        lines = lines.join(ahead.hint("merge"), "end").select("id", F.col("_end").alias("end"), F.least("least", "_least").alias("least")).checkpoint()
    members = lines.join(lines.select(F.col("end").alias("id")).distinct().hint("merge"), "id").select("id", F.col("least").alias("loop"))
    return members.join(members.groupBy("loop").agg(F.count(F.lit(1)).alias("length")), "loop").select("id", "loop", "length")


def totals_behind(links: DataFrame, values: list[str]) -> DataFrame:
    """For each id, the sums of `values` over itself and all ids whose lines pass it.

    `links` has columns id, next and the values, and no loops.
    """
    ensure_checkpoint_dir(links.sparkSession)
    sums = links.select("id", "next", *values).checkpoint()
    while not sums.where("next IS NOT NULL").isEmpty():
        handed = sums.where("next IS NOT NULL").groupBy(F.col("next").alias("id")).agg(*[F.sum(v).alias(f"_{v}") for v in values])
        ahead = sums.where("next IS NOT NULL").select(F.col("id").alias("next"), F.col("next").alias("_next"))
        sums = (
            sums.join(handed.hint("merge"), "id", "left")
            .join(ahead.hint("merge"), "next", "left")
            .select("id", F.col("_next").alias("next"), *[(F.col(v) + F.coalesce(f"_{v}", F.lit(0))).alias(v) for v in values])
            .checkpoint()
        )
    return sums.drop("next")
