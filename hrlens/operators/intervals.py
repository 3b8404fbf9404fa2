"""Overlap search over date intervals without comparing every pair of rows.

Intervals are [start, end) on calendar days; a NULL end is open. Two rows of
the same group overlap when a.start < b.end and b.start < a.end. For every row
we want the smallest id of another overlapping row of its group.

Comparing all pairs of a group costs the square of its size. That is the cheapest way for the few
rows of most groups, but breaks when one group holds a large share of the rows. In larger groups,
days are numbered and cut into dyadic blocks (2^k days at level k). For two non-empty intervals, one
overlaps the other exactly when the start of one lies inside the other, so:

- starts inside a row's interval: each start lies in one block per level, and
  each interval splits into at most two whole blocks per level (its canonical
  decomposition). Per (group, level, block) the two smallest distinct ids of
  the starts are kept.
- intervals around a row's start: each interval is stored under its canonical
  blocks; the row's start looks up the one block per level that holds it.

Both are aggregations and equi-joins on (group, level, block), so the work is
about (rows x levels) and a hot group is reduced map-side.

An empty or inverted interval (end <= start) can only overlap a non-empty one,
which must start before its end and end after its start. Both conditions hold in
exactly one pair of blocks: one of start days, one of end days counted
backwards. Groups that have such intervals are looked up by these pairs, which
costs (rows x levels x levels) for them and compares no two rows.

Groups without any overlap are found first, from neighbouring rows, and left out.

All joins sort both sides. A row's blocks take many times the space of the row, which Spark doesn't
foresee: it would broadcast them, and they'd have to fit into the driver's memory.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from hrlens.operators.neighbours import with_neighbour
from hrlens.sources.tables import new_work_folder, write_snapshot

# Days are counted from 0001-01-01 (1970-01-01 is day 719162); an open end sits after 9999-12-31.
EPOCH_DAY = 719_162
OPEN_END = 3_652_100
PAIRED_ROWS = 100  # up to here, comparing a group's rows costs less than spreading them over blocks


def day_number(c: Column) -> Column:
    return F.unix_date(c).cast(LongType()) + F.lit(EPOCH_DAY)


def _at_levels(levels: int, blocks) -> Column:
    """The non-NULL blocks among those that `blocks` gives for each level."""
    every = F.flatten(F.transform(F.sequence(F.lit(0), F.lit(levels)), lambda k: F.array(*blocks(k))))
    return F.filter(every, lambda b: b.isNotNull())


def _block(level: Column, number: Column) -> Column:
    return F.struct(level.alias("level"), number.alias("block"))


def _shifted(day: Column, level: Column) -> Column:
    return F.call_function("shiftright", day, level)


def _blocks_of_interval(lo: Column, hi: Column, levels: int) -> Column:
    """Canonical dyadic blocks of [lo, hi): at most two per level, those without their sibling."""

    def blocks(k: Column) -> list[Column]:
        first, after = _shifted(lo - 1, k) + 1, _shifted(hi, k)  # whole blocks inside
        return [
            F.when((first < after) & (first % 2 == 1), _block(k, first)),
            F.when((first < after) & (after % 2 == 1), _block(k, after - 1)),
        ]

    return _at_levels(levels, blocks)


def _blocks_of_point(p: Column, levels: int) -> Column:
    """The block holding day p at every level."""
    return _at_levels(levels, lambda k: [_block(k, _shifted(p, k))])


def _blocks_below(n: Column, levels: int) -> Column:
    """Blocks that together hold the days 0 to n - 1: one for each bit set in n."""
    return _at_levels(levels, lambda k: [F.when(_shifted(n, k) % 2 == 1, _block(k, _shifted(n, k) - 1))])


def _pairs(starts: Column, ends: Column) -> Column:
    """Every block of starts with every block of ends, each pair as one (level, block)."""
    both = lambda a, b: F.struct(
        (a["level"] * 32 + b["level"]).alias("level"), (a["block"] * (1 << 32) + b["block"]).alias("block")
    )
    return F.flatten(F.transform(starts, lambda a: F.transform(ends, lambda b: both(a, b))))


def _two_smallest(entries: DataFrame, keys: list[str]) -> DataFrame:
    """Per key: the smallest id and the smallest id above it."""
    first = entries.groupBy(*keys).agg(F.min("_id").alias("_m1"))
    second = (
        entries.join(first.hint("merge"), keys)
        .where(F.col("_id") > F.col("_m1"))
        .groupBy(*keys)
        .agg(F.min("_id").alias("_m2"))
    )
    return first.join(second.hint("merge"), keys, "left")


def _nearest_other(queries: DataFrame, table: DataFrame, keys: list[str]) -> DataFrame:
    """For each query row (_row, _id, keys), the smallest id in its cells that is not its own."""
    found = queries.join(table.hint("merge"), keys).select(
        "_row", F.when(F.col("_m1") != F.col("_id"), F.col("_m1")).otherwise(F.col("_m2")).alias("_other")
    )
    return found.where(F.col("_other").isNotNull())


def _dyadic(base: DataFrame, levels: int) -> DataFrame:
    """Overlapping partners through dyadic day blocks. Days are numbered from 0 to 2^levels - 1."""
    proper = base.where(F.col("_lo") < F.col("_hi"))
    keys = ["_g", "_level", "_block"]

    def cells(df: DataFrame, blocks: Column) -> DataFrame:
        return df.select("_row", "_id", "_g", F.explode(blocks).alias("_b")).select(
            "_row", "_id", "_g", F.col("_b.level").alias("_level"), F.col("_b.block").alias("_block")
        )

    points = cells(proper, _blocks_of_point(F.col("_lo"), levels))
    spans = cells(proper, _blocks_of_interval(F.col("_lo"), F.col("_hi"), levels))
    starts_inside = _nearest_other(spans, _two_smallest(points, keys), keys)
    spans_around = _nearest_other(points, _two_smallest(spans, keys), keys)

    backwards = lambda day: F.lit(1 << levels) - day
    odd = base.where(F.col("_lo") >= F.col("_hi"))
    beside_odd = proper.join(odd.select("_g").hint("merge"), "_g", "left_semi")
    around = cells(beside_odd, _pairs(_blocks_of_point(F.col("_lo"), levels), _blocks_of_point(backwards(F.col("_hi")), levels)))
    within = cells(odd, _pairs(_blocks_below(F.col("_hi"), levels), _blocks_below(backwards(F.col("_lo")), levels)))
    return (
        starts_inside.unionByName(spans_around)
        .unionByName(_nearest_other(within, _two_smallest(around, keys), keys))
        .unionByName(_nearest_other(around, _two_smallest(within, keys), keys))
    )


def _with_overlaps(base: DataFrame) -> DataFrame:
    """The rows of groups in which intervals overlap, or end before they start.

    If any two non-empty intervals of a group overlap, so do two that are neighbours by start.
    """
    beside = with_neighbour(base, "_g", F.call_function("div", "_lo", F.lit(366)), ["_lo"], ["_hi"], "_before")
    overlapping = beside.where((F.col("_lo") >= F.col("_hi")) | (F.col("_lo") < F.col("_before._hi")))
    return base.join(overlapping.select("_g").hint("merge"), "_g", "left_semi")


def _paired(base: DataFrame) -> DataFrame:
    """Overlapping partners by comparing the rows of each group."""
    others = base.select("_g", F.col("_id").alias("_other"), F.col("_lo").alias("_from"), F.col("_hi").alias("_to"))
    return base.join(others.hint("merge"), "_g").where("_id != _other AND _lo < _to AND _from < _hi").select("_id", "_g", "_other")


def _through_blocks(base: DataFrame) -> DataFrame:
    """Overlapping partners through dyadic day blocks.

    Every end is capped at one day after the latest start, which keeps every overlap (all starts lie
    before the cap) and keeps open intervals short.
    """
    cap = base.select(F.max("_lo") + F.lit(1)).scalar()
    capped = base.withColumns({"_hi": F.least("_hi", cap), "_row": F.struct("_id", "_g")})
    found = write_snapshot(_with_overlaps(capped), new_work_folder(base.sparkSession, "overlapping_intervals"))
    first, last = found.agg(F.min(F.least("_lo", "_hi")), F.max(F.greatest("_lo", "_hi"))).first()
    first, last = first or 0, last or 0
    found = found.withColumns({"_lo": F.col("_lo") - first, "_hi": F.col("_hi") - first})
    return _dyadic(found, (last - first).bit_length()).select("_row._id", "_row._g", "_other")


def smallest_overlapping(rows: DataFrame, group: str, row_id: str, start: str, end: str) -> DataFrame:
    """Rows that overlap another row of their group, with the smallest such other id.

    `rows` needs non-NULL group and start. Rows sharing an id never count as
    each other's partner. Returns (row_id, group, other_id) once per distinct
    (row_id, group).
    """
    spark = rows.sparkSession
    hi = F.coalesce(day_number(F.col(end)), F.lit(OPEN_END))
    base = rows.select(F.col(row_id).alias("_id"), F.col(group).alias("_g"), day_number(F.col(start)).alias("_lo"), hi.alias("_hi"))
    large = base.groupBy("_g").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > PAIRED_ROWS).select("_g")
    large = write_snapshot(large, new_work_folder(spark, "large_groups"))
    if large.isEmpty():
        found = _paired(base)
    else:  # small groups are written first, so that no large one is sorted with them in one task
        small = write_snapshot(base.join(large.hint("merge"), "_g", "left_anti"), new_work_folder(spark, "small_groups"))
        found = _paired(small).unionByName(_through_blocks(base.join(large.hint("merge"), "_g", "left_semi")))
    return found.groupBy("_id", "_g").agg(F.min("_other").alias("other_id")).select(
        F.col("_id").alias(row_id), F.col("_g").alias(group), "other_id"
    )


def longest_runs(rows: DataFrame, group: str, start: str, end: str, value: Column) -> DataFrame:
    """The greatest `value` in force on each day, as runs of days on which it stays the same.

    Rows hold [start, end) and a NULL end is open; 9999-12-31 counts as open, too. The value in force
    changes only where some row starts or ends. There, it is that of a row that starts, or, in groups
    with overlaps, of any row around the day. Each row of such groups lies under its dyadic blocks, and
    each such day looks up the blocks that hold it, so no two rows of a group are compared and a block
    that many rows cover keeps only the greatest. Returns _group (a struct of the group), day,
    until (the day after the run, NULL if open) and value. Days without a row are in no run.
    """
    levels, last = 22, 3_652_058  # the day number of 9999-12-31
    own = F.struct(F.col(group)).alias("_g")  # a NULL group is one like any other
    lo, hi = day_number(F.col(start)), F.least(F.coalesce(day_number(F.col(end)), F.lit(last)), F.lit(last))
    spans = rows.select(own, lo.alias("_lo"), hi.alias("_hi"), value.alias("_value")).where("_lo < _hi")
    nothing = F.when(F.lit(False), F.col("_value"))
    edges = F.inline(F.array(F.struct(F.col("_lo").alias("_day"), "_value"), F.struct(F.col("_hi").alias("_day"), nothing.alias("_value"))))

    mixed = write_snapshot(_with_overlaps(spans), new_work_folder(rows.sparkSession, "overlapping_values"))
    days = mixed.select("_g", F.explode(F.array("_lo", "_hi")).alias("_day")).distinct()
    covering = mixed.select("_g", F.explode(_blocks_of_interval(F.col("_lo"), F.col("_hi"), levels)).alias("_b"), "_value")
    greatest = covering.groupBy("_g", "_b").agg(F.max("_value").alias("_value"))
    asked = days.select("_g", "_day", F.explode(_blocks_of_point(F.col("_day"), levels)).alias("_b"))
    around = asked.join(greatest.hint("merge"), ["_g", "_b"]).select("_g", "_day", "_value")
    in_force = spans.select("_g", edges).unionByName(around).groupBy("_g", "_day").agg(F.max("_value").alias("_value"))

    spark, year = rows.sparkSession, F.call_function("div", "_day", F.lit(366))
    changes = with_neighbour(write_snapshot(in_force, new_work_folder(spark, "values_in_force")), "_g", year, ["_day"], ["_value"], "_before")
    changes = changes.where(~F.col("_value").eqNullSafe(F.col("_before._value"))).select("_g", "_day", "_value")
    runs = with_neighbour(write_snapshot(changes, new_work_folder(spark, "value_changes")), "_g", year, ["_day"], ["_day"], "_next", following=True)
    date = lambda day: F.date_from_unix_date((day - EPOCH_DAY).cast("int"))
    until = F.when(F.col("_next._day") < last, date(F.col("_next._day")))
    return runs.where("_value IS NOT NULL").select(
        F.col("_g").alias("_group"), date(F.col("_day")).alias("day"), until.alias("until"), F.col("_value").alias("value")
    )
