"""What late changes did to headcounts that had already been reported.

A month's headcount is first taken from the events that had arrived by its end. Later arrivals
correct it. Both views come from one pass over the change feed: an event joins the corrected view in
the month it happened, and the first one in the month it had also arrived. Each person's state is a
few spans of months, and a span adds one person where it begins and takes one away where it ends. No
table is rebuilt for any month.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hrlens.operators.changes import dedupe_change_feed

DAY = 86_400_000_000  # microseconds


def _utc_day(time: Column) -> Column:
    return F.date_from_unix_date(F.floor(F.unix_micros(time) / DAY).cast("int"))


def _month_number(month: str) -> int:
    first = dt.date.fromisoformat(f"{month}-01")
    return 12 * first.year + first.month


def headcount_restatements(employees: DataFrame, changes: DataFrame, start: str, end: str) -> DataFrame:
    """Headcount per month end and department as first known and as known now, from month `start`
    to month `end` (such as 2026-06). People without a department are a group."""
    first_month = _month_number(start)
    n = _month_number(end) - first_month + 1  # months are numbered from 0; n is after the last
    clamped = lambda number: F.least(F.greatest(number, F.lit(0)), F.lit(n))
    month = lambda day: clamped(12 * F.year(day) + F.month(day) - first_month)

    kind, order = F.col("change_type"), ["changed_at", "change_id"]
    happened, arrived = _utc_day(F.col("changed_at")), _utc_day(F.greatest("changed_at", "received_at"))
    moved = F.when(kind == "transfer", F.struct(*order, F.col("new_department_id").alias("value")))
    gone_on = F.when(kind == "terminate", F.col("new_termination_date"))
    gone = F.when(kind.isin("terminate", "rehire"), F.struct(*order, gone_on.alias("value")))
    views = F.array(*(F.struct(F.lit(late).alias("now"), month(day).alias("since")) for late, day in ((False, arrived), (True, happened))))
    latest = (
        dedupe_change_feed(changes)
        .where(kind.isin("transfer", "terminate", "rehire"))
        .select("employee_id", moved.alias("moved"), gone.alias("gone"), F.inline(views))
        .groupBy("employee_id", "now", "since")
        .agg(F.max("moved").alias("moved"), F.max("gone").alias("gone"))
    )
    in_order = Window.partitionBy("employee_id", "now").orderBy("since")  # a row a month at most
    so_far = in_order.rowsBetween(Window.unboundedPreceding, 0)
    own = F.struct("since", "until", "moved", "gone")
    before = F.struct(F.lit(0).alias("since"), F.col("since").alias("until"), *(F.lit(None).cast(latest.schema[x].dataType).alias(x) for x in ("moved", "gone")))
    spans = latest.select(
        "employee_id",
        "now",
        "since",
        F.coalesce(F.lead("since").over(in_order), F.lit(n)).alias("until"),
        F.max("moved").over(so_far).alias("moved"),
        F.max("gone").over(so_far).alias("gone"),
        F.row_number().over(in_order).alias("place"),
    ).select("employee_id", "now", F.inline(F.when(F.col("place") == 1, F.array(before, own)).otherwise(F.array(own))))

    left_on = F.when(F.col("gone").isNull(), F.col("termination_date")).otherwise(F.col("gone.value"))
    department = F.when(F.col("moved").isNull(), F.col("department_id")).otherwise(F.col("moved.value"))
    present = (
        employees.where(F.col("hire_date").isNotNull())
        .select("employee_id", "department_id", "hire_date", "termination_date")
        .join(spans, "employee_id", "left")
        .select(
            department.alias("department_id"),
            "now",  # null for people without events, who are in both views
            F.greatest(F.coalesce("since", F.lit(0)), month(F.col("hire_date"))).alias("since"),
            F.least(F.coalesce("until", F.lit(n)), F.when(left_on.isNull(), n).otherwise(month(left_on))).alias("until"),
        )
        .where("since < until")
    )
    steps = F.array(F.struct(F.col("since").alias("month"), F.lit(1).alias("by")), F.struct(F.col("until").alias("month"), F.lit(-1).alias("by")))
    counted = lambda late: F.sum(F.when(F.coalesce(F.col("now"), F.lit(late)) == late, F.col("by")).otherwise(0))
    of_department = Window.partitionBy("department_id").orderBy("month")
    total = lambda name: F.sum(name).over(of_department.rowsBetween(Window.unboundedPreceding, 0)).alias(name)
    return (
        present.select("department_id", "now", F.inline(steps))
        .groupBy("department_id", "month")
        .agg(counted(False).alias("first_known"), counted(True).alias("known_now"))
        .select("department_id", "month", total("first_known"), total("known_now"), F.lead("month").over(of_department).alias("next"))
        .where("first_known > 0 OR known_now > 0")
        .withColumn("month", F.explode(F.sequence("month", F.col("next") - 1)))
        .select(
            F.last_day(F.add_months(F.lit(dt.date.fromisoformat(f"{start}-01")), F.col("month"))).alias("month_end"),
            "department_id",
            "first_known",
            "known_now",
            (F.col("known_now") - F.col("first_known")).alias("correction"),
        )
    )
