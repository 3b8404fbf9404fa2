"""When people leave: after a change of manager, and after their last review."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hrlens.functions.attributes import date_lit
from hrlens.functions.numeric import exact_mean, pct
from hrlens.operators.changes import dedupe_change_feed
from hrlens.operators.grouping import count_where


def manager_change_attrition(employees: DataFrame, feed: DataFrame, as_of) -> DataFrame:
    """Share of manager changes after which the person left within twelve months.

    A change counts once its twelve months are over at as_of, if the person was still employed on
    its day. Each change of a person counts. One row, with a NULL rate if there are no changes.
    """
    day = F.date_from_unix_date(F.floor(F.unix_seconds("changed_at") / 86400).cast("int"))  # in UTC
    changes = (
        dedupe_change_feed(feed)
        .where(F.lower(F.trim("change_type")) == "manager")
        .select("employee_id", day.alias("day"), F.add_months(day, 12).alias("end"))
        .where(F.col("end") <= date_lit(as_of))
    )
    left = F.col("termination_date")
    return (
        changes.join(employees.select("employee_id", "termination_date"), "employee_id")
        .where(left.isNull() | (left >= F.col("day")))
        .agg(F.count(F.lit(1)).alias("manager_changes"), count_where(left <= F.col("end")).alias("left_within_12m"))
        .withColumn("leaving_rate_pct", pct(F.col("left_within_12m"), F.col("manager_changes")))
    )


def review_to_exit_lag(employees: DataFrame, reviews: DataFrame) -> DataFrame:
    """Days from a leaver's last review to the exit, by that review's rating.

    Leavers without a review on or before their last day don't appear. The band of a review
    without a rating is NULL.
    """
    leavers = employees.where(F.col("termination_date").isNotNull()).select("employee_id", "termination_date")
    last = (
        reviews.join(leavers, "employee_id")
        .where(F.col("review_date") <= F.col("termination_date"))
        .groupBy("employee_id", "termination_date")
        .agg(F.max_by(F.struct("review_date", "rating"), F.struct("review_date", "review_id")).alias("last"))
    )
    rating = F.col("last.rating")
    band = F.when(rating >= 4.5, "4.5 and above").when(rating >= 4.0, "4.0 to 4.49").when(rating < 4.0, "below 4.0")
    lags = last.select(band.alias("rating_band"), F.datediff("termination_date", "last.review_date").alias("lag"))
    return lags.groupBy("rating_band").agg(
        F.count(F.lit(1)).alias("leavers"),
        exact_mean(F.sum("lag"), F.count("lag"), 0, 1, 12).alias("mean_days"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY lag)").cast("int").alias("median_days"),
        F.max("lag").alias("max_days"),
    )
