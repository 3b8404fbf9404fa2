"""Grouping helpers: top value per group and attrition counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hrlens.functions.numeric import pct


def most_frequent(df: DataFrame, keys: list[str], value: str, alias: str) -> DataFrame:
    """The commonest `value` per group of `keys`, NULL counted as a value.

    Ties go to the higher count, then the smaller value, NULL last. Built as two
    partial aggregations (counts per key and value, then a min_by per key), so a
    key holding a large share of the rows never lands whole in one task.
    """
    counts = df.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_n"))
    order = F.struct((-F.col("_n")).alias("n"), F.col(value).isNull().alias("null_last"), F.col(value).alias("v"))
    return counts.groupBy(*keys).agg(F.min_by(F.col(value), order).alias(alias))


def count_where(cond: Column) -> Column:
    """Rows where cond is true; 0 on empty input."""
    return F.count(F.when(cond, F.lit(1)))


def attrition_counts(df: DataFrame, keys: list[str], total: str, terminated: str, rate: str) -> DataFrame:
    """Rows, rows with a termination date and their rate, per group."""
    return (
        df.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias(total), count_where(F.col("termination_date").isNotNull()).alias(terminated))
        .withColumn(rate, pct(F.col(terminated), F.col(total)))
    )
