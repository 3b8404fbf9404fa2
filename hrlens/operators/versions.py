"""What changed between two versions of a table without a key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def count_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """One row: row_count (rows after), new_rows and gone_rows.

    Rows are equal when all columns are, NULL equal to NULL. Of rows that are repeated, as many
    are new or gone as their number grew or fell.
    """
    both = after.withColumn("_side", F.lit(1)).unionByName(before.withColumn("_side", F.lit(-1)))
    grown = both.groupBy(*after.columns).agg(F.sum("_side").alias("_more"), F.sum(F.greatest("_side", F.lit(0))).alias("_after"))
    total = lambda column: F.coalesce(F.sum(column), F.lit(0)).cast("long")
    return grown.agg(
        total(F.col("_after")).alias("row_count"),
        total(F.greatest("_more", F.lit(0))).alias("new_rows"),
        total(F.greatest(-F.col("_more"), F.lit(0))).alias("gone_rows"),
    )
