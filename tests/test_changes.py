"""The change feed: batch application, history intervals and the streaming upsert."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import functions as F
from hrlens.schemas import EMPLOYEE_CHANGES, EMPLOYEES
from hrlens.sources.tables import new_work_folder, read_table
from hrlens.streaming import feeds
from tests.helpers import assert_same_rows, spark_rows

T = dt.datetime


def _people(spark):
    return spark.createDataFrame(
        [
            (1, "Ada", "L", "Female", None, 40, dt.date(2020, 1, 1), None, None, 10, 5, "Engineer", "Oslo"),
            (2, "Bo", "K", "Male", None, 30, dt.date(2021, 1, 1), dt.date(2024, 1, 1), "Other", 10, 1, "Analyst", "Rome"),
            (3, "Cy", "M", "Male", None, 50, dt.date(2019, 1, 1), None, None, 20, 1, "Manager", "Rome"),
        ],
        EMPLOYEES,
    )


def _feed(spark):
    # Made-up change events: a redelivered copy, a late event and a tie on changed_at.
    rows = [
        (100, 1, T(2024, 1, 1), T(2024, 1, 1), "transfer", 20, None, None, None, None, None),
        (100, 1, T(2024, 1, 1), T(2024, 1, 1), "transfer", 20, None, None, None, None, None),
        (101, 1, T(2024, 3, 1), T(2024, 3, 2), "TITLE ", None, None, "Lead Engineer", None, None, None),
        (102, 1, T(2024, 2, 1), T(2024, 6, 1), "title", None, None, "Old title", None, None, None),
        (103, 2, T(2024, 5, 1), T(2024, 5, 1), "rehire", None, None, None, None, None, None),
        (104, 3, T(2024, 5, 1), T(2024, 5, 1), "location", None, None, None, "Paris", None, None),
        (105, 3, T(2024, 5, 1), T(2024, 5, 1), "location", None, None, None, None, None, None),
        (106, 9, T(2024, 5, 1), T(2024, 5, 1), "terminate", None, None, None, None, dt.date(2024, 5, 1), "Other"),
        (107, 3, T(2024, 7, 1), T(2024, 7, 3), "terminate", None, None, None, None, dt.date(2024, 7, 1), "Layoff"),
    ]
    return spark.createDataFrame(rows, EMPLOYEE_CHANGES)


def test_stream_exit_counts(spark, small):
    work = new_work_folder(spark, "exit-counts-test")
    queries = feeds.exit_counts_by_month(
        spark, feeds.table_pattern(small, "attrition_data"), f"{work}/checkpoint", f"{work}/counts")
    feeds.run_to_end(queries)
    streamed = feeds.read_exit_counts(spark, f"{work}/counts")
    exits = read_table(spark, small, "attrition_data")
    expected = exits.groupBy(F.trunc("termination_date", "month").alias("exit_month"), "termination_reason").agg(
        F.count_distinct("attrition_id").alias("exits"), F.count_distinct("employee_id").alias("employees"))
    assert_same_rows(spark_rows(streamed), spark_rows(expected))
