"""How far chance alone could move a reported pay gap or attrition rate.

Each group's people are drawn anew many times, with replacement, and the figure is worked out for every
draw; the middle 95 % of these values are its range. Leavers are drawn as one number per draw. Pay is
drawn person by person in groups of up to LISTED people; in larger ones the mean of a draw follows a normal
distribution closely, so only their mean and spread are needed. No group is ever gathered beyond that.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DecimalType, StringType, StructField, StructType

from hrlens.functions.attributes import gender_is
from hrlens.operators.grouping import attrition_counts
from hrlens.plans.equity import gender_pay_gap_point_in_time, people_with_pay

DRAWS = 4000
LISTED = 1000
MIDDLE = 0.95
RANGES = StructType(
    [StructField(name, StringType()) for name in ("report_name", "group_1", "group_2")]
    + [StructField(name, DecimalType(12, 2)) for name in ("value", "low", "high")]
)


def _mean_pay(draw: np.random.Generator, group: dict) -> np.ndarray:
    """The mean pay of each draw of a group's people."""
    if group["amounts"]:
        return draw.choice(sorted(group["amounts"]), (DRAWS, group["people"])).mean(axis=1)
    return draw.normal(group["mean"], group["spread"] / np.sqrt(group["people"]), DRAWS)


def _range(row: dict) -> tuple[Decimal | None, Decimal | None]:
    """The ends of the middle values, rounded half away from zero as in the reports."""
    if row["value"] is None:
        return None, None
    draw = np.random.default_rng(zlib.crc32(repr([row[k] for k in RANGES.names[:3]]).encode()))  # reruns agree
    if row["people"]:
        values = 100 * draw.binomial(row["people"], row["leavers"] / row["people"], DRAWS) / row["people"]
    else:
        men, women = _mean_pay(draw, row["men"]), _mean_pay(draw, row["women"])
        values = 100 * (men - women)[men != 0] / men[men != 0]
    hundredths = np.sort(np.sign(values) * np.floor(np.abs(values) * 100 + 0.5 + 1e-7))  # a tie may lie just below
    outside = int(len(hundredths) * (1 - MIDDLE) / 2)
    return tuple(Decimal(int(hundredths[i])).scaleb(-2) for i in (outside, -1 - outside))


def _pay_of(people: DataFrame, gender: str) -> DataFrame:
    """Per group: number, mean and spread of known pay, and the amounts themselves if they are few."""
    paid = people.where(gender_is(F.col("gender"), gender) & F.col("salary_amount").isNotNull())
    paid = paid.select(F.struct("job_level", "department_name").alias("group"), F.col("salary_amount").cast("double").alias("pay"))
    sizes = paid.groupBy("group").agg(F.count("pay").alias("people"), F.avg("pay").alias("mean"), F.stddev_pop("pay").alias("spread"))
    few = paid.join(sizes.where(F.col("people") <= LISTED).select("group"), "group").groupBy("group").agg(F.collect_list("pay").alias("amounts"))
    return sizes.join(few, "group", "left").select("group", F.struct("people", "mean", "spread", "amounts").alias(gender))


def report_error_ranges(employees: DataFrame, departments: DataFrame, salaries: DataFrame, as_of) -> DataFrame:
    """Each figure of the two per-person reports with the range that chance alone explains."""
    people = people_with_pay(salaries, employees, departments, as_of)
    gaps = gender_pay_gap_point_in_time(salaries, employees, departments, as_of).select(
        F.struct("job_level", "department_name").alias("group"), F.col("gender_pay_gap_percent").alias("value")
    )
    gaps = gaps.join(_pay_of(people, "male"), "group", "left").join(_pay_of(people, "female"), "group", "left").select(
        F.lit("gender_pay_gap_point_in_time").alias("report_name"), F.col("group.job_level").alias("group_1"),
        F.col("group.department_name").alias("group_2"), "value", F.col("male").alias("men"), F.col("female").alias("women"),
    )
    rates = attrition_counts(employees, ["ethnicity", "gender"], "people", "leavers", "value").where("people >= 3").select(
        F.lit("intersectionality_per_employee").alias("report_name"), F.col("ethnicity").alias("group_1"), F.col("gender").alias("group_2"), "value", "people", "leavers"
    )

    def ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [{name: row[name] for name in RANGES.names[:4]} | dict(zip(("low", "high"), _range(row))) for row in batch.to_pylist()]
            yield pa.RecordBatch.from_pylist(rows, to_arrow_schema(RANGES))

    return gaps.unionByName(rates, allowMissingColumns=True).mapInArrow(ranges, RANGES)
