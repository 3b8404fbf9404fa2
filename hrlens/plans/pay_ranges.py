"""Pay held against the ranges issued for each job level and department."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hrlens.functions.attributes import date_lit, job_level
from hrlens.functions.numeric import pct
from hrlens.operators.grouping import count_where
from hrlens.operators.history import salary_as_of


def salary_band_compliance(employees: DataFrame, salaries: DataFrame, ranges: DataFrame, as_of) -> DataFrame:
    """People paid below, above and outside the range of their department and job level.

    The range issued last applies. Where it lacks a bound or has them swapped, and where none was
    issued, the three counts are NULL.
    """
    day = date_lit(as_of)
    employed = (F.col("hire_date") <= day) & (F.col("termination_date").isNull() | (F.col("termination_date") > day))
    pay = salary_as_of(salaries, as_of).where(F.col("salary_amount").isNotNull()).select("employee_id", "salary_amount")
    people = (
        employees.where(employed)
        .select("employee_id", "department_id", job_level(F.col("job_title")).alias("job_level"))
        .join(pay, "employee_id")
        .withColumn("level", F.lower("job_level"))
    )
    low, high = F.col("range.minimum_amount"), F.col("range.maximum_amount")
    latest = (
        ranges.groupBy("department_id", F.lower(F.trim("job_level")).alias("level"))
        .agg(F.max_by(F.struct("minimum_amount", "maximum_amount"), "pay_range_id").alias("range"))
        .where(low <= high)
    )
    below, above = F.col("salary_amount") < low, F.col("salary_amount") > high
    counted = people.join(latest, ["department_id", "level"], "left").groupBy("department_id", "job_level").agg(
        F.count(F.lit(1)).alias("people"),
        F.count("range").alias("ranged"),
        count_where(below).alias("below"),
        count_where(above).alias("above"),
    )
    has_range = F.col("ranged") > 0
    return counted.select(
        "department_id",
        "job_level",
        "people",
        F.when(has_range, F.col("below")).alias("below_range"),
        F.when(has_range, F.col("above")).alias("above_range"),
        F.when(has_range, pct(F.col("below") + F.col("above"), F.col("people"))).alias("outside_pct"),
    )
