"""Pay and review history summaries per employee."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from hrlens.functions.attributes import date_lit, job_level, years_before
from hrlens.functions.numeric import exact_mean
from hrlens.operators.intervals import longest_runs


def salary_as_of(salaries: DataFrame, on) -> DataFrame:
    """The pay row in force for each employee on a date.

    A row is in force when it started on or before `on` and its end is NULL or
    after `on`. The latest start wins, then the highest salary_id.
    """
    in_force = salaries.where(
        (F.col("effective_date") <= date_lit(on)) & (F.col("end_date").isNull() | (F.col("end_date") > date_lit(on)))
    )
    latest = F.max(F.struct("effective_date", "salary_id", "salary_amount", "end_date")).alias("row")
    return in_force.groupBy("employee_id").agg(latest).select(
        "employee_id", "row.salary_id", "row.salary_amount", "row.effective_date", "row.end_date"
    )


def clean_pay_history(salaries: DataFrame) -> DataFrame:
    """Pay per person without overlaps or repeats: the pay row in force on each day, as runs of days.

    A row that another interrupts has a run before and one after it.
    """
    pay = F.struct("effective_date", "salary_id", "salary_amount")
    return longest_runs(salaries, "employee_id", "effective_date", "end_date", pay).select(
        "_group.employee_id", F.col("day").alias("valid_from"), F.col("until").alias("valid_to"), "value.salary_id", "value.salary_amount"
    )


def salary_history(salaries: DataFrame, as_of) -> DataFrame:
    """Highest pay with a start in the last two years, in the last year, and ever."""
    amount = F.col("salary_amount")
    start = F.col("effective_date")
    return salaries.groupBy("employee_id").agg(
        F.max(F.when(start >= years_before(as_of, 2), amount)).alias("salary_2y_ago"),
        F.max(F.when(start >= years_before(as_of, 1), amount)).alias("salary_1y_ago"),
        F.max(amount).alias("current_salary"),
    )


def performance_history(reviews: DataFrame) -> DataFrame:
    """Mean rating (6 places), number of reviews and latest review date."""
    return reviews.groupBy("employee_id").agg(
        exact_mean(F.sum("rating"), F.count("rating"), 2, 6, 9).alias("avg_rating"),
        F.count(F.lit(1)).alias("review_count"),
        F.max("review_date").alias("last_review"),
    )


def current_salaries(salaries: DataFrame, employees: DataFrame, departments: DataFrame, as_of) -> DataFrame:
    """Pay rows whose end date is after as_of, with gender, job level and department.

    Open-ended rows with a NULL end date are not current by this definition.
    """
    pay = salaries.where(F.col("end_date") > date_lit(as_of)).select("salary_id", "employee_id", "salary_amount")
    people = employees.select("employee_id", "gender", "job_title", "department_id")
    depts = departments.select("department_id", "department_name")
    return (
        pay.join(people, "employee_id")
        .join(depts, "department_id")
        .select(
            "salary_id",
            "employee_id",
            F.col("salary_amount").cast(DecimalType(10, 2)),
            "gender",
            job_level(F.col("job_title")).alias("job_level"),
            "department_name",
        )
    )


def review_stats(reviews: DataFrame) -> DataFrame:
    """Per employee: review rows, sum of ratings and rated reviews."""
    return reviews.groupBy("employee_id").agg(
        F.count(F.lit(1)).alias("review_rows"),
        F.sum("rating").alias("rating_sum"),
        F.count("rating").alias("rating_n"),
    )
