"""Dashboard, trend, review and organisation reports."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, IntegerType, LongType

from hrlens.functions.attributes import (
    date_lit,
    employment_status,
    gender_is,
    job_level,
    tenure_bucket,
    tenure_days,
    years_at_company,
    years_before,
)
from hrlens.functions.numeric import exact_mean, exact_ratio, pct, unscaled
from hrlens.operators.grouping import count_where


def employee_profile(employees: DataFrame, as_of) -> DataFrame:
    """Status, tenure days and band, years of service and job level per employee."""
    days = tenure_days(F.col("hire_date"), F.col("termination_date"), as_of)
    return employees.select(
        "employee_id",
        employment_status(F.col("termination_date")).alias("employment_status"),
        days.cast(IntegerType()).alias("tenure_days"),
        tenure_bucket(days).alias("tenure_bucket"),
        years_at_company(F.col("hire_date"), as_of).alias("years_at_company"),
        job_level(F.col("job_title")).alias("job_level"),
    )


def executive_dashboard(employees: DataFrame, as_of) -> DataFrame:
    """Three KPI rows from one pass over employees.

    HEADCOUNT compares active employees with the hires of the last year (the
    figure is not headcount growth); ATTRITION_RATE is exits since a year ago
    over everyone hired by then; GENDER_DIVERSITY_SCORE is the female share of
    active staff.
    """
    y = years_before(as_of, 1)
    active = F.col("termination_date").isNull()
    kpis = employees.agg(
        count_where(active).alias("active"),
        count_where(F.col("hire_date") >= y).alias("recent_hires"),
        count_where(F.col("termination_date") >= y).alias("recent_exits"),
        count_where(F.col("hire_date") <= y).alias("hired_by_then"),
        count_where(active & gender_is(F.col("gender"), "female")).alias("active_female"),
    )
    value = DecimalType(12, 2)
    rows = F.array(
        F.struct(
            F.lit("HEADCOUNT").alias("metric"),
            F.col("active").cast(value).alias("current_value"),
            F.col("recent_hires").cast(LongType()).alias("previous_year"),
            pct(F.col("active") - F.col("recent_hires"), F.col("recent_hires")).alias("growth_pct"),
        ),
        F.struct(
            F.lit("ATTRITION_RATE").alias("metric"),
            pct(F.col("recent_exits"), F.col("hired_by_then")).alias("current_value"),
            F.lit(None).cast(LongType()).alias("previous_year"),
            F.lit(None).cast(value).alias("growth_pct"),
        ),
        F.struct(
            F.lit("GENDER_DIVERSITY_SCORE").alias("metric"),
            pct(F.col("active_female"), F.col("active")).alias("current_value"),
            F.lit(None).cast(LongType()).alias("previous_year"),
            F.lit(None).cast(value).alias("growth_pct"),
        ),
    )
    return kpis.select(F.inline(rows))


def headcount_vs_budget(employees: DataFrame, departments: DataFrame) -> DataFrame:
    """Active headcount against each department's budget, every department listed."""
    active = (
        employees.where(F.col("termination_date").isNull() & F.col("department_id").isNotNull())
        .groupBy("department_id")
        .agg(F.count(F.lit(1)).alias("active_employees"))
    )
    n = F.coalesce(F.col("active_employees"), F.lit(0))
    budget = F.col("headcount_budget")
    return (
        departments.select("department_id", "department_name", "headcount_budget")
        .join(active, "department_id", "left")
        .select(
            "department_id",
            "department_name",
            n.alias("active_employees"),
            "headcount_budget",
            pct(n, budget).alias("utilisation_pct"),
            F.when(budget.isNotNull(), n > budget).alias("over_budget"),
        )
        .orderBy("department_id")
    )


def review_coverage(employees: DataFrame, departments: DataFrame, reviews: DataFrame, as_of) -> DataFrame:
    """Share of active employees per department reviewed in the twelve months to as_of."""
    window = (F.col("review_date") > years_before(as_of, 1)) & (F.col("review_date") <= date_lit(as_of))
    reviewed = (
        reviews.where(window & F.col("employee_id").isNotNull())
        .select("employee_id")
        .distinct()
        .withColumn("_reviewed", F.lit(True))
    )
    rows = (
        employees.where(F.col("termination_date").isNull())
        .select("employee_id", "department_id")
        .join(departments.select("department_id", "department_name"), "department_id")
        .join(reviewed, "employee_id", "left")
    )
    return (
        rows.groupBy("department_name")
        .agg(F.count(F.lit(1)).alias("active_employees"), F.count("_reviewed").alias("reviewed"))
        .withColumn("coverage_pct", pct(F.col("reviewed"), F.col("active_employees")))
        .orderBy(F.asc_nulls_last("department_name"))
    )


def reviewer_load(reviews: DataFrame) -> DataFrame:
    """Reviews written per reviewer, people reviewed, self-reviews and share of all reviews."""
    total = reviews.select(F.count(F.lit(1))).scalar()
    return (
        reviews.groupBy("reviewer_id")
        .agg(
            F.count(F.lit(1)).alias("reviews"),
            F.count_distinct("employee_id").alias("employees_reviewed"),
            count_where(F.col("reviewer_id") == F.col("employee_id")).alias("self_reviews"),
        )
        .withColumn("share_pct", pct(F.col("reviews"), total))
        .orderBy(F.desc("reviews"), F.asc_nulls_last("reviewer_id"))
    )


def approx_distinct_reviewees(reviews: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per reviewer: exact review rows and a HyperLogLog estimate of distinct reviewees.

    The sketch is mergeable, so a reviewer with a large share of all reviews is
    summarised map-side in bounded memory. It takes as much space as it has seen
    people, up to its full size, so many reviewers with few reviews stay small.
    `rsd` is the largest relative standard deviation of the estimate.
    """
    registers = min(21, max(4, math.ceil(2 * math.log2(1.04 / rsd))))  # as a power of two
    return (
        reviews.groupBy("reviewer_id")
        .agg(
            F.count(F.lit(1)).alias("reviews"),
            F.hll_sketch_estimate(F.hll_sketch_agg("employee_id", registers)).cast("double").alias("distinct_reviewees"),
        )
        .orderBy(F.desc("reviews"), F.asc_nulls_last("reviewer_id"))
    )


def reviewer_calibration(reviews: DataFrame) -> DataFrame:
    """Each reviewer's mean rating against the company mean over rated, attributed reviews."""
    rated = reviews.where(F.col("rating").isNotNull() & F.col("reviewer_id").isNotNull())
    overall_sum = unscaled(rated.select(F.sum("rating")).scalar(), 2)
    overall_n = rated.select(F.count(F.lit(1))).scalar().cast("decimal(38,0)")
    grouped = rated.groupBy("reviewer_id").agg(
        F.count(F.lit(1)).alias("rated_reviews"),
        F.sum("rating").alias("_sum"),
        count_where(F.col("rating") >= 4.5).alias("_top"),
    )
    n = F.col("rated_reviews").cast("decimal(38,0)")
    s = unscaled(F.col("_sum"), 2)
    # reviewer mean − overall mean = (s·N − S·n) / (n·N), in hundredths.
    deviation = exact_ratio(s * overall_n - overall_sum * n, n * overall_n * F.lit(100), 2, 5)
    return grouped.select(
        "reviewer_id",
        "rated_reviews",
        exact_mean(F.col("_sum"), F.col("rated_reviews"), 2, 2, 5).alias("avg_rating"),
        deviation.alias("deviation"),
        pct(F.col("_top"), F.col("rated_reviews")).alias("share_top"),
    ).orderBy(F.desc("deviation"), "reviewer_id")


def span_of_control(employees: DataFrame) -> DataFrame:
    """Direct reports per manager id: all, active and departed, and whether the manager is known."""
    reports = (
        employees.where(F.col("manager_id").isNotNull())
        .groupBy("manager_id")
        .agg(
            F.count(F.lit(1)).alias("direct_reports"),
            count_where(F.col("termination_date").isNull()).alias("active_reports"),
        )
        .withColumn("departed_reports", F.col("direct_reports") - F.col("active_reports"))
    )
    people = employees.groupBy(F.col("employee_id").alias("manager_id")).agg(
        F.bool_or(F.col("termination_date").isNull()).alias("manager_active")
    )
    return (
        reports.join(people, "manager_id", "left")
        .select(
            "manager_id",
            "direct_reports",
            "active_reports",
            "departed_reports",
            F.col("manager_active").isNotNull().alias("manager_known"),
            "manager_active",
        )
        .orderBy(F.desc("direct_reports"), "manager_id")
    )


def cross_department_reporting(employees: DataFrame) -> DataFrame:
    """Employees whose direct manager sits in a different department."""
    managers = employees.select(
        F.col("employee_id").alias("manager_id"),
        F.col("department_id").alias("manager_department_id"),
        F.col("termination_date").isNull().alias("manager_active"),
    )
    return (
        employees.where(F.col("manager_id").isNotNull() & F.col("department_id").isNotNull())
        .select("employee_id", "department_id", "manager_id")
        .join(managers, "manager_id")
        .where(F.col("manager_department_id").isNotNull() & (F.col("department_id") != F.col("manager_department_id")))
        .select("employee_id", "department_id", "manager_id", "manager_department_id", "manager_active")
    )


def headcount_trend(employees: DataFrame, start: str, end: str) -> DataFrame:
    """Month-end headcount, hires, exits, year-on-year growth and rolling 12-month attrition.

    `start` and `end` are months as 'YYYY-MM'. Each person adds 1 to the
    headcount from the month of hire and removes it from the month of leaving
    (or of hire, when they left before being hired). Hires, exits and these
    changes are counted per month with partial aggregations over all employees;
    running sums over the months, one row per calendar month, turn them into
    headcounts. Months before `start` feed the year-earlier figures.
    """
    first = F.to_date(F.lit(f"{start}-01"))
    last = F.to_date(F.lit(f"{end}-01"))
    hired = F.col("hire_date").isNotNull()
    left = F.col("termination_date").isNotNull()
    changes = (
        employees.where(hired)
        .select(
            F.trunc("hire_date", "month").alias("_in"),
            F.when(left, F.trunc(F.greatest("termination_date", "hire_date"), "month")).alias("_out"),
        )
    )
    joins = changes.groupBy(F.col("_in").alias("month")).agg(F.count(F.lit(1)).alias("hires"))
    leaves = changes.where(F.col("_out").isNotNull()).groupBy(F.col("_out").alias("month")).agg(
        F.count(F.lit(1)).alias("_left")
    )
    exits = employees.where(left).groupBy(F.trunc("termination_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("exits")
    )
    lo = employees.agg(F.least(F.min(F.trunc("hire_date", "month")), F.add_months(first, -12)).alias("lo"))
    months = lo.select(F.explode(F.sequence(F.col("lo"), last, F.expr("INTERVAL 1 MONTH"))).alias("month"))
    joined = (
        months.join(joins, "month", "left")
        .join(leaves, "month", "left")
        .join(exits, "month", "left")
        .fillna(0, ["hires", "_left", "exits"])
    )
    # One ordered window over the calendar months: its size is set by the date span, not by the data volume.
    ordered = Window.orderBy("month")
    running = joined.select(
        "month",
        "hires",
        "exits",
        F.sum(F.col("hires") - F.col("_left")).over(ordered.rowsBetween(Window.unboundedPreceding, 0)).alias("headcount"),
        F.sum("exits").over(ordered.rowsBetween(-11, 0)).alias("exits_12m"),
    ).withColumn("headcount_prev_year", F.lag("headcount", 12).over(ordered))
    return (
        running.where(F.col("month") >= first)
        .select(
            F.last_day("month").alias("month_end"),
            F.col("headcount").cast(LongType()),
            F.col("hires").cast(LongType()),
            F.col("exits").cast(LongType()),
            F.col("headcount_prev_year").cast(LongType()),
            pct(F.col("headcount") - F.col("headcount_prev_year"), F.col("headcount_prev_year")).alias(
                "yoy_growth_pct"
            ),
            F.col("exits_12m").cast(LongType()),
            pct(F.col("exits_12m"), F.col("headcount_prev_year")).alias("rolling_attrition_pct"),
        )
        .orderBy("month_end")
    )


def workforce_trends(
    employees: DataFrame, departments: DataFrame, reviews: DataFrame, salaries: DataFrame
) -> DataFrame:
    """Yearly mean rating and mean pay per department name, with the change from the year before."""
    people = employees.select("employee_id", "department_id").join(
        departments.select("department_id", "department_name"), "department_id"
    )
    ratings = (
        reviews.where(F.col("review_date").isNotNull())
        .select("employee_id", F.year("review_date").alias("year"), "rating")
        .join(people, "employee_id")
        .groupBy("year", "department_name")
        .agg(
            exact_mean(F.sum("rating"), F.count("rating"), 2, 2, 5).alias("avg_rating"),
            F.count("rating").alias("review_count"),
        )
    )
    pay = (
        salaries.where(F.col("effective_date").isNotNull())
        .select("employee_id", F.year("effective_date").alias("year"), "salary_amount")
        .join(people, "employee_id")
        .groupBy("year", "department_name")
        .agg(
            exact_mean(F.sum("salary_amount"), F.count("salary_amount"), 2, 2, 14).alias("avg_salary"),
            F.count("salary_amount").alias("salary_rows"),
        )
    )
    # A full join that treats the NULL department name as one group on both sides.
    pay_keyed = pay.withColumnsRenamed({"year": "_pay_year", "department_name": "_pay_department"})
    same = (F.col("year") == F.col("_pay_year")) & F.col("department_name").eqNullSafe(F.col("_pay_department"))
    yearly = ratings.join(pay_keyed, same, "full").select(
        F.coalesce(F.col("year"), F.col("_pay_year")).alias("year"),
        F.when(F.col("year").isNotNull(), F.col("department_name")).otherwise(F.col("_pay_department")).alias(
            "department_name"
        ),
        "avg_rating",
        "review_count",
        "avg_salary",
        "salary_rows",
    )
    previous = yearly.select(
        (F.col("year") + 1).alias("_year"),
        F.col("department_name").alias("_department"),
        F.col("avg_rating").alias("_prev_rating"),
        F.col("avg_salary").alias("_prev_salary"),
    )
    # eqNullSafe keeps the NULL department name as a group of its own.
    on = (F.col("year") == F.col("_year")) & F.col("department_name").eqNullSafe(F.col("_department"))
    return (
        yearly.join(previous, on, "left")
        .select(
            F.col("year").cast(IntegerType()).alias("year"),
            "department_name",
            "avg_rating",
            F.coalesce(F.col("review_count"), F.lit(0)).alias("review_count"),
            (F.col("avg_rating") - F.col("_prev_rating")).cast(DecimalType(6, 2)).alias("rating_change"),
            "avg_salary",
            F.coalesce(F.col("salary_rows"), F.lit(0)).alias("salary_rows"),
            (F.col("avg_salary") - F.col("_prev_salary")).cast(DecimalType(14, 2)).alias("salary_change"),
        )
        .orderBy("year", F.asc_nulls_last("department_name"))
    )
