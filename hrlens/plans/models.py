"""Statistical views of pay and leaving: adjusted pay gap and a learned leaving score.

Both fit Spark ML estimators, so the data stays distributed: the least-squares
fit sums the normal equations across tasks, and logistic regression runs
L-BFGS over partition-wise gradients. Only the fitted coefficients, whose
size depends on the number of features and not on the rows, reach the driver.
"""

from __future__ import annotations

import math

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from hrlens.functions.attributes import date_lit, gender_is, job_level, years_before
from hrlens.operators.grouping import count_where
from hrlens.operators.history import salary_as_of


def employed_at(employees: DataFrame, on) -> DataFrame:
    """People on the payroll at a date: hired by then and not gone before it."""
    day = date_lit(on)
    return employees.where(
        (F.col("hire_date") <= day) & (F.col("termination_date").isNull() | (F.col("termination_date") > day))
    )


def _indicators(columns: list[str], unseen: str) -> list:
    """Index and one-hot encode categorical columns, dropping the last level of each.

    unseen="keep" adds a level for values first met when scoring; that one is then dropped, and
    the others are redundant beside an intercept. unseen="error" leaves no redundant indicator.
    """
    stages = []
    for c in columns:
        stages.append(StringIndexer(inputCol=c, outputCol=f"{c}_ix", handleInvalid=unseen, stringOrderType="alphabetAsc"))
        stages.append(OneHotEncoder(inputCol=f"{c}_ix", outputCol=f"{c}_vec", dropLast=True, handleInvalid=unseen))
    return stages


def adjusted_pay_gap(salaries: DataFrame, employees: DataFrame, as_of) -> DataFrame:
    """Female pay gap after controlling for job level, department and tenure.

    Population: people employed at as_of, of gender male or female (case
    ignored), with positive pay in force at as_of and a department. Ordinary
    least squares of ln(pay) on an intercept, a female indicator, job level and
    department indicators and years since hire. Returns one row: people,
    female_coefficient, adjusted_gap_pct = 100·(1 − e^coefficient) and
    raw_gap_pct = 100·(1 − female geometric mean pay / male geometric mean pay).
    """
    pay = salary_as_of(salaries, as_of).select("employee_id", "salary_amount")
    people = (
        employed_at(employees, as_of)
        .where(gender_is(F.col("gender"), "male") | gender_is(F.col("gender"), "female"))
        .where(F.col("department_id").isNotNull())
        .join(pay, "employee_id")
        .where(F.col("salary_amount") > 0)
        .select(
            F.log(F.col("salary_amount").cast(DoubleType())).alias("log_pay"),
            gender_is(F.col("gender"), "female").cast(DoubleType()).alias("female"),
            job_level(F.col("job_title")).alias("job_level"),
            F.col("department_id").cast("string").alias("department"),
            (F.datediff(date_lit(as_of), F.col("hire_date")) / F.lit(365.0)).alias("years"),
        )
    )
    assemble = VectorAssembler(inputCols=["female", "job_level_vec", "department_vec", "years"], outputCol="features")
    fit = LinearRegression(featuresCol="features", labelCol="log_pay", solver="normal", regParam=0.0)
    model = Pipeline(stages=[*_indicators(["job_level", "department"], "error"), assemble, fit]).fit(people)
    female = float(model.stages[-1].coefficients[0])
    means = people.agg(
        F.count(F.lit(1)).alias("people"),
        F.avg(F.when(F.col("female") == 1.0, F.col("log_pay"))).alias("_f"),
        F.avg(F.when(F.col("female") == 0.0, F.col("log_pay"))).alias("_m"),
    )
    return means.select(
        F.col("people").cast("bigint"),
        F.lit(female).alias("female_coefficient"),
        F.lit(100.0 * (1.0 - math.exp(female))).alias("adjusted_gap_pct"),
        (F.lit(100.0) * (F.lit(1.0) - F.exp(F.col("_f") - F.col("_m")))).alias("raw_gap_pct"),
    )


def _leaving_features(employees: DataFrame, salaries: DataFrame, reviews: DataFrame, on) -> DataFrame:
    """Features of each person on the payroll at `on`, from data dated on or before it.

    Pay in force, its growth over the year before, mean and count of reviews
    dated by then, tenure, job level, department and the size and leavers of
    the person's manager's team by then.
    """
    day = date_lit(on)
    pay_now = salary_as_of(salaries, on).select("employee_id", F.col("salary_amount").alias("pay"))
    pay_before = salary_as_of(salaries, years_before(on, 1)).select(
        "employee_id", F.col("salary_amount").alias("pay_before")
    )
    rated = reviews.where(F.col("review_date") <= day).groupBy("employee_id").agg(
        F.avg("rating").cast(DoubleType()).alias("rating"), F.count(F.lit(1)).cast(DoubleType()).alias("reviews")
    )
    team = (
        employees.where(F.col("hire_date") <= day)
        .groupBy("manager_id")
        .agg(
            F.count(F.lit(1)).cast(DoubleType()).alias("team_size"),
            count_where(F.col("termination_date") <= day).cast(DoubleType()).alias("team_leavers"),
        )
    )
    base = employed_at(employees, on).select(
        "employee_id",
        "manager_id",
        (F.datediff(day, F.col("hire_date")) / F.lit(365.0)).alias("years"),
        job_level(F.col("job_title")).alias("job_level"),
        F.coalesce(F.col("department_id").cast("string"), F.lit("none")).alias("department"),
        "termination_date",
    )
    joined = (
        base.join(pay_now, "employee_id", "left")
        .join(pay_before, "employee_id", "left")
        .join(rated, "employee_id", "left")
        .join(team, "manager_id", "left")
    )
    pay = F.col("pay").cast(DoubleType())
    growth = F.when(F.col("pay_before") > 0, pay / F.col("pay_before").cast(DoubleType()) - F.lit(1.0))
    return joined.select(
        "employee_id",
        "termination_date",
        "job_level",
        "department",
        F.col("years"),
        F.when(pay > 0, F.log(pay)).otherwise(F.lit(0.0)).alias("log_pay"),
        (pay.isNull() | (pay <= 0)).cast(DoubleType()).alias("no_pay"),
        F.coalesce(growth, F.lit(0.0)).alias("pay_growth"),
        F.coalesce(F.col("rating"), F.lit(0.0)).alias("rating"),
        F.col("rating").isNull().cast(DoubleType()).alias("unrated"),
        F.coalesce(F.col("reviews"), F.lit(0.0)).alias("reviews"),
        F.coalesce(F.col("team_size"), F.lit(0.0)).alias("team_size"),
        F.coalesce(F.col("team_leavers") / F.col("team_size"), F.lit(0.0)).alias("team_leaving_share"),
    )


NUMERIC_FEATURES = ["years", "log_pay", "no_pay", "pay_growth", "rating", "unrated", "reviews", "team_size",
                    "team_leaving_share"]


def train_leaving_model(
    employees: DataFrame, salaries: DataFrame, reviews: DataFrame, as_of, reg_param: float = 0.01
) -> PipelineModel:
    """Logistic regression of leaving within the year before as_of, on features dated a year earlier.

    Training rows: people on the payroll at s = as_of − 1 year. Label 1 when
    their termination_date falls in (s, as_of].
    """
    return leaving_pipeline(reg_param).fit(training_rows(employees, salaries, reviews, as_of))


def leaving_pipeline(reg_param: float = 0.01) -> Pipeline:
    assemble = VectorAssembler(inputCols=[*NUMERIC_FEATURES, "job_level_vec", "department_vec"], outputCol="features")
    learner = LogisticRegression(featuresCol="features", labelCol="label", regParam=reg_param, maxIter=200)
    return Pipeline(stages=[*_indicators(["job_level", "department"], "keep"), assemble, learner])


def score_leaving(model: PipelineModel, employees: DataFrame, salaries: DataFrame, reviews: DataFrame, as_of) -> DataFrame:
    """Leaving probability within a year for each active employee hired by as_of."""
    scored = model.transform(scoring_rows(employees, salaries, reviews, as_of))
    return scored.select("employee_id", vector_to_array("probability")[1].alias("probability"))


def scoring_rows(employees: DataFrame, salaries: DataFrame, reviews: DataFrame, as_of) -> DataFrame:
    """Features of active employees at as_of. Team features count leavers too, so they are built
    from all employees, as in training."""
    return _leaving_features(employees, salaries, reviews, as_of).where(F.col("termination_date").isNull())


def training_rows(employees: DataFrame, salaries: DataFrame, reviews: DataFrame, as_of) -> DataFrame:
    """The point-in-time training set of train_leaving_model, with its label."""
    start = years_before(as_of, 1)
    return _leaving_features(employees, salaries, reviews, start).withColumn(
        "label",
        F.coalesce(
            ((F.col("termination_date") > start) & (F.col("termination_date") <= date_lit(as_of))).cast(DoubleType()),
            F.lit(0.0),
        ),
    )
