"""The adjusted pay gap against a direct least-squares solve, and the leaving model on held-out rows."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from hrlens.jobs import REPORTING_DATE
from hrlens.plans import models
from hrlens.sources.tables import read_table


def test_adjusted_gap_matches_numpy(spark, small):
    salaries = read_table(spark, small, "salaries")
    employees = read_table(spark, small, "employees")
    got = models.adjusted_pay_gap(salaries, employees, REPORTING_DATE).first()

    pay = models.salary_as_of(salaries, REPORTING_DATE).select("employee_id", "salary_amount")
    rows = (
        models.employed_at(employees, REPORTING_DATE)
        .where(F.lower("gender").isin("male", "female") & F.col("department_id").isNotNull())
        .join(pay, "employee_id")
        .where(F.col("salary_amount") > 0)
        .select("gender", "job_title", "department_id", "hire_date", "salary_amount")
        .toPandas()
    )
    title = rows["job_title"].fillna("").str.lower()
    level = np.select(
        [title.str.contains("vp") | title.str.contains("chief"), title.str.contains("director"),
         title.str.contains("manager"), title.str.contains("senior") | title.str.contains("lead")],
        ["Executive", "Director", "Manager", "Senior"], "Individual")
    female = (rows["gender"].str.lower() == "female").astype(float).to_numpy()
    years = np.array([(REPORTING_DATE - d).days / 365.0 for d in rows["hire_date"]])
    columns = [np.ones(len(rows)), female, years]
    for value in sorted(set(level))[1:]:
        columns.append((level == value).astype(float))
    for value in sorted(set(rows["department_id"]))[1:]:
        columns.append((rows["department_id"] == value).astype(float).to_numpy())
    x = np.column_stack(columns)
    y = np.log(rows["salary_amount"].astype(float).to_numpy())
    coefficients, *_ = np.linalg.lstsq(x, y, rcond=None)
    assert got.people == len(rows)
    assert math.isclose(got.female_coefficient, coefficients[1], rel_tol=1e-6, abs_tol=1e-9)
    assert math.isclose(got.adjusted_gap_pct, 100 * (1 - math.exp(coefficients[1])), rel_tol=1e-6, abs_tol=1e-7)
    raw = 100 * (1 - math.exp(y[female == 1].mean() - y[female == 0].mean()))
    assert math.isclose(got.raw_gap_pct, raw, rel_tol=1e-6, abs_tol=1e-7)


def test_leaving_model_beats_base_rate_on_held_out_rows(spark, small):
    employees = read_table(spark, small, "employees")
    salaries = read_table(spark, small, "salaries")
    reviews = read_table(spark, small, "performance_reviews")
    rows = models.training_rows(employees, salaries, reviews, REPORTING_DATE)
    train, held = rows.randomSplit([0.8, 0.2], seed=7)
    model = models.leaving_pipeline().fit(train)
    base = train.agg(F.avg("label")).first()[0]
    scored = model.transform(held).select("label", models.vector_to_array("probability")[1].alias("p"))
    eps = 1e-12

    def log_loss(p):
        return -(F.col("label") * F.log(F.greatest(p, F.lit(eps)))
                 + (1 - F.col("label")) * F.log(F.greatest(1 - p, F.lit(eps))))

    ours, naive = scored.agg(F.avg(log_loss(F.col("p"))), F.avg(log_loss(F.lit(base)))).first()
    assert ours <= naive
    fitted = model.transform(train).select(models.vector_to_array("probability")[1].alias("p"))
    assert abs(fitted.agg(F.avg("p")).first()[0] - base) <= 0.02


def test_scores_cover_active_staff(spark, small):
    from hrlens import jobs

    scores = jobs.attrition_model_scores(spark, small)
    employees = read_table(spark, small, "employees")
    active = employees.where(F.col("termination_date").isNull() & (F.col("hire_date") <= F.lit(REPORTING_DATE)))
    assert scores.count() == active.count() == scores.select("employee_id").distinct().count()
    low, high = scores.agg(F.min("probability"), F.max("probability")).first()
    assert 0.0 <= low <= high <= 1.0
