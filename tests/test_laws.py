"""Relations the reports must keep between each other, on the example tables and the odd rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from hrlens import jobs
from tests.helpers import as_bag, spark_rows


@pytest.fixture(params=["small", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_tenure_bands_sum_to_overall(spark, folder):
    overall = jobs.overall_attrition(spark, folder).first()
    bands = jobs.attrition_by_tenure(spark, folder).agg(
        F.sum("total_employees_in_bucket"), F.sum("terminated_count")).first()
    assert (bands[0], bands[1]) == (overall.total_employees, overall.terminated_count)


def test_flight_risk_is_the_top_of_the_full_scorecard(spark, folder):
    full = jobs.flight_risk_all(spark, folder)
    top = full.orderBy(F.desc("flight_risk_score"), "employee_id").limit(20)
    assert spark_rows(jobs.flight_risk(spark, folder)) == spark_rows(top)
    low, high = full.agg(F.min("flight_risk_score"), F.max("flight_risk_score")).first()
    if low is not None:
        assert 30 <= low <= high <= 100
    assert full.where(F.col("risk_category") == "LOW RISK").count() == 0


def test_per_employee_rates_stay_within_bounds(spark, folder):
    for df, column in [
        (jobs.attrition_by_manager_per_employee(spark, folder), "team_attrition_rate"),
        (jobs.intersectionality_per_employee(spark, folder), "attrition_rate"),
    ]:
        low, high = df.agg(F.min(column), F.max(column)).first()
        if low is not None:
            assert 0 <= low <= high <= 100


def test_departments_of_scorecard_sum_up(spark, folder):
    by_dept = jobs.flight_risk_by_department(spark, folder).agg(F.sum("employees")).first()[0] or 0
    assert by_dept == jobs.flight_risk_all(spark, folder).count()


def test_results_do_not_depend_on_partitioning(spark, small):
    names = ["attrition_by_manager", "exit_analysis", "gender_pay_gap", "flight_risk", "org_rollup_attrition"]
    before = {n: as_bag(spark_rows(getattr(jobs, n)(spark, small))) for n in names}
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        after = {n: as_bag(spark_rows(getattr(jobs, n)(spark, small))) for n in names}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert before == after
