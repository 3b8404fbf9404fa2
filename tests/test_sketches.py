"""Approximate reports stay within their stated error of the exact answer."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from hrlens import jobs
from hrlens.functions.attributes import job_level
from hrlens.operators.history import salary_as_of
from hrlens.plans import dashboard
from hrlens.sources.tables import read_table


@pytest.fixture(params=["small", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_distinct_reviewees_within_five_percent(spark, folder):
    reviews = read_table(spark, folder, "performance_reviews")
    exact = {
        r.reviewer_id: (r.reviews, r.n)
        for r in reviews.groupBy("reviewer_id").agg(
            F.count(F.lit(1)).alias("reviews"), F.count_distinct("employee_id").alias("n")
        ).collect()
    }
    got = jobs.approx_distinct_reviewees(spark, folder).collect()
    assert len(got) == len(exact)
    for r in got:
        rows, n = exact[r.reviewer_id]
        assert r.reviews == rows
        assert n <= rows
        if n < 20:
            assert abs(r.distinct_reviewees - n) <= 1
        else:
            assert abs(r.distinct_reviewees - n) <= 0.05 * n


def test_sketches_take_the_space_they_need(spark, capsys):
    """Many reviewers with one review each, beside one with 30,000."""
    reviews = spark.range(60_000).selectExpr("if(id % 2 = 0, -1, id) AS reviewer_id", "id AS employee_id")
    found = dashboard.approx_distinct_reviewees(reviews)
    found.explain()
    assert "ObjectHashAggregate" in capsys.readouterr().out  # other aggregates hold full-size sketches
    first, *others = found.collect()
    assert first.reviews == 30_000 and abs(first.distinct_reviewees - 30_000) <= 1_500
    assert {(r.reviews, r.distinct_reviewees) for r in others} == {(1, 1.0)}


def test_percentiles_within_one_percent_of_rank(spark, folder):
    pay = salary_as_of(read_table(spark, folder, "salaries"), jobs.REPORTING_DATE).where(
        F.col("salary_amount").isNotNull())
    people = read_table(spark, folder, "employees").select("employee_id", "job_title")
    values: dict[str, list] = {}
    for r in pay.join(people, "employee_id").select(job_level(F.col("job_title")).alias("lvl"), "salary_amount").collect():
        values.setdefault(r.lvl, []).append(r.salary_amount)
    got = jobs.salary_percentiles_by_level(spark, folder).collect()
    assert {r.job_level for r in got} == set(values)
    for r in got:
        pays = sorted(values[r.job_level])
        assert r.people == len(pays)
        quantiles = [r.p25, r.p50, r.p75, r.p90]
        assert quantiles == sorted(quantiles)
        for q, v in zip([0.25, 0.5, 0.75, 0.9], quantiles):
            assert pays[0] <= v <= pays[-1]
            share_at_most = sum(1 for p in pays if p <= v) / len(pays)
            share_below = sum(1 for p in pays if p < v) / len(pays)
            assert share_below - 0.01 <= q <= share_at_most + 0.01
