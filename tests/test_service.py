"""Retention, hiring and monthly history over a few made-up people, worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from hrlens.schemas import SCHEMAS
from tests.helpers import duckdb_rows, reference_sql

AS_OF = dt.date(2026, 6, 30)


def _ago(days):
    return AS_OF - dt.timedelta(days=days)


def _table(spark, name, rows):
    schema = SCHEMAS[name]
    return spark.createDataFrame([tuple(row.get(f.name) for f in schema.fields) for row in rows], schema)


@pytest.fixture(scope="module")
def departments(spark):
    names = {1: "Sales", 2: "Sales", 3: None, 4: "Empty"}
    return _table(spark, "departments", [{"department_id": i, "department_name": n, "headcount_budget": None if i == 3 else 5} for i, n in names.items()])


@pytest.fixture(scope="module")
def employees(spark):
    """Sales: two leave after 100 days and one after 400; two are still there after 100 and 500."""
    served = [(1, 900, 100), (1, 800, 100), (2, 700, 400), (1, 100, None), (2, 500, None), (3, 50, None)]
    people = [{"department_id": d, "hire_date": _ago(since), "termination_date": days and _ago(since - days)} for d, since, days in served]
    people += [
        {"department_id": 1, "hire_date": _ago(-5)},  # starts later
        {"department_id": 1, "hire_date": _ago(10), "termination_date": _ago(20)},  # left before the start
        {"department_id": 1, "hire_date": None}, {"department_id": 99, "hire_date": _ago(9)},
    ]
    return _table(spark, "employees", [{"employee_id": i, **person} for i, person in enumerate(people)])


def test_the_curve_equals_its_reference_on_whole_tables(spark, small):
    from hrlens import jobs

    found = {tuple(r)[:4]: r[4] for r in jobs.retention_curve(spark, small).collect()}
    assert found == pytest.approx({r[:4]: r[4] for r in duckdb_rows(small, reference_sql("retention_curve"))})
