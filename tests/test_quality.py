"""Load checks find planted violations and nothing else."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from hrlens.operators import hierarchy
from hrlens.plans import quality
from hrlens.schemas import ATTRITION_DATA, DEPARTMENTS, EMPLOYEES, FOREIGN_KEYS, PERFORMANCE_REVIEWS, SALARIES


def _tables(spark):
    d = dt.date(2020, 1, 1)
    departments = spark.createDataFrame(
        [(10, "Sales", "CC", 5), (10, "Sales again", "CC", 5), (20, "x" * 101, "C" * 21, None)], DEPARTMENTS
    )
    employees = spark.createDataFrame(
        [
            (1, "A", "B", "Female", None, 30, d, None, None, 10, None, None, None),
            (2, "C", "D", "Male", None, 30, d, None, None, 99, 2, None, None),
            (3, "Ñ" * 50, "E", "Male", None, 30, d, None, None, None, 7, None, None),
            (None, "F", "G", None, None, 30, d, None, None, None, None, None, None),
        ],
        EMPLOYEES,
    )
    salaries = spark.createDataFrame([(1, 1, Decimal("10.00"), d, None, "Hire"), (2, 8, None, d, None, None)], SALARIES)
    reviews = spark.createDataFrame(
        [(1, 1, d, "FY2024", Decimal("5.50"), 1, None), (2, 1, d, "FY2024", Decimal("5.00"), 6, None)],
        PERFORMANCE_REVIEWS,
    )
    exits = spark.createDataFrame(
        [(1, 1, d, "Other", None, None, Decimal("0.99"), 11, None), (2, None, d, None, None, None, None, 10, True)],
        ATTRITION_DATA,
    )
    return {"departments": departments, "employees": employees, "salaries": salaries,
            "performance_reviews": reviews, "attrition_data": exits}


def test_employees_are_not_broadcast(spark, capsys):
    tables = _tables(spark)
    quality.check_foreign_keys(tables).explain()
    quality.exit_record_reconciliation(tables["employees"], tables["attrition_data"]).explain()
    hierarchy.manager_links(tables["employees"]).explain()
    joins = capsys.readouterr().out.count
    of_departments = sum(spec[2] == "departments" for spec in FOREIGN_KEYS.values())
    assert joins("BroadcastHashJoin") <= of_departments < joins("SortMergeJoin")


def test_primary_keys(spark):
    found = {(r.table_name, r.key_value, r.occurrences) for r in quality.check_primary_keys(_tables(spark)).collect()}
    assert found == {("departments", 10, 2), ("employees", None, 1)}


def test_foreign_keys(spark):
    found = {(r.fk_name, r.child_id, r.missing_value) for r in quality.check_foreign_keys(_tables(spark)).collect()}
    assert found == {
        ("employee_department", 2, 99),
        ("employee_manager", 3, 7),
        ("salary_employee", 2, 8),
        ("review_reviewer", 2, 6),
    }


def test_domains(spark):
    found = {(r.table_name, r.row_id, r.column_name, r.rule, r.severity, r.value)
             for r in quality.check_domains(_tables(spark)).collect()}
    assert found == {
        ("departments", 20, "department_name", "max_length", "error", "x" * 101),
        ("departments", 20, "cost_center", "max_length", "error", "C" * 21),
        ("performance_reviews", 1, "rating", "range", "warning", "5.50"),
        ("attrition_data", 1, "last_performance_rating", "range", "warning", "0.99"),
        ("attrition_data", 1, "satisfaction_score", "range", "warning", "11"),
    }


def test_salary_intervals(spark):
    d = dt.date
    rows = spark.createDataFrame(
        [
            (1, 5, Decimal("1.00"), d(2020, 1, 1), d(2021, 1, 1), None),
            (2, 5, Decimal("1.00"), d(2021, 1, 1), None, None),
            (3, 5, Decimal("1.00"), d(2021, 1, 1), None, None),
            (4, 5, Decimal("1.00"), d(2019, 1, 1), d(2018, 1, 1), None),
            (5, 6, Decimal("1.00"), d(2020, 1, 1), d(2020, 6, 1), None),
            (6, 6, Decimal("2.00"), d(2020, 6, 1), None, None),
            (7, None, Decimal("2.00"), d(2020, 6, 1), None, None),
        ],
        SALARIES,
    )
    found = {(r.salary_id, r.issue, r.other_salary_id) for r in quality.check_salary_intervals(rows).collect()}
    assert found == {
        (4, "end_before_start", None),
        (2, "overlap", 3),
        (3, "overlap", 2),
        (3, "duplicate", 2),
    }


def test_manager_cycles(spark):
    d = dt.date(2020, 1, 1)
    links = [(1, None), (2, 1), (3, 3), (4, 5), (5, 4), (6, 4), (7, 8), (8, 9), (9, 7), (10, 99)]
    people = spark.createDataFrame(
        [(e, "a", "b", None, None, None, d, None, None, None, m, None, None) for e, m in links], EMPLOYEES
    )
    found = {(r.employee_id, r.cycle_length, r.cycle_id) for r in hierarchy.manager_cycles(people).collect()}
    assert found == {(3, 1, 3), (4, 2, 4), (5, 2, 4), (7, 3, 7), (8, 3, 7), (9, 3, 7)}


def test_dedupe_exit_records_is_idempotent(spark, odd):
    from hrlens.sources.tables import read_table

    exits = read_table(spark, odd, "attrition_data")
    once = quality.dedupe_exit_records(exits)
    twice = quality.dedupe_exit_records(once)
    assert once.count() == exits.select("employee_id").distinct().count()
    assert sorted(map(tuple, once.collect()), key=repr) == sorted(map(tuple, twice.collect()), key=repr)
