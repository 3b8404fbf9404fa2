"""Loading exports with all keys enforced, and the nightly run, over made-up rows."""

from __future__ import annotations

import datetime as dt
import json
import random

import pytest

from hrlens import jobs
from hrlens.operators import keys, versions
from hrlens.plans.quality import DataQualityError
from hrlens.schemas import SCHEMAS, TYPED_TABLES


def _table(spark, name, rows):
    schema = SCHEMAS[name]
    return spark.createDataFrame([tuple(row.get(f.name) for f in schema.fields) for row in rows], schema)


def _line(table, row):
    return ",".join("" if row.get(f.name) is None else str(row[f.name]) for f in TYPED_TABLES[table].fields)


def _write(spark, folder, stored, exported):
    """The five tables and, as CSV records, the exports of new rows."""
    for name in TYPED_TABLES:
        _table(spark, name, stored.get(name, [])).write.parquet(f"{folder}/{name}.parquet")
    records = [(table, line) for table, rows in exported.items() for line in ["header", *(_line(table, row) for row in rows)]]
    places = {}
    lines = []
    for i, (table, line) in enumerate(records):
        places[table] = places.get(table, 0) + 1
        lines.append({"record_id": i, "export_name": table, "file_name": f"{table}_20260701.csv", "line_no": places[table], "record": line})
    _table(spark, "hr_exports", lines).write.parquet(f"{folder}/hr_exports.parquet")


STORED = {
    "departments": [{"department_id": 1, "department_name": "Sales"}],
    "employees": [{"employee_id": 1, "department_id": 1}, {"employee_id": 2, "department_id": 77, "manager_id": 66}],
}
EXPORTED = {
    "departments": [{"department_id": 2, "department_name": "New"}],
    "employees": [
        {"employee_id": 1, "department_id": 1},
        {"employee_id": 2, "department_id": 99},
        {"employee_id": 10, "department_id": 2, "manager_id": 11},
        {"employee_id": 11, "department_id": 1, "manager_id": 10},
        {"employee_id": 20, "department_id": 99, "manager_id": 500},
        {"employee_id": 21, "department_id": 1, "manager_id": 20},
        {"employee_id": 22, "department_id": 1, "manager_id": 21},
        {"employee_id": 30, "manager_id": 30},
        {"employee_id": 31, "manager_id": 2},
    ],
    "salaries": [{"salary_id": 5, "employee_id": 22}, {"salary_id": 6, "employee_id": 10}, {"salary_id": 7}],
    "performance_reviews": [{"review_id": 8, "employee_id": 1, "reviewer_id": 21}, {"review_id": 9, "employee_id": 404, "reviewer_id": 405}],
}


def test_refusals_spread_to_all_who_depend_on_them(spark, tmp_path):
    _write(spark, tmp_path, STORED, EXPORTED)
    found = {(r.table_name, r.row_id): (r.outcome, r.broken_key) for r in jobs.load_exports_enforcing_keys(spark, str(tmp_path), "load_test").collect()}
    refused = {place: key for place, (outcome, key) in found.items() if outcome == "refused"}
    assert refused == {
        ("employees", 2): "employee_department",
        ("employees", 20): "employee_department",
        ("employees", 21): "employee_manager",
        ("employees", 22): "employee_manager",
        ("salaries", 5): "salary_employee",
        ("performance_reviews", 8): "review_reviewer",
        ("performance_reviews", 9): "review_employee",
    }
    assert found["employees", 1] == ("unchanged", None)
    assert {place for place, (outcome, _) in found.items() if outcome == "inserted"} == {
        ("departments", 2), *(("employees", i) for i in (10, 11, 30, 31)), ("salaries", 6), ("salaries", 7)
    }
    loaded = lambda: {t: sorted(map(str, spark.table(f"load_test.{t}").collect())) for t in [*TYPED_TABLES, "refused_rows"]}
    first = loaded()
    people = {r.employee_id: r.department_id for r in spark.table("load_test.employees").collect()}
    assert people == {1: 1, 2: 77, 10: 2, 11: 1, 30: None, 31: None}, "refused rows change nothing"
    row = spark.table("load_test.refused_rows").where("row_id = 22").first()
    assert (row.broken_key, json.loads(row.row)["manager_id"]) == ("employee_manager", 21)
    jobs.load_exports_enforcing_keys(spark, str(tmp_path), "load_test")
    assert loaded() == first and spark.catalog.currentDatabase() == "load_test"
    spark.catalog.setCurrentDatabase("default")


def test_the_accepted_rows_are_the_largest_sound_set(spark):
    draw = random.Random(6)
    stored = {i: None for i in range(1, 10)}
    new = {i: draw.choice([None, 5, 900, *range(max(10, i - 3), i + 4)]) for i in range(10, 80)}
    departments = {i: draw.choice([1, 1, 1, 1, 1, None, 2]) for i in new}
    tables = lambda people, rooms: {
        "departments": _table(spark, "departments", [{"department_id": i} for i in rooms]),
        "employees": _table(spark, "employees", [{"employee_id": i, "manager_id": m, "department_id": departments.get(i)} for i, m in people.items()]),
    }
    found = {r.id for r in keys.acceptable_ids(tables(stored, [1]), tables(new, []))["employees"].collect()}
    accepted, before = {*stored, *new}, None
    while before != accepted:
        before = set(accepted)
        accepted -= {i for i, m in new.items() if departments[i] == 2 or m is not None and m not in accepted}
    assert found == accepted


def test_a_repeated_key_stops_the_load(spark, tmp_path):
    _write(spark, tmp_path, {"departments": [{"department_id": 1}] * 2}, {})
    with pytest.raises(DataQualityError):
        jobs.load_exports_enforcing_keys(spark, str(tmp_path), "never_made")
    assert not spark.catalog.databaseExists("never_made")


def test_changes_count_repeated_rows(spark):
    rows = lambda *values: spark.createDataFrame([(v, [v]) for v in values], "a string, b array<string>")
    assert tuple(versions.count_changes(rows("x", "x", None, "y"), rows("x", "x", "x", None, "z")).first()) == (5, 2, 1)
    assert tuple(versions.count_changes(rows(), rows()).first()) == (0, 0, 0)


def test_the_nightly_run_stores_reports_and_tells_what_changed(spark, tmp_path):
    left = {"hire_date": dt.date(2020, 1, 1), "termination_date": dt.date(2021, 1, 1)}
    stored = {"departments": [{"department_id": 1, "department_name": "Sales"}], "employees": [{"employee_id": 1, "department_id": 1, **left}]}
    _write(spark, tmp_path / "new", stored, {"employees": [{"employee_id": 2, "department_id": 1}, {"employee_id": 3, "department_id": 8}]})
    _write(spark, tmp_path / "none", stored, {})
    run = lambda name: {r.report_name: tuple(r)[1:] for r in jobs.refresh_hr_reports(spark, str(tmp_path / name), database="refresh_test").collect()}
    changed = run("new")
    assert len(changed) == 10
    assert changed["overall_attrition"] == (1, 1, 1) and changed["retention_recommendations"][0] == 5
    assert spark.table("refresh_test.overall_attrition").first().total_employees == 2
    assert all(new == gone == 0 for _, new, gone in run("none").values())
    assert spark.table("refresh_test.overall_attrition").first().total_employees == 1
    spark.catalog.setCurrentDatabase("default")


def test_ingest_runs_append_and_merged_employees_replace(spark, tmp_path):
    _write(spark, tmp_path, STORED, EXPORTED)
    target = str(tmp_path / "target")
    for _ in range(2):
        assert jobs.ingest_salaries_export(spark, str(tmp_path), target).count() == 3
    assert spark.read.parquet(f"{target}/staging/salaries").count() == 6
    for _ in range(2):
        jobs.upsert_employees_from_exports(spark, str(tmp_path), "merge_test")
        assert spark.table("merge_test.employees").count() == 9
    spark.catalog.setCurrentDatabase("default")
