"""Reports over a few made-up rows whose results are worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from hrlens import jobs
from hrlens.plans import  models, pay_ranges, timing
from hrlens.schemas import SCHEMAS

DAY = dt.date


def _table(spark, name, rows):
    """Rows of a table from dictionaries; columns left out are NULL."""
    schema = SCHEMAS[name]
    return spark.createDataFrame([tuple(row.get(f.name) for f in schema.fields) for row in rows], schema)


def _reviews(spark, ratings):
    rows = [(person, Decimal(str(r))) for person, own in ratings.items() for r in own]
    return _table(spark, "performance_reviews", [
        {"review_id": i, "employee_id": person, "rating": r, "review_date": DAY(2025, 1, 1)} for i, (person, r) in enumerate(rows)
    ])


def test_teams_look_the_same_when_training_and_scoring(spark):
    """A team of three, one of whom has left: the leaver counts in both."""
    hired = {"hire_date": DAY(2020, 1, 1), "manager_id": 7}
    employees = _table(spark, "employees", [
        {"employee_id": 1, **hired}, {"employee_id": 2, **hired}, {"employee_id": 3, "termination_date": DAY(2021, 1, 1), **hired},
    ])
    none = [_table(spark, name, []) for name in ("salaries", "performance_reviews")]

    scored = models.scoring_rows(employees, *none, "2026-06-30")
    trained = models.training_rows(employees, *none, "2027-06-30")
    team = lambda rows: {(r.employee_id, r.team_size, r.team_leaving_share) for r in rows.collect()}
    assert team(scored) == team(trained) == {(1, 3.0, 1 / 3), (2, 3.0, 1 / 3)}


def test_streams_read_tables_of_several_part_files(spark, tmp_path):
    exits = [{"attrition_id": i, "employee_id": i, "termination_date": DAY(2025, 3, 1 + i), "termination_reason": "Pay"} for i in range(9)]
    _table(spark, "attrition_data", exits).repartition(3).write.parquet(str(tmp_path / "attrition_data.parquet"))
    (row,) = jobs.stream_exit_counts_by_month(spark, str(tmp_path)).collect()
    assert (row.exit_month, row.exits, row.employees) == (DAY(2025, 3, 1), 9, 9)
    _table(spark, "employees", [{"employee_id": i, "job_title": "Old"} for i in range(9)]).write.parquet(str(tmp_path / "employees.parquet"))
    moment = dt.datetime(2025, 1, 1)
    changes = [{"change_id": i, "employee_id": i, "changed_at": moment, "received_at": moment, "change_type": "title", "new_job_title": "New"} for i in range(8)]
    _table(spark, "employee_changes", changes).repartition(3).write.parquet(str(tmp_path / "employee_changes.parquet"))
    titles = jobs.stream_employee_changes_upsert(spark, str(tmp_path)).groupBy("job_title").count()
    assert {tuple(r) for r in titles.collect()} == {("New", 8), ("Old", 1)}


def test_manager_changes_count_once_their_year_is_over(spark):
    employees = _table(spark, "employees", [
        {"employee_id": 1}, {"employee_id": 2, "termination_date": DAY(2025, 2, 28)},
        {"employee_id": 3, "termination_date": DAY(2025, 3, 1)}, {"employee_id": 4, "termination_date": DAY(2024, 2, 28)},
    ])
    events = [(1, 1, 2024), (2, 2, 2024), (2, 2, 2024), (3, 3, 2024), (4, 4, 2024), (5, 1, 2026), (6, 99, 2024)]
    feed = _table(spark, "employee_changes", [
        {"change_id": i, "employee_id": e, "changed_at": dt.datetime(y, 2, 28 + (y == 2024), 12), "received_at": dt.datetime(2026, 3, 1), "change_type": "manager"}
        for i, e, y in events
    ])
    found = timing.manager_change_attrition(employees, feed, "2026-06-30").first()
    assert tuple(found) == (3, 1, Decimal("33.33"))
    assert tuple(timing.manager_change_attrition(employees, feed.limit(0), "2026-06-30").first()) == (0, 0, None)


def test_days_from_the_last_review_to_the_exit(spark):
    employees = _table(spark, "employees", [{"employee_id": i, "termination_date": DAY(2025, 1, 31)} for i in range(1, 6)] + [{"employee_id": 6}])
    of = lambda i, e, day, rating: {"review_id": i, "employee_id": e, "review_date": day, "rating": rating and Decimal(rating)}
    reviews = _table(spark, "performance_reviews", [
        of(1, 1, DAY(2025, 1, 1), "4.50"), of(2, 1, DAY(2025, 2, 1), "1.00"), of(3, 2, DAY(2025, 1, 30), "4.75"),
        of(4, 2, DAY(2025, 1, 30), "5.00"), of(5, 3, DAY(2025, 1, 31), None), of(6, 4, DAY(2025, 3, 1), "3.00"), of(7, 6, DAY(2025, 1, 1), "3.00"),
    ])
    found = {tuple(r) for r in timing.review_to_exit_lag(employees, reviews).collect()}
    assert found == {("4.5 and above", 2, Decimal("15.5"), 1, 30), (None, 1, Decimal("0.0"), 0, 0)}


def test_pay_outside_the_range_issued_last(spark):
    hired = {"hire_date": DAY(2020, 1, 1), "job_title": "Engineering Manager"}
    employees = _table(spark, "employees", [{"employee_id": i, "department_id": 1 + (i > 3), **hired} for i in range(1, 5)])
    salaries = _table(spark, "salaries", [
        {"salary_id": i, "employee_id": i, "salary_amount": Decimal(pay), "effective_date": DAY(2021, 1, 1)} for i, pay in enumerate((50, 100, 300, 100), 1)
    ])
    of = lambda i, low, high: {"pay_range_id": i, "job_level": " manager", "department_id": 1, "minimum_amount": low and Decimal(low), "maximum_amount": Decimal(high)}
    found = lambda *rows: {tuple(r) for r in pay_ranges.salary_band_compliance(employees, salaries, _table(spark, "pay_ranges", rows), "2026-06-30").collect()}
    assert found(of(1, 1, 999), of(2, 60, 200)) == {(1, "Manager", 3, 1, 1, Decimal("66.67")), (2, "Manager", 1, None, None, None)}
    assert found(of(1, 1, 999), of(3, 300, 200)) == {(1, "Manager", 3, None, None, None), (2, "Manager", 1, None, None, None)}
