"""Live headcounts against the batch result: in any order, after redelivery and after restarts."""

from __future__ import annotations

import datetime as dt
import random
from hrlens.schemas import SCHEMAS
from hrlens.streaming import feeds, headcount


def _table(spark, name, rows):
    schema = SCHEMAS[name]
    return spark.createDataFrame([tuple(row.get(f.name) for f in schema.fields) for row in rows], schema)


def test_without_events_the_stored_employees_count(spark, tmp_path):
    employees = _table(spark, "employees", [{"employee_id": 1, "department_id": 5}])
    _table(spark, "employee_changes", []).write.parquet(str(tmp_path / "feed"))
    feeds.run_to_end(headcount.department_headcount(employees, str(tmp_path / "feed"), str(tmp_path / "checkpoint"), str(tmp_path / "counts")))
    (row,) = headcount.headcount_report(feeds.read_latest(spark, str(tmp_path / "counts"))).collect()
    assert (row.department_id, row.total_employees, row.headcount, row.leavers) == (5, 1, 1, 0)


def test_one_of_repeated_rows_moves_and_later_tables_change_no_earlier_counts(spark, tmp_path):
    day, work = dt.datetime(2025, 1, 1), str(tmp_path)
    first = [{"employee_id": 1, "department_id": 5}, {"employee_id": 1, "department_id": 5}, {"employee_id": 2}, {"employee_id": None}]
    later = [{"employee_id": 1, "department_id": 6}, {"employee_id": 2}]
    for number, (stored, target) in enumerate([(first, 6), (later, 7)]):
        event = {"change_id": number, "employee_id": 1, "changed_at": day + dt.timedelta(number), "change_type": "transfer", "new_department_id": target}
        _table(spark, "employee_changes", [event]).write.mode("append").parquet(f"{work}/feed")
        feeds.run_to_end(headcount.department_headcount(_table(spark, "employees", stored), f"{work}/feed", f"{work}/checkpoint", f"{work}/counts"))
        report = headcount.headcount_report(feeds.read_latest(spark, f"{work}/counts")).collect()
        assert {r.department_id: r.total_employees for r in report} == {5: 1, target: 1, None: 2}


def test_events_are_counted_without_python_workers(spark, tmp_path):
    _table(spark, "employee_changes", []).write.parquet(str(tmp_path / "feed"))
    moment = dt.datetime(2025, 1, 1)
    event = {"change_id": 1, "employee_id": 1, "changed_at": moment, "received_at": moment, "change_type": "terminate", "new_termination_date": moment.date()}
    _table(spark, "employee_changes", [event]).write.mode("append").parquet(str(tmp_path / "feed"))
    employees = _table(spark, "employees", [{"employee_id": 1, "department_id": 5}])
    query = headcount.department_headcount(employees, str(tmp_path / "feed"), str(tmp_path / "checkpoint"), str(tmp_path / "counts"))
    feeds.run_to_end(query)
    plan = query._jsq.explainInternal(False)
    assert "StateStoreSave" in plan and "Python" not in plan and "Pandas" not in plan
