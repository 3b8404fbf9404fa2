"""Late changes and the headcounts they correct, on made-up people."""

from __future__ import annotations

import datetime as dt

from hrlens.operators.restatements import headcount_restatements
from hrlens.schemas import SCHEMAS


def _table(spark, name, rows):
    schema = SCHEMAS[name]
    return spark.createDataFrame([tuple(row.get(f.name) for f in schema.fields) for row in rows], schema)


def _found(spark, events):
    people = [{"employee_id": i, "department_id": 1, "hire_date": dt.date(2023, 5, 1)} for i in (1, 2)]
    people.append({"employee_id": 3, "department_id": None, "hire_date": dt.date(2024, 2, 29)})
    rows = headcount_restatements(_table(spark, "employees", people), _table(spark, "employee_changes", events), "2024-01", "2024-04")
    return {(r.month_end.month, r.department_id): (r.first_known, r.known_now, r.correction) for r in rows.collect()}


def _event(number, kind, happened, arrived, **new):
    noon = lambda month, day: dt.datetime(2024, month, day, 12)
    return {"change_id": number, "employee_id": 1, "change_type": kind, "changed_at": noon(*happened), "received_at": noon(*arrived), **new}


def test_without_events_nothing_is_corrected(spark):
    assert _found(spark, []) == {(m, 1): (2, 2, 0) for m in (1, 2, 3, 4)} | {(m, None): (1, 1, 0) for m in (2, 3, 4)}


def test_a_late_transfer_moves_a_person_in_the_months_before_it_arrived(spark):
    late = _event(1, " Transfer", (1, 31), (3, 1), new_department_id=2)
    found = _found(spark, [late, late])
    assert {key: found[key] for key in found if key[1]} == {
        (1, 1): (2, 1, -1), (2, 1): (2, 1, -1), (3, 1): (1, 1, 0), (4, 1): (1, 1, 0),
        (1, 2): (0, 1, 1), (2, 2): (0, 1, 1), (3, 2): (1, 1, 0), (4, 2): (1, 1, 0),
    }


def test_an_exit_that_arrives_after_the_rehire_changes_only_its_own_months(spark):
    """The exit of January arrives in April, the rehire of March at once."""
    events = [_event(1, "terminate", (1, 10), (4, 2), new_termination_date=dt.date(2024, 1, 10)), _event(2, "rehire", (3, 5), (3, 5))]
    found = _found(spark, events)
    assert [found[m, 1] for m in (1, 2, 3, 4)] == [(2, 1, -1), (2, 1, -1), (2, 2, 0), (2, 2, 0)]
