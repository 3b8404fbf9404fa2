"""Ranges of chance over made-up groups whose possible draws are few enough to list, and over a large one."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import numpy as np
import pytest

from hrlens import jobs
from hrlens.plans import error_ranges
from hrlens.schemas import SCHEMAS


def _table(spark, name, rows):
    schema = SCHEMAS[name]
    return spark.createDataFrame([tuple(row.get(f.name) for f in schema.fields) for row in rows], schema)


def _ranges(spark, groups):
    """Groups are (department, gender, amounts, leavers among them)."""
    day, people, pay = dt.date(2020, 1, 1), [], []
    for department, gender, amounts, leavers in groups:
        for k, amount in enumerate(amounts):
            i = len(people)
            gone = dt.date(2030, 1, 1) if k < leavers else None  # known already, but still to come
            people.append({"employee_id": i, "department_id": department, "gender": gender, "ethnicity": str(department), "hire_date": day, "termination_date": gone})
            pay.append({"salary_id": i, "employee_id": i, "salary_amount": amount and Decimal(amount), "effective_date": day})
    departments = _table(spark, "departments", [{"department_id": d, "department_name": str(d)} for d in {g[0] for g in groups}])
    rows = error_ranges.report_error_ranges(_table(spark, "employees", people), departments, _table(spark, "salaries", pay), "2026-06-30")
    return {(r.group_1, r.group_2): (r.value, r.low, r.high) for r in rows.collect()}


def test_small_groups(spark):
    groups = [(1, "Male", [100, 200, None], 0), (1, "Female", [100, 100], 0), (2, "Male", [None] * 3, 3), (2, "Female", [50] * 4, 2)]
    found = _ranges(spark, groups)
    # Men's mean is 100 in a quarter of all draws and 200 in another.
    assert found["Individual Contributor", "1"] == (Decimal("33.33"), 0, 50)
    assert found["Individual Contributor", "2"] == (None, None, None)
    assert found["1", "Male"] == (0, 0, 0) and found["2", "Male"] == (100, 100, 100)
    assert found["2", "Female"] == (50, 0, 100), "one draw in 16 has no leaver"
    assert ("1", "Female") not in found and found == _ranges(spark, groups)


@pytest.mark.parametrize("listed", [100, 5000])
def test_larger_groups_have_the_range_of_their_standard_error(spark, monkeypatch, listed):
    monkeypatch.setattr(error_ranges, "LISTED", listed)
    men, women = ([*map(int, np.random.default_rng(s).normal(mean, 90, 900))] for s, mean in ((1, 1000), (2, 900)))
    value, low, high = map(float, _ranges(spark, [(1, "Male", men, 0), (1, "Female", women, 0)])["Individual Contributor", "1"])
    error = 100 * np.hypot(np.std(women) / np.mean(men), np.std(men) * np.mean(women) / np.mean(men) ** 2) / 30
    assert low == pytest.approx(value - 1.96 * error, abs=0.2 * error) and high == pytest.approx(value + 1.96 * error, abs=0.2 * error)


def test_one_range_for_each_figure(spark, tiny):
    rows = jobs.report_error_ranges(spark, tiny).collect()
    reported = jobs.gender_pay_gap_point_in_time(spark, tiny).count() + jobs.intersectionality_per_employee(spark, tiny).count()
    assert len(rows) == reported > 0
    assert all(r.low <= r.high for r in rows if r.value is not None)
