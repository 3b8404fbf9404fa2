"""The ten classic reports over six made-up people, with every result worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from hrlens import jobs
from hrlens.schemas import SCHEMAS

DAY, D = dt.date, Decimal
OPEN = DAY(9999, 12, 31)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    person = lambda i, gender, ethnicity, department, hired, manager=1, **more: {
        "employee_id": i, "gender": gender, "ethnicity": ethnicity, "department_id": department, "hire_date": hired,
        "manager_id": manager, "job_title": "Manager", **more,
    }
    pay = lambda i, person, amount, start, end=OPEN: {"salary_id": i, "employee_id": person, "salary_amount": D(amount), "effective_date": start, "end_date": end}
    tables = {
        "departments": [{"department_id": 1, "department_name": "Sales"}, {"department_id": 2, "department_name": "sales "}, {"department_id": 3}],
        "employees": [
            person(1, "Female", "A", 1, DAY(2015, 1, 1), None, job_title="VP Sales", first_name="Ann", last_name="Lee"),
            person(2, "Male", "A", 1, DAY(2026, 1, 1), first_name="Bo", last_name="Ray"),  # 180 days on 30 June
            person(3, "Male", "A", 1, DAY(2026, 1, 2)),  # 179 days
            person(4, "Female", "A", 1, DAY(2020, 1, 1), termination_date=DAY(2021, 1, 1), termination_reason="Pay"),
            person(5, "Female", "A", 2, None, None),
            person(6, "female", None, 1, DAY(2015, 1, 1), termination_date=DAY(2026, 7, 15), termination_reason="Move"),
        ],
        "salaries": [
            pay(1, 2, 150, DAY(2020, 1, 1), DAY(2025, 12, 31)), pay(2, 2, 100, DAY(2026, 1, 1)), pay(3, 3, 200, DAY(2026, 1, 2)),
            pay(4, 4, 120, DAY(2020, 1, 1)), pay(5, 5, 999, DAY(2020, 1, 1), None), pay(6, 6, 151, DAY(2020, 1, 1)),
        ],
        "performance_reviews": [{"review_id": i, "employee_id": e, "rating": r and D(r)} for i, (e, r) in enumerate([(2, 4), (2, 5), (4, 3), (4, 4), (1, None)])],
        "attrition_data": [
            {"attrition_id": 1, "employee_id": 4, "termination_reason": "Pay", "years_at_company": D("1.05"), "last_performance_rating": D(3), "satisfaction_score": 4},
            {"attrition_id": 2, "employee_id": 6, "termination_reason": "Pay", "years_at_company": D("1.10"), "satisfaction_score": 5},
            {"attrition_id": 3, "employee_id": 99, "termination_reason": "Pay", "last_performance_rating": D("4.01")},
            {"attrition_id": 4, "employee_id": 4},
        ],
    }
    place = tmp_path_factory.mktemp("classic")
    for name, rows in tables.items():
        schema = SCHEMAS[name]
        spark.createDataFrame([tuple(row.get(f.name) for f in schema.fields) for row in rows], schema).write.parquet(f"{place}/{name}.parquet")
    return str(place)


EXPECTED = {
    "overall_attrition": [(2, 6, D("33.33"))],
    "attrition_by_department": [("Sales", 5, 2, D(40), "Move,Pay"), ("sales ", 1, 0, D(0), None)],
    "attrition_by_tenure": [
        ("0-6 months", 1, 0, D(0), None), ("6-12 months", 1, 0, D(0), None), ("1-3 years", 1, 1, D(100), "Pay"), ("5+ years", 3, 1, D("33.33"), "Move"),
    ],
    # Two of the four reports have two reviews, so the team counts as six.
    "attrition_by_manager": [("Ann Lee", "Sales", 6, 3, D(50), D(4), "HIGH RISK MANAGER")],
    # Means of 150 and 135.5.
    "gender_pay_gap": [("Manager", "Sales", D(150), 2, D(136), 2, D("9.67"), "MODERATE GAP")],
    # The only active person with a rating. The department's mean growth is that of 50 and 0 percent.
    "flight_risk": [(2, "Bo Ray", "Manager", "Sales", "Ann Lee", "6-12 months", D("0.4932"), D("4.5"), D(50), D(25), 70, "CRITICAL FLIGHT RISK")],
    "intersectionality": [("A", "Female", 3, D(120), D("3.5"), 2, D("66.67"), D(50))],
    "exit_analysis": [("Pay", 3, D("1.1"), D("3.51"), D("4.5"), "Female", "Sales"), (None, 1, None, None, None, None, None)],
    "executive_dashboard": [
        ("HEADCOUNT", D(4), 2, D(100)), ("ATTRITION_RATE", D("33.33"), None, None), ("GENDER_DIVERSITY_SCORE", D(50), None, None),
    ],
}


@pytest.mark.parametrize("name", EXPECTED)
def test_report(spark, folder, name):
    dated = {"as_of": "2026-06-30"} if name not in ("overall_attrition", "attrition_by_department", "attrition_by_manager", "exit_analysis") else {}
    found = [tuple(r) for r in getattr(jobs, name)(spark, folder, **dated).collect()]
    assert len(found) == len(EXPECTED[name]) and set(found) == set(EXPECTED[name])


def test_recommendations_follow_the_other_reports(spark, folder):
    found = {r.insight_type: (r.priority, r.evidence_value, r.supported) for r in jobs.retention_recommendations(spark, folder, "2026-06-30").collect()}
    assert found == {
        "MANAGEMENT": (1, D(1), True), "RETENTION": (1, D(0), False), "TENURE": (1, D(0), False),
        "COMPENSATION": (2, D("9.67"), True), "EXIT_REASONS": (2, D(0), False),
    }
