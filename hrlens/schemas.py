"""Declared schemas of the HR tables and their keys.

Every table is read with an explicit schema, never with schema inference, so
that a column changing type in the files fails the read instead of silently
changing results.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


SALARY = DecimalType(10, 2)
RATING = DecimalType(3, 2)
YEARS = DecimalType(5, 2)

DEPARTMENTS = _schema(
    ("department_id", LongType()),
    ("department_name", StringType()),
    ("cost_center", StringType()),
    ("headcount_budget", IntegerType()),
)

EMPLOYEES = _schema(
    ("employee_id", LongType()),
    ("first_name", StringType()),
    ("last_name", StringType()),
    ("gender", StringType()),
    ("ethnicity", StringType()),
    ("age", IntegerType()),
    ("hire_date", DateType()),
    ("termination_date", DateType()),
    ("termination_reason", StringType()),
    ("department_id", LongType()),
    ("manager_id", LongType()),
    ("job_title", StringType()),
    ("location", StringType()),
)

SALARIES = _schema(
    ("salary_id", LongType()),
    ("employee_id", LongType()),
    ("salary_amount", SALARY),
    ("effective_date", DateType()),
    ("end_date", DateType()),
    ("change_reason", StringType()),
)

PERFORMANCE_REVIEWS = _schema(
    ("review_id", LongType()),
    ("employee_id", LongType()),
    ("review_date", DateType()),
    ("review_period", StringType()),
    ("rating", RATING),
    ("reviewer_id", LongType()),
    ("comments", StringType()),
)

ATTRITION_DATA = _schema(
    ("attrition_id", LongType()),
    ("employee_id", LongType()),
    ("termination_date", DateType()),
    ("termination_reason", StringType()),
    ("exit_interview_feedback", StringType()),
    ("years_at_company", YEARS),
    ("last_performance_rating", RATING),
    ("satisfaction_score", IntegerType()),
    ("eligible_for_rehire", BooleanType()),
)

EMPLOYEE_CHANGES = _schema(
    ("change_id", LongType()),
    ("employee_id", LongType()),
    ("changed_at", TimestampType()),
    ("received_at", TimestampType()),
    ("change_type", StringType()),
    ("new_department_id", LongType()),
    ("new_manager_id", LongType()),
    ("new_job_title", StringType()),
    ("new_location", StringType()),
    ("new_termination_date", DateType()),
    ("new_termination_reason", StringType()),
)

HR_EXPORTS = _schema(
    ("record_id", LongType()),
    ("export_name", StringType()),
    ("file_name", StringType()),
    ("line_no", LongType()),
    ("record", StringType()),
)

PAY_RANGES = _schema(
    ("pay_range_id", LongType()),
    ("job_level", StringType()),
    ("department_id", LongType()),
    ("minimum_amount", DecimalType(10, 2)),
    ("midpoint_amount", DecimalType(10, 2)),
    ("maximum_amount", DecimalType(10, 2)),
)

# The five typed tables of the HR database, parents first.
TYPED_TABLES: dict[str, StructType] = {
    "departments": DEPARTMENTS,
    "employees": EMPLOYEES,
    "salaries": SALARIES,
    "performance_reviews": PERFORMANCE_REVIEWS,
    "attrition_data": ATTRITION_DATA,
}

SCHEMAS: dict[str, StructType] = {
    **TYPED_TABLES,
    "employee_changes": EMPLOYEE_CHANGES,
    "hr_exports": HR_EXPORTS,
    "pay_ranges": PAY_RANGES,
}

# Primary key of each table.
PRIMARY_KEYS: dict[str, str] = {
    "departments": "department_id",
    "employees": "employee_id",
    "salaries": "salary_id",
    "performance_reviews": "review_id",
    "attrition_data": "attrition_id",
    "employee_changes": "change_id",
}

# Declared references: name -> (child table, child column, parent table, parent key).
FOREIGN_KEYS: dict[str, tuple[str, str, str, str]] = {
    "employee_department": ("employees", "department_id", "departments", "department_id"),
    "employee_manager": ("employees", "manager_id", "employees", "employee_id"),
    "salary_employee": ("salaries", "employee_id", "employees", "employee_id"),
    "review_employee": ("performance_reviews", "employee_id", "employees", "employee_id"),
    "review_reviewer": ("performance_reviews", "reviewer_id", "employees", "employee_id"),
    "exit_employee": ("attrition_data", "employee_id", "employees", "employee_id"),
}

# Declared text lengths, in characters.
MAX_LENGTHS: dict[str, dict[str, int]] = {
    "departments": {"department_name": 100, "cost_center": 20},
    "employees": {
        "first_name": 50,
        "last_name": 50,
        "gender": 20,
        "ethnicity": 50,
        "termination_reason": 100,
        "job_title": 100,
        "location": 100,
    },
    "salaries": {"change_reason": 50},
    "performance_reviews": {"review_period": 20},
    "attrition_data": {"termination_reason": 100},
}

# Value ranges that the schema states only as comments: (low, high) inclusive.
VALUE_RANGES: dict[str, dict[str, tuple[Decimal | int, Decimal | int]]] = {
    "performance_reviews": {"rating": (Decimal("1.00"), Decimal("5.00"))},
    "attrition_data": {
        "last_performance_rating": (Decimal("1.00"), Decimal("5.00")),
        "satisfaction_score": (1, 10),
    },
}
