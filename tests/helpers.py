"""Helpers for comparing Spark results with expected rows or DuckDB SQL."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal
from pathlib import Path

import duckdb

import hrlens

HR_TABLES = [
    "departments",
    "employees",
    "salaries",
    "performance_reviews",
    "attrition_data",
    "employee_changes",
    "hr_exports",
]


def reference_sql(name: str) -> str:
    """The SQL file of that name inside the library."""
    found = list(Path(hrlens.__file__).parent.rglob(f"{name}.sql"))
    assert len(found) == 1, f"{name}.sql: {found}"
    return found[0].read_text()


def duckdb_rows(folder: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in HR_TABLES:
        path = Path(folder) / f"{table}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{path}')")
    rows = con.execute(sql).fetchall()
    con.close()
    return rows


def normal(value):
    if isinstance(value, Decimal):
        return ("n", value.normalize() if value != 0 else Decimal(0))
    if isinstance(value, float):
        return ("n", Decimal(repr(value)).normalize())
    if isinstance(value, int) and not isinstance(value, bool):
        return ("n", Decimal(value))
    if isinstance(value, dt.datetime):
        return ("t", value.replace(tzinfo=None))
    if isinstance(value, (list, tuple)):
        return ("a", tuple(normal(v) for v in value))
    return ("v", value)


def sort_key(row):
    return tuple((v is None, repr(v)) for v in row)


def as_bag(rows) -> list[tuple]:
    return sorted((tuple(normal(v) for v in row) for row in rows), key=sort_key)


def spark_rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def assert_same_rows(actual, expected):
    a, e = as_bag(actual), as_bag(expected)
    assert len(a) == len(e), f"{len(a)} rows, expected {len(e)}"
    for x, y in zip(a, e):
        assert x == y, f"\n  got      {x}\n  expected {y}"
