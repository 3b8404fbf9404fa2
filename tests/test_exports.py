"""Parsing raw CSV export records into typed rows, and the quarantine of bad ones."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from hrlens.schemas import HR_EXPORTS


def _exports(spark, rows):
    return spark.createDataFrame(rows, HR_EXPORTS)


# Made-up export records for the test, including deliberately broken ones.
SALARY_LINES = [
    "salary_id,employee_id,salary_amount,effective_date,end_date,change_reason",
    "1,10,1000.005,2024-01-01,,Hire",
    '2, 11 ,"2000.50",2024-02-29,9999-12-31,"Merit, annual"',
    '3,12,"85,000.00",2024-01-01,,Merit',
    "4,13,100.00,31/12/2024,,Merit",
    "5,14,100.00,2024-01-01",
    "",
    "6,15,99999999.995,2024-01-01,,Overflow",
    '7,16,5.00,2024-01-01,,"unclosed',
    "8,17,-7,2023-02-29,,Bad day",
    '9,18,+3.5,2024-03-01,2024-04-01,"He said ""no"""',
]


def test_csv_files_load_back_without_loss(spark, tmp_path):
    """Texts made up to hold everything that CSV gives a meaning to."""
    from hrlens.sources import csv_files

    texts = [None, "", " ", ' a,"b"\\ ', "x\r\ny\rz\n", '"', "\\", 'a\\"b', "null", "\r", "#x", "é🙂\t ", "﻿start", ",,"]
    rows = [(i or None, text, dt.date(1, 1, 1 + i), i % 2 == 0, Decimal("-0.10")) for i, text in enumerate(texts)] + [(None,) * 5]
    table = spark.createDataFrame(rows, "a bigint, b string, c date, d boolean, e decimal(10,2)")
    csv_files.write_csv(table.repartition(3), str(tmp_path / "csv"))
    back = csv_files.read_csv(spark, table.schema, str(tmp_path / "csv")).collect()
    assert sorted(map(repr, map(tuple, back))) == sorted(map(repr, rows))
