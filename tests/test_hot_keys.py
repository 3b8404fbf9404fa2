"""One made-up employee or file with most of the rows gets the same results as any other."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from hrlens import jobs
from hrlens.plans import quality
from hrlens.schemas import SCHEMAS


def _table(spark, name, rows):
    schema = SCHEMAS[name]
    return spark.createDataFrame([tuple(row.get(f.name) for f in schema.fields) for row in rows], schema)


def test_the_key_gate_stops_a_load(spark, tmp_path):
    for name in ("departments", "employees", "salaries", "performance_reviews", "attrition_data", "employee_changes"):
        rows = [{"department_id": 5}, {"department_id": 5}] if name == "departments" else []
        _table(spark, name, rows).write.parquet(f"{tmp_path}/{name}.parquet")
    assert jobs.check_primary_keys(spark, str(tmp_path)).count() == 1
    with pytest.raises(quality.DataQualityError):
        jobs.check_primary_keys(spark, str(tmp_path), gate=True)
