"""Shared fixtures: one local Spark session and the folders of example tables.

The example tables live under $TEST_DATA_DIR, which holds the sf0.001, sf0.01
and sf0.1 folders; tests that need them are skipped when it is not set.
"""

from __future__ import annotations

import os
import tempfile
from pathlib import Path

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="hrlens-tests-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("hrlens-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.warehouse.dir", f"{scratch}/warehouse")
        .config("spark.checkpoint.dir", f"{scratch}/checkpoints")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return Path(root)


@pytest.fixture(scope="session")
def small(data_root) -> str:
    """The sf0.01 tables."""
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def tiny(data_root) -> str:
    """The sf0.001 tables."""
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def odd(data_root) -> str:
    """The small copy with NULLs, repeated rows and repeated keys, beside the scale folders."""
    folder = data_root / "odd"
    if not folder.exists():
        folder = data_root.parent / "odd"
    if not folder.exists():
        pytest.skip("no odd tables")
    return str(folder)
