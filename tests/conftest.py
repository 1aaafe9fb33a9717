"""Shared fixtures: one local Spark session and helpers to build landing rows."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from ledgerscope.sources import LINE_SCHEMA


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .appName("ledgerscope-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        configured = session.conf.get("spark.checkpoint.dir", None)
        session.sparkContext.setCheckpointDir(configured or tempfile.mkdtemp(prefix="ledgerscope-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def scratch(spark) -> str:
    """A fresh folder under the session's checkpoint folder, for written output."""
    base = spark.conf.get("spark.checkpoint.dir", None) or tempfile.gettempdir()
    Path(base).mkdir(parents=True, exist_ok=True)
    return tempfile.mkdtemp(prefix="ledgerscope-test-", dir=base)


def landing(spark, lines, src_file="export-000000.csv", start=None):
    """Landing rows for the given raw lines, numbered from 0 and one minute apart."""
    start = start or dt.datetime(2020, 1, 1)
    rows = [(src_file, i, start + dt.timedelta(minutes=i), line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, LINE_SCHEMA)


@pytest.fixture()
def make_lines(spark):
    """Build a landing table from raw lines: ``make_lines([...], src_file=...)``."""

    def build(lines, src_file="export-000000.csv", start=None):
        return landing(spark, lines, src_file, start)

    return build
