"""Shared fixtures: one local Spark session and builders for small input tables."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import SparkSession

TICK_FILES_SCHEMA = (
    "file_id long, path string, instrument string, source_tz string, layout string, uploaded_at timestamp_ntz, size_bytes long"
)
TICK_LINES_SCHEMA = "file_id long, line_no long, value string, landed_at timestamp_ntz"
FORMULAS_SCHEMA = "formula_id long, tree string, label string, submitter string, submitted_at timestamp_ntz"
REQUESTS_SCHEMA = "request_id long, received_at timestamp_ntz, route string, body string, client string"

T0 = dt.datetime(2029, 1, 1, 0, 0, 0)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="run-tests-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("slopefit-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.local.dir", scratch)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield session


@pytest.fixture(scope="module", autouse=True)
def _clear_cache_after_module(spark):
    """Jobs persist the parsed lines they share; drop them so plans do not pile up across modules."""
    yield
    spark.catalog.clearCache()


@pytest.fixture(scope="session")
def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


def write_tables(spark, folder, **tables) -> str:
    """Write each given table (name -> (rows, schema)) as ``<folder>/<name>.parquet``."""
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(os.path.join(str(folder), f"{name}.parquet"))
    return str(folder)


def tick_file(file_id, path, layout="bid", tz=None, instrument="EURUSD", size=100):
    return (file_id, path, instrument, tz, layout, T0, size)


def tick_lines(file_id, values, start=0, step=1, copies=()):
    """Rows for ``values`` in order; line numbers listed in ``copies`` are delivered twice."""
    rows = []
    for i, v in enumerate(values):
        line_no = start + i * step
        landed = T0 + dt.timedelta(seconds=i)
        rows.append((file_id, line_no, v, landed))
        if line_no in copies:
            rows.append((file_id, line_no, v, landed))
    return rows


def stamp(i: int) -> str:
    """A valid local date-time ``i`` seconds after 2029-01-01 00:00:00."""
    t = T0 + dt.timedelta(seconds=i)
    return t.strftime("%Y%m%d %H%M%S") + "000"
