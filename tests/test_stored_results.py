"""Stored results: earlier ones survive later calls and failures, and belong to one formula and method."""

from __future__ import annotations

import os

import pytest
from conftest import TICK_FILES_SCHEMA, TICK_LINES_SCHEMA, T0, stamp, tick_file, tick_lines, write_tables

from slopefit.plans import request_jobs, scoring_jobs, series_jobs
from slopefit.streaming import jobs as streaming

REGISTRY = "path string, file_id long, request_id long, received_at timestamp_ntz"


@pytest.fixture
def folder(spark, tmp_path):
    values = [f"{stamp(i)},{1.0 + i * i / 10}" for i in range(6)]
    return write_tables(spark, tmp_path, tick_files=([tick_file(1, "a.csv")], TICK_FILES_SCHEMA), tick_lines=(tick_lines(1, values), TICK_LINES_SCHEMA))


def test_registry_is_written_and_merges_once(spark, tmp_path):
    path = str(tmp_path / "registry")
    request_jobs.merge_registry(spark, spark.createDataFrame([("a.csv", 1, 7, T0)], REGISTRY), path)
    request_jobs.merge_registry(spark, spark.createDataFrame([("a.csv", 1, 7, T0), ("b.csv", 2, 8, T0)], REGISTRY), path)
    stored = {r["path"]: (r["first_request_id"], r["requests"]) for r in spark.read.parquet(path).collect()}
    assert stored == {"a.csv": (7, 1), "b.csv": (8, 1)}


def test_unreadable_registry_history_is_an_error_and_stays(spark, tmp_path):
    path = str(tmp_path / "registry")
    os.makedirs(f"{path}_requests")
    broken = tmp_path / "registry_requests" / "part-0.parquet"
    broken.write_bytes(b"deliberately not a Parquet file, made up for this test")
    with pytest.raises(Exception):
        request_jobs.merge_registry(spark, spark.createDataFrame([("a.csv", 1, 7, T0)], REGISTRY), path)
    assert broken.exists()


def test_scores_of_two_methods_stay_apart(spark, folder):
    backward = scoring_jobs.score_all_files(spark, folder, method="backward")
    central = scoring_jobs.score_all_files(spark, folder, method="central")
    assert [r["n_rows"] for r in backward.collect()] == [5]
    assert [r["n_rows"] for r in central.collect()] == [4]


def test_running_scores_of_two_methods_stay_apart(spark, folder):
    assert [r["n_rows"] for r in streaming.stream_running_score(spark, folder, method="backward").collect()] == [5]
    assert [r["n_rows"] for r in streaming.stream_running_score(spark, folder, method="central").collect()] == [4]


def test_model_slope_needs_only_the_derivatives(spark, folder):
    tree = '{"function": "mul", "operands": [{"function": "var_0"}, {"function": "var_1"}]}'
    rows = series_jobs.model_slope(spark, folder, tree, pair=(1, 3)).collect()
    assert [r["model"] for r in rows] == [0.0] * 6  # no var_3 in the formula: 0 / var_0


def test_series_without_good_lines_is_empty(spark, tmp_path):
    folder = write_tables(spark, tmp_path, tick_files=([tick_file(1, "a.csv")], TICK_FILES_SCHEMA), tick_lines=(tick_lines(1, ["none"]), TICK_LINES_SCHEMA))
    assert series_jobs.ingest_tick_lines(spark, folder).count() == 0
