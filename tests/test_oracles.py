"""Spark queries against their plain-SQL statements, run by DuckDB on the same tables."""

from __future__ import annotations

import datetime as dt
import os

import duckdb
import pytest

from slopefit.plans import quality_jobs, request_jobs, scoring_jobs, series_jobs

CASES = [
    (series_jobs.drop_comments, series_jobs.DROP_COMMENTS_SQL),
    (series_jobs.with_row_index, series_jobs.WITH_ROW_INDEX_SQL),
    (scoring_jobs.order_row_index, scoring_jobs.ORDER_ROW_INDEX_SQL),
    (quality_jobs.dedupe_redelivered_lines, quality_jobs.DEDUPE_REDELIVERED_LINES_SQL),
    (quality_jobs.file_width_profile, quality_jobs.FILE_WIDTH_PROFILE_SQL),
    (quality_jobs.late_landed_lines, quality_jobs.LATE_LANDED_LINES_SQL),
    (request_jobs.request_volume_by_day, request_jobs.REQUEST_VOLUME_BY_DAY_SQL),
    (request_jobs.dedupe_requests, request_jobs.DEDUPE_REQUESTS_SQL),
]


def _norm(v):
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def duckdb_rows(folder: str, sql: str, columns: list[str]):
    con = duckdb.connect()
    for name in ("tick_lines", "tick_files", "orders", "api_requests"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(folder, name + '.parquet')}')")
    rel = con.execute(f"SELECT {', '.join(columns)} FROM ({sql})")
    return sorted((tuple(_norm(v) for v in row) for row in rel.fetchall()), key=repr)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_query_matches_sql(spark, data_root, scale, job, sql):
    folder = os.path.join(data_root, scale) if scale != "odd" else os.path.join(os.path.dirname(data_root.rstrip("/")), "testdata", "odd")
    if scale == "odd":
        folder = os.path.join(data_root, "odd")
    got_df = job(spark, folder)
    got = sorted((tuple(_norm(v) for v in row) for row in got_df.collect()), key=repr)
    assert got == duckdb_rows(folder, sql, got_df.columns)
