"""Text tick files read by path, split into many small parts."""

from __future__ import annotations

import pytest
from pyspark.errors import AnalysisException

from conftest import TICK_FILES_SCHEMA, TICK_LINES_SCHEMA, stamp, tick_file, tick_lines, write_tables
from slopefit.plans.series_jobs import ingest_tick_lines
from slopefit.plans.text_jobs import ingest_text_files

# Invented lines: blank ones first, so that a whole split holds nothing but newlines.
LINES = [""] * 70 + ["# time,bid"] + [f"{stamp(i)},{i}.5" if i % 7 else "no time,1\r" for i in range(200)]


def test_split_files_give_the_series_of_the_same_lines(spark, tmp_path):
    files = [tick_file(1, "/a"), tick_file(2, "/b", tz="Europe/Paris")]
    tables = write_tables(
        spark, tmp_path / "tables", tick_files=(files, TICK_FILES_SCHEMA), tick_lines=(tick_lines(1, LINES) + tick_lines(2, LINES[::-1]), TICK_LINES_SCHEMA)
    )
    folder = tmp_path / "text"
    folder.mkdir()
    for file_id, lines in ((1, LINES), (2, LINES[::-1])):
        (folder / f"{file_id}.txt").write_bytes("".join(f"{x}\n" for x in lines).encode())
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64")
    try:
        found = ingest_text_files(spark, str(folder), spark.createDataFrame(files, TICK_FILES_SCHEMA), str(tmp_path / "out"), span=16)
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    wanted = ingest_tick_lines(spark, tables)
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, wanted.select(*[c if c != "pos" else "line_no" for c in found.columns]).collect()))
    reasons = spark.read.parquet(str(tmp_path / "out/quarantine")).groupBy("file_id", "reason").count().collect()
    assert sorted(map(tuple, reasons)) == [(1, "bad_time", 29), (1, "blank", 70), (2, "bad_time", 29), (2, "blank", 70)]


def test_missing_path_is_an_error_and_an_empty_file_has_no_rows(spark, tmp_path):
    files = spark.createDataFrame([tick_file(3, "/c")], TICK_FILES_SCHEMA)
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        ingest_text_files(spark, str(tmp_path / "nowhere"), files)
    (tmp_path / "3.txt").write_text("")
    assert ingest_text_files(spark, str(tmp_path / "3.txt"), files).count() == 0
