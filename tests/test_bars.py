"""Price bars per instrument."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from conftest import TICK_FILES_SCHEMA, TICK_LINES_SCHEMA, tick_file, tick_lines, write_tables
from slopefit.plans.bar_jobs import instrument_bars
from slopefit.session import table_dir


def test_bars_pool_the_files_of_an_instrument(spark, tmp_path):
    files = [tick_file(1, "/a", instrument=" eur/usd "), tick_file(2, "/b"), tick_file(3, "/c", instrument="XXXYYY"), tick_file(4, "/d", instrument=None)]
    lines = tick_lines(1, ["20290101 100000000,3", "20290101 105959999,9", "20290101 110000000,4"])
    lines += tick_lines(2, ["20290101 105959999,5", "20290101 105959999,1", "20290101 100000000,7"])
    lines += tick_lines(3, ["20290101 100000000,8"])
    tables = write_tables(
        spark, tmp_path, tick_files=(files, TICK_FILES_SCHEMA), tick_lines=(lines, TICK_LINES_SCHEMA), instruments=([("EURUSD",)], "instrument string")
    )
    bars = instrument_bars(spark, tables).withColumn("bar_start", F.unix_seconds("bar_start")).collect()
    ten = int(dt.datetime(2029, 1, 1, 10, tzinfo=dt.timezone.utc).timestamp())
    # open: file 1 comes before file 2 at 10:00; close: the later row of file 2 at the last millisecond
    assert sorted(map(tuple, bars)) == [("EURUSD", ten, 3.0, 9.0, 1.0, 1.0, 5, 2), ("EURUSD", ten + 3600, 4.0, 4.0, 4.0, 4.0, 1, 1)]
    left = spark.read.parquet(table_dir(spark, tables, "files_without_instrument")).collect()
    assert sorted(map(tuple, left)) == [(3, "XXXYYY"), (4, None)]
