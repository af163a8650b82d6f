"""Tick parsing, quarantine reasons, dense row index and neighbours."""

from __future__ import annotations

import datetime as dt
import math

import pandas as pd
import pytest
from pyspark.sql import functions as F

from conftest import T0, TICK_FILES_SCHEMA, TICK_LINES_SCHEMA, stamp, tick_file, tick_lines, write_tables
from slopefit.operators import series as sr
from slopefit.plans import quality_jobs, series_jobs
from slopefit.plans.tickdata import TickData
from slopefit.sources import lines as ln

# Made-up tick text for the tests, with every kind of dirt the parser handles.
FILE_ONE = [
    "# header line",
    f"{stamp(0)},1.10",
    f"{stamp(1)},1.20,,",
    "",
    " # indented, so not a comment",
    f"{stamp(2)}",
    "20290132 000000000,1.3",
    f"{stamp(3)},N/A",
    f'{stamp(4)},"1.4"',
    f"  {stamp(5)} ,\t1.50\r",
    f"{stamp(6)},1.6,9,9,9",
    f"{stamp(7)},0x1F",
    ",,,",
    f"{stamp(8)},1e-3",
]
FILE_TWO = ["20000530 172736000,0.930200,0.9303,5", "20000530 172737000,0.5,0.6,7"]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("ticks")
    files = [tick_file(1, "a.csv", "bid"), tick_file(2, "b.csv", "bid_ask_vol", tz="Europe/London")]
    lines = tick_lines(1, FILE_ONE, start=10, step=3, copies={13}) + tick_lines(2, FILE_TWO) + tick_lines(99, [f"{stamp(0)},1"])
    return write_tables(spark, folder, tick_files=(files, TICK_FILES_SCHEMA), tick_lines=(lines, TICK_LINES_SCHEMA))


def test_quarantine_reasons(spark, tables):
    got = {(r.file_id, r.line_no): r.reason for r in series_jobs.quarantine_bad_lines(spark, tables).collect()}
    line = lambda i: 10 + 3 * i
    expected = {
        (1, line(3)): "blank",
        (1, line(4)): "bad_time",
        (1, line(5)): "short",
        (1, line(6)): "bad_time",
        (1, line(7)): "bad_number",
        (1, line(8)): "bad_number",
        (1, line(11)): "bad_number",
        (1, line(12)): "blank",
        (99, 0): "no_file",
    }
    assert got == expected


def test_series_rows_and_values(spark, tables):
    rows = series_jobs.ingest_tick_lines(spark, tables).orderBy("file_id", "row_idx").collect()
    one = [r for r in rows if r.file_id == 1]
    assert [r.row_idx for r in one] == list(range(5))
    assert [r.var_1 for r in one] == [1.10, 1.20, 1.50, 1.6, 1e-3]
    assert all(r.var_2 is None and r.var_3 is None for r in one)
    two = [r for r in rows if r.file_id == 2]
    assert two[0].var_0 == 959704056000.0
    assert (two[0].var_1, two[0].var_2, two[0].var_3) == (0.9302, 0.9303, 5.0)


def test_parse_and_epoch_columns(spark, tables):
    parsed = {(r.file_id, r.line_no): r for r in series_jobs.parse_ticks(spark, tables).collect()}
    assert parsed[(1, 13)].n_fields == 2 and parsed[(1, 13)].ok
    assert parsed[(1, 25)].n_fields == 1 and not parsed[(1, 25)].ok
    assert parsed[(1, 28)].n_fields == 2 and not parsed[(1, 28)].ok and parsed[(1, 28)].var_0 is None
    stamps = {(r.file_id, r.line_no): r for r in series_jobs.with_epoch_millis(spark, tables).collect()}
    assert stamps[(2, 0)].epoch_ms == 959704056000
    assert stamps[(1, 28)].stamp == "20290132 000000000" and stamps[(1, 28)].epoch_ms is None
    assert (99, 0) not in stamps


def test_line_quality_law(spark, tables):
    rows = quality_jobs.line_quality_report(spark, tables).collect()
    for r in rows:
        assert r.lines == r.comments + r.good + r.blank + r.short + r.bad_time + r.bad_number
    one = [r for r in rows if r.file_id == 1][0]
    assert (one.lines, one.comments, one.good, one.copies) == (14, 1, 5, 1)


def _brute_force(lines: pd.DataFrame) -> pd.DataFrame:
    lines = lines.sort_values(["file_id", "line_no"])
    lines["row_idx"] = lines.groupby("file_id").cumcount()
    lines["prev_v"] = lines.groupby("file_id")["v"].shift(1)
    lines["next_v"] = lines.groupby("file_id")["v"].shift(-1)
    return lines


@pytest.mark.parametrize("span,fan", [(1, 2), (2, 3), (3, 4096), (7, 2), (1 << 16, 4096)])
def test_row_index_and_neighbours_do_not_depend_on_span(spark, tmp_path, span, fan):
    import random

    rng = random.Random(span)
    rows, values = [], []
    for file_id, n in [(1, 40), (2, 1), (3, 17)]:
        line_nos = sorted(rng.sample(range(500), n))
        for i, ln in enumerate(line_nos):
            v = round(rng.uniform(1, 2), 4)
            rows.append((file_id, ln, f"{stamp(ln)},{v}", None))
            values.append((file_id, ln, v))
    rows = [(a, b, c, pd.Timestamp("2029-01-02").to_pydatetime()) for a, b, c, _ in rows]
    folder = write_tables(
        spark,
        tmp_path,
        tick_files=([tick_file(i, f"{i}.csv") for i in (1, 2, 3)], TICK_FILES_SCHEMA),
        tick_lines=(rows, TICK_LINES_SCHEMA),
    )
    expected = _brute_force(pd.DataFrame(values, columns=["file_id", "line_no", "v"]))
    series = TickData(spark, folder, span=span, fan=fan).series.repartition(5)
    got = series.select("file_id", "line_no", "row_idx", "prev_var_1", "next_var_1").toPandas().sort_values(["file_id", "line_no"])
    assert got.row_idx.tolist() == expected.row_idx.tolist()
    assert got.prev_var_1.fillna(-1).tolist() == expected.prev_v.fillna(-1).tolist()
    assert got.next_var_1.fillna(-1).tolist() == expected.next_v.fillna(-1).tolist()
    index = series_jobs.with_row_index(spark, folder, span=span).toPandas().sort_values(["file_id", "line_no"])
    assert index.row_idx.tolist() == expected.row_idx.tolist()


def _series_from_values(spark, tmp_path, values, layout="bid_ask"):
    """A one-file table whose rows carry the given value pairs (time is ignored)."""
    lines = [f"{stamp(i)},{','.join(str(x) for x in row)}" for i, row in enumerate(values)]
    return write_tables(
        spark,
        tmp_path,
        tick_files=([tick_file(1, "f.csv", layout)], TICK_FILES_SCHEMA),
        tick_lines=(tick_lines(1, lines), TICK_LINES_SCHEMA),
    )


def test_backward_and_central_slopes(spark, tmp_path):
    folder = _series_from_values(spark, tmp_path, [(10, 1), (100, 100), (20, 5)])
    back = {r.row_idx: r.slope for r in series_jobs.backward_slope(spark, folder, pair=(1, 2)).collect()}
    assert back == {1: 90 / 99, 2: 80 / 95}
    central = {r.row_idx: r.slope for r in series_jobs.central_slope(spark, folder, pair=(1, 2)).collect()}
    assert central == {1: 2.5}


def test_zero_divisor_is_ieee(spark, tmp_path):
    folder = _series_from_values(spark, tmp_path, [(1, 5), (2, 5), (2, 5)])
    back = {r.row_idx: r.slope for r in series_jobs.backward_slope(spark, folder, pair=(1, 2)).collect()}
    assert back[1] == -math.inf and math.isnan(back[2])


def test_pair_checks_run_before_any_job(spark):
    with pytest.raises(ValueError):
        series_jobs.backward_slope(spark, "/nonexistent", pair=(1, 1))
    with pytest.raises(ValueError):
        series_jobs.central_slope(spark, "/nonexistent", pair=(0, 4))


def test_pairwise_slopes_follow_layout_width(spark, tmp_path):
    folder = _series_from_values(spark, tmp_path, [(1, 2), (3, 5), (4, 9)])
    pairs = {(r.x_var, r.y_var) for r in series_jobs.pairwise_slopes(spark, folder).collect()}
    assert pairs == {(0, 1), (0, 2), (1, 2)}


def test_strict_series_rejects_a_file_with_a_bad_line(spark, tables):
    rows, files = TickData(spark, tables).strict()
    state = {r.file_id: (r.strict_ok, r.strict_width) for r in files.collect()}
    assert state[1] == (False, 1) and state[2] == (True, 3)
    assert {r.file_id for r in rows.select("file_id").distinct().collect()} == {2}


@pytest.fixture
def many_lines(spark, tmp_path, monkeypatch):
    """Ten files of eight lines, one of them delivered twice, where a task should group eight lines."""
    monkeypatch.setattr(ln, "TASK_LINES", 8)
    rows = [row for f in range(10) for row in tick_lines(f, [f"{stamp(i)},1.{i}" for i in range(8)], copies={3})]
    return write_tables(spark, tmp_path, tick_lines=(rows, TICK_LINES_SCHEMA), tick_files=([tick_file(f, f"{f}.csv") for f in range(10)], TICK_FILES_SCHEMA))


def test_more_lines_are_grouped_by_more_tasks(spark, many_lines):
    found = ln.distinct_lines(TickData(spark, many_lines).tick_lines)
    assert found.rdd.getNumPartitions() == 12
    assert sorted(r["copies"] for r in found.collect()) == [1] * 70 + [2] * 10
    assert quality_jobs.dedupe_redelivered_lines(spark, many_lines).count() == 80


def test_comments_are_dropped_by_more_tasks_for_more_lines(spark, many_lines):
    found = series_jobs.drop_comments(spark, many_lines)
    assert found.rdd.getNumPartitions() == 12
    assert found.count() == 80


def test_late_lines_are_found_by_more_tasks_for_more_lines(spark, many_lines):
    late = (0, 100, "late", T0 + dt.timedelta(days=1)), (0, 101, "in time", T0)
    spark.createDataFrame(late, TICK_LINES_SCHEMA).write.mode("append").parquet(f"{many_lines}/tick_lines.parquet")
    found = quality_jobs.late_landed_lines(spark, many_lines)
    assert found.rdd.getNumPartitions() == 12
    assert (0, 100) in [(r["file_id"], r["line_no"]) for r in found.collect()]


def test_bad_lines_are_split_once_and_not_kept(spark, many_lines):
    bad = [(3, 100, f"{stamp(1)},x", T0), (3, 101, "# a comment", T0), (3, 102, f" {stamp(2)} , 2.5 ,", T0), (3, 103, "", T0)]
    spark.createDataFrame(bad, TICK_LINES_SCHEMA).write.mode("append").parquet(f"{many_lines}/tick_lines.parquet")
    found = series_jobs.quarantine_bad_lines(spark, many_lines)
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("split(") == 1 and "InMemoryRelation" not in plan
    assert sorted((r["line_no"], r["reason"]) for r in found.collect()) == [(100, "bad_number"), (103, "blank")]


def test_series_keeps_no_texts_of_lines(spark, many_lines):
    spark.catalog.clearCache()
    data = TickData(spark, many_lines)
    assert data.series.count() == 80
    assert spark.sparkContext._jsc.getPersistentRDDs().size() == 1  # the rows with their neighbours, not the lines they are parsed from
    assert sr.good_rows(data.classified)._jdf.queryExecution().optimizedPlan().toString().count("split(") == 1


def test_files_that_load_strictly_are_found_in_one_reading(spark, tmp_path):
    files = {
        1: ["# a comment", f"{stamp(0)},1,2,3,4,5", f"{stamp(1)},1,2,3,4,5,x"],
        2: [f"{stamp(0)},1,2,3,4,5", f"{stamp(1)},1,2,3,4,x"],
        3: [f"{stamp(0)},1,2", f"{stamp(1)},1"],
        4: [f"{stamp(0)},1", f"{stamp(1)},1,x", " ,"],
        5: [f"{stamp(0)},1", "20290132 000000000,1"],
        6: [f"{stamp(0)} , 1 ", f"{stamp(1)},1,x"],
        7: ["# only comments"],
    }
    lines = [row for f, values in files.items() for row in tick_lines(f, values, copies={1})]
    folder = write_tables(spark, tmp_path, tick_lines=(lines, TICK_LINES_SCHEMA), tick_files=([tick_file(f, f"{f}.csv") for f in files], TICK_FILES_SCHEMA))
    data = TickData(spark, folder)
    found = sr.strict_files(data.lines)
    assert found._jdf.queryExecution().optimizedPlan().toString().count("split(") == 1
    found = {r["file_id"]: (r["data_lines"], r["strict_ok"]) for r in found.collect()}
    assert found == {1: (2, True), 2: (2, False), 3: (2, False), 4: (3, False), 5: (2, False), 6: (2, True)}
    assert found == {r["file_id"]: (r["data_lines"], r["strict_ok"]) for r in data.strict()[1].collect()}
