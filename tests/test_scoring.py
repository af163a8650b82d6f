"""Scores against hand-computed fixtures, the batch scorer against the column scorer."""

from __future__ import annotations

import json
import math

import pytest
from pyspark.sql import functions as F

from conftest import TICK_FILES_SCHEMA, TICK_LINES_SCHEMA, tick_file, tick_lines, write_tables
from slopefit.functions import formula as fm
from slopefit.operators import batch_scoring as bs
from slopefit.operators import scoring as sc
from slopefit.operators.sequence import sequence_neighbours
from slopefit.plans import scoring_jobs
from slopefit.plans.tickdata import TickData

FLOOR = -1.7976931348623157e308


def f(name, *ops):
    node = {"function": name}
    if ops:
        node["operands"] = list(ops)
    return node


V0, V1, V2 = f("var_0"), f("var_1"), f("var_2")


def series(spark, rows, span=2):
    """A single series from explicit variable rows, with neighbours (tiny buckets on purpose)."""
    width = len(rows[0]) - 1
    padded = [(i, *[float(v) for v in r], *([None] * (3 - width))) for i, r in enumerate(rows)]
    df = spark.createDataFrame(padded, "row_idx long, var_0 double, var_1 double, var_2 double, var_3 double")
    s = sequence_neighbours(df, [], "row_idx", [f"var_{j}" for j in range(4)], span=span, index="_i")
    return s.withColumn("width", F.lit(width))


def pair_scores(spark, rows, tree, method, pairs):
    node = fm.parse_formula(tree)
    return {(r.x_var, r.y_var): r for r in sc.pair_scores(series(spark, rows), node, method, pairs, []).collect()}


def test_two_rows_score_minus_ln_10(spark):
    got = pair_scores(spark, [(10, 0.1), (11, 0.2)], f("sin", f("plus", V0, V1)), "backward", [(0, 1)])[(0, 1)]
    assert abs(got.score + math.log(10)) < 1e-9


ROWS = [(1, 2, 1), (2, 3, 5), (4, 7, 6), (7, 9, 10), (11, 17, 12)]


@pytest.mark.parametrize(
    "tree,method,pair,expected",
    [
        (f("mul", V0, V1), "backward", (0, 1), -0.2593728780),
        (f("mul", V0, V1), "central", (0, 1), -0.1240207082),
        (f("plus", f("mul", V0, V2), V1), "backward", (0, 1), -0.5248110422),
        (f("plus", f("mul", V0, V2), V1), "backward", (0, 2), -0.4424547855),
        (f("plus", f("mul", V0, V2), V1), "backward", (1, 2), -1.2764863685),
    ],
)
def test_alignment_fixture(spark, tree, method, pair, expected):
    got = pair_scores(spark, ROWS, tree, method, [pair])[pair]
    assert abs(got.score - expected) < 1e-9


def test_sign_convention_on_a_circle(spark):
    rows = [(math.cos(0.2 + 0.01 * i), math.sin(0.2 + 0.01 * i)) for i in range(101)]
    minus = pair_scores(spark, rows, f("minus", f("mul", V0, V0), f("mul", V1, V1)), "central", [(0, 1)])[(0, 1)]
    plus = pair_scores(spark, rows, f("plus", f("mul", V0, V0), f("mul", V1, V1)), "central", [(0, 1)])[(0, 1)]
    assert abs(minus.score) < 1e-12
    assert abs(plus.score + 1.0132337426) < 1e-9


@pytest.mark.parametrize(
    "rows,n_rows,n_finite,score,finite",
    [
        ([(1, 5), (2, 5), (3, 7)], 2, 1, FLOOR, -0.068992871),
        ([(1, 5), (1, 5)], 1, 0, FLOOR, None),
    ],
)
def test_zero_divisor_and_short_input(spark, rows, n_rows, n_finite, score, finite):
    got = pair_scores(spark, rows, f("mul", V0, V1), "backward", [(0, 1)])[(0, 1)]
    assert (got.n_rows, got.n_finite, got.score) == (n_rows, n_finite, score)
    assert (got.finite_score is None) if finite is None else abs(got.finite_score - finite) < 1e-8


# Made-up tick file text for the tests.
FILE_TEXT = ["# ticks", "20000530 172736000,0.1", "# gap", "20000530 172737000,0.5,,"]


def test_batch_scorer_matches_column_scorer(spark, tmp_path):
    import random

    rng = random.Random(5)
    values = [f"2029010{1 + i // 5000} {i % 24:02d}{i % 60:02d}{i % 60:02d}000,{rng.uniform(1, 2):.5f},{rng.uniform(1, 2):.5f}" for i in range(300)]
    folder = write_tables(
        spark,
        tmp_path,
        tick_files=([tick_file(1, "a.csv", "bid_ask"), tick_file(2, "b.csv", "bid_ask")], TICK_FILES_SCHEMA),
        tick_lines=(tick_lines(1, values) + tick_lines(2, values[:7]), TICK_LINES_SCHEMA),
    )
    data = TickData(spark, folder, span=16)
    trees = [
        f("mul", V0, V1),
        f("div", f("sin", V1), f("plus", V0, f("2.0"))),
        f("exp", f("mul", f("1e-13"), V0, V1)),
        f("minus", V1, f("tan", f("div", V0, f("1e12")))),
    ]
    for tree in trees:
        node = fm.parse_formula(tree)
        for method in ("backward", "central"):
            expected = {r.file_id: r for r in scoring_jobs.per_file_scores(data, node, method).collect()}
            tasks = spark.createDataFrame([(i, method, fm.canonical_json(node)) for i in (1, 2)], "file_id long, method string, tree string")
            got = {r.file_id: r for r in bs.score_tasks(data.series, tasks, block_rows=50, chunk_tasks=1).collect()}
            for file_id in (1, 2):
                a, b = expected[file_id], got[file_id]
                assert (a.n_rows, a.n_finite) == (b.n_rows, b.n_finite)
                for col in ("score", "finite_score"):
                    x, y = getattr(a, col), getattr(b, col)
                    assert (x is None and y is None) or abs(x - y) <= 1e-9 * max(1.0, abs(x))


EVENTS = {
    "sf0.001": {"backward": (999, 999, -24.791089, -24.791089), "central": (998, 998, -24.790374, -24.790374)},
    "sf0.01": {"backward": (9999, 9998, FLOOR, -24.828787), "central": (9998, 9996, FLOOR, -24.828570)},
}


@pytest.mark.parametrize("scale", sorted(EVENTS))
def test_events_series(spark, data_root, scale):
    rows = {r.method: r for r in scoring_jobs.score_events_series(spark, f"{data_root}/{scale}").collect()}
    for method, (n_rows, n_finite, score, finite) in EVENTS[scale].items():
        r = rows[method]
        assert (r.x_var, r.y_var, r.n_rows, r.n_finite) == (0, 1, n_rows, n_finite)
        assert (r.score == FLOOR) if score == FLOOR else abs(r.score - score) < 5e-7
        assert abs(r.finite_score - finite) < 5e-7
