"""Scoring any ordered DataFrame, checked against a brute-force NumPy scorer."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest

from slopefit.functions import formula as fm
from slopefit.operators.frames import formula_columns, frame_width, score_frame
from conftest import write_tables

FORMULA = {
    "function": "plus",
    "operands": [
        {"function": "mul", "operands": [{"function": "var_0"}, {"function": "var_1"}]},
        {"function": "sin", "operands": [{"function": "var_2"}]},
    ],
}
PAIRS = [(0, 1), (0, 2), (1, 2)]

# Keys include a null group, a one-row group, a NaN value and repeated y values
# (zero divisors); order ids are unique per key but not sorted in the input.
ROWS = [
    ("a", 5, 1.0, 2.0, 0.5),
    ("a", 1, 2.0, 4.0, 0.1),
    ("a", 3, 3.5, 1.0, 0.9),
    ("a", 9, 0.5, 0.5, 2.0),
    ("a", 7, 4.0, 3.0, -1.0),
    ("a", 2, 2.5, 2.5, 0.3),
    ("b", 0, 1.0, 1.0, 1.0),
    (None, 4, 1.0, 2.0, 3.0),
    (None, 1, 2.0, 2.0, float("nan")),
    (None, 8, 3.0, 2.0, 1.0),
    (None, 6, 5.0, 7.0, 2.0),
    ("c", 10, 1e300, 1e-300, 0.0),
    ("c", 11, -1e300, 1e300, 1.0),
    ("c", 12, 1e300, -1e-300, 2.0),
]


def _brute_scores(rows, method, pair, node):
    rows = sorted(rows, key=lambda r: r[1])
    cols = {j: np.array([r[2 + j] for r in rows], dtype=np.float64) for j in range(3)}
    n = len(rows)
    x, y = pair
    with np.errstate(all="ignore"):
        model = fm.evaluate_numpy(fm.derivative(node, y), cols, n) / fm.evaluate_numpy(fm.derivative(node, x), cols, n)
        if method == "backward":
            idx = np.arange(1, n)
            obs = (cols[x][idx - 1] - cols[x][idx]) / (cols[y][idx - 1] - cols[y][idx])
        else:
            idx = np.arange(1, n - 1)
            obs = (cols[x][idx - 1] - cols[x][idx + 1]) / (cols[y][idx - 1] - cols[y][idx + 1])
        err = np.log(np.abs(obs - model[idx]) + 1.0)
    if len(err) == 0:
        return 0, 0, None, None
    finite = err[np.isfinite(err)]
    mean = -float(np.mean(err))
    score = mean if math.isfinite(mean) else fm.FLOOR_SCORE
    return len(err), len(finite), score, (-float(np.mean(finite)) if len(finite) else None)


def _brute_best(rows, method, node):
    per_pair = [(p, _brute_scores(rows, method, p, node)) for p in PAIRS]
    good = [(p, s) for p, s in per_pair if s[2] is not None and math.isfinite(s[2]) and s[2] != fm.FLOOR_SCORE]
    if not good:
        return per_pair[0]
    best = max(s[2] for _, s in good)
    return next((p, s) for p, s in good if s[2] == best)


def _close(a, b):
    if a is None or b is None:
        return a is None and b is None
    return a == b or math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)


@pytest.mark.parametrize("method", ["backward", "central"])
@pytest.mark.parametrize("span", [2, 1 << 16])
def test_score_frame_matches_brute_force_per_key(spark, method, span):
    df = spark.createDataFrame(ROWS, "k string, pos long, var_0 double, var_1 double, var_2 double")
    node = fm.parse_formula(FORMULA, max_var=None)
    got = {r["k"]: r for r in score_frame(df, FORMULA, "pos", method, PAIRS, ["k"], span=span).collect()}
    keys = {r[0] for r in ROWS}
    assert set(got) == keys
    for key in keys:
        (bx, by), (n, nf, score, fscore) = _brute_best([r for r in ROWS if r[0] == key], method, node)
        row = got[key]
        assert (row["x_var"], row["y_var"]) == (bx, by), key
        assert (row["n_rows"], row["n_finite"]) == (n, nf), key
        assert _close(row["score"], score) and _close(row["finite_score"], fscore), key


def test_score_frame_without_keys_is_one_row(spark):
    rows = [r for r in ROWS if r[0] == "a"]
    df = spark.createDataFrame(rows, "k string, pos long, var_0 double, var_1 double, var_2 double").drop("k")
    node = fm.parse_formula(FORMULA, max_var=None)
    out = score_frame(df, FORMULA, "pos", "backward", PAIRS).collect()
    (bx, by), (n, nf, score, fscore) = _brute_best(rows, "backward", node)
    assert len(out) == 1
    assert (out[0]["x_var"], out[0]["y_var"], out[0]["n_rows"], out[0]["n_finite"]) == (bx, by, n, nf)
    assert _close(out[0]["score"], score) and _close(out[0]["finite_score"], fscore)


def test_score_frame_checks_its_arguments(spark):
    df = spark.createDataFrame([(1, 1.0, 2.0)], "pos int, var_0 double, var_1 double")
    assert frame_width(df) == 1
    with pytest.raises(ValueError):
        score_frame(df, FORMULA, "pos")
    with pytest.raises(ValueError):
        score_frame(df, {"function": "var_0"}, "pos", method="forward")
    with pytest.raises(ValueError):
        score_frame(df.withColumn("pos", df["pos"].cast("double")), {"function": "var_0"}, "pos")


def _events_expected(events, method):
    """Scores of each type's own series; every row counts, also those that repeat an id."""
    out = {}
    for etype in {e[3] for e in events}:
        rows = sorted((e for e in events if e[3] == etype), key=lambda e: e[:2])
        x = np.array([(e[1] - T0).total_seconds() * 1000.0 for e in rows])
        y = np.array([np.nan if e[4] is None else e[4] for e in rows])
        n = len(rows)
        with np.errstate(all="ignore"):
            model = x / y
            idx = np.arange(1, n) if method == "backward" else np.arange(1, n - 1)
            if method == "backward":
                obs = (x[idx - 1] - x[idx]) / (y[idx - 1] - y[idx])
            else:
                obs = (x[idx - 1] - x[idx + 1]) / (y[idx - 1] - y[idx + 1])
            err = np.log(np.abs(obs - model[idx]) + 1.0)
        if len(err) == 0:
            out[etype] = (0, 0, None, None)
            continue
        finite = err[np.isfinite(err)]
        mean = -float(np.mean(err))
        out[etype] = (len(err), len(finite), mean if math.isfinite(mean) else fm.FLOOR_SCORE, -float(np.mean(finite)) if len(finite) else None)
    return out


T0 = dt.datetime(1970, 1, 1)


def test_score_events_per_type_matches_brute_force(spark, tmp_path):
    from slopefit.plans.scoring_jobs import score_events_per_type

    base = dt.datetime(2030, 5, 1, 12, 0, 0)
    events = [
        (i, base + dt.timedelta(seconds=7 * i + (i % 3)), 10 + i, "view" if i % 4 else "click", float(1 + (i * 37) % 11)) for i in range(40)
    ]
    # Odd rows: id 5 repeated later under another type and under its own, a null type, a null value, a one-row type.
    events += [
        (5, base + dt.timedelta(days=1), 99, "signup", 3.0),
        (5, base + dt.timedelta(days=2), 99, "view", 6.5),
        (40, base + dt.timedelta(seconds=400), 1, None, 2.0),
        (41, base + dt.timedelta(seconds=405), 1, None, 4.5),
        (42, base + dt.timedelta(seconds=409), 1, None, None),
        (43, base + dt.timedelta(seconds=415), 1, None, 1.0),
        (44, base + dt.timedelta(seconds=420), 2, "purchase", 8.0),
    ]
    folder = write_tables(
        spark,
        tmp_path,
        events=([(*e, "{}") for e in events], "event_id long, ts timestamp, user_id long, event_type string, value double, props string"),
    )
    got = {(r["event_type"], r["method"]): r for r in score_events_per_type(spark, folder).collect()}
    for method in ["backward", "central"]:
        expected = _events_expected(events, method)
        assert {k for k, m in got if m == method} == set(expected)
        for etype, (n, nf, score, fscore) in expected.items():
            row = got[(etype, method)]
            assert (row["n_rows"], row["n_finite"]) == (n, nf), (etype, method)
            assert _close(row["score"], score) and _close(row["finite_score"], fscore), (etype, method)


def test_score_frame_with_several_methods_equals_separate_calls(spark):
    df = spark.createDataFrame(ROWS, "k string, pos long, var_0 double, var_1 double, var_2 double")
    both = {(r["k"], r["method"]): r.asDict() for r in score_frame(df, FORMULA, "pos", ["backward", "central"], PAIRS, ["k"], span=4).collect()}
    for method in ["backward", "central"]:
        for r in score_frame(df, FORMULA, "pos", method, PAIRS, ["k"], span=4).collect():
            row = dict(both[(r["k"], method)])
            row.pop("method")
            assert row == r.asDict() or all(_close(row[c], r[c]) if isinstance(r[c], float) else row[c] == r[c] for c in row)


def test_formula_columns_keep_rows_and_clashing_names(spark):
    df = spark.createDataFrame([(1.0, 2.0, "x"), (1.0, 2.0, "x"), (3.0, None, "y"), (0.0, 5.0, None)], "a double, var_0 double, _row string")
    tree = {"function": "mul", "operands": [{"function": "var_0"}, {"function": "var_1"}]}
    found = sorted(map(repr, map(tuple, formula_columns(df, tree, ["a", "var_0"]).collect())))
    # d(ab)/db over d(ab)/da = a / b
    assert found == sorted(
        ["(1.0, 2.0, 'x', 2.0, 0.5)"] * 2 + ["(3.0, None, 'y', nan, nan)", "(0.0, 5.0, None, 0.0, 0.0)"]
    )


def test_formula_columns_reject_what_the_columns_cannot_give(spark):
    df = spark.createDataFrame([(1.0, 2.0, "x")], "a double, b double, name string")
    for tree, variables, pair in [({"function": "var_2"}, ["a", "b"], (0, 1)), ({"function": "var_0"}, ["a", "name"], (0, 1)), ({"function": "var_0"}, ["a", "b"], (0, 2))]:
        with pytest.raises(ValueError):
            formula_columns(df, tree, variables, pair)
    with pytest.raises(ValueError, match="names of its own"):
        formula_columns(df, {"function": "var_0"}, ["a", "b"], value="name")
