"""Breaks in a formula's fit and fitted constants, against planted and brute-force values."""

from __future__ import annotations

import json
import random

import numpy as np
import pytest
from conftest import TICK_FILES_SCHEMA, TICK_LINES_SCHEMA, stamp, tick_file, tick_lines, write_tables

from slopefit.functions import formula as fm
from slopefit.operators.breaks import level_breaks
from slopefit.operators.constants import fit_constants
from slopefit.operators.sequence import sequence_neighbours
from slopefit.plans.scoring_jobs import PRICE_CURVE, fit_formula_constants, formula_fit_breaks


def plain_breaks(values: np.ndarray, breaks: int) -> list[tuple[int, float]]:
    """Place and share of each best cut, every one tried in turn."""
    squares = lambda part: ((part - part.mean()) ** 2).sum()
    stretches, found = [(0, len(values))], []
    for _ in range(breaks):
        tried = [(squares(values[a:b]) - squares(values[a:c]) - squares(values[c:b]), -c, (a, b)) for a, b in stretches for c in range(a + 1, b)]
        if not tried or values.min() == values.max() or max(tried)[0] <= 1e-6 * squares(values):
            break
        drop, at, (a, b) = max(tried)
        stretches = [s for s in stretches if s != (a, b)] + [(a, -at), (-at, b)]
        found.append((-at, drop / squares(values)))
    return found


@pytest.mark.parametrize("span", [7, 1 << 16])
def test_breaks_equal_brute_force(spark, span):
    """Planted levels that change at and beside bucket edges, with gaps in the positions."""
    rng = np.random.default_rng(3)
    series = {
        1: np.concatenate([rng.normal(25, 0.1, 49), rng.normal(27, 0.1, 30), rng.normal(24, 0.1, 6), rng.normal(24.5, 0.1, 40)]),
        2: rng.normal(size=40), 3: np.full(20, 25.3), 4: np.array([1.0]), 5: np.array([1.0, 2.0]), 6: np.repeat([3.0, 4.0], 7),
    }
    rows = [(i, 2 * k, k, float(v)) for i, values in series.items() for k, v in enumerate(values)]
    found = level_breaks(spark.createDataFrame(rows, "file_id long, row_idx long, ts int, value double"), 3, span).collect()
    for i, values in series.items():
        own = sorted((r for r in found if r["file_id"] == i), key=lambda r: r["break_no"])
        expected = plain_breaks(values, 3)
        assert [(r["ts"], r["row_idx"]) for r in own] == [(at, 2 * at) for at, _ in expected]
        assert [r["share"] for r in own] == pytest.approx([share for _, share in expected])
    first = next(r for r in found if (r["file_id"], r["break_no"]) == (6, 1))
    assert (first["mean_before"], first["mean_after"]) == (3.0, 4.0)


def test_a_formula_that_stops_fitting(spark, tmp_path):
    """var_0 + var_1 has slope 1: prices that rise by 1 each millisecond fit it, later ones don't. Repeated prices have no finite error."""
    steps = [1] * 40 + [0] + [1000] * 30
    prices = np.cumsum(steps)
    times = [f"20290101 000000{i:03d}" for i in range(len(steps))]
    folder = write_tables(
        spark, tmp_path, tick_files=([tick_file(1, "/a"), tick_file(2, "/none")], TICK_FILES_SCHEMA),
        tick_lines=(tick_lines(1, [f"{t},{p}" for t, p in zip(times, prices)]), TICK_LINES_SCHEMA),
    )
    tree = {"function": "plus", "operands": [{"function": "var_0"}, {"function": "var_1"}]}
    (row,) = formula_fit_breaks(spark, folder, tree, span=8).collect()
    assert (row["file_id"], row["break_no"], row["row_idx"]) == (1, 1, 41) and row["share"] == pytest.approx(1)
    assert (row["score_before"], row["score_after"]) == pytest.approx((0, -np.log(1.999)))


def op(name: str, *operands) -> dict:
    return {"function": name, "operands": list(operands)} if operands else {"function": name}


def series_of(spark, curves: dict[int, tuple]):
    rows = [(i, k, float(x), float(y), 0.0, 0.0) for i, points in curves.items() for k, (x, y) in enumerate(zip(*points))]
    data = spark.createDataFrame(rows, "file_id long, line long, var_0 double, var_1 double, var_2 double, var_3 double")
    return sequence_neighbours(data, ["file_id"], "line", ["var_0", "var_1"], index="row_idx")


def test_planted_constants_are_found(spark):
    y = np.arange(10.0)
    noise = np.random.default_rng(1).normal(size=40)
    wide = np.linspace(1, 3, 40)
    series = series_of(spark, {1: (-2 * y - 3 * y**2, y), 2: (5 * wide**2 + noise, wide), 3: (y, np.zeros(10)), 4: (y[:1], y[:1])})
    files = spark.createDataFrame([(i,) for i in range(1, 6)], "file_id long")
    found = {(r["file_id"], r["const_no"]): r for r in fit_constants(series, files, fm.parse_formula(PRICE_CURVE), "central").collect()}
    assert len(found) == 10
    assert [found[1, k]["value"] for k in (1, 2)] == pytest.approx([-2, -3]) and found[1, 1]["n"] == 8 and found[1, 1]["rmse"] < 1e-9
    x = 5 * wide**2 + noise
    seen = (x[:-2] - x[2:]) / (wide[:-2] - wide[2:])
    best, rest, *_ = np.linalg.lstsq(np.column_stack([np.ones(38), 2 * wide[1:-1]]), seen, rcond=None)
    assert [found[2, k]["value"] for k in (1, 2)] == pytest.approx(best.tolist()) and found[2, 1]["rmse"] == pytest.approx(np.sqrt(rest[0] / 38))
    assert found[2, 1]["start_rmse"] == pytest.approx(np.sqrt(((seen - 1 - 2 * wide[1:-1]) ** 2).mean()))
    for i in (3, 4, 5):  # no finite slope, no slope, no rows
        assert tuple(found[i, 2])[2:] == (1.0, None, 0, None, None)


def test_constants_inside_functions(spark):
    """x = -exp(1.7 y) / 1.7 * 3 has the slope -3 exp(1.7 y); the third constant has no influence."""
    y = np.linspace(0, 1, 400)
    tree = op("plus", op("var_0"), op("mul", op("1.0"), op("exp", op("mul", op("1.0"), op("var_1")))), op("2.0"))
    series = series_of(spark, {1: (3 / 1.7 * np.exp(1.7 * y), y)})
    found = sorted(fit_constants(series, spark.createDataFrame([(1,)], "file_id long"), fm.parse_formula(json.dumps(tree)), "central").collect(), key=lambda r: r["const_no"])
    assert [r["value"] for r in found] == pytest.approx([3 / 1.7, 1.7, 2.0], rel=1e-4) and found[0]["rmse"] < 1e-4


def test_constants_of_tick_files(spark, tmp_path):
    random.seed(1)
    folder = write_tables(
        spark, tmp_path, tick_files=([tick_file(1, "/a"), tick_file(2, "/b", layout="bid_ask")], TICK_FILES_SCHEMA),
        tick_lines=(tick_lines(1, [f"{stamp(i)},{1 + random.random():.4f}" for i in range(60)]), TICK_LINES_SCHEMA),
    )
    found = fit_formula_constants(spark, folder).collect()
    assert len(found) == 4 and all(r["rmse"] <= r["start_rmse"] for r in found if r["file_id"] == 1)
    assert fit_formula_constants(spark, folder, op("var_1")).count() == 0
