"""Smoothed slopes against lines fitted in exact arithmetic to each row's window."""

from __future__ import annotations

import math
import random
from fractions import Fraction

import pytest
from conftest import TICK_FILES_SCHEMA, TICK_LINES_SCHEMA, stamp, tick_file, tick_lines, write_tables
from slopefit.plans import scoring_jobs

START = 1_861_920_000_000
ROWS = "file_id long, var_0 double, var_1 double, var_2 double"


def plain_slope(rows, at, x, y, reach):
    """Gradients of both variables over time, as fractions; None where there is one time only."""
    window = [[Fraction(v) for v in r] for r in rows if abs(r[0] - at) <= reach]
    n = len(window)
    mean = [sum(r[j] for r in window) / n for j in range(3)]
    spread = sum((r[0] - mean[0]) ** 2 for r in window)
    if not spread:
        return None
    gradients = [sum((r[0] - mean[0]) * (r[v] - mean[v]) for r in window) / spread for v in (x, y)]
    gradients = [0 if abs(g) * reach < Fraction(1, 10**12) * max(abs(r[v]) for r in window) else g for g, v in zip(gradients, (x, y))]
    if gradients[1]:
        return float(gradients[0] / gradients[1])
    return math.copysign(math.inf, gradients[0]) if gradients[0] else math.nan


def same(a, b, tolerance=1e-8):
    if a is None or b is None:
        return a is b
    return math.isclose(a, b, rel_tol=tolerance) or math.isnan(a) and math.isnan(b)


@pytest.fixture(scope="module")
def files():
    """Three made-up files: steady ticks with equal times, bursts of close ticks far apart, and prices that stand still for long."""
    rng = random.Random(5)
    steady = [(START + rng.randrange(5_000), rng.uniform(1, 2), rng.uniform(-5, 5)) for _ in range(160)]
    steady += [(t, rng.uniform(1, 2), 0.5) for t, _, _ in steady[:20]]
    bursts = [(START + 40_000 * b + rng.randrange(4), 1.1 + 1e-6 * rng.randrange(9), 1e6 + rng.random()) for b in range(25) for _ in range(4)]
    still = [(START - 2_000 + 70 * i, 1.1 if i < 60 else 1.1 + i / 1000, 7.3 if i > 30 else 0.0) for i in range(120)]
    return {1: steady, 2: bursts, -3: still}


def test_scores_of_files(spark, tmp_path):
    """Prices that rise every fifth minute have slopes near those of a line; the order of lines doesn't matter; a single tick has no slope, a file without lines no score."""
    steps = [f"{stamp(60 * i)},{1 + (i // 5) / 100:.2f}" for i in range(400)]
    mixed = random.Random(1).sample(steps, len(steps))
    tables = write_tables(
        spark,
        tmp_path,
        tick_files=([tick_file(1, "a"), tick_file(2, "b"), tick_file(3, "c"), tick_file(4, "d")], TICK_FILES_SCHEMA),
        tick_lines=(tick_lines(1, steps, copies=(3,)) + tick_lines(2, mixed) + tick_lines(3, [f"{stamp(0)},1.5", "# end", "bad"]), TICK_LINES_SCHEMA),
    )
    tree = {"function": "plus", "operands": [{"function": "var_0"}, {"function": "mul", "operands": [{"function": "30000000"}, {"function": "var_1"}]}]}
    found = {r["file_id"]: r for r in scoring_jobs.smoothed_slope_scores(spark, tables, tree, reach=3_600_000, out_dir=str(tmp_path / "slopes")).collect()}
    assert set(found) == {1, 2, 3, 4}
    rows = [(60_000 * i, 1 + (i // 5) / 100, 0) for i in range(400)]
    score = -sum(math.log(abs(plain_slope(rows, at, 0, 1, 3_600_000) - 30_000_000) + 1) for at, _, _ in rows) / 400
    assert tuple(found[1])[1:] == (400, 400, pytest.approx(score, rel=1e-6), found[1]["score"])
    assert found[2]["score"] == pytest.approx(found[1]["score"], rel=1e-6)
    assert tuple(found[3])[1:] == tuple(found[4])[1:] == (0, 0, None, None)
    slopes = spark.read.parquet(str(tmp_path / "slopes"))
    assert slopes.count() == 801 and slopes.where("slope is null").count() == 1
    with pytest.raises(ValueError):
        scoring_jobs.smoothed_slope_scores(spark, tables, tree, pair=(1, 1))
