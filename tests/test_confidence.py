"""Intervals of pair scores against a plain bootstrap and against known true scores."""

from __future__ import annotations

import numpy as np
import pytest

from slopefit.operators.confidence import block_weights, pair_confidence

ERRORS = "file_id long, row_idx long, x_var int, y_var int, error double"


def test_intervals_equal_a_plain_bootstrap(spark):
    """Errors that drift from block to block; the second pair lacks some, the third has too few blocks."""
    rng = np.random.default_rng(7)
    level = np.repeat(rng.normal(3, 0.5, 60), 50)
    one, two = level + rng.normal(0, 0.1, 3000), level + rng.normal(0.02, 0.6, 3000)
    two[::3], two[500:550] = np.inf, np.nan
    rows = [(1, i, 0, 1, float(e)) for i, e in enumerate(one)] + [(1, i, 0, 2, float(e)) for i, e in enumerate(two)] + [(1, i, 1, 2, 1.0) for i in range(900)]
    pairs = [(0, 1), (0, 2), (1, 2), (0, 3)]
    df = spark.createDataFrame(rows, ERRORS).repartition(6)
    found = {(r["x_var"], r["y_var"]): r for r in pair_confidence(df, pairs).collect()}
    assert set(found) == {(0, 1), (0, 2), (1, 2)}
    assert tuple(found[1, 2])[3:] == (18, -1.0, None, None, None)

    sums = []
    for errors in (one, two):
        finite = np.isfinite(errors).reshape(60, 50)
        sums.append((finite.sum(axis=1), np.where(finite, errors.reshape(60, 50), 0).sum(axis=1)))
    picked = rng.integers(0, 60, (10_000, 60))
    scores = np.stack([-s[picked].sum(axis=1) / n[picked].sum(axis=1) for n, s in sums])
    for pair, (n, s), drawn in zip(pairs, sums, scores):
        row, (low, high) = found[pair], np.percentile(drawn, [2.5, 97.5])
        assert row["blocks"] == (n > 0).sum() and row["finite_score"] == pytest.approx(-s.sum() / n.sum())
        assert abs(row["low"] - low) < (high - low) / 5 and abs(row["high"] - high) < (high - low) / 5
    assert sorted(map(tuple, pair_confidence(df.repartition(2), pairs[:1]).collect()))[0][3:] == pytest.approx(tuple(pair_confidence(df, pairs[:1]).first())[3:])


def test_share_of_wins(spark):
    """Two pairs with equal errors: the first wins all; a third that is as good on average wins about half of the rest."""
    rng = np.random.default_rng(8)
    a, b = rng.normal(2, 1, 2000), rng.normal(2, 1, 2000)
    b += a.mean() - b.mean()
    rows = [(1, i, x, y, float(e)) for (x, y), errors in (((0, 1), a), ((0, 2), a), ((1, 2), b)) for i, e in enumerate(errors)]
    found = {(r["x_var"], r["y_var"]): r["wins"] for r in pair_confidence(spark.createDataFrame(rows, ERRORS), [(0, 1), (0, 2), (1, 2)]).collect()}
    assert found[0, 2] == 0 and found[0, 1] == pytest.approx(0.5, abs=0.1) and found[0, 1] + found[1, 2] == pytest.approx(1)


def test_intervals_cover_the_true_score(spark):
    rng = np.random.default_rng(9)
    rows = [(f, 10 * b, 0, 1, float(e)) for f in range(150) for b, e in enumerate(rng.exponential(2, 80))]
    found = pair_confidence(spark.createDataFrame(rows, ERRORS), [(0, 1)], block_rows=10, draws=500).collect()
    assert len(found) == 150 and 0.88 <= np.mean([r["low"] <= -2 <= r["high"] for r in found]) <= 0.99


def test_weights_are_drawn_with_mean_and_variance_one():
    weights = block_weights(4, np.arange(500), 400, 1)
    assert weights.mean() == pytest.approx(1, abs=0.02) and weights.var() == pytest.approx(1, abs=0.03)
    assert np.abs(np.corrcoef(weights[:40]) - np.eye(40)).max() < 0.25
