"""Queries over tick files, from raw lines to reports of scores, worked out again from small files line by line."""

from __future__ import annotations

import datetime as dt
import json

import numpy as np
import pytest
from conftest import T0, TICK_FILES_SCHEMA, TICK_LINES_SCHEMA, tick_file, tick_lines, write_tables

from slopefit.plans import scoring_jobs, series_jobs

COMMENT, INDENTED = "# made-up ticks", " # not a comment"
PRICES = {1: [1.5, 2.25, 2.25, 4.0, 3.0, 7.5, 7.0, 9.0], 2: [5.0, 4.0, 8.0, 1.0, 2.5], 3: [3.0, 3.0], 4: [6.0]}
NAMES = {1: " eur/usd", 2: "EURUSD", 3: "GBP JPY", 4: None}


def lines_of(file_id: int) -> list[str]:
    ticks = [f"20290101 00000{i:04d},{p},{p * 2 + i}" for i, p in enumerate(PRICES[file_id])]
    return [COMMENT, *ticks[:3], "", INDENTED, *ticks[3:], "#"]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    files = [tick_file(i, f"/{i}", layout="bid_ask", instrument=NAMES[i]) for i in PRICES]
    lines = [row for i in PRICES for row in tick_lines(i, lines_of(i), start=5, step=3, copies=(5, 8))]
    instruments = [("EURUSD", "EUR", "USD"), ("GBPJPY", "GBP", "JPY")]
    return write_tables(
        spark, tmp_path_factory.mktemp("ticks"), tick_files=(files, TICK_FILES_SCHEMA), tick_lines=(lines[::-1], TICK_LINES_SCHEMA),
        instruments=(instruments, "instrument string, base_ccy string, quote_ccy string"),
    )


def slopes(file_id: int, method: str = "backward", pair: tuple[int, int] = (0, 1)) -> tuple[np.ndarray, np.ndarray]:
    """Observed slopes, and the model slopes of var_0 * var_1 for one pair of time, bid and ask."""
    y = np.array(PRICES[file_id])
    start = T0.replace(tzinfo=dt.timezone.utc).timestamp() * 1000
    columns = [start + np.arange(len(y)), y, y * 2 + np.arange(len(y))]
    gradient = [columns[1], columns[0], 0 * y]
    a, b = (columns[j] for j in pair)
    with np.errstate(all="ignore"):
        model = gradient[pair[1]] / gradient[pair[0]]
        if method == "backward":
            return (a[:-1] - a[1:]) / (b[:-1] - b[1:]), model[1:]
        return (a[:-2] - a[2:]) / (b[:-2] - b[2:]), model[1:-1]


def errors(*args) -> np.ndarray:
    observed, model = slopes(*args)
    with np.errstate(all="ignore"):
        return np.log(np.abs(observed - model) + 1)


def finite(values: np.ndarray) -> np.ndarray:
    return values[np.isfinite(values)]


def test_comments_are_dropped_and_copies_counted_once(spark, folder):
    found = series_jobs.drop_comments(spark, folder).collect()
    assert sorted(map(tuple, found)) == [(i, 5 + 3 * k, line) for i in PRICES for k, line in enumerate(lines_of(i)) if line[:1] != "#"]


def test_error_quantiles(spark, folder):
    found = {r["file_id"]: tuple(r)[1:] for r in scoring_jobs.approx_error_quantiles(spark, folder).collect()}
    for i in (1, 2):
        own = np.sort(finite(errors(i)))
        assert found[i] == pytest.approx((len(own), *[own[int(np.ceil(q * len(own))) - 1] for q in (0.5, 0.9, 0.99)]))
    assert found[3] == (0, None, None, None) and 4 not in found


def test_line_from_model_to_observed_slope(spark, folder):
    found = {r["file_id"]: r for r in scoring_jobs.fit_slope_regression(spark, folder).collect()}
    for i in (1, 2):
        observed, model = slopes(i)
        seen = np.isfinite(observed) & np.isfinite(model)
        b, a = np.polyfit(model[seen] / 1e12, observed[seen], 1)
        assert found[i]["n"] == seen.sum() and (found[i]["a"], found[i]["b"] * 1e12) == pytest.approx((a, b), rel=1e-6)
        assert found[i]["r2"] == pytest.approx(np.corrcoef(model[seen], observed[seen])[0, 1] ** 2)
    assert tuple(found[4]) == (4, 0, None, None, None)


def test_scores_by_instrument(spark, folder):
    found = {r["instrument"]: tuple(r)[1:] for r in scoring_jobs.instrument_score_summary(spark, folder).collect()}
    scores = [-finite(errors(i)).mean() for i in (1, 2)]
    assert found["EURUSD"] == pytest.approx(("EUR", "USD", 2, 2, 11, np.mean(scores), min(scores), max(scores)))
    assert found["GBPJPY"] == ("GBP", "JPY", 1, 0, 1, None, None, None)
    assert found["UNKNOWN"] == (None, None, 1, 0, 0, None, None, None)
