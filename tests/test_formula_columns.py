"""Jobs that add a formula's columns to the series, against the same sums in plain Python."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from conftest import T0, TICK_FILES_SCHEMA, TICK_LINES_SCHEMA, stamp, tick_file, tick_lines, write_tables
from slopefit.plans import scoring_jobs, series_jobs

PRODUCT = {"function": "mul", "operands": [{"function": "var_0"}, {"function": "var_1"}]}
PRICES = [1.0, 2.0, 4.0, 8.0]
TIMES = [T0.replace(tzinfo=dt.timezone.utc).timestamp() * 1000 + 1000 * i for i in range(4)]
# of time * price: (df/dprice) / (df/dtime) = time / price; observed is 1000 ms over the price change
MODEL = [t / p for t, p in zip(TIMES, PRICES)]
ERRORS = [math.log(abs(1000 / (PRICES[i] - PRICES[i - 1]) - MODEL[i]) + 1) for i in (1, 2, 3)]
CENTRAL = [math.log(abs(2000 / (PRICES[i + 1] - PRICES[i - 1]) - MODEL[i]) + 1) for i in (1, 2)]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    lines = tick_lines(1, [f"{stamp(i)},{p}" for i, p in enumerate(PRICES)], copies=(2,))
    return write_tables(
        spark, tmp_path_factory.mktemp("columns"), tick_files=([tick_file(1, "/a")], TICK_FILES_SCHEMA), tick_lines=(lines, TICK_LINES_SCHEMA)
    )


def column(df, *names):
    return [tuple(r[n] for n in names) for r in df.orderBy("row_idx").collect()]


def test_value_gradient_and_model_slope(spark, folder):
    assert column(series_jobs.with_formula(spark, folder, PRODUCT), "value") == [(t * p,) for t, p in zip(TIMES, PRICES)]
    assert column(series_jobs.with_gradient(spark, folder, PRODUCT), "d_var_0", "d_var_1") == list(zip(PRICES, TIMES))
    assert column(series_jobs.model_slope(spark, folder, PRODUCT), "model") == [pytest.approx((m,)) for m in MODEL]


def test_second_derivatives(spark, folder):
    assert column(series_jobs.second_derivatives(spark, folder, PRODUCT), "d_00", "d_01", "d_11") == [(0.0, 1.0, 0.0)] * 4


def test_residuals_and_scores(spark, folder):
    found = column(series_jobs.slope_residuals(spark, folder, PRODUCT), "row_idx", "observed", "error")
    assert found == [pytest.approx((i, 1000 / (PRICES[i] - PRICES[i - 1]), e)) for i, e in zip((1, 2, 3), ERRORS)]
    score = -sum(ERRORS) / 3
    for job in (series_jobs.mean_log_error, series_jobs.best_pair):
        assert tuple(job(spark, folder, PRODUCT).first()) == pytest.approx((1, 0, 1, 3, 3, score, score))


def test_both_methods_and_days(spark, folder):
    row = scoring_jobs.compare_methods_per_file(spark, folder, PRODUCT).first()
    assert (row["backward_score"], row["central_score"]) == pytest.approx((-sum(ERRORS) / 3, -sum(CENTRAL) / 2))
    (day,) = scoring_jobs.daily_scores(spark, folder, PRODUCT).collect()
    assert (day["file_id"], day["n_rows"], day["score"]) == pytest.approx((1, 3, -sum(ERRORS) / 3))
