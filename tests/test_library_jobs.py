"""Formulas compared with each other, and pairs of instruments, against plain loops over small tables."""

from __future__ import annotations

import datetime as dt
import itertools
import json
import random

import numpy as np
import pytest
from conftest import  TICK_FILES_SCHEMA, TICK_LINES_SCHEMA, tick_file, tick_lines, write_tables
from pyspark.sql import functions as F

from slopefit.functions import formula as fm
from slopefit.plans.bar_jobs import score_instrument_pairs


def op(name: str, *operands) -> dict:
    return {"function": name, "operands": list(operands)} if operands else {"function": name}


X, Y, Z = op("var_0"), op("var_1"), op("var_2")


def model(tree, columns: dict[int, np.ndarray]) -> np.ndarray:
    node = fm.parse_formula(json.dumps(tree), max_var=None)
    n = len(columns[0])
    with np.errstate(all="ignore"):
        return fm.evaluate_numpy(fm.derivative(node, 1), columns, n) / fm.evaluate_numpy(fm.derivative(node, 0), columns, n)


def finite_score(observed: np.ndarray, slopes: np.ndarray) -> tuple[int, float]:
    with np.errstate(all="ignore"):
        error = np.log(np.abs(observed - slopes) + 1)
    finite = error[np.isfinite(error)]
    return len(finite), -finite.mean() if len(finite) else None


def months_of_ticks(seed: int, last: float) -> dict[int, dict[str, list[tuple]]]:
    """Made-up prices of two files: (date-time, price) by month, with one month left out; ``last`` shifts those of the last one."""
    rng = random.Random(seed)
    found = {}
    for file_id, names in ((1, ["202901", "202902", "202904"]), (2, ["202903"]), (3, ["202901", "202902"])):
        found[file_id] = {m: [(f"{m}{d:02d} 120000000", round(rng.random() + (last if m == "202904" else 0), 3)) for d in range(1, 20)] for m in names}
    found[3]["202901"] = [(t, 1.0) for t, _ in found[3]["202901"][:1]]  # one row has no slope, so there is nothing to choose by
    return found


LIBRARY = [op("mul", X, Y), op("plus", X, op("mul", op("1e8"), Y)), op("minus", X, op("mul", op("3e9"), Y)), op("mul", op("2"), X, Y), op("mul", Y, Z), op("sin", op("bad"))]


def test_instrument_pairs(spark, tmp_path):
    rng = random.Random(2)
    names = ["EURUSD", "AUDNZD", "USDJPY", "GBPUSD"]
    hours = {n: sorted(rng.sample(range(300), 200)) for n in names[:3]} | {"GBPUSD": [1000]}
    hours["USDJPY"] = [h for h in hours["USDJPY"] if h not in hours["AUDNZD"]] + [hours["AUDNZD"][0]]  # one bar in common: no slope
    close = {n: {h: rng.choice([1.0, round(rng.random() + 1, 4)]) for h in sorted(own)} for n, own in hours.items()}
    start = dt.datetime(2029, 1, 1)
    lines = [row for i, n in enumerate(names) for row in tick_lines(i, [f"{start + dt.timedelta(hours=h):%Y%m%d %H%M%S}000,{p}" for h, p in close[n].items()])]
    folder = write_tables(
        spark, tmp_path, tick_files=([tick_file(i, f"/{n}", instrument=n) for i, n in enumerate(names)], TICK_FILES_SCHEMA),
        tick_lines=(lines, TICK_LINES_SCHEMA), instruments=([(n,) for n in names], "instrument string"),
    )
    for method in ("backward", "central"):
        found = {(r["instrument_a"], r["instrument_b"]): r for r in score_instrument_pairs(spark, folder, method=method).collect()}
        expected = {}
        for a, b in itertools.combinations(sorted(names), 2):
            both = sorted(close[a].keys() & close[b].keys())
            if both:
                x, y = (np.array([close[n][h] for h in both]) for n in (a, b))
                step = 1 if method == "backward" else 2
                with np.errstate(all="ignore"):
                    seen = (x[:-step] - x[step:]) / (y[:-step] - y[step:])
                slopes = (x / y)[1:] if method == "backward" else (x / y)[1:-1]
                expected[a, b] = (len(both), len(seen), *finite_score(seen, slopes))
        assert set(found) == set(expected) and ("AUDNZD", "USDJPY") in found
        for pair, (bars, n_rows, n_finite, score) in expected.items():
            row = found[pair]
            assert (row["bars"], row["n_rows"], row["n_finite"]) == (bars, n_rows, n_finite)
            assert row["finite_score"] == (None if score is None else pytest.approx(score))
