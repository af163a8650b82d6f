"""Observed slopes from neighbouring rows.

For a variable pair ``(x, y)`` the observed slope at row ``r`` is

* backward: ``(x[r-1] - x[r]) / (y[r-1] - y[r])`` for ``r >= 1``;
* central: ``(x[r-1] - x[r+1]) / (y[r-1] - y[r+1])`` for ``1 <= r <= N-2``,
  ignoring row ``r``'s own values.

Differences are earlier minus later, and division is IEEE, so a repeated
``y`` gives a signed infinity or NaN rather than an error. Rows carry their
neighbours already (see :mod:`slopefit.operators.sequence`), so these are
plain projections.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slopefit.functions.columns import ieee_div

METHODS = ("backward", "central")
MAX_VAR = 3


def check_method(method: str) -> str:
    if method not in METHODS:
        raise ValueError(f"method must be 'backward' or 'central', got {method!r}")
    return method


def check_pair(x_var: int, y_var: int, max_var: int = MAX_VAR) -> tuple[int, int]:
    if x_var == y_var:
        raise ValueError("the two variables of a pair must differ")
    for v in (x_var, y_var):
        if not 0 <= v <= max_var:
            raise ValueError(f"variable index {v} is outside 0..{max_var}")
    return int(x_var), int(y_var)


def has_slope(method: str) -> Column:
    if check_method(method) == "backward":
        return F.col("has_prev")
    return F.col("has_prev") & F.col("has_next")


def observed_slope(method: str, x_var: int, y_var: int) -> Column:
    """Observed slope of one pair; null on rows without the needed neighbours."""
    x, y = f"var_{x_var}", f"var_{y_var}"
    if check_method(method) == "backward":
        value = ieee_div(F.col(f"prev_{x}") - F.col(x), F.col(f"prev_{y}") - F.col(y))
    else:
        value = ieee_div(F.col(f"prev_{x}") - F.col(f"next_{x}"), F.col(f"prev_{y}") - F.col(f"next_{y}"))
    return F.when(has_slope(method), value)


def all_pairs(max_var: int = MAX_VAR) -> list[tuple[int, int]]:
    return list(combinations(range(max_var + 1), 2))


def pair_slopes(series: DataFrame, method: str, keys: list[str], pairs: list[tuple[int, int]] | None = None) -> DataFrame:
    """One row per series row with a slope and pair within the row's ``width``."""
    pairs = pairs or all_pairs()
    structs = [
        F.struct(F.lit(x).alias("x_var"), F.lit(y).alias("y_var"), observed_slope(method, x, y).alias("slope"))
        for x, y in pairs
    ]
    with_slopes = series.where(has_slope(method)).select(*keys, "row_idx", "width", F.inline(F.array(*structs)))
    return with_slopes.where(F.col("y_var") <= F.col("width")).drop("width")
