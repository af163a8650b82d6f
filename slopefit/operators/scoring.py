"""Scoring a formula against observed slopes.

For a formula ``f`` and a pair ``(x, y)`` the model slope at a row is
``(df/dy) / (df/dx)`` with IEEE division and no minus sign. Each row that has
both an observed and a model slope contributes the error
``ln(|observed - model| + 1)``, and a pair scores ``-mean(error)``: at most 0,
and 0 is a perfect fit.

One infinite or NaN error makes the mean non-finite; such a score is reported
as the floor value ``-1.7976931348623157e308`` (the most negative double), so
``finite_score`` (the mean over finite errors only) and ``n_finite`` are kept
alongside it. A pair without rows has ``n_rows`` 0 and null scores.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slopefit.functions import formula as fm
from slopefit.functions.columns import ieee_div, is_finite, with_trees
from slopefit.operators.slopes import check_method, observed_slope

FLOOR = fm.FLOOR_SCORE
SCORE_COLUMNS = ["n_rows", "n_finite", "score", "finite_score"]


def gradient_trees(tree: tuple, variables: range | list[int] = range(4)) -> dict[str, tuple]:
    return {f"d_var_{j}": fm.derivative(tree, j) for j in variables}


def with_gradient(df: DataFrame, tree: tuple, variables: range | list[int] = range(4)) -> DataFrame:
    """Add ``d_var_j`` columns: exact partial derivatives, evaluated per row."""
    return with_trees(df, gradient_trees(tree, variables))


def within_width(tree: tuple, width: Column) -> Column:
    """True where every variable the tree uses exists in the row's series."""
    top = fm.max_variable(tree)
    return F.lit(True) if top is None else (F.lit(top) <= width)


def row_error(observed: Column, model: Column) -> Column:
    return F.log(F.abs(observed - model) + F.lit(1.0))


def method_residual_rows(series: DataFrame, tree: tuple, methods: list[str], pairs: list[tuple[int, int]], keys: list[str]) -> DataFrame:
    """One row per series row, method and pair having both slopes: observed, model and error.

    All methods come out of one pass over the series: they share the model
    slope and differ only in which neighbours give the observed slope.
    """
    for method in methods:
        check_method(method)
    used = sorted({v for p in pairs for v in p})
    grad = with_gradient(series, tree, used)
    ok = within_width(tree, F.col("width"))
    models = {(x, y): F.when(ok & (F.lit(y) <= F.col("width")), ieee_div(F.col(f"d_var_{y}"), F.col(f"d_var_{x}"))) for x, y in pairs}
    structs = [
        F.struct(
            F.lit(method).alias("method"),
            F.lit(x).alias("x_var"),
            F.lit(y).alias("y_var"),
            observed_slope(method, x, y).alias("observed"),
            models[(x, y)].alias("model"),
        )
        for method in methods
        for x, y in pairs
    ]
    rows = grad.select(*keys, "row_idx", F.inline(F.array(*structs)))
    rows = rows.where(F.col("observed").isNotNull() & F.col("model").isNotNull())
    return rows.withColumn("error", row_error(F.col("observed"), F.col("model")))


def residual_rows(series: DataFrame, tree: tuple, method: str, pairs: list[tuple[int, int]], keys: list[str]) -> DataFrame:
    """One row per series row and pair having both slopes: observed, model and error."""
    return method_residual_rows(series, tree, [method], pairs, keys).drop("method")


def score_aggregates(error: str = "error") -> list[Column]:
    e = F.col(error)
    return [
        F.count(e).alias("n_rows"),
        F.count(F.when(is_finite(e), F.lit(1))).alias("n_finite"),
        F.avg(e).alias("_mean_error"),
        F.avg(F.when(is_finite(e), e)).alias("_mean_finite_error"),
    ]


def finish_scores(df: DataFrame) -> DataFrame:
    """Turn the partial means into ``score`` and ``finite_score``."""
    raw = -F.col("_mean_error")
    score = F.when(F.coalesce(F.col("n_rows"), F.lit(0)) == 0, F.lit(None).cast("double")).when(is_finite(raw), raw).otherwise(F.lit(FLOOR))
    out = df.withColumn("score", score).withColumn("finite_score", -F.col("_mean_finite_error"))
    out = out.withColumn("n_rows", F.coalesce(F.col("n_rows"), F.lit(0)).cast("long"))
    out = out.withColumn("n_finite", F.coalesce(F.col("n_finite"), F.lit(0)).cast("long"))
    return out.drop("_mean_error", "_mean_finite_error")


def qualifies(score: Column) -> Column:
    """A score that can win: present, finite and not the floor value."""
    return score.isNotNull() & is_finite(score) & (score != F.lit(FLOOR))


def best_pair(pair_scores: DataFrame, keys: list[str]) -> DataFrame:
    """Per key, the pair with the highest qualifying score; else the first pair.

    Ties go to the smallest ``(x_var, y_var)``.
    """
    q = qualifies(F.col("score"))
    rank = F.struct(q.alias("q"), F.when(q, F.col("score")).alias("s"), (-F.col("x_var")).alias("nx"), (-F.col("y_var")).alias("ny"))
    row = F.struct("x_var", "y_var", *SCORE_COLUMNS)
    best = pair_scores.groupBy(*keys).agg(F.max_by(row, rank).alias("_best"))
    return best.select(*keys, "_best.*")


def pair_error_stats(series: DataFrame, tree: tuple, method: str, pairs: list[tuple[int, int]], keys: list[str]) -> DataFrame:
    """Unfinished per key and pair aggregates; pass through :func:`finish_scores`."""
    res = residual_rows(series, tree, method, pairs, keys)
    return res.groupBy(*keys, "x_var", "y_var").agg(*score_aggregates())


def method_pair_error_stats(series: DataFrame, tree: tuple, methods: list[str], pairs: list[tuple[int, int]], keys: list[str]) -> DataFrame:
    """Like :func:`pair_error_stats` for several methods at once, with a ``method`` column."""
    res = method_residual_rows(series, tree, methods, pairs, keys)
    return res.groupBy(*keys, "method", "x_var", "y_var").agg(*score_aggregates())


def pair_scores(series: DataFrame, tree: tuple, method: str, pairs: list[tuple[int, int]], keys: list[str]) -> DataFrame:
    """Score rows per key and pair (only pairs with at least one residual row)."""
    return finish_scores(pair_error_stats(series, tree, method, pairs, keys))
