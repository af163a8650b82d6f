"""All constants of a formula fitted together, so that its model slopes come closest to the observed ones."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slopefit.functions import formula as fm
from slopefit.functions.columns import is_finite, with_trees
from slopefit.operators.slopes import observed_slope
from slopefit.session import shared_dir
from slopefit.shipping import ship_package

#: Variables from here on stand for the constants of a formula.
FREE = 1000
STATE = "file_id long, trial array<double>, value array<double>, n long, start double, squares double, gram array<double>, pull array<double>, damping double, done boolean"


def free_constants(node: tuple) -> tuple[tuple, list[float]]:
    """The tree with its constants, left to right, replaced by variables from FREE on, and their values."""
    values: list[float] = []

    def leaf(found: tuple) -> tuple:
        if found[0] == "var":
            return found
        values.append(float(found[1]))
        return ("var", FREE + len(values) - 1)

    return fm.fold(node, leaf, lambda operator, operands: (operator[0], tuple(operands))), values


def next_trial(value: np.ndarray, gram: np.ndarray, pull: np.ndarray, damping: float) -> tuple[np.ndarray, float]:
    """Constants to try next, and the drop in squares that a step without damping promises."""
    size = np.sqrt(np.diag(gram))
    live = size > 0  # a constant without influence stays as it is
    gram, pull = gram[np.ix_(live, live)] / np.outer(size[live], size[live]), pull[live] / size[live]
    values, axes = np.linalg.eigh(gram)
    parts = np.where(values > 1e-14 * len(values), axes.T @ pull, 0)
    values = np.maximum(values, 1e-300)
    trial = value.copy()
    trial[live] += axes @ (parts / (values + damping)) / size[live]
    return trial, float(parts @ (parts / values))


def _step(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Judge each file's trial by its sums, and choose the next one: Gauss-Newton steps, damped after one that made things worse."""
    for pdf in batches:
        out = []
        for r in pdf.itertuples(index=False):
            sums = np.array([*r.new_gram, *r.new_pull, r.new_squares], np.float64)
            usable = r.rows > 0 and r.unusable == 0 and bool(np.isfinite(sums).all())
            value, gram, pull, squares, start, damping = r.value, r.gram, r.pull, r.squares, r.start, r.damping
            if value is None and not usable:
                out.append((r.file_id, None, None, r.rows, None, None, None, None, 0.0, True))
                continue
            if value is None or (usable and r.new_squares < squares):
                start = r.new_squares if value is None else start
                value, gram, pull, squares = r.trial, r.new_gram, r.new_pull, r.new_squares
                damping = damping / 10 if damping > 1e-7 else 0.0
            else:
                damping = max(10 * damping, 1e-6)
            size = len(value)
            trial, promised = next_trial(np.array(value, np.float64), np.array(gram, np.float64).reshape(size, size), np.array(pull, np.float64), damping)
            done = promised <= 1e-11 * squares or damping > 1e9 or not np.isfinite(trial).all()
            out.append((r.file_id, trial.tolist(), list(value), r.rows, start, squares, list(gram), list(pull), damping, done))
        yield pd.DataFrame(out, columns=[c.split()[0] for c in STATE.split(", ")])


def fit_constants(series: DataFrame, files: DataFrame, tree: tuple, method: str = "backward", rounds: int = 60) -> DataFrame:
    """``file_id, const_no, start, value, n, start_rmse, rmse`` of every constant of ``tree`` and every file in ``files``.

    ``n`` counts the rows of ``series`` with a finite observed slope of the pair (0, 1); ``rmse`` is the root mean square by which the model slopes miss them. It is
    made least by Gauss-Newton steps: the slopes' exact derivatives by all constants give a small system of equations for each file, summed up over its
    rows, so one round reads the series once for all files. ``rmse`` is never above ``start_rmse``, that of the constants as given.
    Without rows, or if a model slope isn't finite at the start, ``value`` and both errors are null.
    """
    spark = series.sparkSession
    ship_package(spark)
    shared_dir(spark)
    free, starts = free_constants(tree)
    numbers = range(len(starts))
    slope = ("div", (fm.derivative(free, 1), fm.derivative(free, 0)))
    trees = {"model": slope} | {f"by_{i}": fm.derivative(slope, FREE + i) for i in numbers}
    rows = series.join(files.select("file_id"), "file_id", "left_semi").withColumn("observed", observed_slope(method, 0, 1)).where(is_finite(F.col("observed")))
    rows = rows.select("file_id", "observed", *[f"var_{j}" for j in range(4)]).checkpoint()

    none = F.lit(None)
    blank = {"value": "array<double>", "n": "long", "start": "double", "squares": "double", "gram": "array<double>", "pull": "array<double>"}
    state = files.select("file_id", F.array(*map(F.lit, starts)).cast("array<double>").alias("trial"), *[none.cast(t).alias(c) for c, t in blank.items()], F.lit(0.0).alias("damping"), F.lit(False).alias("done"))
    finished: list[DataFrame] = []
    for _ in range(rounds if starts else 0):
        trial = state.select("file_id", *[F.col("trial")[i].alias(f"var_{FREE + i}") for i in numbers])
        at = with_trees(rows.join(trial, "file_id"), trees)
        miss = F.col("observed") - F.col("model")
        cells = [F.sum(F.col(f"by_{i}") * F.col(f"by_{j}")) for i in numbers for j in numbers]
        sums = at.groupBy("file_id").agg(
            F.count("*").alias("rows"), F.count(F.when(~is_finite(F.col("model")), 1)).alias("unusable"), F.sum(miss * miss).alias("new_squares"),
            F.array(*cells).alias("new_gram"), F.array(*[F.sum(F.col(f"by_{i}") * miss) for i in numbers]).alias("new_pull"),
        )
        seen = state.join(sums, "file_id", "left").fillna({"rows": 0, "unusable": 0, "new_squares": 0.0})
        nothing = F.array().cast("array<double>")
        seen = seen.withColumns({c: F.coalesce(c, nothing) for c in ("new_gram", "new_pull")})
        state = seen.mapInPandas(_step, STATE).checkpoint()
        finished.append(state.where("done"))
        state = state.where("not done")
        if state.isEmpty():
            break
    found = state
    for part in finished:
        found = found.union(part)
    each = F.posexplode(F.array(*map(F.lit, starts)).cast("array<double>")).alias("at", "start_value")
    found = found.select("file_id", "value", F.coalesce("n", F.lit(0)).alias("n"), "start", "squares", each)
    return found.select(
        "file_id", (F.col("at") + 1).alias("const_no"), F.col("start_value").alias("start"), F.get("value", F.col("at")).alias("value"), "n",
        F.sqrt(F.try_divide("start", "n")).alias("start_rmse"), F.sqrt(F.try_divide("squares", "n")).alias("rmse"),
    )
