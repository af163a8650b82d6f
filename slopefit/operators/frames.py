"""Scoring a formula on any ordered DataFrame, not only on tick files.

A caller with a table of numbers in columns ``var_0``, ``var_1``, ... and a
unique integer order column (a line number, an event id) gets the same scores
the tick jobs compute, optionally per key:

* neighbours come from :func:`sequence_neighbours`, so no window holds a whole
  key, even when one key has a third of all rows;
* rows become per pair residuals in one projection and fold into partial
  aggregates per key and pair;
* every key and every requested pair appear in the result, and the best pair
  per key is chosen by :func:`best_pair` rules.

Key values may be null. Internally each key travels as a null flag plus the
value with nulls replaced, so joins on keys never drop the null group.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from slopefit.functions import formula as fm
from slopefit.functions.columns import ieee_div, with_trees
from slopefit.operators.scoring import SCORE_COLUMNS, best_pair, finish_scores, method_pair_error_stats
from slopefit.operators.sequence import DEFAULT_SPAN, sequence_neighbours
from slopefit.operators.slopes import check_method, check_pair

_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)


def frame_width(df: DataFrame) -> int:
    """Largest ``N`` such that ``var_0`` .. ``var_N`` are all columns of ``df``; -1 if none."""
    names = set(df.columns)
    width = -1
    while f"var_{width + 1}" in names:
        width += 1
    return width


def _filler(dtype: T.DataType) -> Column:
    if isinstance(dtype, T.NumericType):
        return F.lit(0).cast(dtype)
    if isinstance(dtype, T.StringType):
        return F.lit("")
    if isinstance(dtype, T.BooleanType):
        return F.lit(False)
    if isinstance(dtype, (T.DateType, T.TimestampType, T.TimestampNTZType)):
        return F.lit("1970-01-01").cast(dtype)
    raise ValueError(f"key columns of type {dtype.simpleString()} are not supported")


def score_frame(
    df: DataFrame,
    formula: Any,
    order: str,
    method: str | Sequence[str] = "backward",
    pairs: Sequence[tuple[int, int]] = ((0, 1),),
    keys: Sequence[str] = (),
    span: int = DEFAULT_SPAN,
) -> DataFrame:
    """Best pair's scores of ``formula`` per key of ``df`` (one row without keys).

    ``order`` must be an integer column, unique within a key. Value columns
    are ``var_0`` .. ``var_N``; the formula and the pairs may use only those.
    Returns ``keys..., x_var, y_var, n_rows, n_finite, score, finite_score``.
    Given a list of methods, all are scored in one pass and the result has a
    ``method`` column after the keys, with the best pair per key and method.
    """
    node = fm.parse_formula(formula, max_var=None)
    methods = [method] if isinstance(method, str) else list(method)
    if not methods:
        raise ValueError("no slope method given")
    for m in methods:
        check_method(m)
    keys = list(keys)
    width = frame_width(df)
    if width < 1:
        raise ValueError("scoring needs at least the value columns var_0 and var_1")
    pairs = [check_pair(int(x), int(y)) for x, y in pairs]
    if not pairs:
        raise ValueError("no variable pair given")
    top = max([fm.max_variable(node) or 0] + [max(p) for p in pairs])
    if top > width:
        raise ValueError(f"var_{top} is not a column; the frame has var_0 .. var_{width}")
    types = {f.name: f.dataType for f in df.schema.fields}
    if not isinstance(types[order], _INTEGRAL):
        raise ValueError(f"order column {order!r} must be an integer column, not {types[order].simpleString()}")

    flags = [f"_null_{i}" for i in range(len(keys))]
    vals = [f"_key_{i}" for i in range(len(keys))]
    inner_keys = [c for pair in zip(flags, vals) for c in pair]
    key_cols = []
    for k, fl, v in zip(keys, flags, vals):
        key_cols += [F.col(k).isNull().alias(fl), F.coalesce(F.col(k), _filler(types[k])).alias(v)]
    values = [f"var_{j}" for j in range(width + 1)]
    rows = df.select(*key_cols, F.col(order).cast("long").alias("_order"), *[F.col(v).cast("double").alias(v) for v in values])

    series = sequence_neighbours(rows, inner_keys, "_order", values, span=span, index="row_idx").withColumn("width", F.lit(width))
    stats = method_pair_error_stats(series, node, methods, pairs, inner_keys)
    pair_structs = F.array(
        *[F.struct(F.lit(m).alias("method"), F.lit(x).alias("x_var"), F.lit(y).alias("y_var")) for m in methods for x, y in pairs]
    )
    if inner_keys:
        grid = rows.select(*inner_keys).distinct()
    else:
        grid = rows.sparkSession.range(1).select(F.lit(1).alias("_one"))
        inner_keys = ["_one"]
        stats = stats.withColumn("_one", F.lit(1))
    grid = grid.select(*inner_keys, F.inline(pair_structs))
    scored = finish_scores(grid.join(stats, [*inner_keys, "method", "x_var", "y_var"], "left"))
    best = best_pair(scored, [*inner_keys, "method"])
    restored = [F.when(~F.col(fl), F.col(v)).alias(k) for k, fl, v in zip(keys, flags, vals)]
    method_col = [] if isinstance(method, str) else ["method"]
    return best.select(*restored, *method_col, F.col("x_var").cast("int"), F.col("y_var").cast("int"), *SCORE_COLUMNS)


def formula_columns(df: DataFrame, formula: Any, variables: Sequence[str], pair: tuple[int, int] = (0, 1), value: str = "value", model: str = "model") -> DataFrame:
    """``df`` with the formula's value and its model slope for ``pair`` on every row.

    ``variables`` names the numeric columns that serve as ``var_0``, ``var_1``, ...; a null in one counts as NaN. All rows and
    columns of ``df`` stay as they are. An unknown column, a formula or pair that reaches beyond the variables, or
    a result name that ``df`` has already is an error before any data is read.
    """
    taken = {value, model}.intersection(df.columns)
    if taken or value == model:
        raise ValueError(f"the result needs column names of its own, not {sorted(taken) or value!r}")
    types = {f.name: f.dataType for f in df.schema.fields}
    for name in variables:
        if not isinstance(types.get(name), T.NumericType):
            raise ValueError(f"{name!r} is not a numeric column")
    node = fm.parse_formula(formula, max_var=len(variables) - 1)
    x, y = check_pair(*pair, max_var=len(variables) - 1)
    inputs = [F.coalesce(F.col(f"`{name}`").cast("double"), F.lit(float("nan"))).alias(f"var_{j}") for j, name in enumerate(variables)]
    rows = df.select(F.struct("*").alias("_row"), *inputs)  # the row's own names can't clash with the variables
    found = with_trees(rows, {"_value": node, "_by_x": fm.derivative(node, x), "_by_y": fm.derivative(node, y)})
    return found.select("_row.*", F.col("_value").alias(value), ieee_div(F.col("_by_y"), F.col("_by_x")).alias(model))
