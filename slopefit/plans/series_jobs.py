"""Jobs over the cleaned tick series: ingest, parse, index, slopes and formulas.

Each job takes ``(spark, tables_dir, ...)`` and returns a DataFrame. Jobs whose
purpose is to produce a table also write it under the session's shared folder
and return the rows read back from it.
"""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slopefit.functions import formula as fm
from slopefit.functions.columns import ieee_div, with_trees
from slopefit.operators import scoring as sc
from slopefit.operators import series as sr
from slopefit.operators import slopes as sl
from slopefit.operators.confidence import pair_confidence
from slopefit.operators.sequence import BUCKET, DEFAULT_SPAN, sequence_neighbours
from slopefit.plans.tickdata import DEFAULT_FORMULA, TickData
from slopefit.session import read_back, table_dir, write_partitioned
from slopefit.sources import ticks
from slopefit.sources.lines import distinct_lines, drop_comments as _drop_comments

# Default formula for the formula-column jobs: it reads var_0..var_2, so files
# with a narrower layout show the null rule.
RICH_FORMULA = (
    '{"function": "plus", "operands": ['
    '{"function": "mul", "operands": [{"function": "2.0"}, {"function": "var_1"}, {"function": "var_1"}]},'
    '{"function": "sin", "operands": [{"function": "div", "operands": [{"function": "var_0"}, {"function": "1e12"}]}]},'
    '{"function": "div", "operands": [{"function": "var_2"}, {"function": "exp", "operands": [{"function": "var_1"}]}]}]}'
)



# Distinct non-comment lines, as plain SQL over the raw line table.
DROP_COMMENTS_SQL = """
SELECT DISTINCT file_id, line_no, value
FROM tick_lines
WHERE NOT starts_with(value, '#')
"""

# Dense position of each non-comment line in its file, as plain SQL.
WITH_ROW_INDEX_SQL = """
SELECT file_id, line_no,
       row_number() OVER (PARTITION BY file_id ORDER BY line_no) - 1 AS row_idx
FROM (SELECT DISTINCT file_id, line_no, value FROM tick_lines WHERE NOT starts_with(value, '#'))
"""


def ingest_tick_lines(spark: SparkSession, tables_dir: str, out_dir: str | None = None, span: int = DEFAULT_SPAN) -> DataFrame:
    """Parse every file's lines into the series table and the quarantine table.

    Both are written partitioned by ``file_id`` with dynamic partition
    overwrite, so a rerun replaces the files it covers and never duplicates
    rows. Returns the series read back from storage.
    """
    data = TickData(spark, tables_dir, span)
    data.parsed  # persisted first, as both tables are made from it
    series_path = out_dir or table_dir(spark, tables_dir, "tick_series")
    quarantine_path = f"{series_path}_quarantine"
    series = data.series_columns()
    write_partitioned(series, series_path, ["file_id"])
    write_partitioned(data.quarantine, quarantine_path, ["file_id"])
    return read_back(series, series_path)


def quarantine_bad_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every non-comment line that cannot become a series row, with its first failing reason."""
    return TickData(spark, tables_dir).quarantine


def parse_ticks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed fields of every non-comment line of a registered file, with an ``ok`` flag."""
    data = TickData(spark, tables_dir)
    c = data.classified.where(~F.col("is_comment") & F.col("registered"))
    ok = F.col("reason").isNull()
    cols = [F.when(ok, v) for v in ticks.series_values(F.col("width"))]
    return c.select(
        "file_id",
        "line_no",
        ok.alias("ok"),
        F.col("n_fields").cast("int").alias("n_fields"),
        *[col.alias(name) for col, name in zip(cols, ["ts", "var_0", "var_1", "var_2", "var_3"])],
    )


def with_epoch_millis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Local date-time text of each line read in its file's zone: instant and epoch ms."""
    data = TickData(spark, tables_dir)
    c = data.lines.where(~F.col("is_comment") & F.col("registered"))
    stamp = ticks.trim_space(F.substring_index(F.col("value"), ",", 1))
    return c.select(
        "file_id",
        "line_no",
        stamp.alias("stamp"),
        ticks.instant_from_millis(F.col("epoch_ms")).alias("ts"),
        F.col("epoch_ms").cast("long").alias("epoch_ms"),
    )


def drop_comments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct lines whose first character is not ``#``."""
    data = TickData(spark, tables_dir)
    return _drop_comments(distinct_lines(data.tick_lines)).select("file_id", "line_no", "value")


def with_row_index(spark: SparkSession, tables_dir: str, span: int = DEFAULT_SPAN) -> DataFrame:
    """Dense 0-based position of each non-comment line within its file."""
    data = TickData(spark, tables_dir, span)
    lines = _drop_comments(distinct_lines(data.tick_lines, span)).select("file_id", BUCKET, "line_no")
    out = sequence_neighbours(lines, ["file_id"], "line_no", [], span=span, index="row_idx", bucketed=True)
    return out.select("file_id", "line_no", "row_idx")


def _slope(spark: SparkSession, tables_dir: str, method: str, pair: tuple[int, int]) -> DataFrame:
    x, y = sl.check_pair(*pair)
    sl.check_method(method)
    s = TickData(spark, tables_dir).series
    out = s.where(sl.has_slope(method)).select("file_id", "row_idx", sl.observed_slope(method, x, y).alias("slope"))
    return out


def backward_slope(spark: SparkSession, tables_dir: str, pair: tuple[int, int] = (0, 1)) -> DataFrame:
    """Slope between each row and its predecessor, per file."""
    return _slope(spark, tables_dir, "backward", pair)


def central_slope(spark: SparkSession, tables_dir: str, pair: tuple[int, int] = (0, 1)) -> DataFrame:
    """Slope across each row's two neighbours, per file."""
    return _slope(spark, tables_dir, "central", pair)


def pairwise_slopes(spark: SparkSession, tables_dir: str, method: str = "backward") -> DataFrame:
    """Observed slopes of every variable pair within each file's width, in one pass."""
    sl.check_method(method)
    return sl.pair_slopes(TickData(spark, tables_dir).series, method, ["file_id"])


def _formula(tree: Any) -> tuple:
    return fm.parse_formula(tree, max_var=fm.MAX_SERIES_VAR)


def with_formula(spark: SparkSession, tables_dir: str, tree: Any = RICH_FORMULA) -> DataFrame:
    """The formula's value on every series row; null where it needs a missing variable."""
    node = _formula(tree)
    s = TickData(spark, tables_dir).series.select("file_id", "row_idx", "width", "var_0", "var_1", "var_2", "var_3")
    out = with_trees(s, {"value": node})
    return out.select("file_id", "row_idx", F.when(sc.within_width(node, F.col("width")), F.col("value")).alias("value"))


def with_gradient(spark: SparkSession, tables_dir: str, tree: Any = RICH_FORMULA) -> DataFrame:
    """Exact partial derivatives by var_0..var_3 on every series row."""
    node = _formula(tree)
    s = TickData(spark, tables_dir).series.select("file_id", "row_idx", "width", "var_0", "var_1", "var_2", "var_3")
    out = sc.with_gradient(s, node)
    ok = sc.within_width(node, F.col("width"))
    return out.select("file_id", "row_idx", *[F.when(ok, F.col(f"d_var_{j}")).alias(f"d_var_{j}") for j in range(4)])


def model_slope(spark: SparkSession, tables_dir: str, tree: Any = RICH_FORMULA, pair: tuple[int, int] = (0, 1)) -> DataFrame:
    """``(df/dy) / (df/dx)`` on every series row, IEEE division, no sign change."""
    node = _formula(tree)
    x, y = sl.check_pair(*pair)
    s = TickData(spark, tables_dir).series.select("file_id", "row_idx", "width", "var_0", "var_1", "var_2", "var_3")
    out = sc.with_gradient(s, node, sorted({x, y}))
    ok = sc.within_width(node, F.col("width"))
    return out.select("file_id", "row_idx", F.when(ok, ieee_div(F.col(f"d_var_{y}"), F.col(f"d_var_{x}"))).alias("model"))


def second_derivatives(spark: SparkSession, tables_dir: str, tree: Any = RICH_FORMULA) -> DataFrame:
    """d_00, d_01 and d_11 by differentiating the derivative trees again."""
    node = _formula(tree)
    d0, d1 = fm.derivative(node, 0), fm.derivative(node, 1)
    trees = {"d_00": fm.derivative(d0, 0), "d_01": fm.derivative(d0, 1), "d_11": fm.derivative(d1, 1)}
    s = TickData(spark, tables_dir).series.select("file_id", "row_idx", "width", "var_0", "var_1", "var_2", "var_3")
    out = with_trees(s, trees)
    ok = sc.within_width(node, F.col("width"))
    return out.select("file_id", "row_idx", *[F.when(ok, F.col(n)).alias(n) for n in trees])


def slope_residuals(
    spark: SparkSession, tables_dir: str, tree: Any = DEFAULT_FORMULA, method: str = "backward", pair: tuple[int, int] = (0, 1)
) -> DataFrame:
    """Observed and model slope of one pair side by side, with the row error."""
    node = _formula(tree)
    pairs = [sl.check_pair(*pair)]
    s = TickData(spark, tables_dir).series
    return sc.residual_rows(s, node, method, pairs, ["file_id"]).select(
        "file_id", "row_idx", "x_var", "y_var", "observed", "model", "error"
    )


def _file_pairs(data: TickData) -> DataFrame:
    """Every pair ``x < y`` within each registered file's width."""
    pairs = F.array(*[F.struct(F.lit(x).alias("x_var"), F.lit(y).alias("y_var")) for x, y in sl.all_pairs()])
    return data.widths.select("file_id", "width", F.inline(pairs)).where(F.col("y_var") <= F.col("width")).drop("width")


def mean_log_error(spark: SparkSession, tables_dir: str, tree: Any = DEFAULT_FORMULA, method: str = "backward") -> DataFrame:
    """Counts and score of a formula on every variable pair of every file."""
    node = _formula(tree)
    data = TickData(spark, tables_dir)
    stats = sc.pair_error_stats(data.series, node, method, sl.all_pairs(), ["file_id"])
    out = _file_pairs(data).join(stats, ["file_id", "x_var", "y_var"], "left")
    return sc.finish_scores(out).select("file_id", "x_var", "y_var", *sc.SCORE_COLUMNS)


def best_pair(spark: SparkSession, tables_dir: str, tree: Any = DEFAULT_FORMULA, method: str = "backward") -> DataFrame:
    """Per file, the variable pair whose score is highest for the formula."""
    return sc.best_pair(mean_log_error(spark, tables_dir, tree, method), ["file_id"])


def best_pair_confidence(
    spark: SparkSession, tables_dir: str, tree: Any = DEFAULT_FORMULA, method: str = "backward", block_rows: int = 50, seed: int = 0
) -> DataFrame:
    """How certain each file's best variable pair is: an interval for every pair's score, and how often it is the highest."""
    data = TickData(spark, tables_dir)
    errors = sc.residual_rows(data.series, _formula(tree), method, sl.all_pairs(), ["file_id"])
    found = pair_confidence(errors, sl.all_pairs(), block_rows, seed=seed)
    out = _file_pairs(data).join(found, ["file_id", "x_var", "y_var"], "left")
    return out.select("file_id", "x_var", "y_var", F.coalesce("blocks", F.lit(0)).alias("blocks"), "finite_score", "low", "high", "wins")
