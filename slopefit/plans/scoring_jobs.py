"""Scoring one formula across many series: every file, every day, shared tables."""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from slopefit.functions import formula as fm
from slopefit.functions.columns import ieee_div
from slopefit.operators import scoring as sc
from slopefit.operators import slopes as sl
from slopefit.operators.breaks import level_breaks
from slopefit.operators.constants import fit_constants
from slopefit.operators.frames import formula_columns, score_frame
from slopefit.operators.sequence import BUCKET, DEFAULT_SPAN, KEYLESS_SPAN, dense_positions, sequence_neighbours
from slopefit.operators.series import good_rows
from slopefit.operators.smoothing import smoothed_slopes
from slopefit.plans.tickdata import DEFAULT_FORMULA, TickData
from slopefit.session import read_back, read_table, table_dir, write_partitioned

PAIR = [(0, 1)]
DAY_MS = 86_400_000

# Price after discount and tax, with quantity, price, discount and tax as var_0 to var_3.
CHARGE_FORMULA = (
    '{"function": "mul", "operands": [{"function": "var_1"},'
    '{"function": "minus", "operands": [{"function": "1.0"}, {"function": "var_2"}]},'
    '{"function": "plus", "operands": [{"function": "1.0"}, {"function": "var_3"}]}]}'
)

# Time as a curve over price with two constants: var_0 + 1.0 * var_1 + 1.0 * var_1 * var_1.
PRICE_CURVE = (
    '{"function": "plus", "operands": [{"function": "var_0"},'
    '{"function": "mul", "operands": [{"function": "1.0"}, {"function": "var_1"}]},'
    '{"function": "mul", "operands": [{"function": "1.0"}, {"function": "var_1"}, {"function": "var_1"}]}]}'
)

# Position of every order by date (nulls first), then key, as plain SQL.
ORDER_ROW_INDEX_SQL = """
SELECT o_orderkey,
       row_number() OVER (ORDER BY o_orderdate ASC NULLS FIRST, o_orderkey ASC) - 1 AS row_idx
FROM orders
"""


def _tree(tree: Any) -> tuple:
    return fm.parse_formula(tree, max_var=fm.MAX_SERIES_VAR)


def per_file_scores(data: TickData, node: tuple, method: str) -> DataFrame:
    """Pair (0, 1) scores for every registered file, with ``ok`` for the width test."""
    stats = sc.pair_error_stats(data.series, node, method, PAIR, ["file_id"]).drop("x_var", "y_var")
    top = fm.max_variable(node) or 0
    files = data.widths.withColumn("ok", F.lit(max(top, 1)) <= F.col("width"))
    scored = sc.finish_scores(files.join(stats, "file_id", "left"))
    nulls = [F.when(F.col("ok"), F.col(c)).alias(c) for c in sc.SCORE_COLUMNS]
    return scored.select("file_id", "ok", *nulls)


def score_all_files(spark: SparkSession, tables_dir: str, tree: Any = DEFAULT_FORMULA, method: str = "backward", out_dir: str | None = None) -> DataFrame:
    """One formula scored on every registered file in one job, written as a table."""
    sl.check_method(method)
    node = _tree(tree)
    out = per_file_scores(TickData(spark, tables_dir), node, method)
    path = out_dir or table_dir(spark, tables_dir, f"file_scores_{fm.formula_key(node, method)}")
    write_partitioned(out, path)
    return read_back(out, path)


def compare_methods_per_file(spark: SparkSession, tables_dir: str, tree: Any = DEFAULT_FORMULA) -> DataFrame:
    """Backward against central scoring of one formula on every file."""
    node = _tree(tree)
    data = TickData(spark, tables_dir)
    stats = sc.method_pair_error_stats(data.series, node, list(sl.METHODS), PAIR, ["file_id"]).drop("x_var", "y_var")
    files = data.widths.where(F.lit(max(fm.max_variable(node) or 0, 1)) <= F.col("width"))
    files = files.select("file_id", F.explode(F.array(*map(F.lit, sl.METHODS))).alias("method"))
    scored = sc.finish_scores(files.join(stats, ["file_id", "method"], "left"))
    # one row for each file and method, so the maximum is that row's value
    values = [F.max(F.when(F.col("method") == m, F.col(c))).alias(f"{m}_{c}") for m in sl.METHODS for c in ["n_rows", "score", "finite_score"]]
    return scored.groupBy("file_id").agg(*values).withColumn("finite_gap", F.col("central_finite_score") - F.col("backward_finite_score"))


def daily_scores(spark: SparkSession, tables_dir: str, tree: Any = DEFAULT_FORMULA, method: str = "backward", span: int = DEFAULT_SPAN) -> DataFrame:
    """Score each local calendar day of every file as a series of its own."""
    node = _tree(tree)
    sl.check_method(method)
    data = TickData(spark, tables_dir, span)
    top = max(fm.max_variable(node) or 0, 1)
    rows = data.series.where(F.lit(top) <= F.col("width")).select(
        "file_id", F.to_date("local_ts").alias("day"), "row_idx", "width", *[f"var_{j}" for j in range(4)]
    )
    values = [f"var_{j}" for j in range(4)]
    day_series = sequence_neighbours(rows, ["file_id", "day"], "row_idx", values, span=span, index="day_idx")
    stats = sc.pair_error_stats(day_series, node, method, PAIR, ["file_id", "day"]).drop("x_var", "y_var")
    days = rows.select("file_id", "day").distinct()
    out = sc.finish_scores(days.join(stats, ["file_id", "day"], "left"))
    return out.select("file_id", "day", *sc.SCORE_COLUMNS)


def instrument_score_summary(spark: SparkSession, tables_dir: str, tree: Any = DEFAULT_FORMULA, method: str = "backward") -> DataFrame:
    """Per instrument code: how a formula scores across its files."""
    data = TickData(spark, tables_dir)
    scores = per_file_scores(data, _tree(tree), method).where("ok")
    code = F.upper(F.regexp_replace(F.col("instrument"), r"(?U)[\s/]", ""))
    files = data.tick_files.select("file_id", F.when(F.coalesce(code, F.lit("")) == "", F.lit("UNKNOWN")).otherwise(code).alias("instrument"))
    per = scores.join(files, "file_id").groupBy("instrument").agg(
        F.count(F.lit(1)).alias("files"),
        F.count(F.when(F.col("n_finite") > 0, 1)).alias("finite_files"),
        F.sum("n_rows").cast("long").alias("rows"),
        F.avg("finite_score").alias("mean_finite_score"),
        F.min("finite_score").alias("min_finite_score"),
        F.max("finite_score").alias("max_finite_score"),
    )
    inst = data.table("instruments").select("instrument", "base_ccy", "quote_ccy")
    return per.join(inst, "instrument", "left").select(
        "instrument", "base_ccy", "quote_ccy", "files", "finite_files", "rows", "mean_finite_score", "min_finite_score", "max_finite_score"
    )


def approx_error_quantiles(spark: SparkSession, tables_dir: str, tree: Any = DEFAULT_FORMULA, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of finite row errors per file."""
    node = _tree(tree)
    res = sc.residual_rows(TickData(spark, tables_dir).series, node, "backward", PAIR, ["file_id"])
    finite = F.when(sc.is_finite(F.col("error")), F.col("error"))
    q = F.percentile_approx(finite, [0.5, 0.9, 0.99], accuracy)
    agg = res.groupBy("file_id").agg(F.count(finite).alias("n_finite"), q.alias("_q"))
    return agg.select("file_id", "n_finite", *[F.col("_q")[i].alias(n) for i, n in enumerate(["p50", "p90", "p99"])])


def formula_fit_breaks(spark: SparkSession, tables_dir: str, tree: Any = DEFAULT_FORMULA, breaks: int = 3, span: int = DEFAULT_SPAN) -> DataFrame:
    """Where a formula starts or stops fitting each file: the places where the level of its finite errors changes most."""
    data = TickData(spark, tables_dir, span)
    errors = sc.residual_rows(data.series.where(F.col("width") >= 1), _tree(tree), "backward", PAIR, ["file_id", "ts"])
    errors = errors.where(sc.is_finite(F.col("error"))).select("file_id", "row_idx", "ts", F.col("error").alias("value"))
    found = level_breaks(errors, breaks, span)
    scores = [(-F.col("mean_before")).alias("score_before"), (-F.col("mean_after")).alias("score_after")]
    return found.select("file_id", "break_no", "row_idx", "ts", *scores, "share")


def smoothed_slope_scores(
    spark: SparkSession, tables_dir: str, tree: Any = DEFAULT_FORMULA, pair: tuple[int, int] = (0, 1), reach: int = DAY_MS, out_dir: str | None = None
) -> DataFrame:
    """A formula scored on every file against slopes of lines fitted over ``reach`` milliseconds to both sides of a row.

    Unchanged prices and noise from tick to tick, which make the slopes of single steps infinite or random, hardly move these.
    The slope of every row is written as a table with the row's values.
    """
    node = _tree(tree)
    pair = sl.check_pair(*pair)
    top = max(fm.max_variable(node) or 0, *pair)
    data = TickData(spark, tables_dir)
    values = [f"var_{j}" for j in range(4)]
    # read twice: for the slopes, and to put these beside the rows
    rows = good_rows(data.classified).where(F.col("width") >= top).select("file_id", "line_no", "width", *values).persist(StorageLevel.MEMORY_AND_DISK)
    sloped = rows.join(smoothed_slopes(rows, pair, reach), ["file_id", "var_0"]).select("file_id", "line_no", "width", *values, "slope")
    path = out_dir or table_dir(spark, tables_dir, f"smoothed_slopes_{pair[0]}_{pair[1]}_{reach}_{top}")
    write_partitioned(sloped, path)
    rows.unpersist()
    model = ieee_div(F.col(f"d_var_{pair[1]}"), F.col(f"d_var_{pair[0]}"))
    errors = sc.with_gradient(read_back(sloped, path).where("slope is not null"), node, sorted(pair)).select("file_id", sc.row_error(F.col("slope"), model).alias("error"))
    stats = errors.groupBy("file_id").agg(*sc.score_aggregates())
    files = data.widths.where(F.col("width") >= top).select("file_id")
    return sc.finish_scores(files.join(stats, "file_id", "left")).select("file_id", *sc.SCORE_COLUMNS)


def fit_formula_constants(spark: SparkSession, tables_dir: str, tree: Any = PRICE_CURVE, method: str = "backward") -> DataFrame:
    """All constants of a formula calibrated together on each file that is wide enough for it."""
    node = _tree(tree)
    sl.check_method(method)
    data = TickData(spark, tables_dir)
    files = data.widths.where(F.col("width") >= max(fm.max_variable(node) or 0, 1))
    return fit_constants(data.series, files, node, method)


def fit_slope_regression(spark: SparkSession, tables_dir: str, tree: Any = DEFAULT_FORMULA) -> DataFrame:
    """Per file, least squares ``observed = a + b * model`` over finite slope pairs."""
    node = _tree(tree)
    data = TickData(spark, tables_dir)
    res = sc.residual_rows(data.series, node, "backward", PAIR, ["file_id"])
    both = res.where(sc.is_finite(F.col("observed")) & sc.is_finite(F.col("model")))
    o, m = F.col("observed"), F.col("model")
    fit = both.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.regr_intercept(o, m).alias("_a"),
        F.regr_slope(o, m).alias("_b"),
        F.regr_r2(o, m).alias("_r2"),
        F.var_pop(o).alias("_vo"),
        F.var_pop(m).alias("_vm"),
    )
    usable = (F.col("n") >= 2) & (F.col("_vm") > 0)
    files = data.series.select("file_id").distinct()
    out = files.join(fit, "file_id", "left")
    return out.select(
        "file_id",
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"),
        F.when(usable, F.col("_a")).alias("a"),
        F.when(usable, F.col("_b")).alias("b"),
        F.when(usable & (F.col("_vo") > 0), F.col("_r2")).alias("r2"),
    )


def _single_series_scores(series: DataFrame, node: tuple, methods: list[str], pairs: list[tuple[int, int]]) -> DataFrame:
    spark = series.sparkSession
    stats = sc.method_pair_error_stats(series, node, methods, pairs, [])
    frame = spark.createDataFrame([(m, x, y) for m in methods for x, y in pairs], "method string, x_var int, y_var int")
    return sc.finish_scores(frame.join(stats, ["method", "x_var", "y_var"], "left"))


def event_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every row of the shared events table in order: ``row_idx``, ``event_type``, ``var_0`` (epoch ms of ts as UTC) and ``var_1`` (value).

    The order is that of event_id, then ts, then value, nulls and NaN last. Repeated ids and equal rows
    all count as rows of their own. A null ts or value is NaN.
    """
    events = read_table(spark, tables_dir, "events")
    epoch = F.timestamp_diff("MILLISECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), F.col("ts").cast("timestamp_ntz"))
    rows = events.select(
        "event_id",
        "event_type",
        F.col("ts").cast("timestamp_ntz").alias("ts"),
        F.coalesce(epoch.cast("double"), F.lit(float("nan"))).alias("var_0"),
        F.coalesce(F.col("value").cast("double"), F.lit(float("nan"))).alias("var_1"),  # NaN sorts above all numbers
    )
    # the type comes last, only so that rows that differ in nothing else always get the same positions
    order = [F.col("event_id").asc_nulls_last(), F.col("ts").asc_nulls_last(), F.col("var_1").asc(), F.col("event_type").asc_nulls_last()]
    return dense_positions(rows, order).drop("event_id", "ts")


def events_series(spark: SparkSession, tables_dir: str, span: int = KEYLESS_SPAN) -> DataFrame:
    """The shared events table as one series with the neighbours of every row."""
    rows = event_values(spark, tables_dir).drop("event_type").withColumnRenamed("row_idx", "_order")
    s = sequence_neighbours(rows, [], "_order", ["var_0", "var_1"], span=span, index="row_idx")
    return s.withColumn("width", F.lit(1))


def score_events_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """var_0 * var_1 scored on the events series with both slope methods."""
    node = _tree(DEFAULT_FORMULA)
    out = _single_series_scores(events_series(spark, tables_dir), node, list(sl.METHODS), PAIR)
    return out.select("method", "x_var", "y_var", *sc.SCORE_COLUMNS)


def score_events_per_type(spark: SparkSession, tables_dir: str, tree: Any = DEFAULT_FORMULA) -> DataFrame:
    """A formula scored on each event type's own series (in the order of :func:`event_values`), with both slope methods.

    Each type is a key of :func:`score_frame`, so a type holding most events
    is still spread over buckets; a null type is scored as its own group.
    """
    values = event_values(spark, tables_dir)
    out = score_frame(values, tree, "row_idx", list(sl.METHODS), PAIR, ["event_type"], span=KEYLESS_SPAN)
    return out.select("event_type", "method", *sc.SCORE_COLUMNS)


def embedding_series(spark: SparkSession, tables_dir: str, span: int = KEYLESS_SPAN) -> DataFrame:
    """The shared embeddings table as a series of its first three elements."""
    emb = read_table(spark, tables_dir, "embeddings")
    cols = [F.coalesce(F.get(F.col("embedding"), j).cast("double"), F.lit(float("nan"))).alias(f"var_{j}") for j in range(3)]
    s = sequence_neighbours(emb.select("vec_id", *cols), [], "vec_id", ["var_0", "var_1", "var_2"], span=span, index="row_idx")
    return s.withColumn("width", F.lit(2)).withColumn("var_3", F.lit(None).cast("double"))


EMBEDDING_FORMULA = (
    '{"function": "plus", "operands": [{"function": "mul", "operands": [{"function": "var_0"}, {"function": "var_0"}]},'
    '{"function": "mul", "operands": [{"function": "var_1"}, {"function": "var_2"}]}]}'
)


def embedding_pair_scores(spark: SparkSession, tables_dir: str, tree: Any = EMBEDDING_FORMULA, method: str = "backward") -> DataFrame:
    """A formula on embedding elements 0..2: scores of all three pairs and the best one."""
    node = _tree(tree)
    sl.check_method(method)
    pairs = sl.all_pairs(2)
    scored = _single_series_scores(embedding_series(spark, tables_dir), node, [method], pairs).drop("method")
    # best_pair yields exactly one row here, so broadcasting it is bounded.
    best = sc.best_pair(scored.withColumn("_one", F.lit(1)), ["_one"]).select("_one", F.col("x_var").alias("_bx"), F.col("y_var").alias("_by"))
    out = scored.withColumn("_one", F.lit(1)).join(F.broadcast(best), "_one", "left")
    return out.select(
        "x_var", "y_var", *sc.SCORE_COLUMNS, ((F.col("x_var") == F.col("_bx")) & (F.col("y_var") == F.col("_by"))).alias("best")
    )


def order_row_index(spark: SparkSession, tables_dir: str, partitions: int | None = None) -> DataFrame:
    """Dense 0-based position of every order by (o_orderdate nulls first, o_orderkey).

    Range partitioning splits the sort order into contiguous slices, even
    when one date holds many orders; each slice is numbered locally and
    shifted by the row counts of the slices before it. The offsets table has
    one row per slice, so its size is bounded by the partition count.
    """
    orders = read_table(spark, tables_dir, "orders").select("o_orderkey", "o_orderdate")
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col("o_orderdate").asc_nulls_first(), F.col("o_orderkey").asc()]
    ranged = orders.repartitionByRange(n, *keys).sortWithinPartitions(*keys)
    ranged = ranged.select("o_orderkey", F.spark_partition_id().alias("_slice"), F.monotonically_increasing_id().alias("_id"))
    ranged = ranged.persist(StorageLevel.MEMORY_AND_DISK)
    counts = ranged.groupBy("_slice").agg(F.count(F.lit(1)).alias("_n"), F.min("_id").alias("_first"))
    from pyspark.sql import Window

    w = Window.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_slice", "_first", F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_off"))
    out = ranged.join(F.broadcast(offsets), "_slice")
    return out.select("o_orderkey", (F.col("_off") + F.col("_id") - F.col("_first")).alias("row_idx"))


def line_item_charges(spark: SparkSession, tables_dir: str, tree: Any = CHARGE_FORMULA, pair: tuple[int, int] = (1, 2)) -> DataFrame:
    """A formula's value and model slope on every order line, by default the charge and how price trades against discount."""
    items = read_table(spark, tables_dir, "lineitem")
    found = formula_columns(items, tree, ["l_quantity", "l_extendedprice", "l_discount", "l_tax"], pair)
    return found.select("l_orderkey", "l_linenumber", "value", "model")
