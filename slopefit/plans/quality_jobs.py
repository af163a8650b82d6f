"""Quality reports over raw lines and cleaned series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slopefit.operators.quality import later_min, top_k_per_key
from slopefit.operators.sequence import BUCKET, DEFAULT_SPAN
from slopefit.plans.tickdata import TickData
from slopefit.session import read_back, table_dir, write_partitioned
from slopefit.sources.lines import distinct_lines

REASONS = ["blank", "short", "bad_time", "bad_number"]



# One row per distinct line with its copy count, as plain SQL.
DEDUPE_REDELIVERED_LINES_SQL = """
SELECT file_id, line_no, any_value(value) AS value, min(landed_at) AS landed_at, count(*) AS copies
FROM tick_lines
GROUP BY file_id, line_no
"""

# Field counts of data lines per file, as plain SQL.
FILE_WIDTH_PROFILE_SQL = """
SELECT file_id,
       CAST(len(string_split(regexp_replace(value, ',+$', ''), ',')) AS INTEGER) AS n_fields,
       count(*) AS lines,
       min(line_no) AS first_line_no
FROM (SELECT DISTINCT file_id, line_no, value FROM tick_lines WHERE NOT starts_with(value, '#'))
GROUP BY ALL
"""

# Lines that landed after a later line of their file, as plain SQL.
LATE_LANDED_LINES_SQL = """
SELECT file_id, line_no, landed_at, (epoch_us(landed_at) - epoch_us(ahead)) // 1000 AS lag_ms
FROM (
  SELECT file_id, line_no, landed_at,
         min(landed_at) OVER (PARTITION BY file_id ORDER BY line_no
                              ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS ahead
  FROM (SELECT file_id, line_no, min(landed_at) AS landed_at FROM tick_lines GROUP BY ALL)
)
WHERE landed_at > ahead
"""


def line_quality_counts(classified: DataFrame, tick_lines: DataFrame) -> DataFrame:
    """Per file: distinct lines by kind, and extra copies (rows minus distinct lines)."""
    per_file = classified.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("is_comment"), 1)).alias("comments"),
        F.count(F.when(~F.col("is_comment") & F.col("reason").isNull(), 1)).alias("good"),
        *[F.count(F.when(F.col("reason") == r, 1)).alias(r) for r in REASONS],
        F.sum("copies").alias("_table_rows"),
    )
    return per_file.withColumn("copies", F.col("_table_rows") - F.col("lines")).drop("_table_rows")


def line_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per registered file: lines by kind (comment, good, each rejection) and copies."""
    data = TickData(spark, tables_dir)
    counts = line_quality_counts(data.classified, data.tick_lines)
    cols = ["lines", "comments", "good", *REASONS, "copies"]
    out = data.tick_files.select("file_id").join(counts, "file_id", "left")
    return out.select("file_id", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in cols])


def file_width_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file and field count: how many data lines have it, and the first of them."""
    data = TickData(spark, tables_dir)
    lines = data.lines.where(~F.col("is_comment"))
    return lines.groupBy("file_id", F.col("n_fields").cast("int").alias("n_fields")).agg(
        F.count(F.lit(1)).alias("lines"), F.min("line_no").alias("first_line_no")
    )


def dedupe_redelivered_lines(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """One row per line with its number of delivered copies, written as a table."""
    data = TickData(spark, tables_dir)
    lines = distinct_lines(data.tick_lines).select("file_id", "line_no", "value", "landed_at", "copies")
    path = out_dir or table_dir(spark, tables_dir, "tick_lines_distinct")
    write_partitioned(lines, path, ["file_id"])
    return read_back(lines, path)


def out_of_order_ticks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Series rows whose time is earlier than the previous row's."""
    s = TickData(spark, tables_dir).series
    back = s.where(F.col("has_prev") & (F.col("var_0") < F.col("prev_var_0")))
    return back.select(
        "file_id",
        "row_idx",
        "line_no",
        "ts",
        F.col("prev_line_no"),
        F.col("prev_ts"),
        (F.col("prev_var_0") - F.col("var_0")).cast("long").alias("back_ms"),
    )


def repeated_ticks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file: adjacent rows with an unchanged var_1 (and also unchanged time)."""
    s = TickData(spark, tables_dir).series
    same_y = F.col("has_prev") & (F.col("var_1") == F.col("prev_var_1"))
    same_both = same_y & (F.col("var_0") == F.col("prev_var_0"))
    return s.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(same_y, 1)).alias("zero_dy"),
        F.count(F.when(same_both, 1)).alias("zero_both"),
        F.min(F.when(same_y, F.col("row_idx"))).alias("first_zero_row"),
    )


def tick_time_gaps(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """The ``k`` largest gaps between consecutive ticks in every file."""
    s = TickData(spark, tables_dir).series
    gaps = s.where(F.col("has_prev")).select(
        "file_id", BUCKET, "row_idx", (F.col("var_0") - F.col("prev_var_0")).cast("long").alias("gap_ms")
    )
    top = top_k_per_key(gaps, ["file_id"], [F.col("gap_ms").desc(), F.col("row_idx").asc()], k)
    return top.select("file_id", "rank", "row_idx", "gap_ms")


def file_time_span(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file: earliest and latest tick time, row count and ticks per hour."""
    s = TickData(spark, tables_dir).series
    agg = s.groupBy("file_id").agg(
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.count(F.lit(1)).alias("rows"),
        F.min("var_0").alias("_lo"),
        F.max("var_0").alias("_hi"),
    )
    span = (F.col("_hi") - F.col("_lo")).cast("long")
    return agg.select(
        "file_id",
        "first_ts",
        "last_ts",
        "rows",
        span.alias("span_ms"),
        F.when(span != 0, F.try_divide(F.col("rows").cast("double"), span / F.lit(3600000.0))).alias("rows_per_hour"),
    )


def late_landed_lines(spark: SparkSession, tables_dir: str, span: int = DEFAULT_SPAN) -> DataFrame:
    """Lines that landed after some later line of the same file had already landed."""
    data = TickData(spark, tables_dir, span)
    lines = distinct_lines(data.tick_lines, span).select("file_id", BUCKET, "line_no", "landed_at")
    ahead = later_min(lines, ["file_id"], "line_no", "landed_at", "ahead")
    late = ahead.where(F.col("landed_at") > F.col("ahead"))
    return late.select(
        "file_id", "line_no", "landed_at", F.timestamp_diff("MILLISECOND", F.col("ahead"), F.col("landed_at")).alias("lag_ms")
    )
