"""Typed, ordered tick series built from parsed lines.

Two readings of the same lines exist:

* The **cleaned series** keeps good lines of each registered file, with the
  width its layout declares, and sets the others aside with a reason.
* The **strict series** is how a single file is loaded for scoring: width is
  the field count of the first data line, and any bad data line rejects the
  whole file.

Both carry ``row_idx`` (0-based over kept lines in ``line_no`` order) and the
previous and next rows' values, so slopes need no further shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slopefit.operators.sequence import BUCKET, DEFAULT_FAN, DEFAULT_SPAN, sequence_neighbours
from slopefit.sources import ticks
from slopefit.sources.lines import attach_file_meta

SERIES_VALUES = ["line_no", "var_0", "var_1", "var_2", "var_3"]
SERIES_COLUMNS = ["file_id", "line_no", "row_idx", "ts", "var_0", "var_1", "var_2", "var_3"]


def classify(parsed: DataFrame) -> DataFrame:
    """Add ``reason`` for non-comment lines under the declared width (null when good)."""
    reason = F.when(~F.col("registered"), F.lit("no_file")).otherwise(ticks.line_reason(F.col("width")))
    # a filter on the reason itself would be moved below the parse, and each part of it would split and trim the line anew
    return parsed.select("*", F.explode_outer(F.array(F.when(~F.col("is_comment"), reason))).alias("reason"))


def good_rows(classified: DataFrame) -> DataFrame:
    rows = classified.where(~F.col("is_comment") & F.col("reason").isNull())
    return rows.select("file_id", BUCKET, "line_no", "width", "source_tz", "local_ts", *ticks.series_values(F.col("width")))


def with_neighbours(rows: DataFrame, span: int = DEFAULT_SPAN, fan: int = DEFAULT_FAN, materialize: bool = True) -> DataFrame:
    """Rows already bucketed on ``line_no`` get ``row_idx`` and ``prev_*``/``next_*``."""
    found = sequence_neighbours(rows, ["file_id"], "line_no", SERIES_VALUES, span=span, index="row_idx", bucketed=True, fan=fan, materialize=materialize)
    # var_0 is the time, so that of a neighbour needs no columns of its own among the kept rows
    return found.withColumns({f"{side}_ts": ticks.instant_from_millis(F.col(f"{side}_var_0").cast("long")) for side in ("prev", "next")})


def quarantine(classified: DataFrame) -> DataFrame:
    """Non-comment lines with the reason why they are no rows of the series."""
    return classified.where(F.col("reason").isNotNull()).select("file_id", "line_no", "value", "reason")


def line_profile(parsed: DataFrame) -> DataFrame:
    """Per file: raw counts and the field counts of the first line and first data line."""
    order = F.col("line_no")
    return parsed.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("numberOfRows"),
        F.min_by("n_fields", order).cast("long").alias("numberOfColumns"),
        F.count(F.when(~F.col("is_comment"), F.lit(1))).alias("data_rows"),
        F.min_by(F.when(~F.col("is_comment"), F.col("n_fields")), F.when(~F.col("is_comment"), order)).cast("long").alias("data_columns"),
    )


def strict_files(parsed: DataFrame) -> DataFrame:
    """``data_lines`` and ``strict_ok`` of every registered file with data lines, as :func:`strict_rows` finds them, from a single reading of the lines."""
    values = F.min_by(F.col("n_fields"), F.col("line_no")) - 1
    bad = F.when(F.col("first_bad") >= 1, F.col("first_bad"))
    found = parsed.where(~F.col("is_comment") & F.col("registered")).groupBy("file_id").agg(
        F.count(F.lit(1)).alias("data_lines"),
        F.bool_or(F.col("is_blank") | F.col("local_ts").isNull()).alias("unreadable"),
        (F.min("n_fields") <= values).alias("short"),
        F.coalesce(F.min(bad) <= values, F.lit(False)).alias("bad_number"),
    )
    return found.select("file_id", "data_lines", (~F.col("unreadable") & ~F.col("short") & ~F.col("bad_number")).alias("strict_ok"))


def strict_rows(parsed: DataFrame, zone_override: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Strict reading of registered files.

    Returns ``(rows, files)``: rows of files whose every data line is good
    under the width of the first data line, and a per-file table with
    ``strict_width``, ``bad_lines`` and ``strict_ok``.
    """
    data = parsed.where(~F.col("is_comment") & F.col("registered"))
    firsts = data.groupBy("file_id").agg(
        (F.min_by("n_fields", F.col("line_no")) - 1).alias("strict_width"),
    )
    with_width = attach_file_meta(data.drop("width"), firsts)
    if zone_override is not None:
        with_width = with_width.withColumn("epoch_ms", ticks.epoch_millis(F.col("local_ts"), F.lit(zone_override)))
    with_width = with_width.withColumn("reason", ticks.line_reason(F.col("strict_width")))
    files = with_width.groupBy("file_id").agg(
        F.first("strict_width").alias("strict_width"),
        F.count(F.when(F.col("reason").isNotNull(), F.lit(1))).alias("bad_lines"),
        F.count(F.lit(1)).alias("data_lines"),
    ).withColumn("strict_ok", F.col("bad_lines") == 0)
    ok_files = files.select("file_id", "strict_ok")
    rows = attach_file_meta(with_width, ok_files).where(F.col("strict_ok") & F.col("reason").isNull()).select(
        "file_id",
        BUCKET,
        "line_no",
        F.col("strict_width").alias("width"),
        "local_ts",
        *ticks.series_values(F.col("strict_width")),
    )
    return rows, files
