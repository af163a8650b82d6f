"""Tick lines as they are stored: one row per delivered line.

The line table may hold exact copies of a line (a redelivery), so every job
first reduces it to one row per ``(file_id, line_no)``. The reduction is keyed
by ``(file_id, bucket, line_no)`` after an explicit hash repartition on
``(file_id, bucket)``: the later window and joins need exactly that
partitioning, so a whole file never lands in one task and the data shuffles
once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slopefit.operators.sequence import BUCKET, DEFAULT_SPAN, with_bucket
from slopefit.sources import ticks

#: Lines that one task groups on average; it holds them in memory.
TASK_LINES = 1 << 19


def distinct_lines(lines: DataFrame, span: int = DEFAULT_SPAN) -> DataFrame:
    """One row per line with ``copies``; carries the bucket column, partitioned on it.

    The lines are counted first: where the session's shuffle partitions would get more than ``TASK_LINES`` each, there are more of them.
    """
    bucketed = with_bucket(lines.select("file_id", "line_no", "value", "landed_at"), "line_no", span)
    tasks = lines.count() // TASK_LINES + 1
    more = [tasks] if tasks > int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions")) else []
    # Copies of a line agree on its value, so grouping by the value as well
    # keeps one group per line and lets Spark use a hash aggregate.
    return (
        bucketed.repartition(*more, "file_id", BUCKET)
        .groupBy("file_id", BUCKET, "line_no", "value")
        .agg(F.min("landed_at").alias("landed_at"), F.count(F.lit(1)).alias("copies"))
    )


def file_meta(tick_files: DataFrame) -> DataFrame:
    """Per file: declared width, zone and a marker that the file is registered."""
    return tick_files.select(
        "file_id",
        ticks.layout_width(F.col("layout")).alias("width"),
        F.col("source_tz"),
        F.lit(True).alias("registered"),
    )


def attach_file_meta(lines: DataFrame, per_file: DataFrame, buckets: DataFrame | None = None) -> DataFrame:
    """Left-join per-file columns onto bucketed lines without moving the lines.

    The per-file table is joined to the distinct ``(file_id, bucket)`` pairs
    first (both small), and the result is joined on ``(file_id, bucket)``,
    which the lines are already partitioned by. ``buckets`` can pass these
    pairs where they are cheaper to find than from ``lines``.
    """
    if buckets is None:
        buckets = lines.select("file_id", BUCKET).distinct()
    bucket_meta = buckets.join(per_file, "file_id", "left")
    return lines.join(bucket_meta, ["file_id", BUCKET], "left")


def parsed_lines(tick_lines: DataFrame, tick_files: DataFrame, span: int = DEFAULT_SPAN) -> DataFrame:
    """Distinct lines with file metadata and the width-independent parse."""
    # found from the delivered lines, so that their texts are shuffled and grouped only once
    buckets = with_bucket(tick_lines.select("file_id", "line_no"), "line_no", span).select("file_id", BUCKET).distinct()
    lines = attach_file_meta(distinct_lines(tick_lines, span), file_meta(tick_files), buckets)
    lines = lines.withColumn("registered", F.coalesce(F.col("registered"), F.lit(False)))
    return ticks.parse_line_fields(lines)


def drop_comments(lines: DataFrame) -> DataFrame:
    return lines.where(~ticks.is_comment(F.col("value")))
