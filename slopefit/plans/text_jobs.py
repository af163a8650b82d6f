"""Ingest of plain text tick files by path."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from slopefit.operators import series as sr
from slopefit.operators.sequence import BUCKET, DEFAULT_SPAN, sequence_neighbours
from slopefit.session import read_back, shared_dir
from slopefit.sources import ticks
from slopefit.sources.lines import parsed_lines
from slopefit.sources.text_files import read_text_lines


def ingest_text_files(spark: SparkSession, path: str, files: DataFrame, out_dir: str | None = None, span: int = DEFAULT_SPAN) -> DataFrame:
    """The typed series of the text files under ``path``, written to ``<out_dir>/series`` and read back.

    ``files`` has each file's ``file_id``, ``layout`` and ``source_tz``. Lines that cannot become a row go to
    ``<out_dir>/quarantine`` with a reason. ``pos`` is a line's place among all lines of its file, and ``row_idx``
    its place among the good ones. ``out_dir`` must not hold these tables yet; by default it is a new shared folder.
    """
    out_dir = out_dir or f"{shared_dir(spark).rstrip('/')}/slopefit_text/{uuid.uuid4().hex}"
    lines = read_text_lines(spark, path).withColumn("landed_at", F.lit(None).cast("timestamp_ntz"))
    parsed = parsed_lines(lines, files, span).persist(StorageLevel.MEMORY_AND_DISK)
    placed = sequence_neighbours(sr.classify(parsed), ["file_id"], "line_no", [], span=span, index="pos", bucketed=True, materialize=False)
    good = placed.where(~F.col("is_comment") & F.col("reason").isNull())
    good = good.select("file_id", BUCKET, "line_no", "pos", *ticks.series_values(F.col("width")))
    series = sequence_neighbours(good, ["file_id"], "line_no", [], span=span, index="row_idx", bucketed=True, materialize=False)
    series = series.select("file_id", "pos", "row_idx", "ts", "var_0", "var_1", "var_2", "var_3")
    series.write.partitionBy("file_id").parquet(f"{out_dir}/series")
    bad = placed.where(F.col("reason").isNotNull()).select("file_id", "pos", "value", "reason")
    bad.write.partitionBy("file_id").parquet(f"{out_dir}/quarantine")
    parsed.unpersist()
    return read_back(series, f"{out_dir}/series")
