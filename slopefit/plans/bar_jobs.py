"""Price bars per instrument, pooled from all files that quote it."""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slopefit.operators.frames import score_frame
from slopefit.operators.scoring import SCORE_COLUMNS
from slopefit.plans.tickdata import DEFAULT_FORMULA, TickData
from slopefit.session import shared_dir, table_dir, write_partitioned

HOUR_MS = 3_600_000


def files_by_instrument(files: DataFrame, instruments: DataFrame) -> DataFrame:
    """``file_id, written, instrument``: each file's instrument as written and by its code, null if it is not known."""
    code = F.upper(F.regexp_replace("instrument", r"(?U)[\s/]", ""))
    known = instruments.select(F.col("instrument").alias("code")).distinct()
    named = files.select("file_id", F.col("instrument").alias("written"), code.alias("code")).join(known.withColumn("instrument", F.col("code")), "code", "left")
    return named.select("file_id", "written", "instrument")


def price_bars(ticks: DataFrame, length_ms: int = HOUR_MS) -> DataFrame:
    """Bars of ``length_ms`` from ``instrument, file_id, row_idx, ts, price``; a bar without ticks has no row.

    Bars start at whole multiples of their length since 1970. Ticks are first reduced per file, so that one busy
    instrument's ticks are not gathered in one task. Ticks of equal time are ordered by file, then row.
    """
    start = F.floor(F.unix_millis("ts") / F.lit(length_ms)) * length_ms
    keyed = ticks.withColumn("bar_start", F.timestamp_millis(start)).withColumn("at", F.struct("ts", "file_id", "row_idx"))
    parts = keyed.groupBy("instrument", "bar_start", "file_id").agg(
        F.min(F.struct("at", "price")).alias("first"),
        F.max(F.struct("at", "price")).alias("last"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.count("*").alias("ticks"),
    )
    return parts.groupBy("instrument", "bar_start").agg(
        F.min("first")["price"].alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max("last")["price"].alias("close"),
        F.sum("ticks").alias("ticks"),
        F.count("*").alias("files"),
    )


def instrument_bars(spark: SparkSession, tables_dir: str, length_ms: int = HOUR_MS) -> DataFrame:
    """Bars of the first value (``var_1``) of every instrument's cleaned ticks.

    Files left out because their instrument is missing or not in the ``instruments`` table are listed, with the
    instrument as written, in the table ``files_without_instrument`` of the shared folder.
    """
    data = TickData(spark, tables_dir)
    files = files_by_instrument(data.tick_files, data.table("instruments"))
    write_partitioned(files.where("instrument is null").select("file_id", "written"), table_dir(spark, tables_dir, "files_without_instrument"))
    ticks = data.series.select("file_id", "row_idx", "ts", F.col("var_1").alias("price"))
    return price_bars(ticks.join(files.where("instrument is not null").select("file_id", "instrument"), "file_id"), length_ms)


def score_instrument_pairs(spark: SparkSession, tables_dir: str, tree: Any = DEFAULT_FORMULA, method: str = "backward", length_ms: int = HOUR_MS) -> DataFrame:
    """A formula scored on the closing prices of every two instruments, ``var_0`` and ``var_1``, over the bars that both have.

    A bar that one of them lacks is skipped, so a slope can span a gap. Prices are paired bar by bar, and neighbours are found
    within blocks of bars, so neither a busy hour nor a long history gathers in one task.
    """
    bars = instrument_bars(spark, tables_dir, length_ms)
    bars = bars.select("instrument", F.floor(F.unix_millis("bar_start") / F.lit(length_ms)).alias("bar"), "close")
    shared_dir(spark)
    bars = bars.checkpoint()
    one, other = (bars.select("bar", F.col("instrument").alias(f"instrument_{k}"), F.col("close").alias(v)) for k, v in (("a", "var_0"), ("b", "var_1")))
    common = one.join(other, "bar").where("instrument_a < instrument_b")
    keys = ["instrument_a", "instrument_b"]
    scores = score_frame(common, tree, "bar", method, keys=keys)
    return common.groupBy(*keys).agg(F.count("*").alias("bars")).join(scores, keys).select(*keys, "bars", *SCORE_COLUMNS)
