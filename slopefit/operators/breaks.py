"""Places in a long series where the level of a value changes most."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slopefit.operators.sequence import DEFAULT_SPAN
from slopefit.session import shared_dir

#: A cut that explains a smaller share of the squares than this isn't made.
LEAST_SHARE = 1e-6


def _before(column: str, window) -> Column:
    return F.coalesce(F.sum(column).over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))


def level_breaks(values: DataFrame, breaks: int = 3, span: int = DEFAULT_SPAN) -> DataFrame:
    """The cuts that most lower the squared deviations from the mean of each stretch, one after another, for every key.

    ``values`` needs ``file_id``, ``row_idx`` (unique within a file), ``ts`` and a finite ``value``. Each cut divides one stretch of a file in two.
    Returns ``file_id, break_no, row_idx, ts, mean_before, mean_after, share``: the first row after the cut, the means of the two new stretches, and the
    drop in squares as a share of the file's. Of equal cuts the earliest is made. A file whose values are all equal has none.

    Rows are summed in buckets of ``span`` positions, and buckets get the sums of those before them. A cut's effect
    follows from the sums before it and those of its stretch, so a round reads every row once and moves none.
    """
    shared_dir(values.sparkSession)
    bucket = F.floor(F.col("row_idx") / span).alias("bucket")
    rows = values.select("file_id", bucket, "row_idx", "ts", "value").repartition("file_id", "bucket").checkpoint()
    ends = [F.min("value").alias("low"), F.max("value").alias("high")]
    totals = rows.groupBy("file_id", "bucket").agg(F.count("*").alias("n"), F.sum("value").alias("sum"), *ends)
    whole = Window.partitionBy("file_id")
    varied = F.min("low").over(whole) < F.max("high").over(whole)
    mean = F.sum("sum").over(whole) / F.sum("n").over(whole)
    totals = totals.select("file_id", "bucket", "n", mean.alias("mean"), varied.alias("varied")).where("varied").checkpoint()

    # sums of deviations from the file's mean stay small, so little is lost in their differences
    inside = Window.partitionBy("file_id", "bucket").orderBy("row_idx")
    rows = rows.join(totals.select("file_id", "bucket", "mean"), ["file_id", "bucket"]).withColumn("off", F.col("value") - F.col("mean"))
    rows = rows.select("file_id", "bucket", "row_idx", "ts", "off", (F.row_number().over(inside) - 1).alias("place"), _before("off", inside).alias("so_far")).checkpoint()
    sums = rows.groupBy("file_id", "bucket").agg(F.sum("off").alias("off"), F.sum(F.col("off") * F.col("off")).alias("squares")).join(totals, ["file_id", "bucket"])
    order = Window.partitionBy("file_id").orderBy("bucket")
    starts = sums.select("file_id", "bucket", _before("n", order).alias("first"), _before("off", order).alias("before")).checkpoint()

    state = sums.groupBy("file_id").agg(F.first("mean").alias("mean"), F.sum("squares").alias("squares"), F.sum("n").alias("high"), F.sum("off").alias("high_sum"))
    zero = F.lit(0)
    # a stretch holds the errors from place ``low`` up to ``high``, and the sums before both
    stretches = state.select("file_id", "mean", "squares", zero.cast("long").alias("low"), "high", zero.cast("double").alias("low_sum"), "high_sum").checkpoint()
    found: list[DataFrame] = []
    for number in range(1, breaks + 1):
        asked = stretches.groupBy("file_id").agg(F.collect_list(F.struct("low", "high", "low_sum", "high_sum")).alias("stretches"))
        at = rows.join(starts.join(asked, "file_id"), ["file_id", "bucket"])
        at = at.select("file_id", "row_idx", "ts", (F.col("first") + F.col("place")).alias("cut"), (F.col("before") + F.col("so_far")).alias("cut_sum"), F.inline("stretches"))
        at = at.where("low < cut and cut < high")
        left, right = F.col("cut_sum") - F.col("low_sum"), F.col("high_sum") - F.col("cut_sum")
        n_left, n_right = F.col("cut") - F.col("low"), F.col("high") - F.col("cut")
        both = left + right
        drop = left * left / n_left + right * right / n_right - both * both / (n_left + n_right)
        row = F.struct("row_idx", "ts", "cut", "cut_sum", "low", (left / n_left).alias("left"), (right / n_right).alias("right"))
        best = at.groupBy("file_id").agg(F.max(F.struct(drop.alias("drop"), (-F.col("cut")).alias("first"), row.alias("row"))).alias("b"))
        files = stretches.groupBy("file_id").agg(F.first("mean").alias("mean"), F.first("squares").alias("squares"))
        share = F.col("b.drop") / F.col("squares")
        best = best.join(files, "file_id").select("file_id", "mean", share.alias("share"), "b.row.*").where(F.col("share") > LEAST_SHARE).checkpoint()
        found.append(best.select("file_id", F.lit(number).alias("break_no"), "row_idx", "ts", (F.col("mean") + F.col("left")).alias("mean_before"), (F.col("mean") + F.col("right")).alias("mean_after"), "share"))
        if number == breaks or best.isEmpty():
            break
        cuts = best.select("file_id", F.col("low").alias("cut_low"), "cut", "cut_sum")
        halves = F.array(F.struct("low", F.col("cut").alias("high"), "low_sum", F.col("cut_sum").alias("high_sum")), F.struct(F.col("cut").alias("low"), "high", F.col("cut_sum").alias("low_sum"), "high_sum"))
        same = F.array(F.struct("low", "high", "low_sum", "high_sum"))
        joined = stretches.join(cuts, "file_id")  # a file without a cut in this round is done
        stretches = joined.select("file_id", "mean", "squares", F.inline(F.when(F.col("low") == F.col("cut_low"), halves).otherwise(same))).checkpoint()
    out = found[0]
    for more in found[1:]:
        out = out.union(more)
    return out
