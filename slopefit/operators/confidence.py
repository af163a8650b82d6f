"""How certain the scores of a file's variable pairs are, by resampling blocks of rows."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slopefit.functions.columns import is_finite
from slopefit.shipping import ship_package

#: Blocks that one task weighs at a time.
GROUP_BLOCKS = 4096
#: Fewer blocks than this say too little for an interval.
LEAST_BLOCKS = 20
#: Chance that a draw of as many blocks as there are takes one of them at most 0, 1, 2, ... times.
TIMES = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(16)])


def block_weights(file_id: int, blocks: np.ndarray, draws: int, seed: int) -> np.ndarray:
    """How often each resample (column) takes each block (row). It depends on nothing else, so tasks agree without talking to each other."""
    keys = (blocks.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) ^ np.uint64(hash((file_id, seed)) & (1 << 64) - 1)
    mixed = keys[:, None] + np.arange(1, draws + 1, dtype=np.uint64)[None, :] * np.uint64(0xD1B54A32D192ED03)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed = (mixed ^ (mixed >> np.uint64(shift))) * np.uint64(factor)
    return np.searchsorted(TIMES, ((mixed ^ (mixed >> np.uint64(31))) >> np.uint64(11)) / 2.0**53).astype(np.float64)


def pair_confidence(errors: DataFrame, pairs: list[tuple[int, int]], block_rows: int = 50, draws: int = 1000, seed: int = 0) -> DataFrame:
    """``file_id, x_var, y_var, blocks, finite_score, low, high, wins`` of every pair that has a finite error.

    ``errors`` has ``file_id, row_idx, x_var, y_var, error``. Rows whose positions share their whole part of ``row_idx / block_rows`` form a block, so that
    errors that depend on their neighbours stay together. Every resample takes each block a number of times drawn from the Poisson distribution, on average as
    many blocks as the file has, and the same ones for all pairs. ``low`` and ``high`` enclose the middle 95 % of a pair's resampled scores, and
    ``wins`` is the share of resamples in which its score is the highest (of equal ones, the first pair's). With few blocks these are null.

    All resamples are made in one pass: a block is reduced to its count and sum of errors for each pair before it is weighted.
    """
    ship_package(errors.sparkSession)
    sums = []
    for k, (x, y) in enumerate(pairs):
        own = F.when((F.col("x_var") == x) & (F.col("y_var") == y), F.col("error"))
        sums += [F.count(own).alias(f"n{k}"), F.coalesce(F.sum(own), F.lit(0.0)).alias(f"s{k}")]
    blocks = errors.where(is_finite(F.col("error"))).groupBy("file_id", F.floor(F.col("row_idx") / block_rows).alias("block")).agg(*sums)

    def resample(pdf: pd.DataFrame) -> pd.DataFrame:
        """Weighted counts and sums of a group of blocks; draw 0 is the file as it is."""
        file_id = int(pdf["file_id"].iloc[0])
        weights = np.column_stack([np.ones(len(pdf)), block_weights(file_id, pdf["block"].to_numpy(), draws, seed)])
        parts = []
        for k in range(len(pairs)):
            n, s = pdf[f"n{k}"].to_numpy(np.float64), pdf[f"s{k}"].to_numpy(np.float64)
            seen = np.where(np.arange(draws + 1) == 0, (n > 0).sum(), 0)
            parts.append(pd.DataFrame({"file_id": file_id, "pair": k, "draw": np.arange(draws + 1), "n": n @ weights, "s": s @ weights, "blocks": seen}))
        return pd.concat(parts)

    group = F.floor(F.col("block") / GROUP_BLOCKS).alias("part")
    found = blocks.groupBy("file_id", group).applyInPandas(resample, "file_id long, pair int, draw int, n double, s double, blocks long")
    found = found.groupBy("file_id", "pair", "draw").agg((-F.try_divide(F.sum("s"), F.sum("n"))).alias("score"), F.sum("blocks").alias("blocks"))
    # equal scores may differ in their last digits, as sums do with the order of addition
    best = found.where("draw > 0 and score is not null").groupBy("file_id", "draw").agg(F.min(F.struct((-F.round("score", 9)).alias("worse"), F.col("pair")))["pair"].alias("pair"))
    wins = best.groupBy("file_id", "pair").agg((F.count("*") / draws).alias("wins"))
    whole, drawn = F.col("draw") == 0, F.when(F.col("draw") > 0, F.col("score"))
    each = found.groupBy("file_id", "pair").agg(F.max("blocks").alias("blocks"), F.max(F.when(whole, F.col("score"))).alias("finite_score"), F.percentile(drawn, F.array(F.lit(0.025), F.lit(0.975))).alias("ends"))
    each = each.where("blocks > 0").join(wins, ["file_id", "pair"], "left")
    enough = F.col("blocks") >= LEAST_BLOCKS
    names = F.array(*[F.struct(F.lit(x).alias("x_var"), F.lit(y).alias("y_var")) for x, y in pairs])[F.col("pair")]
    spread = [F.when(enough, c).alias(a) for c, a in ((F.col("ends")[0], "low"), (F.col("ends")[1], "high"), (F.coalesce("wins", F.lit(0.0)), "wins"))]
    return each.select("file_id", names["x_var"].alias("x_var"), names["y_var"].alias("y_var"), "blocks", "finite_score", *spread)
