"""Scores of tick files that follow their lines as they land.

A late line changes the slopes beside it, so the rows already seen have to stay
at hand. They are kept in Spark's streaming state, one entry for each bucket of
consecutive line numbers of a file. A micro-batch opens only the buckets its
lines fall in, and each of those is summed up in one row:

* the error sums, and a quantile sketch, of the rows whose neighbours are in the bucket;
* its first and last row, whose slopes need a row of the next bucket.

A file's score is the sum over its buckets plus the errors of the edge rows, worked
out from the summaries alone.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slopefit.operators import scoring as sc
from slopefit.operators.sequence import BUCKET, assemble, local_positions, offsets_from_stats
from slopefit.session import read_stored

# Lines of a file in one state entry: 16,384 rows take about 0.8 MB.
STREAM_SPAN = 1 << 14
# Retained items of the quantile sketches: a rank is off by about 0.4 % of the rows.
SKETCH_SIZE = 800
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

VALUES = ["line_no", "var_0", "var_1", "var_2", "var_3"]
STATE_SCHEMA = "rows binary"
BUCKET_ROWS_SCHEMA = f"file_id long, {BUCKET} long, width int, line_no long, var_0 double, var_1 double, var_2 double, var_3 double"
PAIR = [(0, 1)]


def _packed(rows: pd.DataFrame) -> bytes:
    table = pa.Table.from_pandas(rows, preserve_index=False)
    out = pa.BufferOutputStream()
    with pa.ipc.new_stream(out, table.schema) as writer:
        writer.write_table(table)
    return out.getvalue().to_pybytes()


def _unpacked(data: bytes) -> pd.DataFrame:
    return pa.ipc.open_stream(data).read_pandas()


def merge_bucket(key: tuple, chunks: Iterable[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
    """Add new lines to a bucket and return all its rows; a line number seen before adds nothing."""
    rows = _unpacked(state.get[0]) if state.exists else None
    for chunk in chunks:
        new = chunk[["width", *VALUES]]
        rows = (new if rows is None else pd.concat([rows, new])).drop_duplicates("line_no")
    state.update((_packed(rows),))
    yield rows.assign(**{"file_id": key[0], BUCKET: key[1]})[["file_id", BUCKET, "width", *VALUES]]


def _error_sums(rows: DataFrame, tree: tuple, method: str, keys: list[str]) -> DataFrame:
    error = F.col("error")
    finite = F.when(sc.is_finite(error), error)
    return sc.residual_rows(rows, tree, method, PAIR, keys).groupBy(*keys).agg(
        F.count(error).alias("n_rows"),
        F.count(finite).alias("n_finite"),
        F.sum(error).alias("sum_error"),
        F.sum(finite).alias("sum_finite"),
        F.kll_sketch_agg_double(finite, F.lit(SKETCH_SIZE)).alias("sketch"),
    )


def bucket_summaries(rows: DataFrame, tree: tuple, method: str) -> DataFrame:
    """One row for each bucket in ``rows``, which holds whole buckets."""
    keys = ["file_id", BUCKET]
    local = local_positions(rows, ["file_id"], "line_no", VALUES)
    at_edge = F.col("_lag_line_no").isNull() | F.col("_lead_line_no").isNull()
    row, values = F.struct(*[c for c in local.columns if c not in keys]), F.struct(*VALUES)
    stats = local.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n"),
        F.min_by(values, "line_no").alias("_first"),
        F.max_by(values, "line_no").alias("_last"),
        F.collect_list(F.when(at_edge, row)).alias("edges"),
    )
    around = [F.col(f"_{a}_{v}").alias(f"{b}_{v}") for a, b in [("lag", "prev"), ("lead", "next")] for v in VALUES]
    inner = local.where(~at_edge).select(
        *keys, "width", *VALUES, *around, F.col("_rn").alias("row_idx"), F.lit(True).alias("has_prev"), F.lit(True).alias("has_next")
    )
    return stats.join(_error_sums(inner, tree, method, keys), keys, "left")


def file_scores(summaries: DataFrame, tree: tuple, method: str) -> DataFrame:
    """Scores and error quantiles of the files whose bucket summaries are given, all of them."""
    edges = summaries.select("file_id", BUCKET, F.inline("edges"))
    edges = assemble(edges, offsets_from_stats(summaries, ["file_id"]), ["file_id"], VALUES, index="row_idx")
    sums = ["n_rows", "n_finite", "sum_error", "sum_finite", "sketch"]
    inner = summaries.select("file_id", F.col("edges")[0]["width"].alias("width"), *sums)
    at_edges = _error_sums(edges, tree, method, ["file_id"]).select("file_id", F.lit(None).cast("int").alias("width"), *sums)
    total = inner.unionByName(at_edges).groupBy("file_id").agg(
        F.max("width").alias("width"),
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ["n_rows", "n_finite"]],
        (F.sum("sum_error") / F.nullif(F.sum("n_rows"), F.lit(0))).alias("_mean_error"),
        (F.sum("sum_finite") / F.nullif(F.sum("n_finite"), F.lit(0))).alias("_mean_finite_error"),
        F.kll_merge_agg_double("sketch").alias("sketch"),
    )
    some = F.col("n_finite") > 0
    quantiles = {name: F.when(some, F.kll_sketch_get_quantile_double("sketch", F.lit(q))) for name, q in QUANTILES.items()}
    return sc.finish_scores(total.withColumns(quantiles).drop("sketch"))


class VersionedTable:
    """A table of which each micro-batch replaces some rows, by key, without touching what is stored.

    A micro-batch writes its rows to a folder of its own, so one that is run again after a failure
    replaces only itself. Of the rows with one key, that of the latest micro-batch counts. Every
    ``EPOCH`` micro-batches all current rows are written anew, and earlier folders are no longer read.
    """

    EPOCH = 100

    def __init__(self, spark: SparkSession, path: str, keys: list[str]):
        self.spark, self.path, self.keys = spark, path, keys

    def _current(self, epoch: int) -> DataFrame | None:
        stored = read_stored(self.spark, f"{self.path}/epoch={epoch}")
        if stored is None:
            return None
        columns = [c for c in stored.columns if c not in (*self.keys, "batch")]
        newest = stored.groupBy(*self.keys).agg(F.max_by(F.struct(*columns), "batch").alias("_row"))
        return newest.select(*self.keys, "_row.*")

    def put(self, rows: DataFrame, batch_id: int) -> None:
        epoch, turn = divmod(batch_id, self.EPOCH)
        earlier = self._current(epoch - 1) if turn == 0 and epoch else None
        if earlier is not None:
            rows = rows.unionByName(earlier.join(rows.select(*self.keys), self.keys, "left_anti"))
        rows.write.mode("overwrite").parquet(f"{self.path}/epoch={epoch}/batch={batch_id}")

    def read(self) -> DataFrame:
        """The current rows, as of the last micro-batch written."""
        newest = self.spark.read.parquet(self.path).agg(F.max("epoch")).first()[0]
        return self._current(newest)

    def read_at(self, batch_id: int) -> DataFrame:
        """The current rows while micro-batch ``batch_id`` is the last one written; lists no earlier epochs."""
        return self._current(batch_id // self.EPOCH)
