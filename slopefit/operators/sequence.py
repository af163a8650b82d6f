"""Dense positions and neighbours in an ordered series, without one-task windows.

``Window.partitionBy(key).orderBy(pos)`` would send a whole series to one
task, and one file can hold a third of all rows. Instead every row gets a
bucket, ``floor(order / span)``, and the work splits in three:

1. A window over ``(key, bucket)`` numbers rows inside their bucket and reads
   the neighbours that live in the same bucket. A bucket holds at most
   ``span`` rows when the order column is a unique integer.
2. A small table with one row per non-empty bucket (its row count, first row
   and last row) gets running offsets and the edge neighbours from the
   adjacent buckets, through a window over buckets only.
3. A join on ``(key, bucket)`` puts the two together. The big side is already
   hash-partitioned on those columns by step 1, so only the bucket table moves.

The result equals a global ``row_number``/``lag``/``lead`` over ``key``
ordered by ``order``, for any bucket span and partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pyspark.storagelevel import StorageLevel

from slopefit.session import shared_dir

# Rows per bucket. The bucket table has one row per span rows of a key.
DEFAULT_SPAN = 1 << 16
# A series without keys is spread over tasks by its buckets alone, so it
# takes a smaller span; its bucket table stays near 1/8192 of the rows.
KEYLESS_SPAN = 1 << 13

BUCKET = "_bucket"


def bucket_of(order: Column, span: int) -> Column:
    return F.floor(order / F.lit(span)).cast("long")


def with_bucket(df: DataFrame, order: str, span: int = DEFAULT_SPAN) -> DataFrame:
    return df.withColumn(BUCKET, bucket_of(F.col(order), span))


def local_positions(df: DataFrame, keys: Sequence[str], order: str, values: Sequence[str]) -> DataFrame:
    """Step 1: position inside the bucket and in-bucket neighbour values."""
    w = Window.partitionBy(*keys, BUCKET).orderBy(order)
    cols = [F.row_number().over(w).alias("_rn")]
    for v in values:
        cols.append(F.lag(v).over(w).alias(f"_lag_{v}"))
        cols.append(F.lead(v).over(w).alias(f"_lead_{v}"))
    return df.select("*", *cols)


def bucket_stats(local: DataFrame, keys: Sequence[str], order: str, values: Sequence[str]) -> DataFrame:
    """Per bucket: row count and its first and last rows' values."""
    edge = F.struct(*[F.col(v) for v in (values or [order])])
    return local.groupBy(*keys, BUCKET).agg(
        F.count(F.lit(1)).alias("_n"),
        F.min_by(edge, F.col(order)).alias("_first"),
        F.max_by(edge, F.col(order)).alias("_last"),
    )


DEFAULT_FAN = 4096


def offsets_from_stats(stats: DataFrame, keys: Sequence[str], fan: int = DEFAULT_FAN) -> DataFrame:
    """Step 2: rows before each bucket, rows of the key, and the adjacent edge rows.

    The bucket table itself grows with a key's size, so its running sums are
    taken in two levels: inside groups of ``fan`` consecutive buckets, then
    over the groups, of which a key has only ``buckets / fan``.
    """
    keys = list(keys)
    nonempty = stats.where(F.col("_n") > 0).withColumn("_group", F.floor(F.col(BUCKET) / F.lit(fan)).cast("long"))
    w_in = Window.partitionBy(*keys, "_group").orderBy(BUCKET)
    inner = nonempty.select(
        *keys,
        "_group",
        BUCKET,
        "_n",
        F.coalesce(F.sum("_n").over(w_in.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_in_off"),
        F.lag("_last").over(w_in).alias("_in_prev"),
        F.lead("_first").over(w_in).alias("_in_next"),
    )
    groups = nonempty.groupBy(*keys, "_group").agg(
        F.sum("_n").alias("_gn"),
        F.min_by("_first", F.col(BUCKET)).alias("_gfirst"),
        F.max_by("_last", F.col(BUCKET)).alias("_glast"),
    )
    w_out = Window.partitionBy(*keys).orderBy("_group")
    outer = groups.select(
        *keys,
        "_group",
        F.coalesce(F.sum("_gn").over(w_out.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_g_off"),
        F.sum("_gn").over(Window.partitionBy(*keys)).alias("_total"),
        F.lag("_glast").over(w_out).alias("_g_prev"),
        F.lead("_gfirst").over(w_out).alias("_g_next"),
    )
    joined = inner.join(outer, [*keys, "_group"], "inner")
    # Edge rows are structs of a non-empty bucket, so a null means "no bucket
    # before (after) this one inside the group" and the group's neighbour applies.
    return joined.select(
        *keys,
        BUCKET,
        "_n",
        (F.col("_g_off") + F.col("_in_off")).alias("_off"),
        "_total",
        F.coalesce(F.col("_in_prev"), F.col("_g_prev")).alias("_prev_edge"),
        F.coalesce(F.col("_in_next"), F.col("_g_next")).alias("_next_edge"),
    )


def bucket_offsets(local: DataFrame, keys: Sequence[str], order: str, values: Sequence[str], fan: int = DEFAULT_FAN) -> DataFrame:
    return offsets_from_stats(bucket_stats(local, keys, order, values), keys, fan)


def assemble(local: DataFrame, offsets: DataFrame, keys: Sequence[str], values: Sequence[str], index: str = "idx") -> DataFrame:
    """Step 3: global index, neighbours and flags for the first and last rows."""
    joined = local.join(offsets, [*keys, BUCKET], "inner")
    first_in_bucket = F.col("_rn") == 1
    last_in_bucket = F.col("_rn") == F.col("_n")
    cols = [
        (F.col("_off") + F.col("_rn") - 1).alias(index),
        F.col("_total").alias("_series_rows"),
    ]
    for v in values:
        cols.append(F.when(first_in_bucket, F.col("_prev_edge")[v]).otherwise(F.col(f"_lag_{v}")).alias(f"prev_{v}"))
        cols.append(F.when(last_in_bucket, F.col("_next_edge")[v]).otherwise(F.col(f"_lead_{v}")).alias(f"next_{v}"))
    drop = {"_rn", "_n", "_off", "_total", "_prev_edge", "_next_edge"}
    drop |= {f"_lag_{v}" for v in values} | {f"_lead_{v}" for v in values}
    keep = [c for c in joined.columns if c not in drop]
    out = joined.select(*keep, *cols)
    return out.withColumn("has_prev", F.col(index) > 0).withColumn("has_next", F.col(index) < F.col("_series_rows") - 1)


def sequence_neighbours(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    values: Sequence[str],
    span: int = DEFAULT_SPAN,
    index: str = "idx",
    bucketed: bool = False,
    materialize: bool = True,
    fan: int = DEFAULT_FAN,
) -> DataFrame:
    """Dense 0-based ``index`` per key in ``order``, plus ``prev_*``/``next_*`` of ``values``.

    ``order`` must be a unique integer within a key. Adds ``has_prev`` and
    ``has_next`` and an internal ``_series_rows`` (rows of the key). When
    ``bucketed`` is true the caller has already added the bucket column.
    ``materialize`` persists the bucket-local rows, which both later steps read.
    """
    keys = list(keys)
    src = df if bucketed else with_bucket(df, order, span)
    local = local_positions(src, keys, order, values)
    if materialize:
        # Steps 2 and 3 both read the bucket-local rows. Persisting them keeps
        # the scan, shuffle and parse from running twice, and a cached plan
        # keeps its hash partitioning, so the join in step 3 moves only the
        # bucket table. Lost cache blocks are recomputed from lineage.
        local = local.persist(StorageLevel.MEMORY_AND_DISK)
    offsets = bucket_offsets(local, keys, order, values, fan)
    return assemble(local, offsets, keys, values, index)


def dense_positions(df: DataFrame, order: Sequence[Column], index: str = "row_idx") -> DataFrame:
    """``df`` with a dense 0-based ``index`` in the given order, which may have ties and need not start with a number.

    Rows are dealt out as contiguous slices of the whole sort order, so neither a value that many rows
    share nor equal rows gather in one task. Each slice is numbered by itself and shifted by the rows of the slices before
    it, a table with one row per slice. Rows that tie on ``order`` get neighbouring positions, in any order.

    The sorted slices are checkpointed: a task that is run again must find the slices, and the order
    of ties within them, as they were counted.
    """
    shared_dir(df.sparkSession)
    cut = df.repartitionByRange(*order).sortWithinPartitions(*order)
    cut = cut.withColumns({"_slice": F.spark_partition_id(), "_at": F.monotonically_increasing_id()}).checkpoint(eager=True)
    sizes = cut.groupBy("_slice").agg(F.count(F.lit(1)).alias("_rows"), F.min("_at").alias("_first"))
    before = F.coalesce(F.sum("_rows").over(Window.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    shifts = sizes.select("_slice", (before - F.col("_first")).alias("_shift"))
    return cut.join(F.broadcast(shifts), "_slice").select(*df.columns, (F.col("_at") + F.col("_shift")).alias(index))
