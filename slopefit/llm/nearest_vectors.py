"""Approximate nearest neighbours by cross-polytope hashing, with exact distances for all candidates."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slopefit.llm.tables import cut, grouped, lists_of, to_lists
from slopefit.shipping import ship_package

BLOCK_VECTORS = 16384
BLOCK_QUERIES = 4096


class CrossPolytope:
    """Hash tables that assign a unit vector to the nearest of the signed axes, after a pseudo-rotation.

    A rotation flips signs at random and applies a fast Hadamard transform, three times; vectors are
    padded with zeros to a power of two. The buckets of a table are ``2 * width`` signed axes.
    """

    def __init__(self, dimension: int, tables: int, seed: int):
        self.width = 1 << max(dimension - 1, 0).bit_length()
        self.signs = np.random.default_rng(seed).choice([-1.0, 1.0], (tables, 3, self.width))

    def rotated(self, vectors: np.ndarray, table: int) -> np.ndarray:
        out = np.zeros((len(vectors), self.width))
        out[:, : vectors.shape[1]] = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        for signs in self.signs[table]:
            out *= signs
            step = 1
            while step < self.width:
                pairs = out.reshape(len(out), -1, 2, step)
                out = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(len(out), self.width)
                step *= 2
            out /= np.sqrt(self.width)
        return out

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """One bucket per vector and table."""
        found = np.empty((len(vectors), len(self.signs)), np.int64)
        for table in range(len(self.signs)):
            out = self.rotated(vectors, table)
            axis = np.abs(out).argmax(axis=1)
            found[:, table] = table * 2 * self.width + 2 * axis + (out[np.arange(len(out)), axis] < 0)
        return found

    def probes(self, vectors: np.ndarray, sizes: np.ndarray, share: float, least: int) -> list[np.ndarray]:
        """For each vector the buckets to search: in every table the nearest axes, until they hold ``share`` of all vectors and ``least``."""
        chosen: list[list[np.ndarray]] = [[] for _ in vectors]
        for table in range(len(self.signs)):
            out = self.rotated(vectors, table)
            order = np.argsort(-np.stack([out, -out], axis=2).reshape(len(out), -1), axis=1, kind="stable")
            own = sizes[table * 2 * self.width : (table + 1) * 2 * self.width]
            held = np.cumsum(own[order], axis=1) - own[order]
            wanted = (held < max(share * own.sum(), least)) & (own[order] > 0)
            for i, (axes, take) in enumerate(zip(order, wanted)):
                chosen[i].append(table * 2 * self.width + axes[take])
        return [np.concatenate(c) for c in chosen]


def nearest_in_block(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` nearest of ``vectors`` for each query but itself: query ids, ids and Euclidean distances, ties to the smaller id.

    An id that has several vectors takes one place, by the nearest of them.
    """
    squares = (vectors**2).sum(axis=1)
    repeats = int(np.unique(ids, return_counts=True)[1].max())
    most = min(k * repeats, len(ids))  # so many rows have ``k`` ids among them
    rows: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    for at in range(0, len(queries), 256):
        part = queries[at : at + 256]
        rough = squares - 2 * part @ vectors.T + (part**2).sum(axis=1)[:, None]
        rough[query_ids[at : at + 256, None] == ids[None, :]] = np.inf
        bound = np.partition(rough, most - 1, axis=1)[:, most - 1]
        for i, row in enumerate(rough):
            # the product form is rounded; what lies within that error of the bound is measured too
            close = np.flatnonzero((row <= bound[i] + 1e-9 * (1 + squares.max())) & np.isfinite(row))
            exact = np.sqrt(((vectors[close] - part[i]) ** 2).sum(axis=1))
            best = np.lexsort((ids[close], exact))
            if repeats > 1:
                best = best[np.sort(np.unique(ids[close][best], return_index=True)[1])]
            best = best[:k]
            rows.append((np.full(len(best), query_ids[at + i]), ids[close][best], exact[best]))
    return tuple(np.concatenate(c) for c in zip(*rows))


def nearest_vectors(
    vectors: DataFrame, queries: DataFrame, k: int = 10, tables: int = 4, share: float = 0.2, least: int = 2000, seed: int = 3
) -> DataFrame:
    """The ``k`` nearest vectors found for every query: ``query_id, rank, vec_id, score``.

    Both inputs have ``vec_id`` (long) and ``embedding`` (an array of numbers of one length). ``score`` is the Euclidean
    distance in double precision, ranks start at 1 and ties go to the smaller id. A query is not its own
    neighbour. Vectors that are null, zero, of another length than most, or hold a null or a value that is not finite take no
    part. Repeated rows count once. Without vectors the result is empty.

    Every vector is in one bucket of each table. A query searches its nearest buckets until they hold ``share`` of all
    vectors, and at least ``least``; ``share=1`` searches everything. Vectors without structure need large shares: in 64
    random dimensions four tables of 0.2 find over 0.95 of the true neighbours. Buckets too large for one task are cut into blocks.
    """
    ship_package(vectors.sparkSession)
    number = F.transform("embedding", lambda x: x.cast("double"))
    sound = ~F.exists("v", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))) & F.exists("v", lambda x: x != 0)

    def clean(df: DataFrame) -> DataFrame:
        return df.select(F.col("vec_id").cast("long").alias("vec_id"), number.alias("v")).where(F.col("vec_id").isNotNull() & F.col("v").isNotNull()).where(sound)

    common = clean(vectors).groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if common is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    hashing = CrossPolytope(common["n"], tables, seed)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                values = lists_of(batch.column("v"))[0].reshape(batch.num_rows, -1)
                yield pa.RecordBatch.from_arrays([batch.column("vec_id"), batch.column("v"), to_lists(list(hashing.buckets(values)), pa.int64())], ["vec_id", "v", "buckets"])

    # repeated rows would fill the buckets that a query searches
    whole = clean(vectors).where(F.size("v") == common["n"]).dropDuplicates(["vec_id", "v"])
    hashed = cut(whole.mapInArrow(assign, "vec_id long, v array<double>, buckets array<long>"), "hashed_vectors")
    # one row per signed axis and table: its number is fixed by the vectors' length
    counts = hashed.select(F.explode("buckets").alias("bucket")).groupBy("bucket").count().collect()
    sizes = np.zeros(tables * 2 * hashing.width, np.int64)
    for row in counts:
        sizes[row["bucket"]] = row["count"]

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                values = lists_of(batch.column("v"))[0].reshape(batch.num_rows, -1)
                chosen = hashing.probes(values, sizes, share, least)
                yield pa.RecordBatch.from_arrays([batch.column("vec_id"), batch.column("v"), to_lists(chosen, pa.int64())], ["vec_id", "v", "buckets"])

    asked = clean(queries).where(F.size("v") == common["n"]).dropDuplicates(["vec_id"])
    asked = cut(asked.mapInArrow(probe, "vec_id long, v array<double>, buckets array<long>"), "probes")
    probes = asked.select("vec_id", "v", F.explode("buckets").alias("bucket"))
    blocks = np.maximum(1, -(-sizes // BLOCK_VECTORS)).tolist()
    query_blocks = max(1, -(-asked.count() // BLOCK_QUERIES))
    parts = F.element_at(F.array(*map(F.lit, blocks)), (F.col("bucket") + 1).cast("int"))
    left = hashed.select("vec_id", "v", F.explode("buckets").alias("bucket")).select(
        "bucket", F.pmod(F.xxhash64("vec_id"), parts).cast("int").alias("part"), F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1))).alias("turn"), F.lit(0).alias("asks"), "vec_id", "v"
    )
    right = probes.select("bucket", F.explode(F.sequence(F.lit(0), parts - 1)).alias("part"), F.pmod(F.xxhash64("vec_id"), F.lit(query_blocks)).cast("int").alias("turn"), F.lit(1).alias("asks"), "vec_id", "v")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in grouped(batches, ["bucket", "part", "turn"]):
            asks = rows["asks"].to_numpy() == 1
            if asks.any() and not asks.all():
                ids, values = rows["vec_id"].to_numpy(), lists_of(rows["v"])[0].reshape(rows.num_rows, -1)
                found = nearest_in_block(values[asks], ids[asks], values[~asks], ids[~asks], k)
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in found], ["query_id", "vec_id", "score"])

    dealt = left.union(right).repartition("bucket", "part", "turn").sortWithinPartitions("bucket", "part", "turn")
    found = dealt.mapInArrow(search, "query_id long, vec_id long, score double").groupBy("query_id", "vec_id").agg(F.min("score").alias("score"))
    nearest = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
