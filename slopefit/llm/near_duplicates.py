"""Near-duplicate documents by the overlap of their word shingles.

Documents with equal shingle sets are first joined into one class, so copies cost one row each from
then on. Each class keeps a bottom-k sketch: its k smallest shingle hashes under one hash function.
Inverted lists of retained hashes, rare ones first, bring together classes that may overlap; the
overlap estimated from the union of two sketches drops most others; and shingle sets of whole texts
confirm every link exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slopefit.llm.components import connected_components
from slopefit.llm.shingles import ShingleHasher
from slopefit.llm.tables import broadcast_if_small, cut, grouped, in_bytes, lists_of, to_lists
from slopefit.shipping import ship_package

BLOCK_SETS = 4096
BLOCK_VALUES = 2_000_000


def sketch_floor(size: int, percent: int, missed: float = 1e-7) -> float:
    """Share of a union sketch that two sets of at least ``percent`` similarity have in common, but for a chance ``missed``."""
    p, tail = percent / 100, 0.0
    for shared in range(size + 1):
        tail += math.comb(size, shared) * p**shared * (1 - p) ** (size - shared)
        if tail > missed:
            return shared / size
    return 1.0


def linked_classes(values: np.ndarray, offsets: np.ndarray, share: float, size: int | None = None) -> np.ndarray:
    """For each sorted set of a block, the first set that a chain of links leads to.

    Two sets are linked when the common part of their union (or of its ``size`` smallest values) is at
    least ``share`` of it. A class grows from one set by comparing each new member with the sets not
    yet reached, so members of one large class are not all compared with each other.
    """
    n = len(offsets) - 1
    root = np.arange(n)
    _, codes = np.unique(values, return_inverse=True)
    place = np.full(int(codes.max(initial=0)) + 1, -1, np.int64)
    lengths = np.diff(offsets)
    positions = np.arange(len(codes)) - np.repeat(offsets[:-1], lengths)
    open_sets, open_codes, open_positions = np.arange(n), codes, positions
    limit = np.iinfo(np.int64).max if size is None else size
    waiting: list[int] = []
    while len(open_sets):
        if not waiting:
            waiting = [int(open_sets[0])]
            stay = np.ones(len(open_sets), bool)
            stay[0] = False
        else:
            at = waiting.pop()
            own = codes[offsets[at] : offsets[at + 1]]
            place[own] = np.arange(len(own))
            there = place[open_codes]
            place[own] = -1
            shared = there >= 0
            before = np.cumsum(shared) - shared
            sizes = lengths[open_sets]
            first = np.cumsum(sizes) - sizes
            rank = there + open_positions - (before - np.repeat(before[first], sizes))
            common = np.add.reduceat(shared & (rank < limit), first)
            union = len(own) + sizes - np.add.reduceat(shared, first)
            close = common >= share * np.minimum(union, limit) - 1e-9
            if not close.any():
                continue
            root[open_sets[close]] = root[at]
            waiting.extend(open_sets[close].tolist())
            stay = ~close
        kept = np.repeat(stay, lengths[open_sets])
        open_sets, open_codes, open_positions = open_sets[stay], open_codes[kept], open_positions[kept]
    return root


def _link_blocks(members: DataFrame, weights: DataFrame, share: float, size: int | None) -> DataFrame:
    """Edges ``a, b`` that join each linked class inside every group of ``members`` (bucket, node, items).

    ``weights`` has ``bucket, sets, values``. A group too large for one task is cut into blocks, and
    each pair of blocks is compared in a task of its own, so no pair of members is left out.
    """

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in grouped(batches, ["bucket", "left", "right"]):
            values, offsets = lists_of(rows["items"])
            nodes = rows["node"].to_numpy()
            root = nodes[linked_classes(values.view(np.uint64), offsets, share, size)]
            edge = root != nodes
            if edge.any():
                yield pa.RecordBatch.from_arrays([pa.array(nodes[edge]), pa.array(root[edge])], ["a", "b"])

    blocks = F.greatest(F.ceil(F.col("sets") / BLOCK_SETS), F.ceil(F.col("values") / BLOCK_VALUES)).cast("int")
    split = weights.select("bucket", blocks.alias("blocks"))
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda j: F.struct(F.least(j, "own").alias("left"), F.greatest(j, "own").alias("right")))
    placed = members.join(split, "bucket").withColumn("own", own)
    placed = placed.select("bucket", "node", "items", F.explode(pairs).alias("pair")).select("bucket", "pair.*", "node", "items")
    dealt = placed.repartition("bucket", "left", "right").sortWithinPartitions("bucket", "left", "right", "node")
    return dealt.mapInArrow(link, "a long, b long")


def shingle_sketches(docs: DataFrame, words: int = 5, size: int = 64) -> DataFrame:
    """``doc_id, n_shingles, set_id, sketch`` of every row; ``set_id`` is null for texts without words."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = ShingleHasher(words)
        for batch in batches:
            counts, ids, sketches = [], [], []
            for text in batch.column("text"):
                found = hasher.hashes(text.as_py())
                counts.append(len(found))
                ids.append(xxhash.xxh3_128_digest(found.tobytes()) if len(found) else None)
                sketches.append(found[:size].view(np.int64).copy())  # a view would keep the whole set
            columns = [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(ids, pa.binary()), to_lists(sketches, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "set_id", "sketch"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    return texts.mapInArrow(sketch, "doc_id long, n_shingles long, set_id binary, sketch array<long>")


def _sketch_links(classes: DataFrame, floor: float, size: int) -> DataFrame:
    """Edges between classes whose sketches overlap enough to be worth an exact check."""
    retained = classes.select("node", F.explode("sketch").alias("bucket"))
    common = cut(retained.groupBy("bucket").count().where("count > 1"), "retained")
    ranked = retained.join(common, "bucket", "left").groupBy("node").agg(
        F.sort_array(F.collect_list(F.struct(F.coalesce("count", F.lit(1)).alias("count"), "bucket"))).alias("ranked")
    )
    # two sketches with a share `floor` in common also meet among the rarest values left when that share is taken off
    lead = F.size("ranked") - F.ceil(F.size("ranked") * F.lit(floor) - 1e-9).cast("int") + 1
    lists = ranked.select("node", F.explode(F.slice("ranked", F.lit(1), F.least(lead, F.size("ranked")))).alias("r"))
    lists = cut(lists.where("r.count > 1").select("r.bucket", "node"), "lists")
    # many lists hold the same members: one of them is enough
    alike = lists.groupBy("bucket").agg(F.count("*").alias("sets"), F.bit_xor(F.xxhash64("node")).alias("x"), F.bit_xor(F.xxhash64("node", F.lit(7))).alias("y"))
    chosen = alike.where("sets > 1").groupBy("sets", "x", "y").agg(F.min("bucket").alias("bucket"))
    chosen = cut(chosen.select("bucket", "sets", (F.col("sets") * size).alias("values")), "chosen")
    members = lists.join(chosen.select("bucket"), "bucket").join(classes.select("node", F.col("sketch").alias("items")), "node")
    return _link_blocks(members, chosen, floor, size)


def near_duplicates(docs: DataFrame, percent: int = 80, words: int = 5, sketch_size: int = 64) -> DataFrame:
    """Components of documents linked by a shingle similarity of at least ``percent`` per cent.

    ``docs`` needs ``doc_id`` (integer, not null) and ``text``; other columns are ignored. Returns one row per
    input row: ``doc_id, n_shingles, component_id, kept``. ``component_id`` is the smallest ``doc_id`` that a
    chain of links leads to, and ``kept`` marks that document. Shingles are runs of ``words`` words; a
    shorter text is one shingle. A text that is null or has no words is linked with nothing and kept.
    Repeated rows stay, in one component. An empty table gives an empty result.

    Links are confirmed on whole shingle sets. The chance that a pair exactly at the threshold is missed
    by its sketches is about 1e-7, and falls fast above it.
    """
    spark = docs.sparkSession
    ship_package(spark)
    rows = cut(shingle_sketches(docs, words, sketch_size), "sketches")
    classes = rows.where("set_id is not null").groupBy("set_id").agg(
        F.min("doc_id").alias("node"), F.first("sketch").alias("sketch"), F.first("n_shingles").alias("n_shingles")
    )
    classes = cut(classes, "classes")
    coarse = connected_components(_sketch_links(classes, sketch_floor(sketch_size, percent), sketch_size))
    coarse = cut(coarse.join(classes.select("node", "set_id", "n_shingles"), "node"), "coarse")

    def full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = ShingleHasher(words)
        for batch in in_bytes(batches, "text"):
            found = [hasher.hashes(t.as_py()) for t in batch.column("text")]
            same = np.array([xxhash.xxh3_128_digest(f.tobytes()) == i.as_py() for f, i in zip(found, batch.column("set_id"))], bool)
            kept = batch.select(["bucket", "node"]).filter(pa.array(same))  # an id may stand for several texts
            items = to_lists([f.view(np.int64) for f, s in zip(found, same) if s], pa.int64())
            yield pa.RecordBatch.from_arrays([*kept.columns, items], ["bucket", "node", "items"])

    texts = docs.select(F.col("doc_id").cast("long").alias("node"), F.col("text").cast("binary").alias("text"))
    asked = coarse.select("node", "set_id", F.col("component").alias("bucket"))
    # only the documents in question leave the scan, unless their list is itself large
    members = texts.join(broadcast_if_small(asked), "node").select("bucket", "node", "set_id", "text").mapInArrow(full_sets, "bucket long, node long, items array<long>")
    weights = coarse.groupBy(F.col("component").alias("bucket")).agg(F.count("*").alias("sets"), F.sum("n_shingles").alias("values"))
    exact = connected_components(_link_blocks(members, cut(weights, "weights"), percent / 100, None))
    named = classes.select("set_id", "node").join(exact, "node", "left").select("set_id", F.coalesce("component", "node").alias("component_id"))
    result = rows.select("doc_id", "n_shingles", "set_id").join(cut(named, "named"), "set_id", "left")
    component = F.coalesce("component_id", "doc_id")
    return result.select("doc_id", "n_shingles", component.alias("component_id"), (F.col("doc_id") == component).alias("kept"))
