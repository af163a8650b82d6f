"""A Merkle manifest of a table: one tree for each group of rows, and one over the groups.

The trees are built by time-forward processing. Every node has a label, its level and place, and sends
its digest forward in a message to its parent's label; a priority queue ordered by label delivers all children of a
node before the node is worked on. The queue is external: between bands of levels its messages lie in a
written table that Spark sorts by label, and only those of one block of a band are held in a heap. A sweep in reverse
order then sends every node the part of its proof that lies above it, down to the leaves.
"""

from __future__ import annotations

import hashlib
import heapq
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slopefit.llm.tables import cut, grouped
from slopefit.operators.sequence import dense_positions
from slopefit.shipping import ship_package

FAN = 3

NODES = "tree long, block long, place long, of long, digest string"
PROOF = "array<struct<left:string,right:string>>"


def row_digest(*values: Column | str) -> Column:
    """Lowercase hex SHA-256 of several values, each as ``-`` if null, else its length in bytes, ``:`` and its text."""

    def field(value: Column | str) -> Column:
        text = (F.col(value) if isinstance(value, str) else value).cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(field, values)).cast("binary"), 256)


def folded(leaf: Column, proof: Column) -> Column:
    """The root that a leaf's digest and its proof lead to."""
    return F.aggregate(proof, leaf, lambda digest, step: F.sha2(F.concat(step["left"], digest, step["right"]).cast("binary"), 256))


def proof_digest(proof: Column) -> Column:
    """SHA-256 of all digests of a proof, from the leaf's siblings up to those below the root."""
    steps = F.transform(proof, lambda step: F.concat(step["left"], step["right"]))
    return F.sha2(F.array_join(steps, "").cast("binary"), 256)


def climb(digests: list[str], levels: int) -> tuple[str, list[tuple[tuple[int, int], list[str]]]]:
    """The digest ``levels`` above a block of nodes, and the children of every node on the way, in the order of labels."""
    queue = [((1, place // FAN), place, digest) for place, digest in enumerate(digests)]  # sorted, so it is a heap
    families = []
    while queue[0][0][0] <= levels:
        label = queue[0][0]
        children = []
        while queue and queue[0][0] == label:
            children.append(heapq.heappop(queue)[2])
        families.append((label, children))
        level, place = label
        heapq.heappush(queue, ((level + 1, place // FAN), place, hashlib.sha256("".join(children).encode()).hexdigest()))
    return queue[0][2], families


def descend(families: list[tuple[tuple[int, int], list[str]]], levels: int, above: tuple) -> dict[int, tuple]:
    """Proof of every node of a block, as nested pairs ``((left, right), rest)``; ``above`` is that of the block's top."""
    proofs = {(levels, 0): above}
    for (level, place), children in reversed(families):
        rest = proofs.pop((level, place))
        for i in range(len(children)):
            proofs[level - 1, place * FAN + i] = (("".join(children[:i]), "".join(children[i + 1 :])), rest)
    return {place: proof for (_, place), proof in proofs.items()}


def _levels(of: int, band: int) -> int:
    """Levels of a tree with ``of`` leaves, ``band`` at most."""
    levels = 0
    while levels < band and FAN**levels < of:
        levels += 1
    return levels


def _tops(nodes: DataFrame, band: int) -> DataFrame:
    """One node for each block of ``nodes``, a whole band higher or at the top of its tree."""

    def rise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in grouped(batches, ["tree", "block"]):
            of, place = block["of"][0].as_py(), block["block"][0].as_py()
            top, _ = climb(block["digest"].to_pylist(), _levels(of, band))
            row = [block["tree"][0].as_py(), place // FAN**band, place, -(-of // FAN**band), top]
            yield pa.RecordBatch.from_arrays([pa.array([v]) for v in row], ["tree", "block", "place", "of", "digest"])

    dealt = nodes.select("tree", "block", "place", "of", "digest").repartition("tree", "block").sortWithinPartitions("tree", "block", "place")
    return dealt.mapInArrow(rise, NODES)


def _proofs(nodes: DataFrame, above: DataFrame, band: int) -> DataFrame:
    """``nodes`` with the proof and ``subroot`` of each; ``above`` has ``tree, place, proof, subroot`` of the tops of their blocks."""
    names = nodes.columns
    kinds = nodes.schema

    def sink(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in grouped(batches, ["tree", "block"]):
            above, subroot = (), block["subroot"][0]
            for step in reversed(block["proof"][0].as_py()):  # the block's top comes first
                above = ((step["left"], step["right"]), above)
            block = block.slice(1).combine_chunks()
            levels = _levels(block["of"][0].as_py(), band)
            found = descend(climb(block["digest"].to_pylist(), levels)[1], levels, above)
            ends, left, right = [0], [], []
            for place in range(block.num_rows):
                step = found.pop(place)
                while step:
                    left.append(step[0][0])
                    right.append(step[0][1])
                    step = step[1]
                ends.append(len(left))
            steps = pa.StructArray.from_arrays([pa.array(left, pa.string()), pa.array(right, pa.string())], ["left", "right"])
            proofs = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), steps)
            columns = [block[name].chunk(0) for name in names]
            yield pa.RecordBatch.from_arrays([*columns, proofs, pa.repeat(subroot, len(proofs))], [*names, "proof", "subroot"])

    first = above.select("tree", F.col("place").alias("block"), F.lit(-1).cast("long").alias("place"), "proof", "subroot")
    both = nodes.withColumns({"proof": F.lit(None).cast(PROOF), "subroot": F.lit(None).cast("string")}).unionByName(first, allowMissingColumns=True)
    dealt = both.repartition("tree", "block").sortWithinPartitions("tree", "block", "place")
    return dealt.mapInArrow(sink, ", ".join([*[f"`{f.name}` {f.dataType.simpleString()}" for f in kinds], f"proof {PROOF}", "subroot string"]))


def _bands(nodes: DataFrame, band: int) -> tuple[list[DataFrame], DataFrame]:
    """The nodes at the foot of each band, and the tops of all trees (``tree``, ``digest``)."""
    bands, tops = [nodes], []
    while True:
        higher = cut(_tops(bands[-1], band), "merkle_nodes")
        tops.append(higher.where("of = 1").select("tree", "digest"))
        higher = higher.where("of > 1")
        if higher.isEmpty():
            break
        bands.append(higher)
    found = tops[0]
    for more in tops[1:]:
        found = found.union(more)
    return bands, found


def _deliver(bands: list[DataFrame], above: DataFrame, band: int) -> DataFrame:
    """Proofs of the nodes of the lowest band; ``above`` has the proof of the top of every tree, and its digest as ``subroot``."""
    above = above.select("tree", F.lit(0).cast("long").alias("place"), "proof", "subroot")
    for nodes in reversed(bands[1:]):
        # trees that end in this band get their proof from above, taller ones from the band over it
        here = above.join(nodes.select("tree").where("place = 0"), "tree", "left_semi")
        higher = cut(_proofs(nodes, here, band).select("tree", "place", "proof", "subroot"), "merkle_proofs")
        above = above.join(nodes.select("tree").where("place = 0"), "tree", "left_anti").union(higher)
    return _proofs(bands[0], above, band)


def merkle_manifest(leaves: DataFrame, group: str, order: str, digest: str = "leaf", band: int = 9) -> DataFrame:
    """Every row of ``leaves`` with the tops of its trees and its proof.

    ``digest`` names a column of hex digests (see :func:`row_digest`), not null. Rows with the same ``group`` (null is a group) form a
    tree, its leaves in ascending ``order``; the tops of these trees, in the order of their groups, form one more. A node's
    digest is the SHA-256 of those of its up to three children, joined as text; a tree of one leaf is that leaf. Nulls come first.
    Rows that tie on ``order`` are taken in the order of their digests, and equal rows all count.

    Returns all columns of ``leaves`` as ``row``, a struct, with ``subroot``, ``root`` and ``proof``, the digests left and right
    of the path from the leaf to the root. An empty table gives an empty result.
    One pass over the nodes climbs ``band`` levels, so a task holds blocks of up to ``3**band`` of them.
    """
    ship_package(leaves.sparkSession)
    rows = leaves.select(F.struct("*").alias("row"), F.col(group).alias("_group"), F.col(order).alias("_order"), F.col(digest).alias("digest"))
    by = [F.col(c).asc_nulls_first() for c in ("_group", "_order", "digest")]
    rows = dense_positions(rows, by, "_place").drop("_order").withColumn("_part", F.expr(f"_place div {FAN**band}"))
    # first place and size of every group, told to each part of it, so that a large group stays spread over tasks
    parts = rows.groupBy("_group", "_part").agg(F.min("_place").alias("_low"), F.count(F.lit(1)).alias("_n"))
    whole = Window.partitionBy("_group")
    parts = parts.select(F.col("_group").alias("_g"), F.col("_part").alias("_p"), F.min("_low").over(whole).alias("tree"), F.sum("_n").over(whole).alias("of"))
    placed = rows.join(parts, F.col("_group").eqNullSafe(F.col("_g")) & (F.col("_part") == F.col("_p")))
    place = F.col("_place") - F.col("tree")
    nodes = placed.select("tree", F.expr(f"(_place - tree) div {FAN**band}").alias("block"), place.alias("place"), "of", "digest", "row")
    trees, tops = _bands(cut(nodes, "merkle_leaves"), band)

    tops = cut(tops, "merkle_tops")
    count = tops.count()
    heads = dense_positions(tops.withColumnRenamed("tree", "head"), [F.col("head").asc()], "place")
    zero = F.lit(0).cast("long")
    heads = heads.select(zero.alias("tree"), F.expr(f"place div {FAN**band}").alias("block"), "place", F.lit(count).cast("long").alias("of"), "digest", "head")
    over, top = _bands(cut(heads, "merkle_heads"), band)
    root = top.first()
    top = top.select("tree", F.array().cast(PROOF).alias("proof"), F.col("digest").alias("subroot"))
    above = _deliver(over, top, band).select(F.col("head").alias("tree"), F.col("digest").alias("subroot"), "proof")
    found = _deliver(trees, cut(above, "merkle_tree_proofs"), band)
    return found.select("row", "subroot", F.lit(root["digest"] if root else None).cast("string").alias("root"), "proof")
