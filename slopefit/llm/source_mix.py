"""Mixing sources to target weights with DataFrame operations only.

Each source is dealt into blocks by a keyed hash. How many blocks every output shard receives from each
source is settled first, on block counts alone: a tree halves the range of shards again and again, and
each half gets a multivariate hypergeometric share of the exact quotas above it. Shards then take
disjoint runs of each source's permuted blocks, and rows are shuffled inside their shard.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slopefit.llm.tables import cut

WORDS = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORDS)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, most: float = 2.0) -> DataFrame:
    """Words to take from each source, added as ``target`` to ``source, source_size, ...``.

    Sources in code-point order, null last, have ``weights`` in turn and divide ``share`` of all words. A
    source gives at most ``most`` times its size; what it can't give goes to the others by weight.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(order) - 1) % len(weights) + 1
    weighed = sizes.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn.cast("int")))
    cap = F.col("source_size") * F.lit(float(most))
    # from the source that reaches its cap first: the rate per weight left for it and all after it
    filling = Window.orderBy(cap / F.col("weight"), F.col("source").asc_nulls_last())
    earlier = filling.rowsBetween(Window.unboundedPreceding, -1)
    later = filling.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    budget = F.sum("source_size").over(everything) * F.lit(float(share))
    rate = (budget - F.coalesce(F.sum(cap).over(earlier), F.lit(0.0))) / F.sum("weight").over(later)
    rated = weighed.withColumn("rate", rate).withColumn("cap", cap)
    final = F.min_by(F.when(F.col("cap") > F.col("rate") * F.col("weight"), F.col("rate")), F.when(F.col("cap") > F.col("rate") * F.col("weight"), F.col("cap") / F.col("weight"))).over(everything)
    return rated.withColumn("target", F.least("cap", F.coalesce(final * F.col("weight"), F.col("cap")))).drop("weight", "rate", "cap")


def _unit(*parts: Column | str) -> Column:
    """A keyed hash as a number from 0 to below 1."""
    return F.shiftrightunsigned(F.xxhash64(*parts), 11) / F.lit(float(1 << 53))


def _left_half(seed: int, level: int):
    """One step of a node's split: how many of a source's blocks go to the left half, drawn without replacement."""

    def one(now: Column, drawn: Column) -> Column:
        """A block goes left with chance (places left) / (blocks left)."""
        step = F.when(drawn * now["rest"] < now["places"], 1).otherwise(0)
        return F.struct((now["rest"] - 1).alias("rest"), (now["places"] - step).alias("places"), (now["got"] + step).alias("got"))

    def source(state: Column, part: Column) -> Column:
        chances = F.transform(F.sequence(F.lit(1).cast("long"), part["blocks"]), lambda i: _unit(F.lit(seed), F.lit(level), F.col("shard"), part["source_no"], i))
        start = F.struct(state["rest"].alias("rest"), state["places"].alias("places"), F.lit(0).cast("long").alias("got"))
        end = F.aggregate(F.when(part["blocks"] > 0, chances).otherwise(F.array().cast("array<double>")), start, one)
        # a one-element array binds the result, so that it is worked out once
        bound = F.transform(F.array(end), lambda e: F.struct(e["rest"].alias("rest"), e["places"].alias("places"), F.concat(state["taken"], F.array(e["got"])).alias("taken")))
        return F.element_at(bound, 1)

    return source


def shard_quotas(quotas: DataFrame, levels: int, seed: int) -> DataFrame:
    """Blocks of each source for each of ``2 ** levels`` shards: ``quotas`` (source_no, blocks) to ``source_no, shard, first, last``.

    A node of the tree holds its quota of every source. Its left half takes half of all its blocks, drawn
    without replacement, so each source's part is hypergeometric and no quota is rounded. ``first`` and
    ``last`` bound the run of the source's permuted blocks that the shard takes.
    """
    nodes = quotas.groupBy().agg(F.sort_array(F.collect_list(F.struct("source_no", "blocks"))).alias("quota")).select(F.lit(0).alias("shard"), "quota")
    for level in range(levels):

        total = F.aggregate("quota", F.lit(0).cast("long"), lambda t, q: t + q["blocks"])
        begin = F.struct(total.alias("rest"), F.floor(total / 2).alias("places"), F.array().cast("array<long>").alias("taken"))
        taken = nodes.withColumn("taken", F.aggregate("quota", begin, _left_half(seed, level))["taken"])
        left = F.zip_with("quota", "taken", lambda q, t: F.struct(q["source_no"].alias("source_no"), t.alias("blocks")))
        right = F.zip_with("quota", "taken", lambda q, t: F.struct(q["source_no"].alias("source_no"), (q["blocks"] - t).alias("blocks")))
        halves = taken.select("shard", F.posexplode(F.array(left, right)).alias("half", "quota"))
        nodes = halves.select((F.col("shard") * 2 + F.col("half")).alias("shard"), "quota")
        if level % 4 == 3:  # there are 16 times as many nodes now
            nodes = nodes.repartition("shard")
    leaves = nodes.select("shard", F.inline("quota"))
    last = F.sum("blocks").over(Window.partitionBy("source_no").orderBy("shard"))
    return leaves.select("source_no", "shard", (last - F.col("blocks") + 1).alias("first"), last.alias("last")).where("last >= first")


def mix_sources(
    docs: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, most: float = 2.0, shard_rows: int = 50_000, block_rows: int = 1024, seed: int = 11
) -> DataFrame:
    """A mix of whole documents in which each source's words come to its target.

    ``docs`` needs ``doc_id, source, text``. Returns every input row with its columns and ``size`` (words; 0 for
    null), ``source_size``, ``target`` (its source's, see :func:`source_targets`), ``taken`` (words the mix takes from the
    row, repeats counted) and ``draws``, an array of ``shard, position, words``: one for each time the row is taken,
    ``position`` ordering the rows of a shard. There are as many shards, a power of two, as keep them at about
    ``shard_rows`` rows. A target above a source's size takes its blocks once more.
    The last document of a source is taken in part, so that a source misses its target by less than a word.
    A null source is a source of its own. Rows repeated with one id are separate rows; extra columns pass
    through, and those with the names above are replaced. An empty table gives an empty result.
    The same rows and ``seed`` give the same mix, whatever their order or partitions.
    """
    made = ["size", "source_size", "target", "taken", "draws"]
    slot = _unit(F.lit(seed), F.col("doc_id"))
    placed = docs.drop(*made).withColumns({"size": word_count(F.col("text")), "_slot": slot})
    sized = cut(placed.select("source", "size", F.col("_slot").alias("slot")), "sized")
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("rows"))
    numbered = source_targets(sources, weights, share, most).withColumn("source_no", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())))
    sources = cut(numbered.withColumn("blocks", F.ceil(F.col("rows") / block_rows)), "sources")
    rows = sized.join(sources, sized["source"].eqNullSafe(sources["source"])).select("source_no", "size", "slot", F.floor(F.col("slot") * F.col("blocks")).alias("block"))
    total = sources.agg(F.sum("rows")).first()[0] or 0
    levels = max(0, math.ceil(math.log2(max(total * share / shard_rows, 1))))
    draws = _dealt_blocks(rows, sources, most, levels, seed)

    named = sources.select(F.col("source").alias("_source"), "source_size", "target", F.col("source_no").alias("_source_no"), F.col("blocks").alias("_blocks"))
    known = placed.join(named, placed["source"].eqNullSafe(named["_source"])).withColumn("_block", F.floor(F.col("_slot") * F.col("_blocks")))
    draws = draws.select(F.col("source_no").alias("_source_no"), F.col("block").alias("_block"), "plan")
    mixed = known.join(draws, ["_source_no", "_block"], "left")

    def draw(d: Column) -> Column:
        cut_here = F.floor(F.col("size") * d["part"] / d["tied"]).cast("long")
        words = F.when(d["cut"].isNull() | (F.col("_slot") < d["cut"]), F.col("size")).when(F.col("_slot") == d["cut"], cut_here).otherwise(0)
        return F.struct(d["shard"].alias("shard"), _unit(F.lit(seed + 3), "doc_id", d["pass"]).alias("position"), words.alias("words"))

    drawn = F.filter(F.transform(F.coalesce("plan", F.array().cast(draws.schema["plan"].dataType)), draw), lambda d: d["words"] > 0)
    mixed = mixed.withColumn("draws", drawn)
    taken = F.aggregate("draws", F.lit(0).cast("long"), lambda t, d: t + d["words"])
    return mixed.withColumn("taken", taken).select(*[c for c in docs.columns if c not in made], *made)


def _dealt_blocks(rows: DataFrame, sources: DataFrame, most: float, levels: int, seed: int) -> DataFrame:
    """``source_no, block, plan``: for each time a block is drawn its ``pass`` and ``shard`` and, if only part of it is needed, where it is cut.

    A cut block gives its rows with a slot below ``cut``, and ``part`` of the ``tied`` words at that slot.
    """
    blocks = rows.groupBy("source_no", "block").agg(F.sum("size").alias("words")).where("words > 0")
    turns = F.explode(F.sequence(F.lit(0), F.lit(math.ceil(most) - 1))).alias("pass")
    need = F.round(F.least(F.col("source_size").cast("double"), F.col("target") - F.col("pass") * F.col("source_size"))).cast("long")
    passes = sources.select("source_no", "source_size", "target", turns).select("source_no", "pass", need.alias("need")).where("need > 0")
    permuted = Window.partitionBy("source_no", "pass").orderBy(_unit(F.lit(seed + 1), "source_no", "pass", "block"), "block")
    left = F.col("need") - (F.sum("words").over(permuted) - F.col("words"))
    drawn = blocks.join(passes, "source_no").withColumn("need", F.least(left, "words")).where("need > 0")
    turn = Window.partitionBy("source_no").orderBy(_unit(F.lit(seed + 2), "source_no", "pass", "block"), "pass", "block")
    drawn = cut(drawn.withColumn("turn", F.row_number().over(turn)), "drawn_blocks")
    runs = shard_quotas(drawn.groupBy("source_no").agg(F.count("*").alias("blocks")), levels, seed)

    opened = rows.join(drawn.where("need < words").drop("words", "turn"), ["source_no", "block"])
    by_slot = opened.groupBy("source_no", "block", "pass", "need", F.col("slot").alias("cut")).agg(F.sum("size").alias("tied"))
    inside = Window.partitionBy("source_no", "block", "pass").orderBy("cut").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    part = F.col("need") - (F.sum("tied").over(inside) - F.col("tied"))
    ends = by_slot.withColumn("part", part).where("part > 0 and part <= tied").drop("need")

    turns = runs.select("source_no", "shard", F.explode(F.sequence("first", "last")).alias("turn"))
    dealt = drawn.join(turns, ["source_no", "turn"]).join(ends, ["source_no", "block", "pass"], "left")
    plan = F.sort_array(F.collect_list(F.struct("pass", "shard", "cut", "part", "tied"))).alias("plan")
    return cut(dealt.groupBy("source_no", "block").agg(plan), "dealt_blocks")
