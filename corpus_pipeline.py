"""From raw documents to encoded training text, in five stages.

Every stage takes ``(spark, docs, tables_dir)`` and returns a DataFrame; its result is written and read
again before the next stage. All but the last return the columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slopefit.llm.exact_duplicates import drop_exact_duplicates
from slopefit.llm.jobs import piece_model
from slopefit.llm.near_duplicates import near_duplicates
from slopefit.llm.pieces import encode_pieces
from slopefit.llm.quality import fit_quality, quality_scores
from slopefit.llm.source_mix import mix_sources
from slopefit.llm.tables import broadcast_if_small, cut
from slopefit.session import read_table

#: Rows of a shard of the mix; shards are what the encoding's tasks are made of.
SHARD_ROWS = 8192


def _beside(docs: DataFrame, names: set[str]) -> tuple[DataFrame, list[Column]]:
    """``docs`` with its columns of these ``names`` under other ones, and the columns that restore it."""
    away = {c: f"_own_{c}" for c in docs.columns if c in names}
    return docs.withColumnsRenamed(away), [F.col(away.get(c, c)).alias(c) for c in docs.columns]


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality classifier doesn't reject: those with a score of 0.3 or more.

    Null and empty texts are scored too. Labels are those of the ``labels`` table; repeated rows get equal scores.
    """
    labels = read_table(spark, tables_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    rows, own = _beside(docs, {"score"})
    return quality_scores(rows, fit_quality(docs.select("doc_id", "text"), labels)).where("score >= 0.3").select(*own)


def keep_one_copy(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of those with equal text, but for the case of A-Z: that with the smallest id. A null text equals an empty one."""
    return drop_exact_duplicates(docs)


def keep_one_version(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group linked by a similarity of 80 % or more: that with the smallest id. Texts without words stay."""
    others = cut(near_duplicates(docs, percent=80).where("not kept").select("doc_id").distinct(), "others")
    return docs.join(broadcast_if_small(others), "doc_id", "left_anti").select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as the mix draws them, shard by shard and shuffled within each.

    A text without words adds nothing to a mix and isn't drawn. A null source is a source of its own.
    """
    rows, own = _beside(docs, {"size", "source_size", "target", "taken", "draws"})
    drawn = mix_sources(rows, shard_rows=SHARD_ROWS).select(*own, F.explode("draws").alias("_draw"))
    dealt = drawn.repartition("_draw.shard").sortWithinPartitions("_draw.shard", "_draw.position")
    return dealt.select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as SentencePiece ``ids``, in place of their text (and of a column ``ids`` they may have)."""
    return encode_pieces(docs, piece_model(), dropout=0.1).drop("text")


STAGES = [
    ("quality classifier", keep_good),
    ("exact dedup", keep_one_copy),
    ("near dedup", keep_one_version),
    ("source mix", mix),
    ("piece encoding", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = cut(stage(spark, docs, tables_dir), name.replace(" ", "_"))
    return docs
