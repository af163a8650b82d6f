"""Exact duplicate texts by a 128-bit content hash, with texts of equal hash compared."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slopefit.llm.tables import cut


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z in lower case and everything else unchanged; null becomes empty."""
    return F.translate(F.coalesce(text, F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def exact_duplicates(docs: DataFrame, keep: str = "min", digest=F.md5) -> DataFrame:
    """Groups of rows whose texts are equal but for the case of A-Z.

    ``docs`` needs ``doc_id`` and ``text``. Returns one row per input row: ``doc_id, keep_id, group_size,
    kept, text_sha256``. ``keep_id`` is the smallest id of the group, or the largest with ``keep="max"``;
    a null text counts as an empty one. Rows that repeat an id are counted each, and each is marked
    kept if its id is the one that stays. ``digest`` maps the normalised text to the hash that forms groups.

    Every group carries its smallest and largest text, combined before the shuffle, so a text moves
    once per task however many copies it has. If the two differ, the hash has collided, and that group
    is divided again by the texts themselves.
    """
    pick = {"min": F.min, "max": F.max}[keep]
    text = lower_ascii(F.col("text"))
    rows = docs.select("doc_id", digest(text).alias("digest"), F.sha2(text.cast("binary"), 256).alias("text_sha256"), text.alias("norm"))
    sums = [pick("doc_id").alias("keep_id"), F.count("*").alias("group_size")]
    groups = rows.groupBy("digest").agg(*sums, (F.min("norm") == F.max("norm")).alias("equal"))
    groups = cut(groups, "text_groups")
    slim = rows.select("doc_id", "digest", "text_sha256")
    found = slim.join(groups.where("equal").drop("equal"), "digest")
    collided = groups.where("not equal").select("digest")
    if not collided.isEmpty():
        mixed = rows.join(collided, "digest", "left_semi")
        divided = cut(mixed.groupBy("digest", "norm").agg(*sums), "divided_groups")
        found = found.unionByName(mixed.join(divided, ["digest", "norm"]).select(*found.columns))
    kept = F.coalesce(F.col("doc_id") == F.col("keep_id"), F.lit(True))
    return found.select("doc_id", "keep_id", "group_size", kept.alias("kept"), "text_sha256")


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one row for each text, that with the smallest ``doc_id``; texts are compared as above.

    Rows are combined before the shuffle, so a text with very many copies moves once per task. Of rows
    that repeat the smallest id, the one with the smallest hash of its values stays.
    """
    text = lower_ascii(F.col("text"))
    row = F.min_by(F.struct(*docs.columns), F.struct("doc_id", F.xxhash64(*docs.columns))).alias("row")
    return docs.groupBy(F.md5(text).alias("digest"), text.alias("norm")).agg(row).select("row.*")
