"""Whole-table jobs: each reads its tables from a folder and applies one operator to all their rows."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slopefit.llm.exact_duplicates import exact_duplicates
from slopefit.llm.host_reputation import judge_urls
from slopefit.llm.near_duplicates import near_duplicates
from slopefit.llm.nearest_vectors import nearest_vectors
from slopefit.llm.pieces import decoded, encode_pieces, token_counts
from slopefit.llm.quality import fit_quality, quality_scores
from slopefit.llm.repeated_passages import remove_repeated_passages
from slopefit.llm.secrets import secret_spans
from slopefit.llm.source_mix import mix_sources
from slopefit.llm.toxicity import fit_toxicity, toxicity_scores
from slopefit.llm.whitening import whitened_vectors
from slopefit.session import read_table

#: Curated url rules, by host and start of path.
URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def piece_model() -> str:
    """The SentencePiece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def _remainder(of: int) -> Column:
    """Fold of a document: crc32 of its id as text, modulo ``of``."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % of


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix of all sources, weighted 3, 1 and 2 in turn, takes from every document."""
    mixed = mix_sources(read_table(spark, tables_dir, "documents"), weights=(3, 1, 2), share=1.5, most=2.0)
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "draws")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its near-duplicate component, at 85 % of shared five-word shingles."""
    return near_duplicates(read_table(spark, tables_dir, "documents"), percent=85, words=5)


def judged_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block every page by url rules and host reputation; quality labels of the pages' ids are the outcomes."""
    outcomes = read_table(spark, tables_dir, "labels").select(F.col("doc_id").alias("page_id"), (1 - F.col("quality")).alias("bad"))
    return judge_urls(read_table(spark, tables_dir, "pages"), outcomes, URL_RULES)


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest embeddings found for every hundredth id, searched among all rows."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return nearest_vectors(vectors, vectors.where("vec_id % 100 = 0"), k=10)


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document and its toxic sentences; a third of the labels is held out from learning."""
    docs = read_table(spark, tables_dir, "documents")
    labels = read_table(spark, tables_dir, "labels").where(_remainder(3) != 1).select("doc_id", F.col("toxic").alias("label"))
    scored = toxicity_scores(docs.select("doc_id", "text"), fit_toxicity(docs, labels))
    return scored.select("doc_id", (_remainder(3) == 1).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"), "sentences")


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document as SentencePiece ids with a tenth of merges dropped, and whether they decode to its text."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    encoded = encode_pieces(docs, piece_model(), dropout=0.1)
    return encoded.select("doc_id", F.size("ids").alias("n_tokens"), "ids", decoded("ids", piece_model()).eqNullSafe(F.col("text")).alias("lossless"))


def exact_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the one that stays of those with equal text: the one with the largest id."""
    return exact_duplicates(read_table(spark, tables_dir, "documents"), keep="max")


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and SentencePiece tokens of every document, and whether it is over 4096 tokens."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return token_counts(docs, piece_model(), limit=4096).select("doc_id", "n_bytes", "n_tokens", "over_limit")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document; a fifth of the labels is held out from learning."""
    docs = read_table(spark, tables_dir, "documents")
    labels = read_table(spark, tables_dir, "labels").where(_remainder(5) != 0).select("doc_id", F.col("quality").alias("label"))
    scored = quality_scores(docs.select("doc_id", "text"), fit_quality(docs, labels))
    return scored.select("doc_id", (_remainder(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and positions of the secrets in every document."""
    found = secret_spans(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    plain = ("assign", "access", "hex")

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, plain), F.sha2(joined(F.filter("secrets", lambda s: s["kind"].isin(*plain))).cast("binary"), 256).alias("base_sha256"), joined(F.col("secrets")).alias("spans"))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding on the first four principal components; a ``deviation`` too large for a long is null."""
    found = whitened_vectors(read_table(spark, tables_dir, "embeddings"), components=4)
    return found.withColumn("deviation", F.col("deviation").try_cast("long"))


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What every document keeps without the passages of 13 words or more that an earlier one has."""
    return remove_repeated_passages(read_table(spark, tables_dir, "documents"), size=13)
