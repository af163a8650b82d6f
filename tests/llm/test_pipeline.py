"""The corpus pipeline on a small table with odd rows, and the mix's targets against a plain version."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

corpus_pipeline = pytest.importorskip("corpus_pipeline")

from conftest import write_tables
from slopefit.llm.pieces import decoded
from slopefit.llm.source_mix import mix_sources

DOCS = "doc_id long, text string, lang string, source string, score string, size int, taken string"


def prose(rng: random.Random, words: int) -> str:
    """A made-up text."""
    return " ".join(rng.choice(["the river", "a stone", "was cold", "and bright", "under it", "we walked", "Then rain fell."]) + str(rng.randrange(999)) for _ in range(words))


def documents() -> tuple[list[tuple], list[tuple]]:
    """Good prose, junk, copies, near copies, nulls, an empty text and a repeated row; half of the texts have labels."""
    rng = random.Random(4)
    rows, labels = [], []
    for i in range(240):
        good = i % 3 > 0
        text = prose(rng, 60) if good else " ".join(rng.choice(["$$$", "click", "!!!", "#%", "xx", "FREE"]) for _ in range(60))
        rows.append((i, text, "en", ["a", "b", None][i % 7 % 3], f"s{i}", i, "mine"))
        if i % 2:
            labels.append((i, int(good), 0))
    rows += [(1000, rows[1][1].upper(), "en", "a", "copy", 1, None), (1001, rows[2][1] + " end", "en", "b", "near", 1, None), (1002, rows[4][1], None, "a", None, None, None)]
    return rows + [rows[5], (1003, None, None, None, None, None, None), (1004, "", "en", "a", "s", 1, "x")], labels


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    rows, labels = documents()
    return write_tables(spark, tmp_path_factory.mktemp("corpus"), documents=(rows, DOCS), labels=(labels, "doc_id long, quality int, toxic int"))


def test_stages_keep_the_right_rows_and_all_columns(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    rows = {tuple(r) for r in docs.collect()}
    kept = [docs]
    for _, stage in corpus_pipeline.STAGES[:4]:
        out = stage(spark, kept[-1], tables)
        assert out.columns == docs.columns
        assert {tuple(r) for r in out.collect()} <= rows  # values of the documents' own score, size and taken stay
        kept.append(out)
    good, single, apart, mixed = ([r["doc_id"] for r in d.collect()] for d in kept[1:])
    assert {i for i in good if i < 240} == {i for i in range(240) if i % 3}
    assert {1000, 1001, 1002} <= set(good) and not {1000, 1002} & set(single) and 1001 in single
    assert len(single) == len(set(single)) and 1001 not in apart and {1, 2, 4, 5} <= set(apart)
    assert set(mixed) <= set(apart)


def test_whole_run_encodes_losslessly(spark, tables):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    found = corpus_pipeline.run(spark, tables)
    texts = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{tables}/documents.parquet").collect()}
    rows = found.withColumn("back", decoded("ids", corpus_pipeline.piece_model())).collect()
    assert rows and all(r["back"] == texts[r["doc_id"]] for r in rows)
    assert {"score", "size", "taken"} <= set(found.columns) and "text" not in found.columns


@pytest.mark.parametrize("sizes", [[900, 30, 500, 4], [10, 10, 10], [5, 0, 700], [50]])
def test_targets_share_out_what_small_sources_cannot_give(spark, sizes):
    """Weights 3, 1, 2 in turn over one and a half times all words; a source gives at most twice its size."""
    docs = spark.createDataFrame([(i, "w " * n, f"s{i}") for i, n in enumerate(sizes)], "doc_id long, text string, source string")
    weights, left, target = {i: (3, 1, 2)[i % 3] for i in range(len(sizes))}, 1.5 * sum(sizes), {}
    while weights:
        rate = left / sum(weights.values())
        full = [i for i, w in weights.items() if w * rate > 2 * sizes[i]]
        for i in full or list(weights):
            target[i] = 2 * sizes[i] if full else weights[i] * rate
            left -= target[i]
            del weights[i]
    found = mix_sources(docs, shard_rows=1, block_rows=1).collect()
    assert {r["doc_id"]: r["target"] for r in found} == pytest.approx(target)
    assert all(abs(r["taken"] - r["target"]) <= 1 and sum(d["words"] for d in r["draws"]) == r["taken"] for r in found)
