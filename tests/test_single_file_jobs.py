"""Jobs on one series: the fitted constant, the sampled score, the formula search and the scores of embedding elements."""

from __future__ import annotations

import json
import math
import random

import pytest
from conftest import FORMULAS_SCHEMA, T0, TICK_FILES_SCHEMA, TICK_LINES_SCHEMA, stamp, tick_file, tick_lines, write_tables

from slopefit.plans import scoring_jobs
from slopefit.plans.tickdata import DEFAULT_FORMULA


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    rng = random.Random(4)
    lines = [f"{stamp(i * i)},{rng.uniform(1, 2):.4f}" for i in range(40)]
    sum_of_both = json.dumps({"function": "plus", "operands": [{"function": "var_0"}, {"function": "var_1"}]})
    formulas = [(i, tree, None, None, T0) for i, tree in enumerate([DEFAULT_FORMULA, sum_of_both])]
    vectors = [(i, [rng.uniform(-2, 2) for _ in range(4)]) for i in range(30)] + [(30, None), (31, [1.0, None, 2.0]), (32, [1.0])]
    return write_tables(
        spark,
        tmp_path_factory.mktemp("single"),
        tick_files=([tick_file(1, "a.csv")], TICK_FILES_SCHEMA),
        tick_lines=(tick_lines(1, lines), TICK_LINES_SCHEMA),
        formulas=(formulas, FORMULAS_SCHEMA),
        embeddings=(vectors, "vec_id long, embedding array<float>"),
    )


def _score(spark, tables, tree):
    return scoring_jobs.score_all_files(spark, tables, tree).first()


def test_embedding_elements(spark, tables):
    """x * x + y * z over elements 0 to 2, whose gradient is (2x, z, y); null and missing elements are NaN."""
    vectors = spark.read.parquet(f"{tables}/embeddings.parquet").orderBy("vec_id").collect()
    rows = [[math.nan if v is None else v for v in [*(r["embedding"] or []), None, None, None][:3]] for r in vectors]
    found = {(r["x_var"], r["y_var"]): r for r in scoring_jobs.embedding_pair_scores(spark, tables).collect()}
    assert set(found) == {(0, 1), (0, 2), (1, 2)}
    for (x, y), row in found.items():
        errors = []
        for a, b in zip(rows, rows[1:]):
            gradient = [2 * b[0], b[2], b[1]]
            errors.append(math.log(abs((a[x] - b[x]) / (a[y] - b[y]) - gradient[y] / gradient[x]) + 1))
        finite = [e for e in errors if math.isfinite(e)]
        assert (row["n_rows"], row["n_finite"]) == (len(errors), len(finite))
        assert math.isclose(row["finite_score"], -sum(finite) / len(finite), rel_tol=1e-9)
    # NaN errors leave every pair without a usable score, so the first pair is chosen
    assert [pair for pair, row in found.items() if row["best"]] == [(0, 1)]
