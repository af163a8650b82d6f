"""Text quality by a linear model on n-grams of words and of their shapes, scaled by naive Bayes log-count ratios."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slopefit.llm.tables import forget_long, lists_of, to_lists
from slopefit.shipping import ship_package

SHAPE_BITS, WORD_BITS = 18, 20
BUCKETS = (1 << SHAPE_BITS) + (1 << WORD_BITS)  # apart, as the many rare word n-grams would blur those of shapes
MEMO_WORDS = 300_000
_MIX = np.uint64(0x9E3779B97F4A7C15)
_WORD = re.compile(r"^(\W*)(.*?)(\W*)$", re.S)


def word_shape(word: str) -> int:
    """A number for how a word is written: its case, digits, length class and the signs around it, not its letters."""
    before, core, after = _WORD.match(word).groups()
    case = "" if not core else "0" if core.isdigit() else "A" if core.isupper() and len(core) > 1 else "a" if core.islower() else "Aa" if core[:1].isupper() and core[1:].islower() else "mix"
    shape = f"{before[:3]}|{case}|{min(len(core), 24) // 8}|{after[:3]}"
    return int.from_bytes(shape.encode()[:64].ljust(8), "little") % 0x7FFFFFFFFFFFFFE7


def hashed_grams(numbers: np.ndarray, most: int, bits: int) -> np.ndarray:
    """The runs of 1 to ``most`` numbers, hashed to ``bits`` bits."""
    grams, found = numbers * _MIX, []
    for n in range(most):
        found.append((grams >> np.uint64(64 - bits)).astype(np.int32))
        if len(grams) < 2:
            break
        grams = (grams[:-1] ^ numbers[n + 1 :]) * _MIX
    return np.concatenate(found)


class TextGrams:
    """Indicators of the 1- to 3-grams of word shapes and the 1- and 2-grams of lower-case words in a text, hashed to ``BUCKETS``.

    Among shapes, an immediate repeat of a word has a shape of its own.
    """

    def __init__(self):
        self.memo: dict[str, tuple[int, int]] = {}

    def __call__(self, text: str | None) -> np.ndarray:
        words = (text or "").split()
        if not words:
            return np.zeros(0, np.int32)
        if len(self.memo) > MEMO_WORDS:
            self.memo.clear()
        new = {w for w in words if w not in self.memo}
        for word in new:
            self.memo[word] = word_shape(word), xxhash.xxh3_64_intdigest(word.lower().encode("utf-8", "surrogatepass"))
        shapes, letters = np.array(list(map(self.memo.__getitem__, words)), np.uint64).T.copy()
        forget_long(self.memo, new)
        shapes[1:][np.fromiter(map(str.__eq__, words[1:], words), bool, len(words) - 1)] = 1
        return np.unique(np.concatenate([hashed_grams(shapes, 3, SHAPE_BITS), hashed_grams(letters, 2, WORD_BITS) + np.int32(1 << SHAPE_BITS)]))


@dataclass
class LinearModel:
    """Weights of the indicators and the line that turns a margin into log-odds."""

    weights: np.ndarray
    bias: float
    slope: float
    shift: float

    def score(self, features: np.ndarray) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.slope * (self.weights[features].sum() + self.bias) + self.shift, -40, 40))))


def fit_ratio_svm(values: np.ndarray, offsets: np.ndarray, labels: np.ndarray, cost: float = 0.1, passes: int = 8, seed: int = 1) -> LinearModel:
    """Hinge-loss model by dual coordinate descent on indicators scaled by their class log-count ratios."""
    n = len(labels)
    positive = np.repeat(labels == 1, np.diff(offsets))
    of = [1 + np.bincount(values[positive == side], minlength=BUCKETS) for side in (True, False)]
    ratio = np.log(of[0] / (2 + (labels == 1).sum())) - np.log(of[1] / (2 + (labels == 0).sum()))
    signs = np.where(labels == 1, 1.0, -1.0)
    rows = [values[offsets[i] : offsets[i + 1]] for i in range(n)]
    squares = np.array([(ratio[r] ** 2).sum() + 1 for r in rows])
    scaled, bias, dual = np.zeros(BUCKETS), 0.0, np.zeros(n)  # scaled = ratio * weight
    draw = np.random.default_rng(seed)
    for _ in range(passes):
        for i in draw.permutation(n):
            row = rows[i]
            gradient = signs[i] * (scaled[row].sum() + bias) - 1
            new = min(max(dual[i] - gradient / squares[i], 0.0), cost)
            if new != dual[i]:
                step = (new - dual[i]) * signs[i]
                scaled[row] += step * ratio[row] ** 2
                bias += step
                dual[i] = new
    margins = np.array([scaled[r].sum() for r in rows]) + bias
    # logistic fit of label on margin, towards softened targets so that it stays finite
    goal = np.where(labels == 1, 1 - 1 / (2 + (labels == 1).sum()), 1 / (2 + (labels == 0).sum()))
    slope, shift = 1.0, 0.0
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(slope * margins + shift, -40, 40)))
        w = p * (1 - p) + 1e-9
        hessian = np.array([[(w * margins**2).sum() + 1e-3, (w * margins).sum()], [(w * margins).sum(), w.sum() + 1e-3]])
        step = np.linalg.solve(hessian, [((goal - p) * margins).sum(), (goal - p).sum()])
        slope, shift = max(slope + np.clip(step[0], -1, 1), 1e-3), shift + np.clip(step[1], -1, 1)
    return LinearModel(scaled, bias, slope, shift)


def labelled_sample(docs: DataFrame, labels: DataFrame, most: int) -> DataFrame:
    """``text, label`` of at most ``most`` labelled rows, the same ones in every run. ``labels`` has ``doc_id, label``."""
    chosen = labels.where("label is not null").select("doc_id", "label").distinct().orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(most)
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", F.col("label").cast("int").alias("label"))


def fit_quality(docs: DataFrame, labels: DataFrame, sample_rows: int = 20_000) -> LinearModel:
    """The model for ``labels`` (``doc_id``, ``label`` 0 or 1; null is skipped), from at most ``sample_rows`` of them.

    The sample's features are computed by Spark; only these come to the driver. With one class, or no
    labels at all, every text gets about that class's score, or 0.5.
    """
    ship_package(docs.sparkSession)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grams = TextGrams()
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column("label"), to_lists([grams(t.as_py()) for t in batch.column("text")], pa.int32())], ["label", "grams"])

    sample = labelled_sample(docs, labels, sample_rows).mapInArrow(features, "label int, grams array<int>").toArrow()
    if not sample.num_rows:
        return LinearModel(np.zeros(BUCKETS), 0.0, 1.0, 0.0)
    return fit_ratio_svm(*lists_of(sample["grams"]), sample["label"].to_numpy())


def quality_scores(docs: DataFrame, model: LinearModel) -> DataFrame:
    """``docs`` with ``score``: from 0 to 1, how likely each whole text is a good one.

    ``docs`` needs ``text``, the only input of the score; rows and other columns stay. Null, empty and blank texts have no
    indicators and get the score of the model's bias.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        grams = TextGrams()
        for batch in batches:
            yield pa.array([shared.value.score(grams(t.as_py())) for t in batch], pa.float64())

    return docs.withColumn("score", F.arrow_udf(score, "double")("text"))
