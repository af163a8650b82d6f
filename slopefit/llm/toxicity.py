"""Toxic documents and the sentences that make them so, learnt from labels of whole documents.

Every sentence has its own chance of being toxic, and a document is toxic if any of its sentences is
(noisy-or). The sentence model is fitted through that rule, so no sentence needs a label.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slopefit.llm.quality import labelled_sample
from slopefit.llm.tables import forget_long, lists_of, to_lists
from slopefit.shipping import ship_package

BUCKETS = 1 << 18
MEMO_WORDS = 300_000
END = -1
_TOKENS = re.compile(r"[^\W\d_]+|[.!?\n]")
_SENTENCE = re.compile(r"[^.!?\n]+")


def word_features(word: str) -> tuple[int, int]:
    """Buckets of a word and of its first letters, by which inflected and compound forms are known."""
    return xxhash.xxh3_64_intdigest(word.encode()) % BUCKETS, xxhash.xxh3_64_intdigest(word[:4].encode(), 1) % BUCKETS


def _sentence_sums(weights: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Sum of token weights for each sentence; ``ends`` marks the tokens that end one."""
    starts = np.concatenate([[0], np.flatnonzero(ends) + 1])
    sums = np.concatenate([[0.0], np.cumsum(np.where(ends, 0.0, weights))])
    return np.diff(np.concatenate([sums[starts], sums[-1:]]))


class SentenceModel:
    """Log-odds of a sentence: the bias and the weights of its words."""

    def __init__(self, weights: np.ndarray, bias: float):
        self.weights, self.bias = weights, bias
        self.memo: dict[str, float] = {}

    def __getstate__(self) -> dict:
        return {"weights": self.weights, "bias": self.bias, "memo": {}}

    def _known(self, tokens: list[str]) -> np.ndarray:
        if len(self.memo) > MEMO_WORDS:
            self.memo.clear()
        new = {t for t in tokens if t not in self.memo}
        for token in new:
            self.memo[token] = np.nan if token in ".!?\n" else float(self.weights[list(word_features(token))].sum())
        found = np.fromiter(map(self.memo.__getitem__, tokens), float, len(tokens))
        forget_long(self.memo, new)
        return found

    def score(self, text: str | None) -> float:
        """Chance that at least one sentence is toxic."""
        found = self._known(_TOKENS.findall((text or "").lower()))
        odds = self.bias + _sentence_sums(found, np.isnan(found))
        return float(-np.expm1(-np.logaddexp(0, odds).sum()))

    def sentences(self, text: str, least: float) -> list[dict]:
        """Start, end and chance of the sentences with a chance of at least ``least``, in code points."""
        found = []
        for m in _SENTENCE.finditer(text):
            odds = self.bias + np.nansum(self._known(_TOKENS.findall(m[0].lower())))
            chance = float(1 / (1 + np.exp(-np.clip(odds, -40, 40))))
            if chance >= least:
                found.append({"start": m.start(), "end": m.end(), "score": chance})
        return found


def _telling(pairs: np.ndarray, positive: np.ndarray, least: float = 15.0) -> np.ndarray:
    """Log ratio of a bucket's share of toxic and of other documents; 0 where a likelihood-ratio test finds no clear link.

    ``pairs`` are ``bucket * documents + document``. Most words meet the labels by chance, and a model free to
    use them explains its sample by them instead of by the words that matter.
    """
    pairs = np.unique(pairs)
    toxic = positive[pairs % len(positive)]
    counts = [np.bincount(pairs[toxic == side] // len(positive), minlength=BUCKETS).astype(float) for side in (True, False)]
    sizes = [positive.sum(), (~positive).sum()]
    both = (counts[0] + counts[1]) / len(positive)
    test = np.zeros(BUCKETS)
    for count, size in zip(counts, sizes):
        for seen, expected in ((count, size * both), (size - count, size * (1 - both))):
            test += 2 * seen * np.log(np.maximum(seen, 1e-12) / np.maximum(expected, 1e-12))
    ratio = np.log((counts[0] + 0.5) / (sizes[0] + 1)) - np.log((counts[1] + 0.5) / (sizes[1] + 1))
    return np.where(test >= least, ratio, 0.0)


def fit_sentences(tokens: np.ndarray, offsets: np.ndarray, labels: np.ndarray, steps: int = 100, rate: float = 0.05, penalty: float = 1e-3) -> SentenceModel:
    """Fit word weights by the likelihood of document labels under noisy-or.

    ``tokens`` holds two buckets per word packed in one number, or ``END``, for documents bounded by ``offsets``.
    """
    ends = tokens == END
    document = np.repeat(np.arange(len(labels)), np.diff(offsets))
    first = np.zeros(len(tokens), bool)
    first[offsets[:-1][np.diff(offsets) > 0]] = True
    sentence = np.cumsum(first | np.concatenate([[False], ends[:-1]])) - 1
    of = np.zeros(int(sentence[-1]) + 1, np.int64)
    of[sentence] = document
    words = ~ends
    sentence, packed = sentence[words], tokens[words]
    features = np.stack([packed // BUCKETS, packed % BUCKETS])
    positive = labels == 1
    weights = _telling(np.concatenate([np.unique(f * len(labels) + document[words]) for f in features]), positive)
    telling, bias = weights != 0, -6.0
    heard = telling[features].any(axis=0)
    sentence, features = sentence[heard], features[:, heard]
    speed, scale, bias_speed, bias_scale = np.zeros(BUCKETS), np.zeros(BUCKETS), 0.0, 0.0
    balance = np.where(positive, 0.5 / max(positive.sum(), 1), 0.5 / max((~positive).sum(), 1))
    for step in range(1, steps + 1):
        odds = bias + np.bincount(sentence, weights[features[0]] + weights[features[1]], minlength=len(of))
        total = np.bincount(of, np.logaddexp(0, odds), minlength=len(labels))
        # likelihood: 1 - exp(-total) for toxic documents, exp(-total) for others
        pull = np.where(positive, -1 / np.maximum(np.expm1(np.minimum(total, 500)), 1e-9), 1.0) * balance
        slope = pull[of] / (1 + np.exp(-np.clip(odds, -40, 40)))
        part = slope[sentence]
        gradient = (np.bincount(features[0], part, BUCKETS) + np.bincount(features[1], part, BUCKETS)) * telling + penalty * weights / BUCKETS**0.5
        speed, scale = 0.9 * speed + 0.1 * gradient, 0.99 * scale + 0.01 * gradient**2
        bias_speed, bias_scale = 0.9 * bias_speed + 0.1 * slope.sum(), 0.99 * bias_scale + 0.01 * slope.sum() ** 2
        fade = np.sqrt(1 - 0.99**step) / (1 - 0.9**step)
        weights -= rate * fade * speed / (np.sqrt(scale) + 1e-8)
        bias -= rate * fade * bias_speed / (np.sqrt(bias_scale) + 1e-8)
    return SentenceModel(weights, float(bias))


def fit_toxicity(docs: DataFrame, labels: DataFrame, sample_rows: int = 4_000) -> SentenceModel:
    """The sentence model for ``labels`` (``doc_id``, ``label`` 0 or 1; null is skipped).

    It is fitted on at most ``sample_rows`` documents of each class, chosen by a hash of their ids. Their words' buckets are
    computed by Spark and only these come to the driver. Without labels of both classes every sentence is taken as harmless.
    """
    ship_package(docs.sparkSession)

    def buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memo: dict[str, int] = dict.fromkeys(".!?\n", END)
        for batch in batches:
            rows = []
            for text in batch.column("text"):
                tokens = _TOKENS.findall((text.as_py() or "").lower())
                for token in {t for t in tokens if t not in memo}:
                    word, start = word_features(token)
                    memo[token] = word * BUCKETS + start
                rows.append(np.fromiter(map(memo.__getitem__, tokens), np.int64, len(tokens)))
            yield pa.RecordBatch.from_arrays([batch.column("label"), to_lists(rows, pa.int64())], ["label", "tokens"])

    samples = [labelled_sample(docs, labels.where(F.col("label") == side), sample_rows) for side in (0, 1)]
    sample = samples[0].union(samples[1]).mapInArrow(buckets, "label int, tokens array<long>").toArrow()
    found = sample["label"].to_numpy() if sample.num_rows else np.zeros(0)
    values, offsets = lists_of(sample["tokens"]) if sample.num_rows else (np.zeros(0), None)
    if len(set(found.tolist())) < 2 or not len(values):
        return SentenceModel(np.zeros(BUCKETS), -20.0)
    return fit_sentences(values, offsets, found)


def toxicity_scores(docs: DataFrame, model: SentenceModel, least: float = 0.5) -> DataFrame:
    """``docs`` with ``score`` (0 to 1, the chance that the whole text is toxic) and ``sentences`` that are.

    ``docs`` needs ``text``, the only input of the score; rows and other columns stay. ``sentences`` is an array of ``start,
    end, score`` for those with a chance of at least ``least``. Null and empty texts count as one empty sentence.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    span = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())])

    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            rows = []
            for text in batch:
                value = text.as_py()
                chance = shared.value.score(value)
                rows.append({"score": chance, "sentences": shared.value.sentences(value, least) if value and chance >= least else []})
            yield pa.array(rows, pa.struct([("score", pa.float64()), ("sentences", pa.list_(span))]))

    found = F.arrow_udf(score, "struct<score: double, sentences: array<struct<start: int, end: int, score: double>>>")("text")
    return docs.withColumn("_found", found).withColumns({"score": F.col("_found.score"), "sentences": F.col("_found.sentences")}).drop("_found")
