"""Toxicity scores from a sparse linear model over hashed words, word pairs and skip-grams.

The model is a logistic regression trained with the follow-the-regularised-leader rule: every weight
has its own learning rate, which falls as its feature recurs, and an L1 penalty keeps the weights of
uninformative features at exactly zero.  What is left is a short list of weights that is sent to
every task, where a document's score is one lookup per feature.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from affinis.llm.common import documents, fold_of, id_and_text, labelled_sample, trained_on
from affinis.llm.words import distinct, mix, slices, word_hashes
from affinis.sources.tables import read_table

FEATURE_BITS = 20
#: Words between the two words of each pair; 0 is a bigram, 1 a skip-gram.
GAPS = (0, 1)
#: Training texts that must hold a feature before it is learnt; rarer ones only fit noise.
MIN_TEXTS = 4
#: Labelled documents that training reads at most.
TRAINING_ROWS = 8_000
EPOCHS = 3
ALPHA, BETA, L1, L2 = 2.0, 1.0, 5.0, 1.0
THRESHOLD = 0.3
FOLDS, HELD_OUT = 4, 2
_TEXTS_AT_ONCE = 256


def features(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """``(row, feature)`` of every word, bigram and skip-gram of a text column without nulls."""
    words, rows = word_hashes(column)
    found, places = [words], [rows]
    for gap in GAPS:
        first, second = words[:-1 - gap], words[1 + gap:]
        same = rows[:-1 - gap] == rows[1 + gap:]
        found.append(mix(first[same] + np.uint64(2 * gap + 3) * second[same]))
        places.append(rows[1 + gap:][same])
    return np.concatenate(places), (np.concatenate(found) >> np.uint64(64 - FEATURE_BITS)).astype(np.int64)


def _probability(margin: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(margin, -35, 35)))


@dataclass(frozen=True)
class SparseModel:
    """The features with a weight, sorted, their weights, and the intercept."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, column: pa.Array) -> np.ndarray:
        """Probability of label 1 for each text; a feature counts once however often it occurs."""
        dense = np.zeros(1 << FEATURE_BITS)
        dense[self.features] = self.weights
        sums = [np.zeros(0)]
        for texts in slices(column):
            rows, found = features(texts)
            known = dense[found] != 0
            keys = distinct(rows[known] << FEATURE_BITS | found[known])
            sums.append(np.bincount(keys >> FEATURE_BITS, dense[keys & (1 << FEATURE_BITS) - 1], minlength=len(texts)))
        return _probability(np.concatenate(sums) + self.bias)


def _features_by_text(column: pa.Array) -> list[np.ndarray]:
    """The distinct features of each text."""
    rows, found = features(column)
    keys = distinct(rows << FEATURE_BITS | found)
    ends = np.searchsorted(keys >> FEATURE_BITS, np.arange(1, len(column)))
    return np.split((keys & (1 << FEATURE_BITS) - 1).astype(np.int32), ends)


def _joined(parts: list[np.ndarray]) -> Iterator[np.ndarray]:
    for at in range(0, len(parts), _TEXTS_AT_ONCE):
        yield np.concatenate(parts[at:at + _TEXTS_AT_ONCE])


def train(texts: list[str], labels: np.ndarray, epochs: int = EPOCHS) -> SparseModel:
    """Fit the model by one pass after another over the texts, in an order that labels don't influence.

    Without any text the model gives every document a probability near zero.
    """
    z, n, bias = np.zeros(1 << FEATURE_BITS), np.zeros(1 << FEATURE_BITS), [0.0, 0.0]

    def weights(of: np.ndarray | slice) -> np.ndarray:
        shrunk = np.sign(z[of]) * L1 - z[of]
        return np.where(np.abs(z[of]) <= L1, 0.0, shrunk / ((BETA + np.sqrt(n[of])) / ALPHA + L2))

    own = [part for some in slices(pa.array(texts, pa.large_string())) for part in _features_by_text(some)]
    spread = sum((np.bincount(part, minlength=1 << FEATURE_BITS) for part in _joined(own)), np.zeros(1 << FEATURE_BITS, int))
    own = [part[spread[part] >= MIN_TEXTS] for part in own]
    for epoch in range(epochs):
        for k in np.random.default_rng(epoch).permutation(len(texts)):
            at = own[k]
            w = weights(at)
            b = -bias[0] * ALPHA / (BETA + bias[1] ** 0.5)
            g = float(_probability(w.sum() + b)) - labels[k]
            z[at] += g - (np.sqrt(n[at] + g * g) - np.sqrt(n[at])) / ALPHA * w
            n[at] += g * g
            bias[0] += g - ((bias[1] + g * g) ** 0.5 - bias[1] ** 0.5) / ALPHA * b
            bias[1] += g * g
    every = weights(slice(None))
    kept = np.flatnonzero(every)
    return SparseModel(kept, every[kept], -bias[0] * ALPHA / (BETA + bias[1] ** 0.5) if len(texts) else -35.0)


def fit(docs: DataFrame, labels: DataFrame, usable: Column, max_rows: int = TRAINING_ROWS) -> SparseModel:
    """Train on at most ``max_rows`` labelled documents whose ``id`` satisfies ``usable``."""
    sample = labelled_sample(id_and_text(docs), labels, "toxic", max_rows, usable)
    return trained_on(sample, train)


def with_scores(docs: DataFrame, model: SparseModel, score_col: str = "score") -> DataFrame:
    """Add the probability of toxicity to every row; null texts score like empty ones."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(parts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in parts:
            yield pa.array(shared.value.score(texts))

    return docs.withColumn(score_col, score(F.coalesce(F.col("text"), F.lit(""))))


def training_fold(doc_id: Column) -> Column:
    return fold_of(doc_id, FOLDS) != HELD_OUT


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, from a model that has not seen the held-out fold."""
    docs = documents(spark, data_dir)
    model = fit(docs, read_table(spark, data_dir, "labels"), training_fold(F.col("id")))
    return with_scores(docs.select("doc_id", "text"), model).select(
        "doc_id", (~training_fold(F.col("doc_id"))).alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
