"""Quality scores by a vote of the most similar labelled documents.

Texts are compared by what they say and how they are written: their terms are words, triples of character
classes (letters by case, digits, blanks, kinds of punctuation) and repeated words and phrases.  A truncated singular
value decomposition of the labelled sample's weighted term counts gives each text a short
latent-semantic vector.  The labelled vectors have a fixed maximum number and go to every task, which
multiplies them with its documents block by block; each document's nearest neighbours vote with
their cosine as weight.

Rows are scored one by one, so repeated ones score alike, and of equally similar neighbours any may vote.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from affinis.llm.common import documents, fold_of, id_and_text, labelled_sample, trained_on
from affinis.llm.words import slices, text_bytes, word_hashes
from affinis.sources.tables import read_table

#: Labelled documents that the vote draws on at most.
TRAINING_ROWS = 4_000
DIMENSIONS = 48
NEIGHBOURS = 15
THRESHOLD = 0.3
FOLDS, HELD_OUT = 5, 0
BLOCK_TEXTS = 256
_ROUNDS = 12

#: Characters told apart: all others fall into the last class.
_CLASSES = ["abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " \t", "\n\r", ".", ",", "!?",
            "*#$%&@~^+", "|", "<>/={}[]()\\", "'\"`", "-_", ":;"]
_CLASS = np.full(256, len(_CLASSES), dtype=np.int64)
for _k, _characters in enumerate(_CLASSES):
    _CLASS[list(_characters.encode())] = _k
_CLASS[128:] = 0  # letters outside ASCII
_TRIPLES = 1 << 12
#: Repeats of a word at these distances, and of a run of so many words, are terms as well.
_LAGS, _RUN = (1, 2), 3
_STYLE = _TRIPLES + len(_LAGS) + 1
#: Words share so many terms, dealt by hash.
_WORDS = 1 << 12
TERMS = _STYLE + _WORDS


def term_counts(column: pa.Array) -> np.ndarray:
    """Counts of every term for each text of a column without nulls."""
    data, offsets = text_bytes(column)
    kinds = _CLASS[data]
    rows = np.repeat(np.arange(len(column)), np.diff(offsets))
    codes = kinds[:-2] << 8 | kinds[1:-1] << 4 | kinds[2:]
    inside = rows[:-2] == rows[2:]
    counts = np.zeros((len(column), TERMS), dtype=np.float32)
    counts[:, :_TRIPLES] = np.bincount((rows[:-2] * _TRIPLES + codes)[inside], minlength=len(column) * _TRIPLES
                                       ).reshape(len(column), _TRIPLES)
    words, of = word_hashes(column)
    counts[:, _STYLE:] = np.bincount(of * _WORDS + (words >> np.uint64(40)).astype(np.int64) % _WORDS, minlength=len(column) * _WORDS
                                     ).reshape(len(column), _WORDS)
    for k, lag in enumerate(_LAGS):
        same = (words[lag:] == words[:-lag]) & (of[lag:] == of[:-lag])
        counts[:, _TRIPLES + k] = np.bincount(of[lag:][same], minlength=len(column))
    runs = words[:-2] * np.uint64(3) + words[1:-1] * np.uint64(5) + words[2:] * np.uint64(7)
    whole = of[:-2] == of[2:]
    runs, of = runs[whole], of[:-2][whole]
    order = np.lexsort((runs, of))
    again = (np.diff(runs[order]) == 0) & (np.diff(of[order]) == 0)
    counts[:, _STYLE - 1] = np.bincount(of[order][1:][again], minlength=len(column))
    return counts


@dataclass(frozen=True)
class Neighbours:
    """Unit vectors and labels of the sample, with what turns term counts into such vectors."""

    weights: np.ndarray
    axes: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    def vectors_of(self, column: pa.Array) -> np.ndarray:
        return _unit(_weighted(term_counts(column), self.weights) @ self.axes)

    def score(self, column: pa.Array, neighbours: int = NEIGHBOURS) -> np.ndarray:
        """Similarity-weighted share of label 1 among each text's nearest labelled documents.

        A text that resembles none of them, such as an empty one, gets their overall share.
        """
        if not len(self.labels):
            return np.full(len(column), 0.5)
        out = [np.zeros(0)]
        for texts in slices(column, most=BLOCK_TEXTS):
            cosine = self.vectors_of(texts) @ self.vectors.T
            k = min(neighbours, cosine.shape[1])
            nearest = np.argpartition(-cosine, k - 1, axis=1)[:, :k]
            similar = np.maximum(np.take_along_axis(cosine, nearest, axis=1), 1e-3).astype(np.float64)
            votes = similar ** 8
            share = (votes * self.labels[nearest]).sum(1) / votes.sum(1)
            out.append(np.where(similar.max(axis=1) > 1e-3, share, self.labels.mean()))
        return np.clip(np.concatenate(out), 0, 1)


def _weighted(counts: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Turn a table of counts, in place, into weighted square roots of shares."""
    counts /= np.maximum(counts[:, :_TRIPLES].sum(1, keepdims=True), 1)
    np.sqrt(counts, out=counts)
    counts *= weights
    return counts


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)


def train(texts: list[str], labels: np.ndarray, dimensions: int = DIMENSIONS) -> Neighbours:
    """Latent-semantic vectors of the labelled texts.  Without any, every score is one half."""
    column = pa.array(texts, pa.large_string())
    if not texts:
        return Neighbours(np.ones(TERMS, np.float32), np.zeros((TERMS, 1), np.float32), np.zeros((0, 1)), np.zeros(0))
    counts = np.concatenate([term_counts(some) for some in slices(column, most=BLOCK_TEXTS)])
    weights = np.log((1 + len(texts)) / (1 + (counts > 0).sum(0))).astype(np.float32) + np.float32(1)
    table = _weighted(counts, weights)
    axes = np.random.default_rng(0).standard_normal((TERMS, dimensions)).astype(np.float32)
    for _ in range(_ROUNDS):  # subspace iteration towards the largest singular directions
        axes = np.linalg.qr(table.T @ (table @ axes))[0]
    return Neighbours(weights, axes, _unit(table @ axes), np.asarray(labels, dtype=np.float64))


def fit(docs: DataFrame, labels: DataFrame, usable: Column, max_rows: int = TRAINING_ROWS) -> Neighbours:
    """Take at most ``max_rows`` labelled documents whose ``id`` satisfies ``usable`` as voters."""
    sample = labelled_sample(id_and_text(docs), labels, "quality", max_rows, usable)
    return trained_on(sample, train)


def with_scores(docs: DataFrame, voters: Neighbours, score_col: str = "score") -> DataFrame:
    """Add the quality score to every row; null texts score like empty ones."""
    shared = docs.sparkSession.sparkContext.broadcast(voters)

    @F.arrow_udf("double")
    def score(parts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in parts:
            yield pa.array(shared.value.score(texts))

    return docs.withColumn(score_col, score(F.coalesce(F.col("text"), F.lit(""))))


def training_fold(doc_id: Column) -> Column:
    return fold_of(doc_id, FOLDS) != HELD_OUT


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, voted by labelled documents outside the held-out fold."""
    docs = documents(spark, data_dir)
    voters = fit(docs, read_table(spark, data_dir, "labels"), training_fold(F.col("id")))
    return with_scores(docs.select("doc_id", "text"), voters).select(
        "doc_id", (~training_fold(F.col("doc_id"))).alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
