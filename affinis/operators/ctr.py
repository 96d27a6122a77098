"""Click-model features and batch scoring.

Features: the seven dense numbers of a sample, then 10-value embeddings of its movie id,
user id and eight genre columns, looked up in embedding tables (107 values in all).  An id
outside its table, or a genre outside the vocabulary, gets a zero vector.

Scoring: a model is a dict of numpy arrays; every scorer is one ``mapInPandas`` pass that
runs the whole network on an Arrow batch, so rows stay distributed and the parameters (a
few hundred kilobytes) travel with the task.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from affinis.functions.genres import GENRE_VOCABULARY
from affinis.session import bounded_broadcast

EMBEDDING_SIZE = 10


def formula_matrix(rows: int, cols: int, salt: int, scale: float = 1.0) -> np.ndarray:
    """Deterministic stand-in parameters ``scale * sin(salt + 0.37 i + 0.11 j) / sqrt(rows)``."""
    i = np.arange(rows)[:, None]
    j = np.arange(cols)[None, :]
    return scale * np.sin(salt + 0.37 * i + 0.11 * j) / np.sqrt(rows)


def embedding_table(spark: SparkSession, buckets: int, size: int, salt: int,
                    id_col: str = "bucket") -> DataFrame:
    """An embedding table ``(bucket, vector)`` of ``buckets`` rows, built on the executors."""
    ids = spark.range(buckets).select(F.col("id").cast("int").alias(id_col))
    vecs = F.transform(F.sequence(F.lit(0), F.lit(size - 1)),
                       lambda j: F.sin(F.lit(float(salt)) + F.lit(0.37) * F.col(id_col)
                                       + F.lit(0.11) * j) / F.lit(float(np.sqrt(size))))
    return ids.select(id_col, vecs.alias("vector"))


def lookup_vector(samples: DataFrame, table: DataFrame, key: Column, buckets: int,
                  out: str, size: int = EMBEDDING_SIZE) -> DataFrame:
    """Attach ``table``'s vector for ``key`` (zeros when the key is outside the table).

    The table has exactly ``buckets`` rows, a bound checked before it is broadcast."""
    t = bounded_broadcast(table.select(F.col("bucket").alias(f"_{out}_k"),
                                       F.col("vector").alias(f"_{out}_v")), buckets)
    j = samples.withColumn(f"_{out}_key", key).join(
        t, F.col(f"_{out}_key") == F.col(f"_{out}_k"), "left")
    zeros = F.array_repeat(F.lit(0.0), size)
    return j.withColumn(out, F.coalesce(F.col(f"_{out}_v"), zeros)).drop(
        f"_{out}_key", f"_{out}_k", f"_{out}_v")


def genre_matrix(size: int = EMBEDDING_SIZE, salt: int = 300) -> np.ndarray:
    return formula_matrix(len(GENRE_VOCABULARY), size, salt)


def genre_vector(index: Column, matrix: np.ndarray) -> Column:
    """Row ``index`` of a small vocabulary matrix as an array literal; zeros for -1."""
    rows = F.array(*[F.array(*[F.lit(float(x)) for x in r]) for r in matrix])
    zeros = F.array_repeat(F.lit(0.0), matrix.shape[1])
    return F.when(index >= 0, F.element_at(rows, index + 1)).otherwise(zeros)


def score(samples: DataFrame, params: dict, kind: str, features: str = "features",
          keep: tuple[str, ...] = ("line_no",), extra_cols: tuple[str, ...] = ()) -> DataFrame:
    """``keep`` columns plus ``score``: the click probability of each row under ``params``.

    ``kind`` is 'mlp', 'wide_deep' (half the sum of the deep output and a linear unit over the
    7 dense numbers), 'wide_deep_crossed' (wide side a weight per crossed bucket, column
    ``bucket``) or 'deepfm' (weighted dot products movie-user, movie genre-user genre, movie
    genre-user and movie-user genre, each with the first genre)."""
    p = {k: np.asarray(v, dtype=np.float64) for k, v in params.items()}

    def _forward(params: dict, x: np.ndarray, kind: str, extra: dict) -> np.ndarray:
        def mlp(h, prefix):
            k = 1
            while f"{prefix}w{k}" in params:
                h = h @ params[f"{prefix}w{k}"] + params[f"{prefix}b{k}"]
                if f"{prefix}w{k + 1}" in params:
                    h = np.maximum(h, 0.0)
                k += 1
            return h[:, 0]

        logit = mlp(x, "deep_")
        if kind == "wide_deep":
            logit = 0.5 * (logit + x[:, :7] @ params["wide_w"] + params["wide_b"])
        elif kind == "wide_deep_crossed":
            logit = logit + params["cross_w"][extra["bucket"]] + params["wide_b"]
        elif kind == "deepfm":
            movie, user, movie_genre, user_genre = (x[:, 7 + 10 * f: 17 + 10 * f] for f in (0, 1, 2, 5))
            pairs = [(movie, user), (movie_genre, user_genre), (movie_genre, user), (movie, user_genre)]
            logit = logit + sum(w * (a * b).sum(axis=1) for w, (a, b) in zip(params["dot_w"], pairs))
        return 1.0 / (1.0 + np.exp(-logit))

    fields = [f for f in samples.select(*keep).schema.fields]
    schema = T.StructType(fields + [T.StructField("score", T.DoubleType())])
    cols = list(keep) + [features] + list(extra_cols)

    def run(batches):
        for pdf in batches:
            if pdf.empty:
                yield pd.DataFrame({**{k: pdf[k] for k in keep}, "score": pd.Series([], dtype=float)})
                continue
            x = np.vstack([np.asarray(r, dtype=np.float64) for r in pdf[features]])
            extra = {c: pdf[c].to_numpy() for c in extra_cols}
            out = pdf[list(keep)].copy()
            out["score"] = _forward(p, x, kind, extra)
            yield out

    return samples.select(*cols).mapInPandas(run, schema)


def formula_model(kind: str, inputs: int = 107, hidden: tuple[int, ...] = (128, 128),
                  cross_buckets: int = 10000) -> dict:
    """Deterministic stand-in parameters for each model kind."""
    sizes = [inputs, *hidden, 1]
    params = {}
    for k in range(len(sizes) - 1):
        params[f"deep_w{k + 1}"] = formula_matrix(sizes[k], sizes[k + 1], 10 + k, 0.5)
        params[f"deep_b{k + 1}"] = np.zeros(sizes[k + 1])
    if kind == "deepfm":
        params["dot_w"] = formula_matrix(4, 1, 60)[:, 0]
    if kind == "wide_deep":
        params["wide_w"] = formula_matrix(7, 1, 40, 0.01)[:, 0]
        params["wide_b"] = np.array(0.0)
    if kind == "wide_deep_crossed":
        params["cross_w"] = formula_matrix(cross_buckets, 1, 50, 0.5)[:, 0]
        params["wide_b"] = np.array(0.0)
    return params
