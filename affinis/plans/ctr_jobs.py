"""Click-model jobs over the training-sample file: feature assembly, batch scoring with a
supplied model, and training.

Models given as parameters (``model=``) are used as they are; by default each scorer uses
fixed formula parameters, so the scoring path can be checked against numpy.
"""

from __future__ import annotations

import logging
import math

import numpy as np
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from affinis.functions.genres import vocab_position
from affinis.operators import ctr, ctr_training
from affinis.operators import samples as smp
from affinis.plans.sample_jobs import ID_BUCKETS, samples_with_split
from affinis.session import cut_lineage

MOVIE_BUCKETS = ID_BUCKETS["movie_bucket"][1]
USER_BUCKETS = ID_BUCKETS["user_bucket"][1]
_log = logging.getLogger(__name__)

GENRE_ORDER = ["movieGenre1", "movieGenre2", "movieGenre3",
               "userGenre1", "userGenre2", "userGenre3", "userGenre4", "userGenre5"]


def features_of(spark: SparkSession, samples: DataFrame) -> DataFrame:
    """``line_no, label, split, bucket, features``: 7 numbers, then movie, user and eight
    genre embeddings (107 values)."""
    movie_emb = ctr.embedding_table(spark, MOVIE_BUCKETS, ctr.EMBEDDING_SIZE, 100)
    user_emb = ctr.embedding_table(spark, USER_BUCKETS, ctr.EMBEDDING_SIZE, 200)
    s = ctr.lookup_vector(samples, movie_emb, F.col("movieId"), MOVIE_BUCKETS, "_movie")
    s = ctr.lookup_vector(s, user_emb, F.col("userId"), USER_BUCKETS, "_user")
    gm = ctr.genre_matrix()
    genres = [ctr.genre_vector(vocab_position(c), gm) for c in GENRE_ORDER]
    numbers = F.array(*[F.col(c).cast("double") for c in smp.DOUBLE_FIELDS])
    features = F.concat(numbers, F.col("_movie"), F.col("_user"), *genres)
    return s.select("line_no", F.col("label").cast("double").alias("label"), "split",
                    smp.crossed_bucket("movieId", "userRatedMovie1", 10000).alias("bucket"),
                    features.alias("features"))


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 107-value model input of every valid sample, with label and split."""
    return features_of(spark, samples_with_split(spark, data_dir))


def _score(spark: SparkSession, data_dir: str, kind: str, model: dict | None) -> DataFrame:
    f = assemble_features(spark, data_dir)
    params = model or ctr.formula_model(kind)
    extra = ("bucket",) if kind == "wide_deep_crossed" else ()
    return ctr.score(f, params, kind, keep=("line_no", "label"), extra_cols=extra)


def score_mlp(spark: SparkSession, data_dir: str, model: dict | None = None) -> DataFrame:
    """Click probability of every sample under an embedding-plus-MLP model."""
    return _score(spark, data_dir, "mlp", model)


def score_wide_deep(spark: SparkSession, data_dir: str, model: dict | None = None) -> DataFrame:
    """Click probability under a wide-and-deep model (wide side: the dense numbers)."""
    return _score(spark, data_dir, "wide_deep", model)


def score_wide_deep_crossed(spark: SparkSession, data_dir: str,
                            model: dict | None = None) -> DataFrame:
    """Click probability under a wide-and-deep model (wide side: the crossed bucket)."""
    return _score(spark, data_dir, "wide_deep_crossed", model)


def score_deepfm(spark: SparkSession, data_dir: str, model: dict | None = None) -> DataFrame:
    """Click probability under a DeepFM-style model."""
    return _score(spark, data_dir, "deepfm", model)


def evaluate_scores(scored: DataFrame, labels: DataFrame | None = None) -> dict:
    """Log loss and area under the ROC curve of ``score`` against ``label`` (joined from
    ``labels`` on ``line_no`` when given)."""
    if labels is not None:
        scored = scored.join(labels.select("line_no", "label"), "line_no")
    auc = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label",
                                        metricName="areaUnderROC").evaluate(scored)
    p = F.least(F.greatest(F.col("score"), F.lit(1e-12)), F.lit(1 - 1e-12))
    loss = scored.agg(F.avg(-(F.col("label") * F.log(p) + (1 - F.col("label")) * F.log(1 - p)))
                      ).first()[0]
    return {"auc": auc, "log_loss": loss}


def training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model inputs of every valid sample for :mod:`affinis.operators.ctr_training`: the 7
    numbers as they are, movie and user buckets (-1 outside their tables), eight genre indexes,
    the crossed bucket, label and split.  Materialised in the checkpoint folder, since every
    training epoch re-reads it."""
    def bucket_or_missing(c, n):
        return F.when((F.col(c) >= 0) & (F.col(c) < n), F.col(c)).otherwise(F.lit(-1)).cast("long")

    rows = samples_with_split(spark, data_dir).select(
        "line_no", "split", F.col("label").cast("double").alias("label"),
        F.array(*[F.col(c).cast("double") for c in smp.DOUBLE_FIELDS]).alias("x"),
        bucket_or_missing("movieId", MOVIE_BUCKETS).alias("m"),
        bucket_or_missing("userId", USER_BUCKETS).alias("u"),
        F.array(*[vocab_position(c).cast("long") for c in GENRE_ORDER]).alias("g"),
        smp.crossed_bucket("movieId", "userRatedMovie1", 10000).cast("long").alias("bucket"))
    return cut_lineage(rows)


def _moments(rows: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Mean and deviation of each number in ``x``.  One that doesn't vary has an infinite deviation,
    which takes it out of the model."""
    numbers = range(len(smp.DOUBLE_FIELDS))
    found = rows.agg(*[F.avg(F.col("x")[k]) for k in numbers], *[F.stddev_pop(F.col("x")[k]) for k in numbers]).first()
    return np.array([m or 0.0 for m in found[:len(numbers)]]), np.array([s or math.inf for s in found[len(numbers):]])


def _train_and_score(spark: SparkSession, data_dir: str, kind: str, hidden: tuple[int, int],
                     epochs: int, lr: float, seed: int, l2: float = 1e-3) -> DataFrame:
    rows = training_rows(spark, data_dir)
    train = rows.where(F.col("split") == "train")
    mean, deviation = _moments(train)
    filled = F.array(*[F.coalesce(F.col("x")[k], F.lit(float(m))) for k, m in enumerate(mean)])
    standard = F.array(*[(filled[k] - float(m)) / float(s) for k, (m, s) in enumerate(zip(mean, deviation))])
    params = ctr_training.train(train.withColumn("x", standard), kind, hidden, epochs, lr, seed, l2)
    test = rows.where(F.col("split") == "test").withColumn("x", filled)
    scored = ctr_training.predict(test, kind, ctr_training.on_raw_numbers(params, kind, mean, deviation),
                                  keep=("line_no", "label"))
    metrics = evaluate_scores(scored)
    _log.warning("%s test log loss %s, area under ROC %s", kind, metrics["log_loss"], metrics["auc"])
    return scored.select("line_no", "score")


def train_embedding_mlp_ctr(spark: SparkSession, data_dir: str, epochs: int = 30, lr: float = 0.005,
                            seed: int = 42) -> DataFrame:
    """Click model of learned embeddings and two ReLU layers, trained on 'train' samples; scores
    of the 'test' samples.  Test log loss and area under the ROC curve are logged.  Without
    training samples the scores are those of the initial weights."""
    return _train_and_score(spark, data_dir, "mlp", (128, 128), epochs, lr, seed)


def train_wide_deep_ctr(spark: SparkSession, data_dir: str, epochs: int = 30, lr: float = 0.005,
                        seed: int = 42) -> DataFrame:
    """Wide-and-deep click model (wide unit over the numbers, ``0.5 * (wide + deep)``)
    trained on 'train' samples; scores of the 'test' samples."""
    return _train_and_score(spark, data_dir, "wide_deep", (128, 128), epochs, lr, seed)


def train_wide_deep_crossed_ctr(spark: SparkSession, data_dir: str, epochs: int = 30,
                                lr: float = 0.005, seed: int = 42) -> DataFrame:
    """Wide-and-deep click model whose wide side is the one-hot crossed bucket; scores of
    the 'test' samples."""
    return _train_and_score(spark, data_dir, "wide_deep_crossed", (128, 128), epochs, lr, seed)


def train_deepfm_ctr(spark: SparkSession, data_dir: str, epochs: int = 30, lr: float = 0.005,
                     seed: int = 42) -> DataFrame:
    """DeepFM-style click model: four embedding dot products and a 64-64 ReLU MLP over the
    numbers and all embeddings in one linear unit; scores of the 'test' samples."""
    return _train_and_score(spark, data_dir, "deepfm", (64, 64), epochs, lr, seed)
