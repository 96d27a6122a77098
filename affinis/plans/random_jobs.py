"""Reproducible random draws over the paper table and the rating log.

Every draw is a function of a seed, a purpose tag and the row's key, so a retried task, a
re-planned stage or a different partitioning gives the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from affinis.operators import sampling
from affinis.operators import sequences as seq
from affinis.sources.tables import read_table

SEED = 42
DRAWS = 10_000


def _papers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "papers")


def random_value_columns(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Per paper: uniform ``u``, standard normal ``z``, integer ``k`` in [0, 10) and a
    category ``c`` among 'a', 'b', 'c'."""
    return sampling.random_columns(_papers(spark, data_dir), "paper_id", seed)


def shuffle_rows(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """A seeded permutation of the papers: ``position`` runs over 1..N."""
    return sampling.shuffle_rows(_papers(spark, data_dir).select("paper_id"), "paper_id", seed)


def train_mask(spark: SparkSession, data_dir: str, p: float = 0.6, seed: int = SEED) -> DataFrame:
    """Each paper flagged for training independently with probability ``p``."""
    return sampling.train_mask(_papers(spark, data_dir).select("paper_id"), "paper_id", p, seed)


def movie_rating_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of distinct valid ratings rows per movie."""
    valid = seq.valid_distinct_ratings(read_table(spark, data_dir, "ratings"))
    return valid.groupBy("movie_id").agg(F.count(F.lit(1)).alias("weight"))


def weighted_sample(spark: SparkSession, data_dir: str, n: int = DRAWS,
                    seed: int = SEED) -> DataFrame:
    """``n`` movies drawn with replacement in proportion to their valid ratings."""
    weights = movie_rating_weights(spark, data_dir)
    return sampling.weighted_sample(spark, weights, "movie_id", "weight", n, seed)
