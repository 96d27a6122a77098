"""Seeded sampling operators whose results do not depend on partitioning or row order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from affinis.functions import random as rnd
from affinis.operators.intervals import choice_stats, draw_point, interval_table, lookup
from affinis.operators.ordering import global_position


def weighted_sample(spark: SparkSession, items: DataFrame, item: str, weight: str, n: int,
                    seed: int = 42, tag: str = "sample") -> DataFrame:
    """Draw ``n`` items with replacement, each with probability weight / total weight.

    Zero-weight items are never drawn.  Rows: ``(draw_no, item)``.  The draws are a
    ``range`` of size n; each is looked up in the bucketed interval table of the items.
    """
    one = items.withColumn("_all", F.lit(0))
    intervals = interval_table(one, ["_all"], item, weight)
    stats = choice_stats(one, ["_all"], weight).select(
        F.struct("_all").alias("k"), "_total", "_width")
    draws = (spark.range(n).select(F.col("id").cast("int").alias("draw_no"))
             .crossJoin(F.broadcast(stats))
             .withColumn("_t", draw_point(rnd.uniform(seed, tag, "draw_no"))))
    return lookup(draws, intervals).select("draw_no", item)


def shuffle_rows(df: DataFrame, key: str, seed: int = 42, tag: str = "shuffle",
                 out: str = "position") -> DataFrame:
    """A seeded permutation: ``out`` is the 1-based position under the order (draw, key)."""
    keyed = df.withColumn("_u", rnd.uniform(seed, tag, key))
    return global_position(keyed, ["_u", key], out).drop("_u")


def train_mask(df: DataFrame, key: str, p: float = 0.6, seed: int = 42, tag: str = "mask",
               out: str = "in_mask") -> DataFrame:
    """Flag each row independently with probability ``p``."""
    return df.withColumn(out, rnd.bernoulli(seed, tag, p, key))


def random_columns(df: DataFrame, key: str, seed: int = 42) -> DataFrame:
    """Uniform ``u``, standard normal ``z``, integer ``k`` in [0, 10) and category ``c``."""
    return df.select(
        key,
        rnd.uniform(seed, "u", key).alias("u"),
        rnd.normal(seed, "z", key).alias("z"),
        rnd.randint(seed, "k", 0, 10, key).alias("k"),
        rnd.choice(seed, "c", ["a", "b", "c"], key).alias("c"))
