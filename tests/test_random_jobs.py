"""Seeded draws: reproducible, independent of partitioning, and distributed as stated."""

import math

import numpy as np

from affinis.plans import random_jobs as rj
from affinis.operators import sampling


def test_random_columns_laws(spark, sf001):
    rows = rj.random_value_columns(spark, sf001).collect()
    n = len(rows)
    u = np.array([r["u"] for r in rows])
    z = np.array([r["z"] for r in rows])
    assert ((u > 0) & (u < 1)).all()
    assert abs(u.mean() - 0.5) < 4 * math.sqrt(1 / 12 / n)
    assert abs(z.mean()) < 4 / math.sqrt(n)
    assert abs(z.var() - 1) < 4 * math.sqrt(2 / n)
    for value, p in [(k, 0.1) for k in range(10)] + [(c, 1 / 3) for c in "abc"]:
        col = "k" if isinstance(value, int) else "c"
        share = np.mean([r[col] == value for r in rows])
        assert abs(share - p) < 4 * math.sqrt(p * (1 - p) / n)


def test_draws_ignore_partitioning(spark, sf001):
    papers = spark.read.parquet(f"{sf001}/papers.parquet").select("paper_id")
    a = sorted(sampling.train_mask(papers, "paper_id").collect())
    b = sorted(sampling.train_mask(papers.repartition(7), "paper_id").collect())
    c = sorted(sampling.train_mask(papers, "paper_id", seed=7).collect())
    assert a == b and a != c


def test_shuffle_is_a_permutation(spark, sf001):
    rows = rj.shuffle_rows(spark, sf001).collect()
    pos = sorted(r["position"] for r in rows)
    assert pos == list(range(1, len(rows) + 1))


def test_train_mask_share(spark, sf001):
    rows = rj.train_mask(spark, sf001).collect()
    share = np.mean([r["in_mask"] for r in rows])
    assert abs(share - 0.6) < 4 * math.sqrt(0.24 / len(rows))


def test_weighted_sample_frequencies(spark, sf001):
    draws = rj.weighted_sample(spark, sf001).collect()
    assert sorted(r["draw_no"] for r in draws) == list(range(10000))
    weights = {r["movie_id"]: r["weight"] for r in rj.movie_rating_weights(spark, sf001).collect()}
    total = sum(weights.values())
    counts = {}
    for r in draws:
        counts[r["movie_id"]] = counts.get(r["movie_id"], 0) + 1
    assert set(counts) <= set(weights)
    for m, w in weights.items():
        p = w / total
        assert abs(counts.get(m, 0) - 10000 * p) <= 4 * math.sqrt(10000 * p * (1 - p)) + 1
