"""Graph-network jobs against DuckDB, and GAT / R-GCN forward passes against numpy."""

import duckdb
import numpy as np
import pytest

from affinis.operators import gnn


def _softmax_aggregate(z, src, dst, score, n):
    h = np.zeros((n, z.shape[1]))
    for v in range(n):
        idx = np.nonzero(dst == v)[0]
        if idx.size == 0:
            continue
        s = score[idx]
        a = np.exp(s - s.max())
        a /= a.sum()
        h[v] = (a[:, None] * z[src[idx]]).sum(axis=0)
    return h


def _leaky(x, slope):
    return np.where(x > 0, x, slope * x)


def _random_graph(n=40, links=160):
    draw = np.random.default_rng(2)
    src, dst = draw.integers(0, n, links), np.where(draw.random(links) < 0.4, 3, draw.integers(0, n, links))
    return draw, np.append(src, np.arange(n)), np.append(dst, np.arange(n)), draw.normal(size=(n, 4))


def _differences(loss, weights, places):
    """Central differences of a loss at some of the weights."""
    flat, out = weights.flat(), []
    for k in places:
        step = np.zeros(len(flat))
        step[k] = 1e-5
        out.append((loss(weights.like(flat + step)) - loss(weights.like(flat - step))) / 2e-5)
    return np.array(out)


def _cross_entropy(logits, rows, classes):
    return np.mean(np.log(np.exp(logits[rows]).sum(axis=1)) - logits[rows, classes])


def _losses(caplog):
    return [r.args[1] for r in caplog.records if r.msg.startswith("epoch")]


def test_sum_vectors_is_exact_with_a_hub(spark):
    rows = [(0, [1.0, 2.0])] * 500 + [(1, [0.5, -0.5])]
    df = spark.createDataFrame(rows, "k long, v array<double>")
    got = {r["k"]: r["h"] for r in gnn.sum_vectors(df, "k", "v").collect()}
    assert got == {0: [500.0, 1000.0], 1: [0.5, -0.5]}
