"""Vector jobs against DuckDB and a brute-force neighbour search."""

import numpy as np
import pytest

from affinis.operators.similarity import block_count, top_k_cosine
from affinis.plans import vector_jobs as vj
from comparison import assert_same


@pytest.mark.parametrize("data", ["sf001", "odd"])
@pytest.mark.parametrize("name", ["similar_embeddings_topk", "activation_columns"])
def test_matches_sql(spark, request, data, name):
    d = request.getfixturevalue(data)
    assert_same(getattr(vj, name)(spark, d), d, getattr(vj, name.upper() + "_SQL"))


def test_top_k_over_many_blocks_matches_brute_force(spark):
    rng = np.random.default_rng(7)
    vecs = rng.normal(size=(60, 4))
    vecs[5] = vecs[3]
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vecs)]
    rows += [(100, [0.0, 0.0, 0.0, 0.0]), (101, None), (102, [1.0, None, 0.0, 0.0]),
             (103, [1.0, 2.0]), (104, [2.0, 4.0])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = {(r["vec_id"], r["rank"]): (r["neighbor_id"], r["cosine"])
           for r in top_k_cosine(df, "vec_id", "embedding", k=5, block_rows=7).collect()}
    unit = vecs / np.linalg.norm(vecs, axis=1, keepdims=True)
    sims = unit @ unit.T
    for i in range(60):
        order = sorted((j for j in range(60) if j != i), key=lambda j: (-round(sims[i, j], 12), j))
        for r, j in enumerate(order[:5], start=1):
            assert got[(i, r)][0] == j
            assert abs(got[(i, r)][1] - sims[i, j]) < 1e-9
    assert got[(103, 1)] == (104, pytest.approx(1.0))
    assert (103, 2) not in got and (100, 1) not in got and (102, 1) not in got


def test_every_pair_of_blocks_meets_in_many_tasks(spark):
    rows = [(i, [float(np.cos(i)), float(np.sin(i))]) for i in range(60)]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = top_k_cosine(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), "vec_id", "embedding", k=59, block_rows=7).count()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert found == 60 * 59


def test_vectors_are_not_sent_to_more_tasks_in_larger_tables():
    assert [block_count(n) for n in (0, 2_000, 20_000, 200_000, 1_200_000)] == [1, 1, 5, 12, 12]


def test_embedding_lines_round_trip(spark, sf001):
    lines = vj.write_embeddings_text(spark, sf001).collect()
    src = {r["vec_id"]: r["embedding"] for r in
           spark.read.parquet(f"{sf001}/embeddings.parquet").collect()}
    assert len(lines) == len(src)
    for r in lines:
        head, _, tail = r["line"].partition(":")
        assert int(head) == r["vec_id"]
        back = [np.float32(x) for x in tail.split(" ")] if tail else []
        assert back == [np.float32(x) for x in src[r["vec_id"]]]
