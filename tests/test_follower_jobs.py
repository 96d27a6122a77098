"""Follower-graph jobs: DuckDB statements, exact numeric solutions and small golden graphs."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from affinis.operators import graph_algorithms as ga
from affinis.plans import follower_jobs as fj
from comparison import assert_same, rows_of, sql_rows

EXACT = ["out_degrees", "build_graph_with_defaults", "graph_counts", "triplet_facts",
         "canonical_edges", "edges_to_matrix", "matrix_to_edges", "edge_softmax",
         "pagerank_fixed", "follower_triangles_by_name"]


@pytest.mark.parametrize("name", EXACT)
def test_matches_sql(spark, sf001, name):
    assert_same(getattr(fj, name)(spark, sf001), sf001, getattr(fj, name.upper() + "_SQL"))


@pytest.mark.parametrize("name", EXACT)
def test_matches_sql_on_odd_rows(spark, odd, name):
    assert_same(getattr(fj, name)(spark, odd), odd, getattr(fj, name.upper() + "_SQL"))


# Directed graph with a sink (vertex 3).
SINK_GRAPH = [(0, 1), (1, 2), (1, 3), (1, 4), (2, 3), (2, 5), (4, 3), (5, 3), (5, 4)]


def _edges(spark, pairs):
    return spark.createDataFrame(pairs, "src long, dst long")


def test_pagerank_fixed_golden(spark):
    got = dict(rows_of(ga.pagerank_fixed(_edges(spark, SINK_GRAPH), 0.85, 5)))
    want = [0.025000, 0.046250, 0.038104, 0.124314, 0.055612, 0.041194]
    assert [round(got[i], 6) for i in range(6)] == want
    one = dict(rows_of(ga.pagerank_fixed(_edges(spark, SINK_GRAPH), 0.85, 1)))
    assert [round(one[i], 6) for i in range(6)] == [0.025, 0.166667, 0.072222, 0.355556,
                                                     0.143056, 0.095833]


def test_pagerank_converged_golden(spark):
    got = dict(rows_of(ga.pagerank_converged(_edges(spark, SINK_GRAPH))))
    want = [0.461203, 0.853226, 0.702951, 2.196730, 1.025933, 0.759957]
    for i, w in enumerate(want):
        assert abs(got[i] - w) <= 1e-3


def test_components_and_triangles_golden(spark):
    e = _edges(spark, SINK_GRAPH)
    assert set(rows_of(ga.connected_components(e))) == {(i, 0) for i in range(6)}
    assert dict(rows_of(ga.triangle_counts(e))) == {0: 0, 1: 2, 2: 2, 3: 4, 4: 2, 5: 2}


def _exact_pagerank(edges):
    ids = sorted({x for e in edges for x in e})
    index = {v: i for i, v in enumerate(ids)}
    n = len(ids)
    out = np.zeros(n)
    for s, _ in edges:
        out[index[s]] += 1
    m = np.zeros((n, n))
    for s, d in edges:
        m[index[d], index[s]] += 1.0 / out[index[s]]
    r = np.linalg.solve(np.eye(n) - 0.85 * m, np.full(n, 0.15))
    r = r * n / r.sum()
    return {v: r[index[v]] for v in ids}


def test_pagerank_by_name_matches_exact_solution(spark, sf001):
    edges = sql_rows(sf001, "SELECT src, dst FROM follows")
    exact = _exact_pagerank(edges)
    got = rows_of(fj.follower_pagerank_by_name(spark, sf001))
    names = dict(sql_rows(sf001, "SELECT user_id, arg_max({'n': username}, updated_at).n FROM users GROUP BY 1"))
    assert {u for u, _, _ in got} == {v for v in exact if v in names}
    for user, name, rank in got:
        assert name == names[user]
        assert abs(rank - exact[user]) <= 1e-3 * exact[user]


def _components(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for s, d in edges:
        a, b = find(s), find(d)
        if a != b:
            parent[max(a, b)] = min(a, b)
    groups = {}
    for v in list(parent):
        groups.setdefault(find(v), []).append(v)
    return {v: min(members) for members in groups.values() for v in members}


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_components_match_union_find(spark, which, request):
    data = request.getfixturevalue(which)
    want = _components(sql_rows(data, "SELECT src, dst FROM follows"))
    got = rows_of(fj.follower_components_by_name(spark, data))
    users = {u for (u,) in sql_rows(data, "SELECT DISTINCT user_id FROM users")}
    assert {u for u, _, _ in got} == {v for v in want if v in users}
    assert all(c == want[u] for u, _, c in got)


def test_long_path_components(spark):
    path = [(i, i + 1) for i in range(200)] + [(1000, 1001)]
    got = dict(rows_of(ga.connected_components(_edges(spark, path))))
    assert all(got[i] == 0 for i in range(201)) and got[1001] == 1000


def test_influence_report_combines_metrics(spark, sf001):
    report = {r[0]: r for r in rows_of(fj.follower_influence_report(spark, sf001))}
    deg = {r[0]: r for r in rows_of(fj.out_degrees(spark, sf001))}
    tri = {r[0]: r[2] for r in rows_of(fj.follower_triangles_by_name(spark, sf001))}
    assert report.keys() == tri.keys()
    for u, row in report.items():
        assert (row[3], row[4]) == (deg[u][1], deg[u][2])
        assert row[7] == tri[u]


def test_rounds_of_pagerank_leave_the_edges_where_they_are(spark):
    edges = spark.range(200).select(F.col("id").alias("src"), (F.col("id") * 7 % 50).alias("dst"))
    vertices = ga.vertex_ids(edges)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        shares = ga._kept_shares(edges, vertices)
        step = ga._rank_step(shares, vertices.withColumn("rank", F.lit(1.0)), 0.15, 0.85)
        plan = step._jdf.queryExecution().executedPlan().toString()
        # Joining by source moves the ranks only; the kept edges were dealt before.
        moved = [line for line in plan.splitlines() if "hashpartitioning(src" in line and "ENSURE_REQUIREMENTS" in line]
        assert len(moved) == 1, plan
        assert step.count() == 200
        shares.unpersist()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
