"""Jobs over the follower graph: every follows row is a directed edge ``src -> dst``.

Vertices are all ids seen as an endpoint.  Name lookups use each user's latest profile
version.  SQL constants state the same results for DuckDB where a closed form exists.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from affinis.operators import graph as g
from affinis.operators import graph_algorithms as ga
from affinis.operators.dimensions import latest_per_key
from affinis.sources.tables import read_table

DEFAULT_NAME = "John Doe"
DEFAULT_COUNTRY = "Missing"


def _follows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Follower edges, read with the declared edge-list schema."""
    return read_table(spark, data_dir, "follows")


def _edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return _follows(spark, data_dir).select("src", "dst")


def latest_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(user_id, username, country)`` from each user's latest version."""
    users = read_table(spark, data_dir, "users").select("user_id", "username", "country", "updated_at")
    return latest_per_key(users, ["user_id"], ["updated_at"]).drop("updated_at")


_LATEST_SQL = """
latest AS (
  SELECT x.user_id AS user_id, x.username AS username, x.country AS country
  FROM (SELECT arg_max({'user_id': user_id, 'username': username, 'country': country}, updated_at) AS x
        FROM users GROUP BY user_id)
)"""


def out_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outgoing and incoming edge counts of every vertex (zero for sinks)."""
    return g.degrees(_edges(spark, data_dir))


OUT_DEGREES_SQL = """
WITH v AS (SELECT src AS vertex FROM follows UNION SELECT dst FROM follows),
o AS (SELECT src, count(*) AS n FROM follows GROUP BY src),
i AS (SELECT dst, count(*) AS n FROM follows GROUP BY dst)
SELECT v.vertex, CAST(coalesce(o.n, 0) AS BIGINT) AS out_degree, CAST(coalesce(i.n, 0) AS BIGINT) AS in_degree
FROM v LEFT JOIN o ON v.vertex = o.src LEFT JOIN i ON v.vertex = i.dst
"""


def graph_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vertex table: latest profiles plus a default vertex for each unknown endpoint."""
    users = latest_profiles(spark, data_dir)
    return g.with_default_vertices(users, _edges(spark, data_dir),
                                   {"username": DEFAULT_NAME, "country": DEFAULT_COUNTRY},
                                   id_col="user_id")


def build_graph_with_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph_vertices(spark, data_dir).select("user_id", "username", "country", "is_default")


BUILD_GRAPH_WITH_DEFAULTS_SQL = f"""
WITH {_LATEST_SQL},
ends AS (SELECT src AS user_id FROM follows UNION SELECT dst FROM follows)
SELECT user_id, username, country, false AS is_default FROM latest
UNION ALL
SELECT user_id, 'John Doe', 'Missing', true FROM ends WHERE user_id NOT IN (SELECT user_id FROM latest)
"""


def graph_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vertices whose country is exactly 'CN', edges pointing to a smaller id, and all edges."""
    vertices = graph_vertices(spark, data_dir)
    cn = vertices.agg(F.sum(F.when(F.col("country") == "CN", 1).otherwise(0)).cast("long").alias("cn_vertices"))
    e = _edges(spark, data_dir).agg(
        F.sum(F.when(F.col("src") > F.col("dst"), 1).otherwise(0)).cast("long").alias("descending_edges"),
        F.count(F.lit(1)).alias("edges"))
    return cn.crossJoin(e).select(
        F.coalesce(F.col("cn_vertices"), F.lit(0)).cast("long").alias("cn_vertices"),
        F.coalesce(F.col("descending_edges"), F.lit(0)).cast("long").alias("descending_edges"),
        "edges")


GRAPH_COUNTS_SQL = f"""
WITH {_LATEST_SQL}
SELECT CAST((SELECT count(*) FROM latest WHERE country = 'CN') AS BIGINT) AS cn_vertices,
       CAST((SELECT count(*) FROM follows WHERE src > dst) AS BIGINT) AS descending_edges,
       CAST((SELECT count(*) FROM follows) AS BIGINT) AS edges
"""


def triplet_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One sentence per follows row: '<src name> follows <dst name>' ('null' for no name)."""
    vertices = graph_vertices(spark, data_dir)
    t = g.triplets(_edges(spark, data_dir), vertices, ["username"], id_col="user_id")
    fact = F.concat(F.coalesce(F.col("src_username"), F.lit("null")), F.lit(" follows "),
                    F.coalesce(F.col("dst_username"), F.lit("null")))
    return t.select("src", "dst", fact.alias("fact"))


TRIPLET_FACTS_SQL = f"""
WITH {_LATEST_SQL}
SELECT f.src, f.dst,
       coalesce(CASE WHEN s.user_id IS NULL THEN 'John Doe' ELSE s.username END, 'null')
       || ' follows ' ||
       coalesce(CASE WHEN d.user_id IS NULL THEN 'John Doe' ELSE d.username END, 'null') AS fact
FROM follows f LEFT JOIN latest s ON f.src = s.user_id LEFT JOIN latest d ON f.dst = d.user_id
"""


def canonical_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every follows row oriented from the smaller to the larger id, weight as stored."""
    return g.canonical_edges(_follows(spark, data_dir).select("src", "dst", "weight"))


CANONICAL_EDGES_SQL = "SELECT least(src, dst) AS lo, greatest(src, dst) AS hi, weight FROM follows"


def edges_to_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Symmetric adjacency as one ascending neighbour list per vertex."""
    return g.adjacency_lists(_edges(spark, data_dir))


EDGES_TO_MATRIX_SQL = """
WITH p AS (SELECT src AS a, dst AS b FROM follows UNION SELECT dst, src FROM follows)
SELECT a AS vertex, list(b ORDER BY b) AS neighbors FROM p GROUP BY a
"""


def matrix_to_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjacency lists turned back into one row per unordered adjacent pair."""
    return g.adjacency_to_edges(edges_to_matrix(spark, data_dir))


MATRIX_TO_EDGES_SQL = "SELECT DISTINCT least(src, dst) AS lo, greatest(src, dst) AS hi FROM follows"


def edge_softmax(spark: SparkSession, data_dir: str) -> DataFrame:
    """Softmax of edge scores (weight, null read as 1) over each vertex's incoming edges."""
    edges = _follows(spark, data_dir).select("src", "dst", F.coalesce("weight", F.lit(1)).alias("score"))
    return g.edge_softmax(edges, "score", "dst").select("src", "dst", "score", "alpha")


EDGE_SOFTMAX_SQL = """
SELECT src, dst, coalesce(weight, 1) AS score,
       exp(coalesce(weight, 1)) / sum(exp(coalesce(weight, 1))) OVER (PARTITION BY dst) AS alpha
FROM follows
"""


def pagerank_fixed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five rounds of damped PageRank (d = 0.85) from 1/N over the follower graph."""
    return ga.pagerank_fixed(_edges(spark, data_dir), 0.85, 5).select(
        F.col("id").alias("vertex"), "rank")


def _pagerank_fixed_sql(rounds: int = 5, damping: float = 0.85) -> str:
    steps = []
    for i in range(1, rounds + 1):
        steps.append(
            f"r{i} AS (SELECT v.id, {1 - damping} / (SELECT n FROM nv) + {damping} * "
            f"coalesce(sum(r.rank / o.out), 0) AS rank FROM v "
            f"LEFT JOIN follows f ON f.dst = v.id LEFT JOIN r{i - 1} r ON r.id = f.src "
            f"LEFT JOIN o ON o.src = f.src GROUP BY v.id)")
    return ("WITH v AS (SELECT src AS id FROM follows UNION SELECT dst FROM follows),\n"
            "nv AS (SELECT count(*) AS n FROM v),\n"
            "o AS (SELECT src, count(*) AS out FROM follows GROUP BY src),\n"
            "r0 AS (SELECT id, 1.0 / (SELECT n FROM nv) AS rank FROM v),\n"
            + ",\n".join(steps) + f"\nSELECT id AS vertex, rank FROM r{rounds}")


PAGERANK_FIXED_SQL = _pagerank_fixed_sql()


def _with_names(metric: DataFrame, names: DataFrame, cols: list[str]) -> DataFrame:
    """Attach the latest user name; vertices without a users row drop out (inner join)."""
    return (metric.withColumnRenamed("id", "user_id")
            .join(names.select("user_id", "username"), "user_id")
            .select("user_id", "username", *cols))


def follower_pagerank_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Converged PageRank (reset 0.15, tolerance 1e-4, scaled to sum N) with user names."""
    ranks = ga.pagerank_converged(_edges(spark, data_dir), tol=1e-4, reset=0.15)
    return _with_names(ranks, latest_profiles(spark, data_dir), ["rank"])


def follower_components_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weakly connected component (smallest id) of every user with an edge, with names."""
    comps = ga.connected_components(_edges(spark, data_dir))
    return _with_names(comps, latest_profiles(spark, data_dir), ["component"])


def follower_triangles_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Triangles through every user with an edge (undirected, simple graph), with names."""
    tri = ga.triangle_counts(_edges(spark, data_dir))
    return _with_names(tri, latest_profiles(spark, data_dir), ["triangles"])


FOLLOWER_TRIANGLES_BY_NAME_SQL = f"""
WITH {_LATEST_SQL},
p AS (SELECT DISTINCT least(src, dst) AS a, greatest(src, dst) AS b FROM follows WHERE src <> dst),
t AS (SELECT p1.a AS x, p1.b AS y, p2.b AS z FROM p p1 JOIN p p2 ON p1.b = p2.a
      JOIN p p3 ON p3.a = p1.a AND p3.b = p2.b),
c AS (SELECT id, count(*) AS n FROM (SELECT x AS id FROM t UNION ALL SELECT y FROM t UNION ALL SELECT z FROM t)
      GROUP BY id),
v AS (SELECT src AS id FROM follows UNION SELECT dst FROM follows)
SELECT v.id AS user_id, l.username, CAST(coalesce(c.n, 0) AS BIGINT) AS triangles
FROM v JOIN latest l ON l.user_id = v.id LEFT JOIN c ON c.id = v.id
"""


def follower_influence_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Degree, PageRank, component and triangles per user with a users row and an edge."""
    edges = _edges(spark, data_dir)
    profiles = latest_profiles(spark, data_dir)
    deg = g.degrees(edges).withColumnRenamed("vertex", "id")
    ranks = ga.pagerank_converged(edges, tol=1e-4, reset=0.15)
    comps = ga.connected_components(edges)
    tri = ga.triangle_counts(edges)
    metrics = deg.join(ranks, "id").join(comps, "id").join(tri, "id")
    return (metrics.withColumnRenamed("id", "user_id").join(profiles, "user_id")
            .select("user_id", "username", "country", "out_degree", "in_degree", "rank",
                    "component", "triangles"))
