"""Graphs as two DataFrames: ``vertices(id, ...)`` and ``edges(src, dst, ...)``.

Basic graph operators: vertex sets, degrees, default attributes for unknown endpoints,
canonical orientation, adjacency lists and back, triplets, message aggregation and
per-target softmax.  All of them are joins and aggregates; hubs are handled by map-side
partial aggregation and AQE's skew-join splitting rather than by per-vertex windows.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def vertex_ids(edges: DataFrame, src: str = "src", dst: str = "dst", out: str = "id") -> DataFrame:
    """Distinct endpoint ids of an edge table."""
    return (edges.select(F.col(src).alias(out))
            .union(edges.select(F.col(dst).alias(out)))
            .distinct())


def degrees(edges: DataFrame, src: str = "src", dst: str = "dst", out: str = "vertex") -> DataFrame:
    """Out- and in-degree of every endpoint; repeated rows count, loops add one to each.

    One union and one aggregate: no join, and a hub is summed with partial aggregation.
    """
    one, zero = F.lit(1).cast("long"), F.lit(0).cast("long")
    sides = (edges.select(F.col(src).alias(out), one.alias("_o"), zero.alias("_i"))
             .union(edges.select(F.col(dst).alias(out), zero.alias("_o"), one.alias("_i"))))
    return sides.groupBy(out).agg(F.sum("_o").alias("out_degree"), F.sum("_i").alias("in_degree"))


def with_default_vertices(vertices: DataFrame, edges: DataFrame, defaults: Mapping[str, object],
                          id_col: str = "id") -> DataFrame:
    """Add a vertex with ``defaults`` for every endpoint missing from ``vertices``.

    Known vertices keep their attributes (nulls stay null) with ``is_default`` false.
    """
    known = vertices.withColumn("is_default", F.lit(False))
    missing = (vertex_ids(edges, out=id_col)
               .join(vertices.select(id_col), id_col, "left_anti"))
    filled = missing.select(
        id_col, *[F.lit(v).cast(vertices.schema[k].dataType).alias(k) for k, v in defaults.items()],
        F.lit(True).alias("is_default"))
    return known.unionByName(filled)


def canonical_edges(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Orient every edge from the smaller to the larger endpoint (``lo``, ``hi``)."""
    rest = [c for c in edges.columns if c not in (src, dst)]
    return edges.select(F.least(src, dst).alias("lo"), F.greatest(src, dst).alias("hi"), *rest)


def undirected_pairs(edges: DataFrame, src: str = "src", dst: str = "dst",
                     keep_loops: bool = True) -> DataFrame:
    """Distinct unordered adjacent pairs ``(lo, hi)``; direction and repeats ignored."""
    pairs = edges.select(F.least(src, dst).alias("lo"), F.greatest(src, dst).alias("hi"))
    if not keep_loops:
        pairs = pairs.where(F.col("lo") != F.col("hi"))
    return pairs.distinct()


def adjacency_lists(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Symmetric 0/1 adjacency as one sorted neighbour list per vertex (a loop lists itself)."""
    pairs = undirected_pairs(edges, src, dst)
    both = (pairs.select(F.col("lo").alias("vertex"), F.col("hi").alias("n"))
            .union(pairs.select(F.col("hi").alias("vertex"), F.col("lo").alias("n"))))
    return both.groupBy("vertex").agg(F.array_sort(F.collect_set("n")).alias("neighbors"))


def adjacency_to_edges(adjacency: DataFrame, vertex: str = "vertex",
                       neighbors: str = "neighbors") -> DataFrame:
    """One row per unordered adjacent pair; a vertex with an empty list appears with hi null."""
    exploded = adjacency.select(vertex, F.explode_outer(neighbors).alias("_n"))
    return (exploded.select(
        F.when(F.col("_n").isNull(), F.col(vertex)).otherwise(F.least(vertex, "_n")).alias("lo"),
        F.when(F.col("_n").isNull(), F.lit(None).cast("long"))
        .otherwise(F.greatest(vertex, "_n")).alias("hi"))
        .distinct())


def triplets(edges: DataFrame, vertices: DataFrame, attrs: list[str], id_col: str = "id",
             src: str = "src", dst: str = "dst") -> DataFrame:
    """Each edge with the attributes of both endpoints (``src_<a>``, ``dst_<a>``); left joins,
    so an edge whose endpoint is unknown keeps null attributes."""
    s = vertices.select(F.col(id_col).alias("_s"), *[F.col(a).alias(f"src_{a}") for a in attrs])
    d = vertices.select(F.col(id_col).alias("_d"), *[F.col(a).alias(f"dst_{a}") for a in attrs])
    return (edges.join(s, edges[src] == s["_s"], "left").drop("_s")
            .join(d, F.col(dst) == d["_d"], "left").drop("_d"))


def aggregate_messages(edges: DataFrame, vertices: DataFrame, message: Column, reduce,
                       id_col: str = "id", out: str = "msg") -> DataFrame:
    """Compute ``message`` per edge (columns of the edge and of ``src_*`` vertex attributes)
    and reduce it at the target with the aggregate function ``reduce``."""
    attrs = [c for c in vertices.columns if c != id_col]
    t = triplets(edges, vertices, attrs, id_col)
    return t.groupBy(F.col("dst").alias(id_col)).agg(reduce(message).alias(out))


def edge_softmax(edges: DataFrame, score: str, by: str = "dst", out: str = "alpha") -> DataFrame:
    """``exp(score - max) / sum(exp(score - max))`` over all edges sharing ``by``.

    Two aggregates joined back on ``by`` (instead of a window), so a vertex with millions of
    incoming edges is reduced with partial aggregation and split by AQE in the joins.
    """
    top = edges.groupBy(by).agg(F.max(score).alias("_m"))
    shifted = edges.join(top, by).withColumn("_e", F.exp(F.col(score) - F.col("_m")))
    total = shifted.groupBy(by).agg(F.sum("_e").alias("_z"))
    return (shifted.join(total, by)
            .withColumn(out, F.col("_e") / F.col("_z"))
            .drop("_m", "_e", "_z"))


def reset_self_loops(edges: DataFrame, vertex_ids_df: DataFrame, src: str = "src",
                     dst: str = "dst", id_col: str = "id") -> DataFrame:
    """Remove every loop, then add exactly one loop per vertex."""
    kept = edges.where(F.col(src) != F.col(dst)).select(src, dst)
    loops = vertex_ids_df.select(F.col(id_col).alias(src), F.col(id_col).alias(dst))
    return kept.unionByName(loops)
