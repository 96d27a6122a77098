"""Iterative and join-heavy graph algorithms: PageRank, weakly connected components and
triangle counts, each a driver loop of DataFrame jobs over an edge table.

Iteration state is persisted each round and cut with a reliable checkpoint every few rounds,
so plans stay small and a lost executor recomputes at most the rounds since the last cut.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from affinis.operators.graph import vertex_ids
from affinis.session import cut_lineage



class IterationLimitError(RuntimeError):
    """Raised when an iterative algorithm reaches its round cap without converging."""


def _next_state(df: DataFrame, metric=None, keep: tuple[str, ...] | None = None):
    """Checkpoint a round's state in the shared folder, returning it and an optional metric.

    Each round reads the previous state more than once, so without a cut every round would
    double the plan; a reliable checkpoint per round keeps the plan one round deep and lets a
    lost executor recompute only the current round.  ``metric`` (an aggregate column) is
    observed during the same job, so convergence costs no extra pass.
    """
    if metric is None:
        return cut_lineage(df if keep is None else df.select(*keep)), None
    obs = Observation()
    observed = df.observe(obs, metric.alias("m"))
    state = cut_lineage(observed if keep is None else observed.select(*keep))
    return state, obs.get.get("m")


def edge_shares(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """``(src, dst, share)`` where share = number of parallel edges / out-degree of src."""
    mult = edges.groupBy(F.col(src).alias("src"), F.col(dst).alias("dst")).agg(
        F.count(F.lit(1)).alias("_m"))
    out = edges.groupBy(F.col(src).alias("src")).agg(F.count(F.lit(1)).alias("_out"))
    return mult.join(out, "src").select("src", "dst", (F.col("_m") / F.col("_out")).alias("share"))


def _kept_shares(edges: DataFrame, vertices: DataFrame) -> DataFrame:
    """The shares dealt by source and sorted, kept on the executors, so that no round moves or sorts them again.

    Each vertex also has a row to itself with share 0, which carries its former rank and keeps it without incoming edges.
    """
    rows = edge_shares(edges).unionByName(vertices.select(F.col("id").alias("src"), F.col("id").alias("dst"), F.lit(0.0).alias("share")))
    parts = int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return cut_lineage(rows).repartition(parts, "src").sortWithinPartitions("src").persist(StorageLevel.MEMORY_AND_DISK)


def _rank_step(shares: DataFrame, ranks: DataFrame, base: float, damping: float) -> DataFrame:
    """One synchronous round: ``rank'(v) = base + damping * sum share(u,v) * rank(u)``.

    Rank sent to a vertex without outgoing edges is lost, as in the classic formulation.
    """
    return (shares.join(ranks.select(F.col("id").alias("src"), "rank"), "src")
            .groupBy(F.col("dst").alias("id"))
            .agg((F.lit(base) + F.lit(damping) * F.sum(F.col("share") * F.col("rank"))).alias("rank"),
                 F.max(F.when(F.col("share") == 0, F.col("rank"))).alias("prev")))


def pagerank_fixed(edges: DataFrame, damping: float = 0.85, iterations: int = 5) -> DataFrame:
    """Damped PageRank from ``1/N`` for a fixed number of rounds: ``(id, rank)``.

    ``rank'(v) = (1 - d)/N + d * sum over edges u->v of rank(u)/out(u)``; parallel edges and
    loops count, and rank reaching a sink is lost, so ranks may sum to less than 1.
    """
    vertices = cut_lineage(vertex_ids(edges))
    n = vertices.count()
    shares = _kept_shares(edges, vertices)
    ranks = vertices.select("id", F.lit(1.0 / max(n, 1)).alias("rank"))
    for _ in range(iterations):
        nxt = _rank_step(shares, ranks, (1.0 - damping) / max(n, 1), damping).select("id", "rank")
        ranks, _ = _next_state(nxt)
    shares.unpersist()
    return ranks


def pagerank_converged(edges: DataFrame, tol: float = 1e-4, reset: float = 0.15,
                       max_iterations: int = 500) -> DataFrame:
    """Fixed point of ``r(v) = reset + (1 - reset) * sum r(u)/out(u)`` scaled to sum to N.

    Rounds stop when no rank changes by more than ``tol``; the largest change is one small
    aggregate over the persisted state per round.
    """
    vertices = cut_lineage(vertex_ids(edges))
    n = vertices.count()
    shares = _kept_shares(edges, vertices)
    ranks = vertices.select("id", F.lit(1.0).alias("rank"))
    for _ in range(max_iterations):
        step = _rank_step(shares, ranks, reset, 1.0 - reset)
        nxt, change = _next_state(step, F.max(F.abs(F.col("rank") - F.col("prev"))),
                                  keep=("id", "rank"))
        ranks = nxt
        if change is None or change <= tol:
            shares.unpersist()
            total = ranks.agg(F.sum("rank")).first()[0] or 0.0
            factor = n / total if total else 0.0
            return ranks.select("id", (F.col("rank") * F.lit(factor)).alias("rank"))
    raise IterationLimitError(f"PageRank did not converge within {max_iterations} rounds")


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst",
                         max_rounds: int = 200) -> DataFrame:
    """Weakly connected components: ``(id, component)`` with the smallest id of each component.

    Alternating large-star and small-star rounds (Kiveris et al., 2014) over the distinct
    undirected edges; they converge in O(log^2 n) rounds where label propagation needs as
    many rounds as the graph's diameter.  Every endpoint gets a label, loops included.
    """
    vertices = cut_lineage(vertex_ids(edges, src, dst))
    e = (edges.where(F.col(src) != F.col(dst))
         .select(F.least(src, dst).alias("lo"), F.greatest(src, dst).alias("hi"))
         .distinct())
    e = cut_lineage(e)
    for _ in range(max_rounds):
        nxt, _ = _next_state(_small_star(_large_star(e)))
        changed = _edge_set_difference(nxt, e)
        e = nxt
        if changed == 0:
            labels = e.groupBy(F.col("hi").alias("id")).agg(F.min("lo").alias("component"))
            return (vertices.join(labels, "id", "left")
                    .select("id", F.coalesce(F.col("component"), F.col("id")).alias("component")))
    raise IterationLimitError(f"components did not converge within {max_rounds} rounds")


def _edge_set_difference(a: DataFrame, b: DataFrame) -> int:
    """Number of edges in exactly one of the two (distinct) edge sets."""
    x = a.withColumn("_a", F.lit(1))
    y = b.withColumn("_b", F.lit(1))
    return (x.join(y, ["lo", "hi"], "full_outer")
            .where(F.col("_a").isNull() | F.col("_b").isNull())
            .count())


def _large_star(e: DataFrame) -> DataFrame:
    """Connect every larger neighbour of u to the smallest vertex of u's neighbourhood."""
    both = (e.select(F.col("lo").alias("u"), F.col("hi").alias("v"))
            .union(e.select(F.col("hi").alias("u"), F.col("lo").alias("v"))))
    m = both.groupBy("u").agg(F.min("v").alias("_m"))
    m = m.select("u", F.least(F.col("u"), F.col("_m")).alias("m"))
    return (both.where(F.col("v") > F.col("u")).join(m, "u")
            .select(F.col("m").alias("lo"), F.col("v").alias("hi"))
            .distinct())


def _small_star(e: DataFrame) -> DataFrame:
    """Connect u and its smaller neighbours to the smallest of them."""
    m = e.groupBy("hi").agg(F.min("lo").alias("m"))
    joined = e.join(m, "hi")
    to_lo = joined.where(F.col("lo") != F.col("m")).select(F.col("m").alias("lo"), F.col("lo").alias("hi"))
    to_self = m.select(F.col("m").alias("lo"), F.col("hi"))
    return to_lo.union(to_self).distinct()


def triangle_counts(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Triangles through every endpoint (zeros included); direction, repeats and loops ignored.

    Edges are oriented from the endpoint of lower (degree, id) to the higher one; each
    triangle is then found exactly once as a path u->v->w closed by an edge u->w.  Orienting
    by degree bounds every vertex's out-list by sqrt(2m), so a hub's huge in-list is only
    joined with its short out-list, and the total work is O(m^1.5).
    """
    vertices = vertex_ids(edges, src, dst)
    pairs = (edges.where(F.col(src) != F.col(dst))
             .select(F.least(src, dst).alias("a"), F.greatest(src, dst).alias("b"))
             .distinct())
    pairs = cut_lineage(pairs)
    deg = (pairs.select(F.col("a").alias("id")).union(pairs.select(F.col("b").alias("id")))
           .groupBy("id").agg(F.count(F.lit(1)).alias("d")))
    da = deg.select(F.col("id").alias("a"), F.col("d").alias("da"))
    db = deg.select(F.col("id").alias("b"), F.col("d").alias("db"))
    ranked = pairs.join(da, "a").join(db, "b")
    a_first = (F.col("da") < F.col("db")) | ((F.col("da") == F.col("db")) & (F.col("a") < F.col("b")))
    oriented = cut_lineage(ranked.select(
        F.when(a_first, F.col("a")).otherwise(F.col("b")).alias("u"),
        F.when(a_first, F.col("b")).otherwise(F.col("a")).alias("v")))
    first = oriented.select(F.col("u"), F.col("v"))
    second = oriented.select(F.col("u").alias("v"), F.col("v").alias("w"))
    closing = oriented.select(F.col("u"), F.col("v").alias("w"))
    found = first.join(second, "v").join(closing, ["u", "w"], "left_semi")
    corners = found.select(F.explode(F.array("u", "v", "w")).alias("id"))
    counts = corners.groupBy("id").agg(F.count(F.lit(1)).alias("triangles"))
    return (vertices.join(counts, "id", "left")
            .select("id", F.coalesce(F.col("triangles"), F.lit(0)).cast("long").alias("triangles")))
