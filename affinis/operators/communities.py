"""Communities of a graph by greedy modularity (the Louvain method), a few joins and sums a round."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from affinis.session import cut_lineage, run_folder

#: Rounds in which vertices may change places before communities are merged into vertices.
ROUNDS = 12
#: A level ends once fewer than this share of its vertices move, and the search once modularity gains less.
STILL, MIN_GAIN = 0.005, 1e-4


def _written(df: DataFrame) -> DataFrame:
    """The rows, read back from a folder of their own.

    A checkpoint would hand on what the optimiser knows about its columns, which doubles with every turn.
    """
    folder = run_folder(df.sparkSession, "communities")
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def modularity(edges: DataFrame, places: DataFrame) -> float:
    """Modularity of ``places(id, community)`` over ``edges(src, dst, weight)``, which hold both directions."""
    inside = (edges.join(places.select(F.col("id").alias("src"), F.col("community").alias("a")), "src")
              .join(places.select(F.col("id").alias("dst"), F.col("community").alias("b")), "dst")
              .groupBy("a").agg(F.sum("weight").alias("degree"), F.sum(F.when(F.col("a") == F.col("b"), F.col("weight")).otherwise(0)).alias("inner")))
    total, inner, squares = inside.agg(F.sum("degree"), F.sum("inner"), F.sum(F.col("degree").cast("double") ** 2)).first()
    return inner / total - squares / float(total) ** 2 if total else 0.0


def _move(edges: DataFrame, places: DataFrame, total: float, turn: int) -> DataFrame:
    """Let half of the vertices, chosen anew each turn, join the neighbouring community that gains most."""
    there = places.select(F.col("id").alias("dst"), "community")
    near = (edges.where("src <> dst").join(there, "dst").select(F.col("src").alias("id"), "community", "weight")
            .union(places.select("id", "community", F.lit(0).cast("long")))
            .groupBy("id", "community").agg(F.sum("weight").alias("links")))
    sizes = places.groupBy("community").agg(F.sum("degree").alias("size"))
    own = places.select("id", F.col("community").alias("own"), "degree")
    stays = F.col("community") == F.col("own")
    others = F.col("size") - F.when(stays, F.col("degree")).otherwise(0)
    judged = near.join(sizes, "community").join(own, "id").withColumn("gain", F.col("links") - F.col("degree") * others / total)
    best = judged.groupBy("id", "own", "degree").agg(
        F.max(F.struct("gain", (-F.col("community")).alias("at"))).alias("best"), F.max(F.when(stays, F.col("gain"))).alias("stay"))
    moves = (F.col("best.gain") > F.col("stay") + 1e-9) & (F.pmod(F.xxhash64("id", F.lit(turn)), F.lit(2)) == 0)
    return best.select("id", F.when(moves, -F.col("best.at")).otherwise(F.col("own")).alias("community"), "degree", moves.alias("moved"))


def communities(vertices: DataFrame, links: DataFrame, rounds: int = ROUNDS) -> DataFrame:
    """``(id, community)`` of every vertex ``id``; a community is named by its smallest id.

    ``links(a, b)`` are undirected; repeats, loops and links of unknown vertices don't count.  A vertex without
    links is alone.  Vertices move to the neighbouring community that raises modularity most; then communities become the
    vertices of a smaller graph, until nothing gains.  Only sums and counters reach the driver.
    """
    ids = cut_lineage(vertices.select("id").where("id IS NOT NULL").distinct())
    pairs = (links.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
             .join(ids.withColumnRenamed("id", "a"), "a", "left_semi").join(ids.withColumnRenamed("id", "b"), "b", "left_semi"))
    pairs = cut_lineage(pairs)
    edges = _written(pairs.select(F.col("a").alias("src"), F.col("b").alias("dst"), F.lit(1).cast("long").alias("weight"))
                        .union(pairs.select("b", "a", F.lit(1).cast("long"))))
    total = float(edges.count())
    found, reached, turn = ids.withColumn("community", F.col("id")), float("-inf"), 0
    while total:
        places = _written(edges.groupBy(F.col("src").alias("id")).agg(F.sum("weight").alias("degree"))
                             .select("id", F.col("id").alias("community"), "degree"))
        n = places.count()
        for _ in range(rounds):
            turn += 1
            places = _written(_move(edges, places, total, turn))
            if places.where("moved").count() <= STILL * n:
                break
        now = modularity(edges, places)
        if now < reached + MIN_GAIN:
            break
        reached = now
        step = places.select("id", F.col("community").alias("next"))
        found = _written(found.join(step.withColumnRenamed("id", "community"), "community", "left")
                            .select("id", F.coalesce("next", "community").alias("community")))
        edges = _written(edges.join(step.withColumnsRenamed({"id": "src", "next": "a"}), "src")
                            .join(step.withColumnsRenamed({"id": "dst", "next": "b"}), "dst")
                            .groupBy(F.col("a").alias("src"), F.col("b").alias("dst")).agg(F.sum("weight").alias("weight")))
    names = found.groupBy("community").agg(F.min("id").alias("name"))
    return found.join(names, "community").select("id", F.col("name").alias("community"))
