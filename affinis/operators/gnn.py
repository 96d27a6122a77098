"""Graph neural network layers expressed as joins and aggregations.

A layer is message passing: each edge carries a (weighted) copy of its source's vector to its
target, and the target sums what it receives.  Vector sums are done element-wise with a
partial aggregate on ``(target, position)``, so a hub that receives millions of messages is
reduced map-side like any count; only ``dim`` rows per target reach the final reassembly.
Layers with weights are in :mod:`affinis.operators.gnn_training`.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from affinis.functions import vectors as vec
from affinis.operators import graph as g


def sum_vectors(df: DataFrame, key: str | Sequence[str], vector: str | Column,
                out: str = "h") -> DataFrame:
    """Element-wise sum of ``vector`` per ``key`` (double array), skew-safe."""
    keys = [key] if isinstance(key, str) else list(key)
    v = F.col(vector) if isinstance(vector, str) else vector
    parts = (df.select(*keys, F.posexplode(v).alias("_pos", "_x"))
             .groupBy(*keys, "_pos").agg(F.sum(F.col("_x").cast("double")).alias("_x")))
    return (parts.groupBy(*keys)
            .agg(F.array_sort(F.collect_list(F.struct("_pos", "_x"))).alias("_parts"))
            .select(*keys, F.transform("_parts", lambda p: p["_x"]).alias(out)))


def degree_normalised_conv(edges: DataFrame, nodes: DataFrame, id_col: str, feature: str,
                           src: str = "src", dst: str = "dst", out: str = "h") -> DataFrame:
    """``h_v = sum over u->v of x_u / sqrt(out(u) * in(v))``; zeros for a node without
    incoming edges.  ``nodes`` holds ``(id_col, feature)``."""
    outd = edges.groupBy(F.col(src).alias("_u")).agg(F.count(F.lit(1)).alias("_out"))
    ind = edges.groupBy(F.col(dst).alias("_v")).agg(F.count(F.lit(1)).alias("_in"))
    x = nodes.select(F.col(id_col).alias("_u"), F.col(feature).alias("_x"))
    e = (edges.select(F.col(src).alias("_u"), F.col(dst).alias("_v"))
         .join(outd, "_u").join(ind, "_v").join(x, "_u"))
    msg = vec.scale("_x", 1.0 / F.sqrt(F.col("_out") * F.col("_in")))
    agg = sum_vectors(e.select("_v", msg.alias("_m")), "_v", "_m", "_h")
    return (nodes.join(agg, nodes[id_col] == agg["_v"], "left")
            .select(id_col, F.coalesce("_h", F.transform(feature, lambda _: F.lit(0.0)))
                    .alias(out)))


def attention_aggregate(edges: DataFrame, nodes: DataFrame, id_col: str, z: str,
                        score: Column, src: str = "src", dst: str = "dst",
                        out: str = "h") -> DataFrame:
    """``h_v = sum over u->v of alpha_uv * z_u`` with ``alpha`` the softmax of ``score`` over
    the edges into ``v``.  ``score`` may use ``z_src`` and ``z_dst`` (the two endpoint
    vectors).  Nodes without incoming edges get no row."""
    zs = nodes.select(F.col(id_col).alias("_u"), F.col(z).alias("z_src"))
    zd = nodes.select(F.col(id_col).alias("_v"), F.col(z).alias("z_dst"))
    e = (edges.select(F.col(src).alias("_u"), F.col(dst).alias("_v"))
         .join(zs, "_u").join(zd, "_v").withColumn("_score", score))
    weighted = g.edge_softmax(e, "_score", "_v", "_alpha")
    msg = vec.scale("z_src", F.col("_alpha"))
    agg = sum_vectors(weighted.select("_v", msg.alias("_m")), "_v", "_m", out)
    return agg.withColumnRenamed("_v", id_col)


def leaky_relu_scalar(x: Column, slope: float) -> Column:
    return F.when(x > 0, x).otherwise(F.lit(slope) * x)


def vector_sum(a: str | Column) -> Column:
    a = F.col(a) if isinstance(a, str) else a
    return F.aggregate(a, F.lit(0.0), lambda acc, x: acc + x.cast("double"))


def formula_weights(rows: int, cols: int, salt: int) -> np.ndarray:
    """Deterministic stand-in weights ``sin(salt + 0.37 i + 0.11 j) / sqrt(rows)``."""
    i = np.arange(rows)[:, None]
    j = np.arange(cols)[None, :]
    return np.sin(salt + 0.37 * i + 0.11 * j) / np.sqrt(rows)
