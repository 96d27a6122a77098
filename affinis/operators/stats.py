"""Descriptive statistics over whole tables: profiles, box plots, kernel densities and VIF.

Every statistic is one or two aggregations over the data; only results with a size fixed by
the number of columns (a Gram matrix, one row per column) reach the driver.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def profile(df: DataFrame) -> DataFrame:
    """One row per column: position, name, simple type name, non-null count and row count.

    All counts come from a single aggregation; NaN counts as a value, not as missing.
    """
    fields = df.schema.fields
    aggs = [F.count(F.lit(1)).alias("_rows")] + [
        F.count(F.col(f"`{f.name}`")).alias(f"_nn{i}") for i, f in enumerate(fields)]
    counted = df.agg(*aggs)
    entries = F.array(*[
        F.struct(F.lit(i + 1).alias("position"), F.lit(f.name).alias("column_name"),
                 F.lit(f.dataType.simpleString()).alias("data_type"),
                 F.col(f"_nn{i}").alias("non_null"))
        for i, f in enumerate(fields)])
    return (counted.select(F.explode(entries).alias("e"), F.col("_rows").alias("rows"))
            .select("e.position", "e.column_name", "e.data_type", "e.non_null", "rows"))


def _null_safe_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    r = right.withColumnRenamed(key, "_rk")
    return left.join(r, left[key].eqNullSafe(r["_rk"])).drop("_rk")


def box_stats(df: DataFrame, by: str, value: str) -> DataFrame:
    """Quartiles (linear interpolation), whiskers within 1.5 IQR and outlier count per group.

    The exact ``percentile`` aggregate keeps one counter per distinct value, so it is cheap
    for discrete measures such as ratings.  A second pass over the values, joined to the
    per-group quartiles, finds the whiskers and counts the outliers.  A null group is a group.
    """
    quart = (df.groupBy(by)
             .agg(F.count(F.lit(1)).alias("n"),
                  F.percentile(value, [0.25, 0.5, 0.75]).alias("_q"))
             .select(by, "n", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"),
                     F.col("_q")[2].alias("q3")))
    bounds = quart.withColumn("_iqr", F.col("q3") - F.col("q1")).select(
        by, (F.col("q1") - 1.5 * F.col("_iqr")).alias("_lo"),
        (F.col("q3") + 1.5 * F.col("_iqr")).alias("_hi"))
    v = F.col(value)
    whiskers = (_null_safe_join(df.select(by, value), bounds, by)
                .groupBy(by)
                .agg(F.min(F.when(v >= F.col("_lo"), v)).alias("lo_whisker"),
                     F.max(F.when(v <= F.col("_hi"), v)).alias("hi_whisker"),
                     F.sum(F.when((v < F.col("_lo")) | (v > F.col("_hi")), 1).otherwise(0))
                     .cast("long").alias("outliers")))
    return (_null_safe_join(quart, whiskers, by)
            .select(by, "n", "q1", "median", "q3", "lo_whisker", "hi_whisker", "outliers"))


def kernel_density(df: DataFrame, by: str, value: str, lo: float = 0.0, hi: float = 6.0,
                   steps_per_unit: int = 10) -> DataFrame:
    """Gaussian KDE per group on the grid ``lo, lo + 1/steps .. hi``; bandwidth ``s * n^(-1/5)``.

    Values are first counted per distinct (group, value), so the kernel is evaluated once per
    distinct value and grid point rather than once per row.  Groups with fewer than two values
    or no spread are left out.
    """
    counts = df.groupBy(by, value).agg(F.count(F.lit(1)).alias("_c"))
    stats = (df.groupBy(by)
             .agg(F.count(F.lit(1)).alias("_n"), F.stddev_samp(value).alias("_s"))
             .where((F.col("_n") >= 2) & (F.col("_s") > 0))
             .withColumn("_h", F.col("_s") * F.pow(F.col("_n"), -0.2)))
    first = int(round(lo * steps_per_unit))
    last = int(round(hi * steps_per_unit))
    grid = (F.col("_i") / F.lit(float(steps_per_unit)))
    joined = _null_safe_join(counts, stats, by)
    expanded = (joined.withColumn("_i", F.explode(F.sequence(F.lit(first), F.lit(last))))
                .withColumn("grid", grid))
    z = (F.col("grid") - F.col(value)) / F.col("_h")
    kernel = F.col("_c") * F.exp(-(z * z) / 2)
    norm = F.col("_n") * F.col("_h") * F.lit(math.sqrt(2 * math.pi))
    return (expanded.groupBy(by, "grid", "_n", "_h")
            .agg(F.sum(kernel).alias("_k"))
            .select(by, "grid", (F.col("_k") / norm).alias("density")))


def gram_matrix(df: DataFrame, cols: Sequence[str], center: bool = False) -> np.ndarray:
    """Sums of products of every column pair (one aggregation; k*(k+1)/2 sums reach the driver)."""
    k = len(cols)
    src = df
    if center:
        means = df.agg(*[F.avg(c).alias(c) for c in cols]).first()
        src = df.select(*[(F.col(c) - F.lit(means[c])).alias(c) for c in cols])
    aggs = []
    for i in range(k):
        for j in range(i, k):
            aggs.append(F.sum(F.col(cols[i]).cast("double") * F.col(cols[j]).cast("double"))
                        .alias(f"g_{i}_{j}"))
    row = src.agg(*aggs).first()
    g = np.zeros((k, k))
    for i in range(k):
        for j in range(i, k):
            val = row[f"g_{i}_{j}"]
            g[i, j] = g[j, i] = 0.0 if val is None else float(val)
    return g


def vif_from_gram(g: np.ndarray, tol: float = 1e-10) -> list[float]:
    """VIF of each column from its Gram matrix, ``g_ii / (g_ii - g_io pinv(G_oo) g_oi)``.

    This is ``1 / (1 - R^2)`` of the no-intercept regression of column i on the others and
    equals ``G_ii * inv(G)_ii`` when G is invertible.  A column that the others explain
    exactly (G singular) gets +inf.
    """
    k = g.shape[0]
    if k == 1:
        return [1.0]
    out = []
    for i in range(k):
        others = [j for j in range(k) if j != i]
        g_oo = g[np.ix_(others, others)]
        g_io = g[i, others]
        explained = float(g_io @ np.linalg.pinv(g_oo) @ g_io)
        resid = g[i, i] - explained
        out.append(math.inf if resid <= tol * max(g[i, i], 1.0) else float(g[i, i] / resid))
    return out


def vif_scores(df: DataFrame, cols: Sequence[str], center: bool = False) -> list[float]:
    return vif_from_gram(gram_matrix(df, cols, center))


def vif_select(g: np.ndarray, names: Sequence[str], threshold: float = 10.0):
    """Drop the highest-VIF column while it is strictly above ``threshold``.

    Works on sub-matrices of one Gram matrix, so the data is scanned once.  Returns one entry
    per column: (kept, drop_order or None, vif when dropped or final vif).
    """
    remaining = list(range(len(names)))
    result: dict[int, tuple[bool, int | None, float]] = {}
    order = 0
    while True:
        sub = g[np.ix_(remaining, remaining)]
        scores = vif_from_gram(sub)
        best = max(range(len(remaining)), key=lambda i: (scores[i], -i))
        if len(remaining) > 1 and scores[best] > threshold:
            order += 1
            result[remaining[best]] = (False, order, scores[best])
            remaining.pop(best)
            continue
        for i, col in enumerate(remaining):
            result[col] = (True, None, scores[i])
        return [result[i] for i in range(len(names))]


VIF_SCHEMA = T.StructType([
    T.StructField("position", T.IntegerType()),
    T.StructField("column_name", T.StringType()),
    T.StructField("vif", T.DoubleType()),
])

VIF_SELECT_SCHEMA = T.StructType([
    T.StructField("position", T.IntegerType()),
    T.StructField("column_name", T.StringType()),
    T.StructField("kept", T.BooleanType()),
    T.StructField("drop_order", T.IntegerType()),
    T.StructField("vif", T.DoubleType()),
])


def not_nan(col: str) -> Column:
    return ~F.isnan(F.col(col))
