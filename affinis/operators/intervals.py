"""Weighted choice as an interval lookup, distributed by buckets.

Items of one key get consecutive half-open intervals ``[lo, hi)`` of length equal to their
weight; a draw ``t`` in ``[0, total)`` picks the interval containing it.  A range join would
compare every draw with every item of its key, so each interval is also cut into buckets of
width ``total / n`` (n = items of the key): a draw then meets only the one or two intervals
of its bucket in an equi-join on ``(key, bucket)``.  A heavy item spans many buckets, so a
hub key spreads over many join keys instead of landing in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from affinis.operators.ordering import running_total

# Largest double below 1; keeps u * total strictly below total after rounding.
_BELOW_ONE = 1.0 - 2.0 ** -52


def key_struct(cols: Sequence[str]) -> Column:
    return F.struct(*[F.col(c) for c in cols])


def choice_stats(weighted: DataFrame, key: Sequence[str], weight: str) -> DataFrame:
    """Per key: ``(key..., _total, _width)``, the weight total and the bucket width."""
    return (weighted.where(F.col(weight) > 0).groupBy(*key)
            .agg(F.sum(F.col(weight).cast("double")).alias("_total"),
                 F.count(F.lit(1)).alias("_n"))
            .select(*key, "_total", (F.col("_total") / F.col("_n")).alias("_width")))


def interval_table(weighted: DataFrame, key: Sequence[str], item: str, weight: str,
                   order: Sequence[str] | None = None) -> DataFrame:
    """Bucketed intervals: ``(k, _b, _lo, _hi, <item and other columns>)``.

    ``k`` is the struct of the key columns.  Items are laid out in ``order`` (default: the
    item) so the table is deterministic.  Zero or negative weights get no interval.
    """
    e = weighted.where(F.col(weight) > 0).withColumn("k", key_struct(key)).withColumn(
        "_w", F.col(weight).cast("double"))
    cum = running_total(e, "k", list(order or [item]), "_w", "_hi")
    stats = choice_stats(weighted, key, weight).withColumn("k", key_struct(key)).select(
        "k", "_width")
    rows = cum.join(stats, "k").withColumn("_lo", F.col("_hi") - F.col("_w"))
    first = F.floor(F.col("_lo") / F.col("_width"))
    last = F.floor(F.col("_hi") / F.col("_width"))
    return (rows.withColumn("_b", F.explode(F.sequence(first, F.greatest(first, last))))
            .drop("_w", "_width"))


def draw_point(u: Column, total: str = "_total") -> Column:
    """``u * total`` clamped strictly below ``total``."""
    return F.least(u * F.col(total), F.col(total) * F.lit(_BELOW_ONE))


def bucket_of(t: Column, width: str = "_width") -> Column:
    return F.floor(t / F.col(width))


def lookup(draws: DataFrame, intervals: DataFrame, t: str = "_t") -> DataFrame:
    """Join draws ``(k, _t, _width, ...)`` with their interval: equi-join on key and bucket,
    with the interval bounds as the residual condition (exactly one match per draw)."""
    d = draws.withColumn("_db", bucket_of(F.col(t)))
    iv = intervals.withColumnRenamed("k", "_ik")
    cond = ((d["k"] == iv["_ik"]) & (d["_db"] == iv["_b"])
            & (iv["_lo"] <= d[t]) & (d[t] < iv["_hi"]))
    return d.join(iv, cond).drop("_ik", "_db", "_b", "_lo", "_hi")
