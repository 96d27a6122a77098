"""Per-key ordered operators that stay balanced when one key holds a large share of the rows.

A plain ``Window.partitionBy(key)`` sends every row of a key to one task.  With power-law
activity a single user or hub can hold a third of a table.  Here all rows are range-partitioned
on ``(key, order...)``, so a large key spans as many tasks as it needs.  Rows are positioned within
their task, and keys that span several tasks are stitched by a table of their pieces.  That table
has fewer rows than there are tasks.

Range bounds are sampled anew each time a plan runs.  The partitioned rows are therefore
materialised once, and both the rows and the table of pieces are read from that copy.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from affinis.session import cut_lineage


def _cols(order: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order]


def _pieces(df: DataFrame, key: str, order: Sequence[str | Column]) -> DataFrame:
    """The rows in range partitions, each labelled with its partition in ``_task``."""
    num = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return cut_lineage(df.repartitionByRange(num, F.col(key), *_cols(order))
                       .withColumn("_task", F.spark_partition_id()))


def _stitch(local: DataFrame, pieces: DataFrame, key: str, carried: str) -> DataFrame:
    """Attach ``carried`` to the rows of the pieces that have it, null to all others."""
    side = pieces.select(F.col(key).alias("_k"), F.col("_task").alias("_t"), carried)
    return (local.join(F.broadcast(side), F.col(key).eqNullSafe(F.col("_k"))
                       & (F.col("_task") == F.col("_t")), "left").drop("_k", "_t"))


def running_total(df: DataFrame, key: str, order: Sequence[str | Column], value: str,
                  out: str) -> DataFrame:
    """Attach ``out``, the sum of ``value`` over rows of the same ``key`` up to this row."""
    rows = _pieces(df, key, order)
    within = (Window.partitionBy(key, "_task").orderBy(*_cols(order))
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    earlier = (Window.partitionBy(key).orderBy("_task")
               .rowsBetween(Window.unboundedPreceding, -1))
    pieces = (rows.groupBy(key, "_task").agg(F.sum(value).alias("_sum"))
              .withColumn("_before", F.sum("_sum").over(earlier)).where("_before is not null"))
    total = F.coalesce(F.col("_local") + F.col("_before"), F.col("_local"), F.col("_before"))
    return (_stitch(rows.withColumn("_local", F.sum(value).over(within)), pieces, key, "_before")
            .withColumn(out, total).drop("_task", "_local", "_before"))


def latest_value(df: DataFrame, key: str, order: Sequence[str | Column], value: str, out: str) -> DataFrame:
    """Attach ``out``, the ``value`` of the last row of the same ``key`` up to this one where it isn't null."""
    rows = _pieces(df, key, order)
    within = (Window.partitionBy(key, "_task").orderBy(*_cols(order))
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    earlier = Window.partitionBy(key).orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    filled = rows.withColumn("_local", F.last(value, ignorenulls=True).over(within))
    last = F.row_number().over(Window.partitionBy(key, "_task").orderBy(*[F.desc_nulls_last(c) for c in order]))
    pieces = (filled.withColumn("_n", last).where("_n = 1")
              .withColumn("_before", F.last("_local", ignorenulls=True).over(earlier)).where("_before is not null"))
    return (_stitch(filled, pieces, key, "_before")
            .withColumn(out, F.coalesce("_local", "_before")).drop("_task", "_local", "_before"))


def with_position(df: DataFrame, key: str, order: Sequence[str | Column], pos: str = "pos") -> DataFrame:
    """Attach ``pos``, the 0-based rank of each row within ``key`` under ``order``.

    ``order`` must be a total order within a key for the result to be deterministic.
    """
    counted = running_total(df.withColumn("_one", F.lit(1)), key, order, "_one", pos)
    return counted.withColumn(pos, F.col(pos) - 1).drop("_one")


def next_in_order(df: DataFrame, key: str, order: Sequence[str | Column], value: str,
                  next_name: str) -> DataFrame:
    """Attach the ``value`` of the following row within the same ``key`` (null for the last).

    Ties in ``order`` are broken arbitrarily; callers that need a fixed result pass a total order.
    """
    rows = _pieces(df, key, order)
    within = Window.partitionBy(key, "_task").orderBy(*_cols(order))
    local = (rows.withColumn("_in_task", F.lead(F.struct(value)).over(within)))
    firsts = rows.withColumn("_n", F.row_number().over(within)).where("_n = 1")
    pieces = firsts.withColumn("_over_tasks", F.lead(F.struct(value)).over(
        Window.partitionBy(key).orderBy("_task"))).where("_over_tasks is not null")
    following = F.coalesce(F.col("_in_task"), F.col("_over_tasks"))
    return (_stitch(local, pieces, key, "_over_tasks")
            .withColumn(next_name, following.getField(value)).drop("_task", "_in_task", "_over_tasks"))


def global_position(df: DataFrame, order: Sequence[str | Column], out: str = "position") -> DataFrame:
    """1-based position of every row under a total ``order``, without a single-task sort."""
    ranked = with_position(df.withColumn("_all", F.lit(0)), "_all", order, out)
    return ranked.withColumn(out, F.col(out) + 1).drop("_all")


def global_running_total(df: DataFrame, order: Sequence[str | Column], value: str,
                         out: str) -> DataFrame:
    """Inclusive running sum of ``value`` over all rows under a total ``order``, distributed."""
    return running_total(df.withColumn("_all", F.lit(0)), "_all", order, value, out).drop("_all")
