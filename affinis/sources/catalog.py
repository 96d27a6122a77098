"""Catalog-table sinks: create, replace, partition, static-partition overwrite and positional insert.

These are thin, named uses of the DataFrameWriter and Spark SQL so that jobs state their
write semantics explicitly (which mode, which partition columns, by name or by position).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def save_table(df: DataFrame, name: str, mode: str = "overwrite") -> None:
    """Create or replace (``overwrite``), append to, or leave alone (``ignore``) a table."""
    df.write.mode(mode).format("parquet").saveAsTable(name)


def _by_partition(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """The rows dealt to tasks by ranges of the partition columns and, within one partition, of a row hash.

    Small partitions are written by one task each, and a large one by as many as its share of the
    rows asks for.
    """
    num = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartitionByRange(num, *by, F.xxhash64(*df.columns))


def save_partitioned(df: DataFrame, name: str, by: Sequence[str], mode: str = "overwrite") -> None:
    """Save as a table partitioned by ``by``; the partition columns end the table's schema."""
    ordered = df.select(*[c for c in df.columns if c not in by], *by)
    _by_partition(ordered, by).write.mode(mode).format("parquet").partitionBy(*by).saveAsTable(name)


def _sql_literal(v) -> str:
    if v is None:
        raise ValueError("a static partition value cannot be null")
    if isinstance(v, (int, float)):
        return str(v)
    return "'" + str(v).replace("'", "''") + "'"


def overwrite_partition(spark: SparkSession, df: DataFrame, name: str,
                        spec: Mapping[str, object], date_columns: Sequence[str] = ()) -> None:
    """Replace exactly one static partition of ``name`` with the rows of ``df``.

    ``df`` holds the non-partition columns in table order (its select list omits the
    partition columns).  Other partitions are untouched: a static-partition ``INSERT
    OVERWRITE`` only rewrites the named partition.
    """
    view = f"_affinis_rows_{abs(hash((name, tuple(spec.items())))) % 10**9}"
    df.createOrReplaceTempView(view)
    parts = ", ".join(
        f"{k} = DATE {_sql_literal(str(v))}" if k in date_columns else f"{k} = {_sql_literal(v)}"
        for k, v in spec.items())
    cols = ", ".join(f"`{c}`" for c in df.columns)
    spark.sql(f"INSERT OVERWRITE TABLE {name} PARTITION ({parts}) SELECT {cols} FROM {view}")
    spark.catalog.dropTempView(view)


def insert_by_position(df: DataFrame, name: str) -> None:
    """Append ``df`` to an existing table, matching columns by position (partition columns
    last); partitions are created as needed.  Fails when the table does not exist."""
    partitions = sum(c.isPartition for c in df.sparkSession.catalog.listColumns(name))
    rows = _by_partition(df, df.columns[-partitions:]) if partitions else df
    rows.write.insertInto(name, overwrite=False)
