"""Meter readings kept as cells of a wide-column store."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from affinis.functions.binary import big_endian_double
from affinis.sources.tables import read_table


def _newest(family: str, qualifier: str) -> Column:
    """Value of a row's newest version of one cell."""
    cell = F.when((F.col("family") == family) & (F.col("qualifier") == qualifier), F.struct("version", "value"))
    return F.max(cell)["value"]


def meter_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """One typed row per row key: both meter values and the site, from the newest version of each cell.

    A value is null if its cell is missing, null or not 8 bytes long.  An older version never
    stands in for a newer one that can't be read.
    """
    rows = read_table(spark, data_dir, "meter_cells").groupBy("row_key").agg(
        _newest("DATA", "meterID-1").alias("first"), _newest("DATA", "meterID-2").alias("second"),
        _newest("META", "site").alias("site"))
    return rows.select("row_key", big_endian_double(F.col("first")).alias("meter_1"),
                       big_endian_double(F.col("second")).alias("meter_2"), F.col("site").cast("string").alias("site"))
