"""Writes to partitioned catalog tables."""

import pytest
from pyspark.errors import AnalysisException

from affinis.session import run_database
from affinis.sources import catalog


def test_positional_insert_adds_rows_and_partitions(spark):
    name = f"{run_database(spark, 'test')}.visits"
    first = spark.createDataFrame([(1, "a", 10), (1, "a", 10), (2, None, 11)], "visitor int, place string, day int")
    catalog.save_partitioned(first, name, ["place", "day"])
    more = spark.createDataFrame([(3, "a", 10), (4, "b", 12)], "x int, y string, z int")
    catalog.insert_by_position(more, name)
    rows = sorted((tuple(r) for r in spark.table(name).collect()), key=repr)
    assert rows == [(1, "a", 10), (1, "a", 10), (2, None, 11), (3, "a", 10), (4, "b", 12)]


def test_positional_insert_needs_the_table(spark):
    with pytest.raises(AnalysisException):
        catalog.insert_by_position(spark.range(2).toDF("x"), f"{run_database(spark, 'test')}.absent")
