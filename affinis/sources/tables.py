"""Declared schemas of the workload's raw tables and a reader for them.

Reading with a declared schema keeps the scan free of schema inference, lets Catalyst push
filters and column pruning into the Parquet reader, and fails early if a feed changes type.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_F = T.StructField

FLOAT_VECTOR = T.ArrayType(T.FloatType())

SCHEMAS: dict[str, T.StructType] = {
    "ratings": T.StructType([
        _F("user_id", T.LongType()),
        _F("movie_id", T.LongType()),
        _F("rating", T.DoubleType()),
        _F("rated_at", T.LongType()),
        _F("ingested_at", T.TimestampType()),
        _F("channel", T.StringType()),
        _F("etl_date", T.DateType()),
    ]),
    "movies": T.StructType([
        _F("movie_id", T.LongType()),
        _F("title", T.StringType()),
        _F("genres", T.StringType()),
        _F("release_year", T.IntegerType()),
        _F("features", FLOAT_VECTOR),
    ]),
    "users": T.StructType([
        _F("user_id", T.LongType()),
        _F("username", T.StringType()),
        _F("country", T.StringType()),
        _F("signup_at", T.TimestampType()),
        _F("updated_at", T.TimestampType()),
        _F("features", FLOAT_VECTOR),
        _F("segment", T.IntegerType()),
        _F("etl_date", T.DateType()),
    ]),
    "follows": T.StructType([
        _F("src", T.LongType()),
        _F("dst", T.LongType()),
        _F("weight", T.IntegerType()),
        _F("followed_at", T.TimestampType()),
        _F("etl_date", T.DateType()),
    ]),
    "sample_lines": T.StructType([
        _F("line_no", T.LongType()),
        _F("line", T.StringType()),
    ]),
    "papers": T.StructType([
        _F("paper_id", T.LongType()),
        _F("features", FLOAT_VECTOR),
        _F("topic", T.IntegerType()),
        _F("in_train", T.BooleanType()),
    ]),
    "citations": T.StructType([
        _F("citing", T.LongType()),
        _F("cited", T.LongType()),
    ]),
    "meter_cells": T.StructType([
        _F("row_key", T.StringType()),
        _F("family", T.StringType()),
        _F("qualifier", T.StringType()),
        _F("version", T.LongType()),
        _F("value", T.BinaryType()),
    ]),
    "db_relations": T.StructType([
        _F("oid", T.LongType()),
        _F("relname", T.StringType()),
        _F("relkind", T.StringType()),
        _F("relfilenode", T.LongType()),
    ]),
    "db_attributes": T.StructType([
        _F("attrelid", T.LongType()),
        _F("attnum", T.IntegerType()),
        _F("attname", T.StringType()),
        _F("type", T.StringType()),
        _F("attnotnull", T.BooleanType()),
    ]),
    "db_comments": T.StructType([
        _F("objoid", T.LongType()),
        _F("objsubid", T.IntegerType()),
        _F("description", T.StringType()),
    ]),
    "embeddings": T.StructType([
        _F("vec_id", T.LongType()),
        _F("embedding", FLOAT_VECTOR),
        _F("label", T.IntegerType()),
    ]),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan one raw table of ``data_dir`` with its declared schema."""
    reader = spark.read
    schema = SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def read_parquet(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Scan a Parquet file or folder, optionally with a declared schema."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(path)
