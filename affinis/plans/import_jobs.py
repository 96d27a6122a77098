"""Loading of graphs and rating logs kept as plain text.

Malformed lines are written with a reason to a Parquet folder, so nothing is lost unnoticed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from affinis.session import run_folder
from affinis.sources import files

RATING_FIELDS = {"user_id": "long", "movie_id": "long", "rating": "double", "rated_at": "long"}


def import_edge_list(spark: SparkSession, path: str, rejected_path: str | None = None) -> DataFrame:
    """Weighted edges of the edge-list files at ``path``."""
    edges, rejected = files.read_edge_list(spark, path)
    files.write_parquet(rejected, rejected_path or run_folder(spark, "rejected-edges"))
    return edges


def import_ratings(spark: SparkSession, path: str, rejected_path: str | None = None) -> DataFrame:
    """Ratings of text files at ``path`` with '::' between the fields."""
    ratings, rejected = files.read_delimited(spark, path, "::", RATING_FIELDS)
    files.write_parquet(rejected, rejected_path or run_folder(spark, "rejected-ratings"))
    return ratings
