"""Research areas of the citation graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from affinis.operators.communities import communities
from affinis.sources.tables import read_table


def citation_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of papers that cite each other far more than the rest: ``(paper_id, community)``."""
    papers = read_table(spark, data_dir, "papers").select(F.col("paper_id").alias("id"))
    links = read_table(spark, data_dir, "citations").select(F.col("citing").alias("a"), F.col("cited").alias("b"))
    return communities(papers, links).withColumnRenamed("id", "paper_id")
