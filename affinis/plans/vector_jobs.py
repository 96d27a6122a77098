"""Jobs over the stored embedding table: neighbours, text export and activations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from affinis.functions import vectors as vec
from affinis.operators.embeddings import embedding_lines
from affinis.operators.similarity import top_k_cosine
from affinis.session import run_folder
from affinis.sources.files import write_text_lines
from affinis.sources.tables import read_table


def _embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "embeddings")


def similar_embeddings_topk(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Each usable vector's ``k`` most similar other vectors by cosine, ranked from 1."""
    return top_k_cosine(_embeddings(spark, data_dir), "vec_id", "embedding", k)


_USABLE_SQL = """
usable AS (
  SELECT vec_id, CAST(embedding AS DOUBLE[]) AS e FROM embeddings
  WHERE embedding IS NOT NULL AND len(embedding) > 0
    AND NOT list_bool_or(list_transform(embedding, lambda x: x IS NULL))
    AND list_sum(list_transform(CAST(embedding AS DOUBLE[]), lambda x: x * x)) > 0
)"""

SIMILAR_EMBEDDINGS_TOPK_SQL = f"""
WITH {_USABLE_SQL}, pairs AS (
  SELECT a.vec_id, b.vec_id AS neighbor_id,
         list_sum(list_transform(list_zip(a.e, b.e), lambda p: p[1] * p[2]))
           / sqrt(list_sum(list_transform(a.e, lambda x: x * x)) * list_sum(list_transform(b.e, lambda x: x * x)))
           AS cosine
  FROM usable a JOIN usable b ON len(a.e) = len(b.e) AND a.vec_id <> b.vec_id
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY vec_id ORDER BY cosine DESC, neighbor_id) AS rank
  FROM pairs
)
SELECT vec_id, CAST(rank AS INTEGER) AS rank, neighbor_id, cosine FROM ranked WHERE rank <= 20
"""


def write_embeddings_text(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Write ``vec_id:v1 v2 ...`` lines as a text folder and return them as read back.

    ``path`` defaults to a fresh folder below the session's checkpoint folder.
    """
    emb = _embeddings(spark, data_dir)
    kept = emb.where(vec.has_no_null("embedding"))
    target = path or run_folder(spark, "embedding-lines")
    write_text_lines(embedding_lines(kept, "vec_id", "embedding"), "line", target)
    back = spark.read.schema(T.StructType([T.StructField("value", T.StringType())])).text(target)
    return back.select(F.substring_index("value", ":", 1).cast("long").alias("vec_id"),
                       F.col("value").alias("line"))


def activation_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Element-wise relu, sigmoid, leaky relu, elu and log-softmax of each stored vector."""
    emb = _embeddings(spark, data_dir)
    e = F.col("embedding")
    kept = emb.where(vec.has_no_null(e) & (F.size(e) > 0))
    return kept.select("vec_id", vec.relu(e).alias("relu"), vec.sigmoid(e).alias("sigmoid"),
                       vec.leaky_relu(e).alias("leaky"), vec.elu(e).alias("elu"),
                       vec.log_softmax(e).alias("log_softmax"))


ACTIVATION_COLUMNS_SQL = """
WITH v AS (
  SELECT vec_id, CAST(embedding AS DOUBLE[]) AS e FROM embeddings
  WHERE embedding IS NOT NULL AND len(embedding) > 0
    AND NOT list_bool_or(list_transform(embedding, lambda x: x IS NULL))
)
SELECT vec_id,
       list_transform(e, lambda x: greatest(x, 0.0)) AS relu,
       list_transform(e, lambda x: 1.0 / (1.0 + exp(-x))) AS sigmoid,
       list_transform(e, lambda x: CASE WHEN x > 0 THEN x ELSE 0.01 * x END) AS leaky,
       list_transform(e, lambda x: CASE WHEN x > 0 THEN x ELSE exp(x) - 1 END) AS elu,
       list_transform(e, lambda x: x - ln(list_sum(list_transform(e, lambda y: exp(y))))) AS log_softmax
FROM v
"""
