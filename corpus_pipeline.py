"""From raw documents to token ids: filter, deduplicate, mix and encode a training corpus.

``run`` applies the stages in order.  Each stage works on all documents that the one before it kept,
which are written as Parquet in between, so a lost executor never repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from affinis.llm import byte_bpe, mixing, quality, simhash, toxicity
from affinis.llm.common import free_name
from affinis.session import run_folder
from affinis.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model, trained on the labelled ones, doesn't reject.

    Rows are judged one by one: repeated ones share their fate, and null texts count as empty.
    """
    model = toxicity.fit(docs, read_table(spark, sf_dir, "labels"), toxicity.training_fold(F.col("id")))
    score = free_name(docs, "toxicity")
    return toxicity.with_scores(docs, model, score).where(F.col(score) < toxicity.THRESHOLD).drop(score)


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that their nearest labelled neighbours vote to keep, judged row by row as above."""
    voters = quality.fit(docs, read_table(spark, sf_dir, "labels"), quality.training_fold(F.col("id")))
    score = free_name(docs, "quality")
    return quality.with_scores(docs, voters, score).where(F.col(score) >= quality.THRESHOLD).drop(score)


def _digest(*columns: str) -> Column:
    """MD5 of the columns' values, nulls as empty texts."""
    return F.md5(F.concat_ws("\x1f", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in columns]))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates: the one with the smallest id, or without an id if none has one.

    Documents are told apart by id and text, so different texts with one id are judged separately,
    and of rows that repeat both, one stays.
    """
    row = free_name(docs, "row_digest")
    marked = docs.withColumn(row, _digest("doc_id", "text"))
    found = simhash.near_duplicates(marked, keep=(row,))
    first = found.groupBy("class").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", row)).alias("first")).select(f"first.{row}")
    return marked.join(first, row, "left_semi").dropDuplicates([row]).drop(row)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document as often as the target mix of sources takes it.

    Documents are told apart by id, source and text; rows that repeat all three are taken together.
    """
    key, copy = free_name(docs, "row_key"), free_name(docs, "copy")
    keyed = docs.withColumn(key, F.xxhash64(_digest("doc_id", "source", "text")))
    taken = mixing.mix(keyed.select(F.col(key).alias("doc_id"), "source", "text")).groupBy(F.col("doc_id").alias(key)).agg(
        F.sum("copies").cast("int").alias(copy))
    return (keyed.dropDuplicates([key]).join(taken, key)
            .withColumn(copy, F.explode(F.array_repeat(F.lit(0), F.col(copy)))).select(*docs.columns))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every row with the byte-level BPE ids of its text; null texts have none."""
    return byte_bpe.encode_texts(docs, byte_bpe.rank_file())


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_low_quality),
    ("near-duplicates", drop_near_duplicates),
    ("mixing", mix_sources),
    ("token ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the encoded corpus."""
    docs, folder = read_table(spark, sf_dir, "documents"), run_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
