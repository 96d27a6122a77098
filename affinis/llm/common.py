"""Helpers shared by the corpus operators: table scans, labelled samples and ordered blocks."""

from __future__ import annotations

import math
import pickle
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from affinis.sources.tables import read_table

#: Text handed to one task of an ordered pass.
BLOCK_BYTES = 64 << 20


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def id_and_text(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, text)`` with null texts read as empty; every other column is left behind."""
    return docs.select(F.col(id_col).cast("long").alias("id"),
                       F.coalesce(F.col(text_col), F.lit("")).alias("text"))


def fold_of(doc_id: Column, folds: int) -> Column:
    """Fold number of a document: CRC-32 of its id as text, modulo the number of folds."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % folds


def labelled_sample(texts: DataFrame, labels: DataFrame, label_col: str, max_rows: int,
                    usable: Column) -> DataFrame:
    """At most ``max_rows`` of the ``(id, text, label)`` rows whose id satisfies ``usable``.

    The rows with the smallest seeded hashes are taken, so reruns train on the same documents.
    The ids are chosen before any text is read; the chosen list is bounded and is broadcast.
    Where ids repeat, the greatest label and the least text count.
    """
    known = (labels.select(F.col("doc_id").cast("long").alias("id"), F.col(label_col).cast("int").alias("label"))
             .where(F.col("id").isNotNull() & F.col("label").isin(0, 1) & usable))
    present = known.join(texts.select("id"), "id", "left_semi")
    chosen = (present.groupBy("id").agg(F.max("label").alias("label"))
              .orderBy(F.xxhash64("id", F.lit(17)), "id").limit(max_rows))
    return texts.join(F.broadcast(chosen), "id").groupBy("id").agg(F.min("text").alias("text"), F.max("label").alias("label"))


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def trained_on(sample: DataFrame, train: Callable[[list[str], np.ndarray], object]) -> object:
    """What ``train`` makes of the texts and labels of a bounded sample, in one task on an executor."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts, labels = [], []
        for batch in batches:
            texts += batch.column("text").to_pylist()
            labels += batch.column("label").to_pylist()
        if texts:
            yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(train(texts, np.array(labels)))], pa.binary())], ["model"])

    found = (sample.select("id", "text", "label").repartition(1).sortWithinPartitions("id")
             .mapInArrow(run, "model binary").first())
    return pickle.loads(found["model"]) if found else train([], np.zeros(0))


def with_blocks(df: DataFrame, id_col: str = "id", text_col: str = "text") -> tuple[DataFrame, int]:
    """Attach ``block``, which numbers contiguous id ranges of about equal row count; and their number.

    The cuts are explicit values, so every plan built on the result agrees on them.  There is a
    block for each shuffle partition, and more where blocks would exceed ``BLOCK_BYTES`` of text.
    Rows without an id belong to block 0.
    """
    total = df.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    blocks = max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
                 math.ceil(total / BLOCK_BYTES))
    shares = [k / blocks for k in range(1, blocks)]
    cuts = df.agg(F.percentile_approx(id_col, shares, min(100 * blocks, 1_000_000))).first()[0] if shares else None
    cuts = sorted({float(c) for c in cuts or []})
    if not cuts:
        return df.withColumn("block", F.lit(0)), 1
    ranges = Bucketizer(splits=[-math.inf, *cuts, math.inf], inputCol="_at", outputCol="_range")
    placed = ranges.transform(df.withColumn("_at", F.coalesce(F.col(id_col).cast("double"), F.lit(-math.inf))))
    return placed.withColumn("block", F.col("_range").cast("int")).drop("_at", "_range"), len(cuts) + 1


def block_offsets(totals: DataFrame, block: str, rows: str, out: str) -> DataFrame:
    """Sum of ``rows`` over all earlier blocks; one row per block comes in and goes out."""
    before = Window.orderBy(block).rowsBetween(Window.unboundedPreceding, -1)
    return totals.select(block, F.coalesce(F.sum(rows).over(before), F.lit(0)).alias(out))

