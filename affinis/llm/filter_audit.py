"""What each document filter removes, in every order in which the filters could be applied.

Filters overlap: a short text may be a copy and full of symbols as well, and the filter that comes
first gets the credit.  Each document is therefore reduced to five answers, one for each filter.
Counts by those answers form a 2 x 2 x 2 x 2 x 2 tensor for each part of the corpus, and every figure
is a contraction of that tensor: along each axis it takes the documents that pass, those that fail,
or all.  The tensors have 32 cells whatever the size of the corpus, so no text is read twice.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from affinis.llm.common import documents
from affinis.session import cut_lineage
from affinis.sources.tables import read_table

#: A: few words; B: few distinct words; C: many capitals; D: a symbol of markup or code; E: a copy.
FILTERS = "ABCDE"
MIN_WORDS = 200
MIN_DISTINCT_PERCENT = 50
MAX_CAPITAL_PERCENT = 2
SYMBOLS = b"#$%&*|"

_CAPITALS = bytes(range(65, 91))
_CONTINUED = bytes(range(0x80, 0xC0))
_BLANK = re.compile(rb"[ \t-\r]")
#: Bytes of a text that are split into words at a time.
_SPLIT_BYTES = 1 << 22

ORDERS = ["".join(p) for p in permutations(FILTERS)]
_PASS, _FAIL, _ALL = (1, 0), (0, 1), (1, 1)

REPORT = ("part string, filter_order string, step int, kept long, removed long, redundant long, "
          "unique_fails long, good_lost long, toxic_lost long, shapley long")


def _word_counts(text: bytes) -> tuple[int, int]:
    """Number of words, and of distinct words; long texts are split a piece at a time."""
    if len(text) <= _SPLIT_BYTES:
        words = text.split()
        return len(words), len(set(words))
    n, seen, at = 0, set(), 0
    while at < len(text):
        blank = _BLANK.search(text, at + _SPLIT_BYTES)
        end = blank.start() if blank else len(text)
        words = text[at:end].split()
        n, at = n + len(words), end
        seen.update(words)
    return n, len(seen)


def failures(text: bytes) -> int:
    """The filters A to D that a UTF-8 text fails, A as the highest of four bits."""
    n, distinct = _word_counts(text)
    characters = len(text) - _count(text, _CONTINUED)
    few = n < MIN_WORDS
    repeated = 100 * distinct < MIN_DISTINCT_PERCENT * n
    capitals = 100 * _count(text, _CAPITALS) > MAX_CAPITAL_PERCENT * characters
    return few << 3 | repeated << 2 | capitals << 1 | (_count(text, SYMBOLS) > 0)


def _count(text: bytes, wanted: bytes) -> int:
    return len(text) - len(text.translate(None, wanted))


def _judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [t.as_py() for t in batch.column("text")]
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), batch.column("part"), pa.array(map(failures, texts), pa.int32()),
             pa.array([hashlib.sha256(t).digest() for t in texts], pa.binary())], ["id", "part", "fails", "digest"])


def cells(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``(part, fails, n, good, toxic)``: documents of each source by the filters that they fail.

    ``fails`` has one bit for each filter, A the highest.  A document fails E if a document with a
    smaller id, in any source, has the same text.  Rows with equal ids don't count as smaller, and a row without an
    id is nobody's copy.  Null texts count as empty, a null source as the empty string, and repeated
    labels of one document as their maximum.
    """
    judged = cut_lineage(docs.select(
        F.col("doc_id").cast("long").alias("id"), F.coalesce(F.col("source").cast("string"), F.lit("")).alias("part"),
        F.coalesce("text", F.lit("")).cast("binary").alias("text"),
    ).mapInArrow(_judged, "id long, part string, fails int, digest binary"))
    # Joined on text and id together, copies of one text are dealt over all tasks.
    first = judged.groupBy("digest").agg(F.min("id").alias("id")).withColumn("is_first", F.lit(1))
    known = labels.groupBy(F.col("doc_id").cast("long").alias("id")).agg(
        F.max("quality").alias("quality"), F.max("toxic").alias("toxic"))
    copy = F.col("is_first").isNull() & F.col("id").isNotNull()
    return (judged.join(first, ["digest", "id"], "left").join(known, "id", "left")
            .groupBy("part", (F.col("fails") * 2 + copy.cast("int")).alias("fails"))
            .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("quality") == 1).alias("good"),
                 F.count_if(F.col("toxic") == 1).alias("toxic")))


def _choices() -> dict[str, np.ndarray]:
    """For each figure: what every step of every order takes along each of the five axes."""
    chosen: dict[str, list] = {"kept": [], "removed": [], "failing": [], "unique": []}
    for order in ORDERS:
        for step, own in enumerate(order):
            earlier, others = order[:step], order.replace(own, "")
            chosen["kept"].append([_PASS if f in earlier or f == own else _ALL for f in FILTERS])
            chosen["removed"].append([_FAIL if f == own else _PASS if f in earlier else _ALL for f in FILTERS])
            chosen["failing"].append([_FAIL if f == own else _ALL for f in FILTERS])
            chosen["unique"].append([_PASS if f in others else _FAIL for f in FILTERS])
    return {name: np.array(rows, dtype=np.int64) for name, rows in chosen.items()}


def contracted(tensors: np.ndarray, choices: np.ndarray) -> np.ndarray:
    """Sums of ``(measure, 2, 2, 2, 2, 2)`` counts, one for each measure and row of axis choices."""
    return np.einsum("mabcde,ka,kb,kc,kd,ke->mk", tensors, *choices.transpose(1, 0, 2), optimize="greedy")


def _reports(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    choices = _choices()
    orders = np.repeat(ORDERS, len(FILTERS))
    filters = np.array(list("".join(ORDERS)))
    steps = np.tile(np.arange(1, len(FILTERS) + 1, dtype=np.int32), len(ORDERS))
    for batch in batches:
        for part, found in zip(batch.column("part").to_pylist(), batch.column("cells").to_pylist(), strict=True):
            counts = np.zeros((3, 2 ** len(FILTERS)), dtype=np.int64)
            for cell in found:
                counts[:, cell["fails"]] = cell["n"], cell["good"], cell["toxic"]
            tensors = counts.reshape(3, *[2] * len(FILTERS))
            removed, good, toxic = contracted(tensors, choices["removed"])
            kept, failing, unique = (contracted(tensors[:1], choices[c])[0] for c in ("kept", "failing", "unique"))
            totals = {f: removed[filters == f].sum() for f in FILTERS}
            figures = [kept, removed, failing - removed, unique, good, toxic, np.array([totals[f] for f in filters])]
            yield pa.RecordBatch.from_arrays(
                [pa.array([part] * len(steps), pa.string()), pa.array(orders.tolist()), pa.array(steps), *map(pa.array, figures)],
                [field.split()[0] for field in REPORT.split(", ")])


def audit(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row for each source, order of the filters and step, with what the step's filter does there.

    ``kept`` and ``removed`` count documents after and in this step, ``redundant`` those that fail its filter but
    went earlier, ``unique_fails`` those that fail no other filter, ``good_lost`` and ``toxic_lost``
    removed documents with these labels, and ``shapley`` the filter's removals over all orders.
    Empty tables give no rows; see :func:`cells` for nulls and repeated ids.
    """
    parts = cells(docs, labels).groupBy("part").agg(F.collect_list(F.struct("fails", "n", "good", "toxic")).alias("cells"))
    return parts.mapInArrow(_reports, REPORT)


def document_filter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The audit of all documents by source."""
    return audit(documents(spark, data_dir), read_table(spark, data_dir, "labels"))
