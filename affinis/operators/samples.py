"""Typed training samples from raw comma-separated lines, and their categorical encodings.

Parsing is column expressions on the raw line (split, try_cast, when), so malformed lines
are classified in the JVM without a Python row loop; they leave the valid rows with a
reason instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from affinis.functions.genres import vocab_position

# The 19 header fields of the sample file, in file order.
SAMPLE_FIELDS = [
    "movieId", "userId", "label", "releaseYear", "movieGenre1", "movieGenre2", "movieGenre3",
    "movieRatingCount", "movieAvgRating", "movieRatingStddev", "userRatedMovie1",
    "userRatingCount", "userAvgRating", "userRatingStddev", "userGenre1", "userGenre2",
    "userGenre3", "userGenre4", "userGenre5",
]
INT_FIELDS = ["movieId", "userId", "label", "userRatedMovie1"]
DOUBLE_FIELDS = ["releaseYear", "movieRatingCount", "movieAvgRating", "movieRatingStddev",
                 "userRatingCount", "userAvgRating", "userRatingStddev"]
GENRE_FIELDS = ["movieGenre1", "movieGenre2", "movieGenre3", "userGenre1", "userGenre2",
                "userGenre3", "userGenre4", "userGenre5"]
NUMERIC_FIELDS = [f for f in SAMPLE_FIELDS if f not in GENRE_FIELDS]
HEADER = ",".join(SAMPLE_FIELDS)
MISSING = "?"


def _field(i: int) -> Column:
    return F.col("_parts")[i]


def _is_missing(c: Column) -> Column:
    return (c == MISSING) | (c == "")


def parse_samples(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw ``(line_no, line)`` rows into typed valid samples and a quarantine.

    Header and blank lines are skipped.  A line is valid when it has exactly 19 fields, its
    label is 0 or 1, and every numeric field is a number, '?' or empty (integer fields must
    be whole numbers).  Missing numbers become 0 and missing genres the empty string.
    Returns ``(samples, quarantine(line_no, line, reason))``.
    """
    content = lines.where((F.trim("line") != "") & (F.trim("line") != HEADER))
    parts = content.withColumn("_parts", F.split(F.col("line"), ",", -1))
    idx = {name: i for i, name in enumerate(SAMPLE_FIELDS)}

    def number(name: str) -> Column:
        return F.expr(f"try_cast(_parts[{idx[name]}] AS DOUBLE)")

    bad_number = F.lit(None).cast("string")
    for name in reversed(NUMERIC_FIELDS):
        raw = _field(idx[name])
        ok = _is_missing(raw) | number(name).isNotNull()
        if name in INT_FIELDS:
            ok = _is_missing(raw) | (number(name).isNotNull() & (number(name) == F.floor(number(name))))
        bad_number = F.when(~ok, F.lit(f"bad number in {name}")).otherwise(bad_number)
    label = number("label")
    reason = (F.when(F.size("_parts") != len(SAMPLE_FIELDS),
                     F.concat(F.lit("expected 19 fields, found "), F.size("_parts").cast("string")))
              .when(label.isNull() | ~label.isin(0.0, 1.0), F.lit("label is not 0 or 1"))
              .otherwise(bad_number))
    checked = parts.withColumn("_reason", reason)
    quarantine = checked.where(F.col("_reason").isNotNull()).select(
        "line_no", "line", F.col("_reason").alias("reason"))
    valid = checked.where(F.col("_reason").isNull())
    cols = [F.col("line_no")]
    for name in SAMPLE_FIELDS:
        raw = _field(idx[name])
        if name in GENRE_FIELDS:
            cols.append(F.when(_is_missing(raw), F.lit("")).otherwise(raw).alias(name))
        else:
            value = F.when(_is_missing(raw), F.lit(0.0)).otherwise(number(name))
            cols.append(value.cast("int" if name in INT_FIELDS else "double").alias(name))
    return valid.select(*cols), quarantine


def holdout_split(samples: DataFrame, order: str = "line_no", n_test: int = 12000) -> DataFrame:
    """``(line_no, split)``: the first ``n_test`` samples in ``order`` are 'test', others 'train'.

    The boundary is the largest key among the first ``n_test`` (a bounded top-k), broadcast
    as one row; no global sort of the samples is needed.
    """
    boundary = (samples.select(order).orderBy(order).limit(n_test)
                .agg(F.max(order).alias("_edge")))
    return (samples.select(order).crossJoin(F.broadcast(boundary))
            .select(order, F.when(F.col("_edge").isNotNull() & (F.col(order) <= F.col("_edge")),
                                  F.lit("test")).otherwise(F.lit("train")).alias("split")))


def identity_buckets(samples: DataFrame, spec: dict[str, tuple[str, int]]) -> tuple[DataFrame, DataFrame]:
    """Use ids as their own categories: ``spec`` maps output name -> (column, buckets).

    Rows with every id in ``[0, buckets)`` are returned; the others go to a quarantine with
    the offending column named.
    """
    reason = F.lit(None).cast("string")
    for out, (col, buckets) in reversed(list(spec.items())):
        c = F.col(col)
        reason = F.when(c.isNull() | (c < 0) | (c >= buckets),
                        F.lit(f"{col} outside [0, {buckets})")).otherwise(reason)
    checked = samples.withColumn("_reason", reason)
    fits = checked.where(F.col("_reason").isNull()).select(
        "line_no", *[F.col(col).cast("int").alias(out) for out, (col, _) in spec.items()])
    rejected = checked.where(F.col("_reason").isNotNull()).select("line_no", F.col("_reason").alias("reason"))
    return fits, rejected


def vocab_indexes(samples: DataFrame, cols: list[str]) -> DataFrame:
    """Position of each genre column in the fixed vocabulary (exact match), -1 if absent."""
    return samples.select("line_no", *[vocab_position(c).alias(c) for c in cols])


def crossed_bucket(a: str | Column, b: str | Column, buckets: int = 10000) -> Column:
    """Hash bucket of an ordered pair: the first 52 bits of md5('a|b') modulo ``buckets``."""
    key = F.concat_ws("|", F.col(a).cast("string") if isinstance(a, str) else a.cast("string"),
                      F.col(b).cast("string") if isinstance(b, str) else b.cast("string"))
    h = F.conv(F.substring(F.md5(key), 1, 13), 16, 10).cast("long")
    return F.pmod(h, F.lit(buckets)).cast("int")
