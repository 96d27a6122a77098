"""Jobs over the raw click-model sample file: typing, quarantine, splits, encodings and VIF."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from affinis.operators import samples as smp
from affinis.operators import stats
from affinis.session import run_folder
from affinis.sources.tables import read_table


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sample_lines")


def valid_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return smp.parse_samples(_lines(spark, data_dir))[0]


def load_model_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed samples of the valid lines; malformed lines are written to a quarantine folder
    with their line number and reason."""
    samples, quarantine = smp.parse_samples(_lines(spark, data_dir))
    quarantine.write.mode("error").parquet(run_folder(spark, "sample-quarantine"))
    return samples


def _parse_sql() -> str:
    idx = {n: i + 1 for i, n in enumerate(smp.SAMPLE_FIELDS)}

    def raw(n):
        return f"p[{idx[n]}]"

    def missing(n):
        return f"({raw(n)} = '?' OR {raw(n)} = '')"

    checks = []
    for n in smp.NUMERIC_FIELDS:
        num = f"TRY_CAST({raw(n)} AS DOUBLE)"
        if n in smp.INT_FIELDS:
            checks.append(f"({missing(n)} OR ({num} IS NOT NULL AND {num} = floor({num})))")
        else:
            checks.append(f"({missing(n)} OR {num} IS NOT NULL)")
    cols = []
    for n in smp.SAMPLE_FIELDS:
        if n in smp.GENRE_FIELDS:
            cols.append(f"CASE WHEN {missing(n)} THEN '' ELSE {raw(n)} END AS {n}")
        else:
            kind = "INTEGER" if n in smp.INT_FIELDS else "DOUBLE"
            cols.append(f"CAST(CASE WHEN {missing(n)} THEN 0 ELSE TRY_CAST({raw(n)} AS DOUBLE) END AS {kind}) AS {n}")
    return (f"WITH l AS (SELECT line_no, string_split(line, ',') AS p FROM sample_lines "
            f"WHERE trim(line) <> '' AND trim(line) <> '{smp.HEADER}'),\n"
            f"ok AS (SELECT * FROM l WHERE len(p) = 19 AND TRY_CAST(p[3] AS DOUBLE) IN (0, 1) AND "
            + " AND ".join(checks) + ")\n"
            "SELECT line_no, " + ", ".join(cols) + " FROM ok")


LOAD_MODEL_SAMPLES_SQL = _parse_sql()


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """First 12,000 valid samples by line number are 'test', the rest 'train'."""
    return smp.holdout_split(valid_samples(spark, data_dir), "line_no", 12000)


HOLDOUT_SPLIT_SQL = f"""
WITH s AS ({LOAD_MODEL_SAMPLES_SQL})
SELECT line_no, CASE WHEN row_number() OVER (ORDER BY line_no) <= 12000 THEN 'test' ELSE 'train' END AS split
FROM s
"""

ID_BUCKETS = {"movie_bucket": ("movieId", 1001), "user_bucket": ("userId", 30001),
              "rated_bucket": ("userRatedMovie1", 1001)}


def identity_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identity buckets of movie, user and last-rated movie ids; out-of-range samples are
    written to a quarantine folder instead."""
    fits, rejected = smp.identity_buckets(valid_samples(spark, data_dir), ID_BUCKETS)
    rejected.write.mode("error").parquet(run_folder(spark, "id-quarantine"))
    return fits


IDENTITY_INDEX_SQL = f"""
WITH s AS ({LOAD_MODEL_SAMPLES_SQL})
SELECT line_no, movieId AS movie_bucket, userId AS user_bucket, userRatedMovie1 AS rated_bucket FROM s
WHERE movieId >= 0 AND movieId < 1001 AND userId >= 0 AND userId < 30001
  AND userRatedMovie1 >= 0 AND userRatedMovie1 < 1001
"""

VOCAB_COLUMNS = ["userGenre1", "userGenre2", "userGenre3", "userGenre4", "userGenre5",
                 "movieGenre1", "movieGenre2", "movieGenre3"]


def vocab_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vocabulary position (exact, case-sensitive) of the eight genre columns, -1 if absent."""
    return smp.vocab_indexes(valid_samples(spark, data_dir), VOCAB_COLUMNS)


def _vocab_sql() -> str:
    from affinis.functions.genres import GENRE_VOCABULARY
    vocab = "[" + ", ".join(f"'{g}'" for g in GENRE_VOCABULARY) + "]"
    cols = ", ".join(f"CAST(coalesce(list_position({vocab}, {c}), 0) - 1 AS INTEGER) AS {c}"
                     for c in VOCAB_COLUMNS)
    return f"WITH s AS ({LOAD_MODEL_SAMPLES_SQL})\nSELECT line_no, {cols} FROM s"


VOCAB_INDEX_SQL = _vocab_sql()


def crossed_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hash bucket (of 10,000) of the (candidate movie, last rated movie) pair."""
    s = valid_samples(spark, data_dir)
    return s.select("line_no", smp.crossed_bucket("movieId", "userRatedMovie1", 10000).alias("bucket"))


CROSSED_FEATURE_SQL = f"""
WITH s AS ({LOAD_MODEL_SAMPLES_SQL})
SELECT line_no, CAST((('0x' || substr(md5(CAST(movieId AS VARCHAR) || '|' || CAST(userRatedMovie1 AS VARCHAR)), 1, 13))::BIGINT) % 10000 AS INTEGER) AS bucket
FROM s
"""


def vif_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uncentred VIF of each numeric feature, from one Gram-matrix aggregation."""
    cols = smp.DOUBLE_FIELDS
    scores = stats.vif_scores(valid_samples(spark, data_dir), cols)
    rows = [(i + 1, c, float(v)) for i, (c, v) in enumerate(zip(cols, scores))]
    return spark.createDataFrame(rows, stats.VIF_SCHEMA)


def vif_select(spark: SparkSession, data_dir: str, threshold: float = 10.0) -> DataFrame:
    """Drop the highest-VIF feature while it is above ``threshold`` (one scan of the data)."""
    cols = smp.DOUBLE_FIELDS
    g = stats.gram_matrix(valid_samples(spark, data_dir), cols)
    result = stats.vif_select(g, cols, threshold)
    rows = [(i + 1, c, kept, order, float(v))
            for i, (c, (kept, order, v)) in enumerate(zip(cols, result))]
    return spark.createDataFrame(rows, stats.VIF_SELECT_SCHEMA)


def samples_with_split(spark: SparkSession, data_dir: str) -> DataFrame:
    s = valid_samples(spark, data_dir)
    return s.join(smp.holdout_split(s, "line_no", 12000), "line_no")
