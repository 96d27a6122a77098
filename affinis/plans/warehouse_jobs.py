"""Warehouse jobs: load-date audits, catalog tables (plain, partitioned, static-partition
rebuilds, positional appends), Parquet appends, JSON intake, file listings and the data
dictionary of a database catalog extract.

Jobs that write return what they wrote, read back from the sink, so a caller sees the table
or folder as the next reader will.  Tables go into a fresh database (and folders into a fresh
folder) below the session's shared checkpoint folder unless the caller names a target.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from affinis.operators import sequences as seq
from affinis.session import run_database, run_folder
from affinis.sources import catalog
from affinis.sources import files
from affinis.sources.tables import read_table

AUDIT_SCHEMA = T.StructType([
    T.StructField("schema_name", T.StringType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("etl_date", T.DateType()),
    T.StructField("count", T.LongType()),
])

RATING_COLUMNS = ["user_id", "movie_id", "rating", "rated_at", "ingested_at", "etl_date"]
RATING_PARTITIONS = ["channel", "event_day", "event_hour"]


def row_count_audit(spark: SparkSession, data_dir: str, schema_name: str,
                    tables: Sequence[str], date_col: str = "etl_date") -> DataFrame:
    """Rows per load date of each table, tagged with schema and (lower-case) table name."""
    parts = [read_table(spark, data_dir, t).groupBy(date_col).agg(F.count(F.lit(1)).alias("count"))
             .select(F.lit(schema_name).alias("schema_name"), F.lit(t.lower()).alias("table_name"),
                     F.col(date_col).alias("etl_date"), "count")
             for t in tables]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def warehouse_row_count_audit(spark: SparkSession, data_dir: str, schema_name: str = "warehouse",
                              tables: Sequence[str] = ("ratings", "users", "follows"),
                              path: str | None = None) -> DataFrame:
    """Write the load-date audit of ``tables`` as one CSV file with a header, replacing any
    earlier report at ``path``, and return the report as read back."""
    target = path or run_folder(spark, "row-count-audit")
    report = row_count_audit(spark, data_dir, schema_name, tables)
    files.write_single_csv(report.orderBy("table_name", "etl_date"), target, header=True)
    return spark.read.schema(AUDIT_SCHEMA).option("header", True).csv(target)


WAREHOUSE_ROW_COUNT_AUDIT_SQL = """
SELECT 'warehouse' AS schema_name, 'ratings' AS table_name, etl_date, count(*) AS count
FROM ratings GROUP BY etl_date
UNION ALL
SELECT 'warehouse', 'users', etl_date, count(*) FROM users GROUP BY etl_date
UNION ALL
SELECT 'warehouse', 'follows', etl_date, count(*) FROM follows GROUP BY etl_date
"""


def filtered_table_copy(spark: SparkSession, data_dir: str, target: str | None = None,
                        max_attnum: int = 1000) -> DataFrame:
    """Copy attribute rows with ``attnum <= max_attnum`` into ``target``; an existing target
    is left unchanged (ignore mode).  Returns the target table."""
    name = target or f"{run_database(spark, 'attributes')}.attributes_copy"
    kept = read_table(spark, data_dir, "db_attributes").where(F.col("attnum") <= max_attnum)
    catalog.save_table(kept, name, mode="ignore")
    return spark.table(name)


FILTERED_TABLE_COPY_SQL = "SELECT * FROM db_attributes WHERE attnum <= 1000"


def with_event_partitions(ratings: DataFrame) -> DataFrame:
    """Add UTC ``event_day`` and ``event_hour`` of ``rated_at`` (epoch seconds), computed
    arithmetically so the session time zone plays no part."""
    day = F.floor(F.col("rated_at") / 86400)
    return ratings.select(
        *RATING_COLUMNS, "channel",
        F.date_from_unix_date(day.cast("int")).alias("event_day"),
        F.floor(F.pmod(F.col("rated_at"), F.lit(86400)) / 3600).cast("int").alias("event_hour"))


def in_event_partition(channel: str, event_day: str, event_hour: int) -> Column:
    """Whether a row belongs to one partition.  The bounds of ``rated_at`` follow from the day and hour, but unlike
    these they reach the Parquet reader, which then skips the parts of a file that hold other times."""
    day = F.lit(event_day).cast("date")
    start = F.unix_date(day).cast("long") * 86400 + event_hour * 3600
    return ((F.col("channel") == channel) & (F.col("event_day") == day) & (F.col("event_hour") == event_hour)
            & (F.col("rated_at") >= start) & (F.col("rated_at") < start + 3600))


def _partitioned_target(spark: SparkSession, target: str | None) -> str:
    return target or f"{run_database(spark, 'ratings')}.ratings_by_hour"


def partitioned_ratings_write(spark: SparkSession, data_dir: str,
                              target: str | None = None) -> DataFrame:
    """Save every ratings row as a table partitioned by channel, event day and event hour,
    replacing the table if it exists; returns the table."""
    name = _partitioned_target(spark, target)
    rows = with_event_partitions(read_table(spark, data_dir, "ratings"))
    catalog.save_partitioned(rows, name, RATING_PARTITIONS, mode="overwrite")
    return spark.table(name)


_EVENT_PARTITIONS_SQL = """
SELECT user_id, movie_id, rating, rated_at, ingested_at, etl_date, channel,
       CAST(to_timestamp(rated_at) AT TIME ZONE 'UTC' AS DATE) AS event_day,
       CAST(floor((rated_at % 86400 + 86400) % 86400 / 3600) AS INTEGER) AS event_hour
FROM ratings"""

PARTITIONED_RATINGS_WRITE_SQL = _EVENT_PARTITIONS_SQL


def overwrite_rating_partition(spark: SparkSession, data_dir: str, channel: str = "app",
                               event_day: str = "2025-06-01", event_hour: int = 12,
                               target: str | None = None) -> DataFrame:
    """Build the partitioned table, then rebuild the one static partition
    ``(channel, event_day, event_hour)`` from its distinct rows; other partitions are kept."""
    name = _partitioned_target(spark, target)
    partitioned_ratings_write(spark, data_dir, name)
    rows = with_event_partitions(read_table(spark, data_dir, "ratings"))
    part = rows.where(in_event_partition(channel, event_day, event_hour)).select(*RATING_COLUMNS).distinct()
    catalog.overwrite_partition(spark, part, name,
                                {"channel": channel, "event_day": event_day,
                                 "event_hour": event_hour},
                                date_columns=["event_day"])
    return spark.table(name)


OVERWRITE_RATING_PARTITION_SQL = f"""
WITH t AS ({_EVENT_PARTITIONS_SQL}),
target AS (SELECT * FROM t WHERE channel = 'app' AND event_day = DATE '2025-06-01'
                              AND event_hour = 12)
SELECT * FROM t
WHERE NOT (channel = 'app' AND event_day = DATE '2025-06-01' AND event_hour = 12)
   OR channel IS NULL
UNION ALL
SELECT DISTINCT * FROM target
"""


def insert_ratings_by_position(spark: SparkSession, data_dir: str, cutoff: str = "2025-01-01",
                               target: str | None = None) -> DataFrame:
    """Build the partitioned table from rows loaded before ``cutoff``, then append the later
    load dates by column position (partition columns last), creating partitions as needed."""
    name = _partitioned_target(spark, target)
    rows = with_event_partitions(read_table(spark, data_dir, "ratings"))
    early = F.col("etl_date") < F.lit(cutoff).cast("date")
    catalog.save_partitioned(rows.where(early), name, RATING_PARTITIONS, mode="overwrite")
    later = rows.where(~early).select(*RATING_COLUMNS, *RATING_PARTITIONS)
    catalog.insert_by_position(later, name)
    return spark.table(name)


INSERT_RATINGS_BY_POSITION_SQL = _EVENT_PARTITIONS_SQL


def save_table_overwrite(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Save ``movie_id, title`` of the catalog as a schema-qualified table in overwrite mode
    (saved twice here: the second save replaces the first)."""
    name = target or f"{run_database(spark, 'catalog')}.movie_titles"
    titles = read_table(spark, data_dir, "movies").select("movie_id", "title")
    catalog.save_table(titles, name, mode="overwrite")
    catalog.save_table(titles, name, mode="overwrite")
    return spark.table(name)


SAVE_TABLE_OVERWRITE_SQL = "SELECT movie_id, title FROM movies"


def append_ratings_parquet(spark: SparkSession, data_dir: str, path: str | None = None, mode: str = "append") -> DataFrame:
    """Append the valid ratings ``(user_id, movie_id, rating, rated_at)`` to a Parquet folder
    and return the folder as read back.  With ``mode`` "error" an existing folder is left as it is, and the job fails."""
    target = path or run_folder(spark, "valid-ratings")
    valid = read_table(spark, data_dir, "ratings").where(seq.is_valid_rating()).select(
        "user_id", "movie_id", "rating", "rated_at")
    files.write_parquet(valid, target, mode)
    return spark.read.parquet(target)


APPEND_RATINGS_PARQUET_SQL = """
SELECT user_id, movie_id, rating, rated_at FROM ratings
WHERE rating IS NOT NULL AND rating >= 0.5 AND rating <= 5.0
"""


#: Columns that refer to a key of another table: table, column, parent table, its key.
REFERENCES = [
    ("ratings", "user_id", "users", "user_id"), ("ratings", "movie_id", "movies", "movie_id"),
    ("follows", "src", "users", "user_id"), ("follows", "dst", "users", "user_id"),
    ("citations", "citing", "papers", "paper_id"), ("citations", "cited", "papers", "paper_id"),
    ("db_attributes", "attrelid", "db_relations", "oid"), ("db_comments", "objoid", "db_relations", "oid"),
]


def warehouse_reference_audit(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """For each reference between tables: its rows, those that point to nothing, and how many keys are missing.

    The missing keys are kept at ``path`` with their numbers of rows.  Each table is reduced to its keys
    before it meets its parent, so frequent keys cost no more than others.
    """
    names = ["table_name", "column_name", "parent_table"]
    keys = None
    for table, column, parent, key in REFERENCES:
        own = read_table(spark, data_dir, table).groupBy(F.col(column).alias("key")).agg(F.count(F.lit(1)).alias("n"))
        known = read_table(spark, data_dir, parent).select(F.col(key).alias("key"), F.lit(True).alias("known")).distinct()
        found = own.join(known, "key", "left").select(
            *[F.lit(v).alias(n) for n, v in zip(names, (table, column, parent), strict=True)], "key", "n", F.col("known").isNull().alias("missing"))
        keys = found if keys is None else keys.unionByName(found)
    target = path or run_folder(spark, "missing-keys")
    files.write_parquet(keys.where("missing").select(*names, "key", F.col("n").alias("rows")), target, "error")
    missing = spark.read.parquet(target).groupBy(*names).agg(F.sum("rows").alias("orphan_rows"), F.count(F.lit(1)).alias("missing_keys"))
    totals = None
    for table, column, parent, _ in REFERENCES:
        own = read_table(spark, data_dir, table).agg(F.count(F.lit(1)).alias("rows")).select(
            *[F.lit(v).alias(n) for n, v in zip(names, (table, column, parent), strict=True)], "rows")
        totals = own if totals is None else totals.unionByName(own)
    return totals.join(missing, names, "left").fillna(0, ["orphan_rows", "missing_keys"])


WAREHOUSE_REFERENCE_AUDIT_SQL = " UNION ALL ".join(
    f"SELECT '{t}', '{c}', '{p}', count(*), count(*) FILTER (NOT known), count(DISTINCT k) FILTER (NOT known) "
    f"FROM (SELECT {c} AS k, {c} IN (SELECT {key} FROM {p}) AS known FROM {t})" for t, c, p, key in REFERENCES)


def people_json_to_parquet(spark: SparkSession, json_path: str, path: str | None = None) -> DataFrame:
    """Read JSON-lines person records with an inferred schema, keep ``name`` and ``age`` and
    append them to a Parquet folder; returns the folder as read back."""
    target = path or run_folder(spark, "people")
    people = files.read_json(spark, json_path).select("name", "age")
    files.write_parquet(people, target, mode="append")
    return spark.read.parquet(target)


def file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Base names (with path and size) of every file below ``data_dir``, recursively."""
    return files.file_inventory(spark, data_dir)


def column_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every user column (``attnum > 0``) of every relation with its comment, type and
    not-null flag; the comment is null when none is recorded."""
    rel = read_table(spark, data_dir, "db_relations").select("oid", "relname")
    att = read_table(spark, data_dir, "db_attributes").where(F.col("attnum") > 0)
    com = read_table(spark, data_dir, "db_comments").select(
        F.col("objoid").alias("attrelid"), F.col("objsubid").alias("attnum"),
        F.col("description").alias("comment"))
    joined = att.join(rel, att["attrelid"] == rel["oid"]).join(com, ["attrelid", "attnum"], "left")
    return joined.select("oid", "relname", "attnum", "comment", "type",
                         F.col("attname").alias("name"), F.col("attnotnull").alias("notnull"))


COLUMN_DICTIONARY_SQL = """
SELECT r.oid, r.relname, a.attnum, c.description AS comment, a.type, a.attname AS name,
       a.attnotnull AS notnull
FROM db_attributes a JOIN db_relations r ON a.attrelid = r.oid
LEFT JOIN db_comments c ON c.objoid = a.attrelid AND c.objsubid = a.attnum
WHERE a.attnum > 0
"""


def table_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordinary tables (relkind 'r') except names like 'pg_%' or 'sql_%' (case-sensitive, '_'
    any one character), with their relation comment, ordered by name then oid."""
    rel = read_table(spark, data_dir, "db_relations")
    kept = rel.where((F.col("relkind") == "r") & ~F.col("relname").like("pg_%")
                     & ~F.col("relname").like("sql_%"))
    com = (read_table(spark, data_dir, "db_comments").where(F.col("objsubid") == 0)
           .select(F.col("objoid").alias("oid"), F.col("description").alias("comment")))
    return (kept.join(com, "oid", "left")
            .select("oid", F.col("relname").alias("tabname"), "comment")
            .orderBy("tabname", "oid"))


TABLE_DICTIONARY_SQL = """
SELECT r.oid, r.relname AS tabname, c.description AS comment
FROM db_relations r LEFT JOIN db_comments c ON c.objoid = r.oid AND c.objsubid = 0
WHERE r.relkind = 'r' AND r.relname NOT LIKE 'pg_%' AND r.relname NOT LIKE 'sql_%'
ORDER BY tabname, oid
"""
