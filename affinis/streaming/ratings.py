"""Structured Streaming jobs over the rating feed.

The feed is a folder of Parquet files.  Files are expected in ingestion order, but one that arrives days late
counts in full.  Every job:

* reads the folder with ``readStream`` and a declared schema, a bounded number of files per
  micro-batch;
* drops re-sent copies by a table of the rows so far, kept by month of ``ingested_at``.  A copy carries the same
  ``ingested_at``, so a micro-batch is compared with the days that it holds and with nothing else;
* writes each micro-batch with ``foreachBatch`` into a ``batch=<id>`` sub-folder in overwrite
  mode, so a micro-batch replayed after a failure replaces its own output instead of adding
  to it; progress is recorded in the checkpoint folder, so a restart resumes after the last committed batch.

Result tables are merged with every micro-batch: it adds a part, which takes in parts before it so that few are left for readers
to add up.  A row is written again once for each doubling of the number of batches, not with every batch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from affinis.operators import sequences as seq
from affinis.session import cut_lineage
from affinis.sources.tables import SCHEMAS

LATE_AFTER_SECONDS = 24 * 3600
#: Parts that likes are kept in, by a hash of the user.
LIKE_PARTS = 16


def read_rating_stream(spark: SparkSession, feed_dir: str, files_per_trigger: int = 1) -> DataFrame:
    """The rating feed as a stream of raw rows."""
    return (spark.readStream.schema(SCHEMAS["ratings"])
            .option("maxFilesPerTrigger", files_per_trigger).parquet(feed_dir))


def without_copies(batch: DataFrame, batch_id: int, kept_dir: str) -> DataFrame:
    """The rows of a micro-batch that equal no other row of it or of an earlier one in every column.

    They are kept in ``kept_dir`` and read back from there.  A replayed batch looks at earlier batches only.
    """
    spark, names = batch.sparkSession, batch.columns
    day = F.coalesce(F.to_date("ingested_at"), F.lit("1970-01-01").cast("date"))
    rows = batch.dropDuplicates().withColumn("_day", day)
    schema = T.StructType([*rows.schema.fields, T.StructField("_month", T.DateType()), T.StructField("batch", T.LongType())])
    if batch_id:
        days = [r[0] for r in batch.select(day).distinct().collect()]
        months = sorted({d.replace(day=1) for d in days})
        earlier = (spark.read.schema(schema).parquet(kept_dir)
                   .where((F.col("batch") < batch_id) & F.col("_month").isin(months) & F.col("_day").isin(days)))
        if not earlier.isEmpty():
            same = [F.col(f"new.{c}").eqNullSafe(F.col(f"old.{c}")) for c in names]
            rows = rows.alias("new").join(earlier.alias("old"), same, "left_anti")
    folder = f"{kept_dir}/batch={batch_id}"
    rows.withColumn("_month", F.trunc("_day", "month")).write.mode("overwrite").partitionBy("_month").parquet(folder)
    return spark.read.schema(schema).parquet(folder).select(*names)


def new_pairs(rows: DataFrame, batch_id: int, pairs_dir: str) -> DataFrame:
    """The distinct ``(movie_id, user_id)`` pairs of a micro-batch that no earlier one had; they are added to ``pairs_dir``."""
    spark, keys = rows.sparkSession, ["movie_id", "user_id"]
    pairs = rows.select(*keys).distinct()
    if batch_id:
        earlier = spark.read.schema("movie_id long, user_id long, batch long").parquet(pairs_dir).where(F.col("batch") < batch_id)
        # Earlier pairs are many: they pass by a hash table of the batch's, so they are neither sorted nor held.
        known = earlier.select(*keys).join(pairs.hint("shuffle_hash"), keys, "left_semi")
        pairs = pairs.join(known, keys, "left_anti")
    folder = f"{pairs_dir}/batch={batch_id}"
    pairs.write.mode("overwrite").parquet(folder)
    return spark.read.schema("movie_id long, user_id long").parquet(folder)


def clean_channel(c: str = "channel") -> Column:
    return F.lower(F.trim(F.col(c)))


def _parts(last: int, first: int = 0) -> list[int]:
    """The batches whose parts of a merged table add up to all changes from batch ``first`` to ``last``."""
    parts = []
    while last >= first:
        parts.append(last)
        last = (last & (last + 1)) - 1
    return parts


def _merged(changes: DataFrame, path: str, batch_id: int, keys: list[str]) -> DataFrame:
    """The part that a batch adds to the table at ``path``: its ``changes``, with the parts that it replaces added to its sums."""
    replaced = _parts(batch_id - 1, batch_id & (batch_id + 1))
    if replaced:
        folders = [f"{path}/batch={k}" for k in replaced]
        changes = changes.unionByName(changes.sparkSession.read.schema(changes.schema).parquet(*folders))
    return _summed(changes, keys)


def _summed(changes: DataFrame, keys: list[str]) -> DataFrame:
    return changes.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in changes.columns if c not in keys])


def _newest(spark: SparkSession, path: str, keys: list[str]) -> DataFrame:
    """The merged table as of its last batch."""
    parts = spark.read.parquet(path)
    last = parts.agg(F.max("batch")).first()[0] or 0
    return _summed(parts.where(F.col("batch").isin(_parts(last))).drop("batch"), keys)


def _run(stream: DataFrame, write, checkpoint: str) -> StreamingQuery:
    query = (stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return query


def ingest(spark: SparkSession, feed_dir: str, clean_dir: str, quarantine_dir: str,
           checkpoint: str, files_per_trigger: int = 1) -> None:
    """Append valid rows (channel trimmed and lower-cased) to ``clean_dir`` and invalid rows,
    with a ``reason``, to ``quarantine_dir``; re-sent copies are dropped."""
    reason = F.when(F.col("rating").isNull(), "rating missing").otherwise("rating out of range")

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = without_copies(batch, batch_id, f"{checkpoint}-rows")
        (rows.where(seq.is_valid_rating()).withColumn("channel", clean_channel())
         .write.mode("overwrite").parquet(f"{clean_dir}/batch={batch_id}"))
        (rows.where(~F.coalesce(seq.is_valid_rating(), F.lit(False))).withColumn("reason", reason)
         .write.mode("overwrite").parquet(f"{quarantine_dir}/batch={batch_id}"))

    _run(read_rating_stream(spark, feed_dir, files_per_trigger), write, checkpoint)


def ingested_rows(spark: SparkSession, clean_dir: str) -> DataFrame:
    return spark.read.schema(SCHEMAS["ratings"]).parquet(clean_dir).select(
        "user_id", "movie_id", "rating", "rated_at", "ingested_at", "channel", "etl_date")


def maintain_movie_stats(spark: SparkSession, feed_dir: str, counts_dir: str, raters_dir: str,
                         checkpoint: str, files_per_trigger: int = 1) -> None:
    """Keep the distinct valid rows' count and rating sum per movie in ``counts_dir``, and the number of the
    movie's distinct raters in ``raters_dir``.

    An exact distinct count must remember every ``(movie_id, user_id)`` pair; they are kept as files, so memory doesn't bound them."""
    def write(batch: DataFrame, batch_id: int) -> None:
        rows = without_copies(batch.where(seq.is_valid_rating()), batch_id, f"{checkpoint}-rows")
        own = rows.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("total"))
        _merged(own, counts_dir, batch_id, ["movie_id"]).write.mode("overwrite").parquet(f"{counts_dir}/batch={batch_id}")
        users = new_pairs(rows, batch_id, f"{checkpoint}-pairs").groupBy("movie_id").agg(F.count(F.lit(1)).alias("n_users"))
        _merged(users, raters_dir, batch_id, ["movie_id"]).write.mode("overwrite").parquet(f"{raters_dir}/batch={batch_id}")

    _run(read_rating_stream(spark, feed_dir, files_per_trigger), write, checkpoint)


def movie_stats(spark: SparkSession, counts_dir: str, raters_dir: str) -> DataFrame:
    """The result table: ``movie_id, n_ratings, avg_rating, n_users``."""
    return _newest(spark, counts_dir, ["movie_id"]).join(_newest(spark, raters_dir, ["movie_id"]), "movie_id").select(
        "movie_id", F.col("n").alias("n_ratings"), (F.col("total") / F.col("n")).alias("avg_rating"), "n_users")


def is_late(max_delay_seconds: int = LATE_AFTER_SECONDS) -> Column:
    return F.unix_micros(F.col("ingested_at")) - F.col("rated_at") * 1_000_000 > max_delay_seconds * 1_000_000


def maintain_hourly_channel_counts(spark: SparkSession, feed_dir: str, counts_dir: str,
                                   late_dir: str, checkpoint: str,
                                   files_per_trigger: int = 1) -> None:
    """Keep the on-time distinct valid rows' count and rating sum per (UTC hour of ``rated_at``, channel)
    in ``counts_dir``; rows more than a day late go to ``late_dir``."""
    hour = F.timestamp_seconds(F.col("rated_at") - F.pmod(F.col("rated_at"), F.lit(3600)))
    channel = F.coalesce(clean_channel(), F.lit("unknown"))

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = without_copies(batch, batch_id, f"{checkpoint}-rows").where(seq.is_valid_rating())
        rows.where(is_late()).write.mode("overwrite").parquet(f"{late_dir}/batch={batch_id}")
        own = (rows.where(~is_late()).groupBy(hour.alias("hour"), channel.alias("channel"))
               .agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("total")))
        _merged(own, counts_dir, batch_id, ["hour", "channel"]).write.mode("overwrite").parquet(f"{counts_dir}/batch={batch_id}")

    _run(read_rating_stream(spark, feed_dir, files_per_trigger), write, checkpoint)


def hourly_channel_counts(spark: SparkSession, counts_dir: str) -> DataFrame:
    """The result table: ``hour, channel, n, avg_rating``."""
    return _newest(spark, counts_dir, ["hour", "channel"]).select("hour", "channel", "n", (F.col("total") / F.col("n")).alias("avg_rating"))


def likes_around(earlier: DataFrame, new: DataFrame) -> DataFrame:
    """The earlier likes next to which new ones can come: of each user with new likes, those since the first of them and the last one before it.

    Both tables name the ``part`` of the user.  The pairs among a user's older likes can't change, so these aren't put in order again.
    """
    time = F.coalesce("rated_at", F.lit(-2**63))  # as in the order of likes, a missing time comes first
    first = new.groupBy("user_id", "part").agg(F.min(time).alias("_first"))
    by_part = {r["part"]: r["_first"] for r in first.groupBy("part").agg(F.min("_first").alias("_first")).collect()}
    earlier = earlier.where(F.col("part").isin([*by_part]))
    # The bound for all users lets the scan leave out files whose likes are all older.
    recent = earlier.where((F.col("rated_at") >= min(by_part.values(), default=0)) | F.col("rated_at").isNull())
    since = recent.join(first, ["user_id", "part"]).where(time >= F.col("_first")).select("user_id", *seq.SEQUENCE_ORDER)
    last = (earlier.join(first, ["user_id", "part"]).where(time < F.col("_first"))
            .groupBy("user_id").agg(F.max(F.struct(*seq.SEQUENCE_ORDER)).alias("_last")).select("user_id", "_last.*"))
    return since.unionByName(last)


def maintain_transition_counts(spark: SparkSession, feed_dir: str, likes_dir: str,
                               counts_dir: str, checkpoint: str,
                               files_per_trigger: int = 1) -> None:
    """Keep movie-to-movie transition counts of consecutive likes up to date.

    A like arriving late is placed in its user's sequence by ``rated_at``: it replaces the
    pair it splits by two new ones.  Per micro-batch, only the new likes and the earlier ones around
    them are sequenced: their pairs before and after adding the batch are counted and the signed
    difference is merged into ``counts_dir``; the batch's likes are then added to ``likes_dir``.
    Likes are kept in parts by a hash of the user, and only the parts of users in the batch are read.  A
    replayed batch reads only the likes of earlier batches, so it writes the same version again.
    """
    like_cols = ["user_id", "movie_id", "rating", "rated_at"]
    schema = "user_id long, movie_id long, rating double, rated_at long, part int, batch long"

    def write(batch: DataFrame, batch_id: int) -> None:
        liked = batch.where(seq.is_valid_rating() & (F.col("rating") >= seq.LIKE_THRESHOLD))
        likes = without_copies(liked, batch_id, f"{checkpoint}-rows")
        new = likes.select(*like_cols, F.pmod(F.xxhash64("user_id"), F.lit(LIKE_PARTS)).cast("int").alias("part"))
        old = new.limit(0)
        if batch_id:
            earlier = spark.read.schema(schema).parquet(likes_dir).where(F.col("batch") < batch_id)
            old = cut_lineage(likes_around(earlier, new))
        old, liked = old.select(*like_cols), new.select(*like_cols)
        before = seq.transition_counts(seq.adjacent_pairs(old)).withColumnRenamed("weight", "_b")
        after = seq.transition_counts(seq.adjacent_pairs(old.unionByName(liked)))
        delta = (after.join(before, ["src", "dst"], "full")
                 .select("src", "dst", (F.coalesce("weight", F.lit(0))
                                        - F.coalesce("_b", F.lit(0))).alias("weight"))
                 .where(F.col("weight") != 0))
        _merged(delta, counts_dir, batch_id, ["src", "dst"]).write.mode("overwrite").parquet(f"{counts_dir}/batch={batch_id}")
        new.repartition("part").write.mode("overwrite").partitionBy("part").parquet(f"{likes_dir}/batch={batch_id}")

    _run(read_rating_stream(spark, feed_dir, files_per_trigger), write, checkpoint)


def transition_counts(spark: SparkSession, counts_dir: str) -> DataFrame:
    """The result table ``src, dst, weight``."""
    return _newest(spark, counts_dir, ["src", "dst"]).where("weight <> 0").select("src", "dst", "weight")
