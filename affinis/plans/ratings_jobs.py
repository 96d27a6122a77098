"""Jobs over the rating log: cleaning, sequences, the item transition graph and reports.

Each job takes a SparkSession and the folder holding the raw tables and returns a DataFrame.
SQL constants beside a job state the same result for DuckDB over the raw tables, registered
as views under their table names; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from affinis.functions import vectors as vec
from affinis.functions.genres import canonical_genre
from affinis.operators import sequences as seq
from affinis.operators import stats
from affinis.operators.dimensions import latest_per_key, merge_latest
from affinis.operators.ordering import latest_value
from affinis.session import run_database, run_folder
from affinis.sources import catalog
from affinis.sources.tables import SCHEMAS, read_table

_VALID_SQL = """
valid AS (
  SELECT DISTINCT * FROM ratings
  WHERE rating IS NOT NULL AND rating >= 0.5 AND rating <= 5.0
), likes AS (
  SELECT * FROM valid WHERE rating >= 3.5
), pairs AS (
  SELECT movie_id AS src,
         lead(movie_id) OVER (PARTITION BY user_id ORDER BY rated_at, movie_id, rating) AS dst
  FROM likes
), edges AS (
  SELECT src, dst, count(*) AS weight FROM pairs WHERE dst IS NOT NULL GROUP BY src, dst
)"""


def _ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ratings")


def item_transition_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movie-to-movie graph of consecutive likes per user, with counts and probabilities."""
    return seq.item_transition_graph(_ratings(spark, data_dir))


ITEM_TRANSITION_GRAPH_SQL = f"""
WITH {_VALID_SQL}
SELECT src, dst, weight, CAST(weight AS DOUBLE) / sum(weight) OVER (PARTITION BY src) AS prob
FROM edges
"""


def _transition_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return seq.transition_counts(seq.adjacent_pairs(seq.likes(_ratings(spark, data_dir))))


def user_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's liked movies in time order, repeats kept."""
    return seq.user_sequences(seq.likes(_ratings(spark, data_dir)))


USER_SEQUENCES_SQL = f"""
WITH {_VALID_SQL}
SELECT user_id, list(movie_id ORDER BY rated_at, movie_id, rating) AS movie_ids,
       CAST(count(*) AS BIGINT) AS n_items
FROM likes GROUP BY user_id
"""


def source_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outgoing pair weight per movie, with the grand total on every row."""
    totals = seq.source_totals(_transition_edges(spark, data_dir))
    return seq.with_global_total(totals, "out_weight", "total_weight").select(
        "src", F.col("out_weight").cast("long").alias("out_weight"),
        F.col("total_weight").cast("long").alias("total_weight"))


SOURCE_TOTALS_SQL = f"""
WITH {_VALID_SQL}, t AS (SELECT src, CAST(sum(weight) AS BIGINT) AS out_weight FROM edges GROUP BY src)
SELECT src, out_weight, CAST(sum(out_weight) OVER () AS BIGINT) AS total_weight FROM t
"""


def count_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of distinct movies with at least one successor."""
    return seq.count_sources(_transition_edges(spark, data_dir))


COUNT_SOURCES_SQL = f"""
WITH {_VALID_SQL}
SELECT CAST(count(DISTINCT src) AS BIGINT) AS n_sources FROM edges
"""


def cumulative_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running pair weight within each source movie, ordered by destination."""
    return seq.cumulative_weights(_transition_edges(spark, data_dir)).select(
        "src", "dst", "weight", F.col("cum_weight").cast("long").alias("cum_weight"))


CUMULATIVE_WEIGHTS_SQL = f"""
WITH {_VALID_SQL}
SELECT src, dst, weight,
       CAST(sum(weight) OVER (PARTITION BY src ORDER BY dst
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS cum_weight
FROM edges
"""


# ---------------------------------------------------------------------------------------------
# Counts, profiles and filters over the raw log

def count_by(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of rows per channel value as stored."""
    return _ratings(spark, data_dir).groupBy("channel").agg(F.count(F.lit(1)).alias("n"))


COUNT_BY_SQL = "SELECT channel, count(*) AS n FROM ratings GROUP BY channel"


def count_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two-way frequencies of rating value by channel."""
    return (_ratings(spark, data_dir).groupBy("rating", "channel")
            .agg(F.count(F.lit(1)).alias("n")))


COUNT_BY_CLASS_SQL = "SELECT rating, channel, count(*) AS n FROM ratings GROUP BY rating, channel"


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shape, names, types and non-null counts of the ratings table."""
    return stats.profile(_ratings(spark, data_dir))


PROFILE_COLUMNS_SQL = "\nUNION ALL\n".join(
    f"SELECT {i + 1} AS position, '{f.name}' AS column_name, "
    f"'{f.dataType.simpleString()}' AS data_type, count({f.name}) AS non_null, "
    f"count(*) AS rows FROM ratings"
    for i, f in enumerate(SCHEMAS["ratings"].fields))


def drop_null_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows without any null, and without a NaN rating."""
    return _ratings(spark, data_dir).na.drop(how="any")


DROP_NULL_ROWS_SQL = """
SELECT * FROM ratings
WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rating IS NOT NULL AND NOT isnan(rating)
  AND rated_at IS NOT NULL AND ingested_at IS NOT NULL AND channel IS NOT NULL AND etl_date IS NOT NULL
"""

TRAINING_CUTOFF_EPOCH = 1751328000  # 2025-07-01 00:00:00 UTC


def training_rows_before(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows rated strictly before the training cutoff."""
    return _ratings(spark, data_dir).where(F.col("rated_at") < F.lit(TRAINING_CUTOFF_EPOCH))


TRAINING_ROWS_BEFORE_SQL = f"SELECT * FROM ratings WHERE rated_at < {TRAINING_CUTOFF_EPOCH}"


def class_values_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating values of the 'app' channel, exactly as stored, without missing ratings."""
    return (_ratings(spark, data_dir)
            .where((F.col("channel") == "app") & F.col("rating").isNotNull())
            .select("rating"))


CLASS_VALUES_NOT_NULL_SQL = \
    "SELECT rating FROM ratings WHERE channel = 'app' AND rating IS NOT NULL"


def top_rows(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The k movies with the most distinct valid ratings; ties to the smaller movie_id.

    ``orderBy(...).limit(k)`` runs as a top-k per task plus one merge, never a full sort.
    """
    counts = (seq.valid_distinct_ratings(_ratings(spark, data_dir))
              .groupBy("movie_id").agg(F.count(F.lit(1)).alias("n")))
    top = counts.orderBy(F.col("n").desc(), F.col("movie_id")).limit(k)
    w = Window.orderBy(F.col("n").desc(), F.col("movie_id"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "movie_id", "n")


TOP_ROWS_SQL = """
WITH v AS (SELECT DISTINCT * FROM ratings WHERE rating IS NOT NULL AND rating >= 0.5 AND rating <= 5.0),
c AS (SELECT movie_id, count(*) AS n FROM v GROUP BY movie_id)
SELECT CAST(row_number() OVER (ORDER BY n DESC, movie_id) AS INTEGER) AS rank, movie_id, n
FROM c ORDER BY n DESC, movie_id LIMIT 5
"""

SLICE_ORDER = ["ingested_at", "user_id", "movie_id", "rated_at", "rating", "channel"]


def slice_rows(spark: SparkSession, data_dir: str, start: int = 1001, n: int = 10) -> DataFrame:
    """Rows at 1-based positions ``start`` .. ``start + n - 1`` under a total order.

    ``orderBy().offset().limit()`` keeps only the first ``start + n`` rows of each task.
    """
    order = [F.col(c).asc_nulls_first() for c in SLICE_ORDER]
    block = _ratings(spark, data_dir).orderBy(*order).offset(start - 1).limit(n)
    w = Window.orderBy(*order)
    return block.select((F.row_number().over(w) + F.lit(start - 1)).cast("long").alias("position"),
                        "user_id", "movie_id", "rating")


SLICE_ROWS_SQL = """
WITH o AS (
  SELECT user_id, movie_id, rating,
         row_number() OVER (ORDER BY ingested_at, user_id, movie_id, rated_at,
                                     rating NULLS FIRST, channel NULLS FIRST) AS position
  FROM ratings)
SELECT CAST(position AS BIGINT) AS position, user_id, movie_id, rating FROM o
WHERE position BETWEEN 1001 AND 1010
"""


# ---------------------------------------------------------------------------------------------
# Distribution reports

def _valid_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return _ratings(spark, data_dir).where(seq.is_valid_rating())


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot numbers of valid ratings per channel."""
    return stats.box_stats(_valid_rows(spark, data_dir), "channel", "rating")


_VALID_ROWS_SQL = "SELECT * FROM ratings WHERE rating IS NOT NULL AND rating >= 0.5 AND rating <= 5.0"

BOX_STATS_SQL = f"""
WITH v AS ({_VALID_ROWS_SQL}),
q AS (SELECT channel, count(*) AS n, quantile_cont(rating, 0.25) AS q1,
             quantile_cont(rating, 0.5) AS median, quantile_cont(rating, 0.75) AS q3
      FROM v GROUP BY channel),
b AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q)
SELECT b.channel, b.n, b.q1, b.median, b.q3,
       min(CASE WHEN v.rating >= b.lo THEN v.rating END) AS lo_whisker,
       max(CASE WHEN v.rating <= b.hi THEN v.rating END) AS hi_whisker,
       CAST(sum(CASE WHEN v.rating < b.lo OR v.rating > b.hi THEN 1 ELSE 0 END) AS BIGINT) AS outliers
FROM b JOIN v ON b.channel IS NOT DISTINCT FROM v.channel
GROUP BY b.channel, b.n, b.q1, b.median, b.q3
"""


def class_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaussian kernel density of valid ratings per channel on the grid 0.0 .. 6.0 by 0.1."""
    return stats.kernel_density(_valid_rows(spark, data_dir), "channel", "rating", 0.0, 6.0, 10)


CLASS_DENSITY_SQL = f"""
WITH v AS ({_VALID_ROWS_SQL}),
s AS (SELECT channel, count(*) AS n, stddev_samp(rating) AS sd FROM v GROUP BY channel),
h AS (SELECT channel, n, sd * pow(n, -0.2) AS h FROM s WHERE n >= 2 AND sd > 0),
g AS (SELECT CAST(i AS DOUBLE) / 10.0 AS grid FROM range(0, 61) t(i))
SELECT h.channel, g.grid,
       sum(exp(-(((g.grid - v.rating) / h.h) * ((g.grid - v.rating) / h.h)) / 2))
         / (h.n * h.h * sqrt(2 * pi())) AS density
FROM h JOIN v ON h.channel IS NOT DISTINCT FROM v.channel, g
GROUP BY h.channel, g.grid, h.n, h.h
"""


def approx_distinct_raters(spark: SparkSession, data_dir: str, rsd: float = 0.02) -> DataFrame:
    """HyperLogLog++ estimate of distinct raters per movie (mergeable partial sketches)."""
    return (_ratings(spark, data_dir).groupBy("movie_id")
            .agg(F.approx_count_distinct("user_id", rsd).alias("raters")))


def approx_rating_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of distinct valid ratings per movie.

    ``percentile_approx`` keeps a bounded quantile summary per group, so a hot movie costs
    the same memory as any other; the returned values are actual ratings.
    """
    q = F.percentile_approx("rating", [0.5, 0.9], accuracy)
    return (seq.valid_distinct_ratings(_ratings(spark, data_dir)).groupBy("movie_id")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("movie_id", "n", F.col("_q")[0].alias("median"), F.col("_q")[1].alias("p90")))


# ---------------------------------------------------------------------------------------------
# Feed monitoring

KNOWN_CHANNELS = ["web", "app", "tv", "partner"]


def validation_counts(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Per load date: rows and the count of each defect kind (a row may have several).

    Identical rows are grouped once (one shuffle); every defect is then a weighted sum over
    the groups, and 'resent' is the group size minus one.  The catalog lookup is a left join
    on the distinct catalog ids.
    """
    groups = ratings.groupBy(*ratings.columns).agg(F.count(F.lit(1)).alias("_c"))
    known = movies.select("movie_id").distinct().withColumn("_known", F.lit(True))
    flagged = groups.join(known, "movie_id", "left")
    c = F.col("_c")
    rating = F.col("rating")
    late = (F.unix_micros("ingested_at") - F.col("rated_at") * 1_000_000) > 86_400 * 1_000_000
    bad_channel = F.col("channel").isNull() | ~F.col("channel").isin(*KNOWN_CHANNELS)

    def weighted(cond):
        return F.sum(F.when(cond, c).otherwise(0)).cast("long")

    return flagged.groupBy("etl_date").agg(
        F.sum(c).cast("long").alias("rows"),
        weighted(rating.isNull()).alias("null_rating"),
        weighted(rating.isNotNull() & ((rating < 0.5) | (rating > 5.0))).alias("bad_rating"),
        weighted(F.col("_known").isNull()).alias("unknown_movie"),
        F.sum(c - 1).cast("long").alias("resent"),
        weighted(late).alias("late"),
        weighted(bad_channel).alias("bad_channel"))


def ratings_validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per load date, row and defect counts of the raw feed, saved as a table partitioned by
    etl_date and returned as read back."""
    report = validation_counts(_ratings(spark, data_dir), read_table(spark, data_dir, "movies"))
    db = run_database(spark, "monitoring")
    table = f"{db}.ratings_validation"
    catalog.save_partitioned(report, table, ["etl_date"])
    return spark.table(table).select("etl_date", "rows", "null_rating", "bad_rating",
                                     "unknown_movie", "resent", "late", "bad_channel")


RATINGS_VALIDATION_REPORT_SQL = """
WITH g AS (SELECT user_id, movie_id, rating, rated_at, ingested_at, channel, etl_date, count(*) AS c
           FROM ratings GROUP BY ALL),
m AS (SELECT DISTINCT movie_id FROM movies)
SELECT etl_date,
  CAST(sum(c) AS BIGINT) AS rows,
  CAST(sum(CASE WHEN rating IS NULL THEN c ELSE 0 END) AS BIGINT) AS null_rating,
  CAST(sum(CASE WHEN rating IS NOT NULL AND (rating < 0.5 OR rating > 5.0) THEN c ELSE 0 END) AS BIGINT) AS bad_rating,
  CAST(sum(CASE WHEN m.movie_id IS NULL THEN c ELSE 0 END) AS BIGINT) AS unknown_movie,
  CAST(sum(c - 1) AS BIGINT) AS resent,
  CAST(sum(CASE WHEN epoch_us(ingested_at) - rated_at * 1000000 > 86400000000 THEN c ELSE 0 END) AS BIGINT) AS late,
  CAST(sum(CASE WHEN channel IS NULL OR channel NOT IN ('web', 'app', 'tv', 'partner') THEN c ELSE 0 END) AS BIGINT) AS bad_channel
FROM g LEFT JOIN m ON g.movie_id = m.movie_id
GROUP BY etl_date
"""


# ---------------------------------------------------------------------------------------------
# Catalog joins: genres, features and affinities

def ratings_with_profile_then(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every ratings row with the rater's name, country and segment as they stood when the rating was given.

    Ratings and profile versions are put in one order of time per user, and each rating takes the latest version before it, so
    neither users with many ratings nor those with many versions multiply rows.  Without a version that old, the values are null.
    """
    profile = ["username", "country", "segment"]
    ratings = read_table(spark, data_dir, "ratings").select(
        "user_id", F.timestamp_seconds("rated_at").alias("at"), F.lit(1).alias("kind"), F.struct("movie_id", "rating", "rated_at").alias("row"))
    versions = read_table(spark, data_dir, "users").select(
        "user_id", F.col("updated_at").alias("at"), F.lit(0).alias("kind"), F.struct(*profile, F.col("updated_at").alias("profile_since")).alias("version"))
    events = ratings.unionByName(versions, allowMissingColumns=True)
    found = latest_value(events, "user_id", ["at", "kind"], "version", "then").where("kind = 1")
    return found.select("user_id", "row.*", *[F.col(f"then.{c}").alias(c) for c in [*profile, "profile_since"]])


RATINGS_WITH_PROFILE_THEN_SQL = """
WITH v AS (SELECT DISTINCT ON (user_id, updated_at) * FROM users)
SELECT r.user_id, r.movie_id, r.rating, r.rated_at, v.username, v.country, v.segment, v.updated_at
FROM ratings r ASOF LEFT JOIN v ON v.user_id = r.user_id AND v.updated_at <= to_timestamp(r.rated_at)
"""


def movie_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per genre token of each movie: 1-based position, token as stored, token count."""
    movies = read_table(spark, data_dir, "movies").where(F.col("genres").isNotNull())
    tokens = F.split(F.col("genres"), r"\|")
    return (movies.select("movie_id", F.posexplode(tokens).alias("_p", "genre"),
                          F.size(tokens).alias("n_genres"))
            .select("movie_id", (F.col("_p") + 1).cast("int").alias("pos"), "genre",
                    F.col("n_genres").cast("int").alias("n_genres")))


MOVIE_GENRES_SQL = """
SELECT movie_id, CAST(p AS INTEGER) AS pos, string_split(genres, '|')[p] AS genre,
       CAST(len(string_split(genres, '|')) AS INTEGER) AS n_genres
FROM movies, range(1, len(string_split(genres, '|')) + 1) t(p)
WHERE genres IS NOT NULL
"""


def movie_genre_rating_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per vocabulary genre: movies, distinct valid ratings, mean rating and distinct raters.

    Ratings are first reduced to one row per (movie, user) with count and sum, so the join to
    the genre table carries at most one row per rating pair; a hot movie is split by AQE's
    skew-join handling.
    """
    movies = read_table(spark, data_dir, "movies")
    tokens = movies.select("movie_id", F.explode(F.split(F.col("genres"), r"\|")).alias("_t"))
    movie_genre = (tokens.select("movie_id", canonical_genre("_t").alias("genre"))
                   .where(F.col("genre").isNotNull()).distinct())
    n_movies = movie_genre.groupBy("genre").agg(F.count(F.lit(1)).alias("n_movies"))
    per_pair = (seq.valid_distinct_ratings(_ratings(spark, data_dir))
                .groupBy("movie_id", "user_id")
                .agg(F.count(F.lit(1)).alias("_c"), F.sum("rating").alias("_s")))
    per_genre_user = (per_pair.join(movie_genre, "movie_id")
                      .groupBy("genre", "user_id")
                      .agg(F.sum("_c").alias("_c"), F.sum("_s").alias("_s")))
    rated = per_genre_user.groupBy("genre").agg(
        F.sum("_c").alias("_n"), F.sum("_s").alias("_sum"), F.count(F.lit(1)).alias("_u"))
    return (n_movies.join(rated, "genre", "left")
            .select("genre", "n_movies",
                    F.coalesce(F.col("_n"), F.lit(0)).cast("long").alias("n_ratings"),
                    (F.col("_sum") / F.col("_n")).alias("avg_rating"),
                    F.coalesce(F.col("_u"), F.lit(0)).cast("long").alias("n_raters")))


MOVIE_GENRE_RATING_REPORT_SQL = """
WITH vocab(genre) AS (VALUES ('Film-Noir'), ('Action'), ('Adventure'), ('Horror'), ('Romance'),
  ('War'), ('Comedy'), ('Western'), ('Documentary'), ('Sci-Fi'), ('Drama'), ('Thriller'),
  ('Crime'), ('Fantasy'), ('Animation'), ('IMAX'), ('Mystery'), ('Children'), ('Musical')),
tok AS (SELECT movie_id, unnest(string_split(genres, '|')) AS t FROM movies WHERE genres IS NOT NULL),
mg AS (SELECT DISTINCT tok.movie_id, vocab.genre FROM tok JOIN vocab ON lower(trim(tok.t)) = lower(vocab.genre)),
v AS (SELECT DISTINCT * FROM ratings WHERE rating IS NOT NULL AND rating >= 0.5 AND rating <= 5.0),
nm AS (SELECT genre, count(*) AS n_movies FROM mg GROUP BY genre),
r AS (SELECT mg.genre, count(*) AS n, avg(v.rating) AS a, count(DISTINCT v.user_id) AS u
      FROM v JOIN mg ON v.movie_id = mg.movie_id GROUP BY mg.genre)
SELECT nm.genre, CAST(nm.n_movies AS BIGINT) AS n_movies, CAST(coalesce(r.n, 0) AS BIGINT) AS n_ratings,
       r.a AS avg_rating, CAST(coalesce(r.u, 0) AS BIGINT) AS n_raters
FROM nm LEFT JOIN r ON nm.genre = r.genre
"""


def latest_users(users: DataFrame) -> DataFrame:
    """Current profile per user: the version with the greatest updated_at."""
    return latest_per_key(users, ["user_id"], ["updated_at"])


def user_movie_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dot product of the user's and the movie's feature vectors for every rated pair."""
    pairs = _ratings(spark, data_dir).select("user_id", "movie_id").distinct()
    users = latest_users(read_table(spark, data_dir, "users")).select(
        "user_id", F.col("features").alias("_uf"))
    movies = read_table(spark, data_dir, "movies").select("movie_id", F.col("features").alias("_mf"))
    return (pairs.join(users, "user_id").join(movies, "movie_id")
            .select("user_id", "movie_id", vec.dot("_uf", "_mf").alias("affinity")))


USER_MOVIE_AFFINITY_SQL = """
WITH p AS (SELECT DISTINCT user_id, movie_id FROM ratings),
u AS (SELECT user_id, arg_max(features, updated_at) AS f FROM users GROUP BY user_id)
SELECT p.user_id, p.movie_id,
       CASE WHEN len(u.f) = len(m.features)
            THEN list_sum(list_transform(list_zip(u.f, m.features),
                                         lambda x: CAST(x[1] AS DOUBLE) * CAST(x[2] AS DOUBLE))) END AS affinity
FROM p JOIN u ON p.user_id = u.user_id JOIN movies m ON p.movie_id = m.movie_id
"""


def lookup_embeddings(spark: SparkSession, data_dir: str, size: int = 10) -> DataFrame:
    """Each rated (user, movie) pair with the movie's feature vector, zeros when unknown."""
    pairs = _ratings(spark, data_dir).select("user_id", "movie_id").distinct()
    movies = read_table(spark, data_dir, "movies").select("movie_id", F.col("features").alias("_f"))
    return (pairs.join(movies, "movie_id", "left")
            .select("user_id", "movie_id",
                    F.coalesce(F.col("_f"), vec.zeros(size, "float")).alias("movie_vector")))


LOOKUP_EMBEDDINGS_SQL = """
SELECT p.user_id, p.movie_id,
       coalesce(m.features, [0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0]::FLOAT[]) AS movie_vector
FROM (SELECT DISTINCT user_id, movie_id FROM ratings) p LEFT JOIN movies m ON p.movie_id = m.movie_id
"""


def fill_null_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """User rows with 'unknown' names, 'Missing' countries and segment -1 where absent."""
    return read_table(spark, data_dir, "users").na.fill(
        {"username": "unknown", "country": "Missing", "segment": -1})


FILL_NULL_DEFAULTS_SQL = """
SELECT user_id, coalesce(username, 'unknown') AS username, coalesce(country, 'Missing') AS country,
       signup_at, updated_at, features, coalesce(segment, -1) AS segment, etl_date
FROM users
"""


# ---------------------------------------------------------------------------------------------
# Current-state tables maintained by merges

def _merge_in_batches(spark: SparkSession, batches: list[DataFrame], keys: list[str],
                      version: list[str], purpose: str) -> DataFrame:
    """Apply each batch to a Parquet table with a latest-version merge and return the table.

    After each merge the table is written to a fresh folder, which also cuts the lineage.
    """
    folder = run_folder(spark, purpose)
    target = None
    for i, batch in enumerate(batches):
        merged = merge_latest(target, batch, keys, version)
        path = f"{folder}/v{i}"
        merged.write.mode("error").parquet(path)
        target = spark.read.schema(merged.schema).parquet(path)
    return target


def ratings_latest_per_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current rating per (user, movie): the latest rated_at, then ingested_at, then rating.

    The feed is applied in two load batches (before and from 2025) to the target table;
    merging is an aggregate, so replaying any batch leaves the table unchanged.
    """
    cols = ["user_id", "movie_id", "rating", "rated_at", "ingested_at"]
    valid = _ratings(spark, data_dir).where(seq.is_valid_rating())
    split = F.col("etl_date") < F.lit("2025-01-01").cast("date")
    batches = [valid.where(split).select(*cols), valid.where(~split).select(*cols)]
    return _merge_in_batches(spark, batches, ["user_id", "movie_id"],
                             ["rated_at", "ingested_at", "rating"], "latest-ratings")


RATINGS_LATEST_PER_PAIR_SQL = """
SELECT user_id, movie_id, x.rating AS rating, x.rated_at AS rated_at, x.ingested_at AS ingested_at
FROM (SELECT user_id, movie_id,
             arg_max({'rating': rating, 'rated_at': rated_at, 'ingested_at': ingested_at},
                     (rated_at, ingested_at, rating)) AS x
      FROM ratings WHERE rating IS NOT NULL AND rating >= 0.5 AND rating <= 5.0
      GROUP BY user_id, movie_id)
"""


def users_profile_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current profile per user from the profile change feed, merged load date by load date
    in two batches; an older version never replaces a newer one."""
    users = read_table(spark, data_dir, "users")
    split = F.col("etl_date") < F.lit("2025-01-01").cast("date")
    batches = [users.where(~split), users.where(split)]
    return _merge_in_batches(spark, batches, ["user_id"], ["updated_at"], "current-users")


USERS_PROFILE_UPSERT_SQL = """
SELECT x.* FROM (SELECT arg_max(users, updated_at) AS x FROM users GROUP BY user_id)
"""
