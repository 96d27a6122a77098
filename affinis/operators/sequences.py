"""Behaviour sequences and the item transition graph built from them.

A user's liked items, in time order, form a sequence; consecutive items form directed pairs;
pair counts form a weighted item graph whose normalised weights are transition
probabilities.  Random walks and item embeddings are built on that graph.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from affinis.operators.ordering import next_in_order, running_total

MIN_RATING = 0.5
MAX_RATING = 5.0
LIKE_THRESHOLD = 3.5


def is_valid_rating(col: str = "rating") -> Column:
    """A rating is usable when it is present and within the scale 0.5 .. 5.0."""
    c = F.col(col)
    return c.isNotNull() & (c >= MIN_RATING) & (c <= MAX_RATING)


def valid_distinct_ratings(ratings: DataFrame) -> DataFrame:
    """Valid ratings with exact re-sent copies counted once."""
    return ratings.where(is_valid_rating()).dropDuplicates()


def likes(ratings: DataFrame, threshold: float = LIKE_THRESHOLD) -> DataFrame:
    """Distinct valid ratings of at least ``threshold``, narrowed to the sequence columns."""
    return (valid_distinct_ratings(ratings)
            .where(F.col("rating") >= threshold)
            .select("user_id", "movie_id", "rating", "rated_at"))


SEQUENCE_ORDER = ("rated_at", "movie_id", "rating")


def adjacent_pairs(events: DataFrame, by: str = "user_id", item: str = "movie_id",
                   order: Sequence[str] = SEQUENCE_ORDER) -> DataFrame:
    """Each event paired with the next event of the same ``by``: rows ``(src, dst)``.

    Pairs never cross ``by`` values and self-pairs are kept.  Hot keys are split over tasks
    (see :mod:`affinis.operators.ordering`).
    """
    nxt = next_in_order(events.select(by, item, *[c for c in order if c != item]),
                        by, list(order), item, "_next")
    return (nxt.where(F.col("_next").isNotNull())
            .select(F.col(item).alias("src"), F.col("_next").alias("dst")))


def transition_counts(pairs: DataFrame) -> DataFrame:
    """Number of occurrences of each directed pair: ``(src, dst, weight)``."""
    return pairs.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("weight"))


def source_totals(edges: DataFrame, weight: str = "weight") -> DataFrame:
    """Outgoing weight of each source: ``(src, out_weight)`` (a partial aggregate)."""
    return edges.groupBy("src").agg(F.sum(weight).alias("out_weight"))


def transition_probabilities(edges: DataFrame, weight: str = "weight") -> DataFrame:
    """Attach ``prob`` = weight / outgoing weight of the source.

    The per-source total is an aggregate joined back on ``src`` rather than a window, so a
    hub source is summed with map-side partial aggregation; AQE splits the skewed join.
    """
    totals = source_totals(edges, weight)
    return (edges.join(totals, "src")
            .withColumn("prob", F.col(weight).cast("double") / F.col("out_weight"))
            .drop("out_weight"))


def item_transition_graph(ratings: DataFrame, threshold: float = LIKE_THRESHOLD) -> DataFrame:
    """``(src, dst, weight, prob)``: consecutive likes per user, counted and normalised."""
    edges = transition_counts(adjacent_pairs(likes(ratings, threshold)))
    return transition_probabilities(edges).select("src", "dst", "weight", "prob")


def user_sequences(events: DataFrame, by: str = "user_id", item: str = "movie_id",
                   order: Sequence[str] = SEQUENCE_ORDER, out: str = "movie_ids") -> DataFrame:
    """One row per ``by`` value with its items in order, repeats kept, and their count.

    ``collect_list`` runs as a partial aggregate, so each task ships one buffer per user;
    the final array of a user is the result itself and cannot be split further.
    """
    key = F.struct(*[F.col(c) for c in order], F.col(item).alias("_item"))
    return (events.groupBy(by)
            .agg(F.sort_array(F.collect_list(key)).alias("_seq"))
            .select(by, F.col(f"_seq._item").alias(out))
            .withColumn("n_items", F.size(out).cast("long")))


def cumulative_weights(edges: DataFrame, weight: str = "weight", out: str = "cum_weight") -> DataFrame:
    """Running weight within each source, ordered by destination (inclusive)."""
    return running_total(edges, "src", ["dst"], weight, out)


def count_sources(edges: DataFrame) -> DataFrame:
    """One row: the number of distinct sources, i.e. items with a successor."""
    return edges.agg(F.count_distinct("src").alias("n_sources"))


def with_global_total(df: DataFrame, value: str, out: str) -> DataFrame:
    """Attach the sum of ``value`` over all rows to every row.

    The total is a one-row global aggregate; joining one row to every row is a broadcast of a
    single row, not a pairing of two tables.
    """
    total = df.agg(F.sum(value).alias(out))
    return df.crossJoin(F.broadcast(total))
