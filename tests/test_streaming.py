"""Streaming jobs over feeds that don't arrive in order.  All ratings are made up for the tests."""

from datetime import datetime, timedelta, timezone

from affinis.operators import sequences as seq
from affinis.sources.tables import SCHEMAS
from affinis.streaming import ratings as rs

START = datetime(2025, 3, 10, 12, tzinfo=timezone.utc)


def _write(spark, folder, rows):
    """Ratings of ``(user, movie, rating, ingestion in days after the start, seconds before it at which they were given)``."""
    full = []
    for user, movie, rating, days, delay in rows:
        at = START + timedelta(days=days)
        full.append((user, movie, rating, int(at.timestamp() - delay), at, " App", at.date()))
    spark.createDataFrame(full, SCHEMAS["ratings"]).coalesce(1).write.parquet(folder)


def test_rows_that_arrive_days_late_are_kept_and_copies_dropped(spark, tmp_path):
    feed, run = f"{tmp_path}/feed", lambda: rs.ingest(spark, f"{feed}/*", f"{tmp_path}/clean", f"{tmp_path}/bad", f"{tmp_path}/progress")
    _write(spark, f"{feed}/a", [(1, 1, 4.0, 9, 5), (1, 2, 9.0, 9, 5)])
    run()
    _write(spark, f"{feed}/b", [(2, 1, 3.0, 6, 5), (2, 1, 3.0, 6, 5), (2, 3, None, 6, 5), (1, 1, 4.0, 9, 5)])
    run()
    _write(spark, f"{feed}/c", [(2, 1, 3.0, 6, 5), (3, 1, 3.0, 0, 5)])
    run()
    assert sorted(r["user_id"] for r in rs.ingested_rows(spark, f"{tmp_path}/clean").collect()) == [1, 2, 3]
    assert sorted(r["reason"] for r in spark.read.parquet(f"{tmp_path}/bad").collect()) == ["rating missing", "rating out of range"]


def test_half_a_second_past_a_day_is_late(spark, tmp_path):
    day = 24 * 3600
    at = START + timedelta(microseconds=500_000)
    rows = [(1, 1, 4.0, int(START.timestamp()) - day, when, "web", when.date()) for when in (START, at)]
    table = spark.createDataFrame(rows, SCHEMAS["ratings"])
    assert [r[0] for r in table.orderBy("ingested_at").select(rs.is_late()).collect()] == [False, True]


def test_result_table_is_merged_with_every_batch(spark, tmp_path):
    feed, counts, raters = (f"{tmp_path}/{n}" for n in ("feed", "counts", "raters"))
    for k, rows in enumerate([[(1, 1, 4.0, 1, 5), (2, 1, 2.0, 1, 5)], [(1, 1, 3.0, 5, 5), (3, 2, 5.0, 0, 5)]]):
        _write(spark, f"{feed}/{k}", rows)
        rs.maintain_movie_stats(spark, f"{feed}/*", counts, raters, f"{tmp_path}/progress")
    assert sorted(map(tuple, rs.movie_stats(spark, counts, raters).collect())) == [(1, 3, 3.0, 2), (2, 1, 5.0, 1)]
    newest = spark.read.parquet(f"{counts}/batch=1")
    assert sorted(map(tuple, newest.select("movie_id", "n", "total").collect())) == [(1, 3, 9.0), (2, 1, 5.0)]


def test_kept_rows_of_a_batch_lie_in_one_folder_a_month(spark, tmp_path):
    rows = spark.createDataFrame([(k, 1, None, 0, START + timedelta(days=k % 20), None, START.date()) for k in range(200)], SCHEMAS["ratings"])
    first = rs.without_copies(rows.where("user_id < 150"), 0, f"{tmp_path}/kept")
    assert first.count() == 150
    assert rs.without_copies(rows.union(rows), 1, f"{tmp_path}/kept").count() == 50
    assert sorted(p.name for p in (tmp_path / "kept" / "batch=0").iterdir() if p.is_dir()) == ["_month=2025-03-01"]


def test_raters_are_counted_once_without_a_state_store(spark, tmp_path):
    feed, counts, raters = (f"{tmp_path}/{n}" for n in ("feed", "counts", "raters"))
    for k, rows in enumerate([[(1, 1, 4.0, 1, 5), (2, 1, 2.0, 1, 5)], [(1, 1, 3.0, 5, 5), (3, 1, 9.0, 5, 5)], [(2, 1, 5.0, 9, 5), (4, 1, 1.0, 9, 5)]]):
        _write(spark, f"{feed}/{k}", rows)
        rs.maintain_movie_stats(spark, f"{feed}/*", counts, raters, f"{tmp_path}/progress")
    assert [tuple(r) for r in rs.movie_stats(spark, counts, raters).collect()] == [(1, 5, 3.0, 3)]
    assert not list(tmp_path.glob("progress*/**/state/*"))


def test_transition_parts_add_up_and_are_seldom_written_again(spark, tmp_path):
    feed, likes, counts = (f"{tmp_path}/{n}" for n in ("feed", "likes", "counts"))
    for k, movie in enumerate([1, 9, 5, 7, 3]):
        _write(spark, f"{feed}/{k}", [(1, movie, 4.0, movie, 5), (2 + k, 20 + k, 4.0, k, 5), (2 + k, 30 + k, 4.0, k, 4)])
        rs.maintain_transition_counts(spark, f"{feed}/*", likes, counts, f"{tmp_path}/progress")
    pairs = [(1, 3), (3, 5), (5, 7), (7, 9)] + [(20 + k, 30 + k) for k in range(5)]
    assert sorted(map(tuple, rs.transition_counts(spark, counts).collect())) == [(a, b, 1) for a, b in sorted(pairs)]
    assert spark.read.parquet(f"{counts}/batch=4").where("src = 20").count() == 0


def test_only_likes_around_new_ones_are_put_in_order_again(spark):
    likes = "user_id long, movie_id long, rating double, rated_at long, part int"
    at = lambda user, *times: [(user, 100 * user + (t or 0), 4.0, t, 0) for t in times]
    earlier = spark.createDataFrame(at(1, 10, 20, 30, 40) + at(2, 10) + at(3, None, 10) + at(4, None, 20, 20) + at(5, 10, 20), likes)
    new = spark.createDataFrame(at(1, 25, 35) + at(3, None) + at(4, 10) + at(5, 30), likes)
    found = [(r["user_id"], r["rated_at"]) for r in rs.likes_around(earlier, new).collect()]
    assert sorted(found, key=str) == [(1, 20), (1, 30), (1, 40), (3, 10), (3, None), (4, 20), (4, 20), (4, None), (5, 20)]
    assert rs.likes_around(earlier, new.limit(0)).isEmpty()


def test_transitions_of_batches_equal_those_of_the_whole_feed(spark, tmp_path):
    feed, likes, counts = (f"{tmp_path}/{n}" for n in ("feed", "likes", "counts"))
    rows = [(k % 3, k * 7 % 11, 4.0, None if k % 10 == 9 else k * 37 % 50, START + timedelta(days=k), "web" if k % 4 else None, START.date())
            for k in range(60)]
    for k in range(4):
        part = rows[15 * k:15 * (k + 1)] + rows[:15 * k:5]  # a few rows come again
        spark.createDataFrame(part + part[:2], SCHEMAS["ratings"]).coalesce(1).write.parquet(f"{feed}/{k}")
        rs.maintain_transition_counts(spark, f"{feed}/*", likes, counts, f"{tmp_path}/progress")
    whole = seq.transition_counts(seq.adjacent_pairs(seq.likes(spark.createDataFrame(rows, SCHEMAS["ratings"]))))
    assert sorted(map(tuple, rs.transition_counts(spark, counts).collect())) == sorted(map(tuple, whole.collect()))
