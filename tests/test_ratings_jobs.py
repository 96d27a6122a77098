"""Rating-log jobs compared with their DuckDB statements, on regular and odd-row tables."""

import pytest

from affinis.plans import ratings_jobs as rj
from comparison import assert_same, rows_of, sql_rows

EXACT = ["count_by", "count_by_class", "profile_columns", "drop_null_rows", "training_rows_before",
         "class_values_not_null", "top_rows", "slice_rows", "box_stats", "class_density",
         "ratings_validation_report", "movie_genres", "movie_genre_rating_report",
         "user_movie_affinity", "lookup_embeddings", "fill_null_defaults",
         "ratings_latest_per_pair", "users_profile_upsert", "ratings_with_profile_then"]


@pytest.mark.parametrize("name", EXACT)
def test_matches_sql(spark, sf001, name):
    assert_same(getattr(rj, name)(spark, sf001), sf001, getattr(rj, name.upper() + "_SQL"))


@pytest.mark.parametrize("name", EXACT)
def test_matches_sql_on_odd_rows(spark, odd, name):
    assert_same(getattr(rj, name)(spark, odd), odd, getattr(rj, name.upper() + "_SQL"))


def test_approx_distinct_raters(spark, sf001):
    got = dict(rows_of(rj.approx_distinct_raters(spark, sf001)))
    exact = dict(sql_rows(sf001, "SELECT movie_id, count(DISTINCT user_id) FROM ratings GROUP BY 1"))
    assert got.keys() == exact.keys()
    close = sum(abs(got[k] - exact[k]) <= 0.1 * exact[k] for k in exact)
    assert close >= 0.95 * len(exact)


def test_approx_rating_quantiles(spark, sf001):
    got = rows_of(rj.approx_rating_quantiles(spark, sf001))
    values = {}
    for m, r in sql_rows(sf001, "SELECT DISTINCT * FROM ratings WHERE rating BETWEEN 0.5 AND 5.0"
                                " AND rating IS NOT NULL")[0:0] or []:
        values.setdefault(m, []).append(r)
    rows = sql_rows(sf001, "SELECT movie_id, rating FROM (SELECT DISTINCT * FROM ratings "
                           "WHERE rating IS NOT NULL AND rating >= 0.5 AND rating <= 5.0)")
    for m, r in rows:
        values.setdefault(m, []).append(r)
    assert len(got) == len(values)
    for movie, n, median, p90 in got:
        vals = sorted(values[movie])
        assert n == len(vals)
        for q, v in ((0.5, median), (0.9, p90)):
            ranks = [i for i, x in enumerate(vals) if x == v]
            assert ranks, (movie, v)
            target = q * n
            err = min(abs(i - target) for i in range(ranks[0], ranks[-1] + 2))
            assert err <= 0.01 * n + 1
