"""Sequence and transition-graph jobs compared with DuckDB over the raw tables."""

from affinis.plans import ratings_jobs as rj
from comparison import assert_same


def test_item_transition_graph(spark, sf001):
    assert_same(rj.item_transition_graph(spark, sf001), sf001, rj.ITEM_TRANSITION_GRAPH_SQL)


def test_item_transition_graph_odd_rows(spark, odd):
    assert_same(rj.item_transition_graph(spark, odd), odd, rj.ITEM_TRANSITION_GRAPH_SQL)


def test_user_sequences(spark, sf001):
    assert_same(rj.user_sequences(spark, sf001), sf001, rj.USER_SEQUENCES_SQL)


def test_source_totals(spark, sf001):
    assert_same(rj.source_totals(spark, sf001), sf001, rj.SOURCE_TOTALS_SQL)


def test_count_sources(spark, sf001):
    assert_same(rj.count_sources(spark, sf001), sf001, rj.COUNT_SOURCES_SQL)


def test_cumulative_weights(spark, sf001):
    assert_same(rj.cumulative_weights(spark, sf001), sf001, rj.CUMULATIVE_WEIGHTS_SQL)
