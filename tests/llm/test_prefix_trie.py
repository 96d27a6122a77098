"""The conversation trie against one built in memory.  All turns are made up for the tests."""

import random

import pytest
from trie_by_hand import nodes

from affinis.llm import prefix_trie

SCHEMA = "conv_id long, turn int, role string, text string, key string, depth int"


def _conversations():
    draw = random.Random(8)
    made = {c: [(draw.choice("ua"), draw.choice(["hi", "", "été", "x" * 9])) for _ in range(draw.choice([1, 2, 3, 6]))] for c in range(120)}
    made |= {c: made[c - 100][:2] + made[c - 60] for c in range(150, 170)}
    made |= {c: [("u", f"{k % 7}") for k in range(90)] for c in (200, 203, 207)}
    made[208] = made[200][:50] + [("a", "another way")] * 40
    return made


@pytest.mark.parametrize("max_cells", [prefix_trie.MAX_CELLS, 64])
def test_nodes_equal_those_built_in_memory(spark, max_cells):
    made = _conversations()
    rows = [(c, k or None, role, text or None, "x", 5) for c, turns in made.items() for k, (role, text) in enumerate(turns)]
    made |= {300: [], 301: []}
    ids = spark.createDataFrame([(c, 1) for c in [*made, 300]], "conv_id long, turn int")
    turns = prefix_trie.turn_digests(spark.createDataFrame([*rows, (None, 1, "u", "lost", "x", 5)], SCHEMA).repartition(5))
    got = prefix_trie.trie(turns, ids, max_cells).select(*prefix_trie.NODE).collect()
    assert len(got) == len(set(got))
    assert set(map(tuple, got)) == nodes(made)


def test_repeated_rows_are_turns_and_empty_tables_have_no_nodes(spark):
    twice = spark.createDataFrame([(1, 0, None, "a", "x", 5)] * 2 + [(2, None, "", "a", "x", 5)], SCHEMA)
    got = prefix_trie.trie(prefix_trie.turn_digests(twice))
    assert set(map(tuple, got.collect())) == nodes({1: [("", "a")] * 2, 2: [("", "a")]})
    assert prefix_trie.trie(prefix_trie.turn_digests(twice.limit(0))).count() == 0
