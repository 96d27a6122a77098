"""Communities: planted groups are found, and modularity by a plain count over the links."""

from collections import Counter

from affinis.operators.communities import communities
from affinis.plans.citation_jobs import citation_communities
from comparison import rows_of, sql_rows


def _modularity(places, links):
    inside, degrees = Counter(), Counter()
    for a, b in links:
        inside[places[a]] += places[a] == places[b]
        degrees[places[a]] += 1
        degrees[places[b]] += 1
    return sum(inside[c] / len(links) - (d / (2 * len(links))) ** 2 for c, d in degrees.items())


def test_citation_communities(spark, sf001):
    places = dict(rows_of(citation_communities(spark, sf001)))
    assert set(places) == {r[0] for r in sql_rows(sf001, "SELECT paper_id FROM papers")}
    assert all(places[c] == c and c <= p for p, c in places.items())
    links = sql_rows(sf001, """SELECT DISTINCT least(citing, cited), greatest(citing, cited) FROM citations WHERE citing <> cited
                               AND citing IN (SELECT paper_id FROM papers) AND cited IN (SELECT paper_id FROM papers)""")
    assert len(links) >= 1000 and _modularity(places, links) >= 0.4
    linked = {p for link in links for p in link}
    assert all(places[p] == p for p in places if p not in linked)


def test_planted_groups_are_found(spark):
    groups = [range(at, at + 8) for at in range(10, 90, 10)]
    links = [(a, b) for g in groups for a in g for b in g if a != b] + [(10 * k, 10 * k + 10) for k in range(1, 8)] + [(5, 5), (10, 999), (10, 11)]
    ids = spark.createDataFrame([(i,) for g in groups for i in g] + [(5,), (6,), (5,)], "id long")
    table = spark.createDataFrame(links, "a long, b long")
    want = {i: g[0] for g in groups for i in g} | {5: 5, 6: 6}
    assert rows_of(communities(ids, table)) == sorted(want.items(), key=repr)
    assert dict(rows_of(communities(ids, table.limit(0)))) == {i: i for i in want}
    assert communities(ids.limit(0), table).count() == 0
