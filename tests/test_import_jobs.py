"""Text imports keep well-formed lines and set the others aside.  All lines are made up for the tests."""

from affinis.plans import import_jobs


def _rejected(spark, path):
    return sorted((r["line"], r["reason"]) for r in spark.read.parquet(path).collect())


def test_edge_list(spark, tmp_path):
    (tmp_path / "edges.txt").write_text("# src dst weight\n1 2 3\n1\t 2\n\n1 2 3\n7\n1 x\n1 2 99999999999\n-4 4 0 more\n")
    edges = import_jobs.import_edge_list(spark, str(tmp_path / "edges.txt"), str(tmp_path / "rejected"))
    assert sorted(tuple(r) for r in edges.collect()) == [(-4, 4, 0), (1, 2, 1), (1, 2, 3), (1, 2, 3)]
    assert _rejected(spark, str(tmp_path / "rejected")) == [
        ("1 2 99999999999", "weight is not of type int"), ("1 x", "dst is not of type long"), ("7", "too few fields")]


def test_ratings(spark, tmp_path):
    (tmp_path / "ratings.txt").write_text("1::2::4.5::100\n1::2::::100\n1::2::3\n1::2::11::100::more\n1.5::2::3::100\n")
    ratings = import_jobs.import_ratings(spark, str(tmp_path / "ratings.txt"), str(tmp_path / "rejected"))
    assert sorted(tuple(r) for r in ratings.collect()) == [(1, 2, 4.5, 100), (1, 2, 11.0, 100)]
    assert _rejected(spark, str(tmp_path / "rejected")) == [
        ("1.5::2::3::100", "user_id is not of type long"), ("1::2::3", "too few fields"), ("1::2::::100", "rating is not of type double")]
