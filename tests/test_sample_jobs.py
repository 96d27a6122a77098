"""Sample-file jobs against DuckDB, plus VIF against least squares and a hand-made file."""

import math

import numpy as np
import pytest

from affinis.operators import samples as smp
from affinis.plans import sample_jobs as sj
from comparison import assert_same, rows_of, sql_rows

EXACT = ["load_model_samples", "holdout_split", "identity_index", "vocab_index", "crossed_feature"]


@pytest.mark.parametrize("name", EXACT)
def test_matches_sql(spark, sf001, name):
    assert_same(getattr(sj, name)(spark, sf001), sf001, getattr(sj, name.upper() + "_SQL"))


@pytest.mark.parametrize("name", EXACT)
def test_matches_sql_on_odd_rows(spark, odd, name):
    assert_same(getattr(sj, name)(spark, odd), odd, getattr(sj, name.upper() + "_SQL"))


def test_parse_quarantines_bad_lines(spark):
    # Made-up sample lines for the test: a header, a good line, and four kinds of bad line.
    good = "5,7,1,1995,Drama,?,,12,3.5,0.5,9,20,3.9,0.8,Action,,?,Drama,x"
    lines = [(1, sj.smp.HEADER), (2, good), (3, ""), (4, "5,7,2" + good[5:]),
             (5, "5,7,1,1995"), (6, good.replace(",12,", ",n/a,")), (7, good.replace("5,7,", "5.5,7,", 1)),
             (8, sj.smp.HEADER)]
    df = spark.createDataFrame(lines, "line_no long, line string")
    valid, bad = smp.parse_samples(df)
    v = valid.collect()
    assert [r.line_no for r in v] == [2]
    assert v[0].movieGenre2 == "" and v[0].movieGenre3 == "" and v[0].userGenre5 == "x"
    assert v[0].releaseYear == 1995.0 and v[0].label == 1
    reasons = dict((r.line_no, r.reason) for r in bad.collect())
    assert set(reasons) == {4, 5, 6, 7}
    assert "label" in reasons[4] and "19" in reasons[5] and "movieRatingCount" in reasons[6]


def test_vif_matches_least_squares(spark, sf001):
    rows = sql_rows(sf001, f"SELECT {', '.join(smp.DOUBLE_FIELDS)} FROM ({sj.LOAD_MODEL_SAMPLES_SQL})")
    x = np.array(rows, dtype=float)
    got = {r[1]: r[2] for r in rows_of(sj.vif_scores(spark, sf001))}
    for i, name in enumerate(smp.DOUBLE_FIELDS):
        others = np.delete(x, i, axis=1)
        beta, *_ = np.linalg.lstsq(others, x[:, i], rcond=None)
        resid = x[:, i] - others @ beta
        r2 = 1 - (resid @ resid) / (x[:, i] @ x[:, i])
        want = math.inf if r2 >= 1 - 1e-12 else 1 / (1 - r2)
        assert got[name] == pytest.approx(want, rel=1e-6)


def test_vif_select_fixture(spark):
    df = spark.createDataFrame([(1.0, 2.0, 1.0), (2.0, 1.0, 0.0), (3.0, 4.0, 0.0), (4.0, 3.0, 1.0),
                                (5.0, 6.0, 0.0), (6.0, 6.0, 1.0)], "x double, y double, z double")
    from affinis.operators import stats
    g = stats.gram_matrix(df, ["x", "y", "z"])
    assert [round(v, 6) for v in stats.vif_from_gram(g)] == [22.967258, 21.151432, 1.825375]
    sel = stats.vif_select(g, ["x", "y", "z"])
    assert sel[0][:2] == (False, 1) and sel[1][0] and sel[2][0]
    assert round(sel[1][2], 6) == 1.654054
    gc = stats.gram_matrix(df, ["x", "y", "z"], center=True)
    assert [round(v, 6) for v in stats.vif_from_gram(gc)] == [4.621733, 4.577717, 1.044017]
    assert all(k for k, _, _ in stats.vif_select(gc, ["x", "y", "z"]))
