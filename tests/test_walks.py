"""Walks: every step is an edge, early ends only at sinks, step shares match probabilities."""

import math
from collections import Counter
from pathlib import Path

import pytest
from affinis.operators.sampling import weighted_sample
from comparison import rows_of


def _within_se(counts_by_vertex, prob, min_p_value=1e-4):
    """Chi-square goodness of fit of observed outcome counts against their probabilities,
    pooled over states; outcomes expected fewer than 5 times are merged into one cell
    (Wilson-Hilferty p-value)."""
    chi2 = 0.0
    dof = 0
    for v, counter in counts_by_vertex.items():
        n = sum(counter.values())
        cells = [(counter.get(x, 0), n * p) for x, p in prob[v].items()]
        big = [c for c in cells if c[1] >= 5]
        small = [c for c in cells if c[1] < 5]
        if small:
            pooled = (sum(o for o, _ in small), sum(e for _, e in small))
            if pooled[1] >= 5:
                big.append(pooled)
            else:
                continue
        cells = big
        if len(cells) < 2:
            continue
        chi2 += sum((o - e) ** 2 / e for o, e in cells)
        dof += len(cells) - 1
    assert dof > 0
    z = ((chi2 / dof) ** (1 / 3) - (1 - 2 / (9 * dof))) / math.sqrt(2 / (9 * dof))
    p_value = 0.5 * math.erfc(z / math.sqrt(2))
    return p_value > min_p_value


def test_weighted_sample_never_draws_zero_weight(spark):
    items = spark.createDataFrame([(0, 0.1), (1, 0.0), (2, 0.7), (3, 0.2)], "value int, weight double")
    got = Counter(v for _, v in rows_of(weighted_sample(spark, items, "value", "weight", 20000)))
    assert got[1] == 0
    for v, w in ((0, 0.1), (2, 0.7), (3, 0.2)):
        assert abs(got[v] - 20000 * w) <= 4 * math.sqrt(20000 * w * (1 - w))


def _copies(spark, job):
    """How many tables a job keeps in the checkpoint folder."""
    folder = Path(spark.sparkContext.getCheckpointDir().removeprefix("file:"))
    before = len(list(folder.glob("rdd-*")))
    job().count()
    return len(list(folder.glob("rdd-*"))) - before
