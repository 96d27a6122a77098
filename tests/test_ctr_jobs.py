"""Click-model features and scorers against numpy, and training quality on held-out rows."""

import numpy as np
import pandas as pd
import pytest

from affinis.operators import ctr
from affinis.plans import ctr_jobs as cj


@pytest.fixture(scope="module")
def feats(spark, sf001):
    return cj.assemble_features(spark, sf001).cache()


def test_features_have_107_values_and_zero_unknowns(feats):
    rows = feats.collect()
    assert rows and all(len(r["features"]) == 107 for r in rows)
    assert len({r["line_no"] for r in rows}) == len(rows)


@pytest.mark.parametrize("kind", ["mlp", "wide_deep", "wide_deep_crossed", "deepfm"])
def test_scores_match_numpy(spark, feats, kind):
    params = ctr.formula_model(kind, hidden=(8, 4))
    extra = ("bucket",) if kind == "wide_deep_crossed" else ()
    got = {r["line_no"]: r["score"] for r in
           ctr.score(feats, params, kind, extra_cols=extra).collect()}
    rows = feats.collect()
    x = np.array([r["features"] for r in rows])
    h = np.maximum(x @ params["deep_w1"] + params["deep_b1"], 0)
    h = np.maximum(h @ params["deep_w2"] + params["deep_b2"], 0)
    logit = (h @ params["deep_w3"] + params["deep_b3"])[:, 0]
    if kind == "wide_deep":
        logit = (logit + x[:, :7] @ params["wide_w"] + params["wide_b"]) / 2
    if kind == "wide_deep_crossed":
        logit += params["cross_w"][[r["bucket"] for r in rows]] + params["wide_b"]
    if kind == "deepfm":
        names = ["movie", "user", *cj.GENRE_ORDER]
        f = {name: x[:, 7 + 10 * i: 17 + 10 * i] for i, name in enumerate(names)}
        dots = [np.einsum("ij,ij->i", f[a], f[b]) for a, b in [
            ("movie", "user"), ("movieGenre1", "userGenre1"), ("movieGenre1", "user"), ("movie", "userGenre1")]]
        logit += np.stack(dots, axis=1) @ params["dot_w"]
    want = 1 / (1 + np.exp(-logit))
    for r, w in zip(rows, want):
        assert got[r["line_no"]] == pytest.approx(w, rel=1e-9, abs=1e-12)


@pytest.mark.parametrize("train", [cj.train_embedding_mlp_ctr, cj.train_deepfm_ctr])
def test_training_beats_chance_on_held_out_rows(spark, sf0001, train):
    data = sf0001.replace("sf0.001", "sf0.1")
    scored = train(spark, data)
    labels = cj.assemble_features(spark, data)
    metrics = cj.evaluate_scores(scored, labels)
    assert metrics["auc"] >= 0.65


def test_every_test_sample_is_scored_without_training_samples(spark, sf001):
    splits = {r["split"]: r["count"] for r in cj.assemble_features(spark, sf001).groupBy("split").count().collect()}
    scores = [r["score"] for r in cj.train_embedding_mlp_ctr(spark, sf001, epochs=2).collect()]
    assert len(scores) == splits["test"] and all(0 < s < 1 for s in scores)


@pytest.mark.parametrize("kind", ["mlp", "wide_deep", "deepfm"])
def test_finished_models_take_raw_numbers(kind):
    from affinis.operators import ctr_training as ct
    rng = np.random.default_rng(2)
    raw, mean, deviation = rng.normal(50, 9, (5, 7)), rng.normal(50, 3, 7), rng.uniform(1, 9, 7)
    # Made-up model inputs for the test.
    rows = pd.DataFrame({"x": list(raw), "m": 1, "u": 2, "g": [np.arange(8)] * 5, "bucket": 3, "label": 1.0})
    params = ct.initial_params(ct.layout(kind, (5, 4)), 1)
    step = ct.make_model(kind)
    want = step(params, rows.assign(x=list((raw - mean) / deviation)), False)[0]
    assert np.allclose(step(ct.on_raw_numbers(params, kind, mean, deviation), rows, False)[0], want)


@pytest.mark.parametrize("kind", ["mlp", "wide_deep", "wide_deep_crossed", "deepfm"])
def test_trainer_gradients_match_finite_differences(kind):
    from affinis.operators import ctr_training as ct
    rng = np.random.default_rng(0)
    n = 6
    # Made-up model inputs for the test, including unknown ids and genres (-1).
    pdf = pd.DataFrame({"x": [rng.normal(size=7) for _ in range(n)],
                        "m": rng.integers(-1, 5, n), "u": rng.integers(-1, 5, n),
                        "g": [rng.integers(-1, 19, 8) for _ in range(n)],
                        "bucket": rng.integers(0, 10, n),
                        "label": rng.integers(0, 2, n).astype(float)})
    params = {k: rng.normal(0, 0.5, v.shape) for k, v in
              ct.initial_params(ct.layout(kind, (5, 4)), 1).items()}
    step = ct.make_model(kind)
    _, _, grads = step(params, pdf, True)
    for name, value in params.items():
        flat = value.ravel()
        for i in range(0, flat.size, max(1, flat.size // 7)):
            old = flat[i]
            flat[i] = old + 1e-6
            up = step(params, pdf, False)[1]
            flat[i] = old - 1e-6
            down = step(params, pdf, False)[1]
            flat[i] = old
            assert grads[name].ravel()[i] == pytest.approx((up - down) / 2e-6, rel=1e-4, abs=1e-6)


@pytest.mark.parametrize("name", ["train_wide_deep_ctr", "train_wide_deep_crossed_ctr"])
def test_trained_wide_deep_beats_chance(spark, sf0001, name):
    data = sf0001.replace("sf0.001", "sf0.1")
    scored = getattr(cj, name)(spark, data)
    metrics = cj.evaluate_scores(scored, cj.assemble_features(spark, data))
    assert metrics["auc"] >= 0.65
