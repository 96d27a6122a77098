"""Distributed full-batch training of click models with trainable embeddings.

Each epoch is one Spark job: every task runs the model forward and backward over its rows
with numpy (Arrow batches) and emits its gradient as sparse ``(index, value)`` rows, only
for parameters it touched (an embedding row a task never sees costs nothing).  A partial
aggregate sums the gradient per parameter index, so the shuffle is bounded by tasks x
touched parameters and the driver receives one parameter-sized vector, on which it takes an
Adam step.  The training rows are materialised once and re-read every epoch.

Model inputs per row: ``x`` (7 numbers, standardised for training), ``m`` (movie bucket or -1), ``u``
(user bucket or -1), ``g`` (8 genre indexes, -1 when unknown), ``bucket`` (crossed pair)
and ``label``.  Unknown ids and genres use a zero vector that is not trained.

Kinds:

* ``mlp``: ReLU layers over ``[x, E_m, E_u, E_g x 8]`` then a linear unit;
* ``wide_deep``: ``0.5 * (deep + wide)`` with the wide unit over ``x``;
* ``wide_deep_crossed``: one linear unit over the deep output and a one-hot of ``bucket``;
* ``deepfm``: four embedding dot products (movie.user, movie genre.user genre, movie
  genre.user, movie.user genre) and the ReLU layers of ``mlp``, joined in one linear unit; no
  first-order term.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SIZE = 10
GENRES = 19
MOVIES = 1001
USERS = 30001
CROSS = 10000

_GRAD_SCHEMA = T.StructType([T.StructField("i", T.LongType()), T.StructField("v", T.DoubleType())])


def layout(kind: str, hidden: tuple[int, int]) -> dict[str, tuple[int, ...]]:
    """Parameter names and shapes of a model kind."""
    shapes = {"E_m": (MOVIES, SIZE), "E_u": (USERS, SIZE), "E_g": (GENRES, SIZE)}
    shapes.update({"W1": (7 + 10 * SIZE, hidden[0]), "b1": (hidden[0],),
                   "W2": (hidden[0], hidden[1]), "b2": (hidden[1],),
                   "w3": (hidden[1],), "b3": (1,)})
    if kind == "wide_deep":
        shapes.update({"ww": (7,), "bw": (1,)})
    if kind == "wide_deep_crossed":
        shapes["cw"] = (CROSS,)
    if kind == "deepfm":
        shapes["wf"] = (4,)
    return shapes


def initial_params(shapes: dict[str, tuple[int, ...]], seed: int) -> dict[str, np.ndarray]:
    rng = np.random.default_rng(seed)
    out = {}
    for name, shape in shapes.items():
        if name.startswith("b") or name in ("cw", "wf"):
            out[name] = np.zeros(shape)
        elif name.startswith("E_"):
            out[name] = rng.normal(0, 0.05, shape)
        else:
            out[name] = rng.normal(0, np.sqrt(2.0 / shape[0]), shape)
    return out


def make_model(kind: str):
    """``step(params, batch, want_grad) -> (p, loss_sum, grads)`` for one pandas batch."""

    def step(P, pdf, want_grad):
        n = len(pdf)
        x = np.vstack(pdf["x"].to_numpy()).astype(np.float64)
        m = pdf["m"].to_numpy().astype(np.int64)
        u = pdf["u"].to_numpy().astype(np.int64)
        g = np.vstack(pdf["g"].to_numpy()).astype(np.int64)
        y = pdf["label"].to_numpy().astype(np.float64)

        def look(E, idx):
            out = np.zeros((len(idx), E.shape[1]))
            ok = idx >= 0
            out[ok] = E[idx[ok]]
            return out

        em, eu = look(P["E_m"], m), look(P["E_u"], u)
        eg = [look(P["E_g"], g[:, k]) for k in range(g.shape[1])]
        z = np.hstack([x, em, eu] + eg)
        a1 = z @ P["W1"] + P["b1"]
        h1 = np.maximum(a1, 0)
        a2 = h1 @ P["W2"] + P["b2"]
        h2 = np.maximum(a2, 0)
        deep = h2 @ P["w3"] + P["b3"][0]
        if kind == "wide_deep":
            logit = 0.5 * (deep + x @ P["ww"] + P["bw"][0])
        elif kind == "wide_deep_crossed":
            bucket = pdf["bucket"].to_numpy().astype(np.int64)
            logit = deep + P["cw"][bucket]
        elif kind == "deepfm":
            pairs = [(em, eu), (eg[0], eg[3]), (eg[0], eu), (em, eg[3])]
            dots = np.stack([(a * b).sum(axis=1) for a, b in pairs], axis=1)
            logit = deep + dots @ P["wf"]
        else:
            logit = deep
        p = 1.0 / (1.0 + np.exp(-logit))
        eps = 1e-12
        loss = -(y * np.log(p + eps) + (1 - y) * np.log(1 - p + eps)).sum()
        if not want_grad:
            return p, loss, None
        G = {k: None for k in P}
        d = p - y
        d_deep = 0.5 * d if kind == "wide_deep" else d
        if kind == "wide_deep":
            G["ww"] = x.T @ (0.5 * d)
            G["bw"] = np.array([0.5 * d.sum()])
        if kind == "wide_deep_crossed":
            cw = np.zeros(P["cw"].shape)
            np.add.at(cw, bucket, d)
            G["cw"] = cw
        G["w3"] = h2.T @ d_deep
        G["b3"] = np.array([d_deep.sum()])
        dh2 = np.outer(d_deep, P["w3"]) * (a2 > 0)
        G["W2"] = h1.T @ dh2
        G["b2"] = dh2.sum(axis=0)
        dh1 = (dh2 @ P["W2"].T) * (a1 > 0)
        G["W1"] = z.T @ dh1
        G["b1"] = dh1.sum(axis=0)
        dz = dh1 @ P["W1"].T
        gE = {"E_m": np.zeros(P["E_m"].shape), "E_u": np.zeros(P["E_u"].shape),
              "E_g": np.zeros(P["E_g"].shape)}

        def scatter(name, idx, grad):
            ok = idx >= 0
            np.add.at(gE[name], idx[ok], grad[ok])

        if kind == "deepfm":
            G["wf"] = dots.T @ d
            owners = [("E_m", m, "E_u", u), ("E_g", g[:, 0], "E_g", g[:, 3]),
                      ("E_g", g[:, 0], "E_u", u), ("E_m", m, "E_g", g[:, 3])]
            for k, ((a, b), (na, ia, nb, ib)) in enumerate(zip(pairs, owners)):
                w = (d * P["wf"][k])[:, None]
                scatter(na, ia, w * b)
                scatter(nb, ib, w * a)
        scatter("E_m", m, dz[:, 7:7 + SIZE])
        scatter("E_u", u, dz[:, 7 + SIZE:7 + 2 * SIZE])
        for k in range(g.shape[1]):
            lo = 7 + (2 + k) * SIZE
            scatter("E_g", g[:, k], dz[:, lo:lo + SIZE])
        G.update(gE)
        return p, loss, G

    return step


def train(rows: DataFrame, kind: str, hidden: tuple[int, int] = (128, 128), epochs: int = 30,
          lr: float = 0.005, seed: int = 42, l2: float = 1e-3) -> dict[str, np.ndarray]:
    """Fit a model on ``rows`` (see the module docstring) with full-batch Adam on the mean
    cross-entropy plus ``l2 / 2`` times the squared parameters (ids seen in few rows would
    otherwise be memorised by their embeddings)."""
    shapes = layout(kind, hidden)
    names = list(shapes)
    sizes = [int(np.prod(shapes[k])) for k in names]
    offsets = np.cumsum([0] + sizes)
    total = int(offsets[-1])
    params = initial_params(shapes, seed)
    n = rows.count()
    step = make_model(kind)
    mom, vel = np.zeros(total), np.zeros(total)
    b1, b2 = 0.9, 0.999
    data = rows.select("x", "m", "u", "g", "bucket", "label")
    for t in range(1, epochs + 1):
        P = params

        def grads(batches, P=P):
            acc = np.zeros(total)
            for pdf in batches:
                if pdf.empty:
                    continue
                _, _, G = step(P, pdf, True)
                for k, name in enumerate(names):
                    acc[offsets[k]:offsets[k + 1]] += G[name].ravel()
            nz = np.nonzero(acc)[0]
            yield pd.DataFrame({"i": nz.astype(np.int64), "v": acc[nz]})

        summed = (data.mapInPandas(grads, _GRAD_SCHEMA)
                  .groupBy("i").agg(F.sum("v").alias("v")).toPandas())
        flat = np.zeros(total)
        flat[summed["i"].to_numpy()] = summed["v"].to_numpy()
        flat /= max(n, 1)
        flat += l2 * np.concatenate([params[k].ravel() for k in names])
        mom = b1 * mom + (1 - b1) * flat
        vel = b2 * vel + (1 - b2) * flat * flat
        update = lr * (mom / (1 - b1 ** t)) / (np.sqrt(vel / (1 - b2 ** t)) + 1e-8)
        current = np.concatenate([params[k].ravel() for k in names]) - update
        params = {k: current[offsets[i]:offsets[i + 1]].reshape(shapes[k])
                  for i, k in enumerate(names)}
    return params


def on_raw_numbers(params: dict[str, np.ndarray], kind: str, mean: np.ndarray,
                   deviation: np.ndarray) -> dict[str, np.ndarray]:
    """The same model for numbers that aren't standardised: mean and deviation move into the
    weights and biases that read ``x``."""
    w1 = params["W1"].copy()
    w1[:len(mean)] /= deviation[:, None]
    out = {**params, "W1": w1, "b1": params["b1"] - mean @ w1[:len(mean)]}
    if kind == "wide_deep":
        out["ww"] = params["ww"] / deviation
        out["bw"] = params["bw"] - mean @ out["ww"]
    return out


def predict(rows: DataFrame, kind: str, params: dict[str, np.ndarray],
            keep: tuple[str, ...] = ("line_no",)) -> DataFrame:
    """``keep`` columns plus ``score`` under trained ``params``."""
    step = make_model(kind)
    schema = T.StructType([f for f in rows.select(*keep).schema.fields]
                          + [T.StructField("score", T.DoubleType())])

    def run(batches):
        for pdf in batches:
            out = pdf[list(keep)].copy()
            out["score"] = step(params, pdf, False)[0] if len(pdf) else pd.Series([], dtype=float)
            yield out

    cols = list(dict.fromkeys([*keep, "x", "m", "u", "g", "bucket", "label"]))
    return rows.select(*cols).mapInPandas(run, schema)
