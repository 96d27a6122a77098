"""A navigable small-world graph over unit vectors, built and searched for many vectors at a time.

Every vector has neighbours on layer 0, and each higher layer holds about a sixteenth of the one
below.  A search walks greedily down the layers and then keeps a beam of the best vectors met so far.
Vectors are added in batches that double in size: each batch looks for its neighbours in
the graph so far and among itself.  All steps are array operations over a whole batch.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

LINKS = 16
BEAM = 48
_BATCH = 512


@dataclass
class Graph:
    """Vectors in the order they were added, higher layers first, and each layer's neighbour table."""

    vectors: np.ndarray
    layers: list[np.ndarray]

    @staticmethod
    def order_and_sizes(keys: np.ndarray) -> tuple[np.ndarray, list[int]]:
        """Random order by 64-bit keys, and how many of the first vectors each layer holds."""
        sizes = [len(keys)]
        while sizes[-1] > 4 * LINKS:
            sizes.append(sizes[-1] // LINKS)
        return np.argsort(keys, kind="stable"), sizes


def build(vectors: np.ndarray, sizes: list[int]) -> Graph:
    """Graph over vectors whose first ``sizes[k]`` rows form layer ``k``."""
    graph = Graph(vectors, [np.full((n, LINKS * (2 if k == 0 else 1)), -1, dtype=np.int32) for k, n in enumerate(sizes)])
    at = 0
    while at < len(vectors):
        to = min(len(vectors), at + min(_BATCH, max(2 * LINKS, at)))
        new = vectors[at:to]
        own = new @ new.T
        np.fill_diagonal(own, -2)
        entry = np.zeros((to - at, 1), dtype=np.int64)
        for k in range(len(sizes) - 1, -1, -1):
            members = min(to, sizes[k]) - at  # of the batch, in this layer
            if at:
                found, sims = _search(graph, k, new, entry, BEAM if members > 0 else 1)
                entry = found[:, :1]
            else:
                found, sims = np.zeros((to - at, 0), np.int64), np.zeros((to - at, 0), np.float32)
            if members > 0:
                near = np.argsort(-own[:members, :members], axis=1)[:, :LINKS]
                ids = np.concatenate([found[:members], near + at], axis=1)
                close = np.concatenate([sims[:members], np.take_along_axis(own[:members, :members], near, axis=1)], axis=1)
                chosen = _choose(graph.vectors, ids, close, LINKS)
                graph.layers[k][at:at + members, :LINKS] = chosen
                _link_back(graph, k, at, chosen)
        at = to
    return graph


def _choose(vectors: np.ndarray, ids: np.ndarray, sims: np.ndarray, links: int) -> np.ndarray:
    """Up to ``links`` neighbours per row: first those nearer to the row than to any chosen one.

    This keeps links between clusters.  Places that are left go to the nearest of the others.
    """
    order = np.argsort(-sims, axis=1, kind="stable")[:, :3 * links]
    ids, sims = np.take_along_axis(ids, order, axis=1), np.take_along_axis(sims, order, axis=1)
    usable = (ids >= 0) & (sims > -1.5)
    own = vectors[np.maximum(ids, 0)]
    among = own @ own.transpose(0, 2, 1)
    taken = np.zeros_like(usable)
    for k in range(ids.shape[1]):
        rival = np.where(taken, among[:, k], -2).max(axis=1)
        taken[:, k] = usable[:, k] & (rival < sims[:, k])
    rank = np.argsort(np.where(taken, 0, np.where(usable, 1, 2)), axis=1, kind="stable")[:, :links]
    out = np.full((len(ids), links), -1, dtype=np.int32)
    out[:, :rank.shape[1]] = np.where(np.take_along_axis(usable, rank, axis=1), np.take_along_axis(ids, rank, axis=1), -1)
    return out


def _link_back(graph: Graph, layer: int, first: int, chosen: np.ndarray) -> None:
    """Enter the new vectors with their neighbours, which then keep the best links they have room for."""
    table = graph.layers[layer]
    to, new = chosen.ravel().astype(np.int64), np.repeat(np.arange(first, first + len(chosen)), chosen.shape[1])
    new, to = new[to >= 0], to[to >= 0]
    sims = np.einsum("ij,ij->i", graph.vectors[new], graph.vectors[to])
    order = np.lexsort((-sims, to))
    to, new = to[order], new[order]
    starts = np.flatnonzero(np.diff(to, prepend=-1))
    place = np.arange(len(to)) - np.repeat(starts, np.diff(starts, append=len(to)))
    fits = place < table.shape[1]
    touched = to[starts]
    more = np.full((len(touched), table.shape[1]), -1, dtype=np.int64)
    more[np.searchsorted(touched, to[fits]), place[fits]] = new[fits]
    ids = np.concatenate([table[touched].astype(np.int64), more], axis=1)
    ids = np.sort(ids, axis=1)
    ids[:, 1:][ids[:, 1:] == ids[:, :-1]] = -1
    close = np.einsum("ij,ikj->ik", graph.vectors[touched], graph.vectors[np.maximum(ids, 0)])
    close[ids < 0] = -2
    table[touched] = _choose(graph.vectors, ids, close, table.shape[1])


def _search(graph: Graph, layer: int, queries: np.ndarray, entry: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``beam`` best vectors that a walk from ``entry`` meets, best first; -1 where it met fewer."""
    table, rows, at_once = graph.layers[layer], np.arange(len(queries))[:, None], 4 if beam > 4 else 1
    seen = np.zeros((len(queries), len(table) + 1), dtype=bool)  # the last column stands for no neighbour
    seen[:, -1] = True
    seen[rows, entry] = True
    ids = np.full((len(queries), beam), -1, dtype=np.int64)
    sims = np.full((len(queries), beam), -2, dtype=np.float32)
    ids[:, :entry.shape[1]] = entry
    sims[:, :entry.shape[1]] = np.einsum("ij,ikj->ik", queries, graph.vectors[entry])
    done = ids < 0
    active = np.arange(len(queries))
    while len(active):
        open_sims = np.where(done[active], -3, sims[active])
        pick = np.argsort(-open_sims, axis=1)[:, :at_once]
        valid = np.take_along_axis(open_sims, pick, axis=1) > -2
        done[active[:, None], pick] = True
        near = table[np.maximum(np.take_along_axis(ids[active], pick, axis=1), 0)]
        near = np.where(valid[:, :, None], near, -1).reshape(len(active), -1).astype(np.int64)
        near = np.sort(near, axis=1)
        near[:, 1:][near[:, 1:] == near[:, :-1]] = -1
        near[seen[active[:, None], near]] = -1
        seen[active[:, None], near] = True
        close = np.einsum("ij,ikj->ik", queries[active], graph.vectors[np.maximum(near, 0)])
        close[near < 0] = -2
        every = np.concatenate([sims[active], close], axis=1)
        best = np.argsort(-every, axis=1, kind="stable")[:, :beam]
        ids[active] = np.take_along_axis(np.concatenate([ids[active], near], axis=1), best, axis=1)
        sims[active] = np.take_along_axis(every, best, axis=1)
        done[active] = np.take_along_axis(np.concatenate([done[active], near < 0], axis=1), best, axis=1)
        active = active[~done[active].all(axis=1)]
    return ids, sims


def search(graph: Graph, queries: np.ndarray, beam: int) -> np.ndarray:
    """Indexes of the ``beam`` vectors found nearest to each query, -1 where fewer were found."""
    entry = np.zeros((len(queries), 1), dtype=np.int64)
    for layer in range(len(graph.layers) - 1, 0, -1):
        entry = _search(graph, layer, queries, entry, 1)[0]
    return _search(graph, 0, queries, entry, beam)[0]
