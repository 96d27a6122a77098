"""Exact top-k cosine neighbours of every vector, computed as a blocked matrix product.

Exact all-vector neighbours need every vector compared with every other one; the question
is only how that work is laid out.  Vectors are hashed into ``B`` blocks.  Block pair ``(i, j)`` is one task: it receives
block ``i`` as the query side and block ``j`` as the candidate side (a cogroup on the pair key), multiplies the two
unit-vector matrices tile by tile and keeps only each query row's best ``k`` candidates.  The final top ``k`` per vector is chosen
from its ``B * k`` candidates.

Each vector is sent to ``2 * B`` tasks, so ``B`` stays the same as the table grows, until a block would hold too many rows.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from affinis.functions import vectors as vec
from affinis.session import cut_lineage

DEFAULT_BLOCK_ROWS = 4096
#: Blocks that a table is cut into, unless their rows would be fewer than asked for or more than a task should hold.
BLOCKS, MOST_BLOCK_ROWS = 12, 250_000
#: Query and candidate rows that are multiplied at once.
_QUERIES, _CANDIDATES = 512, 4096

_PAIR_SCHEMA = T.StructType([
    T.StructField("vec_id", T.LongType()),
    T.StructField("neighbor_id", T.LongType()),
    T.StructField("cosine", T.DoubleType()),
])


def usable_vectors(df: DataFrame, vector: str) -> DataFrame:
    """Rows whose vector is non-null, non-empty, has no null element and a non-zero norm."""
    v = F.col(vector)
    return df.where(v.isNotNull() & (F.size(v) > 0) & vec.has_no_null(v) & (vec.norm(v) > 0))


def _best(row: np.ndarray, cosine: np.ndarray, neighbour: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The places of each row's ``k`` greatest cosines, ties to the smaller neighbour, and their ranks from 0."""
    order = np.lexsort((neighbour, -cosine, row))
    rank = np.arange(len(row)) - np.searchsorted(row[order], row[order])
    return order[rank < k], rank[rank < k]


def _tile_topk(queries: np.ndarray, qid: np.ndarray, cands: np.ndarray, cid: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(vec_id, neighbor_id, cosine)`` of the best candidates of some queries; a full list only takes cosines that reach its last."""
    least = np.full(len(queries), -np.inf)
    found = np.empty(0, np.int64), np.empty(0), np.empty(0, cid.dtype)
    for at in range(0, len(cands), _CANDIDATES):
        ids = cid[at:at + _CANDIDATES]
        sims = queries @ cands[at:at + _CANDIDATES].T
        if np.isin(qid, ids).any():
            sims[qid[:, None] == ids[None, :]] = -np.inf
        if not at and len(ids) > k:
            least = np.partition(sims, len(ids) - k, axis=1)[:, len(ids) - k]
        row, place = np.nonzero((sims >= least[:, None]) & np.isfinite(sims))
        found = tuple(map(np.append, found, (row, sims[row, place], ids[place])))
        kept, rank = _best(*found, k)
        found = tuple(c[kept] for c in found)
        last = rank == k - 1
        least[found[0][last]] = found[1][last]
    return qid[found[0]], found[2], found[1]


def _block_topk(k: int):
    def run(queries: pd.DataFrame, cands: pd.DataFrame) -> pd.DataFrame:
        out = [pd.DataFrame({"vec_id": [], "neighbor_id": [], "cosine": []})]
        for dim, q in queries.groupby("dim"):
            c = cands[cands["dim"] == dim]
            if c.empty:
                continue
            qm, cm = np.vstack(q["unit"].to_numpy()), np.vstack(c["unit"].to_numpy())
            qid, cid = q["id"].to_numpy(), c["id"].to_numpy()
            for at in range(0, len(qm), _QUERIES):
                found = _tile_topk(qm[at:at + _QUERIES], qid[at:at + _QUERIES], cm, cid, k)
                out.append(pd.DataFrame(dict(zip(("vec_id", "neighbor_id", "cosine"), found, strict=True))))
        return pd.concat(out[1:] or out, ignore_index=True)
    return run


def block_count(rows: int, block_rows: int = DEFAULT_BLOCK_ROWS) -> int:
    """Blocks for a table of ``rows`` vectors."""
    return max(1, min(BLOCKS, math.ceil(rows / block_rows)), math.ceil(rows / MOST_BLOCK_ROWS))


def top_k_cosine(df: DataFrame, id_col: str, vector: str, k: int = 20,
                 block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """``(vec_id, rank, neighbor_id, cosine)``: each usable vector's ``k`` most similar other
    usable vectors of the same length; ties go to the smaller neighbour id."""
    usable = cut_lineage(usable_vectors(df, vector).select(F.col(id_col).alias("id"), F.col(vector).alias("v"), vec.norm(vector).alias("norm")))
    # Kept, so that neither norms nor unit vectors are computed anew for each block that a vector is sent to.
    units = cut_lineage(usable.select("id", F.size("v").alias("dim"), F.transform("v", lambda x: x.cast("double") / F.col("norm")).alias("unit")))
    n = units.count()
    blocks = block_count(n, block_rows)
    # Of the same type as the listed blocks: equal numbers of different types would be sent to different tasks.
    block = F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")
    all_blocks = F.sequence(F.lit(0), F.lit(blocks - 1))
    queries = units.select(block.alias("qb"), F.explode(all_blocks).alias("cb"), "id", "dim", "unit")
    cands = units.select(F.explode(all_blocks).alias("qb"), block.alias("cb"), "id", "dim", "unit")
    pairs = (queries.groupBy("qb", "cb").cogroup(cands.groupBy("qb", "cb"))
             .applyInPandas(_block_topk(k), _PAIR_SCHEMA))
    w = Window.partitionBy("vec_id").orderBy(F.col("cosine").desc(), F.col("neighbor_id"))
    return (pairs.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select(F.col("vec_id").alias(id_col), F.col("rank").cast("int"),
                    "neighbor_id", "cosine"))
