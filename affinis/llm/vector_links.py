"""Near-duplicate embeddings found through small-world graphs, one for each shard of a label.

Equal vectors are compared once.  The distinct vectors of a label are dealt into shards of limited
size, and a graph is built for each.  Every shard's vectors then query every shard of their label.  A
beam that still brings links at its end is widened, and a sample of the queries is audited
against the exact answer, until recall passes.  Queries with more links than the widest beam holds are
answered exactly, in blocks.  Each link is verified by its cosine in double precision.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from affinis.llm.small_world import BEAM, Graph, build, search
from affinis.llm.words import mix
from affinis.operators.graph_algorithms import connected_components
from affinis.session import cut_lineage
from affinis.sources.tables import read_table

MIN_COSINE = 0.93
SHARD_ROWS = 4096
WIDEST_BEAM = 192
#: Queries of each block that are also answered exactly, and the share of their links to be found.
AUDITED, MIN_RECALL = 48, 0.99
#: Difference between single and double precision that a candidate is allowed before it is verified.
_SLACK = 1e-4
_QUERIES = 512

_SHARD = ("label int, dim int, shard long, shards long, ids binary, copies binary, vectors binary, "
          "sizes array<long>, layers array<binary>")


def distinct_vectors(vectors: DataFrame) -> DataFrame:
    """``(label, embedding, id, copies)`` of the vectors that can link: labelled, finite and not zero."""
    v = F.col("embedding")
    usable = (F.col("label").isNotNull() & F.col("vec_id").isNotNull() & F.exists(v, lambda x: x != 0)
              & F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
    return (vectors.where(F.coalesce(usable, F.lit(False))).groupBy("label", "embedding")
            .agg(F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("copies")))


def _unit(rows: np.ndarray) -> np.ndarray:
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _build_shard(table: pa.Table) -> pa.Table:
    dim = table["dim"][0].as_py()
    vectors = table["embedding"].combine_chunks().flatten().to_numpy().astype(np.float64).reshape(-1, dim)
    ids, copies = table["id"].to_numpy(), table["copies"].to_numpy()
    order, sizes = Graph.order_and_sizes(mix(ids.astype(np.uint64)))
    graph = build(_unit(vectors[order]).astype(np.float32), sizes)
    return pa.Table.from_pylist([{
        "label": table["label"][0].as_py(), "dim": dim, "shard": table["shard"][0].as_py(), "shards": table["shards"][0].as_py(),
        "ids": ids[order].tobytes(), "copies": copies[order].tobytes(),
        "vectors": vectors[order].tobytes(), "sizes": sizes, "layers": [t.tobytes() for t in graph.layers],
    }], pa.schema([("label", pa.int32()), ("dim", pa.int32()), ("shard", pa.int64()), ("shards", pa.int64()), ("ids", pa.binary()), ("copies", pa.binary()),
                   ("vectors", pa.binary()), ("sizes", pa.list_(pa.int64())), ("layers", pa.list_(pa.binary()))]))


def linked(graph: Graph, exact: np.ndarray, queries: np.ndarray, min_cosine: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """``(query, vector)`` index pairs with at least the cosine, for unit vectors in double precision."""
    for at in range(0, len(queries), _QUERIES):
        some = queries[at:at + _QUERIES]
        single = some.astype(np.float32)
        audit = slice(None, None, max(1, len(some) // AUDITED))
        truth = some[audit] @ exact.T >= min_cosine
        beam, waiting = BEAM, np.arange(len(some))
        while len(waiting):
            if beam > min(WIDEST_BEAM, len(exact)):
                for part in np.array_split(waiting, len(waiting) // 128 + 1):
                    query, vector = np.nonzero(some[part] @ exact.T >= min_cosine)
                    yield part[query] + at, vector
                break
            found = search(graph, single[waiting], beam)
            close = np.einsum("ij,ikj->ik", single[waiting], graph.vectors[np.maximum(found, 0)]) >= min_cosine - _SLACK
            close &= found >= 0
            complete = ~close[:, -(beam // 4):].any(axis=1)  # the end of the beam brought nothing
            row, column = np.nonzero(close & complete[:, None])
            query, vector = waiting[row], found[row, column]
            sure = np.einsum("ij,ij->i", some[query], exact[vector]) >= min_cosine
            query, vector = query[sure], vector[sure]
            audited = np.isin(np.arange(len(some))[audit], waiting[complete])
            hits = np.isin(query, np.arange(len(some))[audit]).sum()
            if hits < MIN_RECALL * truth[audited].sum():
                complete[:] = False  # the audit failed: ask again with a wider beam
            else:
                yield query + at, vector
            waiting, beam = waiting[~complete], 2 * beam


def _forest(a: np.ndarray, b: np.ndarray, parent: dict[int, int]) -> list[tuple[int, int]]:
    """The links that join separate groups."""
    def root(x: int) -> int:
        while (up := parent.setdefault(x, x)) != x:
            parent[x] = x = parent.setdefault(up, up)
        return x

    kept = []
    for x, y in zip(a.tolist(), b.tolist(), strict=True):
        p, q = root(x), root(y)
        if p != q:
            parent[max(p, q)] = min(p, q)
            kept.append((x, y))
    return kept


def _query_shards(min_cosine: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                row = {name: batch.column(name)[k].as_py() for name in batch.schema.names}
                exact = _unit(np.frombuffer(row["vectors"]).reshape(-1, row["dim"]))
                graph = Graph(exact.astype(np.float32), [np.frombuffer(layer, dtype=np.int32).reshape(n, -1)
                                                         for layer, n in zip(row["layers"], row["sizes"], strict=True)])
                ids, copies = np.frombuffer(row["ids"], dtype=np.int64), np.frombuffer(row["copies"], dtype=np.int64)
                asking = np.frombuffer(row["query_ids"], dtype=np.int64)
                counts, joins, parent = np.zeros(len(asking), np.int64), [], {}
                for query, vector in linked(graph, exact, _unit(np.frombuffer(row["query_vectors"]).reshape(-1, row["dim"])), min_cosine):
                    other = asking[query] != ids[vector]
                    query, vector = query[other], vector[other]
                    counts += np.bincount(query, copies[vector], minlength=len(asking)).astype(np.int64)
                    joins += _forest(asking[query], ids[vector], parent)
                ends = np.array(joins, dtype=np.int64).reshape(-1, 2)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate([asking, ends[:, 0]])), pa.array([None] * len(asking) + ends[:, 1].tolist(), pa.int64()),
                     pa.array(np.concatenate([counts, np.zeros(len(ends), np.int64)]))], ["id", "linked", "n"])
    return run


def near_duplicate_vectors(vectors: DataFrame, min_cosine: float = MIN_COSINE, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)`` of every vector.

    Vectors link within a label, and only with vectors of their length.  Rows without a label or an id,
    and vectors that are null, zero or hold a null or non-finite component, have no links and are
    their own component.
    """
    rows = cut_lineage(distinct_vectors(vectors).withColumn("dim", F.size("embedding")))
    totals = rows.groupBy("label", "dim").agg(F.ceil(F.count(F.lit(1)) / shard_rows).alias("shards"))
    dealt = rows.join(totals, ["label", "dim"]).withColumn("shard", F.pmod(F.xxhash64("id"), F.col("shards")))
    shards = cut_lineage(dealt.groupBy("label", "dim", "shard").applyInArrow(_build_shard, _SHARD))
    # Each shard's vectors are sent to every shard of their label, so that the shards of one label are asked in many tasks.
    asking = shards.select("label", "dim", F.explode(F.sequence(F.lit(0).cast("long"), F.col("shards") - 1)).alias("shard"),
                           F.col("ids").alias("query_ids"), F.col("vectors").alias("query_vectors"))
    found = cut_lineage(shards.join(asking, ["label", "dim", "shard"]).mapInArrow(
        _query_shards(min_cosine), "id long, linked long, n long"))
    counts = found.where("linked is null").groupBy("id").agg(F.sum("n").alias("n"))
    classes = connected_components(found.where("linked is not null").select("id", "linked"), "id", "linked")
    known = (rows.join(counts, "id").join(classes, "id", "left")
             .select("label", "embedding", (F.col("n") + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("component", "id").alias("component_id")))
    own = vectors.select("vec_id", "label", "embedding")
    return (own.where("vec_id is not null").join(known, ["label", "embedding"], "left")
            .unionByName(own.where("vec_id is null"), allowMissingColumns=True)
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True))))


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and near-duplicate class of every embedding."""
    return near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))
