"""The trie of shared conversation beginnings, and what storing or computing them once would save.

Every sequence of first turns is a node; the conversations that begin with it are its members.
Most conversations soon leave the common ground, and from there on each of their nodes is theirs
alone.  A count-min sketch of all prefix digests finds these nodes: its estimates are never too low, so
an estimate of one proves a single member.  Such tails are written where they are.  Only prefixes that
may be shared are shuffled and grouped exactly.

Figures of whole subtrees need no walk over the trie.  The smallest member of a node stands for it.
A conversation stands for a node from some depth on, and shares all turns above it with smaller ones, so
a subtree's figures are sums over its members of what each of them stands for.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from affinis.session import bounded_broadcast, cut_lineage

#: Cells of one row of the sketch: four for each prefix, up to this number (32 MB of bits for both rows).
MAX_CELLS = 1 << 27
_SEGMENT_BITS = 20
#: Parents with over this share of all nodes below them are looked up by a broadcast.
HOT_PARENTS = 10_000

_PRIME, _BASE = 2**127 - 1, 0x1F3D5B79A2C4E6081B2D4F6A8C9E7053
_PREFIX = "conv_id long, depth int, key binary, parent_key binary, before long, n_chars long, is_last boolean"
ROOT_KEY = bytes(16)
NOTHING_SHA256 = hashlib.sha256(b"").hexdigest()
NODE = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def turn_digests(conversations: DataFrame) -> DataFrame:
    """``(conv_id, turn, digest, n_chars)``: turns that are cheap to move, told apart by role and text.

    Null roles and texts count as empty; rows without a conversation are left out.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    return conversations.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn",
        F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text))).alias("digest"),
        F.length(text).cast("long").alias("n_chars"))


def _appended(key: int, digest: bytes) -> int:
    return (key * _BASE + int.from_bytes(digest) + 1) % _PRIME


def _last_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What a task holds of its last conversation, and which one it holds first."""
    first = last = task = None
    depth = key = chars = 0
    for batch in batches:
        if not batch.num_rows:
            continue
        ids = batch.column("conv_id").to_numpy()
        first, task = ids[0] if first is None else first, batch.column("task")[0].as_py()
        if ids[-1] != last:
            last, depth, key, chars = ids[-1], 0, 0, 0
        own = batch.slice(int(np.searchsorted(ids, last)))
        for digest in own.column("digest").to_pylist():
            key = _appended(key, digest)
        depth, chars = depth + own.num_rows, chars + int(own.column("n_chars").to_numpy().sum())
    if task is not None:
        yield pa.RecordBatch.from_pylist([{
            "task": task, "first": int(first), "last": int(last), "depth": depth, "key": key.to_bytes(16), "chars": chars}])


def _carried(pieces: list) -> tuple[dict, set]:
    """State in which each task finds its first conversation, and the tasks whose last one goes on.

    There is one piece for each task, however many conversations there are.
    """
    carried, open_ended, state, before = {}, set(), (0, 0, 0), None
    for piece in sorted(pieces, key=lambda p: p["task"]):
        if before is not None and before["last"] == piece["first"]:
            carried[piece["task"]] = state
            open_ended.add(before["task"])
        depth, key, chars = state if piece["task"] in carried and piece["first"] == piece["last"] else (0, 0, 0)
        key = (key * pow(_BASE, piece["depth"], _PRIME) + int.from_bytes(piece["key"])) % _PRIME
        state, before = (depth + piece["depth"], key, chars + piece["chars"]), piece
    return carried, open_ended


def _prefixes(carried: dict, open_ended: set):
    """One row for each turn, with the digests of the prefix that it ends and of the one before."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, conv, state, task = None, None, (0, 0, 0), None
        for batch in batches:
            rows = []
            for task, conv_id, digest, n_chars in zip(*(batch.column(c).to_pylist() for c in (
                    "task", "conv_id", "digest", "n_chars")), strict=True):
                if conv_id != conv:
                    state = carried.get(task, (0, 0, 0)) if conv is None else (0, 0, 0)
                depth, key, before = state
                if held:
                    rows.append((*held, conv_id != conv))
                longer, conv = _appended(key, digest), conv_id
                held = conv_id, depth + 1, longer.to_bytes(16), key.to_bytes(16), before, n_chars
                state = depth + 1, longer, before + n_chars
            yield _prefix_batch(rows)
        if held:
            yield _prefix_batch([(*held, task not in open_ended)])
    return run


def _prefix_batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows, strict=True)) or [[]] * 7
    types = [pa.int64(), pa.int32(), pa.binary(), pa.binary(), pa.int64(), pa.int64(), pa.bool_()]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)],
                                      [field.split()[0] for field in _PREFIX.split(", ")])


def _cells(keys: pa.Array, width: int) -> np.ndarray:
    """The cells of prefix digests in both rows of a sketch; those of the second row follow the first's."""
    halves = np.frombuffer(b"".join(keys.to_pylist()), dtype="<u8").reshape(-1, 2) % np.uint64(width)
    return halves.astype(np.int64) + np.array([0, width])


def _counted_cells(width: int):
    """Each task's cells by segments of the sketch: those met once and those met more often."""
    def packed(cells: np.ndarray) -> pa.RecordBatch:
        cells, counts = np.unique(cells, return_counts=True)
        rows = []
        for segment in np.unique(cells >> _SEGMENT_BITS).tolist():
            a, b = np.searchsorted(cells, [segment << _SEGMENT_BITS, segment + 1 << _SEGMENT_BITS])
            inside = (cells[a:b] & (1 << _SEGMENT_BITS) - 1).astype("<i4")
            rows.append((segment, inside[counts[a:b] == 1].tobytes(), inside[counts[a:b] > 1].tobytes()))
        columns = list(zip(*rows, strict=True)) or [[]] * 3
        return pa.RecordBatch.from_arrays([pa.array(columns[0], pa.int32()), pa.array(columns[1], pa.binary()),
                                           pa.array(columns[2], pa.binary())], ["segment", "once", "more"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            held.append(_cells(batch.column("key"), width).ravel())
            size += len(held[-1])
            if size > 1 << 22:
                yield packed(np.concatenate(held))
                held, size = [], 0
        if held:
            yield packed(np.concatenate(held))
    return run


def _shared_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up the tasks' counts; ``bits`` marks the cells of a segment that were met more than once."""
    now, counts = None, None

    def done() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([now], pa.int32()), pa.array([np.packbits(counts > 1).tobytes()])],
                                          ["segment", "bits"])

    for batch in batches:
        for segment, once, more in zip(*(batch.column(c).to_pylist() for c in ("segment", "once", "more")), strict=True):
            if segment != now:
                if now is not None:
                    yield done()
                now, counts = segment, np.zeros(1 << _SEGMENT_BITS, dtype=np.uint8)
            cells = np.frombuffer(once, "<i4")
            counts[cells] = np.minimum(counts[cells] + 1, 2)
            counts[np.frombuffer(more, "<i4")] = 2
    if now is not None:
        yield done()


class Sketch:
    """Which cells of a two-row count-min sketch hold more than one."""

    def __init__(self, width: int, segments: dict[int, bytes]) -> None:
        self.width = width
        bits = np.zeros((-(-2 * width >> _SEGMENT_BITS), 1 << _SEGMENT_BITS - 3), dtype=np.uint8)
        for segment, found in segments.items():
            bits[segment] = np.frombuffer(found, np.uint8)
        self.bits = bits.ravel()

    @classmethod
    def of(cls, prefixes: DataFrame, n: int, max_cells: int = MAX_CELLS) -> Sketch:
        """Count the ``key`` column of ``n`` rows.  What comes to the driver is bounded by ``max_cells``."""
        width = min(1 << max(4 * n - 1, 1).bit_length(), max_cells)
        counted = prefixes.select("key").mapInArrow(_counted_cells(width), "segment int, once binary, more binary")
        merged = counted.repartition("segment").sortWithinPartitions("segment").mapInArrow(
            _shared_cells, "segment int, bits binary")
        return cls(width, {r["segment"]: bytes(r["bits"]) for r in merged.collect()})

    def may_be_shared(self, keys: pa.Array) -> np.ndarray:
        """False where the smaller of a digest's two counts is one."""
        cells = _cells(keys, self.width)
        return (self.bits[cells >> 3] >> (7 - (cells & 7)).astype(np.uint8) & 1).all(axis=1)


#: How a prefix goes on: grouped exactly, or written at once; the first of a tail looks up its parent.
_SHARED, _TAIL_START, _TAIL = 0, 1, 2


def _routed(batches: Iterator[pa.RecordBatch], sketch: Sketch) -> Iterator[pa.RecordBatch]:
    last, alone = None, False
    for batch in batches:
        if not batch.num_rows:
            continue
        single = ~sketch.may_be_shared(batch.column("key"))
        ids = batch.column("conv_id").to_numpy()
        follows = np.concatenate([[alone and ids[0] == last], single[:-1] & (ids[1:] == ids[:-1])])
        last, alone = ids[-1], single[-1]
        route = np.where(single, np.where(follows, _TAIL, _TAIL_START), _SHARED).astype(np.int32)
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(route)], [*batch.schema.names, "route"])


def _id_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each key's comma-joined ids, which arrive in order and are not kept."""
    now, digest = None, None

    def done() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([now], pa.binary()), pa.array([digest.hexdigest()])], ["key", "ends_sha256"])

    for batch in batches:
        keys = batch.column("key").to_pylist()
        ids = batch.column("conv_id").to_pylist()
        at = 0
        while at < len(keys):
            to = at + 1
            while to < len(keys) and keys[to] == keys[at]:
                to += 1
            text = ",".join(map(str, ids[at:to])).encode()
            if keys[at] == now:
                digest.update(b"," + text)
            else:
                if now is not None:
                    yield done()
                now, digest = keys[at], hashlib.sha256(text)
            at = to
    if now is not None:
        yield done()


def prefix_rows(turns: DataFrame) -> tuple[DataFrame, int]:
    """One row for each turn, with its depth and the digest of all turns up to it; and their number.

    Turns are dealt over the tasks by ranges of conversation and turn, so a conversation may span many of them.  A
    task then starts from the state in which the ones before it left its first conversation.
    """
    order = [F.col("turn").asc_nulls_first(), F.col("digest"), F.col("n_chars")]
    tasks = int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = cut_lineage(turns.select("conv_id", "turn", "digest", "n_chars")
                         .repartitionByRange(tasks, "conv_id", *order).sortWithinPartitions("conv_id", *order)
                         .select("conv_id", "digest", "n_chars", F.spark_partition_id().alias("task")))
    pieces = placed.mapInArrow(_last_pieces, "task long, first long, last long, depth long, key binary, chars long")
    return placed.mapInArrow(_prefixes(*_carried(pieces.collect())), _PREFIX), placed.count()


def trie(turns: DataFrame, conversations: DataFrame | None = None, max_cells: int = MAX_CELLS) -> DataFrame:
    """One row for each distinct sequence of first turns, from the root, which has none.

    ``turns`` holds ``(conv_id, turn, digest, n_chars)`` as :func:`turn_digests` makes it, null turns
    first and equal ones by content; a repeated row is a turn of its own.  ``conversations`` names all ``conv_id``
    that exist, if some may have no turns.  Without conversations there are no nodes.

    A node has its smallest member ``conv_id``, its ``depth``, ``parent_conv_id``, the numbers of members, children
    and of childless nodes in its subtree, ``saved_tokens`` (the characters of its subtree's turns, counted once for each
    member but the first), and ``ends_sha256`` of the ids of conversations that end with it.
    """
    rows, n = prefix_rows(turns)
    sketch = turns.sparkSession.sparkContext.broadcast(Sketch.of(rows, n, max_cells))
    rows = cut_lineage(rows.mapInArrow(lambda batches: _routed(batches, sketch.value), _PREFIX + ", route int"))
    started = rows.where("depth = 1").select("conv_id", F.lit(False).alias("is_last"))
    if conversations is not None:
        started = (conversations.select(F.col("conv_id").cast("long").alias("conv_id")).where("conv_id is not null")
                   .distinct().join(started, "conv_id", "left")
                   .select("conv_id", F.coalesce("is_last", F.lit(True)).alias("is_last")))
    root = started.select("conv_id", F.lit(0).alias("depth"), F.lit(ROOT_KEY).alias("key"), F.lit(None).cast("binary").alias("parent_key"),
                          F.lit(0).cast("long").alias("before"), F.lit(0).cast("long").alias("n_chars"), "is_last")
    shared = rows.where(F.col("route") == _SHARED).drop("route").unionByName(root)
    tails = rows.where(F.col("route") != _SHARED)
    nodes = cut_lineage(_shared_nodes(shared, tails))
    found = nodes.drop("key").unionByName(tails.where(F.col("route") == _TAIL_START).select("parent_key", *_tail_columns()))
    rest = tails.where(F.col("route") == _TAIL).select(F.col("conv_id").alias("parent_conv_id"), *_tail_columns())
    return _with_parents(found, nodes).select(*NODE).unionByName(rest.select(*NODE))


def _tail_columns() -> list[Column]:
    """A node with a single member, told from its own row."""
    one, zero = F.lit(1).cast("long"), F.lit(0).cast("long")
    return ["conv_id", F.col("depth").cast("long").alias("depth"), one.alias("n_convs"), (~F.col("is_last")).cast("long").alias("n_children"),
            one.alias("n_leaves"), zero.alias("saved_tokens"),
            F.when(F.col("is_last"), F.sha2(F.col("conv_id").cast("string"), 256)).otherwise(NOTHING_SHA256).alias("ends_sha256")]


def _shared_nodes(shared: DataFrame, tails: DataFrame) -> DataFrame:
    """Nodes that may have several members, grouped exactly; ``parent_key`` names the node above."""
    grouped = shared.groupBy("key").agg(F.min("conv_id").alias("conv_id"), F.min("depth").alias("depth"), F.min("before").alias("before"),
                                        F.every("is_last").alias("leaf"))
    nothing = F.lit(None).cast("long")
    stands = (grouped.select("conv_id", "depth", "before", nothing.alias("end"), "leaf")
              .unionByName(tails.where(F.col("route") == _TAIL_START).select(
                  "conv_id", "depth", "before", nothing.alias("end"), F.lit(True).alias("leaf")))
              .unionByName(shared.select("conv_id", F.lit(None).cast("int").alias("depth"), nothing.alias("before"),
                                         (F.col("before") + F.col("n_chars")).alias("end"), F.lit(False).alias("leaf"))))
    # The depth from which a conversation stands for its nodes, and the characters above it.
    stands = stands.groupBy("conv_id").agg(F.min("depth").alias("since"), F.coalesce(F.min("before"), F.max("end")).alias("above"),
                                           F.some("leaf").cast("long").alias("leaf"))
    saved = F.greatest(F.col("above") - F.col("before"), F.lit(0))
    figures = shared.join(stands, "conv_id").groupBy("key").agg(
        F.min("conv_id").alias("conv_id"), F.min("depth").cast("long").alias("depth"), F.min("parent_key").alias("parent_key"),
        F.count(F.lit(1)).alias("n_convs"), F.count_if(~F.col("is_last") & (F.col("since") <= F.col("depth") + 1)).alias("n_children"),
        F.sum("leaf").alias("n_leaves"), F.sum(saved).alias("saved_tokens"))
    ends = (shared.where("is_last").select("key", "conv_id").repartition("key").sortWithinPartitions("key", "conv_id")
            .mapInArrow(_id_digests, "key binary, ends_sha256 string"))
    return figures.join(ends, "key", "left").withColumn("ends_sha256", F.coalesce("ends_sha256", F.lit(NOTHING_SHA256)))


def _with_parents(found: DataFrame, nodes: DataFrame) -> DataFrame:
    """Attach ``parent_conv_id``.  A parent that isn't among the shared nodes belongs to the same conversation.

    Every child adds a row to its parent's key.  The few parents with a large share of all children, the root
    for one, are therefore broadcast, and no key of the remaining join holds many rows.
    """
    parents = nodes.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("parent_conv_id"), "n_children")
    children = nodes.agg(F.sum("n_children")).first()[0] or 0
    hot = bounded_broadcast(parents.where(F.col("n_children") * HOT_PARENTS > children).drop("n_children"), HOT_PARENTS)
    below_hot = found.join(hot, "parent_key")
    rest = (found.where("parent_key is not null").join(hot, "parent_key", "left_anti")
            .join(parents.drop("n_children"), "parent_key", "left")
            .withColumn("parent_conv_id", F.coalesce("parent_conv_id", "conv_id")))
    top = found.where("parent_key is null").withColumn("parent_conv_id", F.lit(None).cast("long"))
    return below_hot.unionByName(rest).unionByName(top)
