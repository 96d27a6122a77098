"""SimHash near-duplicates: 64-bit fingerprints linked at a few differing bits.

Two fingerprints that differ in at most ``k`` bits agree in full on one of ``k + 1`` equal parts, so
only fingerprints that share a part are compared.  Within such a group a binary trie is joined with
itself: node pairs are traversed together, their differing bits add up, and a pair is dropped once
they exceed the budget.  A group that is too large for one task is dealt out again by the same
rule applied to its undecided bits, which loses no pair.  Copies share a fingerprint and
are compared once, and a task returns links that connect a group, not all of its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from affinis.llm.common import documents
from affinis.operators.graph_algorithms import connected_components
from affinis.session import cut_lineage

SHINGLE_WORDS = 3
MAX_BITS = 3
#: Distinct fingerprints that one trie holds at most, unless too few bits are left to deal them out.
GROUP_ROWS = 4096
_SEED = 42
_WORDS_AT_ONCE = 1 << 17


def fingerprint(text: str, size: int = SHINGLE_WORDS) -> int:
    """A bit is set if over half of the text's shingle hashes have it; a text without words gives 0.

    A-Z count as a-z, words end at ASCII white space, and repeated shingles count each time.  A text
    with fewer words than a shingle is one shingle.
    """
    words = text.encode().lower().split()
    if not words:
        return 0
    size = min(size, len(words))
    n, ones = len(words) - size + 1, np.zeros(64, dtype=np.int64)
    for at in range(0, n, _WORDS_AT_ONCE):
        some = words[at:at + _WORDS_AT_ONCE + size - 1]
        shingles = map(b" ".join, zip(*(some[k:] for k in range(size)), strict=False))
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), dtype=">u8")
        ones += _bit_counts(hashes)
    return int.from_bytes(np.packbits(2 * ones > n).tobytes())


def _bit_counts(hashes: np.ndarray) -> np.ndarray:
    """How often each of the 64 bits is set, from the highest on."""
    counts = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), 255):  # so many ones fit a byte
        bits = np.unpackbits(hashes[at:at + 255].view(np.uint8).reshape(-1, 8), axis=1)
        counts += np.add.reduce(bits, axis=0, dtype=np.uint8)
    return counts


def fingerprints(docs: DataFrame, size: int = SHINGLE_WORDS, keep: tuple[str, ...] = ()) -> DataFrame:
    """``(id, fp)`` of every document, and the columns ``keep``; null texts count as empty."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t.as_py() or "", size) for t in batch.column("text")], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(found.view(np.int64)), *map(batch.column, keep)],
                                             ["id", "fp", *keep])

    kept = "".join(f", `{c}` {docs.schema[c].dataType.simpleString()}" for c in keep)
    return docs.select(F.col("doc_id").cast("long").alias("id"), "text", *keep).mapInArrow(run, "id long, fp long" + kept)


def _parts(bits: list[int], n: int) -> list[list[int]]:
    """The bit positions in ``n`` parts of about equal size."""
    return [list(map(int, part)) for part in np.array_split(bits, n) if len(part)]


def _masked(part: list[int]) -> int:
    mask = sum(1 << b for b in part)
    return mask - 2**64 if mask >= 2**63 else mask


def _dealt(rows: DataFrame, budget: int, group_rows: int) -> DataFrame:
    """``(parts, key, fp)`` rows whose groups are small and hold all pairs within the budget.

    ``parts`` names the bits that a group's members share and ``key`` is their value.
    """
    done, left = None, [("", list(range(64)), 0)]
    pending = rows.select(F.lit("").alias("parts"), F.lit(0).cast("long").alias("key"), "fp")
    while left:
        options = []
        for name, free, mask in left:
            for k, part in enumerate(_parts(free, budget + 1)):
                rest = [b for b in free if b not in part]
                options.append((name, f"{name}{k}", rest, mask | sum(1 << b for b in part)))
        choice = F.array(*[F.struct(F.lit(o[0]).alias("old"), F.lit(o[1]).alias("parts"),
                                    F.lit(o[3] - 2**64 if o[3] >= 2**63 else o[3]).cast("long").alias("mask")) for o in options])
        spread = (pending.select("fp", F.col("parts").alias("was"), F.explode(choice).alias("to"))
                  .where(F.col("to.old") == F.col("was"))
                  .select("to.parts", F.col("fp").bitwiseAND(F.col("to.mask")).alias("key"), "fp"))
        spread = cut_lineage(spread.distinct())
        sizes = spread.groupBy("parts", "key").agg(F.count("fp").alias("n")).where("n > 1")
        sizes = cut_lineage(sizes)
        open_parts = {o[1]: (o[1], o[2], o[3]) for o in options if len(o[2]) > 2 * (budget + 1)}
        large = (F.col("n") > group_rows) & F.col("parts").isin(*open_parts) if open_parts else F.lit(False)
        ready = spread.join(sizes.where(~large), ["parts", "key"], "left_semi")
        done = ready if done is None else done.union(ready)
        names = [r["parts"] for r in sizes.where(large).select("parts").distinct().collect()]
        left = [open_parts[name] for name in names]
        pending = spread.join(sizes.where(large), ["parts", "key"], "left_semi") if left else None
    return done


def trie_links(fps: np.ndarray, starts: np.ndarray, budget: int = MAX_BITS) -> np.ndarray:
    """Index pairs that connect the fingerprints of each group within ``budget`` bits of each other.

    ``fps`` holds one group after another, each sorted and without repeats; ``starts`` has their
    first indexes.  A trie node is a range of a sorted group.  All node pairs of one depth are
    expanded at once.  Below two nodes whose members are already connected nothing new can be
    found, and close pairs are looked for first, so dense groups end after few comparisons.
    """
    parent, links = np.arange(len(fps)), []
    ends = np.append(starts[1:], len(fps))
    for limit in range(1, budget + 1):
        a0, a1, b0, b1, spent = starts, ends, starts, ends, np.zeros(len(starts), np.int64)
        changes = np.concatenate([[0], np.cumsum(np.diff(parent) != 0)])
        for bit in range(63, -1, -1):
            ones = np.concatenate([[0], np.cumsum(fps >> np.uint64(bit) & np.uint64(1), dtype=np.int64)])
            cut_a, cut_b = a1 - (ones[a1] - ones[a0]), b1 - (ones[b1] - ones[b0])
            all_of, apart = np.ones(len(a0), dtype=bool), a0 != b0
            halves = [(a0, cut_a, b0, cut_b, spent, all_of), (cut_a, a1, cut_b, b1, spent, all_of),
                      (a0, cut_a, cut_b, b1, spent + 1, all_of), (cut_a, a1, b0, cut_b, spent + 1, apart)]
            a0, a1, b0, b1, spent, wanted = (np.concatenate(x) for x in zip(*halves, strict=True))
            held = np.flatnonzero(wanted & (a0 < a1) & (b0 < b1) & (spent <= limit))
            a0, a1, b0, b1, spent = (x[held] for x in (a0, a1, b0, b1, spent))
            joined = ((changes[a1 - 1] == changes[a0]) & (changes[b1 - 1] == changes[b0]) & (parent[a0] == parent[b0]))
            a0, a1, b0, b1, spent = (x[~joined] for x in (a0, a1, b0, b1, spent))
        links.append(_connect(np.stack([a0, b0], axis=1), parent))
    return np.concatenate(links)


def _connect(pairs: np.ndarray, parent: np.ndarray) -> np.ndarray:
    """The pairs that join separate groups; ``parent`` then names everyone's new group."""
    def root(x: int) -> int:
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    kept = []
    for a, b in pairs.tolist():
        x, y = root(a), root(b)
        if x != y:
            parent[max(x, y)] = min(x, y)
            kept.append((a, b))
    while not np.array_equal(up := parent[parent], parent):
        parent[:] = up
    return np.array(kept, dtype=np.int64).reshape(-1, 2)


def _group_links(budget: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 2000):
                groups = batch.column("fps").slice(at, 2000)
                fps = groups.flatten().to_numpy().view(np.uint64)
                group = np.repeat(np.arange(len(groups)), groups.value_lengths().to_numpy())
                fps = fps[np.lexsort((fps, group))]
                found = fps.view(np.int64)[trie_links(fps, np.flatnonzero(np.diff(group, prepend=-1)), budget)]
                yield pa.RecordBatch.from_arrays([pa.array(found[:, 0]), pa.array(found[:, 1])], ["a", "b"])
    return run


def near_duplicates(docs: DataFrame, size: int = SHINGLE_WORDS, max_bits: int = MAX_BITS,
                    group_rows: int = GROUP_ROWS, keep: tuple[str, ...] = ()) -> DataFrame:
    """``(doc_id, fingerprint, component_id, class)`` of every document, and the columns ``keep``.

    Documents link where their fingerprints differ in at most ``max_bits`` bits; ``component_id`` is
    the smallest id that links lead to.  Null and empty texts have fingerprint zero and link like any
    other.  Repeated rows stay; a row without an id takes the component of its fingerprint.  ``class`` tells
    components apart even where ids repeat.
    """
    prints = cut_lineage(fingerprints(docs, size, keep))
    first = prints.groupBy("fp").agg(F.min("id").alias("first"))
    groups = (_dealt(first.select("fp"), max_bits, group_rows).groupBy("parts", "key")
              .agg(F.collect_list("fp").alias("fps")).select("fps"))
    links = groups.mapInArrow(_group_links(max_bits), "a long, b long").distinct()
    linked = connected_components(cut_lineage(links), "a", "b")
    reached = linked.join(first, linked["id"] == first["fp"]).select("fp", "component", "first")
    smallest = reached.groupBy("component").agg(F.min("first").alias("reached"))
    better = reached.join(smallest, "component").select("fp", "reached", "component")
    classes = first.join(better, "fp", "left").select(
        "fp", F.coalesce("reached", "first").alias("component_id"), F.coalesce("component", "fp").alias("class"))
    return prints.join(classes, "fp").select(
        F.col("id").alias("doc_id"), F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id", "class", *keep)


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate class of every document."""
    return near_duplicates(documents(spark, data_dir)).drop("class")
