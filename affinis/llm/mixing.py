"""Mixing of sources to target weights by pivotal rounding of fractional copies.

A source's target, divided by its size, is the number of copies that each of its documents should
have.  The whole part is certain; the fraction is settled by the pivotal method.  Two documents
are paired, and words move at random from one to the other until one of them is taken in
full or not at all.  The other goes on to the next pair.  Every move keeps the number of words of the
source, and on average that of each document.  Pairing runs within small groups first; the one open
document of each group goes to the next level of a tree, until one document per source is left.
Long documents are paired first, so that the last one is short and its rounding hardly shows.
All steps are DataFrame functions, and no group grows with the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from affinis.llm.common import documents
from affinis.session import cut_lineage

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5, 2, 1)
MAX_COPIES = 3
#: Documents, or open documents of the level below, that meet in one group on average.
GROUP = 64
#: Sources up to this number are broadcast; more are joined by a shuffle.
BROADCAST_SOURCES = 100_000
_SEED = 29
_OPEN = "struct<id:bigint,size:bigint,words:double>"
_SETTLED = "array<struct<id:bigint,size:bigint,up:boolean>>"


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_copies: int = MAX_COPIES) -> DataFrame:
    """``(source, source_size, target, n)``: how many words the mix should take of each source.

    Sources in code-point order, null last, take the weights in turn and share the size of the whole
    corpus.  No target exceeds ``max_copies`` times its source; the rest goes to the others by weight.
    The share per unit of weight is the largest that any number of capped sources would leave.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("n"))
    order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.array(*[F.lit(float(w)) for w in weights])
    sources = sources.withColumn("weight", F.get(turn, (F.row_number().over(order) - 1) % len(weights)))
    cap = F.col("source_size") * max_copies
    by_room = Window.orderBy(cap / F.col("weight"), F.col("source").asc_nulls_last())
    before = F.coalesce(F.sum(cap).over(by_room.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    after = F.sum("weight").over(by_room.rowsBetween(0, Window.unboundedFollowing))
    every = Window.orderBy(F.lit(1)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    unit = sources.withColumn("unit", (F.sum("source_size").over(every) - before) / after)
    return unit.select("source", "source_size", "n",
                       F.least(F.col("weight") * F.max("unit").over(every), cap.cast("double")).alias("target"))


def _settle(state: Column, new: Column) -> Column:
    """Pair the open document with the next one, and put the one that is settled on the list."""
    old = state["open"]
    rise = F.least(old["size"] - old["words"], new["words"])
    fall = F.least(new["size"] - new["words"], old["words"])
    draw = (F.pmod(F.xxhash64(old["id"], new["id"], F.lit(_SEED)), F.lit(1 << 30)) + 0.5) / (1 << 30)
    moved = F.when(draw * (rise + fall) < fall, rise).otherwise(-fall)

    def after(doc: Column, change: Column) -> Column:
        return F.struct(doc["id"].alias("id"), doc["size"].alias("size"), (doc["words"] + change).alias("words"))

    def pick(pair: Column) -> Column:
        first, second = pair["first"], pair["second"]
        first_done = _is_settled(first)
        done, still_open = F.when(first_done, first).otherwise(second), F.when(first_done, second).otherwise(first)
        return F.struct(still_open.cast(_OPEN).alias("open"), F.concat(state["settled"], F.array(_verdict(done))).alias("settled"))

    pair = F.struct(after(old, moved).alias("first"), after(new, -moved).alias("second"))
    return F.when(old.isNull(), F.struct(new.cast(_OPEN).alias("open"), state["settled"].alias("settled"))).otherwise(
        F.get(F.transform(F.array(pair), pick), F.lit(0)))


def _is_settled(doc: Column) -> Column:
    return F.least(doc["words"], doc["size"] - doc["words"]) < 1e-6


def _verdict(doc: Column) -> Column:
    return F.struct(doc["id"].alias("id"), doc["size"].alias("size"), (doc["words"] * 2 > doc["size"]).alias("up"))


def rounded(parts: DataFrame) -> DataFrame:
    """Settle ``(source, n, id, size, words)``: each document's words become none or its size.

    Returns ``(source, id, size, up)``.  The words of a source change by half of its last
    document at most, which is rounded to the nearer side.
    """
    tree = F.greatest(F.lit(1), F.ceil(F.col("n") / GROUP))
    level = parts.withColumn("node", F.pmod(F.xxhash64("id", F.lit(_SEED)), tree)).drop("n")
    most = parts.agg(F.max(tree)).first()[0] or 1
    start = F.struct(F.lit(None).cast(_OPEN).alias("open"), F.array().cast(_SETTLED).alias("settled"))
    out = None
    while True:
        groups = level.groupBy("source", "node").agg(F.sort_array(F.collect_list(
            F.struct((-F.col("size")).alias("at"), F.xxhash64("id", F.lit(_SEED + 1)).alias("by"), "id", "size", "words"),
        )).alias("docs"))
        docs = F.transform("docs", lambda d: F.struct(d["id"].alias("id"), d["size"].alias("size"), d["words"].alias("words")))
        state = cut_lineage(groups.select("source", "node", F.aggregate(docs, start, _settle).alias("state")))
        settled = state.select("source", F.inline("state.settled"))
        out = settled if out is None else out.unionByName(settled)
        last = state.select("source", "node", "state.open.*")
        if most == 1:
            return out.unionByName(last.select("source", "id", "size", (F.col("words") * 2 >= F.col("size")).alias("up")))
        level = last.withColumn("node", F.floor(F.col("node") / GROUP))
        most = -(-most // GROUP)


def mix(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_copies: int = MAX_COPIES) -> DataFrame:
    """``(doc_id, source, size, source_size, target, copies, taken)`` of every document.

    ``size`` counts words and ``taken`` is ``copies`` times as many.  Null and empty texts have size 0 and
    are kept once.  The draws depend on ids alone, so reruns agree; rows with equal ids in a
    source are settled one by one but meet in one group.  An empty table gives no rows.
    """
    sizes = cut_lineage(docs.select(
        F.col("doc_id").cast("long").alias("id"), F.col("source").cast("string").alias("source"),
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")))
    targets = cut_lineage(source_targets(sizes, weights, max_copies))
    small = F.broadcast(targets) if targets.count() <= BROADCAST_SOURCES else targets
    named = small.withColumnRenamed("source", "of")
    copies = F.least(F.col("target") / F.col("source_size"), F.lit(float(max_copies)))
    whole = F.floor(copies + 1e-9)
    parts = (sizes.where("size > 0").join(named, F.col("source").eqNullSafe(F.col("of")))
             .select("source", "n", "id", "size", (F.greatest(copies - whole, F.lit(0.0)) * F.col("size")).alias("words")))
    empty = sizes.where("size = 0").select("source", "id", "size", F.lit(False).alias("up"))
    taken = F.when(F.col("size") == 0, 1).otherwise(whole + F.col("up").cast("long"))
    return (rounded(parts).unionByName(empty).join(named, F.col("source").eqNullSafe(F.col("of")))
            .select(F.col("id").alias("doc_id"), "source", "size", "source_size", "target", taken.cast("long").alias("copies"))
            .withColumn("taken", F.col("copies") * F.col("size")))


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a corpus mixed to the target weights takes."""
    return mix(documents(spark, data_dir)).select("doc_id", "size", "source_size", "target", "taken")
