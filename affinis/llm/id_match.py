"""Document fingerprints from the terms that tell texts apart.

A term counts if its inverse document frequency lies in a band: words that stand in a large share
of all documents say little, and words of a single document cannot match another.  The distinct
terms of a document are sorted and hashed once for each of several random subsets of that lexicon.
One subset is the whole lexicon; the others hold a 4th to a 2048th of it, so that texts of any
length have subsets with few of their terms.  Those stay equal where an edit spares their terms,
which makes the share of equal subset hashes a likeness of the two texts.

Document frequencies are counted over the whole corpus by 50-bit term hash, so that rare words stay
apart in any vocabulary.  The band is sent to each task as a filter of four to eight bytes for each of
its terms, which takes about one in a thousand other terms for one of them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from affinis.llm.common import documents, id_and_text, with_blocks
from affinis.llm.words import distinct, mix, slices, word_hashes

#: Bits of the term hashes in subset hashes, and of the row numbers beside the longer ones that are counted.
TERM_BITS, ROW_BITS = 22, 14
#: A term is in the band if it stands in at least so many documents, and in at most this share of them.
MIN_DOCUMENTS = 2
MAX_SHARE = 0.02
#: Parts that each random split of the lexicon has, and how many of them are hashed.
SPLITS = ((1, 1), (4, 4), (32, 32), (256, 32), (2048, 32), (16384, 32))
#: Likeness is read from the finest splits in which the two texts fill at least so many subsets.
ENOUGH_SUBSETS = 16
SUBSETS = sum(kept for _, kept in SPLITS)

_TERM = np.uint64((1 << TERM_BITS) - 1)
_ROW = np.uint64(TERM_BITS)
_COUNTED = np.uint64(ROW_BITS)


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``(term, number of texts with it)`` for some texts at a time."""
    for batch in batches:
        for texts in slices(batch.column(0), 8 << 20, 1 << ROW_BITS):
            hashes, rows = word_hashes(texts)
            keys = distinct(hashes >> _COUNTED << _COUNTED | rows.astype(np.uint64))
            terms, n = np.unique_counts((keys >> _COUNTED).astype(np.int64))
            for at in range(0, len(terms), 100_000):
                yield pa.RecordBatch.from_arrays([pa.array(terms[at:at + 100_000]), pa.array(n[at:at + 100_000].astype(np.int64))],
                                                 ["term", "n"])


@dataclass(frozen=True)
class Lexicon:
    """Which terms lie in the band: each sets up to five bits of one 64-bit word."""

    bits: bytes

    @classmethod
    def of(cls, terms: np.ndarray) -> Lexicon:
        words = np.zeros(1 << max(len(terms) - 1, 1).bit_length() - 1, dtype=np.uint64)
        for some in np.array_split(terms.astype(np.uint64), len(terms) // 1_000_000 + 1):
            np.bitwise_or.at(words, *cls._places(some, len(words)))
        return cls(words.tobytes())

    @staticmethod
    def _places(terms: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        mixed, mask = mix(terms), np.zeros(len(terms), dtype=np.uint64)
        for k in range(5):
            mask |= np.uint64(1) << (mixed >> np.uint64(6 * k) & np.uint64(63))
        return (mixed >> np.uint64(30)) & np.uint64(size - 1), mask

    def has(self, hashes: np.ndarray) -> np.ndarray:
        """Whether the words with these 64-bit hashes are in the band."""
        words = np.frombuffer(self.bits, dtype=np.uint64)
        places, mask = self._places(hashes >> _COUNTED, len(words))
        return words[places] & mask == mask


def band_lexicon(texts: DataFrame, min_documents: int = MIN_DOCUMENTS, max_share: float = MAX_SHARE) -> Lexicon:
    """Count every term over all ``(id, text)`` rows and return the band between the two limits."""
    n = texts.count()
    counts = (texts.select("text").mapInArrow(_count_terms, "term long, n long")
              .groupBy("term").agg(F.sum("n").alias("n")))
    band = counts.where(F.col("n").between(min_documents, max(min_documents, max_share * n)))
    return Lexicon.of(band.select("term").toArrow().column("term").to_numpy())


def subset_hashes(column: pa.Array, lexicon: Lexicon) -> np.ndarray:
    """A row for each text: one 16-bit hash per lexicon subset, 0 where the text has none of its terms.

    A text without a term in the band is hashed by all its terms, and one without any word by
    its bytes; the empty text has only zeros.
    """
    hashes, rows = word_hashes(column)
    in_band = lexicon.has(hashes)
    banded = np.bincount(rows[in_band], minlength=len(column)) > 0
    chosen = in_band | ~banded[rows]
    terms = distinct(rows[chosen].astype(np.uint64) << _ROW | hashes[chosen] >> np.uint64(64 - TERM_BITS))
    rows, terms = (terms >> _ROW).astype(np.int64), terms & _TERM
    keys, first = [], 0
    for k, (parts, kept) in enumerate(SPLITS):
        part = mix(terms + np.uint64(k << TERM_BITS)) % np.uint64(parts)
        held = part < kept
        subset = rows[held] * SUBSETS + first + part[held].astype(np.int64)
        keys.append(subset.astype(np.uint64) << _ROW | terms[held])
        first += kept
    keys = np.sort(np.concatenate(keys))
    keys, members = (keys >> _ROW).astype(np.int64), keys & _TERM
    out = np.zeros(len(column) * SUBSETS, dtype=np.uint16)
    if len(keys):
        starts = np.flatnonzero(np.diff(keys, prepend=-1))
        place = np.arange(len(keys)) - np.repeat(starts, np.diff(starts, append=len(keys)))
        sums = np.add.reduceat(mix(members + mix(place.astype(np.uint64))), starts)
        out[keys[starts]] = mix(sums) % np.uint64(65_535) + np.uint64(1)
    out = out.reshape(len(column), SUBSETS)
    for row in np.flatnonzero(np.bincount(rows, minlength=len(column)) == 0):
        if text := column[int(row)].as_py():
            out[row, 0] = int.from_bytes(hashlib.sha256(text.encode()).digest()[:4]) % 65_535 + 1
    return out


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Share of equal subset hashes, 0 to 1, for each row of two hash tables.

    Splits are added from the finest on until enough subsets are filled by either text.
    """
    filled, same = (a > 0) | (b > 0), (a == b) & (a > 0)
    n, hits, end = np.zeros(len(a)), np.zeros(len(a)), SUBSETS
    for _, kept in reversed(SPLITS):
        more = n < ENOUGH_SUBSETS
        n += more * filled[:, end - kept:end].sum(1)
        hits += more * same[:, end - kept:end].sum(1)
        end -= kept
    return np.where((a == b).all(1), 1.0, hits / np.maximum(n, 1))


def as_text(hashes: np.ndarray) -> list[str]:
    return [row.tobytes().hex() for row in hashes.astype(">u2")]


def fingerprints(docs: DataFrame, lexicon: Lexicon | None = None) -> DataFrame:
    """``(id, fingerprint)`` of every document.

    Null texts count as empty, null ids and repeated rows are kept as they are, and equal texts
    have equal fingerprints.  Columns other than ``doc_id`` and ``text`` are not read.
    """
    texts = id_and_text(docs)
    shared = docs.sparkSession.sparkContext.broadcast(lexicon or band_lexicon(texts))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [f for texts in slices(batch.column("text")) for f in as_text(subset_hashes(texts, shared.value))]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(found, pa.string())], ["id", "fingerprint"])

    return texts.mapInArrow(run, "id long, fingerprint string")


_EDIT_COLUMNS = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
                 "near_edited double, near_next double")


def edit_likeness(docs: DataFrame) -> DataFrame:
    """Fingerprint every text and a half-replaced copy of it, and compare both with the original.

    The copy's last half comes from the start of the next document in descending id order; the
    last document is followed by the first.  Documents are dealt into contiguous id ranges once;
    the first document of each range also goes to the range before it, so each task sees the
    successor of all its rows.  Rows with equal ids follow each other in text order, and rows
    without an id come last.
    """
    texts = id_and_text(docs)
    lexicon = docs.sparkSession.sparkContext.broadcast(band_lexicon(texts))
    placed, blocks = with_blocks(texts)
    heads = sorted(placed.groupBy("block").agg(F.max("id").alias("id")).collect(), key=lambda r: -r["block"])
    guests = [(head["block"], head["id"], before["block"]) for head, before in zip(heads, heads[-1:] + heads, strict=False)]
    guests = docs.sparkSession.createDataFrame(guests, "block int, head long, guest_of int")
    at_home = F.struct(F.col("block"), F.lit(0).alias("guest"))
    as_guest = F.struct(F.col("guest_of").alias("block"), F.lit(1).alias("guest"))
    marked = placed.join(F.broadcast(guests), "block", "left").withColumn("at", F.explode(
        F.when(F.col("id").eqNullSafe(F.col("head")), F.array(at_home, as_guest)).otherwise(F.array(at_home))))
    ordered = (marked.select("id", "text", "at.block", "at.guest").repartitionById(blocks, "block")
               .sortWithinPartitions("block", "guest", F.desc_nulls_last("id"), "text"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = None  # the last row, until its successor arrives
        for batch in batches:
            at = 0
            for texts in slices(batch.column("text")):
                some = batch.slice(at, len(texts))
                at += len(texts)
                rows = some if waiting is None else pa.concat_batches([waiting, some])
                guests = rows.column("guest").to_numpy()
                own = int(len(guests) - guests.sum())
                if own and (n := min(own, rows.num_rows - 1)):
                    yield _compared(rows.slice(0, n + 1), lexicon.value)
                waiting = rows.slice(rows.num_rows - 1) if own == rows.num_rows else None
                if waiting is None:
                    return

    return ordered.mapInArrow(compare, _EDIT_COLUMNS)


def _compared(rows: pa.RecordBatch, lexicon: Lexicon) -> pa.RecordBatch:
    """All rows but the last, each compared with its edited copy and with the row after it."""
    texts = rows.column("text").to_pylist()
    edited = [a[:len(a) - len(a) // 2] + b[:len(a) // 2] for a, b in zip(texts, texts[1:], strict=False)]
    hashes, after = subset_hashes(rows.column("text"), lexicon), subset_hashes(pa.array(edited, pa.large_string()), lexicon)
    own = hashes[:-1]
    return pa.RecordBatch.from_arrays([
        rows.column("id").slice(0, len(own)), pa.array([len(t) for t in texts[:-1]], pa.int64()),
        pa.array([hashlib.sha256(t.encode()).hexdigest() for t in edited]), pa.array(as_text(own)),
        pa.array(as_text(after)), pa.array(likeness(own, after)), pa.array(likeness(own, hashes[1:])),
    ], ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"])


def document_edit_likeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents, with their likeness to an edited copy and to the next document."""
    return edit_likeness(documents(spark, data_dir))
