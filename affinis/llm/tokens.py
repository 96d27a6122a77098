"""Token files of byte or bit planes, written and read by Spark.

A file row is one chunk: whole documents with together about ``CHUNK_IDS`` token ids.  The ids are
cut into fixed-size blocks, and each block is transposed into planes, so that the high bytes, which
rarely change, lie together; each plane of the chunk is compressed with zstandard.  The other
columns of the row are the chunk's index: its block of documents, how many ids of the block precede it, its
number of ids, and the id and length of each document.  Parquet holds the rows, which lets any store that
Spark writes to keep them, and leaves no half-written file when an executor is lost.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import regex
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from affinis.llm.common import block_offsets, documents, id_and_text, with_blocks
from affinis.session import run_folder

CHUNK_IDS = 1 << 18
BLOCK_IDS = 1 << 13
END_ID = 2
#: Words, and pieces of words, whose ids a Python worker remembers at a time.
REMEMBERED = 600_000

_CHUNK = ("block int, first long, n_ids long, planes array<binary>, doc_ids array<long>, doc_tokens array<long>")


def to_planes(ids: np.ndarray, bits: bool = False) -> list[bytes]:
    """Compressed planes of little-endian 32-bit ids: 4 of bytes, or 32 of bits."""
    packer = zstandard.ZstdCompressor(level=1)
    streams: list[list[bytes]] = [[] for _ in range(32 if bits else 4)]
    for at in range(0, len(ids), BLOCK_IDS):
        planes = ids[at:at + BLOCK_IDS].astype("<u4").view(np.uint8).reshape(-1, 4).T
        if bits:
            planes = np.concatenate([np.packbits(planes >> k & 1, axis=1) for k in range(8)])
        for stream, plane in zip(streams, planes, strict=True):
            stream.append(plane.tobytes())
    return [packer.compress(b"".join(s)) for s in streams]


def from_planes(planes: list[bytes], n: int) -> np.ndarray:
    """The ids that ``to_planes`` was given; the number of planes tells bytes from bits."""
    reader = zstandard.ZstdDecompressor()
    rows = [np.frombuffer(reader.decompress(p), dtype=np.uint8) for p in planes]
    out = np.zeros((n, 4), dtype=np.uint8)
    if len(rows) == 4:
        for k, row in enumerate(rows):
            out[:, k] = row
    else:
        sizes = [min(BLOCK_IDS, n - at) for at in range(0, n, BLOCK_IDS)]
        for k, row in enumerate(rows):
            ends = np.cumsum([-(-size // 8) for size in sizes])
            bits = [np.unpackbits(part, count=size) for part, size in zip(np.split(row, ends[:-1]), sizes, strict=True)]
            out[:, k % 4] |= np.concatenate([*bits, np.zeros(0, np.uint8)]) << (k // 4)
    return out.view("<u4").ravel()


#: How the tokenizer of ``word_bpe_49k.json`` splits a lower-cased word before it merges letters.
_PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\p{White_Space}\p{L}\p{N}]+")


class _PieceIds(dict):
    """Lower-case piece of a word to its packed ids, by the tokenizer's merge model."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        super().__init__()
        self.merge, self.as_bytes = tokenizer.model.tokenize, ByteLevel(add_prefix_space=False, use_regex=False)

    def __missing__(self, piece: str) -> bytes:
        spelled = piece if piece.isascii() and piece.isprintable() else self.as_bytes.pre_tokenize_str(piece)[0][0]
        ids = self[piece] = array("I", [t.id for t in self.merge(spelled)]).tobytes()
        return ids


class WordIds(dict):
    """UTF-8 word to its packed little-endian 32-bit ids, for tokenizers that never join words.

    Valid where the tokenizer drops white space before it splits, as ``word_bpe_49k.json`` does: the
    ids of a text are then those of its words in turn.  Words recur, so most need no tokenizer.
    Words of Latin letters are split here and merged piece by piece; any other word, and one that
    may hold a special token, passes through the whole tokenizer.
    """

    def __init__(self, model: str) -> None:
        super().__init__()
        self.tokenizer = Tokenizer.from_str(model)
        self.pieces = _PieceIds(self.tokenizer)

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode()
        if max(text) < "\u0250" and "<|" not in text:
            lower, end = text.lower(), text[-1]
            if lower.isalpha():
                ids = self.pieces[lower]
            elif end in ".," and lower[:-1].isalpha():
                ids = self.pieces[lower[:-1]] + self.pieces[end]
            else:
                ids = b"".join([self.pieces[p] for p in _PIECES.findall(lower)])
        else:
            ids = array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
        self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """The packed ids of a text."""
        for memory in (self, self.pieces):
            if len(memory) > REMEMBERED:
                memory.clear()
        return b"".join(map(self.__getitem__, text.encode().split()))


_encoders: dict[int, WordIds] = {}


def _encoder(model: str) -> WordIds:
    """One encoder for each Python worker, kept from task to task."""
    if hash(model) not in _encoders:
        _encoders.clear()
        _encoders[hash(model)] = WordIds(model)
    return _encoders[hash(model)]


def write_tokens(docs: DataFrame, tokenizer_file: str, folder: str, bits: bool = False, end_id: int = END_ID) -> None:
    """Encode every text, end each with ``end_id``, and write the ids to ``folder`` in id order.

    Null texts count as empty and give the end id alone.  Rows without an id come first, and
    rows with equal ids follow each other in text order.  An empty table gives an empty folder.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())
    end = np.array([end_id], dtype="<u4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, held, size, before, block = _encoder(model.value), [], 0, 0, None

        def full() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(x for _, x in held), dtype="<u4")
            return pa.RecordBatch.from_pylist([{
                "block": block, "first": before, "n_ids": len(ids), "planes": to_planes(ids, bits),
                "doc_ids": [d for d, _ in held], "doc_tokens": [len(x) // 4 for _, x in held]}], _CHUNK_SCHEMA)

        for batch in batches:
            for doc_id, text, now in zip(*(batch.column(c) for c in ("id", "text", "block")), strict=True):
                if held and (size >= CHUNK_IDS or now.as_py() != block):
                    yield full()
                    before = before + size if now.as_py() == block else 0
                    held, size = [], 0
                block = now.as_py()
                held.append((doc_id.as_py(), encoder.encode(text.as_py()) + end))
                size += len(held[-1][1]) // 4
        if held:
            yield full()

    placed, blocks = with_blocks(id_and_text(docs))
    ordered = placed.repartitionById(blocks, "block").sortWithinPartitions("block", "id", "text")
    ordered.mapInArrow(encode, _CHUNK).write.option("compression", "none").parquet(folder)


_CHUNK_SCHEMA = pa.schema([("block", pa.int32()), ("first", pa.int64()), ("n_ids", pa.int64()),
                           ("planes", pa.list_(pa.binary())), ("doc_ids", pa.list_(pa.int64())),
                           ("doc_tokens", pa.list_(pa.int64()))])


def read_tokens(spark: SparkSession, folder: str, digest_only: bool = False) -> DataFrame:
    """``(doc_id, start, n_tokens, ids_crc32, ids)`` of every document in a token folder.

    ``start`` counts the ids of all documents before it.  The index alone gives each chunk's first
    position; then every chunk is read by itself.  ``digest_only`` leaves out the packed ``ids``.
    """
    chunks = spark.read.schema(_CHUNK).parquet(folder)
    offsets = block_offsets(chunks.groupBy("block").agg(F.sum("n_ids").alias("n")), "block", "n", "before")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                chunk = {name: batch.column(name)[row].as_py() for name in batch.schema.names}
                packed = from_planes(chunk["planes"], chunk["n_ids"]).tobytes()
                lengths = np.array(chunk["doc_tokens"], dtype=np.int64)
                ends = np.cumsum(lengths)
                own = [packed[4 * (b - n):4 * b] for b, n in zip(ends.tolist(), lengths.tolist(), strict=True)]
                columns = [pa.array(chunk["doc_ids"], pa.int64()), pa.array(chunk["start"] + ends - lengths),
                           pa.array(lengths), pa.array([crc32(x) for x in own], pa.int64())]
                names = ["doc_id", "start", "n_tokens", "ids_crc32"]
                if not digest_only:
                    columns, names = [*columns, pa.array(own, pa.binary())], [*names, "ids"]
                yield pa.RecordBatch.from_arrays(columns, names)

    placed = (chunks.join(F.broadcast(offsets), "block").withColumn("start", F.col("before") + F.col("first"))
              .select("start", "n_ids", "planes", "doc_ids", "doc_tokens"))
    return placed.mapInArrow(decode, "doc_id long, start long, n_tokens long, ids_crc32 long"
                             + ("" if digest_only else ", ids binary"))


def document_token_files(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the token ids of all documents to plane files, read the files back and sum them up."""
    folder = run_folder(spark, "tokens")
    write_tokens(documents(spark, data_dir), f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/word_bpe_49k.json", folder)
    return read_tokens(spark, folder, digest_only=True)
