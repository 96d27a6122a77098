"""Sentencepiece ids together with the bytes of the original text that each piece stands for.

A sentencepiece model normalises a text before it cuts it into pieces, so a piece's place in the
normalised text says little about the original.  Here the text is normalised by the model's own
compiled character map, always taking the longest prefix that the map knows, and every byte written
remembers where it came from.  The pieces of the normalised text are then projected back.

The model's merges are left to the sentencepiece library, word by word: where no piece of the
vocabulary goes on after a word has ended, a text's pieces are those of its words, and words recur.
"""

from __future__ import annotations

import hashlib
import os
import re
from array import array
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from affinis.llm.common import documents

#: What the library writes for a blank.
BLANK = "▁".encode()
#: Words whose ids a Python worker remembers at a time.
REMEMBERED = 600_000
#: Long texts are encoded in parts of about this many bytes, cut before a blank between ASCII letters.
PART_BYTES = 1 << 20

_NORMAL, _CONTROL, _BYTE = 1, 3, 6
_CUT = re.compile(rb"(?<=[A-Za-z]) (?=[A-Za-z])")
_RUN = re.compile(rb"(?<!" + BLANK + rb")" + BLANK)


def message_fields(data: bytes) -> Iterator[tuple[int, bytes | int]]:
    """``(number, value)`` of the fields of a protocol-buffer message; fixed-size values stay bytes."""
    at = 0

    def number() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = data[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(data):
        tag = number()
        if tag & 7 == 0:
            yield tag >> 3, number()
            continue
        size = {1: 8, 5: 4}.get(tag & 7) or number()
        yield tag >> 3, data[at:at + size]
        at += size


def _message(number: int, content: bytes) -> bytes:
    """A field that holds a message, for field numbers below 16."""
    size, length = bytearray(), len(content)
    while length > 127:
        size.append(length & 127 | 128)
        length >>= 7
    return bytes([number << 3 | 2, *size, length]) + content


class CharacterMap:
    """A model's compiled map from character sequences to their normal form.

    It is a double-array trie of little-endian 32-bit units, preceded by its size in bytes and
    followed by the replacements, each ended by a zero byte.
    """

    def __init__(self, compiled: bytes) -> None:
        size = int.from_bytes(compiled[:4], "little")
        self.units = np.frombuffer(compiled, "<u4", count=size // 4, offset=4).tolist() if size else []
        self.texts = compiled[4 + size:]
        self.known: dict[bytes, bytes] = {}

    def _below(self, node: int) -> int:
        """Where the children of a node begin."""
        unit = self.units[node]
        return node ^ (unit >> 10 << (8 if unit & 0x200 else 0))

    def _child(self, below: int, byte: int) -> int | None:
        node = below ^ byte
        return node if node < len(self.units) and self.units[node] & 0x800000FF == byte else None

    def longest_prefix(self, data: bytes, at: int) -> tuple[bytes, int] | None:
        """The replacement for the longest known sequence that starts at ``at``, and its length."""
        if not self.units:
            return None
        found, below = None, self._below(0)
        for end in range(at, len(data)):
            node = self._child(below, data[end])
            if node is None:
                break
            below = self._below(node)
            if self.units[node] & 0x100:
                found = self.units[below] & 0x7FFFFFFF, end + 1 - at
        if found is None:
            return None
        start, length = found
        return self.texts[start:self.texts.index(b"\0", start)], length

    def leaves_ascii_alone(self) -> bool:
        """Whether no sequence of printable ASCII characters, alone or followed by others of them, is known."""
        if not self.units:
            return True
        top, printable = self._below(0), range(32, 127)
        for node in filter(None, (self._child(top, byte) for byte in printable)):
            if self.units[node] & 0x100 or any(self._child(self._below(node), byte) for byte in printable):
                return False
        return True


_PLAIN = re.compile(rb"[\x20-\x7e]+(?![\x80-\xff])")
_CHARACTER = re.compile(rb"[^\x80-\xbf][\x80-\xbf]*")


@dataclass
class Normaliser:
    """A model's normalisation rules, applied with alignment."""

    characters: CharacterMap
    dummy_prefix: bool = True
    single_blanks: bool = True
    plain: bool = field(init=False)

    def __post_init__(self) -> None:
        self.plain = self.characters.leaves_ascii_alone()

    @classmethod
    def of(cls, spec: bytes) -> Normaliser:
        rules = dict(message_fields(spec))
        if not rules.get(5, 1):
            raise ValueError("the model must escape white space")
        return cls(CharacterMap(rules.get(2, b"")), bool(rules.get(3, 1)), bool(rules.get(4, 1)))

    def __call__(self, text: bytes, first: bool = True) -> tuple[bytes, np.ndarray]:
        """The normalised text, and for each of its bytes, and its end, the original byte it came from.

        ``first`` is false for a later part of a text, which gets no blank of its own in front.
        """
        data, origin = self._mapped(text) if self.characters.units else (text, _character_starts(text))
        end = len(text)
        if self.single_blanks:
            codes = np.frombuffer(data, np.uint8)
            blank = codes == 32
            again = blank & np.concatenate([[first], blank[:-1]])[:len(blank)]
            keep = np.flatnonzero(~again)
            if len(keep) and blank[keep[-1]]:
                end, keep = int(origin[keep[-1]]), keep[:-1]
            data, origin = codes[keep].tobytes(), origin[keep]
        if not data:
            return b"", np.array([end])
        if first and self.dummy_prefix:
            data, origin = b" " + data, np.concatenate([origin[:1], origin])
        widths = np.where(np.frombuffer(data, np.uint8) == 32, len(BLANK), 1)
        return data.replace(b" ", BLANK), np.append(np.repeat(origin, widths), end)

    def _mapped(self, text: bytes) -> tuple[bytes, np.ndarray]:
        out, origins, at = [], [], 0
        while at < len(text):
            run = _PLAIN.match(text, at) if self.plain else None
            if run:
                out.append(run[0])
                origins.append(np.arange(at, run.end()))
                at = run.end()
                continue
            new, length = self.characters.longest_prefix(text, at) or (None, 0)
            if new is None:
                new = _CHARACTER.match(text, at)[0]
                length = len(new)
            out.append(new)
            origins.append(np.full(len(new), at))
            at += length
        return b"".join(out), np.concatenate([np.zeros(0, np.int64), *origins])


def _character_starts(text: bytes) -> np.ndarray:
    """For each byte the first byte of its character."""
    places = np.arange(len(text))
    if text.isascii():
        return places
    codes = np.frombuffer(text, np.uint8)
    return np.maximum.accumulate(np.where(codes & 0xC0 == 0x80, 0, places))


class PieceEncoder(dict):
    """Encoder of one model with byte fallback; as a mapping it holds the packed ids of words met before.

    A word is what follows a blank, with all blanks but the first of a run in front of it.
    """

    def __init__(self, model: bytes) -> None:
        super().__init__()
        parts = list(message_fields(model))
        pieces = [dict(message_fields(value)) for number, value in parts if number == 1]
        trainer = dict(message_fields(dict(parts).get(2, b"")))
        kinds = [piece.get(3, _NORMAL) for piece in pieces]
        if _BYTE not in kinds or not set(kinds) <= {_NORMAL, 2, _CONTROL, _BYTE} or trainer.get(24):
            raise ValueError("the model must have byte fallback, blanks before words and no symbols of its own")
        spellings = [piece[1] for piece, kind in zip(pieces, kinds, strict=True) if kind == _NORMAL]
        #: Whether pieces keep within words, and within lines.
        self.by_word = not any(BLANK in s.removeprefix(BLANK).lstrip(BLANK) for s in spellings)
        self.by_line = not any(b"\n" in s for s in spellings)
        self.lengths = np.array([1 if kind == _BYTE else len(piece[1]) for piece, kind in zip(pieces, kinds, strict=True)])
        self.normalise = Normaliser.of(dict(parts)[3])
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        as_is = _message(3, bytes([3 << 3, 0, 4 << 3, 0, 5 << 3, 0]))
        self.merges = sentencepiece.SentencePieceProcessor(model_proto=b"".join(
            _message(number, value) for number, value in parts if number in (1, 2)) + as_is)

    def _merged(self, normal: bytes) -> bytes:
        return array("i", self.merges.encode(normal.decode())).tobytes()

    def __missing__(self, word: bytes) -> bytes:
        first, *lines = word.split(b"\n") if self.by_line else [word]
        ids = self._merged(BLANK + first)
        if lines:
            end = self._merged(b"\n")
            ids = b"".join([ids, *(end + self._merged(line) for line in lines)])
        self[word] = ids
        return ids

    def _part(self, normal: bytes) -> np.ndarray:
        if not self.by_word:
            return np.frombuffer(self._merged(normal), np.int32)
        start, *words = _RUN.split(normal) if BLANK * 2 in normal else normal.split(BLANK)
        return np.frombuffer(b"".join([self._merged(start) if start else b"", *map(self.__getitem__, words)]), np.int32)

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """A text's ids, and the bytes at which their spans begin, followed by the end of the last.

        The bytes of a character that the vocabulary lacks get an id each; the last of them stands
        for the whole character.  An empty text has no ids.
        """
        if len(self) > REMEMBERED:
            self.clear()
        data, ids, places, at = text.encode(), [], [], 0
        while at < len(data) or not at:
            cut = None
            if self.by_word and self.normalise.plain and len(data) - at > PART_BYTES:
                cut = _CUT.search(data, at + PART_BYTES)
            end = cut.start() if cut else len(data)
            normal, origin = self.normalise(data[at:end], first=not at)
            found = self._part(normal)
            ids.append(found)
            ends = np.cumsum(self.lengths[found])
            places.append(origin[np.concatenate([[0], ends[:-1]])] + at if len(found) else np.zeros(0, np.int64))
            last, at = int(origin[-1]) + at, end or 1
        return np.concatenate(ids), np.append(np.concatenate(places), last)


_encoders: dict[bytes, PieceEncoder] = {}


def _encoder(model: bytes) -> PieceEncoder:
    """One encoder for each Python worker, kept from task to task."""
    key = hashlib.sha256(model).digest()
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = PieceEncoder(model)
    return _encoders[key]


def encode_with_offsets(docs: DataFrame, model_file: str, text_col: str = "text") -> DataFrame:
    """Add ``pieces``, the ``ids`` of each text and the ``offsets`` of their UTF-8 bytes, to every row.

    Piece ``k`` stands for the bytes from ``offsets[k]`` to ``offsets[k + 1]``.  Null and empty texts have
    no ids and the single offset 0.  Rows are independent, so repeated ones stay; all other columns stay as well.
    """
    with open(model_file, "rb") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())

    @F.arrow_udf("struct<ids:array<int>,offsets:array<int>>")
    def pieces(parts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = _encoder(model.value)
        for texts in parts:
            found = [encoder.encode(t.as_py() or "") for t in texts]
            yield pa.StructArray.from_arrays([pa.array([ids for ids, _ in found], pa.list_(pa.int32())), pa.array(
                [offsets.astype(np.int32) for _, offsets in found], pa.list_(pa.int32()))], ["ids", "offsets"])

    return docs.withColumn("pieces", pieces(F.col(text_col)))


def round_trip(docs: DataFrame, model_file: str) -> DataFrame:
    """``(doc_id, n_tokens, ids_sha256, decoded_sha256, covered_bytes)``: encode, decode, and hash both.

    The ids include those that begin and end a text.  ``covered_bytes`` is the length of the original
    text that the pieces' spans cover.  Null texts count as empty.
    """
    with open(model_file, "rb") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())
    names = ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256", "covered_bytes"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(model.value)
        begin, end = encoder.library.bos_id(), encoder.library.eos_id()
        for batch in batches:
            counts, hashes, decoded, covered = [], [], [], []
            for text in batch.column("text"):
                ids, offsets = encoder.encode(text.as_py() or "")
                ids = np.concatenate([[begin], ids, [end]]).astype("<u4")
                counts.append(len(ids))
                hashes.append(hashlib.sha256(ids.tobytes()).hexdigest())
                decoded.append(hashlib.sha256(encoder.library.decode(ids.tolist()).encode()).hexdigest())
                covered.append(int(offsets[-1] - offsets[0]))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(
                hashes, pa.string()), pa.array(decoded, pa.string()), pa.array(covered, pa.int64())], names)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string, covered_bytes long")


def document_pieces(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Piece counts and digests of all documents, encoded and decoded again."""
    return round_trip(documents(spark, data_dir), f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model")
