"""Byte-level BPE token ids from a rank file, merged by a sentencepiece model made of the same ranks.

The model is written directly from the vocabulary: each token's bytes are mapped to one printable
character each, its score is its negative rank, and no text normalisation takes place.  The merge
with the best score is then the merge of the lowest rank, as byte-level BPE asks for.  Texts are split
into pre-tokens first, because no token may cross them; decoding looks up the bytes of each id.
"""

from __future__ import annotations

import base64
import hashlib
import os
import struct
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from affinis.llm.common import documents

#: White space as the split pattern of the rank files means it.
_SPACE = r"\p{White_Space}"
PRE_TOKENS = regex.compile(
    rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{_SPACE}\p{{L}}\p{{N}}]+|{_SPACE}+(?![^{_SPACE}])|{_SPACE}+")
#: All but the last of several white-space characters, and white space at the end: tokens of their own.
_RUNS = regex.compile(rf"({_SPACE}+(?![^{_SPACE}]))")
#: Words and pre-tokens whose ids a Python worker remembers at a time.
REMEMBERED = 500_000
#: One character for each byte, none of them white space or a control character.
BYTE_CHARACTERS = [chr(0x100 + b) for b in range(256)]
_NORMAL, _UNKNOWN, _BPE = 1, 2, 2


def read_ranks(data: bytes) -> list[bytes]:
    """Tokens in order of rank, from lines of a base64 token and its rank."""
    ranks = {int(rank): base64.b64decode(token) for token, rank in (line.split() for line in data.splitlines() if line)}
    return [ranks[k] for k in range(len(ranks))]


def _field(number: int, value: bytes | str | int | float | bool) -> bytes:
    """A protocol-buffer field: text, bytes and messages with their length, numbers by their type."""
    def varint(n: int) -> bytes:
        out = bytearray()
        while n > 127:
            out.append(n & 127 | 128)
            n >>= 7
        return bytes([*out, n])

    if isinstance(value, float):
        return varint(number << 3 | 5) + struct.pack("<f", value)
    if isinstance(value, int):
        return varint(number << 3) + varint(value)
    value = value.encode() if isinstance(value, str) else value
    return varint(number << 3 | 2) + varint(len(value)) + value


def sentencepiece_model(tokens: list[bytes]) -> bytes:
    """A serialised BPE model whose piece ids are the tokens' ranks; the unknown piece comes last."""
    pieces = [_field(1, _field(1, "".join(BYTE_CHARACTERS[b] for b in token)) + _field(2, -float(rank)) + _field(3, _NORMAL))
              for rank, token in enumerate(tokens)]
    unknown = _field(1, _field(1, "<unk>") + _field(2, 0.0) + _field(3, _UNKNOWN))
    trainer = _field(3, _BPE) + _field(4, len(tokens) + 1) + _field(40, len(tokens))
    plain = _field(1, "identity") + _field(3, False) + _field(4, False) + _field(5, False)
    return b"".join(pieces) + unknown + _field(2, trainer) + _field(3, plain)


class _PreTokenIds(dict):
    """Pre-token to its packed ids."""

    def __init__(self, tokens: list[bytes]) -> None:
        super().__init__()
        self.model = sentencepiece.SentencePieceProcessor(model_proto=sentencepiece_model(tokens))
        self.ranks = {token: rank for rank, token in enumerate(tokens)}
        self.spell = dict(enumerate(BYTE_CHARACTERS))

    def __missing__(self, pre_token: str) -> bytes:
        spelled = pre_token.encode()
        whole = self.ranks.get(spelled)
        ids = [whole] if whole is not None else self.model.encode(spelled.decode("latin-1").translate(self.spell))
        packed = self[pre_token] = array("I", ids).tobytes()
        return packed


class ByteBpe(dict):
    """Encoder and decoder for one rank file.

    As a mapping it holds the packed ids of a word together with the blank before it.  A single
    blank between two words always starts a pre-token, so a text's ids are those of such words in
    turn, and most words of a text have been met before.
    """

    def __init__(self, rank_file: bytes) -> None:
        super().__init__()
        self.tokens = read_ranks(rank_file)
        self.pre_tokens = _PreTokenIds(self.tokens)
        self.lengths = np.array([len(t) for t in self.tokens], dtype=np.int64)

    def __missing__(self, word: str) -> bytes:
        if word.isalpha():
            ids = self.pre_tokens[" " + word]
        elif word[-1:] in (".", ",") and word[:-1].isalpha():
            ids = self.pre_tokens[" " + word[:-1]] + self.pre_tokens[word[-1]]
        else:
            ids = self._split(" " + word)
        self[word] = ids
        return ids

    def _split(self, text: str) -> bytes:
        return b"".join([self.pre_tokens[p] for p in PRE_TOKENS.findall(text)])

    def encode(self, text: str) -> bytes:
        """Packed little-endian 32-bit ids of a text."""
        for memory in (self, self.pre_tokens):
            if len(memory) > REMEMBERED:
                memory.clear()
        out = []
        for k, part in enumerate(_RUNS.split(text)):
            if k % 2:
                out.append(self.pre_tokens[part])
                continue
            for n, line in enumerate(part.split("\n")):
                if n:
                    out.append(self.pre_tokens["\n"])
                first, *words = line.split(" ")
                out.append(self._split(first))
                out.extend(map(self.__getitem__, words))
        return b"".join(out)

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids.tolist()))


_models: dict[bytes, ByteBpe] = {}


def _model(rank_file: bytes) -> ByteBpe:
    """One encoder for each Python worker, kept from task to task."""
    key = hashlib.sha256(rank_file).digest()
    if key not in _models:
        _models.clear()
        _models[key] = ByteBpe(rank_file)
    return _models[key]


def encode_texts(docs: DataFrame, rank_file: str, text_col: str = "text") -> DataFrame:
    """Add ``ids`` to every row: the text's packed little-endian 32-bit token ids.

    Null and empty texts have no ids.  All other columns stay; an earlier ``ids`` is replaced.
    """
    with open(rank_file, "rb") as file:
        ranks = docs.sparkSession.sparkContext.broadcast(file.read())

    @F.arrow_udf("binary")
    def ids(parts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = _model(ranks.value)
        for texts in parts:
            yield pa.array([model.encode(t.as_py() or "") for t in texts], pa.binary())

    return docs.withColumn("ids", ids(F.col(text_col)))


def round_trip(docs: DataFrame, rank_file: str) -> DataFrame:
    """``(doc_id, n_tokens, ids_sha256, decoded_sha256)``: encode each text, decode its ids, hash both."""
    with open(rank_file, "rb") as file:
        ranks = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = _model(ranks.value)
        for batch in batches:
            counts, ids_hashes, text_hashes = [], [], []
            for text in batch.column("text"):
                packed = model.encode(text.as_py() or "")
                counts.append(len(packed) // 4)
                ids_hashes.append(hashlib.sha256(packed).hexdigest())
                text_hashes.append(hashlib.sha256(model.decode(np.frombuffer(packed, dtype="<u4"))).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(ids_hashes, pa.string()),
                 pa.array(text_hashes, pa.string())], ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def rank_file(tokenizer_dir: str | None = None) -> str:
    return f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/byte_bpe_50k.tiktoken"


def document_byte_bpe(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts and digests of all documents, encoded and decoded again."""
    return round_trip(documents(spark, data_dir), rank_file(tokenizer_dir))
