"""Pieces and their original bytes against the sentencepiece library.  All texts are made up for the tests."""

import hashlib
import os
import random

import numpy as np
import pytest
import sentencepiece

from affinis.llm import piece_offsets
from affinis.llm.piece_offsets import Normaliser, PieceEncoder, message_fields

MODEL = f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model"
ODD = ["", " ", "  ", "\n", "a", " a  b ", "tail  ", "x\n\ny \n z", "▁▁a ▁", "日本語 ñ é é ＦＵＬＬ ① ﷺ", "<s> </s> <0x41>",
       "tab\tand\x01\x00 nul", "🙂🙂 a🙂", "ｱﾞ fi ﬁ 　x", "​ ­"]


def _random_texts(n=300):
    draw = random.Random(11)
    parts = ["the", "Word", "é", "é", "日本", "①", "  ", " ", " ", " ", "\n", "ﬁ", "　", "🙂", "▁", "12", ",", "\t"]
    return ["".join(draw.choices(parts, k=draw.randint(1, 40))) for _ in range(n)]


def _spec(rule: str) -> bytes:
    proto = sentencepiece.SentencePieceNormalizer(rule_name=rule).serialized_model_proto()
    return dict(message_fields(proto))[3]


@pytest.fixture(scope="module", params=["as given", "nmt_nfkc_cf", "nmt_nfkc"])
def model(request) -> bytes:
    """The model as it is, and with normalisation rules that compose, fold and drop characters."""
    with open(MODEL, "rb") as file:
        data = file.read()
    if request.param == "as given":
        return data
    return b"".join(piece_offsets._message(n, _spec(request.param) if n == 3 else v) for n, v in message_fields(data))


def test_ids_and_spans_equal_the_library(model):
    library, encoder = sentencepiece.SentencePieceProcessor(model_proto=model), PieceEncoder(model)
    for text in [*ODD, *_random_texts()]:
        ids, offsets = encoder.encode(text)
        want = library.encode(text, return_type="proto").pieces
        assert ids.tolist() == [p.id for p in want], repr(text)
        data = text.encode()
        spans = [data[a:b].decode() for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
        assert spans == [p.surface for p in want], repr(text)


def test_normal_text_and_alignment_equal_the_library():
    for rule in ["nmt_nfkc", "nfkc_cf", "nfkc", "identity"]:
        own = Normaliser.of(_spec(rule))
        library = sentencepiece.SentencePieceNormalizer(
            rule_name=rule, add_dummy_prefix=False, escape_whitespaces=False, remove_extra_whitespaces=False)
        own.dummy_prefix = own.single_blanks = False
        for text in [*ODD, *_random_texts()]:
            normal, origin = own(text.encode())
            assert normal.decode().replace("▁", " ") == library.normalize(text).replace("▁", " "), (rule, text)
            assert len(origin) == len(normal) + 1 and (np.diff(origin) >= 0).all()


def test_long_texts_are_encoded_in_parts(model, monkeypatch):
    text = " ".join(_random_texts(40)) + " plain words end  it "
    ids, offsets = PieceEncoder(model).encode(text)
    monkeypatch.setattr(piece_offsets, "PART_BYTES", 30)
    parts, places = PieceEncoder(model).encode(text)
    assert parts.tolist() == ids.tolist() and places.tolist() == offsets.tolist()


def test_round_trip_and_spans_of_a_table(spark):
    library = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    texts = [*ODD, None, ODD[4], "word " * 30_000]
    docs = spark.createDataFrame([(k, t, 5, "x") for k, t in enumerate(texts)], "doc_id long, text string, ids int, offsets string")
    for row, text in zip(piece_offsets.round_trip(docs.repartition(4), MODEL).orderBy("doc_id").collect(), texts, strict=True):
        ids = library.encode(text or "", add_bos=True, add_eos=True)
        assert row["n_tokens"] == len(ids) and row["covered_bytes"] == len((text or "").encode())
        assert row["ids_sha256"] == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert row["decoded_sha256"] == hashlib.sha256(library.decode(ids).encode()).hexdigest()
    for row in piece_offsets.encode_with_offsets(docs, MODEL).collect():
        assert row["pieces"]["ids"] == library.encode(row["text"] or "") and row["ids"] == 5
        assert len(row["pieces"]["offsets"]) == len(row["pieces"]["ids"]) + 1
    assert piece_offsets.round_trip(docs.limit(0), MODEL).count() == 0
