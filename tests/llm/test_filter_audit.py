"""The filter audit against a step-by-step run of every order.  All texts are made up for the tests."""

import random
import re
from itertools import permutations

from affinis.llm import filter_audit

SCHEMA = "doc_id long, text string, source string, id long, part string, digest string"


def _rows():
    draw = random.Random(3)
    texts = ["", None, "A B C", "x|y", "word " * 250, " ".join(f"w{k}" for k in range(250)),
             " ".join(f"W{k}" for k in range(250)), " ".join(f"w{k}" for k in range(250)) + " 5%", "é\x1cÉ   x" * 90]
    rows = [(k, draw.choice(texts), draw.choice(["a", "b", "", None]), 1, "x", "y") for k in range(200)]
    return [*rows, rows[0], (None, "A B C", "a", 1, "x", "y"), (None, "A B C", "c", 1, "x", "y")]


def _fails(rows):
    smallest = {}
    for doc_id, text, *_ in rows:
        if doc_id is not None:
            smallest[text or ""] = min(doc_id, smallest.get(text or "", doc_id))
    for doc_id, text, source, *_ in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        yield doc_id, source or "", {
            "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text), "D": bool(re.search(r"[#$%&*|]", text)),
            "E": doc_id is not None and doc_id > smallest[text]}


def _expected(rows, good, toxic):
    judged, out = list(_fails(rows)), {}
    for part in {p for _, p, _ in judged}:
        own = [(d, f) for d, p, f in judged if p == part]
        removals = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = own
            for step, name in enumerate(order, 1):
                gone = [(d, f) for d, f in left if f[name]]
                left = [(d, f) for d, f in left if not f[name]]
                removals[name] += len(gone)
                out[part, "".join(order), step] = [
                    len(left), len(gone), sum(f[name] for _, f in own) - len(gone),
                    sum(f[name] and sum(f.values()) == 1 for _, f in own),
                    sum(d in good for d, _ in gone), sum(d in toxic for d, _ in gone), name]
        for key, figures in out.items():
            if key[0] == part:
                figures[-1] = removals[figures[-1]]
    return out


def test_audit_equals_a_run_of_every_order(spark):
    rows = _rows()
    labels = [(k, int(k % 3 == 0), int(k % 7 == 0)) for k in range(0, 200, 2)] + [(None, 1, 1), (4, 0, 0), (6, None, None)]
    report = filter_audit.audit(spark.createDataFrame(rows, SCHEMA).repartition(7),
                                spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))
    got = {(r["part"], r["filter_order"], r["step"]): list(r[3:]) for r in report.collect()}
    assert got == _expected(rows, {k for k in range(0, 200, 2) if k % 3 == 0}, {k for k in range(0, 200, 2) if k % 7 == 0})
    assert len(got) == 4 * 120 * 5


def test_no_documents_give_no_report(spark):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_audit.audit(spark.createDataFrame([], SCHEMA), labels).count() == 0


def test_long_texts_are_counted_in_pieces(monkeypatch):
    text = " ".join(f"é{k % 37}" for k in range(999)).encode() + b" \t\n"
    whole = filter_audit._word_counts(text)
    monkeypatch.setattr(filter_audit, "_SPLIT_BYTES", 11)
    assert filter_audit._word_counts(text) == whole == (999, 37)
