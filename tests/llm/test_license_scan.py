"""License scans against planted notices.  All texts are made up for the tests."""

import random
import re
from itertools import combinations

from affinis.llm import license_scan
from affinis.llm.license_texts import HEADERS, TEXTS

PROSE = "the river of stone runs under the old bridge and the light of the house is in the water"


def _scan(spark, texts):
    rows = spark.createDataFrame([(k, t, 7, "x") for k, t in enumerate(texts)], "doc_id long, text string, id long, licenses string")
    got = {r["doc_id"]: r["licenses"] for r in license_scan.find_licenses(rows.repartition(3)).collect()}
    return [got[k] for k in range(len(texts))]


def test_patience_alignment_keeps_order_and_finds_a_common_run():
    draw = random.Random(4)
    for _ in range(300):
        text, template = ([draw.randrange(9) for _ in range(draw.randrange(8))] for _ in range(2))
        pairs = license_scan.align(text, template)
        assert all(text[a] == template[b] for a, b in pairs)
        assert all(a < c and b < d for (a, b), (c, d) in zip(pairs, pairs[1:], strict=False))
        if len(set(text)) == len(text) and len(set(template)) == len(template):
            longest = max(n for n in range(len(text) + 1) if any(
                [*c] == [x for x in template if x in c] for c in combinations(text, n)))
            assert len(pairs) <= longest
            assert bool(pairs) == bool(longest)


def test_notices_and_their_places(spark):
    notice = "Released under the terms of the MIT License"
    texts = [f"{PROSE}. ñ é {notice}. {PROSE}", f"{notice}.\n" * 3, "Licensed under CC BY-NC 4.0.", "// SPDX-License-Identifier: Apache-2.0",
             "under the GNU General Public License, version 3", "under the GNU General Public License", "ALL RIGHTS RESERVED"]
    got = _scan(spark, texts)
    assert [[f["license"] for f in found] for found in got] == [
        ["MIT"], ["MIT"] * 3, ["CC-BY-NC-4.0"], ["Apache-2.0"], ["GPL-3.0"], ["GPL"], ["all-rights-reserved"]]
    assert texts[0][got[0][0]["start"]:got[0][0]["end"]] == notice.removeprefix("Released ")


def test_changed_texts_are_found_and_half_texts_are_not(spark):
    draw = random.Random(8)
    full = {name: text.split() for name, text in TEXTS.items() if len(text.split()) > 40}
    changed = [" ".join(w if draw.random() > 0.08 else draw.choice(["", "other", f"{w} more"]) for w in words) for words in full.values()]
    halves = [" ".join(words[len(words) // 2:]) for words in full.values()]
    got = _scan(spark, [f"{PROSE} {text} {PROSE}" for text in changed + halves])
    assert [[f["license"] for f in found] for found in got[:len(full)]] == [[name] for name in full]
    assert all(f["coverage"] >= license_scan.MIN_COVERAGE and f["end"] - f["start"] < 60 for found in got[len(full):] for f in found)


def test_texts_and_headers_have_their_own_names(spark):
    header = ("This {0} is free software{3} you can redistribute it and/or modify it under the terms of the GNU {1} License as published by "
              "the Free Software Foundation{3} either version {2} of the License, or (at your option) any later version. This {0} is "
              "distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of "
              "MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {1} License for more details.")
    own = {"GPL-2.0": header.format("program", "General Public", "2", ";"), "GPL-3.0": header.format("program", "General Public", "3", ":"),
           "LGPL-2.1": header.format("library", "Lesser General Public", "2.1", ";"),
           "LGPL-3.0": header.format("library", "Lesser General Public", "3", ":"),
           "AGPL-3.0": header.format("program", "Affero General Public", "3", ":")}
    own |= {name: TEXTS[name] for name in ("BSD-2-Clause", "BSD-3-Clause", "Zlib")}
    assert "Redistribution and use in source and binary forms" in own["BSD-2-Clause"]
    got = _scan(spark, [f"{PROSE}. {text} {PROSE}" for text in own.values()])
    assert [[f["license"] for f in found] for found in got] == [[name] for name in own]


def test_other_names_and_versions_are_not_taken_for_known_ones(spark):
    texts = {"under the Eclipse Public License, version 2.0": ["EPL-2.0"], "SPDX-License-Identifier: EPL-2.0": ["EPL-2.0"],
             "under CC BY-SA 3.0": ["CC-BY-SA-3.0"], "under the Sleepy Public License, version 2.0": [], "under CC BY-SA 9.0": [],
             "SPDX-License-Identifier: XPL-2.0": [], "under the Apache License 2.0": ["Apache-2.0"],
             "under the GNU Affero General Public License": ["AGPL"]}
    assert [[f["license"] for f in found] for found in _scan(spark, list(texts))] == list(texts.values())
    draw = random.Random(8)
    headers = {name: re.split(r"({.*?})|\s+", known[0]) for name, known in HEADERS.items() if len(known) > 1}
    changed = [" ".join(w if w[0] == "{" or draw.random() > 0.08 else draw.choice(["", "other", f"{w} more"]) for w in words if w)
               for words in headers.values()]
    changed += [text.replace("library", "program") for text in changed]
    assert [[f["license"] for f in found] for found in _scan(spark, changed)] == [[name] for name in headers] * 2


def test_odd_texts(spark):
    texts = [None, "", " ", "under the", f"{PROSE} " * 20_000, "字" * 400_000 + " under the MIT License", "the MIT license is mentioned"]
    assert [[f["license"] for f in found] for found in _scan(spark, texts)] == [[], [], [], [], [], ["MIT"], []]
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert license_scan.find_licenses(empty).count() == 0
