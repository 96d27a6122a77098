"""License notices and license texts in documents, found by patience alignment.

Each license template is compared with the parts of a text that could hold it.  The alignment
anchors on words that occur once in both, keeps the longest run of anchors in the same order, and
does the same again in the gaps between them.  A template counts as found if the aligned words
cover enough of it, so notices with changed, added or missing words are found too.  The words that
name the license and its version stand in braces in a template, and must all be found side by side.

Word triples that occur once in a template point to the places worth aligning.  They are looked up
for whole Arrow batches at a time; most texts have none and cost nothing more.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from affinis.llm.common import documents, id_and_text
from affinis.llm.license_texts import HEADERS, NAMES, TEXTS
from affinis.llm.words import located_words, slices, text_bytes, word_hashes

#: Share of a template's words that the alignment must cover.
MIN_COVERAGE = 0.8

_SPANS = "array<struct<license: string, coverage: double, start: long, end: long>>"


def common_templates() -> list[tuple[str, str]]:
    """``(license, wording)`` of notices, SPDX tags and texts of common licenses."""
    notices = [(name, f"under {words}") for name, known in NAMES.items() for words in known]
    tags = [(name, f"SPDX-License-Identifier: {{{name}}}") for name in NAMES]
    headers = [(name, words) for name, known in HEADERS.items() for words in known]
    return [*notices, *tags, *TEXTS.items(), *headers]


def align(text: Sequence[int], template: Sequence[int]) -> list[tuple[int, int]]:
    """``(text position, template position)`` of the words that patience alignment pairs, in order."""
    pairs, gaps = [], [(0, len(text), 0, len(template))]
    while gaps:
        a, b, c, d = gaps.pop()
        while a < b and c < d and text[a] == template[c]:
            pairs.append((a, c))
            a, c = a + 1, c + 1
        while a < b and c < d and text[b - 1] == template[d - 1]:
            b, d = b - 1, d - 1
            pairs.append((b, d))
        anchors = _rising(_unique_in_both(text, a, b, template, c, d))
        if anchors:
            pairs += anchors
            edges = [(a - 1, c - 1), *anchors, (b, d)]
            gaps += [(i + 1, j, k + 1, m) for (i, k), (j, m) in pairwise(edges) if i + 1 < j and k + 1 < m]
    return sorted(pairs)


def _unique_in_both(text: Sequence[int], a: int, b: int, template: Sequence[int], c: int, d: int) -> list[tuple[int, int]]:
    there, here = Counter(template[c:d]), Counter(text[a:b])
    place = {template[k]: k for k in range(c, d) if there[template[k]] == 1}
    return [(k, place[text[k]]) for k in range(a, b) if here[text[k]] == 1 and text[k] in place]


def _rising(anchors: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Longest subsequence in which the template positions rise, too."""
    ends, last, before = [], [], []
    for k, (_, at) in enumerate(anchors):
        length = bisect_left(ends, at)
        ends[length:length + 1], last[length:length + 1] = [at], [k]
        before.append(last[length - 1] if length else -1)
    chain, k = [], last[-1] if last else -1
    while k >= 0:
        chain.append(anchors[k])
        k = before[k]
    return chain[::-1]


def _triples(words: np.ndarray) -> np.ndarray:
    return words[:-2] * np.uint64(0x9E3779B97F4A7C15) + words[1:-1] * np.uint64(0xC2B2AE3D27D4EB4F) + words[2:]


def _name_places(template: str) -> list[range]:
    """The word positions of each part in braces."""
    parts = re.split(r"[{}]", template)
    ends = np.bincount(word_hashes(pa.array(parts, pa.string()))[1], minlength=len(parts)).cumsum().tolist()
    return [range(ends[k - 1], ends[k]) for k in range(1, len(parts), 2)]


def _is_named(pairs: list[tuple[int, int]], names: list[range]) -> bool:
    """Whether the words of each name are aligned, and nothing stands between them."""
    shift = {b: a - b for a, b in pairs}
    return all(len({shift.get(k) for k in name}) == 1 and name[0] in shift for name in names)


@dataclass(frozen=True)
class Found:
    """A license in a text: the words from ``first`` to ``last`` align with ``coverage`` of its template."""

    license: str
    coverage: float
    first: int
    last: int
    weight: int


class Templates:
    """Word hashes of the templates, and where their names and distinctive triples stand."""

    def __init__(self, templates: Sequence[tuple[str, str]], min_coverage: float = MIN_COVERAGE):
        self.names, self.min_coverage = [name for name, _ in templates], min_coverage
        self.name_places = [_name_places(text) for _, text in templates]
        hashes, rows = word_hashes(pa.array([text for _, text in templates], pa.string()))
        self.words = [hashes[rows == k] for k in range(len(templates))]
        if short := [text for (_, text), words in zip(templates, self.words, strict=True) if len(words) < 3]:
            raise ValueError(f"templates need three words or more: {short}")
        seeds = []
        for k, words in enumerate(self.words):
            keys, at, n = np.unique(_triples(words), return_index=True, return_counts=True)
            seeds += [(int(key), k, int(place)) for key, place in zip(keys[n == 1], at[n == 1], strict=True)]
        seeds.sort()
        self.keys = np.array([key for key, _, _ in seeds], np.uint64)
        self.owner = np.array([k for _, k, _ in seeds], np.int64)
        self.place = np.array([at for _, _, at in seeds], np.int64)

    def candidates(self, hashes: np.ndarray, rows: np.ndarray) -> Mapping[int, dict[int, list[int]]]:
        """By row and template: the word positions at which the template would start, one for each triple."""
        found: dict[int, dict[int, list[int]]] = {}
        if len(hashes) < 3 or not len(self.keys):
            return found
        triples = _triples(hashes)
        low = np.searchsorted(self.keys, triples)
        hits = np.flatnonzero((self.keys[np.minimum(low, len(self.keys) - 1)] == triples) & (rows[:-2] == rows[2:]))
        high = np.searchsorted(self.keys, triples[hits], side="right")
        for at, first, end in zip(hits.tolist(), low[hits].tolist(), high.tolist(), strict=True):
            for k in range(first, end):
                found.setdefault(int(rows[at]), {}).setdefault(int(self.owner[k]), []).append(at - int(self.place[k]))
        return found

    def scan(self, words: np.ndarray, starts: Mapping[int, list[int]]) -> list[Found]:
        """Licenses in one text, in reading order; where templates overlap, the best aligned one counts."""
        found = []
        for k, places in starts.items():
            template = self.words[k].tolist()
            size, groups = len(template), []
            for at in sorted(places):
                if groups and at - groups[-1][-1] <= size // 2:
                    groups[-1].append(at)
                else:
                    groups.append([at])
            groups = [g for g in groups if len(g) >= size // 10]
            margin = size // 4 + 3
            ends = [0, *(g[-1] + size for g in groups)]
            begins = [*(g[0] for g in groups[1:]), len(words)]
            for group, earlier, later in zip(groups, ends, begins, strict=False):
                a = max(min(earlier, group[0]), group[0] - margin, 0)
                b = min(max(later, group[-1] + size), group[-1] + size + margin, len(words))
                pairs = align(words[a:b].tolist(), template)
                if len(pairs) >= self.min_coverage * size and _is_named(pairs, self.name_places[k]):
                    first, last = a + pairs[0][0], a + pairs[-1][0]
                    unpaired = size + last - first + 1 - 2 * len(pairs)
                    found.append(Found(self.names[k], len(pairs) / size, first, last, len(pairs) - unpaired))
        kept: list[Found] = []
        for one in sorted(found, key=lambda f: (-f.weight, f.first, f.license)):
            if all(one.last < other.first or other.last < one.first for other in kept):
                kept.append(one)
        return sorted(kept, key=lambda f: f.first)


def _licenses(texts: pa.Array, known: Templates) -> list[list[dict]]:
    """The licenses of each text with their coverage and character span."""
    hashes, begins, ends = located_words(texts)
    data, offsets = text_bytes(texts)
    rows = np.searchsorted(offsets, begins, side="right") - 1
    out: list[list[dict]] = [[] for _ in range(len(texts))]
    for row, starts in known.candidates(hashes, rows).items():
        a, b = np.searchsorted(rows, [row, row + 1]).tolist()
        found = known.scan(hashes[a:b], {k: [at - a for at in places] for k, places in starts.items()})
        if found:
            # Every byte but a continuation byte of UTF-8 begins a character.
            characters = np.cumsum(data[offsets[row]:offsets[row + 1]] & 0xC0 != 0x80)
            out[row] = [{"license": f.license, "coverage": f.coverage,
                         "start": int(characters[begins[a + f.first] - offsets[row]]) - 1,
                         "end": int(characters[ends[a + f.last] - offsets[row] - 1])} for f in found]
    return out


def find_licenses(docs: DataFrame, templates: Sequence[tuple[str, str]] | None = None,
                  min_coverage: float = MIN_COVERAGE) -> DataFrame:
    """``(doc_id, licenses)`` of every document; ``licenses`` lists name, coverage and character span.

    Texts are read whole.  A null or empty text has an empty list, null ids and repeated rows are
    kept as they are, and repeated notices are listed each time.  Columns other than ``doc_id`` and
    ``text`` are not read.
    """
    known = Templates(common_templates() if templates is None else templates, min_coverage)
    kind = pa.list_(pa.struct([("license", pa.string()), ("coverage", pa.float64()), ("start", pa.int64()), ("end", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            licenses = [own for texts in slices(batch.column("text")) for own in _licenses(texts, known)]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(licenses, kind)], ["doc_id", "licenses"])

    return id_and_text(docs).mapInArrow(run, f"doc_id long, licenses {_SPANS}")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licenses named or quoted in each document."""
    return find_licenses(documents(spark, data_dir))
