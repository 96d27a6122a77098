"""Word hashes of whole Arrow text columns, computed with array operations.

Splitting a text into Python strings costs about as much as everything that usually follows.
Here a column's bytes stay in one buffer: a table marks the bytes that belong to words, and the
difference of two running sums gives each word's polynomial hash, whatever its length.
Words are runs of ASCII letters and digits and of all non-ASCII characters; A-Z count as a-z.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_SEGMENT = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_FOLD = np.arange(256, dtype=np.uint64)
_FOLD[65:91] += 32
_IS_WORD = np.zeros(256, dtype=bool)
_IS_WORD[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True


def _powers(base: int) -> np.ndarray:
    out = np.full(_SEGMENT + 1, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_POWERS, _INVERSE = _powers(_BASE), _powers(pow(_BASE, -1, 2**64))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the differences of 64-bit values over all their bits."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return (values ^ (values >> np.uint64(29))) * np.uint64(0xA0761D6478BD642F) ^ (values >> np.uint64(31))


def distinct(values: np.ndarray) -> np.ndarray:
    """Sorted distinct integers."""
    values = np.sort(values)
    return values[np.diff(values, prepend=~values[:1]) != 0]


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column without nulls, and the offset at which each text starts."""
    column = column.cast(pa.large_string())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def slices(column: pa.Array, size: int = 2 << 20, most: int = 1 << 30) -> Iterator[pa.Array]:
    """Consecutive parts of a text column with about ``size`` bytes and at most ``most`` texts each."""
    _, offsets = text_bytes(column)
    at = 0
    while at < len(column):
        to = int(np.searchsorted(offsets, offsets[at] + size, side="right")) - 1
        to = min(max(at + 1, to), at + most, len(column))
        yield column.slice(at, to - at)
        at = to


def _segments(word: np.ndarray) -> Iterator[tuple[int, int]]:
    """Byte ranges of bounded length that cut no word, unless a single word is longer."""
    at, end = 0, len(word)
    while at < end:
        if not word[at]:
            at += int(word[at:at + _SEGMENT].argmax()) or min(_SEGMENT, end - at)
            continue
        to = min(at + _SEGMENT, end)
        if to < end and word[to] and not (window := word[at:to]).all():
            to -= int((~window[::-1]).argmax())
        yield at, to
        at = to


def located_words(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(hash, first byte, end byte)`` of every word in a text column without nulls, in reading order."""
    data, offsets = text_bytes(column)
    word = _IS_WORD[data]
    first = np.zeros(len(data) + 1, dtype=bool)
    first[offsets] = True
    hashes, places, stops = [], [], []
    for a, b in _segments(word):
        inside, begins = word[a:b], first[a:b]
        before = np.empty(b - a, dtype=bool)
        before[0], before[1:] = False, inside[:-1]
        starts = np.flatnonzero(inside & (~before | begins))
        after = np.empty(b - a, dtype=bool)
        after[-1], after[:-1] = True, ~inside[1:] | begins[1:]
        ends = np.flatnonzero(inside & after) + 1
        sums = np.zeros(b - a + 1, dtype=np.uint64)
        np.cumsum((_FOLD[data[a:b]] + np.uint64(1)) * _POWERS[:b - a], out=sums[1:])
        hashes.append(mix((sums[ends] - sums[starts]) * _INVERSE[starts]))
        places.append(starts + a)
        stops.append(ends + a)
    if not hashes:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    return np.concatenate(hashes), np.concatenate(places), np.concatenate(stops)


def word_hashes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """``(hash, row)`` of every word in a text column without nulls, in reading order."""
    hashes, places, _ = located_words(column)
    return hashes, np.searchsorted(text_bytes(column)[1], places, side="right") - 1
