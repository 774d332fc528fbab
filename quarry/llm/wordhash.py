"""Word boundaries and 64-bit word hashes of whole Arrow batches of texts, in numpy.

A word is a longest run of bytes other than space, tab, line feed, vertical tab, form feed and
carriage return. Texts are handled as UTF-8 bytes, so any language works the same way.
Two words get the same hash when they are equal; different words share one with a chance of about
2**-64, whatever their letters repeat. ``same_spans`` compares the bytes themselves. A null text
counts as an empty one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20

# Longer ranges are hashed one by one.
LONG_SPAN = 64
_SEEDS = np.array([0x9E3779B97F4A7C15, 0xD1B54A32D192ED03], np.uint64)
_FIRST_BYTES = np.array([(1 << 8 * k) - 1 for k in range(9)], np.uint64)

IS_SPACE = np.zeros(256, bool)
IS_SPACE[[32, 9, 10, 11, 12, 13]] = True
SAME_CASE = np.arange(256, dtype=np.uint8)
LOWER_CASE = SAME_CASE.copy()
LOWER_CASE[65:91] += 32


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """``(data, offsets)``: the UTF-8 bytes of all texts end to end, and where each one starts."""
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[offsets[0] : offsets[-1]], offsets - offsets[0]


def slices(offsets: np.ndarray, size: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of whole texts of about ``size`` bytes; a longer text is a range of its own."""
    first, n = 0, len(offsets) - 1
    while first < n:
        last = int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1
        last = min(max(last, first + 1), n)
        yield first, last
        first = last


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _eights(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """``(which, values)``: the next eight bytes of each range that has some left, as one integer each."""
    padded = np.concatenate((data, np.zeros(8, np.uint8)))
    from_here = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    which, done = np.flatnonzero((lengths > 0) & (lengths <= LONG_SPAN)), 0
    while len(which):
        left = lengths[which] - done
        yield which, from_here[starts[which] + done] & _FIRST_BYTES[np.minimum(left, 8)]
        which, done = which[left > 8], done + 8


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each byte range ``[start, end)`` of ``data``, independent of where it stands."""
    lengths = ends - starts
    one, two = mix(lengths.astype(np.uint64) + _SEEDS[0]), mix(lengths.astype(np.uint64) + _SEEDS[1])
    for which, values in _eights(data, starts, lengths):
        one[which] = mix(one[which] ^ values)
        two[which] = mix(two[which] + values * _SEEDS[0])
    hashes = mix(one * _SEEDS[1] + two)
    for k in np.flatnonzero(lengths > LONG_SPAN).tolist():
        hashes[k] = int.from_bytes(hashlib.blake2b(data[starts[k] : ends[k]], digest_size=8).digest(), "little")
    return hashes


def same_spans(data: np.ndarray, starts: np.ndarray, others: np.ndarray, other_starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Whether each range of ``data`` has the same bytes as the one of equal length in ``others``."""
    same = np.ones(len(lengths), bool)
    for (which, values), (_, other) in zip(_eights(data, starts, lengths), _eights(others, other_starts, lengths), strict=True):
        same[which] &= values == other
    for k in np.flatnonzero(lengths > LONG_SPAN).tolist():
        same[k] = np.array_equal(data[starts[k] : starts[k] + lengths[k]], others[other_starts[k] : other_starts[k] + lengths[k]])
    return same


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(starts, ends, first)``: byte range of every word, and the index of each text's first word."""
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = ~IS_SPACE[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    edges = offsets[:-1]
    begins[edges] = inside[edges]
    starts = np.flatnonzero(begins)
    finish = inside[:-1] & (~inside[1:] | begins[1:])
    return starts, np.flatnonzero(finish) + 1, np.searchsorted(starts, offsets)
