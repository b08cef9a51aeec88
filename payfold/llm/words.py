"""Words and shingles of text columns as 64-bit hashes.

A word is a run of bytes other than ASCII white space, with A-Z lower-cased.
All functions work on the flat UTF-8 buffer of an Arrow column, so a task spends
its time in numpy and not in per-word Python. Hashes are 64 bits wide; two
different shingles are taken as equal with a chance of about 1 in 10^19 a pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_BASE = np.uint64(0x9E3779B97F4A7C15)
#: Text bytes handled at once: the working arrays then stay near the CPU.
CHUNK_BYTES = 1 << 20
#: Bytes of a word that count with plain powers of ``_BASE``. In longer words of regular
#: build the differences of such powers cancel out, so later bytes have scrambled factors.
PLAIN_PLACES = 64


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every output bit depends on every input bit."""
    x = x.astype(np.uint64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_chunks(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(index of the first text, UTF-8 bytes, offsets of each text) for runs of
    whole texts of about ``CHUNK_BYTES``. Null texts count as empty."""
    column = texts.fill_null("").cast(pa.large_binary())
    if not len(column):
        return
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    lo = 0
    while lo < len(column):
        hi = max(lo + 1, int(np.searchsorted(offsets, offsets[lo] + CHUNK_BYTES)) - 1)
        hi = min(hi, len(column))
        yield lo, data[offsets[lo]:offsets[hi]], offsets[lo:hi + 1] - offsets[lo]
        lo = hi


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(hash of each word, its first byte, index of each text's first word; the
    last entry of the latter is the number of words)."""
    inside = (data != 32) & ((data < 9) | (data > 13))
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    at = offsets[:-1][np.diff(offsets) > 0]
    begins[at] = inside[at]
    starts = np.flatnonzero(begins)
    if not len(starts):
        return np.zeros(0, np.uint64), starts, np.zeros(len(offsets), np.int64)
    first = starts[0]
    place = np.arange(first, len(data)) - np.repeat(starts, np.diff(np.append(starts, len(data))))
    factors = np.cumprod(np.full(int(place.max()) + 1, _BASE))
    factors[PLAIN_PLACES:] = mix(factors[PLAIN_PLACES:])
    letters = data + 32 * ((data >= 65) & (data <= 90)).astype(np.uint8)
    values = (letters[first:].astype(np.uint64) + np.uint64(1)) * inside[first:]
    return mix(np.add.reduceat(values * factors[place], starts - first)), starts, np.searchsorted(starts, offsets)


def shingle_hashes(words: np.ndarray, first: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """(hash of every run of ``k`` words inside a text, number of runs of each
    text). A text with fewer words, but at least one, has one run: all its words."""
    n = np.diff(first)
    runs = np.where(n >= k, n - k + 1, n > 0).astype(np.int64)
    before = np.cumsum(runs) - runs
    at = np.arange(runs.sum()) + np.repeat(first[:-1] - before, runs)
    length = np.minimum(np.repeat(n, runs), k)
    total = length.astype(np.uint64)
    for j in range(k):
        term = words[np.minimum(at + j, len(words) - 1)] if len(words) else words
        total = total * _BASE + np.where(j < length, term, np.uint64(0))
    return mix(total), runs


def distinct_sets(values: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort each text's values and drop repeats: (values, number left of each text)."""
    values, ends = values.copy(), np.cumsum(counts)
    for lo, hi in zip((ends - counts).tolist(), ends.tolist(), strict=True):
        values[lo:hi].sort()
    keep = np.ones(len(values), bool)
    keep[1:] = values[1:] != values[:-1]
    keep[(ends - counts)[counts > 0]] = True
    kept = np.concatenate([[0], np.cumsum(keep)])
    return values[keep], kept[ends] - kept[ends - counts]


def shingle_sets(texts: pa.Array, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct ``k``-word shingles of every text: (sorted hashes text by text,
    number of each text's hashes)."""
    parts = [distinct_sets(*shingle_hashes(words, first, k))
             for _, data, offsets in text_chunks(texts) for words, _, first in [word_hashes(data, offsets)]]
    if not parts:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    return np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts])


def set_keys(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """One 64-bit key for each set; equal sets have equal keys, an empty set has 0."""
    sums = np.concatenate([[np.uint64(0)], np.cumsum(mix(values ^ _BASE), dtype=np.uint64)])
    ends = np.cumsum(counts)
    return np.where(counts > 0, mix(sums[ends] - sums[ends - counts] + counts.astype(np.uint64)), 0).astype(np.int64)
