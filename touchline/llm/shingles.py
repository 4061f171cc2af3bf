"""Hashes of words and word runs for whole Arrow columns at once, with NumPy."""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SHINGLE_WORDS = 5
#: Words are hashed in steps of so many bytes of text.
STEP_BYTES = 1 << 19
_WHITE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def mix(x: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit numbers (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """The distinct values in order. Sorting 64-bit numbers is many times faster than the hash table of ``np.unique``."""
    values = np.sort(values)
    return values[np.append(True, values[1:] != values[:-1])] if len(values) else values


_BYTES = mix(np.arange(1, 257, dtype=np.uint64))


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    return tuple(np.multiply.accumulate(np.concatenate([[np.uint64(1)], np.full(size, f)])) for f in (_FACTOR, _INVERSE))


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash per white-space separated word, and where each text's words start (one more entry: the end).

    Null texts have no words. Each byte adds its own value times a power of its place, so the hash of any word is a
    difference of two running sums.
    """
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]] if data else np.zeros(0, np.uint8)
    offsets = offsets - offsets[0]
    inside = np.concatenate([[False], ~_WHITE[raw], [False]])
    new_text = np.zeros(len(raw) + 1, bool)
    new_text[offsets] = True
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | new_text))
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | new_text))
    hashes = np.empty(len(starts), np.uint64)
    cuts = np.searchsorted(starts, np.arange(0, len(raw) + STEP_BYTES, STEP_BYTES))
    for a, b in zip(cuts[:-1], cuts[1:]):  # running sums take 8 bytes for each byte of text
        if a < b:
            here, size = starts[a], int(ends[b - 1] - starts[a])
            power, inverse = _powers(max(2 * STEP_BYTES, 1 << size.bit_length()))
            sums = np.concatenate([[np.uint64(0)], np.cumsum(_BYTES[raw[here:here + size]] * power[:size])])
            hashes[a:b] = mix((sums[ends[a:b] - here] - sums[starts[a:b] - here]) * inverse[starts[a:b] - here])
    return hashes, np.searchsorted(starts, offsets)


def shingle_hashes(words: np.ndarray, offsets: np.ndarray, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """A hash per run of ``size`` words, and the number of the text it is in. A shorter text is one run by itself."""
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    end, at = offsets[1:][text], np.arange(len(words))
    runs = np.zeros(len(words), np.uint64)
    padded = np.concatenate([words, np.zeros(size, np.uint64)])
    for i in range(size):
        runs = mix(runs + np.where(at + i < end, padded[i:i + len(words)], np.uint64(0)) + np.uint64(i + 1))
    whole = (at + size <= end) | (at == offsets[:-1][text])
    return runs[whole], text[whole]


def by_row(members: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Members in order of their row, then value, by one sort of 20 bits of row number and the 44 highest of a member."""
    if len(row) and row.max() >= 1 << 20:
        raise ValueError("more than a million rows in one Arrow batch")
    joined = np.sort((row.astype(np.uint64) << np.uint64(44)) | (members >> np.uint64(20)))
    return joined << np.uint64(20), (joined >> np.uint64(44)).astype(np.int64)


def set_similarity(left: tuple[np.ndarray, np.ndarray], right: tuple[np.ndarray, np.ndarray], rows: int) -> np.ndarray:
    """Jaccard similarity, row by row, of two columns of sets given as (members, row numbers); 0 for two empty sets."""
    def distinct(members: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        members, row = by_row(members, row)
        new = np.ones(len(row), bool)
        new[1:] = (members[1:] != members[:-1]) | (row[1:] != row[:-1])
        return members[new], row[new]

    sizes = [np.bincount(distinct(*x)[1], minlength=rows) for x in (left, right)]
    union = np.bincount(distinct(*(np.concatenate(x) for x in zip(left, right)))[1], minlength=rows)
    return (sum(sizes) - union) / np.maximum(union, 1)
