"""Hashes of words and word shingles, computed for many texts at once on their bytes.

A word's hash is a polynomial over random numbers for its bytes, modulo 2^64, so
one pass of array operations serves all words of a batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

GROUP_BYTES = 1_000_000

_random = np.random.Generator(np.random.PCG64(20_240_601))
_BYTE = _random.integers(1, 2**64, 256, np.uint64)
_LOWER = _BYTE.copy()
_LOWER[65:91] = _BYTE[97:123]
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 2**64))

# What separates words: white space alone, or every ASCII character that is neither letter nor digit.
SPACES = np.zeros(256, bool)
SPACES[[32, 9, 10, 11, 12, 13]] = True
PUNCTUATION = np.array([i < 128 and not chr(i).isalnum() for i in range(256)])

_powers = np.ones(1, np.uint64), np.ones(1, np.uint64)


def _powers_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the base and of its inverse."""
    global _powers
    if len(_powers[0]) < n:
        size = max(n, GROUP_BYTES)
        _powers = tuple(np.cumprod(np.r_[np.uint64(1), np.full(size, x)], dtype=np.uint64) for x in (_BASE, _INVERSE))
    return _powers


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(
    texts: pa.Array, separators: np.ndarray = SPACES, lower: bool = True
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Per group of whole texts: the hashes of their words in a row, and how many each text has.

    ``lower`` makes A to Z equal to a to z.  Null counts as empty.
    """
    texts = texts.fill_null("").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + GROUP_BYTES, "right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield _hash_group(data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first], separators, lower)
        first = last


def _hash_group(data: np.ndarray, offsets: np.ndarray, separators: np.ndarray, lower: bool):
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(offsets) - 1, np.int64)
    gap = separators[data]
    begins = ~gap
    begins[1:] &= gap[:-1]
    heads = offsets[:-1][offsets[:-1] < len(data)]
    begins[heads] = ~gap[heads]
    starts = np.flatnonzero(begins)
    counts = np.diff(np.searchsorted(starts, offsets))
    if not len(starts):
        return np.zeros(0, np.uint64), counts
    powers, inverses = _powers_to(len(data))
    terms = (_LOWER if lower else _BYTE)[data] * powers[: len(data)]
    terms[gap] = 0
    return mix(np.add.reduceat(terms, starts) * inverses[starts]), counts


def shingle_hashes(words: np.ndarray, counts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words inside each text, and how many each text has."""
    n = len(words) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(len(counts), np.int64)
    together = words[:n].copy()
    for i in range(1, size):
        together = together * _BASE + words[i : i + n]
    ends = np.cumsum(counts)
    # The last size - 1 words of a text begin no run of their own.
    inside = np.ones(len(words), bool)
    for i in range(1, size):
        inside[(ends - i)[counts >= i]] = False
    return mix(together)[inside[:n]], np.maximum(counts - size + 1, 0)
