"""Hashes of word sequences, over numpy arrays."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import xxhash

BASE = 0x9E3779B97F4A7C15 | 1


def word_codes(words: list[bytes]) -> np.ndarray:
    """A 64-bit hash of each word."""
    return np.array([xxhash.xxh3_64_intdigest(w) for w in words], np.uint64)


def scrambled(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def window_hashes(codes: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of every ``size`` consecutive words, from running polynomial sums modulo 2^64."""
    if len(codes) < size:
        return np.zeros(0, np.uint64)
    steps = np.full(len(codes), BASE, np.uint64)
    steps[0] = 1
    back = np.full(len(codes), pow(BASE, -1, 1 << 64), np.uint64)
    back[0] = 1
    sums = np.concatenate([[np.uint64(0)], np.cumsum(codes * np.cumprod(steps, dtype=np.uint64), dtype=np.uint64)])
    return scrambled((sums[size:] - sums[:-size]) * np.cumprod(back, dtype=np.uint64)[: len(codes) - size + 1])


def sliding(values: np.ndarray, size: int, best: np.ufunc) -> np.ndarray:
    """``best`` (``np.minimum`` or ``np.maximum``) of every ``size`` consecutive values."""
    if len(values) < size:
        return values[:0]
    span = 1
    while span * 2 <= size:
        values, span = best(values[:-span], values[span:]), span * 2
    return best(values[: len(values) - size + span], values[size - span :]) if span < size else values


def slices(texts: list, most: int) -> Iterator[slice]:
    """Consecutive slices of ``texts`` that end once they hold ``most`` characters or bytes."""
    start = total = 0
    for i, text in enumerate(texts):
        total += len(text)
        if total >= most or i == len(texts) - 1:
            yield slice(start, i + 1)
            start, total = i + 1, 0
