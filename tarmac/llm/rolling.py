"""Vectorised hashes of every run of k bytes or words, by prefix sums modulo 2^64."""

from __future__ import annotations

import numpy as np

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers = {"n": 0}
#: A random 64-bit code for each byte value.
BYTE_CODES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _power(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0 to n of the base and of its inverse, kept for the worker's next call."""
    if _powers["n"] <= n:
        size = max(n + 1, 1 << 16)
        both = []
        for base in (_BASE, _INVERSE):
            p = np.full(size, base, np.uint64)
            p[0] = 1
            both.append(np.cumprod(p, dtype=np.uint64))
        _powers.update(n=size, both=both)
    return _powers["both"]


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of `h` over all of its bits."""
    h = h ^ (h >> np.uint64(32))
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(29)
    h *= np.uint64(0x9FB21C651E98DF25)
    return h ^ (h >> np.uint64(32))


def prefix_sums(codes: np.ndarray) -> np.ndarray:
    up, _ = _power(len(codes))
    return np.concatenate([np.zeros(1, np.uint64), np.cumsum(codes * up[:len(codes)], dtype=np.uint64)])


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of codes[start:end] for each pair; equal spans have equal hashes wherever they stand."""
    _, down = _power(len(sums))
    return mixed((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def window_hashes(sums: np.ndarray, k: int) -> np.ndarray:
    """Hashes of every run of k codes."""
    n = len(sums) - k
    if n <= 0:
        return np.zeros(0, np.uint64)
    _, down = _power(len(sums))
    return mixed((sums[k:] - sums[:-k]) * down[:n] + np.uint64(k))


def sliding(f: np.ufunc, x: np.ndarray, w: int) -> np.ndarray:
    """f (minimum or maximum) over every run of w values."""
    if len(x) < w:
        return x[:0]
    span = 1
    while span * 2 <= w:
        x = f(x[:-span], x[span:])
        span *= 2
    return f(x[:len(x) - (w - span)], x[w - span:]) if span < w else x


def words_of(data: np.ndarray, is_word: np.ndarray, codes: np.ndarray = BYTE_CODES) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts, ends and hashes of the maximal runs of bytes for which the 256-entry table `is_word` holds."""
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = is_word[data]
    edges = np.flatnonzero(np.diff(inside))
    starts, ends = edges[::2], edges[1::2]
    return starts, ends, span_hashes(prefix_sums(codes[data]), starts, ends)
