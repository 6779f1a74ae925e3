"""Vectorised hashing of words, word shingles and byte windows of many texts at once.

All hashes are polynomials over 64-bit integers, taken from one running sum,
so that the hash of any span costs two look-ups whatever its length.
"""

from __future__ import annotations

import numpy as np

_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
# One random 64-bit value for each byte value, fixed by the seed.
_BYTE_VALUES = np.random.default_rng(7919).integers(1, 1 << 63, 256, dtype=np.uint64)
_GAP = np.zeros(256, bool)
_GAP[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

_powers = {base: np.ones(1, np.uint64) for base in (_BASE, _BASE_INVERSE)}


def powers(base: int, n: int) -> np.ndarray:
    """``base ** 0 .. base ** (n - 1)`` modulo 2**64, kept for the next call."""
    known = _powers[base]
    while len(known) < n:
        step = np.uint64(pow(base, len(known), 1 << 64))
        known = _powers[base] = np.concatenate([known, known * step])
    return known[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread each 64-bit value evenly over all 64-bit values, one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def running_hash(data: np.ndarray) -> np.ndarray:
    """Running sums from which ``span_hash`` takes the hash of any span of ``data`` (bytes)."""
    sums = np.empty(len(data) + 1, np.uint64)
    sums[0] = 0
    np.cumsum(_BYTE_VALUES[data] * powers(_BASE, len(data)), out=sums[1:])
    return sums


def span_hash(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """The hashes of the spans ``[start, end)``; equal for equal bytes, wherever they stand."""
    return mix((sums[end] - sums[start]) * powers(_BASE_INVERSE, len(sums))[start])


def join_texts(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """All texts behind one another, a line break after each, and the position where each begins."""
    sizes = np.fromiter(map(len, texts), np.int64, len(texts)) + 1
    return np.frombuffer(b"\n".join([*texts, b""]), np.uint8), np.cumsum(sizes) - sizes


def shingle_hashes(texts: list[bytes], width: int = 5) -> list[np.ndarray]:
    """For each text, the sorted distinct hashes of its runs of ``width`` words.

    Words are separated by ASCII white space, and A-Z count as a-z. A text with
    fewer words gives its whole sequence as one shingle, a text without words none.
    """
    data, begins = join_texts(texts)
    gap = _GAP[data]
    edge = np.flatnonzero(gap[1:] != gap[:-1]) + 1
    if len(gap) and not gap[0]:
        edge = np.concatenate([[0], edge])
    start, end = edge[::2], edge[1::2]
    sums = running_hash(_LOWER[data])
    words = span_hash(sums, start, end)
    first = np.searchsorted(start, np.append(begins, len(data)))
    runs = np.zeros(max(0, len(words) - width + 1), np.uint64)
    for k in range(width):
        runs += words[k : k + len(runs)] * powers(_BASE, width)[k]
    runs = mix(runs)
    out = []
    for a, b in zip(first[:-1], first[1:], strict=True):
        if b - a >= width:
            out.append(np.unique(runs[a : b - width + 1]))
        elif b > a:
            out.append(mix((words[a:b] * powers(_BASE, width)[: b - a]).sum(keepdims=True) + np.uint64(b - a)))
        else:
            out.append(np.zeros(0, np.uint64))
    return out
