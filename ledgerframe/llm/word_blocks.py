"""Words of many texts numbered block by block, so that counting them works on arrays of small integers.

A block holds the words of as many whole texts as fit its limit. Counts made
within a block are merged by a Spark aggregation afterwards, so a word costs one
row per block however often it stands there, and memory doesn't grow with the table.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from hashlib import blake2b
from typing import Any

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Words after which a block ends with the text that it is in.
BLOCK_WORDS = 2_000_000
BLOCK_ROWS = 50_000


@dataclass
class Block:
    """``words[i]`` is the ``(scope, word)`` numbered ``i``; ``ids`` are the numbers in text order, row after row."""

    words: list[tuple[str, Any]]
    keys: list[Any]
    sizes: np.ndarray
    ids: np.ndarray

    def rows(self) -> np.ndarray:
        """For each word in ``ids``, the place of its row in ``keys``."""
        return np.repeat(np.arange(len(self.keys)), self.sizes)


class _Numbers(dict):
    """Numbers the words of one scope as they appear, in a list shared with other scopes."""

    def __init__(self, scope: str, words: list[tuple[str, Any]]):
        super().__init__()
        self.scope, self.words = scope, words

    def __missing__(self, word: Any) -> int:
        self[word] = number = len(self.words)
        self.words.append((self.scope, word))
        return number


def word_blocks(rows: Iterable[tuple[Any, str, Sequence[Any]]], limit: int = BLOCK_WORDS) -> Iterator[Block]:
    """Blocks of rows given as ``(key, scope, words)``; equal words of different scopes get different numbers."""
    words, numbers, keys, parts, held = [], {}, [], [], 0
    for key, scope, row in rows:
        if scope not in numbers:
            numbers[scope] = _Numbers(scope, words)
        keys.append(key)
        parts.append(np.fromiter(map(numbers[scope].__getitem__, row), np.int64, len(row)))
        held += len(row)
        if held >= limit or len(keys) >= BLOCK_ROWS:
            yield Block(words, keys, np.array([len(p) for p in parts]), np.concatenate(parts))
            words, numbers, keys, parts, held = [], {}, [], [], 0
    if keys:
        yield Block(words, keys, np.array([len(p) for p in parts]), np.concatenate(parts))


def word_digests(words: list[tuple[str, bytes]], salt: int = 0) -> np.ndarray:
    """A 64-bit digest of each ``(scope, word)``; another salt gives unrelated digests."""
    scopes, out = {}, []
    for scope, word in words:
        if scope not in scopes:
            name = scope.encode()
            scopes[scope] = blake2b(len(name).to_bytes(8, "little") + name, digest_size=8, salt=salt.to_bytes(16, "little"))
        digest = scopes[scope].copy()
        digest.update(word)
        out.append(digest.digest())
    return np.frombuffer(b"".join(out), "<i8")


class DigestFilter:
    """A bit array that answers whether a digest may be in a set: never wrongly no, sometimes wrongly yes."""

    def __init__(self, bits: np.ndarray):
        self.bits, self.mask = bits, np.int64(64 * len(bits) - 1)

    def __call__(self, digests: np.ndarray) -> np.ndarray:
        place = digests & self.mask
        return (self.bits[place >> 6] >> (place & 63).astype(np.uint64)) & np.uint64(1) != 0


def digest_filter(df: DataFrame, digest: str, max_bits: int = 1 << 27) -> DigestFilter:
    """The filter of all values of the SQL expression ``digest``, with 32 bits for each row of ``df`` but ``max_bits`` (16 MB) at most.

    Beyond that size more digests pass wrongly, which costs time and no correctness
    where the filter only spares work. ``max_bits`` must be a power of two.
    """
    size = min(max_bits, max(1 << 12, 1 << (32 * df.count()).bit_length()))
    places = df.select(F.expr(f"({digest}) & {size - 1}L").alias("place"))
    slots = places.groupBy(F.expr("shiftright(place, 6) AS slot")).agg(F.expr("bit_or(shiftleft(1L, CAST(place & 63 AS INT))) AS bits")).toArrow()
    bits = np.zeros(size >> 6, np.int64)
    bits[slots["slot"].to_numpy()] = slots["bits"].to_numpy()
    return DigestFilter(bits.view(np.uint64))
