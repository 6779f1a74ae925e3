"""Byte-level BPE encoding and decoding over padded numpy matrices.

Pieces of similar length share a matrix, one piece a row. In each round every
row merges its leftmost pair of lowest rank; ranks come from a hash table of
pairs, and rows that have nothing left to merge leave the matrix.
"""

from __future__ import annotations

import base64
import heapq
import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

# How the vocabulary's texts were split before its merges were counted.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
ASCII_SPLIT_PATTERN = r""" ?[A-Za-z]+| ?[0-9]+|'(?:[stmd]|re|ve|ll)| ?[^\sA-Za-z0-9]+|\s+(?!\S)|\s+"""
NONE = np.int32(np.iinfo(np.int32).max)
# Longer pieces are merged one by one with a heap: a matrix would need as many rounds as they have bytes.
MATRIX_BYTES = 512
TEXTS_AT_ONCE = 256


class Vocabulary:
    """Token bytes by rank, which is also the id, and the rank of every pair of tokens that forms another."""

    def __init__(self, tokens: list[bytes]):
        self.tokens = tokens
        self.ranks = {token: rank for rank, token in enumerate(tokens)}
        self.byte_ids = np.array([self.ranks[bytes([b])] for b in range(256)], np.int32)
        pairs = {
            (left << 32) | right: rank
            for rank, token in enumerate(tokens)
            for k in range(1, len(token))
            if (left := self.ranks.get(token[:k])) is not None and (right := self.ranks.get(token[k:])) is not None
        }
        self.shift = np.uint64(64 - (4 * len(pairs) + 16).bit_length())
        self.keys = np.full(1 << (64 - int(self.shift)), -1, np.int64)
        self.values = np.full(len(self.keys), NONE, np.int32)
        left, rank = (np.fromiter(x, np.int64, len(pairs)) for x in (pairs, pairs.values()))
        slot = self._slot(left)
        while len(left):  # of those that want one slot, one gets it and the others try the next
            free = np.flatnonzero(self.keys[slot] == -1)
            free = free[np.unique(slot[free], return_index=True)[1]]
            self.keys[slot[free]], self.values[slot[free]] = left[free], rank[free]
            left, rank, slot = (np.delete(x, free) for x in (left, rank, slot))
            slot = (slot + 1) % len(self.keys)

    def _slot(self, key: np.ndarray) -> np.ndarray:
        return ((key.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> self.shift).astype(np.int64)

    def pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair, NONE where the two form no token."""
        key = (left.astype(np.int64) << 32) | right
        slot = self._slot(key)
        out = np.full(len(key), NONE, np.int32)
        open_ = np.arange(len(key))
        while len(open_):
            found = self.keys[slot[open_]]
            hit = found == key[open_]
            out[open_[hit]] = self.values[slot[open_[hit]]]
            open_ = open_[~hit & (found != -1)]
            slot[open_] = (slot[open_] + 1) % len(self.keys)
        return out

    def merge_rows(self, pieces: list[bytes]) -> list[np.ndarray]:
        """The ids of pieces of similar length, merged together in one padded matrix."""
        sizes = np.array([len(p) for p in pieces])
        width = int(sizes.max()) + 1
        ids = np.full((len(pieces), width), -1, np.int32)
        inside = np.arange(width) < sizes[:, None]
        ids[inside] = self.byte_ids[np.frombuffer(b"".join(pieces), np.uint8)]
        ranks = np.full((len(pieces), width), NONE, np.int32)
        pair = inside[:, 1:]
        ranks[:, :-1][pair] = self.pair_ranks(ids[:, :-1][pair], ids[:, 1:][pair])
        out: list[np.ndarray] = [np.zeros(0, np.int32)] * len(pieces)
        row = np.arange(len(pieces))
        columns = np.arange(width)
        while len(row):
            at = ranks.argmin(1)
            best = ranks[np.arange(len(row)), at]
            over = best == NONE
            if over.any():
                for k in np.flatnonzero(over).tolist():
                    out[row[k]] = ids[k, : sizes[k]].copy()
                ids, ranks, sizes, row, at, best = (x[~over] for x in (ids, ranks, sizes, row, at, best))
                if not len(row):
                    break
            here = np.arange(len(row))
            after = columns > at[:, None]
            for matrix, fill in ((ids, -1), (ranks, NONE)):  # what follows the merged pair moves up by one
                moved = np.concatenate([matrix[:, 1:], np.full((len(row), 1), fill, np.int32)], 1)
                np.copyto(matrix, moved, where=after)
            ids[here, at] = best
            sizes -= 1
            for place in (at - 1, at):
                own = (place >= 0) & (place < sizes - 1)
                ranks[here, place] = np.where(place >= 0, NONE, ranks[here, place])
                ranks[here[own], place[own]] = self.pair_ranks(ids[here[own], place[own]], ids[here[own], place[own] + 1])
        return out

    def merge_long(self, piece: bytes) -> np.ndarray:
        """The same merges for one long piece, found with a heap over linked neighbours."""
        ids = self.byte_ids[np.frombuffer(piece, np.uint8)].tolist()
        after, before = [*range(1, len(ids)), -1], list(range(-1, len(ids) - 1))

        def rank(i: int) -> int | None:
            return self.ranks.get(self.tokens[ids[i]] + self.tokens[ids[after[i]]]) if after[i] >= 0 else None

        heap = [(r, i) for i in range(len(ids)) if (r := rank(i)) is not None]
        heapq.heapify(heap)
        while heap:
            r, i = heapq.heappop(heap)
            if ids[i] < 0 or rank(i) != r:
                continue  # one of the two was merged meanwhile
            gone = after[i]
            ids[i], ids[gone], after[i] = r, -1, after[gone]
            if after[i] >= 0:
                before[after[i]] = i
            for k in (before[i], i):
                if k >= 0 and (new := rank(k)) is not None:
                    heapq.heappush(heap, (new, k))
        return np.array([x for x in ids if x >= 0], np.int32)

    def encode_pieces(self, pieces: Iterable[bytes]) -> Iterator[tuple[bytes, np.ndarray]]:
        """Each piece with its ids."""
        buckets: dict[int, list[bytes]] = {}
        for piece in pieces:
            if (whole := self.ranks.get(piece)) is not None:
                yield piece, np.array([whole], np.int32)
            elif len(piece) > MATRIX_BYTES:
                yield piece, self.merge_long(piece)
            else:
                buckets.setdefault(-(-len(piece) // 4), []).append(piece)
        for alike in buckets.values():
            rows = max(1, (1 << 20) // len(alike[0]))
            for k in range(0, len(alike), rows):
                yield from zip(alike[k : k + rows], self.merge_rows(alike[k : k + rows]), strict=True)


class TextEncoder:
    """Encodes whole texts; pieces met before are looked up."""

    def __init__(self, vocabulary: Vocabulary, pattern: str = SPLIT_PATTERN, limit: int = 600_000):
        self.vocabulary, self.limit = vocabulary, limit
        self.split = regex.compile(pattern).findall
        # The same pieces of texts that are all ASCII, found in half the time.
        self.split_ascii = re.compile(ASCII_SPLIT_PATTERN).findall if pattern == SPLIT_PATTERN else self.split
        self.pieces: dict[str, bytes] = {}

    def _learn(self, pieces: set[str]) -> None:
        new = {p.encode(): p for p in pieces}
        for piece, ids in self.vocabulary.encode_pieces(new):
            self.pieces[new[piece]] = ids.astype("<u4").tobytes()

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text. All pieces that are new are merged together, so that matrices have many rows."""
        if len(self.pieces) > self.limit:
            self.pieces.clear()
        split = [self.split_ascii(text) if text.isascii() else self.split(text) for text in texts]
        self._learn(set(chain.from_iterable(split)) - self.pieces.keys())
        return [np.frombuffer(b"".join(map(self.pieces.__getitem__, own)), "<u4") for own in split]

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes that the ids stand for."""
        return b"".join(map(self.vocabulary.tokens.__getitem__, ids.tolist()))


@lru_cache(2)
def load_encoder(path: str) -> TextEncoder:
    """The encoder of a file of base64 tokens and their ranks, kept while the Python worker lives."""
    with open(path, "rb") as lines:
        ranks = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, lines)}
    return TextEncoder(Vocabulary([ranks[k] for k in range(len(ranks))]))


def encode_documents(docs: DataFrame, rank_file: str) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, ``ids`` (binary, little-endian uint32) and ``decoded`` (binary), the bytes they give back.

    A null text is empty: no ids, no bytes. Rows with equal or null doc_id each give a row. Other columns are ignored.
    """

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = load_encoder(rank_file)
        for batch in batches:
            for k in range(0, batch.num_rows, TEXTS_AT_ONCE):
                own = batch.slice(k, TEXTS_AT_ONCE)
                ids = encoder.encode([text or "" for text in own.column("text").to_pylist()])
                yield pa.RecordBatch.from_arrays(
                    [own.column("doc_id"), pa.array([x.tobytes() for x in ids], pa.binary()), pa.array([encoder.decode(x) for x in ids], pa.binary())],
                    ["doc_id", "ids", "decoded"],
                )

    return docs.select("doc_id", "text").mapInArrow(encoded, "doc_id long, ids binary, decoded binary")


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, how many ids its text has, and the digests of the ids and of the text decoded from them."""
    rank_file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return encode_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), rank_file).selectExpr(
        "doc_id",
        "CAST(octet_length(ids) DIV 4 AS LONG) AS n_tokens",
        "sha2(ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )
