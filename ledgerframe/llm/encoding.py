"""Token ids of whole texts from a tokenizer file, with as little repeated work as its kind allows.

A plain byte-level vocabulary goes through ``tiktoken``, which gives the same ids
in a third of the time. Any other tokenizer encodes a text part by part at its
spaces, which its tokens never cross, and looks up the parts met before.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

# How byte-level vocabularies split a text before merging.
BYTE_LEVEL_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_SPACE_BEFORE_WORD = re.compile(r" (?=\S)")
# A run of white space longer than this is left to the tokenizers library: tiktoken's pattern search gives up on very long ones.
_LONG_GAP = re.compile(r"\s{5000}")


class PartCache(dict):
    """Maps each part of a text (without its leading space) to its ids as little-endian uint32 bytes.

    Two generations hold at most ``2 * limit`` parts: when the young one is
    full it becomes the old one, so parts in use stay and memory is bounded.
    A part that is empty or begins with white space doesn't stand alone and maps to None.
    """

    def __init__(self, encode: Callable[[str], bytes], limit: int = 300_000):
        super().__init__()
        self.encode, self.limit, self.old = encode, limit, {}

    def __missing__(self, part: str) -> bytes | None:
        ids = self.old.get(part)
        if ids is None and part and not part[0].isspace():
            ids = self.encode(f" {part}")
        if len(self) >= self.limit:
            self.old = dict(self)
            self.clear()
        self[part] = ids
        return ids

    def ids_of(self, text: str) -> bytes:
        """The ids of a whole text."""
        first, *rest = text.split(" ")
        try:
            return b"".join([self.encode(first), *map(self.__getitem__, rest)])
        except TypeError:  # white space after a space
            first, *rest = _SPACE_BEFORE_WORD.split(text)
            return b"".join([self.encode(first), *map(self.__getitem__, rest)])


# For tokenizers that drop white space and case: A-Z become a-z, and white space a space.
_FOLD = bytes.maketrans(bytes(range(65, 91)) + b"\t\n\x0b\x0c\r", bytes(range(97, 123)) + b" " * 5)
# Marks that may join with the letter before them, which has to happen before its case changes.
_MARK = re.compile("[̀-ͯ]")
_WORD_END = re.compile("(?<=[a-z])(?=[.,;:!?] )")


def fold_words(text: str) -> str:
    """A text with the same ids, for a tokenizer that drops white space and case, whose words repeat more often."""
    if _MARK.search(text):
        return text
    return _WORD_END.sub(" ", text.encode().translate(_FOLD).decode())


def _drops_space_and_case(spec: dict) -> bool:
    steps = (spec["normalizer"] or {}).get("normalizers", [])
    split = (spec["pre_tokenizer"] or {}).get("pretokenizers", [{}])[0]
    return [s["type"] for s in steps] == ["NFC", "Replace", "Lowercase"] and split.get("behavior") == "Removed" and bool(split.get("invert"))


def _byte_ranks(spec: dict) -> dict[bytes, int] | None:
    """The tokens of a plain byte-level BPE by rank; None for any other tokenizer."""
    model, before = spec["model"], spec["pre_tokenizer"] or {}
    plain = model["type"] == "BPE" and not any(model.get(k) for k in ("dropout", "unk_token", "continuing_subword_prefix", "end_of_word_suffix", "byte_fallback", "ignore_merges"))
    if not plain or spec["normalizer"] or before.get("type") != "ByteLevel" or before.get("add_prefix_space") or not before.get("use_regex", True):
        return None
    merged = [model["vocab"]["".join(m) if isinstance(m, list) else m.replace(" ", "")] for m in model["merges"]]
    if merged != sorted(merged):
        return None
    # Byte-level files write a printable character for each byte: itself where it has one, else the next from 256 on.
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in shown)}
    special = {t["content"] for t in spec["added_tokens"]}
    return {bytes(byte_of[c] for c in token): rank for token, rank in model["vocab"].items() if token not in special}


@lru_cache(4)
def text_encoder(path: str) -> Callable[[str], bytes]:
    """Gives a text's ids, as little-endian uint32 bytes, by a file of the tokenizers library; kept while the Python worker lives."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    spec = json.loads(tokenizer.to_str())

    def encode(text: str) -> bytes:
        return np.array(tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    ranks = _byte_ranks(spec)
    if ranks is not None:
        from tiktoken import Encoding

        fast = Encoding("byte-level", pat_str=BYTE_LEVEL_PATTERN, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        return lambda text: encode(text) if _LONG_GAP.search(text) else np.array(fast(text), "<u4").tobytes()
    cache = PartCache(encode)
    return (lambda text: cache.ids_of(fold_words(text))) if _drops_space_and_case(spec) else cache.ids_of


def encode_batches(batches: Iterator[pa.RecordBatch], path: str, end_id: int) -> Iterator[tuple[int | None, np.ndarray]]:
    """``(doc_id, ids)`` of each row of batches with doc_id and text; a null text is empty, ``end_id`` ends each document."""
    encode, end = text_encoder(path), np.array([end_id], "<u4").tobytes()
    for batch in batches:
        for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"), strict=True):
            yield doc_id, np.frombuffer(encode(text.as_py() or "") + end, "<u4")
