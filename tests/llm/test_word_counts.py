"""Phrases, token counts and source divergence on small texts, made up for these tests, against plain versions."""

from __future__ import annotations

import os
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerframe.llm import phrases, source_divergence, token_counts
from ledgerframe.llm.word_blocks import digest_filter, word_blocks, word_digests

SCHEMA = "doc_id long, text string, lang string, source string, n long, rank int, word string, `group` long"
FOLD = {i: i + 32 for i in range(65, 91)}
WORDS = "alder birch cedar elm fir hazel larch Maple".split()


def some_texts():
    rng = np.random.default_rng(5)
    texts = [" ".join(rng.choice(WORDS, 60)) for _ in range(30)]
    texts += ["red tape. Red tape, red tape!\nred\ttape measure", "x" * 5000, "", " ", None, "é è é è. \x0bno\x00 ▁▁ end", "1 2 3", "   \n\n  a  b "]
    return texts + texts[:3]


@pytest.fixture(scope="module")
def rows():
    return [(None if i % 11 == 0 else i, text, [None, "en", "de", ""][i % 4], [None, "a", "b"][i % 3], i, i, "w", i) for i, text in enumerate(some_texts())]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def plain_collocations(rows, least, top):
    counts = defaultdict(Counter)
    for _, text, lang, *_ in rows:
        for piece in re.split("[.,;:!?\n-\r]", (text or "").translate(FOLD)):
            words = re.findall("[^ \t]+", piece)
            counts["und" if lang is None else lang].update(tuple(words[i : i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1))
    out = []
    for lang, f in counts.items():
        found = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inside = {part for p, a in found.items() if len(p) == 3 for part in (p[:2], p[1:]) if 100 * a >= 50 * f[part]}
        scored = []
        for p, a in found.items():
            cuts = [(1000000 * a * a // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p))]
            score, _, left, right = min(cuts)
            if p not in inside:
                scored.append((-score, -a, " ".join(p).encode(), left, right))
        n = sum(a for p, a in f.items() if len(p) == 1)
        out += [(lang, i + 1, p.decode(), -a, left, right, n, -score) for i, (score, a, p, left, right) in enumerate(sorted(scored)[:top])]
    return out


@pytest.mark.parametrize("least,top", [(1, 2000), (3, 2000), (3, 5), (10, 2000)])
def test_collocations_match_a_plain_count(docs, rows, least, top):
    got = sorted(map(tuple, phrases.collocations(docs, least, top=top).collect()))
    assert got == sorted(plain_collocations(rows, least, top)) and got


def test_no_texts_give_no_phrases_counts_or_distances(nothing):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    assert phrases.collocations(nothing).isEmpty()
    assert token_counts.count_tokens(nothing, path).isEmpty()
    assert source_divergence.source_divergence(nothing).isEmpty()


@pytest.mark.parametrize("common", [0, 3, 1000])
def test_token_counts_are_those_of_the_library(docs, rows, common):
    from sentencepiece import SentencePieceProcessor

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = SentencePieceProcessor(model_file=path)
    want = Counter((i, len((text or "").encode()), len(library.encode(text or ""))) for i, text, *_ in rows)
    assert Counter(map(tuple, token_counts.count_tokens(docs, path, common).collect())) == want


@pytest.mark.parametrize("text", ["<s>a</s>", "<unk> x", "▁▁x ▁ y", "a\tb\x00c <0x0A>", "\n a\n\nb \n", "x" * 300 + " " * 40, "日本語 é"])
def test_pre_tokens_add_up(text):
    from sentencepiece import SentencePieceProcessor

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    assert token_counts.piece_counts(token_counts.pre_tokens(text), path).sum() == len(SentencePieceProcessor(model_file=path).encode(text))


def plain_divergence(rows, top):
    groups, in_docs, out = defaultdict(Counter), defaultdict(Counter), []
    for _, text, lang, source, *_ in rows:
        terms = re.findall("[^\x00-\x40\x5b-\x60\x7b-\x7f]+", (text or "").translate(FOLD))
        groups[lang or "", source or ""].update(terms)
        in_docs[lang or ""].update(set(terms))
    for lang in in_docs:
        kept = [t for t, n in in_docs[lang].items() if n >= 3]
        sources = [s for other, s in groups if other == lang]

        def shares(count, kept=kept):
            total = sum(count[t] for t in kept) + len(kept)
            return [1 + 10**9 * (count[t] + 1) // total for t in kept]

        p = {s: shares(groups[lang, s]) for s in sources}
        q = shares(sum((groups[lang, s] for s in sources), Counter()))
        for s in sources:
            pairs = sorted((-sum((x - y) ** 2 // y for x, y in zip(p[s], p[o], strict=True)), o.encode()) for o in sources if o != s)
            terms = sorted((-((x - y) ** 2 // y), t.encode()) for t, x, y in zip(kept, p[s], q, strict=True) if groups[lang, s][t] and x > y)
            for part, found in (("pair", pairs), ("term", terms[:top])):
                out += [(lang, s, part, item.decode(), -value, i + 1) for i, (value, item) in enumerate(found)]
    return out


# Nine bits make terms share digests, so that some are split.
@pytest.mark.parametrize("bits,top", [(63, 200), (63, 2), (9, 200)])
def test_divergence_matches_a_plain_count(docs, rows, bits, top):
    got = sorted(map(tuple, source_divergence.source_divergence(docs, top=top, digest_bits=bits).collect()))
    assert got == sorted(plain_divergence(rows, top)) and got


def test_shares_are_exact_for_large_counts():
    counts, total = [0, 1, 10**12, 10**15 - 1], 10**15 + 7
    assert source_divergence._shares(np.array(counts), np.int64(total)).tolist() == [1 + 10**9 * (c + 1) // total for c in counts]


def test_blocks_keep_rows_apart_and_filters_lose_nothing(spark):
    blocks = list(word_blocks([(i, "s", [b"a", b"b"] * i) for i in range(5)], limit=6))
    assert [k for b in blocks for k in b.keys] == list(range(5)) and [len(b.ids) for b in blocks] == [6, 6, 8]
    digests = word_digests([("s", b"%d" % i) for i in range(2000)])
    known = digest_filter(spark.createDataFrame([(int(d),) for d in digests[:1000]], "d long").where(F.lit(True)), "d")
    assert known(digests[:1000]).all() and known(digests[1000:]).mean() < 0.1
