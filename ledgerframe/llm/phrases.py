"""Phrases whose words stand together far more often than chance has it, per language.

Counting runs in three steps, each of which only looks at what can still be
frequent: words, then pairs of frequent words, then runs of three words whose
pairs are both frequent. The count tables are then read in two orders. In prefix
order a phrase meets the count of the words it begins with, in suffix order that
of the words it ends with. Both are merge joins of sorted tables, which need no
table of counts in memory. The same joins tell which pairs are mostly part of a
longer phrase.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerframe.llm.word_blocks import Block, DigestFilter, digest_filter, word_blocks, word_digests
from ledgerframe.plans.storage import fresh_dir, write_table
from ledgerframe.plans.topk import top_k_per_group

_UPPER = bytes(range(65, 91))
_ENDS = b".,;:!?\n\x0b\x0c\r"
# A-Z become a-z, a tab becomes a space, and whatever ends a piece becomes a full stop.
_FOLD = bytes.maketrans(_UPPER + _ENDS + b"\t", _UPPER.lower() + b"." * len(_ENDS) + b" ")
_END = b"."


def piece_words(text: str) -> list[bytes]:
    """The words of a text, with a full stop after each piece."""
    return (text.encode().translate(_FOLD) + _END).replace(_END, b" . ").split()


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Block]:
    rows = (
        (None, "und" if lang is None else lang, piece_words(text.as_py() or ""))
        for batch in batches
        for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text"), strict=True)
    )
    return word_blocks(rows)


def _counted(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return np.unique(keys, return_counts=True)


def count_words(docs: DataFrame, salt: int) -> DataFrame:
    """``lang, word, id, n``: how often each word stands in its language; ``id`` is a digest of both."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches):
            n = np.bincount(block.ids, minlength=len(block.words))
            kept = [i for i, (_, word) in enumerate(block.words) if word != _END]
            langs, words = [block.words[i][0] for i in kept], [block.words[i][1].decode() for i in kept]
            yield pa.RecordBatch.from_arrays(
                [pa.array(langs, pa.string()), pa.array(words, pa.string()), pa.array(word_digests(block.words, salt)[kept]), pa.array(n[kept])],
                ["lang", "word", "id", "n"],
            )

    parts = docs.select("lang", "text").mapInArrow(count, "lang string, word string, id long, n long")
    return parts.groupBy("lang", "word", "id").agg(F.sum("n").alias("n"))


def _pair_digest(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """One number for two word ids in order; ``_PAIR_DIGEST`` is the same in SQL."""
    return a ^ b << 1


_PAIR_DIGEST = "w1 ^ shiftleft(w2, 1)"


def count_pairs(docs: DataFrame, salt: int, frequent: DigestFilter) -> DataFrame:
    """``w1, w2, n`` for each pair of neighbouring words that are both frequent."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches):
            ids, known = _frequent_words(block, salt, frequent)
            a, b = block.ids[:-1], block.ids[1:]
            pairs, n = _counted((a << 32 | b)[known[a] & known[b]])
            yield pa.RecordBatch.from_arrays([pa.array(ids[pairs >> 32]), pa.array(ids[pairs & 0xFFFFFFFF]), pa.array(n)], ["w1", "w2", "n"])

    parts = docs.select("lang", "text").mapInArrow(count, "w1 long, w2 long, n long")
    return parts.groupBy("w1", "w2").agg(F.sum("n").alias("n"))


def count_triples(docs: DataFrame, salt: int, frequent: DigestFilter, frequent_pairs: DigestFilter) -> DataFrame:
    """``w1, w2, w3, n`` for each run of three words whose pairs are both frequent."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches):
            ids, known = _frequent_words(block, salt, frequent)
            a, b = block.ids[:-1], block.ids[1:]
            place = np.flatnonzero(known[a] & known[b])
            place = place[frequent_pairs(_pair_digest(ids[a[place]], ids[b[place]]))]
            place = place[:-1][np.diff(place) == 1]
            pairs, pair = np.unique(a[place] << 32 | b[place], return_inverse=True)
            triples, n = _counted(pair << 32 | block.ids[place + 2])
            first = pairs[triples >> 32]
            columns = [ids[first >> 32], ids[first & 0xFFFFFFFF], ids[triples & 0xFFFFFFFF], n]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["w1", "w2", "w3", "n"])

    parts = docs.select("lang", "text").mapInArrow(count, "w1 long, w2 long, w3 long, n long")
    return parts.groupBy("w1", "w2", "w3").agg(F.sum("n").alias("n"))


def _frequent_words(block: Block, salt: int, frequent: DigestFilter) -> tuple[np.ndarray, np.ndarray]:
    """The id of each word of a block, and whether it is a word that may be frequent."""
    ids = word_digests(block.words, salt)
    return ids, frequent(ids) & np.array([word != _END for _, word in block.words], bool)


def _words_with_own_ids(docs: DataFrame) -> tuple[DataFrame, int]:
    """The written word counts and the salt under which no two words share an id."""
    spark, salt = docs.sparkSession, 0
    while True:
        words = write_table(count_words(docs, salt), fresh_dir(spark, "phrase-words"))
        if words.groupBy("id").count().where("count > 1").isEmpty():
            return words, salt
        salt += 1


def _cut_score(left: str, right: str) -> Column:
    """``floor(1000000 * n * n / (left * right))`` in whole numbers of up to 38 digits."""
    n, left, right = (f"CAST({c} AS DECIMAL(16, 0))" for c in ("n", left, right))
    return F.expr(f"{n} * {n} * 1000000 div ({left} * {right})")


def collocations(docs: DataFrame, least: int = 10, inside_percent: int = 50, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of two or three words of each language by score.

    ``docs`` needs ``lang`` (null: ``und``) and ``text`` (null: empty). ``a`` is the
    phrase's count, ``l`` and ``r`` those of its two parts at the cut that scores
    lowest, ``n`` the number of words of the language. A pair is left out if a
    phrase of three words around it has ``inside_percent`` of its count or more.
    An empty table gives no rows; repeated rows count each time.
    """
    spark = docs.sparkSession
    words, salt = _words_with_own_ids(docs)
    frequent = words.where(F.col("n") >= least)
    known = digest_filter(frequent, "id")
    pairs = write_table(count_pairs(docs, salt, known).where(F.col("n") >= least), fresh_dir(spark, "phrase-pairs"))
    known_pairs = digest_filter(pairs, _PAIR_DIGEST)
    triples = write_table(count_triples(docs, salt, known, known_pairs).where(F.col("n") >= least), fresh_dir(spark, "phrase-triples"))

    def word(place: int) -> DataFrame:
        return frequent.select(F.col("id").alias(f"w{place}"), F.col("word").alias(f"word{place}"), F.col("n").alias(f"n{place}"), F.col("lang").alias(f"lang{place}"))

    def pair(first: int) -> DataFrame:
        return pairs.select(F.col("w1").alias(f"w{first}"), F.col("w2").alias(f"w{first + 1}"), F.col("n").alias(f"pair{first}"))

    # Prefix order, then suffix order.
    triples = triples.join(pair(1).hint("merge"), ["w1", "w2"]).join(pair(2).hint("merge"), ["w2", "w3"])
    inside = [
        triples.where(F.col("n") * 100 >= F.col(f"pair{k}") * inside_percent).select(F.col(f"w{k}").alias("w1"), F.col(f"w{k + 1}").alias("w2"))
        for k in (1, 2)
    ]
    own = pairs.join(inside[0].union(inside[1]).distinct(), ["w1", "w2"], "left_anti")
    own = own.join(word(1).hint("merge"), "w1").join(word(2).hint("merge"), "w2")
    scored_pairs = own.select(
        F.col("lang1").alias("lang"), F.concat_ws(" ", "word1", "word2").alias("phrase"), F.col("n").alias("a"), F.col("n1").alias("l"), F.col("n2").alias("r"),
        _cut_score("n1", "n2").alias("score"),
    )
    long = triples.join(word(1).hint("merge"), "w1").join(word(3).hint("merge"), "w3").join(word(2).drop("n2", "lang2").hint("merge"), "w2")
    cut = F.least(
        F.struct(_cut_score("n1", "pair2").alias("score"), F.lit(1).alias("k"), F.col("n1").alias("l"), F.col("pair2").alias("r")),
        F.struct(_cut_score("pair1", "n3").alias("score"), F.lit(2).alias("k"), F.col("pair1").alias("l"), F.col("n3").alias("r")),
    )
    scored_triples = long.withColumn("cut", cut).select(
        F.col("lang1").alias("lang"), F.concat_ws(" ", "word1", "word2", "word3").alias("phrase"), F.col("n").alias("a"), "cut.l", "cut.r", "cut.score"
    )
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    ranked = top_k_per_group(scored_pairs.union(scored_triples), ["lang"], order, top, "phrase")
    sizes = words.groupBy("lang").agg(F.sum("n").alias("n"))
    return ranked.join(sizes, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def frequent_phrases(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of each language of ``documents``."""
    return collocations(spark.read.parquet(f"{sf_dir}/documents.parquet"))
