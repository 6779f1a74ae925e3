"""How the sources of a language differ in the terms they use, and which terms mark each source.

Terms are counted under digests of fixed width; their strings stay behind. Only
for terms that enough documents use are the strings read again, the smallest and
the largest of each digest. Where those differ, two terms share a digest: then
that digest is split by another salt and the terms are counted again.

All figures are whole numbers. The share of a term in a group is
``1 + floor(10**9 * (count + 1) / (all counts + number of terms))``, and the
distance of shares p and q is ``floor((p - q)**2 / q)``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerframe.llm.word_blocks import Block, DigestFilter, digest_filter, word_blocks, word_digests
from ledgerframe.plans.storage import fresh_dir, write_table
from ledgerframe.plans.topk import top_k_per_group

_UPPER = bytes(range(65, 91))
_OTHERS = bytes([*range(65), *range(91, 97), *range(123, 128)])
# A-Z become a-z; every other ASCII character that isn't a letter separates terms.
_FOLD = bytes.maketrans(_UPPER + _OTHERS, _UPPER.lower() + b" " * len(_OTHERS))
SHARE_UNIT = 10**9


def terms_of(text: str) -> list[bytes]:
    """The terms of a text: runs of letters and of characters beyond ASCII, with A-Z as a-z."""
    return text.encode().translate(_FOLD).split()


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Block]:
    return word_blocks(
        (group, lang, terms_of(text.as_py()))
        for batch in batches
        for group, lang, text in zip(batch.column("group").to_pylist(), batch.column("lang").to_pylist(), batch.column("text"), strict=True)
    )


def _split_digests(words: list[tuple[str, bytes]], split: list[int], bits: int) -> np.ndarray:
    """Digests of ``bits`` bits; a term whose digest is in ``split`` takes one of the next salt."""
    digests, salt, taken = word_digests(words) & np.int64((1 << bits) - 1), 0, np.array(split, np.int64)
    while len(again := np.flatnonzero(np.isin(digests, taken))):
        salt += 1
        digests[again] = word_digests([words[i] for i in again], salt) & np.int64((1 << bits) - 1)
    return digests


def count_terms(docs: DataFrame, split: list[int], bits: int) -> DataFrame:
    """``digest, group, n, docs``: occurrences and documents of each term in each group."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches):
            row = block.rows()
            keys, n = np.unique(np.array(block.keys, np.int64)[row] << 32 | block.ids, return_counts=True)
            in_row = np.unique(row << 32 | block.ids)
            in_group = np.array(block.keys, np.int64)[in_row >> 32] << 32 | in_row & 0xFFFFFFFF
            docs = np.bincount(np.searchsorted(keys, in_group), minlength=len(keys))
            digests = _split_digests(block.words, split, bits)
            columns = [digests[keys & 0xFFFFFFFF], keys >> 32, n, docs] if len(keys) else [np.zeros(0, np.int64)] * 4
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["digest", "group", "n", "docs"])

    parts = docs.mapInArrow(count, "digest long, group long, n long, docs long")
    return parts.groupBy("digest", "group").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def term_texts(docs: DataFrame, wanted: DigestFilter, split: list[int], bits: int) -> DataFrame:
    """``digest, term, last``: the smallest and the largest term of each digest that passes ``wanted``."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches):
            if block.words:
                digests = _split_digests(block.words, split, bits)
                kept = np.flatnonzero(wanted(digests))
                yield pa.RecordBatch.from_arrays([pa.array(digests[kept]), pa.array([block.words[i][1].decode() for i in kept], pa.string())], ["digest", "term"])

    return docs.mapInArrow(find, "digest long, term string").groupBy("digest").agg(F.min("term").alias("term"), F.max("term").alias("last"))


def _kept_terms(docs: DataFrame, least_docs: int, bits: int) -> tuple[DataFrame, DataFrame]:
    """``digest, counts`` of the terms that ``least_docs`` documents of their language use, and the text of each digest."""
    spark, split = docs.sparkSession, []
    while True:
        per_term = count_terms(docs, split, bits).groupBy("digest").agg(F.sum("docs").alias("docs"), F.collect_list(F.struct("group", "n")).alias("counts"))
        kept = write_table(per_term.where(F.col("docs") >= least_docs).drop("docs"), fresh_dir(spark, "kept-terms"))
        texts = term_texts(docs, digest_filter(kept, "digest"), split, bits).join(kept.select("digest"), "digest", "left_semi")
        texts = write_table(texts, fresh_dir(spark, "term-texts"))
        shared = [r["digest"] for r in texts.where("term != last").select("digest").toLocalIterator()]
        if not shared:
            return kept, texts.drop("last")
        split += shared


def _shares(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """``1 + floor(10**9 * (counts + 1) / totals)``, in three steps that fit 64 bits for totals below 9 * 10**15."""
    whole, rest = np.divmod(counts + 1, totals)
    for _ in range(3):
        more, rest = np.divmod(rest * 1000, totals)
        whole = whole * 1000 + more
    return whole + 1


def _distance(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // q


def _compare(kept: DataFrame, langs: list[list[int]], totals: dict[int, int], lang_totals: list[int]) -> DataFrame:
    """Distances of all kept terms: ``digest`` null for sums over pairs of groups, else for a term that marks group ``a``.

    Each step takes some thousand terms, with a column for each group of their language.
    """
    lang_of = {group: i for i, groups in enumerate(langs) for group in groups}

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = [np.zeros((len(groups), len(groups)), np.int64) for groups in langs]
        column = np.zeros(max(lang_of) + 1, np.int64)
        for groups in langs:
            column[groups] = np.arange(len(groups))
        lang_number = np.array([lang_of[g] for g in range(len(lang_of))])
        for batch in batches:
            counts = batch.column("counts")
            size = np.diff(counts.offsets.to_numpy())
            flat = counts.flatten()
            group, n = flat.field("group").to_numpy(), flat.field("n").to_numpy()
            row = np.repeat(np.arange(len(size)), size)
            lang = lang_number[group]
            for i, groups in enumerate(langs):
                here = lang == i
                rows, at = np.unique(row[here], return_inverse=True)
                if not len(rows):
                    continue
                table = np.zeros((len(rows), len(groups)), np.int64)
                table[at, column[group[here]]] = n[here]
                p = _shares(table, np.array([totals[g] for g in groups], np.int64))
                for a in range(len(groups)):
                    sums[i][a] += _distance(p[:, a : a + 1], p).sum(0)
                q = _shares(table.sum(1), np.int64(lang_totals[i]))[:, None]
                term, a = np.nonzero((table > 0) & (p > q))
                value = _distance(p, q)[term, a]
                digests = batch.column("digest").to_numpy()[rows[term]]
                marks = np.array(groups, np.int64)[a]
                yield pa.RecordBatch.from_arrays([pa.array(marks), pa.array(marks), pa.array(value), pa.array(digests)], ["a", "b", "value", "digest"])
        for groups, table in zip(langs, sums, strict=True):
            a, b = np.nonzero(table)
            g = np.array(groups, np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(g[a]), pa.array(g[b]), pa.array(table[a, b]), pa.nulls(len(a), pa.int64())], ["a", "b", "value", "digest"])

    return kept.mapInArrow(compare, "a long, b long, value long, digest long")


def source_divergence(docs: DataFrame, least_docs: int = 3, top: int = 200, digest_bits: int = 63) -> DataFrame:
    """Distances between the sources of each language, and the ``top`` terms that mark each source.

    ``docs`` needs ``text``, ``lang`` and ``source``; nulls in them count as empty
    text. ``pair`` rows hold the summed distance of a source from each other one;
    ``term`` rows the terms whose share is above that of the whole language. A
    language without terms still has its pairs, with a value of 0. Sums fit 64 bits
    up to two thousand million terms a language. The list of sources is held by the
    driver, since the result has a row for each pair of them.
    """
    spark = docs.sparkSession
    docs = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")])
    names = sorted((r["lang"], r["source"]) for r in docs.select("lang", "source").distinct().collect())
    groups = spark.createDataFrame([(i, *name) for i, name in enumerate(names)], "group long, lang string, source string")
    if not names:
        return groups.select("lang", "source", F.lit("").alias("part"), F.lit("").alias("item"), F.lit(0).cast("long").alias("value"), F.lit(0).alias("rank"))
    rows = docs.join(F.broadcast(groups), ["lang", "source"]).select("group", "lang", "text")
    kept, texts = _kept_terms(rows, least_docs, digest_bits)

    by_lang: dict[str, list[int]] = {}
    for i, (lang, _) in enumerate(names):
        by_lang.setdefault(lang, []).append(i)
    langs = list(by_lang.values())
    n = {r["group"]: r["n"] for r in kept.select(F.explode("counts").alias("c")).groupBy("c.group").agg(F.sum("c.n").alias("n")).collect()}
    first = groups.select("group", "lang")
    terms = dict(kept.select(F.col("counts")[0]["group"].alias("group")).join(F.broadcast(first), "group").groupBy("lang").count().collect())
    v = [terms.get(lang, 0) for lang in by_lang]
    totals = {g: n.get(g, 0) + v[i] for i, members in enumerate(langs) for g in members}
    lang_totals = [sum(n.get(g, 0) for g in members) + v[i] for i, members in enumerate(langs)]

    found = write_table(_compare(kept, langs, totals, lang_totals), fresh_dir(spark, "term-distances"))
    sums = found.where("digest IS NULL").groupBy(F.col("a").alias("group"), F.col("b").alias("other")).agg(F.sum("value").alias("value"))
    others = groups.select("lang", F.col("group").alias("other"), F.col("source").alias("item"))
    pairs = groups.join(others, "lang").where("group != other").join(sums, ["group", "other"], "left")
    by_value = [F.desc("value"), F.asc("item")]
    pairs = pairs.select("lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value"))
    pairs = pairs.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "source").orderBy(*by_value)))

    marks = found.where("digest IS NOT NULL").select(F.col("a").alias("group"), "value", "digest")
    # The strings decide between equal values, so all terms with the last value that can count get theirs.
    last = top_k_per_group(marks, ["group"], [F.desc("value"), F.asc("digest")], top, "digest").groupBy("group").agg(F.min("value").alias("last"))
    marks = marks.join(F.broadcast(last), "group").where(F.col("value") >= F.col("last")).join(texts, "digest")
    marks = top_k_per_group(marks.select("group", "value", F.col("term").alias("item")), ["group"], by_value, top, "item")
    marks = marks.join(F.broadcast(groups), "group").select("lang", "source", F.lit("term").alias("part"), "item", "value", "rank")
    return pairs.union(marks)


def audited_sources(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The source divergence of ``documents``."""
    return source_divergence(spark.read.parquet(f"{sf_dir}/documents.parquet"))
