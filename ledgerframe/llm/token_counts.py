"""Token counts of whole texts, without making their ids.

A token of this tokenizer never reaches over the start of a word or over a line
break, so a text's count is the sum of the counts of its pre-tokens: words with
the spaces before them. Texts repeat their words, so each distinct pre-token is
counted once for the whole table. The counts of the most frequent ones, a fixed
number, are sent to all tasks; the other pre-tokens of each document meet theirs
in a join.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerframe.llm.word_blocks import word_blocks
from ledgerframe.plans.storage import fresh_dir, write_table

# Pre-tokens of up to 64 characters whose counts every task holds: about 20 MB in a Python worker.
COMMON = 1 << 17
_PRE_TOKEN = re.compile(" *[^ \n]+| +|\n")
# The tokenizer takes this character and a space for the same.
_SPACE_MARK = "▁"


def pre_tokens(text: str) -> list[str]:
    """The text's pre-tokens; the tokenizer puts a space before a text that isn't empty."""
    return _PRE_TOKEN.findall(" " + text.replace(_SPACE_MARK, " ")) if text else []


@lru_cache(2)
def _processor(path: str):
    from sentencepiece import SentencePieceProcessor

    return SentencePieceProcessor(model_file=path)


def piece_counts(texts: list[str], path: str) -> np.ndarray:
    """The number of pieces of each pre-token, wherever in a text it stands."""
    processor = _processor(path)
    # A line break keeps off the space that the tokenizer would put before the pre-token.
    before = len(processor.encode("\n"))
    return np.array([len(ids) - before for ids in processor.encode(["\n" + t for t in texts], num_threads=1)], np.int64)


def _row_blocks(batches: Iterator[pa.RecordBatch]):
    return word_blocks((i, "", pre_tokens(text.as_py() or "")) for batch in batches for i, text in enumerate(batch.column("text")))


def distinct_pre_tokens(docs: DataFrame, path: str) -> DataFrame:
    """``pre_token, n, pieces`` of each distinct pre-token of the texts: how often it stands there, and its piece count."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _row_blocks(batches):
            n = np.bincount(block.ids, minlength=len(block.words))
            yield pa.RecordBatch.from_arrays([pa.array([w for _, w in block.words], pa.string()), pa.array(n)], ["pre_token", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pieces = piece_counts(batch.column("pre_token").to_pylist(), path)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(pieces)], ["pre_token", "n", "pieces"])

    found = docs.select("text").mapInArrow(find, "pre_token string, n long").groupBy("pre_token").agg(F.sum("n").alias("n"))
    return found.mapInArrow(count, "pre_token string, n long, pieces long")


def _known_and_rest(docs: DataFrame, common: dict[str, int]) -> DataFrame:
    """Each row with ``known``, the pieces of its common pre-tokens, and ``rest``, the frequencies of its others."""
    fields = docs.drop("text").schema
    schema = f"{', '.join(f'`{f.name}` {f.dataType.simpleString()}' for f in fields)}, known long, rest array<struct<pre_token string, times long>>"

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place = 0
            for block in _row_blocks([batch]):
                pieces = np.array([common.get(w, -1) for _, w in block.words], np.int64)
                row, each = block.rows(), pieces[block.ids]
                known = np.bincount(row, np.maximum(each, 0), len(block.keys)).astype(np.int64)
                rare, times = np.unique((row << 32 | block.ids)[each < 0], return_counts=True)
                words = [block.words[i][1] for i in (rare & 0xFFFFFFFF).tolist()]
                ends = np.searchsorted(rare >> 32, np.arange(len(block.keys) + 1)).astype(np.int32)
                rest = pa.ListArray.from_arrays(ends, pa.StructArray.from_arrays([pa.array(words, pa.string()), pa.array(times)], ["pre_token", "times"]))
                part = batch.slice(place, len(block.keys)).drop_columns("text")
                place += len(block.keys)
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(known), rest], [*part.schema.names, "known", "rest"])

    return docs.mapInArrow(split, schema)


def count_tokens(docs: DataFrame, path: str, common: int = COMMON) -> DataFrame:
    """``doc_id, n_bytes, n_tokens`` of each row of ``docs``, whose columns ``doc_id`` and ``text`` are used.

    A null text counts as empty and has no tokens. Rows with a null or repeated
    ``doc_id`` each keep a row of their own. ``path`` names a sentencepiece model of
    the BPE kind whose pieces have spaces only at their start.
    """
    spark = docs.sparkSession
    pieces = write_table(distinct_pre_tokens(docs, path), fresh_dir(spark, "pre-tokens"))
    short = pieces.where(F.length("pre_token") <= 64)
    known = {r["pre_token"]: r["pieces"] for r in short.orderBy(F.desc("n"), "pre_token").limit(common).select("pre_token", "pieces").toLocalIterator()}
    rows = docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "text")
    split = write_table(_known_and_rest(rows, known).withColumn("row_id", F.monotonically_increasing_id()), fresh_dir(spark, "token-counts"))
    rest = split.select("row_id", F.explode("rest").alias("r")).select("row_id", "r.*").join(pieces.select("pre_token", "pieces"), "pre_token")
    sums = rest.groupBy("row_id").agg(F.sum(F.col("times") * F.col("pieces")).alias("more"))
    return split.join(sums, "row_id", "left").select("doc_id", "n_bytes", (F.col("known") + F.coalesce("more", F.lit(0))).alias("n_tokens"))


def counted_documents(spark: SparkSession, sf_dir: str, limit: int = 4096) -> DataFrame:
    """Bytes and tokens of each document, and whether it has more than ``limit`` tokens."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    counted = count_tokens(spark.read.parquet(f"{sf_dir}/documents.parquet"), path)
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
