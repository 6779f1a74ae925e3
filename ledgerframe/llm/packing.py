"""Pack documents into training sequences of bounded length with little padding.

A document longer than a sequence fills whole sequences; its remainder, and
every shorter document, is one piece. The pieces' length histogram goes
through cutting-stock patterns (``cutting_stock``), and the pieces, ranked
within their size class, take the places that the patterns give the class.
Only the histogram, whose size is bounded, reaches the driver.
"""

from __future__ import annotations

import os
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerframe.llm.cutting_stock import whole_patterns
from ledgerframe.llm.encoding import encode_batches
from ledgerframe.plans.storage import fresh_dir, write_table

SEQUENCE_TOKENS = 2048
# Lengths are rounded up to a multiple of this for the patterns; smaller gives less padding and a larger program.
CLASS_TOKENS = 8

PIECES = "doc_id long, start long, length long, doc_tokens long, ids_crc32 long, ids array<int>, size int, part int, place long"


def cut_pieces(docs: DataFrame, tokenizer_file: str, end_id: int, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """The pieces of each document with their ids; ``place`` numbers the pieces of a size class within each part."""

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, seen = TaskContext.get().partitionId(), Counter()
        names = [field.split()[0] for field in PIECES.split(", ")]
        rows, held = [], 0
        for doc_id, ids in encode_batches(batches, tokenizer_file, end_id):
            for start in range(0, len(ids), capacity):
                own = ids[start : start + capacity]
                size = -(-len(own) // CLASS_TOKENS)
                rows.append((doc_id, start, len(own), len(ids), zlib.crc32(own), own.view("<i4"), size, part, seen[size]))
                seen[size] += 1
                held += len(own)
            if held > 1 << 20:
                yield pa.RecordBatch.from_pydict(dict(zip(names, zip(*rows), strict=True)), schema=schema)
                rows, held = [], 0
        if rows:
            yield pa.RecordBatch.from_pydict(dict(zip(names, zip(*rows), strict=True)), schema=schema)

    kinds = {"long": pa.int64(), "int": pa.int32(), "array<int>": pa.list_(pa.int32())}
    schema = pa.schema([(name, kinds[kind]) for name, kind in (field.split() for field in PIECES.split(", "))])
    return docs.select("doc_id", "text").mapInArrow(pieces, PIECES)


def seat_tables(histogram: dict[int, int], capacity: int) -> dict[int, np.ndarray]:
    """For each size class, columns: first rank, pattern's first sequence, pieces of the class in a sequence."""
    first, sequence, seats = Counter(), 0, {}
    for pattern, times in whole_patterns(histogram, capacity):
        for size, n in pattern.items():
            seats.setdefault(size, []).append((first[size], sequence, n))
            first[size] += n * times
        sequence += times
    return {size: np.array(rows, np.int64).T for size, rows in seats.items()}


def pack_documents(docs: DataFrame, tokenizer_file: str, end_id: int, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pieces of ``docs`` (doc_id, text) with their place: sequence_id, and offset within the sequence.

    Per piece: doc_id, start (its document's ids before it), length, ids,
    ids_crc32 and doc_tokens. A null text is empty and packs its end id alone.
    Rows with equal or null doc_id are documents of their own. An empty table
    gives no piece. Other columns are ignored.
    """
    spark = docs.sparkSession
    pieces = write_table(cut_pieces(docs, tokenizer_file, end_id, capacity), fresh_dir(spark, "pieces"))
    counts = pieces.groupBy("size", "part").agg(F.count("*").alias("n"))
    histogram = {r["size"]: r["n"] for r in counts.groupBy("size").agg(F.sum("n").alias("n")).collect()}
    seats = seat_tables(histogram, capacity // CLASS_TOKENS)

    def take_seats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size, rank = (batch.column(name).to_numpy() for name in ("size", "rank"))
            sequence = np.zeros(len(size), np.int64)
            for s in np.unique(size).tolist():
                own, (first, begin, n) = size == s, seats[s]
                k = np.searchsorted(first, rank[own], "right") - 1
                sequence[own] = begin[k] + (rank[own] - first[k]) // n[k]
            yield pa.RecordBatch.from_arrays([batch.column("part"), batch.column("size"), batch.column("place"), pa.array(sequence)], ["part", "size", "place", "sequence_id"])

    earlier = Window.partitionBy("size").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
    ranked = pieces.select("size", "part", "place").join(before, ["size", "part"])
    ranked = ranked.select("part", "size", "place", (F.col("before") + F.col("place")).alias("rank"))
    seated = ranked.mapInArrow(take_seats, "part int, size int, place long, sequence_id long")
    # Offsets are worked out on narrow rows, so that the ids move once, in the last join.
    key = ["part", "size", "place"]
    ahead = Window.partitionBy("sequence_id").orderBy(F.desc("size"), "part", "place").rowsBetween(Window.unboundedPreceding, -1)
    offset = F.coalesce(F.sum("length").over(ahead), F.lit(0)).alias("offset")
    placed = pieces.select(*key, "length").join(seated, key).select(*key, "sequence_id", offset)
    return pieces.join(placed, key).select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "ids")


def sequences(pieces: DataFrame) -> DataFrame:
    """The token ids of each sequence of ``pack_documents``, ready for training: sequence_id, ids."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return pieces.groupBy("sequence_id").agg(F.flatten(F.transform(parts, lambda x: x["ids"])).alias("ids"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in the sequences of 2048 tokens."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return pack_corpus(docs).drop("ids")


def pack_corpus(docs: DataFrame) -> DataFrame:
    """``pack_documents`` with the byte-level tokenizer of ``TOKENIZER_DIR`` and end id 1."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), end_id=1)
