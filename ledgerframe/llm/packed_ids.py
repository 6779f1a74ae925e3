"""Token ids of documents in bit-packed binary files.

Each file is one shard that can be read alone. Little-endian throughout:

- nine 64-bit integers: the magic number, the bits of an id, the ids of a
  block, the shard's number, and the counts of documents, ids, blocks, packed
  bytes and documents without a doc_id, which stand first;
- ``doc_ids`` (int64, 0 where there is none) and ``ends`` (uint64): each document's id, and the ids up to its end;
- ``offsets`` (uint64): the byte where each block begins in the packed part;
- the packed part: blocks of ids, each id in just the bits that the
  vocabulary needs, lowest bit first, each block filled up to a whole byte.

An id's block and bit follow from its position, so any range of ids is read
without what stands before it. One line break ends the file.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerframe.llm.encoding import encode_batches
from ledgerframe.plans.numbering import running_offsets
from ledgerframe.plans.storage import checkpoint, fresh_dir

MAGIC = 0x5344495044454B51
HEAD_BYTES = 72
BLOCK_IDS = 8192
# A shard is closed once it holds this many ids: 8 MB at 16 bits.
SHARD_IDS = 1 << 22


def pack_bits(ids: np.ndarray, bits: int) -> bytes:
    """``ids`` in ``bits`` bits each, lowest bit first, filled up to a whole byte."""
    if bits in (8, 16, 32):  # whole bytes, laid out alike
        return ids.astype(f"<u{bits // 8}").tobytes()
    single = (ids[:, None] >> np.arange(bits, dtype=np.uint32)) & 1
    return np.packbits(single.astype(np.uint8), bitorder="little").tobytes()


def unpack_bits(data: np.ndarray, n: int, bits: int) -> np.ndarray:
    """The ``n`` ids that ``pack_bits`` put into ``data`` (bytes)."""
    if bits in (8, 16, 32):
        return data[: n * bits // 8].view(f"<u{bits // 8}").astype(np.uint32)
    single = np.unpackbits(data, count=n * bits, bitorder="little").reshape(n, bits)
    return (single.astype(np.uint32) << np.arange(bits, dtype=np.uint32)).sum(1, dtype=np.uint32)


def build_shard(number: int, doc_ids: list[int | None], ids: list[np.ndarray], bits: int) -> bytes:
    """One file's bytes for the documents and their ids; documents without a doc_id come first."""
    flat = np.concatenate(ids)
    blocks = [pack_bits(flat[i : i + BLOCK_IDS], bits) for i in range(0, len(flat), BLOCK_IDS)]
    sizes = np.array([len(b) for b in blocks], "<u8")
    ends = np.cumsum([len(x) for x in ids]).astype("<u8")
    head = np.array([MAGIC, bits, BLOCK_IDS, number, len(doc_ids), len(flat), len(blocks), sizes.sum(), doc_ids.count(None)], "<i8")
    return b"".join([head.tobytes(), np.array([d or 0 for d in doc_ids], "<i8").tobytes(), ends.tobytes(), (np.cumsum(sizes) - sizes).astype("<u8").tobytes(), *blocks])


class Shard:
    """A shard's bytes, or a memory map of its file, opened for reading."""

    def __init__(self, data):
        raw = np.frombuffer(data, np.uint8)
        magic, self.bits, self.block_ids, self.number, docs, self.n_ids, blocks, size, self.unnamed = raw[:HEAD_BYTES].view("<i8").tolist()
        if magic != MAGIC:
            raise ValueError("not a file of packed token ids")
        ends, offsets, packed = HEAD_BYTES + 8 * docs, HEAD_BYTES + 16 * docs, HEAD_BYTES + 16 * docs + 8 * blocks
        self.doc_ids = raw[HEAD_BYTES:ends].view("<i8")
        self.ends = raw[ends:offsets].view("<u8").astype(np.int64)
        self.starts = np.append(0, self.ends)[:-1]
        self.offsets = raw[offsets:packed].view("<u8").astype(np.int64)
        self.packed = raw[packed : packed + size]

    def ids(self, start: int, stop: int) -> np.ndarray:
        """The ids at positions ``start`` to ``stop`` of the shard; only their blocks are unpacked."""
        first, last = start // self.block_ids, -(-stop // self.block_ids)
        found = [
            unpack_bits(self.packed[self.offsets[b] :], min(self.block_ids, self.n_ids - b * self.block_ids), self.bits)
            for b in range(first, last)
        ]
        skip = first * self.block_ids
        return np.concatenate(found or [np.zeros(0, np.uint32)])[start - skip : stop - skip]


def write_packed_ids(docs: DataFrame, path: str, tokenizer_file: str, end_id: int, vocabulary: int) -> None:
    """Encode every text of ``docs`` (doc_id, text) and write the shards under ``path`` in ascending doc_id order.

    A null text counts as empty; each document ends with ``end_id``. Rows that
    repeat a doc_id are each written; rows without one come before all others.
    Other columns are ignored. An empty table gives no shard.
    """
    bits = max(1, (vocabulary - 1).bit_length())

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, made = TaskContext.get().partitionId(), 0
        doc_ids, ids, held = [], [], 0

        def close() -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict({"shard": pa.array([build_shard((part << 31) + made, doc_ids, ids, bits)], pa.binary())})

        for doc_id, own in encode_batches(batches, tokenizer_file, end_id):
            doc_ids.append(doc_id)
            ids.append(own)
            held += len(own)
            if held >= SHARD_IDS:
                yield close()
                doc_ids, ids, held, made = [], [], 0, made + 1
        if doc_ids:
            yield close()

    # The row's number lets a doc_id that many rows repeat fill several tasks.
    numbered = docs.select("doc_id", "text", F.monotonically_increasing_id().alias("row"))
    ordered = numbered.repartitionByRange("doc_id", "row").sortWithinPartitions("doc_id", "row").select("doc_id", "text")
    # The text writer puts a string's bytes into the file as they are.
    rows = ordered.mapInArrow(shards, "shard binary").select(F.col("shard").cast("string"))
    rows.write.option("maxRecordsPerFile", 1).text(path)


def read_packed_ids(spark: SparkSession, path: str) -> DataFrame:
    """Per document of the shards under ``path``: doc_id, the ids of all documents before it, its ids' count and crc32."""

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                shard = Shard(content.as_buffer())
                ids = shard.ids(0, shard.n_ids)
                sums = [zlib.crc32(ids[a:b]) for a, b in zip(shard.starts, shard.ends, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.full(len(sums), shard.number)),
                        pa.array(shard.doc_ids, mask=np.arange(len(sums)) < shard.unnamed),
                        pa.array(shard.starts),
                        pa.array(shard.ends - shard.starts),
                        pa.array(sums, pa.int64()),
                    ],
                    ["shard", "doc_id", "within", "n_tokens", "ids_crc32"],
                )

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.txt").load(path).select("content")
    found = checkpoint(files.mapInArrow(documents, "shard long, doc_id long, within long, n_tokens long, ids_crc32 long"))
    before = running_offsets(found.groupBy("shard").agg(F.sum("n_tokens").alias("n")), "shard", "n", "before")
    return found.join(before.select("shard", "before"), "shard").select(
        "doc_id", (F.col("before") + F.col("within")).alias("start"), "n_tokens", "ids_crc32"
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the token ids of all documents to packed files and list what the files hold."""
    path = fresh_dir(spark, "packed-ids")
    write_packed_ids(
        spark.read.parquet(f"{data_dir}/documents.parquet"),
        path,
        os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"),
        end_id=2,
        vocabulary=49_408,
    )
    return read_packed_ids(spark, path)
