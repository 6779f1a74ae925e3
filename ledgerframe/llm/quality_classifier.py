"""Score texts for quality with boosted trees over document statistics."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerframe.llm.boosted_trees import BoostedTrees, fit_trees, no_trees

# The trees are fitted on the driver to at most this many labelled documents.
MAX_TRAINING_ROWS = 20_000
KEEP_SCORE = 0.7
# Shares of a text's bytes that fall into each of these classes are features.
BYTE_CLASSES = (
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b".,;:'\"()-", b"!", b"?", b"#*$%&<>", b"|", b"/\\@_=+~^[]{}`", b"\n", b" \t", bytes(range(128, 256)),
)
_CLASS_OF = np.zeros((256, len(BYTE_CLASSES)))
for _k, _members in enumerate(BYTE_CLASSES):
    _CLASS_OF[list(_members), _k] = 1


def document_statistics(text: str) -> list[float]:
    """What the trees see of a text: its size, its characters, and how often words and lines repeat."""
    data = np.frombuffer(text.encode(), np.uint8)
    words, lines = text.split(), text.split("\n")
    n = max(1, len(words))
    pairs = set(zip(words, words[1:], strict=False))
    return [
        np.log1p(len(words)),
        len(text) / n,
        len(set(words)) / n,
        len(pairs) / n,
        len(set(lines)) / len(lines),
        np.log1p(len(text) / len(lines)),
        max(map(len, words), default=0),
        *(np.bincount(data, minlength=256) @ _CLASS_OF / max(1, len(data))),
    ]


def _statistics(texts: list[str | None]) -> np.ndarray:
    return np.array([document_statistics(text or "") for text in texts]).reshape(len(texts), 7 + len(BYTE_CLASSES))


def train_classifier(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> BoostedTrees:
    """Fit the trees to ``labels`` (doc_id, quality 0 or 1) of ``docs`` (doc_id, text).

    At most ``max_rows`` labels are used, chosen by a hash of doc_id. Null
    labels and ids are left out. Without labels every text scores one half.
    """
    usable = labels.where("doc_id IS NOT NULL AND quality IN (0, 1)").select("doc_id", "quality")
    sample = usable.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = _statistics(batch.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays([batch.column("quality").cast(pa.float64()), pa.array(list(rows), pa.list_(pa.float64()))], ["quality", "x"])

    # The sample's size is bounded, so it goes to the documents and no text is shuffled.
    found = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("text", "quality")
    table = found.mapInArrow(features, "quality double, x array<double>").toArrow()
    if not len(table):
        return no_trees()
    x = table["x"].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(len(table), -1)
    order = np.lexsort(x.T)  # the same trees, whatever order the rows come in
    return fit_trees(x[order], table["quality"].to_numpy()[order])


def score_documents(docs: DataFrame, model: BoostedTrees) -> DataFrame:
    """``docs`` with one more column ``score``, the probability that ``text`` is of good quality.

    Null texts are scored as empty ones. Every row and column is kept; a column
    named score is replaced.
    """
    docs = docs.drop("score")

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = model.predict(_statistics(batch.column("text").to_pylist()))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores)], [*batch.schema.names, "score"])

    return docs.mapInArrow(scored, T.StructType([*docs.schema.fields, T.StructField("score", T.DoubleType())]))


def held_out() -> Column:
    """Whether a document's labels are kept for tests: a quarter of the documents, by a checksum of doc_id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def trained_on(spark: SparkSession, docs: DataFrame, data_dir: str) -> BoostedTrees:
    """The trees fitted to the labels that aren't held out."""
    return train_classifier(docs, spark.read.parquet(f"{data_dir}/labels.parquet").where(~held_out()))


def scored_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality score of every document, and whether it is high enough to keep the document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    scored = score_documents(docs, trained_on(spark, docs, data_dir))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= KEEP_SCORE).cast("int").alias("predicted"))
