"""Prepare a corpus for training: keep good documents, drop near copies and repeated passages, hide secrets, pack sequences.

Each stage takes the documents that the stage before it kept, written as
Parquet and read again, and its decisions take effect. All but the last return
the columns of ``documents``; the last returns the packed pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerframe.llm import packing, quality_classifier, repeated_windows, secrets, similar_documents
from ledgerframe.plans.storage import fresh_dir, write_table

# The length of some fifty short words. Shorter repeats are mostly phrases and not passages.
PASSAGE_BYTES = 250


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects. An empty table stays empty; without labels nothing is rejected."""
    model = quality_classifier.trained_on(spark, docs, sf_dir)
    if not model.trained:
        return docs
    scored = quality_classifier.score_documents(_packed(docs), model)
    return _unpacked(docs, scored.where(F.col("score") >= quality_classifier.KEEP_SCORE))


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of similar documents keep one row with the smallest id, or one without an id if none has any."""
    rows = similar_documents.numbered_rows(_packed(docs))
    first = similar_documents.group_rows(rows).where("doc_id <=> component_id").groupBy("group_id").agg(F.min("row_id").alias("row_id"))
    return _unpacked(docs, rows.join(first, "row_id", "left_semi"))


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of ``PASSAGE_BYTES`` or more that stand more than once in the corpus out of the texts."""
    return _with_new_length(_unpacked(docs, repeated_windows.kept_text(repeated_windows.without_repeats(_packed(docs), PASSAGE_BYTES))))


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets by a mark."""
    return _with_new_length(_unpacked(docs, secrets.hide_secrets(_packed(docs))))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents' tokens into sequences for training."""
    return packing.pack_corpus(docs)


def _packed(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and all other columns as one, so that their names can't clash with those of an operator."""
    others = [F.col(f"`{c}`") for c in docs.columns if c not in ("doc_id", "text")]
    return docs.select("doc_id", "text", *([F.struct(*others).alias("others")] if others else []))


def _unpacked(docs: DataFrame, changed: DataFrame) -> DataFrame:
    """The columns of ``docs`` from rows of ``_packed`` that an operator returned."""
    return changed.select(*[F.col(c) if c in ("doc_id", "text") else F.col("others").getField(c).alias(c) for c in docs.columns])


def _with_new_length(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_chars``, if there is such a column, counted anew."""
    return docs.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else docs


STAGES = [
    ("quality classifier", keep_good_documents),
    ("n-gram Jaccard join", keep_one_of_similar),
    ("suffix-array dedup", remove_repeated_passages),
    ("secret scans", hide_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` of the folder ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), fresh_dir(spark, name.replace(" ", "-")))
    return docs
