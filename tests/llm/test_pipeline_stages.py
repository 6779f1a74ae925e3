"""Each stage of the corpus pipeline on an empty table and on columns whose names the operators use. The texts are made up for these tests."""

from __future__ import annotations

import re
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from ledgerframe.llm import secrets

EXTRA = ["score", "row_id", "n_bytes", "text_hash", "kept", "repeated", "secrets", "others", "place"]
SCHEMA = "doc_id long, lang string, text string, n_chars long, " + ", ".join(f"{c} int" for c in EXTRA)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Labels that call texts of short words good."""
    path = str(tmp_path_factory.mktemp("corpus"))
    spark.range(200).select(F.col("id").alias("doc_id"), (F.col("id") % 2).cast("int").alias("quality")).write.parquet(f"{path}/labels.parquet")
    return path


def texts(n):
    rng = np.random.default_rng(3)
    for i in range(n):
        yield " ".join(str(w) for w in rng.integers(0, 99 if i % 2 else 10**12, 80))


@pytest.mark.parametrize("name,stage", corpus_pipeline.STAGES, ids=[name for name, _ in corpus_pipeline.STAGES])
def test_stage_takes_empty_tables_and_any_column_names(spark, folder, name, stage):
    assert stage(spark, spark.createDataFrame([], SCHEMA), folder).isEmpty()
    rows = [(i, "en", text, len(text), *range(i, i + len(EXTRA))) for i, text in enumerate(texts(120))]
    rows += [(500, "en", rows[1][2], 7, *[9] * len(EXTRA)), (None, None, None, None, *[None] * len(EXTRA))]
    docs = spark.createDataFrame(rows, SCHEMA)
    kept = stage(spark, docs, folder)
    if name == "packing":
        assert {r["doc_id"] for r in kept.collect()} == {r[0] for r in rows}
        return
    assert kept.columns == docs.columns
    given = {r[0]: r for r in rows}
    found = [tuple(r) for r in kept.collect()]
    assert found and all(r[4:] == given[r[0]][4:] for r in found)
    if name == "quality classifier":
        assert sum(r[0] is not None and r[0] % 2 for r in found) > 50 > sum(r[0] is not None and not r[0] % 2 for r in found)


def test_repeated_passages_of_fifty_short_words_are_cut(spark):
    rng = np.random.default_rng(4)
    passage, *own = (" ".join(str(w) for w in rng.integers(10_000, 99_999, n)) for n in (51, 60, 60, 60))
    docs = spark.createDataFrame([(0, f"{own[0]}\n{passage}\n"), (1, f"{passage}\n{own[1]}"), (2, own[2])], "doc_id long, text string")
    kept = corpus_pipeline.remove_repeated_passages(spark, docs, "")
    assert {i: text.strip() for i, text in kept.collect()} == dict(enumerate(own))


def test_places_of_many_secrets_in_one_text(spark):
    # Made-up credentials.
    text = " ".join(f"é password = x{i:012d} AKIA{i:016d}" for i in range(4000))
    began = time.monotonic()
    found = secrets.find_secrets(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()["known_secrets"]
    want = [m.span() for m in re.finditer("password = x[0-9]+|AKIA[0-9]+", text)]
    known = {(s["start"], s["end"]) for s in found if s["kind"] in ("assign", "access")}
    assert known == set(want) and time.monotonic() - began < 60
