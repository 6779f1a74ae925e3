"""Find and remove byte strings of a given length that stand more than once in a collection of texts.

The windows of ``width`` bytes are ordered by most-significant-digit radix
passes that go no deeper than ``width``; groups still equal at that depth are
the repeated windows. What is alone in its group after a pass is dropped.

The first digit is the same for long runs of neighbouring windows, so that the
first passes move one row for a run: it is the window's anchor, the piece of
a quarter of its length inside it with the least hash. Runs whose whole content recurs
are settled there. Only runs that share an anchor but differ around it go on,
one of each content, to passes over single windows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerframe.llm.hashing import mix, running_hash, span_hash
from ledgerframe.plans.storage import checkpoint, fresh_dir, write_table

WIDTH = 400
# Later digits are hashes of so many bytes.
DIGIT_BYTES = 50
# Longer texts are read in sections of so many windows.
SECTION = 1 << 22
# Runs sorted together in one task.
RUNS_AT_ONCE = 4000
RUNS = "text_hash long, n_bytes long, doc_id long, start long, windows long, lead long, anchor long, content long, copies long"
TEXT = ["text_hash", "n_bytes"]


def _sliding_minimum(x: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` neighbouring values."""
    reach = 1
    while 2 * reach <= width:
        x = np.minimum(x[:-reach], x[reach:])
        reach *= 2
    return np.minimum(x[: len(x) - (width - reach)], x[width - reach :]) if reach < width else x


def anchored_runs(data: np.ndarray, width: int = WIDTH) -> list[np.ndarray]:
    """Runs of windows of ``data`` (bytes) with one anchor: first window, number of windows, bytes from there to the anchor, hashes of anchor and whole run."""
    runs, anchor = [], max(1, width // 4)
    for begin in range(0, len(data) - width + 1, SECTION):
        own = data[begin : begin + SECTION + width - 1]
        sums, at = running_hash(own), np.arange(len(own) - anchor + 1)
        pieces = span_hash(sums, at, at + anchor)
        # The position in the low bits makes the leftmost of equal pieces the anchor, and tells where it stands.
        low = np.uint64((1 << 23) - 1)
        least = _sliding_minimum((pieces & ~low) | at.astype(np.uint64), width - anchor + 1)
        first = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]]))
        end = np.append(first[1:], len(least))
        anchors = (least[first] & low).astype(np.int64)
        whole = span_hash(sums, first, end - 1 + width)
        runs.append(np.stack([first + begin, end - first, anchors - first, pieces[anchors].view(np.int64), whole.view(np.int64)]))
    return list(np.concatenate(runs, 1)) if runs else [np.zeros(0, np.int64)] * 5


def joined_spans(start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The union of spans, as sorted spans that don't touch."""
    order = np.argsort(start, kind="stable")
    start, end = start[order], np.maximum.accumulate(end[order])
    new = np.concatenate([[True], start[1:] > end[:-1]]) if len(start) else np.zeros(0, bool)
    return start[new], end[np.append(new[1:], True)] if len(start) else end


def _runs_of_texts(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """Rows of RUNS. Runs that recur within a text come once, with their number; their windows also come as settled rows without anchor."""
    names = [field.split()[0] for field in RUNS.split(", ")]
    for batch in batches:
        for text_hash, n_bytes, doc_id, text in zip(*(batch.column(c).to_pylist() for c in (*TEXT, "doc_id", "text")), strict=True):
            start, windows, lead, anchor, content = anchored_runs(np.frombuffer(text, np.uint8), width)
            _, first, inverse, copies = np.unique(content, return_index=True, return_inverse=True, return_counts=True)
            again = copies[inverse] > 1
            a, b = joined_spans(start[again], (start + windows)[again])
            none = [None] * len(a)
            columns = [*(x[first] for x in (start, windows, lead, anchor, content)), copies]
            settled = [a, b - a, none, none, none, none]
            values = [pa.concat_arrays([pa.array(x, pa.int64()), pa.array(y, pa.int64())]) for x, y in zip(columns, settled, strict=True)]
            same = [pa.array([v] * len(values[0]), pa.int64()) for v in (text_hash, n_bytes, doc_id)]
            yield pa.RecordBatch.from_arrays([*same, *values], names)


def equal_windows(texts: list[bytes], anchor: np.ndarray, lead: np.ndarray, width: int = WIDTH) -> list[np.ndarray]:
    """For each text, which of its windows of ``width`` bytes stand elsewhere among the texts.

    Windows are only equal if the text's ``anchor`` is the same and as far from
    the window; ``lead`` is the distance from the text's first window.
    """
    data = np.frombuffer(b"".join(texts), np.uint8)
    sums = running_hash(data)
    sizes = np.array([len(t) for t in texts])
    windows = sizes - width + 1
    text = np.repeat(np.arange(len(texts)), windows)
    within = np.arange(len(text)) - np.repeat(np.cumsum(windows) - windows, windows)
    place = np.repeat(np.cumsum(sizes) - sizes, windows) + within
    group = mix(anchor[text].view(np.uint64) + mix((lead[text] - within).view(np.uint64)))
    left = np.arange(len(text))
    for depth in range(0, width + 1, DIGIT_BYTES):
        order = np.argsort(group, kind="stable")
        left, group = left[order], group[order]
        new = np.concatenate([[True], group[1:] != group[:-1], [True]])
        shared = ~(new[:-1] & new[1:])
        left, number = left[shared], np.cumsum(new[:-1])[shared].astype(np.uint64)
        if depth < width:
            begin = place[left] + depth
            group = mix(span_hash(sums, begin, np.minimum(begin + DIGIT_BYTES, place[left] + width)) + mix(number))
    repeated = np.zeros(len(text), bool)
    repeated[left] = True
    return np.split(repeated, np.cumsum(windows)[:-1])


def _compare_runs(table: pa.Table, width: int) -> pa.Table:
    """Where windows repeat among runs that share anchors."""
    found = equal_windows(table["bytes"].to_pylist(), *(table[c].to_numpy() for c in ("anchor", "lead")), width)
    rows = [joined_spans(at := np.flatnonzero(x) + s, at + 1) for x, s in zip(found, table["start"].to_pylist(), strict=True)]
    of = pa.array(np.repeat(np.arange(len(rows)), [len(a) for a, _ in rows]))
    start, end = (np.concatenate([r[k] for r in rows]).astype(np.int64) for k in (0, 1))
    return pa.table({**{c: table[c].take(of) for c in TEXT}, "start": start, "windows": end - start})


def _single_windows(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """Each window of each run with its hash, for runs of an anchor too frequent to compare in one task."""
    for batch in batches:
        for text_hash, n_bytes, start, data in zip(*(batch.column(c).to_pylist() for c in (*TEXT, "start", "bytes")), strict=True):
            at = np.arange(len(data) - width + 1)
            windows = span_hash(running_hash(np.frombuffer(data, np.uint8)), at, at + width).view(np.int64)
            columns = [np.full(len(at), text_hash), np.full(len(at), n_bytes), start + at, windows]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], [*TEXT, "start", "window"])


def _covered_bytes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes under each text's repeated windows, as spans that don't touch."""
    kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    for batch in batches:
        spans = []
        for found in batch.column("found"):
            start, end = (found.values.field(k).to_numpy() for k in (0, 1))
            spans.append([{"start": a, "end": b} for a, b in zip(*(x.tolist() for x in joined_spans(start, end)), strict=True)])
        yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in TEXT), pa.array(spans, kind)], [*TEXT, "repeated"])


def repeated_spans(texts: DataFrame, most_together: int = 5 * RUNS_AT_ONCE, *, width: int = WIDTH) -> DataFrame:
    """For each text with repeated windows: text_hash, n_bytes and ``repeated``, the spans of bytes to remove.

    ``texts`` has text_hash, n_bytes, doc_id and text (binary). Equal texts share a row.
    Anchors with more than ``most_together`` different runs are settled by counting single windows.
    """
    spark = texts.sparkSession
    long_enough = texts.where(F.col("n_bytes") >= width)
    runs = write_table(long_enough.mapInArrow(lambda b: _runs_of_texts(b, width), RUNS), fresh_dir(spark, "runs"))
    place = [*TEXT, "start", "windows"]

    keyed = runs.where("anchor IS NOT NULL")
    shared = keyed.groupBy("anchor").agg(F.sum("copies").alias("n"), (F.min("content") != F.max("content")).alias("differ")).where("n > 1")
    met = write_table(keyed.join(shared.drop("n"), "anchor"), fresh_dir(spark, "shared-runs"))
    one = F.min(F.struct("doc_id", *place, "lead")).alias("one")
    contents = met.groupBy("anchor", "content").agg(F.sum("copies").alias("n"), F.first("differ").alias("differ"), one)
    contents = checkpoint(contents)
    whole = met.join(contents.where("n > 1").select("anchor", "content"), ["anchor", "content"]).select(place)

    differing = contents.where("differ").select("anchor", "one.*")
    of_anchor = differing.groupBy("anchor").agg((F.count("*") > most_together).alias("frequent"))
    by_text = differing.join(of_anchor, "anchor").groupBy(*TEXT, "doc_id").agg(F.collect_list(F.struct("anchor", "start", "windows", "lead", "frequent")).alias("runs"))
    content = F.transform("runs", lambda r: F.struct(r.alias("run"), F.substring("text", r["start"] + 1, r["windows"] + width - 1).alias("bytes")))
    pieces = long_enough.join(by_text, [*TEXT, "doc_id"]).select(*TEXT, F.explode(content).alias("r")).select(*TEXT, "r.run.*", "r.bytes")
    pieces = write_table(pieces, fresh_dir(spark, "differing-runs"))
    tasks = F.lit(pieces.count() // RUNS_AT_ONCE + 1)
    spans = f"{RUNS.split(', doc_id')[0]}, start long, windows long"
    compared = pieces.where("NOT frequent").groupBy(F.pmod("anchor", tasks).alias("task")).applyInArrow(lambda t: _compare_runs(t, width), spans)
    single = pieces.where("frequent").mapInArrow(lambda b: _single_windows(b, width), f"{RUNS.split(', doc_id')[0]}, start long, window long")
    again = single.groupBy("window").count().where("count > 1")
    counted = single.join(again, "window").select(*TEXT, "start", F.lit(1).cast("long").alias("windows"))

    # Copies of a text have the same spans, and any number of them must fit in one row.
    found = runs.where("anchor IS NULL").select(place).union(whole).union(compared).union(counted).distinct()
    covered = F.struct("start", (F.col("start") + F.col("windows") - 1 + width).alias("end"))
    return found.groupBy(*TEXT).agg(F.collect_list(covered).alias("found")).mapInArrow(
        _covered_bytes, f"{RUNS.split(', doc_id')[0]}, repeated array<struct<start:long,end:long>>"
    )


def without_repeats(docs: DataFrame, width: int = WIDTH) -> DataFrame:
    """``docs`` (doc_id, text) with two more columns: ``repeated``, the spans of bytes removed, and ``kept``, the bytes left.

    A byte is removed if some string of ``width`` bytes over it also begins
    anywhere else, in the same text or another row's. Matches never cross texts. Null and
    short texts stay whole (null: empty). Every row is kept, and equal rows count as
    copies of each other. Other columns are kept; those of the names used here are replaced.
    """
    text = F.coalesce("text", F.lit("")).cast("binary")
    keyed = docs.withColumns({"text_hash": F.xxhash64(text), "n_bytes": F.octet_length(text).cast("long")})
    spans = repeated_spans(keyed.select(*TEXT, F.coalesce(F.col("doc_id").cast("long"), F.lit(0)).alias("doc_id"), text.alias("text")), width=width)

    def cut(state: Column, s: Column) -> Column:
        return F.struct(s["end"].alias("at"), F.concat(state["out"], F.substring(text, (state["at"] + 1).cast("int"), (s["start"] - state["at"]).cast("int"))).alias("out"))

    start = F.struct(F.lit(0).cast("long").alias("at"), F.lit(b"").alias("out"))
    rest = F.aggregate("repeated", start, cut, lambda s: F.concat(s["out"], F.substring(text, (s["at"] + 1).cast("int"), F.octet_length(text))))
    joined = keyed.drop("repeated").join(spans, TEXT, "left")
    return joined.withColumn("kept", F.when(F.col("repeated").isNull(), text).otherwise(rest)).drop(*TEXT)


def kept_text(found: DataFrame) -> DataFrame:
    """The rows of ``without_repeats`` with what is left as their ``text``.

    A character that a removed span cuts in two goes as well. Texts that lose nothing, null ones too, are unchanged.
    """
    rest = F.replace(F.make_valid_utf8(F.col("kept").cast("string")), F.lit("\ufffd"), F.lit(""))
    return found.withColumn("text", F.when(F.size("repeated") > 0, rest).otherwise(F.col("text"))).drop("kept", "repeated")


def deduplicated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, how many bytes and spans repeat elsewhere, and a digest of what is left without them."""
    found = without_repeats(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"))
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return found.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.octet_length("kept")).alias("n_removed"),
        F.coalesce(F.size("repeated"), F.lit(0)).cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
