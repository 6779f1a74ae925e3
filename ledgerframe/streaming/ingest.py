"""Continuous ingestion of received transaction files.

Received files land as one Parquet file each, holding their (file_name,
line_no, line) rows; the file source never splits a file across micro-batches,
so every file is judged whole. Well-formed files are appended to the sink with
their file name and line numbers; malformed ones are listed as rejected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ledgerframe import schemas
from ledgerframe.plans.storage import checkpoint
from ledgerframe.sources import feed
from ledgerframe.streaming.sinks import append_batch, read_appended

INGESTED = T.StructType(
    [T.StructField("file_name", T.StringType()), T.StructField("line_no", T.LongType()), *schemas.TRANSACTION.fields]
)
REJECTED = T.StructType(
    [T.StructField("file_name", T.StringType()), T.StructField("first_bad_line", T.LongType())]
)


def read_feed_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Received files arriving in ``landing_dir``, read as a stream with the declared line schema."""
    reader = spark.readStream.schema(schemas.FEED_LINE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing_dir)


def start_feed_ingest(
    lines: DataFrame, sink_dir: str, rejected_dir: str, checkpoint_dir: str, trigger: dict | None = None
) -> StreamingQuery:
    """Append the rows of each well-formed file once; list each malformed file once."""

    def load(batch: DataFrame, batch_id: int) -> None:
        summary = checkpoint(feed.file_summary(batch))
        append_batch(summary.where(~F.col("loads")).select(*REJECTED.names), rejected_dir, batch_id)
        rows = feed.parse_lines(feed.loadable_lines(batch, summary))
        append_batch(rows.select(*INGESTED.names), sink_dir, batch_id)

    writer = lines.writeStream.foreachBatch(load).option("checkpointLocation", checkpoint_dir)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def read_ingested(spark: SparkSession, sink_dir: str) -> DataFrame:
    return read_appended(spark, sink_dir, INGESTED)


def read_rejected(spark: SparkSession, rejected_dir: str) -> DataFrame:
    return read_appended(spark, rejected_dir, REJECTED)
