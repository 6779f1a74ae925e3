"""Overlap groups kept current while stays arrive in any order.

Each micro-batch appends its stays to a stay store, then recomputes the
groups of just the addresses it touched, from all their stays so far, and
writes them as that address's new version. The store is partitioned by a hash
of the address, so that only the touched addresses' partitions are read. Readers take each address's
latest version, so a late stay that extends or merges groups replaces them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ledgerframe import schemas
from ledgerframe.operators.occupancy import occupancy_groups
from ledgerframe.plans.broadcast import bounded_broadcast
from ledgerframe.streaming.sinks import append_batch, read_appended, read_latest_groups

# Partitions of the stay store. A store keeps the number that it was begun with.
STORE_PARTS = 16
_PART = "part"

GROUPS = T.StructType(
    [
        T.StructField("address_id", T.StringType()),
        T.StructField("customer_ids", T.ArrayType(T.StringType())),
        T.StructField("from_date", T.IntegerType()),
        T.StructField("to_date", T.IntegerType()),
    ]
)


def read_stay_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schemas.STAY)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing_dir)


def _part_of_address():
    return F.pmod(F.xxhash64("address_id"), F.lit(STORE_PARTS)).cast("int").alias(_PART)


def stored_stays(spark: SparkSession, store_dir: str, addresses: DataFrame) -> DataFrame:
    """All stays so far at ``addresses`` (address_id), read from their partitions only."""
    parts = [r[_PART] for r in addresses.select(_part_of_address()).distinct().collect()]
    stored = read_appended(spark, store_dir, T.StructType([*schemas.STAY.fields, T.StructField(_PART, T.IntegerType())]))
    return stored.where(F.col(_PART).isin(parts)).join(addresses, "address_id", "left_semi").select(*schemas.STAY.names)


def start_stream_groups(
    stays: DataFrame, store_dir: str, sink_dir: str, checkpoint_dir: str, trigger: dict | None = None
) -> StreamingQuery:
    def regroup(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        placed = batch.select(*schemas.STAY.names, _part_of_address())
        append_batch(placed.repartition(_PART), store_dir, batch_id, within=[_PART])
        touched = bounded_broadcast(batch.select("address_id").distinct())
        known = stored_stays(spark, store_dir, touched)
        append_batch(occupancy_groups(known).select(*GROUPS.names), sink_dir, batch_id)

    writer = stays.writeStream.foreachBatch(regroup).option("checkpointLocation", checkpoint_dir)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def read_stream_groups(spark: SparkSession, sink_dir: str) -> DataFrame:
    return read_latest_groups(spark, sink_dir, GROUPS, "address_id")
