"""Gapless running offsets in a global key order, without a one-task window."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerframe.plans.storage import checkpoint


def running_offsets(df: DataFrame, key: str, weight: str, offset_col: str = "offset") -> DataFrame:
    """Add ``offset_col``: the sum of ``weight`` over all rows with a smaller ``key``.

    ``key`` must be unique. Rows are range-partitioned and sorted by ``key``
    and checkpointed, which fixes which rows sit in which partition. Each
    partition's total goes into a table with one row per partition, the only
    input to a global window; within a partition a running sum adds the rest.
    No task ever holds more than one partition of ``df``.
    """
    pid = "__part"
    ordered = checkpoint(df.select(key, weight).orderBy(key)).withColumn(pid, F.spark_partition_id())
    part_totals = ordered.groupBy(pid).agg(F.sum(weight).alias("__part_total"))
    part_offsets = part_totals.select(
        pid,
        F.coalesce(
            F.sum("__part_total").over(
                Window.orderBy(pid).rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ).alias("__part_offset"),
    )
    within = Window.partitionBy(pid).orderBy(key).rowsBetween(Window.unboundedPreceding, -1)
    local = ordered.withColumn("__local", F.coalesce(F.sum(weight).over(within), F.lit(0)))
    return (
        local.join(F.broadcast(part_offsets), pid)
        .select(key, weight, (F.col("__part_offset") + F.col("__local")).alias(offset_col))
    )


def running_in_groups(df: DataFrame, group: str, order: Sequence[str], values: Sequence[str]) -> DataFrame:
    """Add ``running_<value>`` for each of ``values``: its sum over the rows of the same group up to and including this one.

    ``group`` and ``order`` together must be unique. Rows are sorted by both over
    all partitions, so a large group lies in several of them. What each partition
    holds of a group is summed first; a window over these few rows gives the sum with
    which the next partition starts.
    """
    pid = "__part"
    ordered = checkpoint(df.orderBy(group, *order)).withColumn(pid, F.spark_partition_id())
    before = Window.partitionBy(group).orderBy(pid).rowsBetween(Window.unboundedPreceding, -1)
    parts = ordered.groupBy(group, pid).agg(*[F.sum(v).alias(f"__sum_{v}") for v in values])
    starts = parts.select(group, pid, *[F.sum(f"__sum_{v}").over(before).alias(f"__start_{v}") for v in values])
    within = Window.partitionBy(group, pid).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    local = ordered.select("*", *[F.sum(v).over(within).alias(f"__local_{v}") for v in values])
    sums = [(F.col(f"__local_{v}") + F.coalesce(F.col(f"__start_{v}"), F.lit(0))).alias(f"running_{v}") for v in values]
    return local.join(starts, [group, pid]).select(*df.columns, *sums)
