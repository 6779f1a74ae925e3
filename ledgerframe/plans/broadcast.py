"""Broadcast a small side only after its size has been measured."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerframe.plans.storage import checkpoint

# Largest number of rows a dimension may have to be shipped to every executor.
DEFAULT_MAX_BROADCAST_ROWS = 100_000


def bounded_broadcast(df: DataFrame, max_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> DataFrame:
    """``df`` as a broadcast table if it has at most ``max_rows`` rows, else materialised.

    At most ``max_rows + 1`` rows are ever fetched to measure it. A small
    table comes back as a local relation marked for broadcast (which is what
    a broadcast ships anyway); a larger one is checkpointed and left
    unmarked, so joins against it fall back to a shuffle join with adaptive
    skew handling instead of overloading the driver and executors.
    """
    rows = df.limit(max_rows + 1).collect()
    if len(rows) <= max_rows:
        return F.broadcast(df.sparkSession.createDataFrame(rows, df.schema))
    return checkpoint(df)
