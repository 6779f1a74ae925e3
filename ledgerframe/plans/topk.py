"""Top-k rows per group without sorting a whole group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column],
    k: int,
    spread_col: str,
    buckets: int = 64,
    rank_col: str = "rank",
) -> DataFrame:
    """Keep the first ``k`` rows of each group in ``order`` and number them 1..k.

    A group can be far larger than one task should sort, so the rows are first
    cut into ``buckets`` sub-groups by a hash of ``spread_col``; each sub-group
    keeps its own top ``k``. The true top ``k`` of a group is contained in the
    union of its sub-groups' top ``k``, so the second pass over at most
    ``buckets * k`` rows per group is exact. ``order`` must be a total order
    for ranks to be deterministic.
    """
    bucket = "__topk_bucket"
    first = Window.partitionBy(*group_cols, bucket).orderBy(*order)
    final = Window.partitionBy(*group_cols).orderBy(*order)
    return (
        df.withColumn(bucket, F.pmod(F.xxhash64(spread_col), F.lit(buckets)))
        .withColumn(rank_col, F.row_number().over(first))
        .where(F.col(rank_col) <= k)
        .drop(bucket)
        .withColumn(rank_col, F.row_number().over(final))
        .where(F.col(rank_col) <= k)
    )


def global_top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of ``df`` in ``order``, numbered 1..k.

    ``orderBy(...).limit(k)`` plans as a per-partition top-k followed by one
    merge of at most ``partitions * k`` rows; only the ``k`` survivors are then
    numbered.
    """
    top = df.orderBy(*order).limit(k)
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))
