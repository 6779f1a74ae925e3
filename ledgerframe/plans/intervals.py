"""Pairs of overlapping closed intervals that share a key, as an equi-join.

A join whose only condition is interval overlap plans as a nested loop. Here
each interval is copied into every fixed-width time bucket it touches, the
copies are joined on (key, bucket), and each overlapping pair is kept only in
the bucket that holds the start of the overlap, so every pair appears once.
Busy keys are spread over their buckets instead of landing in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _bucketed(df: DataFrame, start: str, end: str, width: int) -> DataFrame:
    first = F.floor(F.col(start) / width).cast("long")
    last = F.floor(F.col(end) / width).cast("long")
    return df.withColumn("__bucket", F.explode(F.sequence(first, last)))


def overlapping_pairs(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    start: str,
    end: str,
    width: int = 32,
    condition: Column | None = None,
) -> DataFrame:
    """Join rows of ``left`` (prefix ``l_``) and ``right`` (prefix ``r_``) that share
    ``keys`` and whose closed ranges [start, end] overlap.

    Both inputs must have ``end >= start``. ``condition`` may refer to the
    prefixed columns to restrict the pairs further (for example to one order
    of a pair). ``width`` is the bucket width in the unit of the bounds.
    """
    lcols = [F.col(c).alias(f"l_{c}") for c in left.columns]
    rcols = [F.col(c).alias(f"r_{c}") for c in right.columns]
    lb = _bucketed(left.select(*lcols, *[F.col(k).alias(f"__k_{k}") for k in keys]),
                   f"l_{start}", f"l_{end}", width)
    rb = _bucketed(right.select(*rcols, *[F.col(k).alias(f"__k_{k}") for k in keys]),
                   f"r_{start}", f"r_{end}", width)
    join_keys = [f"__k_{k}" for k in keys] + ["__bucket"]
    overlap_start = F.greatest(F.col(f"l_{start}"), F.col(f"r_{start}"))
    cond = (
        (F.col(f"l_{start}") <= F.col(f"r_{end}"))
        & (F.col(f"r_{start}") <= F.col(f"l_{end}"))
        & (F.floor(overlap_start / width).cast("long") == F.col("__bucket"))
    )
    if condition is not None:
        cond = cond & condition
    return lb.join(rb, join_keys).where(cond).drop(*join_keys)
