"""Join a large table with a small one when a few keys hold much of the large table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_with_hot_keys(rows: DataFrame, lookup: DataFrame, keys: Sequence[str], lookups: str, spread: str, share: int = 1000, parts: int = 64) -> DataFrame:
    """``rows`` inner joined with ``lookup``, whose ``keys`` are unique and whose column ``lookups`` says how many rows have each key.

    A key with at least one in ``share`` of all rows is hot. There are at most
    ``share`` such keys, so they are broadcast: their rows are dealt to ``parts`` parts by
    a hash of ``spread``, and their row of ``lookup`` is copied to each part.
    """
    total = rows.agg(F.count(F.lit(1))).scalar()
    hot = F.col(lookups) * share >= total
    hot_keys = F.broadcast(lookup.where(hot).select(*keys, F.lit(parts).alias("__parts")))
    part = F.coalesce(F.pmod(F.xxhash64(spread), F.col("__parts")), F.lit(0)).alias("__part")
    dealt = rows.join(hot_keys, list(keys), "left").select(*rows.columns, part)
    copied = lookup.withColumn("__part", F.explode(F.sequence(F.lit(0).cast("long"), F.when(hot, F.lit(parts - 1)).otherwise(0).cast("long"))))
    return dealt.join(copied, [*keys, "__part"]).drop("__part")
