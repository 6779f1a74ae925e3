"""Version history of transactions: which values were current when.

Rows of one transaction id are taken in order of arrival. A row whose values equal
those of the row before it changes nothing; any other closes the version before
it and starts a new one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

VALUES = ["account_id", "transaction_day", "category", "transaction_amount"]
HISTORY_COLUMNS = ["transaction_id", "version_no", *VALUES, "valid_from", "valid_to"]


def one_row_per_moment(txn: DataFrame) -> DataFrame:
    """``transaction_id, valid_from`` and the values: of rows that arrive at the same moment the largest counts, nulls lowest."""
    picked = txn.groupBy("transaction_id", "loaded_at").agg(F.max(F.struct(*VALUES)).alias("v"))
    return picked.select("transaction_id", F.col("loaded_at").alias("valid_from"), "v.*")


def next_versions(current: DataFrame | None, arrivals: DataFrame) -> DataFrame:
    """The versions that ``arrivals`` start, and those of ``current`` that they close.

    ``current`` holds the open versions of a history, one row for each transaction id,
    and ``arrivals`` log rows that came later than all of it. The result has the
    columns of a history. Versions of ``current`` that stay open are left out.
    """
    # Every later step works within one transaction id, so the arrivals are shuffled just once.
    rows = one_row_per_moment(arrivals.repartition("transaction_id")).withColumn("known_no", F.lit(None).cast("int"))
    if current is not None:
        ids = rows.select("transaction_id").distinct()
        known = current.join(ids, "transaction_id", "left_semi")
        rows = known.select("transaction_id", "valid_from", *VALUES, F.col("version_no").alias("known_no")).unionByName(rows)
    in_order = Window.partitionBy("transaction_id").orderBy("valid_from")
    values = F.struct(*VALUES)
    starts = rows.withColumn("before", F.lag(values).over(in_order)).where(F.col("before").isNull() | ~values.eqNullSafe(F.col("before")))
    # A known version comes first in its id and carries its number; the others count on from it.
    numbered = starts.select(
        "transaction_id",
        (F.row_number().over(in_order) + F.coalesce(F.first("known_no").over(in_order), F.lit(1)) - 1).cast("int").alias("version_no"),
        *VALUES,
        "valid_from",
        F.lead("valid_from").over(in_order).alias("valid_to"),
        "known_no",
    )
    return numbered.where("known_no IS NULL OR valid_to IS NOT NULL").select(*HISTORY_COLUMNS)


def merged_versions(parts: DataFrame) -> DataFrame:
    """One row for each version from parts in which it may stand twice, once open and once closed.

    Few do, so rows are shuffled as they are; merging them before would only sort each task's rows once more.
    """
    rest = F.first(F.struct(*VALUES, "valid_from")).alias("v")
    gathered = parts.repartition("transaction_id", "version_no")
    merged = gathered.groupBy("transaction_id", "version_no").agg(rest, F.max("valid_to").alias("valid_to"))
    return merged.select("transaction_id", "version_no", "v.*", "valid_to").select(*HISTORY_COLUMNS)


def digest(rows: DataFrame) -> list[Column]:
    """Aggregates that are equal for tables with the same rows in any order, and differ for others but for a chance of about 2**-128."""
    nulls = [F.col(c).isNull() for c in rows.columns]
    hashes = [F.xxhash64(F.lit(seed), *rows.columns, *nulls).cast("decimal(20,0)") for seed in (1, 2)]
    return [F.count(F.lit(1)).alias("n"), *[F.sum(h).alias(f"hashes_{i}") for i, h in enumerate(hashes)]]


def changed_rows(before: DataFrame, after: DataFrame) -> DataFrame:
    """The rows that don't stand equally often in both tables, with ``difference``, how much more often in ``after``."""

    def counted(df: DataFrame, by: int) -> DataFrame:
        return df.select(*before.columns, F.lit(by).alias("difference"))

    total: Column = F.sum("difference").alias("difference")
    return counted(before, -1).union(counted(after, 1)).groupBy(*before.columns).agg(total).where("difference != 0")
