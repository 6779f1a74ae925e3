"""Data-quality audits, de-duplication and approximate summaries of the transaction log.

Every audit reduces the log with partial aggregation before it shuffles, so a
busy account or a repeated id costs one pre-aggregated row per task, not its
raw rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerframe.functions.money import exact_amount
from ledgerframe.functions.predicates import STANDARD_CATEGORIES, usable_transaction
from ledgerframe.operators.trailing import usable
from ledgerframe.plans.topk import top_k_per_group

LOG_COLUMNS = ["transaction_id", "account_id", "transaction_day", "category", "transaction_amount", "loaded_at"]
# Day 1 of the log's day numbering starts at this local time (no time zone).
DAY_ONE = "2026-05-01 00:00:00"


def day_start(day: Column, day_one: str = DAY_ONE) -> Column:
    """Start of day number ``day`` as a timestamp without time zone."""
    return F.lit(day_one).cast("timestamp_ntz") + F.make_dt_interval(days=day - 1)


def quality_profile(txn: DataFrame) -> DataFrame:
    """One row of counts: rows, nulls, repeated rows and ids, odd categories, days and amounts.

    Two aggregation levels, both partial before their shuffle: distinct rows
    with their multiplicity, then per transaction id; every count is carried
    through both levels weighted by multiplicity.
    """
    n = F.col("n")

    def weighted(cond: Column) -> Column:
        return F.sum(F.when(cond, n).otherwise(0))

    distinct_rows = txn.groupBy(*LOG_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    per_id = distinct_rows.groupBy("transaction_id").agg(
        F.sum(n).alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        weighted(F.col("account_id").isNull()).alias("null_account"),
        weighted(F.col("transaction_day").isNull()).alias("null_day"),
        weighted(F.col("category").isNull()).alias("null_category"),
        weighted(F.col("transaction_amount").isNull()).alias("null_amount"),
        weighted(F.col("category").isNotNull() & ~F.col("category").isin(list(STANDARD_CATEGORIES))).alias(
            "odd_category"
        ),
        weighted(F.col("transaction_day").isNotNull() & ~F.col("transaction_day").between(1, 31)).alias(
            "day_outside"
        ),
        weighted(F.col("transaction_amount") < 0).alias("negative_amount"),
    )

    def total(c: str) -> Column:
        return F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c)

    return per_id.agg(
        F.coalesce(F.sum("rows"), F.lit(0)).cast("long").alias("total_rows"),
        total("null_account"),
        total("null_day"),
        total("null_category"),
        total("null_amount"),
        F.coalesce(F.sum(F.col("rows") - F.col("distinct_rows")), F.lit(0)).cast("long").alias("repeated_rows"),
        F.count(F.when(F.col("rows") > 1, F.lit(1))).alias("repeated_ids"),
        total("odd_category"),
        total("day_outside"),
        total("negative_amount"),
    )


def duplicate_ids(txn: DataFrame) -> DataFrame:
    """Transaction ids delivered more than once: rows, differing versions, first and last load."""
    versions = txn.groupBy("transaction_id", "account_id", "transaction_day", "category", "transaction_amount").agg(
        F.count(F.lit(1)).alias("n"), F.min("loaded_at").alias("first"), F.max("loaded_at").alias("last")
    )
    return (
        versions.groupBy("transaction_id")
        .agg(
            F.sum("n").alias("txn_rows"),
            F.count(F.lit(1)).alias("versions"),
            F.min("first").alias("first_loaded"),
            F.max("last").alias("last_loaded"),
        )
        .where(F.col("txn_rows") > 1)
    )


def late_arrivals(txn: DataFrame, day_one: str = DAY_ONE) -> DataFrame:
    """Per day: rows, rows loaded two or more days after the day started, and the largest delay."""
    start = day_start(F.col("transaction_day"), day_one)
    late = F.col("loaded_at") >= start + F.make_dt_interval(days=F.lit(2))
    per_day = txn.where(F.col("transaction_day").isNotNull()).groupBy("transaction_day").agg(
        F.count(F.lit(1)).alias("txn_rows"),
        F.count(F.when(late, F.lit(1))).alias("late_rows"),
        F.max("loaded_at").alias("__last"),
    )
    end = day_start(F.col("transaction_day"), day_one) + F.make_dt_interval(days=F.lit(1))
    return per_day.select(
        "transaction_day",
        "txn_rows",
        "late_rows",
        (F.timestamp_diff("MICROSECOND", end, F.col("__last")).cast("double") / 3.6e9).alias("max_delay_hours"),
    )


def unknown_accounts(txn: DataFrame, accounts: DataFrame) -> DataFrame:
    """Per account id of the log that the account master does not hold: rows, total, first and last day.

    The log is reduced per account before the anti-join, so the join moves
    one row per account whatever the account's volume.
    """
    per_account = txn.where(F.col("account_id").isNotNull()).groupBy("account_id").agg(
        F.count(F.lit(1)).alias("txn_rows"),
        F.sum(exact_amount(F.col("transaction_amount"))).cast("double").alias("total_amount"),
        F.min("transaction_day").alias("first_day"),
        F.max("transaction_day").alias("last_day"),
    )
    known = accounts.where(F.col("account_id").isNotNull()).select("account_id").distinct()
    return per_account.join(known, "account_id", "left_anti")


def latest_versions(txn: DataFrame) -> DataFrame:
    """One row per transaction id: the row with the greatest ``loaded_at``.

    ``max`` over a struct led by ``loaded_at`` aggregates partially before the
    shuffle, and breaks ties between differing rows loaded at the same instant
    by their values, so the choice is deterministic.
    """
    rest = [c for c in LOG_COLUMNS if c not in ("transaction_id", "loaded_at")]
    picked = txn.groupBy("transaction_id").agg(F.max(F.struct("loaded_at", *rest)).alias("__v"))
    return picked.select("transaction_id", *[F.col(f"__v.{c}").alias(c) for c in rest], F.col("__v.loaded_at"))


def merge_latest(current: DataFrame | None, updates: DataFrame) -> DataFrame:
    """Upsert ``updates`` into a table of current rows keyed by transaction id.

    For every id the row with the greatest ``loaded_at`` wins, whether it is
    the stored one or a new one, so applying the same rows again, or
    applying them in several parts in load order, gives the same table.
    """
    rows = updates.select(*LOG_COLUMNS)
    if current is not None:
        rows = current.select(*LOG_COLUMNS).unionByName(rows)
    return latest_versions(rows)


def first_versions(txn: DataFrame) -> DataFrame:
    """One row per transaction id: the row with the smallest ``loaded_at``."""
    rest = [c for c in LOG_COLUMNS if c not in ("transaction_id", "loaded_at")]
    picked = txn.groupBy("transaction_id").agg(F.min(F.struct("loaded_at", *rest)).alias("__v"))
    return picked.select("transaction_id", *[F.col(f"__v.{c}").alias(c) for c in rest], F.col("__v.loaded_at"))


def heavy_hitter_accounts(txn: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Accounts carrying at least ``min_share`` of all usable rows, with exact counts.

    The total is a scalar subquery over the per-account counts, so the log is
    aggregated once.
    """
    counts = usable(txn).groupBy("account_id").agg(F.count(F.lit(1)).cast("double").alias("approx_rows"))
    total = counts.agg(F.sum("approx_rows")).scalar()
    return counts.where(F.col("approx_rows") >= F.lit(min_share) * total).select(
        "account_id", "approx_rows", (F.col("approx_rows") / total).alias("share")
    )


def approx_distinct_accounts_per_day(txn: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct active accounts per day (relative error ``rsd``)."""
    return usable(txn).groupBy("transaction_day").agg(
        F.approx_count_distinct("account_id", rsd).cast("double").alias("approx_accounts")
    )


def approx_amount_quantiles(txn: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per category: exact row count and approximate 50th, 90th and 99th percentile amounts.

    ``percentile_approx`` keeps a mergeable sketch per group, so a large
    category is summarised partially on every task; rank error is at most
    ``1 / accuracy``.
    """
    rows = txn.where(F.col("category").isNotNull() & F.col("transaction_amount").isNotNull())
    q = rows.groupBy("category").agg(
        F.count(F.lit(1)).alias("txn_rows"),
        F.percentile_approx("transaction_amount", [0.5, 0.9, 0.99], accuracy).alias("__q"),
    )
    return q.select("category", "txn_rows", *[F.get("__q", i).alias(n) for i, n in enumerate(["p50", "p90", "p99"])])


def stratified_sample(txn: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Each usable row of a standard category kept independently with probability ``fraction``.

    A hash of the seed, the row and its number among equal rows decides, so one
    seed gives the same sample however the table is split into files and tasks.
    """
    rows = txn.where(usable_transaction() & F.col("category").isin(list(STANDARD_CATEGORIES)))
    counted = rows.groupBy(*LOG_COLUMNS).agg(F.count(F.lit(1)).alias("__copies"))
    copies = counted.withColumn("__copy", F.explode(F.sequence(F.lit(1), F.col("__copies").cast("int"))))
    draw = F.pmod(F.xxhash64(F.lit(seed), *LOG_COLUMNS, "__copy"), F.lit(1 << 30)) / F.lit(1 << 30)
    return copies.where(draw < fraction).select(*LOG_COLUMNS)


def top_accounts_per_day(txn: DataFrame, k: int = 10) -> DataFrame:
    """Per day, the ``k`` accounts with the largest total amount (ties by account id)."""
    totals = usable(txn).groupBy("transaction_day", "account_id").agg(
        F.sum(exact_amount(F.col("transaction_amount"))).alias("__total")
    )
    top = top_k_per_group(
        totals, ["transaction_day"], [F.desc("__total"), F.asc("account_id")], k, spread_col="account_id"
    )
    return top.select(
        "transaction_day", F.col("rank").cast("int").alias("rank"), "account_id",
        F.col("__total").cast("double").alias("day_total"),
    )
