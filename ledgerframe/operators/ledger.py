"""Statements, screening and restated reports: single transactions seen beside the rest of their account."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerframe.functions.money import exact_amount
from ledgerframe.functions.predicates import TOTAL_CATEGORIES, category_is
from ledgerframe.operators.quality import DAY_ONE, latest_versions
from ledgerframe.operators.trailing import FIRST_DAY, LAST_DAY, WIDTH, gathered, usable
from ledgerframe.plans.numbering import running_in_groups
from ledgerframe.plans.skew import join_with_hot_keys


def account_statements(txn: DataFrame) -> DataFrame:
    """Each account's current transactions in order of day and id, numbered from 1, with the running total.

    Only the latest version of a transaction counts, and only if it names an
    account, a day and an amount. The total is exact and rounded at the end.
    """
    entries = usable(latest_versions(txn)).withColumn("amount", exact_amount(F.col("transaction_amount")))
    numbered = running_in_groups(entries.withColumn("one", F.lit(1).cast("long")), "account_id", ["transaction_day", "transaction_id"], ["one", "amount"])
    return numbered.select(
        "account_id",
        F.col("running_one").alias("entry_no"),
        "transaction_id",
        "transaction_day",
        "category",
        "transaction_amount",
        F.round("running_amount", 2).cast("double").alias("running_total"),
    )


def screened_transactions(txn: DataFrame, accounts: DataFrame, width: int = WIDTH, first_day: int = FIRST_DAY, last_day: int = LAST_DAY) -> DataFrame:
    """Each usable transaction of the report days beside its account's owners and the ``width`` days before it.

    Windows are sliding frames over one row for each account and day. Those rows
    also say how many transactions will look them up, so that the few busiest ones
    can be spread over many tasks.
    """
    near = usable(txn).where(F.col("transaction_day").between(first_day - width, last_day))
    daily = near.groupBy("account_id", "transaction_day").agg(
        F.count(F.lit(1)).alias("n"), F.max("transaction_amount").alias("largest"), F.sum(exact_amount(F.col("transaction_amount"))).alias("total")
    )
    before = Window.partitionBy("account_id").orderBy("transaction_day").rangeBetween(-width, -1)
    windows = daily.select(
        "account_id",
        "transaction_day",
        F.col("n").alias("lookups"),
        F.coalesce(F.sum("n").over(before), F.lit(0)).alias("window_count"),
        F.max("largest").over(before).alias("max_transaction"),
        F.sum("total").over(before).alias("total"),
    ).where(F.col("transaction_day") >= first_day)
    owners = accounts.where("customer_id IS NOT NULL").groupBy("account_id").agg(F.sort_array(F.collect_set("customer_id")).alias("customer_ids"))
    windows = windows.join(owners, "account_id", "left").select(
        "account_id",
        "transaction_day",
        "lookups",
        F.coalesce("customer_ids", F.array().cast("array<string>")).alias("customer_ids"),
        "window_count",
        "max_transaction",
        (F.col("total").cast("double") / F.when(F.col("window_count") > 0, F.col("window_count"))).alias("avg_transaction"),
    )
    rows = near.where(F.col("transaction_day") >= first_day)
    return join_with_hot_keys(rows, windows, ["account_id", "transaction_day"], "lookups", spread="transaction_id").select(
        "transaction_id",
        "account_id",
        "transaction_day",
        "category",
        "transaction_amount",
        "customer_ids",
        "window_count",
        "max_transaction",
        "avg_transaction",
        (F.col("transaction_amount") > F.col("max_transaction")).alias("above_window"),
    )


def restated_reports(txn: DataFrame, width: int = WIDTH, first_day: int = FIRST_DAY, last_day: int = LAST_DAY, day_one: str = DAY_ONE) -> DataFrame:
    """Trailing statistics as published at the start of each report day and as they stand now, where late rows came in.

    A row of day ``d`` that arrives ``k`` days later is late for the reports of
    days ``d + 1`` to ``d + k``. Rows are reduced to one for each account, day and
    ``k`` (at most ``width``), which gives both figures in one pass.
    """
    rows = usable(txn).where(F.col("transaction_day").between(first_day - width, last_day - 1))
    arrival = F.date_diff(F.col("loaded_at").cast("date"), F.lit(day_one).cast("date")) + 1
    delay = F.greatest(F.lit(0), F.least(F.lit(width), arrival - F.col("transaction_day")))
    amount = exact_amount(F.col("transaction_amount"))
    daily = rows.groupBy("account_id", "transaction_day", delay.alias("delay")).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(amount).alias("total"),
        F.max("transaction_amount").alias("largest"),
        *[F.sum(F.when(category_is(c), amount)).alias(c) for c in TOTAL_CATEGORIES],
    )
    copies = daily.withColumn("after", F.explode(F.sequence(F.lit(1), F.lit(width)))).withColumn("report_day", F.col("transaction_day") + F.col("after"))
    late = F.col("delay") >= F.col("after")
    copies = gathered(copies.where(F.col("report_day").between(first_day, last_day)), "report_day", "account_id")
    windows = copies.groupBy("report_day", "account_id").agg(
        F.coalesce(F.sum(F.when(~late, F.col("n"))), F.lit(0)).alias("published_count"),
        F.coalesce(F.sum(F.when(late, F.col("n"))), F.lit(0)).alias("late_count"),
        F.max(F.when(~late, F.col("largest"))).alias("published_max"),
        F.sum(F.when(~late, F.col("total"))).cast("double").alias("published_total"),
        F.max("largest").alias("current_max"),
        F.sum("total").cast("double").alias("current_total"),
        *[F.coalesce(F.sum(F.when(late, F.col(c))).cast("double"), F.lit(0.0)).alias(f"{c.lower()}_change") for c in TOTAL_CATEGORIES],
    )
    return windows.where("late_count > 0").select(
        F.col("report_day").alias("transaction_day"),
        "account_id",
        "published_count",
        "late_count",
        "published_max",
        (F.col("published_total") / F.when(F.col("published_count") > 0, F.col("published_count"))).alias("published_avg"),
        "current_max",
        (F.col("current_total") / (F.col("published_count") + F.col("late_count"))).alias("current_avg"),
        *[f"{c.lower()}_change" for c in TOTAL_CATEGORIES],
    )
