"""Trailing-window statistics per account and report day.

The window of report day ``r`` holds the transactions of days ``r - width`` to
``r - 1``; the report day itself is excluded and the mean divides by the
number of transactions, not by the width. Report days come from a fixed
calendar (``first_day`` .. ``last_day``), so an account gets a row on every
report day whose window holds one of its transactions, whether or not it
traded on the report day itself.

Plan shape: the log is first reduced to one row per (account, day) with a
partial aggregation before the shuffle, which also absorbs very busy
accounts. Those compact rows are then gathered by account and summed over
sliding frames of days, so the range join never becomes a nested loop, no copy
is shuffled, and a task holds one row for each account and day.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerframe.functions.money import exact_amount, to_units
from ledgerframe.functions.predicates import TOTAL_CATEGORIES, category_is, usable_transaction

WIDTH = 5
FIRST_DAY = 1
LAST_DAY = 31

STAT_COLUMNS = [
    "transaction_day",
    "account_id",
    "max_transaction",
    "avg_transaction",
    "aa_total",
    "cc_total",
    "ff_total",
]


def usable(txn: DataFrame) -> DataFrame:
    """Rows that name an account, a day and an amount."""
    return txn.where(usable_transaction())


def _total_name(code: str) -> str:
    return f"{code.lower()}_total"


def daily_units(
    txn: DataFrame,
    categories: Sequence[str] = TOTAL_CATEGORIES,
    with_counts: bool = False,
    unit: Callable[[Column], Column] = to_units,
    extra_keys: Sequence[str] = (),
) -> DataFrame:
    """Compact (account, day) rows of usable transactions, with sums of ``unit`` of the amounts: minor units or exact decimals.

    Columns: ``n`` (rows), ``units`` (sum), ``max_amount``, ``u_<code>`` (sum
    per category, 0 when none) and, with ``with_counts``, ``n_<code>``.
    ``extra_keys`` names more columns of ``txn`` that keep rows apart.
    """
    units = unit(F.col("transaction_amount"))
    counts = [F.count(F.when(category_is(c), F.lit(1))).alias(f"n_{c}") for c in categories]
    return usable(txn).groupBy(*extra_keys, "account_id", "transaction_day").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(units).alias("units"),
        F.max("transaction_amount").alias("max_amount"),
        *[F.coalesce(F.sum(F.when(category_is(c), units)), F.lit(0)).alias(f"u_{c}") for c in categories],
        *(counts if with_counts else []),
    )


def account_day_totals(txn: DataFrame, categories: Sequence[str] = TOTAL_CATEGORIES) -> DataFrame:
    """One row per (account, transaction day) with count, total, maximum and category totals.

    This is the compact basis of every trailing window: any window statistic
    that is a sum, count or maximum can be assembled from these rows.
    """
    daily = daily_units(txn, categories, unit=exact_amount)
    return daily.select(
        "account_id",
        "transaction_day",
        F.col("n").alias("txn_count"),
        F.col("units").cast("double").alias("total_amount"),
        "max_amount",
        *[F.col(f"u_{c}").cast("double").alias(_total_name(c)) for c in categories],
    )


def report_days_of(day: Column, width: int) -> Column:
    """The report days whose window contains ``day``: ``day + 1`` .. ``day + width``."""
    return F.explode(F.sequence(day + 1, day + width))


def gathered(copies: DataFrame, *keys: str) -> DataFrame:
    """``copies`` of compact rows with those of each window, named by ``keys``, in one partition.

    A window's few copies come from different tasks. Partial sums before the
    shuffle would hardly reduce them, but hold every window of a task in memory.
    """
    return copies.repartition(*keys)


def window_sums(daily: DataFrame, width: int) -> DataFrame:
    """``report_day``, ``account_id`` and the measures of ``daily`` over every window that holds one of its rows.

    ``daily`` has one row for each account and day. ``max_amount`` gives the
    largest value of a window, any other measure its sum. A report day follows
    the latest row of its window by 1 to ``width`` days, so each row lists the
    windows that end with it: those up to the account's next day.
    """
    measures = [c for c in daily.columns if c not in ("account_id", "transaction_day")]
    in_order = Window.partitionBy("account_id").orderBy("transaction_day")

    def window_after(days: int) -> Column:
        frame = in_order.rangeBetween(days - width, 0)
        return F.struct(
            (F.col("transaction_day") + days).alias("report_day"),
            *[(F.max if c == "max_amount" else F.sum)(c).over(frame).alias(c) for c in measures],
        )

    until_next = F.lead("transaction_day").over(in_order) - F.col("transaction_day")
    ended = daily.select(
        "account_id",
        F.least(F.lit(width), until_next).alias("__count"),
        F.array(*[window_after(days) for days in range(1, width + 1)]).alias("__windows"),
    )
    listed = ended.select("account_id", F.explode(F.slice("__windows", F.lit(1), F.col("__count"))).alias("w"))
    return listed.select("w.report_day", "account_id", *[f"w.{c}" for c in measures])


def calendar_window_join(
    txn: DataFrame, width: int = WIDTH, first_day: int = FIRST_DAY, last_day: int = LAST_DAY
) -> DataFrame:
    """Pair every report day ``first_day..last_day`` with each usable row of its window.

    Each row is copied to the report days it belongs to; a narrow operation
    with no shuffle. Rows outside ``first_day - width .. last_day - 1`` pair
    with no report day and are filtered out in the scan.
    """
    rows = usable(txn).where(F.col("transaction_day").between(first_day - width, last_day - 1))
    return (
        rows.select(
            report_days_of(F.col("transaction_day"), width).alias("report_day"),
            "transaction_id",
            "account_id",
            "transaction_day",
            "category",
            "transaction_amount",
        ).where(F.col("report_day").between(first_day, last_day))
    )


def trailing_stats(
    txn: DataFrame,
    width: int = WIDTH,
    first_day: int = FIRST_DAY,
    last_day: int = LAST_DAY,
    floor_max: bool = False,
    categories: Sequence[str] = TOTAL_CATEGORIES,
) -> DataFrame:
    """Maximum, mean and category totals per (report day, account), unrounded.

    With ``floor_max`` the maximum starts from 0, as a fold seeded with zero
    computes it, so a window of only negative amounts reports 0. Category
    totals are 0 when the window holds none of that category; other and null
    categories count only in the maximum and the mean.
    """
    rows = txn.where(F.col("transaction_day").between(first_day - width, last_day - 1))
    daily = daily_units(rows, categories, unit=exact_amount)
    stats = window_sums(daily, width).where(F.col("report_day").between(first_day, last_day))
    max_col = F.col("max_amount")
    if floor_max:
        max_col = F.greatest(max_col, F.lit(0.0))
    return stats.select(
        F.col("report_day").cast("int").alias("transaction_day"),
        "account_id",
        max_col.alias("max_transaction"),
        (F.col("units").cast("double") / F.col("n")).alias("avg_transaction"),
        *[F.col(f"u_{c}").cast("double").alias(_total_name(c)) for c in categories],
    )


def dense_grid(stats: DataFrame, first_day: int = FIRST_DAY, last_day: int = LAST_DAY) -> DataFrame:
    """Give every account of ``stats`` a row for each report day, zeros in the gaps.

    Each row of an account also stands for the days up to the account's next row,
    the first one for those before it, so the gaps are filled without a join.
    """
    # Rows that match no report day only say that the account exists.
    day = F.when(F.col("account_id").isNotNull() & F.col("transaction_day").isNotNull(), F.col("transaction_day")).otherwise(F.lit(first_day - 1))
    measures = [c for c in stats.columns if c not in ("transaction_day", "account_id")]
    in_order = Window.partitionBy("account_id").orderBy("__day")
    spans = stats.withColumn("__day", day).select(
        "account_id",
        "__day",
        *measures,
        F.when(F.lag("__day").over(in_order).isNull(), F.lit(first_day)).otherwise(F.greatest("__day", F.lit(first_day))).alias("__from"),
        F.least(F.greatest("__day", F.lead("__day", 1, last_day + 1).over(in_order) - 1), F.lit(last_day)).alias("__to"),
    )
    grid = spans.where("__from <= __to").withColumn("transaction_day", F.explode(F.sequence("__from", "__to")))
    return grid.select(
        F.col("transaction_day").cast("int").alias("transaction_day"),
        "account_id",
        *[F.coalesce(F.when(F.col("transaction_day") == F.col("__day"), F.col(m)), F.lit(0.0)).alias(m) for m in measures],
    )


def stats_coverage(stats: DataFrame) -> DataFrame:
    """One row: how many statistics rows there are and how many distinct accounts they cover."""
    return stats.agg(
        F.count(F.lit(1)).alias("stats_rows"),
        F.count_distinct("account_id").alias("distinct_accounts"),
    )


def covered_accounts(stats: DataFrame) -> DataFrame:
    """The distinct accounts of ``stats`` in code-point order of their ids."""
    return stats.select("account_id").distinct().orderBy("account_id")


BLOCK_DAYS = 8


def _block_of(report_day: Column) -> Column:
    return F.floor(report_day / BLOCK_DAYS)


def _blocks_of(day: Column, width: int) -> Column:
    """The blocks of the report days whose window contains ``day``."""
    return F.sequence(_block_of(day + 1), _block_of(day + width))


# A caller's aggregator maps the columns of one window's rows to aggregate
# expressions; it runs inside Spark's own aggregation.
ColumnAggregator = Callable[[], Sequence[Column]]


def trailing_stats_aggregator() -> list[Column]:
    """The default aggregator: the statistics of :func:`trailing_stats`, from window rows."""
    amount = F.col("transaction_amount")
    units = exact_amount(amount)
    return [
        F.max(amount).alias("max_transaction"),
        (F.sum(units).cast("double") / F.count(F.lit(1))).alias("avg_transaction"),
        *[
            F.coalesce(F.sum(F.when(category_is(c), units)), F.lit(0)).cast("double").alias(_total_name(c))
            for c in TOTAL_CATEGORIES
        ],
    ]


def window_aggregate(
    txn: DataFrame,
    aggregator: ColumnAggregator = trailing_stats_aggregator,
    width: int = WIDTH,
    first_day: int = FIRST_DAY,
    last_day: int = LAST_DAY,
) -> DataFrame:
    """Apply ``aggregator`` to every non-empty (report day, account) window.

    Returns one row per window with ``transaction_day`` (the report day),
    ``account_id`` and the aggregator's columns. Rows are gathered by account and
    block of report days, at most twice where a window crosses a block's border,
    and copied to report days within the task. So a task holds its own windows
    only, and not those of all accounts in a file.
    """
    rows = usable(txn).where(F.col("transaction_day").between(first_day - width, last_day - 1))
    placed = gathered(rows.withColumn("__block", F.explode(_blocks_of(F.col("transaction_day"), width))), "account_id", "__block")
    pairs = placed.withColumn("report_day", report_days_of(F.col("transaction_day"), width)).where(
        (_block_of(F.col("report_day")) == F.col("__block")) & F.col("report_day").between(first_day, last_day)
    )
    return pairs.groupBy(F.col("report_day").alias("transaction_day"), "account_id", "__block").agg(*aggregator()).drop("__block")


PandasAggregator = Callable[[int, str, pd.DataFrame], pd.DataFrame]


def window_apply_in_pandas(
    txn: DataFrame,
    fn: PandasAggregator,
    schema: T.StructType | str,
    width: int = WIDTH,
    first_day: int = FIRST_DAY,
    last_day: int = LAST_DAY,
) -> DataFrame:
    """Apply a pandas function to the rows of each non-empty window.

    ``fn(report_day, account_id, rows)`` receives the window's transactions as
    a pandas DataFrame and returns a pandas DataFrame matching ``schema``. Use
    it only for logic that aggregate expressions cannot state: every window
    is handed to Python whole, so one window must fit in a task's memory.
    """

    def run(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        report_day, account_id = key
        return fn(int(report_day), account_id, rows.drop(columns=["report_day"]))

    pairs = calendar_window_join(txn, width, first_day, last_day)
    return pairs.groupBy("report_day", "account_id").applyInPandas(run, schema)


def window_documents(
    txn: DataFrame, width: int = WIDTH, first_day: int = FIRST_DAY, last_day: int = LAST_DAY
) -> DataFrame:
    """Per (report day, account), the window's transactions as a nested, sorted list.

    The list is the input a caller's aggregator sees; it is ordered by day,
    id, category (nulls first) and amount so the document is deterministic.
    Rows are first gathered into one sorted list per (account, day). Those lists
    are shuffled once by account and block of report days, at most twice where a
    window crosses a block's border, and joined in day order within the task. The
    blocks spread a busy account over several tasks.
    """
    rows = usable(txn).where(F.col("transaction_day").between(first_day - width, last_day - 1))
    item = F.struct(
        "transaction_day", "transaction_id", F.col("category").isNotNull().alias("__has_cat"),
        "category", "transaction_amount",
    )
    per_day = rows.groupBy("account_id", "transaction_day").agg(
        F.sort_array(F.collect_list(item)).alias("__items")
    )
    in_order = Window.partitionBy("account_id", "__block").orderBy("transaction_day")
    until_next = F.least(F.lit(width), F.lead("transaction_day").over(in_order) - F.col("transaction_day"))
    ended = per_day.withColumn("__block", F.explode(_blocks_of(F.col("transaction_day"), width))).select(
        "account_id",
        "__block",
        F.sequence(F.col("transaction_day") + 1, F.col("transaction_day") + until_next).alias("__reports"),
        F.collect_list(F.struct("transaction_day", "__items")).over(in_order.rangeBetween(1 - width, 0)).alias("__days"),
    )
    reports = ended.withColumn("transaction_day", F.explode("__reports")).where(
        (_block_of(F.col("transaction_day")) == F.col("__block")) & F.col("transaction_day").between(first_day, last_day)
    )
    in_window = F.filter("__days", lambda d: d["transaction_day"] >= F.col("transaction_day") - width)
    docs = reports.select("transaction_day", "account_id", F.flatten(F.transform(in_window, lambda d: d["__items"])).alias("__items"))
    return docs.select(
        F.col("transaction_day").cast("int").alias("transaction_day"),
        "account_id",
        F.transform(
            "__items",
            lambda x: F.struct(
                x["transaction_id"].alias("transaction_id"),
                x["transaction_day"].alias("transaction_day"),
                x["category"].alias("category"),
                x["transaction_amount"].alias("transaction_amount"),
            ),
        ).alias("transactions"),
        F.size("__items").cast("int").alias("txn_count"),
    )


def customer_trailing_totals(
    txn: DataFrame,
    accounts: DataFrame,
    width: int = WIDTH,
    first_day: int = FIRST_DAY,
    last_day: int = LAST_DAY,
) -> DataFrame:
    """Per (report day, customer): active accounts, count, total and maximum over the window.

    Ownership is the distinct (account, customer) pairs of the account master;
    an account listed under two customers counts for both. The log is reduced
    to (account, day) rows before it meets the ownership table, so the join
    never sees the raw rows of a busy account.
    """
    owners = (
        accounts.where(F.col("account_id").isNotNull() & F.col("customer_id").isNotNull())
        .select("account_id", "customer_id")
        .distinct()
    )
    rows = txn.where(F.col("transaction_day").between(first_day - width, last_day - 1))
    daily = daily_units(rows, categories=(), unit=exact_amount).select(
        "account_id", "transaction_day", F.col("n").alias("txn_count"),
        F.col("units").alias("total_amount"), "max_amount",
    )
    owned = daily.join(owners, "account_id")
    windows = owned.select(
        report_days_of(F.col("transaction_day"), width).alias("report_day"),
        "customer_id", "account_id", "txn_count", "total_amount", "max_amount",
    ).where(F.col("report_day").between(first_day, last_day))
    per_account = gathered(windows, "report_day", "customer_id").groupBy("report_day", "customer_id", "account_id").agg(
        F.sum("txn_count").alias("txn_count"),
        F.sum("total_amount").alias("total_amount"),
        F.max("max_amount").alias("max_amount"),
    )
    return per_account.groupBy("report_day", "customer_id").agg(
        F.count(F.lit(1)).alias("active_accounts"),
        F.sum("txn_count").alias("txn_count"),
        F.sum("total_amount").alias("total_amount"),
        F.max("max_amount").alias("max_amount"),
    ).select(
        F.col("report_day").cast("int").alias("transaction_day"),
        "customer_id", "active_accounts", "txn_count",
        F.col("total_amount").cast("double").alias("total_amount"), "max_amount",
    )
