"""Reports over observed days: the days on which any transaction happened.

Here the report days are not a fixed calendar but the distinct days of the
usable rows, and a report day whose window (the ``width`` days before it) is
empty for every account still gets one placeholder row. Rounded measures are
computed from exact minor units (see ``ledgerframe.functions.money``) and
rounded half away from zero.

The set of observed days is tiny compared with the log; it is fetched up to
a row bound and broadcast when it is within it, so the window rows are
matched to their report days without a shuffle on the day (which would put
each day's whole window in one task).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerframe.functions.money import exact_amount, half_up_mean_units, to_units, units_to_double
from ledgerframe.functions.predicates import STANDARD_CATEGORIES, TOTAL_CATEGORIES, category_is
from ledgerframe.operators.trailing import WIDTH, daily_units, report_days_of, usable, window_sums
from ledgerframe.plans.broadcast import bounded_broadcast
from ledgerframe.plans.storage import checkpoint

TXN_COLUMNS = ["transaction_id", "account_id", "transaction_day", "category", "transaction_amount"]


def observed_days(txn: DataFrame) -> DataFrame:
    """The distinct days of usable rows, whatever their range."""
    return usable(txn).select("transaction_day").distinct()


def uncovered_days(days: DataFrame, width: int = WIDTH) -> DataFrame:
    """Observed days whose window holds no observed day, hence no usable row at all."""
    covered = days.select(report_days_of(F.col("transaction_day"), width).alias("transaction_day"))
    return days.join(covered, "transaction_day", "left_anti")


def daily_totals(txn: DataFrame) -> DataFrame:
    """Total of all usable amounts per day, exact and rounded to two decimals."""
    return usable(txn).groupBy("transaction_day").agg(
        F.sum(exact_amount(F.col("transaction_amount"))).cast("double").alias("transaction_sum")
    )


def category_avg_pivot(txn: DataFrame, categories: Sequence[str] = STANDARD_CATEGORIES) -> DataFrame:
    """Per account, the rounded mean amount of each category as its own column.

    One row per account with a usable row; a cell is null when the account
    has no row of that category. Written as conditional aggregation, which is
    what a pivot over a fixed value list compiles to, in one pass.
    """
    units = to_units(F.col("transaction_amount"))
    sums = usable(txn).groupBy("account_id").agg(
        *[F.sum(F.when(category_is(c), units)).alias(f"__s_{c}") for c in categories],
        *[F.count(F.when(category_is(c), F.lit(1))).alias(f"__n_{c}") for c in categories],
    )
    return sums.select(
        "account_id",
        *[
            units_to_double(half_up_mean_units(f"__s_{c}", f"__n_{c}")).alias(f"{c.lower()}_avg")
            for c in categories
        ],
    )


def observed_window_join(txn: DataFrame, width: int = WIDTH) -> DataFrame:
    """Pair each observed day with every usable row of its window.

    A report day with an empty window keeps one row with all other columns
    null. The earliest observed day always has such a row.
    """
    rows = usable(txn).select(*TXN_COLUMNS)
    days = bounded_broadcast(observed_days(rows))
    report_days = days.withColumnRenamed("transaction_day", "report_day")
    pairs = rows.select(
        report_days_of(F.col("transaction_day"), width).alias("report_day"), *TXN_COLUMNS
    ).join(report_days, "report_day", "left_semi")
    empty = uncovered_days(days, width).select(
        F.col("transaction_day").alias("report_day"),
        *[F.lit(None).cast(rows.schema[c].dataType).alias(c) for c in TXN_COLUMNS],
    )
    return pairs.unionByName(empty)


def category_filter(txn: DataFrame, width: int = WIDTH, categories: Sequence[str] = TOTAL_CATEGORIES) -> DataFrame:
    """Window rows of observed report days restricted to ``categories``.

    Projects (report day, account, category, amount); null and other
    categories are dropped. Filtering before the copy to report days keeps
    the copies small.
    """
    rows = usable(txn)
    days = bounded_broadcast(observed_days(rows))
    picked = rows.where(F.col("category").isin(list(categories)))
    return picked.select(
        report_days_of(F.col("transaction_day"), width).alias("transaction_day"),
        "account_id",
        "category",
        "transaction_amount",
    ).join(days, "transaction_day", "left_semi")


def observed_windows(
    txn: DataFrame, width: int = WIDTH, categories: Sequence[str] = TOTAL_CATEGORIES
) -> tuple[DataFrame, DataFrame]:
    """Exact per-(report day, account) window sums for the observed report days.

    Returns the window table and the observed days. The compact daily table
    is checkpointed once and feeds both.
    """
    return windows_from_daily(checkpoint(daily_units(txn, categories, with_counts=True)), width, categories)


def windows_from_daily(
    daily: DataFrame, width: int = WIDTH, categories: Sequence[str] = TOTAL_CATEGORIES
) -> tuple[DataFrame, DataFrame]:
    """Window sums and observed days from a compact (account, day) table of :func:`daily_units`."""
    days = bounded_broadcast(daily.select("transaction_day").distinct())
    keep = ["account_id", "max_amount", "n", "units", *[f"u_{c}" for c in categories], *[f"n_{c}" for c in categories]]
    windows = window_sums(daily.select("transaction_day", *keep), width).join(
        days.withColumnRenamed("transaction_day", "report_day"), "report_day", "left_semi"
    )
    return windows, days


def daily_totals_from_daily(daily: DataFrame) -> DataFrame:
    """Daily totals from a compact (account, day) table."""
    return daily.groupBy("transaction_day").agg(units_to_double(F.sum("units")).alias("transaction_sum"))


def category_avg_from_daily(daily: DataFrame, categories: Sequence[str] = STANDARD_CATEGORIES) -> DataFrame:
    """The per-account category averages from a compact (account, day) table with counts."""
    sums = daily.groupBy("account_id").agg(
        *[F.sum(f"u_{c}").alias(f"__s_{c}") for c in categories],
        *[F.sum(f"n_{c}").alias(f"__n_{c}") for c in categories],
    )
    return sums.select(
        "account_id",
        *[
            units_to_double(half_up_mean_units(f"__s_{c}", f"__n_{c}")).alias(f"{c.lower()}_avg")
            for c in categories
        ],
    )


def _placeholders(days: DataFrame, width: int, values: dict[str, Column]) -> DataFrame:
    return uncovered_days(days, width).select(
        F.col("transaction_day").cast("int").alias("transaction_day"),
        F.lit(None).cast("string").alias("account_id"),
        *[v.alias(k) for k, v in values.items()],
    )


def window_max_avg(txn: DataFrame, width: int = WIDTH) -> DataFrame:
    """Per observed report day and account: the largest amount and the rounded mean.

    A report day with an empty window gives one row with null account and measures.
    """
    windows, days = observed_windows(txn, width)
    rows = windows.select(
        F.col("report_day").cast("int").alias("transaction_day"),
        "account_id",
        F.col("max_amount").alias("max_transaction_amount"),
        units_to_double(half_up_mean_units("units", "n")).alias("avg_transaction_amount"),
    )
    empty = _placeholders(
        days, width,
        {"max_transaction_amount": F.lit(None).cast("double"), "avg_transaction_amount": F.lit(None).cast("double")},
    )
    return rows.unionByName(empty)


def window_category_pivot(txn: DataFrame, width: int = WIDTH, categories: Sequence[str] = TOTAL_CATEGORIES) -> DataFrame:
    """Per observed report day and account, the rounded totals of ``categories`` as columns.

    Keys whose window holds none of the categories have no row; a cell is
    null when the window has none of that category.
    """
    windows, _ = observed_windows(txn, width, categories)
    any_cat = sum((F.col(f"n_{c}") for c in categories), F.lit(0)) > 0
    return windows.where(any_cat).select(
        F.col("report_day").cast("int").alias("transaction_day"),
        "account_id",
        *[
            F.when(F.col(f"n_{c}") > 0, units_to_double(F.col(f"u_{c}"))).alias(c.lower())
            for c in categories
        ],
    )


def observed_day_report(txn: DataFrame, width: int = WIDTH, keep_empty_days: bool = True) -> DataFrame:
    """The observed-day report: maximum, rounded mean and rounded AA/CC/FF totals.

    It is the full outer join of :func:`window_max_avg` and
    :func:`window_category_pivot` with zeros filled in, computed here from one
    aggregation. With ``keep_empty_days`` every report day with an empty window
    keeps one row with a null account and zero measures.
    """
    return report_from_windows(*observed_windows(txn, width), width=width, keep_empty_days=keep_empty_days)


def report_from_windows(
    windows: DataFrame, days: DataFrame, width: int = WIDTH, keep_empty_days: bool = True
) -> DataFrame:
    """The observed-day report from the window sums and observed days of :func:`windows_from_daily`."""
    rows = windows.select(
        F.col("report_day").cast("int").alias("transaction_day"),
        "account_id",
        F.col("max_amount").alias("max_transaction"),
        units_to_double(half_up_mean_units("units", "n")).alias("avg_transaction"),
        *[units_to_double(F.col(f"u_{c}")).alias(f"{c.lower()}_total") for c in TOTAL_CATEGORIES],
    )
    if not keep_empty_days:
        return rows
    zero = F.lit(0.0)
    empty = _placeholders(
        days, width,
        {"max_transaction": zero, "avg_transaction": zero, "aa_total": zero, "cc_total": zero, "ff_total": zero},
    )
    return rows.unionByName(empty)


def report_first_rows(report: DataFrame, n: int = 100) -> DataFrame:
    """The first ``n`` rows of a report by account (nulls first), then report day."""
    return report.orderBy(F.asc_nulls_first("account_id"), F.asc("transaction_day")).limit(n)
