"""Transaction-log queries and jobs, each a function of (spark, data_dir).

``data_dir`` is a folder holding the input tables as Parquet datasets. Jobs
also write their results under the session's shared folder and return the
written table. Beside each query is a DuckDB statement, over the same tables
registered as views under their own names, that states its result by a
different method (a real range join instead of copies to report days); the
test suite compares the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerframe.operators import quality, reports, trailing
from ledgerframe.functions.predicates import STANDARD_CATEGORIES
from ledgerframe.plans.storage import checkpoint, fresh_dir, write_table
from ledgerframe.sources.tables import read_accounts, read_txn_log

# Usable log rows with their amounts in exact cents, shared by the statements below.
USABLE_SQL = """
u AS (
  SELECT *, round(transaction_amount * 100)::BIGINT AS units
  FROM txn_log
  WHERE account_id IS NOT NULL AND transaction_day IS NOT NULL AND transaction_amount IS NOT NULL
)"""

TRAILING_STATS_SQL = f"""
WITH {USABLE_SQL},
r AS (SELECT range::INT AS report_day FROM range(1, 32))
SELECT r.report_day AS transaction_day, u.account_id,
       max(u.transaction_amount) AS max_transaction,
       (sum(u.units)::DOUBLE / 100) / count(*) AS avg_transaction,
       coalesce(sum(u.units) FILTER (WHERE u.category = 'AA'), 0)::DOUBLE / 100 AS aa_total,
       coalesce(sum(u.units) FILTER (WHERE u.category = 'CC'), 0)::DOUBLE / 100 AS cc_total,
       coalesce(sum(u.units) FILTER (WHERE u.category = 'FF'), 0)::DOUBLE / 100 AS ff_total
FROM r JOIN u ON u.transaction_day BETWEEN r.report_day - 5 AND r.report_day - 1
GROUP BY 1, 2
"""

TRAILING_STATS_FLOOR_SQL = f"""
SELECT transaction_day, account_id, greatest(max_transaction, 0.0) AS max_transaction,
       avg_transaction, aa_total, cc_total, ff_total
FROM ({TRAILING_STATS_SQL}) s
"""

# Exact mean of cents rounded half away from zero, back to a two-decimal double.
_HALF_UP_MEAN = "(sign(s) * ((2 * abs(s) + n) // (2 * n)))::DOUBLE / 100"

OBSERVED_WINDOWS_SQL = f"""
WITH {USABLE_SQL},
d AS (SELECT DISTINCT transaction_day AS report_day FROM u),
agg AS (
  SELECT d.report_day, u.account_id, max(u.transaction_amount) AS mx, sum(u.units) AS s, count(*) AS n,
         sum(u.units) FILTER (WHERE u.category = 'AA') AS aa,
         sum(u.units) FILTER (WHERE u.category = 'CC') AS cc,
         sum(u.units) FILTER (WHERE u.category = 'FF') AS ff
  FROM d JOIN u ON u.transaction_day BETWEEN d.report_day - 5 AND d.report_day - 1
  GROUP BY 1, 2
),
empty AS (
  SELECT report_day FROM d
  WHERE NOT EXISTS (SELECT 1 FROM u WHERE u.transaction_day BETWEEN d.report_day - 5 AND d.report_day - 1)
)"""

OBSERVED_DAY_REPORT_SQL = f"""
{OBSERVED_WINDOWS_SQL}
SELECT report_day::INT AS transaction_day, account_id, mx AS max_transaction,
       {_HALF_UP_MEAN} AS avg_transaction,
       coalesce(aa, 0)::DOUBLE / 100 AS aa_total, coalesce(cc, 0)::DOUBLE / 100 AS cc_total,
       coalesce(ff, 0)::DOUBLE / 100 AS ff_total
FROM agg
UNION ALL
SELECT report_day::INT, NULL, 0.0, 0.0, 0.0, 0.0, 0.0 FROM empty
"""

WINDOW_MAX_AVG_SQL = f"""
{OBSERVED_WINDOWS_SQL}
SELECT report_day::INT AS transaction_day, account_id, mx AS max_transaction_amount,
       {_HALF_UP_MEAN} AS avg_transaction_amount
FROM agg
UNION ALL
SELECT report_day::INT, NULL, NULL::DOUBLE, NULL::DOUBLE FROM empty
"""

WINDOW_CATEGORY_PIVOT_SQL = f"""
{OBSERVED_WINDOWS_SQL}
SELECT report_day::INT AS transaction_day, account_id,
       aa::DOUBLE / 100 AS aa, cc::DOUBLE / 100 AS cc, ff::DOUBLE / 100 AS ff
FROM agg
WHERE aa IS NOT NULL OR cc IS NOT NULL OR ff IS NOT NULL
"""

REPORT_FIRST_ROWS_SQL = f"""
SELECT * FROM ({OBSERVED_DAY_REPORT_SQL}) rep
ORDER BY account_id ASC NULLS FIRST, transaction_day ASC
LIMIT 100
"""

CALENDAR_WINDOW_JOIN_SQL = f"""
WITH {USABLE_SQL},
r AS (SELECT range::INT AS report_day FROM range(1, 32))
SELECT r.report_day, u.transaction_id, u.account_id, u.transaction_day, u.category, u.transaction_amount
FROM r JOIN u ON u.transaction_day BETWEEN r.report_day - 5 AND r.report_day - 1
"""

OBSERVED_WINDOW_JOIN_SQL = f"""
WITH {USABLE_SQL},
d AS (SELECT DISTINCT transaction_day AS report_day FROM u)
SELECT d.report_day::INT AS report_day, u.transaction_id, u.account_id, u.transaction_day, u.category,
       u.transaction_amount
FROM d LEFT JOIN u ON u.transaction_day BETWEEN d.report_day - 5 AND d.report_day - 1
"""

CATEGORY_FILTER_SQL = f"""
WITH {USABLE_SQL},
d AS (SELECT DISTINCT transaction_day AS report_day FROM u)
SELECT d.report_day::INT AS transaction_day, u.account_id, u.category, u.transaction_amount
FROM d JOIN u ON u.transaction_day BETWEEN d.report_day - 5 AND d.report_day - 1
WHERE u.category IN ('AA', 'CC', 'FF')
"""

DISTINCT_DAYS_SQL = f"""
WITH {USABLE_SQL}
SELECT DISTINCT transaction_day FROM u
"""

DAILY_TOTALS_SQL = f"""
WITH {USABLE_SQL}
SELECT transaction_day, sum(units)::DOUBLE / 100 AS transaction_sum FROM u GROUP BY 1
"""


def _pivot_mean(code: str) -> str:
    return (
        f"CASE WHEN count(*) FILTER (WHERE category = '{code}') > 0 THEN "
        f"(sign(sum(units) FILTER (WHERE category = '{code}')) * "
        f"((2 * abs(sum(units) FILTER (WHERE category = '{code}')) + count(*) FILTER (WHERE category = '{code}')) "
        f"// (2 * count(*) FILTER (WHERE category = '{code}'))))::DOUBLE / 100 END AS {code.lower()}_avg"
    )


CATEGORY_AVG_PIVOT_SQL = f"""
WITH {USABLE_SQL}
SELECT account_id, {", ".join(_pivot_mean(c) for c in ["AA", "BB", "CC", "DD", "EE", "FF", "GG"])}
FROM u GROUP BY 1
"""

ACCOUNT_DAY_TOTALS_SQL = f"""
WITH {USABLE_SQL}
SELECT account_id, transaction_day, count(*) AS txn_count, sum(units)::DOUBLE / 100 AS total_amount,
       max(transaction_amount) AS max_amount,
       coalesce(sum(units) FILTER (WHERE category = 'AA'), 0)::DOUBLE / 100 AS aa_total,
       coalesce(sum(units) FILTER (WHERE category = 'CC'), 0)::DOUBLE / 100 AS cc_total,
       coalesce(sum(units) FILTER (WHERE category = 'FF'), 0)::DOUBLE / 100 AS ff_total
FROM u GROUP BY 1, 2
"""

DENSE_GRID_SQL = f"""
WITH s AS ({TRAILING_STATS_FLOOR_SQL}),
a AS (SELECT DISTINCT account_id FROM s),
g AS (SELECT range::INT AS transaction_day, a.account_id FROM a, range(1, 32))
SELECT g.transaction_day, g.account_id,
       coalesce(s.max_transaction, 0.0) AS max_transaction, coalesce(s.avg_transaction, 0.0) AS avg_transaction,
       coalesce(s.aa_total, 0.0) AS aa_total, coalesce(s.cc_total, 0.0) AS cc_total,
       coalesce(s.ff_total, 0.0) AS ff_total
FROM g LEFT JOIN s USING (transaction_day, account_id)
"""

STATS_COVERAGE_SQL = f"""
SELECT count(*) AS stats_rows, count(DISTINCT account_id) AS distinct_accounts FROM ({TRAILING_STATS_SQL}) s
"""

WINDOW_DOCUMENTS_SQL = f"""
WITH {USABLE_SQL},
r AS (SELECT range::INT AS report_day FROM range(1, 32))
SELECT r.report_day AS transaction_day, u.account_id,
       list({{'transaction_id': u.transaction_id, 'transaction_day': u.transaction_day,
             'category': u.category, 'transaction_amount': u.transaction_amount}}
            ORDER BY u.transaction_day, u.transaction_id, u.category NULLS FIRST, u.transaction_amount) AS transactions,
       count(*)::INT AS txn_count
FROM r JOIN u ON u.transaction_day BETWEEN r.report_day - 5 AND r.report_day - 1
GROUP BY 1, 2
"""

CUSTOMER_TRAILING_TOTALS_SQL = f"""
WITH {USABLE_SQL},
o AS (SELECT DISTINCT account_id, customer_id FROM account_master
      WHERE account_id IS NOT NULL AND customer_id IS NOT NULL),
r AS (SELECT range::INT AS report_day FROM range(1, 32))
SELECT r.report_day AS transaction_day, o.customer_id, count(DISTINCT u.account_id) AS active_accounts,
       count(*) AS txn_count, sum(u.units)::DOUBLE / 100 AS total_amount, max(u.transaction_amount) AS max_amount
FROM r JOIN u ON u.transaction_day BETWEEN r.report_day - 5 AND r.report_day - 1
JOIN o ON o.account_id = u.account_id
GROUP BY 1, 2
"""

LATEST_VERSIONS_SQL = """
SELECT transaction_id, account_id, transaction_day, category, transaction_amount, loaded_at
FROM txn_log
QUALIFY row_number() OVER (PARTITION BY transaction_id
                           ORDER BY loaded_at DESC NULLS LAST, account_id DESC NULLS LAST, transaction_day DESC NULLS LAST,
                                    category DESC NULLS LAST, transaction_amount DESC NULLS LAST) = 1
"""

TRAILING_STATS_DEDUPED_SQL = TRAILING_STATS_SQL.replace(
    "FROM txn_log", f"FROM ({LATEST_VERSIONS_SQL}) latest"
)


def _txn(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_txn_log(spark, data_dir)


def trailing_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing five-day statistics for report days 1..31, written as a table."""
    stats = trailing.trailing_stats(_txn(spark, data_dir))
    return write_table(stats, fresh_dir(spark, "trailing_stats"))


def trailing_stats_floor_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same statistics with the maximum floored at zero, written as a table."""
    stats = trailing.trailing_stats(_txn(spark, data_dir), floor_max=True)
    return write_table(stats, fresh_dir(spark, "trailing_stats_floor"))


def observed_day_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The observed-day report with its two side reports, written in account then day order.

    Side reports: rounded daily totals and per-account category averages.
    The log is read once: its compact (account, day) table, with sums and
    counts for every standard category, feeds the report and both side reports.
    """
    txn = _txn(spark, data_dir)
    daily = checkpoint(trailing.daily_units(txn, STANDARD_CATEGORIES, with_counts=True))
    write_table(reports.daily_totals_from_daily(daily).orderBy("transaction_day"), fresh_dir(spark, "daily_totals"))
    write_table(
        reports.category_avg_from_daily(daily).orderBy("account_id"), fresh_dir(spark, "category_averages")
    )
    report = reports.report_from_windows(*reports.windows_from_daily(daily)).orderBy(
        F.asc_nulls_first("account_id"), "transaction_day"
    )
    return write_table(report, fresh_dir(spark, "observed_day_report"))


def trailing_stats_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return trailing.trailing_stats(_txn(spark, data_dir))


def dense_grid_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every account of the floored statistics times days 1..31, zeros in the gaps."""
    return trailing.dense_grid(trailing.trailing_stats(_txn(spark, data_dir), floor_max=True))


def stats_coverage_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row and distinct-account counts of the statistics; the sorted accounts are written beside."""
    stats = write_table(trailing.trailing_stats(_txn(spark, data_dir)), fresh_dir(spark, "trailing_stats"))
    write_table(trailing.covered_accounts(stats), fresh_dir(spark, "covered_accounts"))
    return trailing.stats_coverage(stats)


def report_first_rows_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.report_first_rows(reports.observed_day_report(_txn(spark, data_dir)))


def custom_aggregator_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The window aggregator API with the statistics aggregator as the caller's function."""
    return trailing.window_aggregate(_txn(spark, data_dir), trailing.trailing_stats_aggregator)


def calendar_window_join_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return trailing.calendar_window_join(_txn(spark, data_dir))


def observed_window_join_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.observed_window_join(_txn(spark, data_dir))


def category_filter_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.category_filter(_txn(spark, data_dir))


def distinct_days_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.observed_days(_txn(spark, data_dir))


def daily_totals_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.daily_totals(_txn(spark, data_dir))


def category_avg_pivot_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.category_avg_pivot(_txn(spark, data_dir))


def window_max_avg_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.window_max_avg(_txn(spark, data_dir))


def window_category_pivot_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.window_category_pivot(_txn(spark, data_dir))


def account_day_totals_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return trailing.account_day_totals(_txn(spark, data_dir))


def window_documents_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return trailing.window_documents(_txn(spark, data_dir))


def customer_trailing_totals_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return trailing.customer_trailing_totals(_txn(spark, data_dir), read_accounts(spark, data_dir))


def trailing_stats_deduped_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics over the latest version of each transaction id only."""
    return trailing.trailing_stats(quality.latest_versions(_txn(spark, data_dir)))


def trailing_stats_incremental_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the log's daily loads in order to a fresh statistics table and return its final state."""
    from ledgerframe.streaming.incremental import apply_daily_loads, compact_loads, read_incremental_stats

    table_dir = fresh_dir(spark, "trailing_stats_incremental")
    apply_daily_loads(spark, _txn(spark, data_dir), table_dir)
    compact_loads(spark, table_dir)
    return read_incremental_stats(spark, table_dir)
