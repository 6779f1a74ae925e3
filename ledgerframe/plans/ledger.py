"""Statement, screening and restatement jobs, each with a DuckDB statement of its result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerframe.operators import ledger
from ledgerframe.plans.storage import fresh_dir, write_table
from ledgerframe.sources.tables import read_accounts, read_txn_log

_USABLE = "account_id IS NOT NULL AND transaction_day IS NOT NULL AND transaction_amount IS NOT NULL"

ACCOUNT_STATEMENT_SQL = f"""
WITH latest AS (
  SELECT * FROM txn_log
  QUALIFY row_number() OVER (PARTITION BY transaction_id
                             ORDER BY loaded_at DESC, account_id DESC NULLS LAST, transaction_day DESC NULLS LAST,
                                      category DESC NULLS LAST, transaction_amount DESC NULLS LAST) = 1
)
SELECT account_id, row_number() OVER w AS entry_no, transaction_id, transaction_day, category, transaction_amount,
       (sum(transaction_amount::DECIMAL(18, 2)) OVER w)::DOUBLE AS running_total
FROM latest WHERE {_USABLE}
WINDOW w AS (PARTITION BY account_id ORDER BY transaction_day, transaction_id)
"""

TXN_SCREENING_SQL = f"""
WITH u AS (SELECT * FROM txn_log WHERE {_USABLE}),
keys AS (SELECT DISTINCT account_id, transaction_day FROM u WHERE transaction_day BETWEEN 1 AND 31),
w AS (
  SELECT k.account_id, k.transaction_day, count(u.account_id) AS window_count, max(u.transaction_amount) AS max_transaction,
         sum(u.transaction_amount::DECIMAL(18, 2))::DOUBLE / nullif(count(u.account_id), 0) AS avg_transaction
  FROM keys k LEFT JOIN u ON u.account_id = k.account_id AND u.transaction_day BETWEEN k.transaction_day - 5 AND k.transaction_day - 1
  GROUP BY 1, 2
),
o AS (SELECT account_id, list(DISTINCT customer_id ORDER BY customer_id) AS ids FROM account_master
      WHERE customer_id IS NOT NULL GROUP BY 1)
SELECT u.transaction_id, u.account_id, u.transaction_day, u.category, u.transaction_amount, coalesce(o.ids, []) AS customer_ids,
       w.window_count, w.max_transaction, w.avg_transaction, u.transaction_amount > w.max_transaction AS above_window
FROM u JOIN w USING (account_id, transaction_day) LEFT JOIN o USING (account_id)
"""

REPORT_RESTATEMENT_SQL = f"""
WITH u AS (SELECT * FROM txn_log WHERE {_USABLE}),
p AS (
  SELECT r.range::INT AS report_day, u.*, transaction_amount::DECIMAL(18, 2) AS amount,
         loaded_at >= TIMESTAMP '2026-05-01' + to_days((r.range - 1)::INT) AS late
  FROM u JOIN range(1, 32) r ON u.transaction_day BETWEEN r.range - 5 AND r.range - 1
)
SELECT report_day AS transaction_day, account_id, count(*) FILTER (NOT late) AS published_count, count(*) FILTER (late) AS late_count,
       max(transaction_amount) FILTER (NOT late) AS published_max,
       sum(amount) FILTER (NOT late)::DOUBLE / nullif(count(*) FILTER (NOT late), 0) AS published_avg,
       max(transaction_amount) AS current_max, sum(amount)::DOUBLE / count(*) AS current_avg,
       coalesce(sum(amount) FILTER (late AND category = 'AA')::DOUBLE, 0) AS aa_change,
       coalesce(sum(amount) FILTER (late AND category = 'CC')::DOUBLE, 0) AS cc_change,
       coalesce(sum(amount) FILTER (late AND category = 'FF')::DOUBLE, 0) AS ff_change
FROM p GROUP BY 1, 2 HAVING count(*) FILTER (late) > 0
"""


def account_statement_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The statements of all accounts, written as a table."""
    return write_table(ledger.account_statements(read_txn_log(spark, data_dir)), fresh_dir(spark, "account_statements"))


def txn_screening_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The transactions of days 1..31 beside their account's owners and trailing statistics."""
    return ledger.screened_transactions(read_txn_log(spark, data_dir), read_accounts(spark, data_dir))


def report_restatement_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The published trailing statistics that late transactions have changed since."""
    return ledger.restated_reports(read_txn_log(spark, data_dir))
