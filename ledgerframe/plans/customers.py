"""Customer and account queries and jobs, each a function of (spark, data_dir).

Beside each query is a DuckDB statement over the same tables, registered as
views under their own names, stating the same result; the test suite
compares the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerframe.operators import documents
from ledgerframe.plans.storage import fresh_dir, write_nested_table, write_table
from ledgerframe.sources import conform
from ledgerframe.sources.tables import read_accounts, read_customers, read_stays, read_txn_log

# One name row per customer id: distinct rows, then the smallest (forename, surname), nulls last.
_NAMES_SQL = """
names AS (
  SELECT customer_id, forename, surname FROM (
    SELECT DISTINCT customer_id, forename, surname FROM customer_master
  ) QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY forename ASC NULLS LAST, surname ASC NULLS LAST) = 1
)"""

_DOCUMENTS_SQL = """
WITH {names},
acc AS (SELECT * FROM account_master WHERE customer_id IS NOT NULL AND balance IS NOT NULL),
lists AS (
  SELECT customer_id,
         list({{'customer_id': customer_id, 'account_id': account_id, 'balance': balance}}
              ORDER BY account_id, balance) AS accounts,
         count(*)::INT AS number_accounts, sum(balance)::BIGINT AS total_balance
  FROM acc GROUP BY 1
),
ids AS (SELECT customer_id FROM names UNION SELECT customer_id FROM lists)
SELECT ids.customer_id,
       CASE WHEN names.customer_id IS NULL THEN '' ELSE names.forename END AS forename,
       CASE WHEN names.customer_id IS NULL THEN '' ELSE names.surname END AS surname,
       coalesce(lists.accounts, []) AS accounts,
       coalesce(lists.number_accounts, 0)::INT AS number_accounts,
       coalesce(lists.total_balance, 0)::BIGINT AS total_balance,
       {mean} AS average_balance
FROM ids LEFT JOIN names USING (customer_id) LEFT JOIN lists USING (customer_id)
"""

CUSTOMER_DOCUMENTS_SQL = _DOCUMENTS_SQL.format(
    names=_NAMES_SQL.strip(),
    mean="CASE WHEN lists.number_accounts > 0 THEN lists.total_balance::DOUBLE / lists.number_accounts ELSE 0.0 END",
)

CUSTOMER_DOCUMENTS_INT_AVG_SQL = _DOCUMENTS_SQL.format(
    names=_NAMES_SQL.strip(),
    mean="CASE WHEN lists.number_accounts > 0 THEN (lists.total_balance // lists.number_accounts)::DOUBLE ELSE 0.0 END",
)

DOCUMENT_MEMBER_TOTALS_SQL = """
SELECT (SELECT count(*) FROM (SELECT customer_id FROM customer_master
                              UNION SELECT customer_id FROM account_master
                              WHERE customer_id IS NOT NULL AND balance IS NOT NULL)) AS documents,
       (SELECT count(*) FROM account_master WHERE customer_id IS NOT NULL AND balance IS NOT NULL) AS nested_accounts
"""

CUSTOMER_ACCOUNT_PAIRS_SQL = """
SELECT coalesce(c.customer_id, a.customer_id) AS customer_id,
       CASE WHEN c.customer_id IS NULL THEN NULL
            ELSE {'customer_id': c.customer_id, 'forename': c.forename, 'surname': c.surname} END AS customer,
       CASE WHEN a.customer_id IS NULL THEN NULL
            ELSE {'customer_id': a.customer_id, 'account_id': a.account_id, 'balance': a.balance} END AS account
FROM customer_master c
FULL JOIN (SELECT * FROM account_master WHERE customer_id IS NOT NULL) a ON c.customer_id = a.customer_id
"""

CUSTOMER_ACCOUNT_ORPHANS_SQL = """
SELECT DISTINCT 'customer_without_account' AS kind, customer_id, NULL::VARCHAR AS account_id
FROM customer_master c
WHERE NOT EXISTS (SELECT 1 FROM account_master a WHERE a.customer_id = c.customer_id)
UNION ALL
SELECT DISTINCT 'account_without_customer', customer_id, account_id
FROM account_master a
WHERE customer_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM customer_master c WHERE c.customer_id = a.customer_id)
"""

ACCOUNT_BALANCE_TOP_CUSTOMERS_SQL = """
SELECT row_number() OVER (ORDER BY total_balance DESC, customer_id ASC)::INT AS rank,
       customer_id, total_balance, number_accounts
FROM (SELECT customer_id, sum(balance)::BIGINT AS total_balance, count(*) AS number_accounts
      FROM account_master WHERE customer_id IS NOT NULL AND balance IS NOT NULL GROUP BY 1)
ORDER BY rank LIMIT 100
"""

DORMANT_ACCOUNTS_SQL = """
SELECT account_id, count(DISTINCT customer_id) AS owners, sum(balance)::BIGINT AS total_balance
FROM (SELECT DISTINCT customer_id, account_id, balance FROM account_master) a
WHERE NOT EXISTS (SELECT 1 FROM txn_log t WHERE t.account_id = a.account_id)
GROUP BY 1
"""

CUSTOMER_FULL_DOCUMENTS_SQL = f"""
WITH {_NAMES_SQL.strip()},
acc AS (
  SELECT customer_id,
         list({{'account_id': account_id, 'balance': balance}} ORDER BY account_id, balance)
           FILTER (WHERE balance IS NOT NULL) AS accounts,
         count(balance)::INT AS number_accounts, sum(balance)::BIGINT AS total_balance
  FROM account_master WHERE customer_id IS NOT NULL GROUP BY 1
),
st AS (
  SELECT customer_id,
         list({{'address_id': address_id, 'from_date': from_date, 'to_date': to_date}}
              ORDER BY from_date, to_date NULLS LAST, address_id) AS stays
  FROM occupancy GROUP BY 1
),
ids AS (SELECT customer_id FROM names UNION SELECT customer_id FROM acc UNION SELECT customer_id FROM st)
SELECT ids.customer_id,
       CASE WHEN names.customer_id IS NULL THEN '' ELSE names.forename END AS forename,
       CASE WHEN names.customer_id IS NULL THEN '' ELSE names.surname END AS surname,
       coalesce(acc.accounts, []) AS accounts,
       coalesce(acc.number_accounts, 0)::INT AS number_accounts,
       coalesce(acc.total_balance, 0)::BIGINT AS total_balance,
       CASE WHEN acc.number_accounts > 0 THEN acc.total_balance::DOUBLE / acc.number_accounts ELSE 0.0 END
         AS average_balance,
       coalesce(st.stays, []) AS stays
FROM ids LEFT JOIN names USING (customer_id) LEFT JOIN acc USING (customer_id) LEFT JOIN st USING (customer_id)
"""

ACCOUNT_MASTER_CONFORM_SQL = """
SELECT customer_id, account_id, balance FROM account_master
WHERE customer_id IS NOT NULL AND account_id IS NOT NULL AND balance IS NOT NULL
"""

CUSTOMER_MASTER_CONFORM_SQL = """
SELECT customer_id, any_value(forename) AS forename, any_value(surname) AS surname
FROM (SELECT DISTINCT customer_id, forename, surname FROM customer_master)
GROUP BY 1 HAVING count(*) = 1
"""


def customer_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer documents with the exact mean balance, written as a nested table."""
    docs = documents.customer_documents(read_customers(spark, data_dir), read_accounts(spark, data_dir))
    return write_nested_table(docs, fresh_dir(spark, "customer_documents"))


def customer_documents_int_avg_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return documents.customer_documents(
        read_customers(spark, data_dir), read_accounts(spark, data_dir), truncate_average=True
    )


def customer_account_pairs_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return documents.customer_account_pairs(read_customers(spark, data_dir), read_accounts(spark, data_dir))


def document_member_totals_query(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = documents.customer_documents(read_customers(spark, data_dir), read_accounts(spark, data_dir))
    return documents.nested_member_totals(docs, "accounts", "documents", "nested_accounts")


def customer_account_orphans_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return documents.customer_account_orphans(read_customers(spark, data_dir), read_accounts(spark, data_dir))


def account_balance_top_customers_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return documents.top_customers_by_balance(read_accounts(spark, data_dir))


def dormant_accounts_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return documents.dormant_accounts(read_accounts(spark, data_dir), read_txn_log(spark, data_dir))


def customer_full_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents combining names, accounts and stays, written as a nested table."""
    docs = documents.customer_full_documents(
        read_customers(spark, data_dir), read_accounts(spark, data_dir), read_stays(spark, data_dir)
    )
    return write_nested_table(docs, fresh_dir(spark, "customer_full_documents"))


def account_master_conform_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conforming account rows; the others are written to a quarantine table with their reason."""
    out = conform.conform_accounts(read_accounts(spark, data_dir))
    write_table(out.quarantine, fresh_dir(spark, "account_master_quarantine"))
    return out.rows


def customer_master_conform_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per consistent customer id; all rows of conflicting ids go to quarantine."""
    out = conform.conform_customers(read_customers(spark, data_dir))
    write_table(out.quarantine, fresh_dir(spark, "customer_master_quarantine"))
    return out.rows
