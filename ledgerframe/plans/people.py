"""Household, person and watchlist jobs, and DuckDB statements of the results that SQL can state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerframe.operators import households, occupancy, people
from ledgerframe.plans.storage import fresh_dir, write_nested_table
from ledgerframe.sources.tables import read_accounts, read_customers, read_stays, read_table, read_txn_log

HOUSEHOLD_DOCUMENTS_SQL = """
WITH s AS (SELECT DISTINCT * FROM occupancy WHERE to_date >= from_date),
o AS (
  SELECT *, max(to_date) OVER (PARTITION BY address_id ORDER BY from_date, to_date, customer_id
                               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest FROM s
), g AS (
  SELECT *, sum(CASE WHEN latest IS NULL OR from_date > latest THEN 1 ELSE 0 END)
              OVER (PARTITION BY address_id ORDER BY from_date, to_date, customer_id ROWS UNBOUNDED PRECEDING) AS seq FROM o
), h AS (SELECT address_id, seq, min(from_date) AS from_date, max(to_date) AS to_date FROM g GROUP BY 1, 2),
m AS (SELECT DISTINCT address_id, seq, customer_id FROM g),
names AS (
  SELECT customer_id, forename, surname FROM customer_master
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY forename NULLS LAST, surname NULLS LAST) = 1
), people AS (
  SELECT address_id, seq,
         list({'customer_id': m.customer_id, 'forename': CASE WHEN names.customer_id IS NULL THEN '' ELSE forename END,
               'surname': CASE WHEN names.customer_id IS NULL THEN '' ELSE surname END} ORDER BY m.customer_id) AS members
  FROM m LEFT JOIN names USING (customer_id) GROUP BY 1, 2
), held AS (
  SELECT DISTINCT address_id, seq, account_id, balance FROM m JOIN account_master USING (customer_id) WHERE balance IS NOT NULL
), listed AS (
  SELECT address_id, seq, list({'account_id': account_id, 'balance': balance} ORDER BY account_id, balance) AS accounts,
         sum(balance) AS total_balance FROM held GROUP BY 1, 2
), activity AS (
  SELECT address_id, seq, count(*) AS txn_count, sum(transaction_amount::DECIMAL(18, 2))::DOUBLE AS txn_total
  FROM (SELECT DISTINCT address_id, seq, account_id FROM held) JOIN txn_log USING (account_id)
  WHERE transaction_day IS NOT NULL AND transaction_amount IS NOT NULL GROUP BY 1, 2
)
SELECT address_id, from_date, to_date, members, coalesce(accounts, []) AS accounts, coalesce(total_balance, 0)::BIGINT AS total_balance,
       coalesce(txn_count, 0) AS txn_count, coalesce(txn_total, 0) AS txn_total
FROM h JOIN people USING (address_id, seq) LEFT JOIN listed USING (address_id, seq) LEFT JOIN activity USING (address_id, seq)
"""

CUSTOMER_NAME_DUPLICATES_SQL = """
WITH n AS (
  SELECT customer_id, regexp_replace(trim(lower(forename), ' '), ' +', ' ', 'g') AS forename,
         regexp_replace(trim(lower(surname), ' '), ' +', ' ', 'g') AS surname
  FROM customer_master
)
SELECT forename, surname, list(DISTINCT customer_id ORDER BY customer_id) AS customer_ids
FROM n WHERE forename <> '' AND surname <> '' GROUP BY 1, 2 HAVING count(DISTINCT customer_id) > 1
"""

OCCUPANCY_PEAK_RESIDENTS_SQL = """
WITH days AS (
  SELECT DISTINCT address_id, customer_id, unnest(range(from_date, to_date + 1))::INT AS day FROM occupancy WHERE to_date >= from_date
), n AS (SELECT address_id, day, count(*) AS residents FROM days GROUP BY 1, 2),
top AS (SELECT address_id, max(residents) AS peak_residents FROM n GROUP BY 1),
peak AS (
  SELECT address_id, peak_residents, min(day) AS first_peak_day, count(*) AS peak_days
  FROM n JOIN top USING (address_id) WHERE residents = peak_residents GROUP BY 1, 2
)
SELECT p.address_id, p.peak_residents, p.first_peak_day, p.peak_days, list(d.customer_id ORDER BY d.customer_id) AS customer_ids
FROM peak p JOIN days d ON d.address_id = p.address_id AND d.day = p.first_peak_day GROUP BY 1, 2, 3, 4
"""


def household_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Household documents, written as a nested table."""
    docs = households.household_documents(
        read_stays(spark, data_dir), read_customers(spark, data_dir), read_accounts(spark, data_dir), read_txn_log(spark, data_dir)
    )
    return write_nested_table(docs, fresh_dir(spark, "household_documents"))


def peak_residents_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return occupancy.peak_residents(read_stays(spark, data_dir))


def customer_name_duplicates_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return people.name_duplicates(read_customers(spark, data_dir))


def person_resolution_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One document per person from the records of all source systems, written as a nested table."""
    persons = people.resolved_persons(read_table(spark, data_dir, "person_records"))
    return write_nested_table(persons, fresh_dir(spark, "persons"))


def watchlist_exposure_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Steps from each connected customer to the nearest one on the watchlist."""
    return people.watchlist_exposure(
        read_customers(spark, data_dir), read_table(spark, data_dir, "watchlist"), read_accounts(spark, data_dir), read_stays(spark, data_dir)
    )


def watchlist_screening_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers whose name resembles one on the watchlist."""
    return people.watchlist_matches(read_customers(spark, data_dir), read_table(spark, data_dir, "watchlist"))
