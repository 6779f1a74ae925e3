"""Occupancy queries and jobs, each a function of (spark, data_dir).

The DuckDB statements beside them find where groups start with ``NOT
EXISTS`` over earlier stays instead of a running maximum, then number the
groups by counting starts; the test suite compares the two methods.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerframe.operators import documents, occupancy
from ledgerframe.plans.storage import fresh_dir, write_table
from ledgerframe.sources import conform
from ledgerframe.sources.tables import read_stays

# Counted stays in processing order per address, each with its group number:
# a stay opens a group when no stay processed before it at the address ends
# on or after its start.
_ASSIGNED_SQL = """
s AS (
  SELECT customer_id, address_id, from_date, to_date,
         row_number() OVER (PARTITION BY address_id ORDER BY from_date, to_date, customer_id) AS pos
  FROM occupancy WHERE to_date IS NOT NULL
),
flagged AS (
  SELECT s.*, NOT EXISTS (
    SELECT 1 FROM s p WHERE p.address_id = s.address_id AND p.pos < s.pos AND p.to_date >= s.from_date
  ) AS opens
  FROM s
),
assigned AS (
  SELECT *, sum(CASE WHEN opens THEN 1 ELSE 0 END) OVER (PARTITION BY address_id ORDER BY pos) AS group_seq
  FROM flagged
)"""

OCCUPANCY_GROUP_ASSIGNMENT_SQL = f"""
WITH {_ASSIGNED_SQL.strip()}
SELECT customer_id, address_id, from_date, to_date, group_seq::INT AS group_seq FROM assigned
"""

_GROUPS_SQL = f"""
WITH {_ASSIGNED_SQL.strip()},
groups AS (
  SELECT address_id, group_seq, list(customer_id ORDER BY pos DESC) AS customer_ids,
         min(from_date) AS from_date, max(to_date) AS to_date, count(*) AS members,
         count(DISTINCT customer_id) AS residents
  FROM assigned GROUP BY 1, 2
)"""

OCCUPANCY_GROUPS_SQL = f"""
{_GROUPS_SQL}
SELECT address_id, customer_ids, from_date, to_date FROM groups
"""

OCCUPANCY_NUMBERED_GROUPS_SQL = f"""
{_GROUPS_SQL}
SELECT row_number() OVER (ORDER BY address_id, group_seq)::BIGINT AS group_id, customer_ids, address_id,
       from_date, to_date
FROM groups
"""

GROUP_MEMBER_TOTALS_SQL = f"""
{_GROUPS_SQL}
SELECT count(*) AS groups, coalesce(sum(len(customer_ids)), 0)::BIGINT AS members FROM groups
"""

OCCUPANCY_ADDRESS_SUMMARY_SQL = f"""
{_GROUPS_SQL}
SELECT g.address_id, sum(g.members)::BIGINT AS stays,
       (SELECT count(DISTINCT customer_id) FROM assigned a WHERE a.address_id = g.address_id) AS residents,
       count(*) AS groups, max(g.members) AS largest_group, min(g.from_date) AS first_day, max(g.to_date) AS last_day
FROM groups g GROUP BY 1
"""

OCCUPANCY_LARGEST_GROUPS_SQL = f"""
{_GROUPS_SQL}
SELECT row_number() OVER (ORDER BY members DESC, address_id, from_date, to_date)::INT AS rank,
       address_id, members, residents, from_date, to_date
FROM groups ORDER BY rank LIMIT 100
"""

OCCUPANCY_VACANCY_GAPS_SQL = f"""
{_GROUPS_SQL},
unended AS (SELECT address_id, min(from_date) AS since FROM occupancy WHERE to_date IS NULL GROUP BY 1),
spans AS (
  SELECT address_id, from_date, to_date FROM groups LEFT JOIN unended USING (address_id)
  WHERE to_date >= from_date AND (since IS NULL OR from_date < since)
  UNION ALL SELECT address_id, since, NULL FROM unended
),
nxt AS (
  SELECT address_id, to_date, lead(from_date) OVER (PARTITION BY address_id ORDER BY from_date) AS next_from
  FROM spans
)
SELECT address_id, to_date + 1 AS gap_from, next_from - 1 AS gap_to, next_from - to_date - 1 AS gap_days
FROM nxt WHERE next_from > to_date + 1
"""

OCCUPANCY_CO_RESIDENT_PAIRS_SQL = """
WITH s AS (SELECT DISTINCT * FROM occupancy WHERE to_date IS NOT NULL AND to_date >= from_date)
SELECT a.address_id, a.customer_id AS customer_id_1, b.customer_id AS customer_id_2,
       min(greatest(a.from_date, b.from_date)) AS first_shared_day,
       max(least(a.to_date, b.to_date)) AS last_shared_day
FROM s a JOIN s b ON a.address_id = b.address_id AND a.customer_id < b.customer_id
                 AND a.from_date <= b.to_date AND b.from_date <= a.to_date
GROUP BY 1, 2, 3
"""

OCCUPANCY_CUSTOMER_OVERLAPS_SQL = """
WITH s AS (SELECT DISTINCT * FROM occupancy WHERE to_date IS NOT NULL AND to_date >= from_date)
SELECT a.customer_id, a.address_id AS address_a, a.from_date AS from_a, a.to_date AS to_a,
       b.address_id AS address_b, b.from_date AS from_b, b.to_date AS to_b,
       (least(a.to_date, b.to_date) - greatest(a.from_date, b.from_date) + 1)::INT AS shared_days
FROM s a JOIN s b ON a.customer_id = b.customer_id AND a.address_id < b.address_id
                 AND a.from_date <= b.to_date AND b.from_date <= a.to_date
"""

OCCUPANCY_CUSTOMER_HISTORY_SQL = """
SELECT customer_id,
       list({'address_id': address_id, 'from_date': from_date, 'to_date': to_date}
            ORDER BY from_date, to_date NULLS LAST, address_id) AS stays,
       count(*)::INT AS stay_count, count(DISTINCT address_id)::INT AS addresses,
       min(from_date) AS first_day, max(to_date) AS last_day
FROM occupancy GROUP BY 1
"""

# Networks by reachability: each group links its members to its smallest
# member both ways, and every customer reaches everyone in its network.
CO_RESIDENCE_COMPONENTS_SQL = f"""
WITH RECURSIVE {_ASSIGNED_SQL.strip()},
grp AS (SELECT DISTINCT customer_id, address_id, group_seq FROM assigned),
heads AS (SELECT address_id, group_seq, min(customer_id) AS head FROM grp GROUP BY 1, 2),
links AS (
  SELECT g.customer_id AS a, h.head AS b FROM grp g JOIN heads h USING (address_id, group_seq)
  UNION SELECT h.head, g.customer_id FROM grp g JOIN heads h USING (address_id, group_seq)
),
reach(customer_id, other) AS (
  SELECT DISTINCT customer_id, customer_id FROM grp
  UNION
  SELECT r.customer_id, l.b FROM reach r JOIN links l ON l.a = r.other
),
comp AS (SELECT customer_id, min(other) AS component_id FROM reach GROUP BY 1)
SELECT customer_id, component_id, count(*) OVER (PARTITION BY component_id) AS component_size FROM comp
"""

OCCUPANCY_CONFORM_SQL = """
SELECT customer_id, address_id, from_date, to_date FROM occupancy
WHERE customer_id IS NOT NULL AND address_id IS NOT NULL AND from_date IS NOT NULL AND to_date IS NOT NULL
"""


def _stays(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_stays(spark, data_dir)


def occupancy_groups_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overlap groups numbered 1..N across addresses, written listed by group id descending."""
    groups = occupancy.number_groups(_stays(spark, data_dir))
    return write_table(groups.orderBy(F.desc("group_id")), fresh_dir(spark, "occupancy_groups"))


def occupancy_group_assignment_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return occupancy.assign_groups(_stays(spark, data_dir))


def occupancy_groups_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return occupancy.occupancy_groups(_stays(spark, data_dir))


def group_member_totals_query(spark: SparkSession, data_dir: str) -> DataFrame:
    groups = occupancy.occupancy_groups(_stays(spark, data_dir))
    return documents.nested_member_totals(groups, "customer_ids", "groups", "members")


def occupancy_address_summary_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return occupancy.address_summary(_stays(spark, data_dir))


def occupancy_largest_groups_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return occupancy.largest_groups(_stays(spark, data_dir))


def occupancy_vacancy_gaps_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return occupancy.vacancy_gaps(_stays(spark, data_dir))


def occupancy_co_resident_pairs_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return occupancy.co_resident_pairs(_stays(spark, data_dir))


def occupancy_customer_overlaps_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return occupancy.customer_overlaps(_stays(spark, data_dir))


def occupancy_customer_history_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return occupancy.customer_history(_stays(spark, data_dir))


def co_residence_components_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return occupancy.co_residence_components(_stays(spark, data_dir))


def occupancy_conform_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stays with all four fields; the rest are written to a quarantine table."""
    out = conform.conform_stays(_stays(spark, data_dir))
    write_table(out.quarantine, fresh_dir(spark, "occupancy_quarantine"))
    return out.rows
