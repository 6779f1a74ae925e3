"""Household documents: people whose stays at an address overlap, with their accounts and transactions.

Accounts reach a household through any of its members, and one account may have
several of them as owners. The links are therefore made distinct per household
and account before balances and transactions are added, so that nothing counts twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerframe.functions.money import exact_amount
from ledgerframe.operators.documents import customer_names
from ledgerframe.operators.occupancy import assign_groups
from ledgerframe.plans.storage import checkpoint

HOUSEHOLD = ["address_id", "group_seq"]


def household_documents(stays: DataFrame, customers: DataFrame, accounts: DataFrame, txn: DataFrame) -> DataFrame:
    """One document for each household, with members, distinct accounts, total balance and transaction activity.

    Stays without an end, or that end before they start, don't count. The log is
    reduced to one row per account before it meets the households.
    """
    assigned = assign_groups(stays.where("to_date >= from_date"))
    members = checkpoint(
        assigned.groupBy(*HOUSEHOLD, "customer_id").agg(F.min("from_date").alias("from_date"), F.max("to_date").alias("to_date"))
    )
    names = customer_names(customers).withColumn("known", F.lit(True))
    name = [F.when(F.col("known"), F.col(c)).otherwise(F.lit("")).alias(c) for c in ("forename", "surname")]
    people = members.join(names, "customer_id", "left").groupBy(*HOUSEHOLD).agg(
        F.min("from_date").alias("from_date"),
        F.max("to_date").alias("to_date"),
        F.sort_array(F.collect_list(F.struct("customer_id", *name))).alias("members"),
    )
    owned = accounts.where("customer_id IS NOT NULL AND balance IS NOT NULL").select("customer_id", "account_id", "balance").distinct()
    held = members.join(owned, "customer_id").groupBy(*HOUSEHOLD, "account_id").agg(
        F.collect_set(F.struct("account_id", "balance")).alias("listed")
    )
    activity = txn.where("account_id IS NOT NULL AND transaction_day IS NOT NULL AND transaction_amount IS NOT NULL").groupBy("account_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum(exact_amount(F.col("transaction_amount"))).alias("total")
    )
    possessions = held.join(activity, "account_id", "left").groupBy(*HOUSEHOLD).agg(
        F.sort_array(F.flatten(F.collect_list("listed"))).alias("accounts"),
        F.sum(F.aggregate("listed", F.lit(0).cast("long"), lambda total, a: total + a["balance"])).alias("total_balance"),
        F.sum("n").alias("txn_count"),
        F.sum("total").cast("double").alias("txn_total"),
    )
    return people.join(possessions, HOUSEHOLD, "left").select(
        "address_id",
        "from_date",
        "to_date",
        "members",
        F.coalesce("accounts", F.array().cast("array<struct<account_id:string,balance:bigint>>")).alias("accounts"),
        F.coalesce("total_balance", F.lit(0)).cast("long").alias("total_balance"),
        F.coalesce("txn_count", F.lit(0)).cast("long").alias("txn_count"),
        F.coalesce("txn_total", F.lit(0.0)).alias("txn_total"),
    )
