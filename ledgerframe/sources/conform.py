"""Give a raw table its declared record shape and set aside rows that cannot fit it.

Each function returns the conforming rows and a quarantine table. Conforming
rows keep their values unchanged: text is never trimmed or recased. The two
outputs together account for every input row.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerframe import schemas
from ledgerframe.functions.predicates import first_null


class Conformed(NamedTuple):
    rows: DataFrame
    quarantine: DataFrame


def shape(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the declared columns in order, cast to their declared types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def require(df: DataFrame, schema: T.StructType, required: Sequence[str]) -> Conformed:
    """Rows with all ``required`` columns present, and the rest tagged with the first missing one."""
    shaped = shape(df, schema)
    reason = first_null(list(required))
    return Conformed(
        shaped.where(reason.isNull()),
        shaped.withColumn("reason", reason).where(F.col("reason").isNotNull()),
    )


def conform_txn_log(txn: DataFrame) -> Conformed:
    """Transactions need an id, an account, a day and an amount; the category may be null."""
    return require(
        txn, schemas.TXN_LOG, ["transaction_id", "account_id", "transaction_day", "transaction_amount"]
    )


def conform_accounts(accounts: DataFrame) -> Conformed:
    """Accounts need an owner, an id and a balance."""
    return require(accounts, schemas.ACCOUNT, ["customer_id", "account_id", "balance"])


def conform_stays(stays: DataFrame) -> Conformed:
    """Stays need all four fields; stays ending before they start are kept."""
    return require(stays, schemas.STAY, ["customer_id", "address_id", "from_date", "to_date"])


def conform_customers(customers: DataFrame) -> Conformed:
    """One row per customer id; ids whose distinct rows disagree go to quarantine whole.

    Exact repeats count once. Names may be null. The quarantine holds every
    input row of a conflicting id.
    """
    shaped = shape(customers, schemas.CUSTOMER)
    per_id = shaped.distinct().groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("__versions"), F.min(F.struct("forename", "surname")).alias("__row")
    )
    rows = per_id.where(F.col("__versions") == 1).select("customer_id", "__row.forename", "__row.surname")
    conflicting = per_id.where(F.col("__versions") > 1).select("customer_id")
    quarantine = shaped.join(conflicting, "customer_id", "left_semi").withColumn(
        "reason", F.lit("conflicting_rows")
    )
    return Conformed(rows, quarantine)
