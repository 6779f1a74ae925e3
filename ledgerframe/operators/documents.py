"""Customer documents: one nested row per customer id, and account audits.

Accounts are aggregated per customer *before* they meet the customer table:
the aggregate and the de-duplicated customers are then both hash-partitioned
on ``customer_id`` and join without another exchange. Aggregating first also
keeps an unmatched side from contributing an all-null element to a list.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerframe.plans.topk import global_top_k

ACCOUNT_ITEM = T.StructType(
    [
        T.StructField("customer_id", T.StringType()),
        T.StructField("account_id", T.StringType()),
        T.StructField("balance", T.LongType()),
    ]
)
STAY_ITEM = T.StructType(
    [
        T.StructField("address_id", T.StringType()),
        T.StructField("from_date", T.IntegerType()),
        T.StructField("to_date", T.IntegerType()),
    ]
)


def counted_accounts(accounts: DataFrame) -> DataFrame:
    """Account rows that name an owner and a balance; repeats each count."""
    return accounts.where(F.col("customer_id").isNotNull() & F.col("balance").isNotNull())


def customer_names(customers: DataFrame) -> DataFrame:
    """One (customer_id, forename, surname) per id.

    Rows are made distinct; if an id still has several, the names come from
    the row with the smallest (forename, surname) in code-point order, nulls
    last in each field.
    """
    key = F.struct(
        F.col("forename").isNull().alias("f_null"),
        F.col("forename").alias("forename"),
        F.col("surname").isNull().alias("s_null"),
        F.col("surname").alias("surname"),
    )
    picked = customers.select("customer_id", "forename", "surname").distinct().groupBy("customer_id").agg(
        F.min(key).alias("__name")
    )
    return picked.select("customer_id", F.col("__name.forename"), F.col("__name.surname"))


def _empty_array(item: T.DataType) -> Column:
    return F.array().cast(T.ArrayType(item))


def account_lists(accounts: DataFrame) -> DataFrame:
    """Per customer: the sorted list of counted accounts, their count and total balance."""
    item = F.struct("customer_id", "account_id", "balance")
    return counted_accounts(accounts).groupBy("customer_id").agg(
        F.sort_array(F.collect_list(item)).alias("accounts"),
        F.count(F.lit(1)).cast("int").alias("number_accounts"),
        F.sum("balance").alias("total_balance"),
    )


def customer_documents(customers: DataFrame, accounts: DataFrame, truncate_average: bool = False) -> DataFrame:
    """One document per customer id of either table, with nested accounts.

    Customers without accounts get an empty list, 0, 0 and 0.0; accounts
    whose customer is unknown get a document with empty-string names. The
    mean balance is the exact quotient, or with ``truncate_average`` the
    quotient truncated toward zero (as integer division computes it).
    """
    names = customer_names(customers).withColumn("__known", F.lit(True))
    lists = account_lists(accounts)
    docs = names.join(lists, "customer_id", "full")
    count = F.coalesce(F.col("number_accounts"), F.lit(0))
    total = F.coalesce(F.col("total_balance"), F.lit(0).cast("long"))
    if truncate_average:
        mean = F.when(count > 0, F.expr("coalesce(total_balance, 0) div number_accounts").cast("double"))
    else:
        mean = F.when(count > 0, total.cast("double") / count)
    known = F.col("__known").isNotNull()
    return docs.select(
        "customer_id",
        F.when(known, F.col("forename")).otherwise(F.lit("")).alias("forename"),
        F.when(known, F.col("surname")).otherwise(F.lit("")).alias("surname"),
        F.coalesce(F.col("accounts"), _empty_array(ACCOUNT_ITEM)).alias("accounts"),
        count.cast("int").alias("number_accounts"),
        total.alias("total_balance"),
        F.coalesce(mean, F.lit(0.0)).alias("average_balance"),
    )


def customer_account_pairs(customers: DataFrame, accounts: DataFrame) -> DataFrame:
    """Full outer pairing of customer rows and account rows on customer id.

    Each side is kept whole as a nullable struct; the key comes from
    whichever side is present. Account rows without an owner are left out.
    Written as the matched pairs plus the unmatched rows of each side (anti
    joins against the other side's distinct ids): adaptive execution can split
    a very busy customer across tasks in those joins, which it cannot do in a
    full outer join.
    """
    c = customers.select("customer_id", F.struct("customer_id", "forename", "surname").alias("customer"))
    a = accounts.where(F.col("customer_id").isNotNull()).select(
        "customer_id", F.struct("customer_id", "account_id", "balance").alias("account")
    )
    matched = c.join(a, "customer_id")
    lonely_customers = c.join(a.select("customer_id").distinct(), "customer_id", "left_anti").withColumn(
        "account", F.lit(None).cast(a.schema["account"].dataType)
    )
    lonely_accounts = a.join(c.select("customer_id").distinct(), "customer_id", "left_anti").withColumn(
        "customer", F.lit(None).cast(c.schema["customer"].dataType)
    )
    cols = ["customer_id", "customer", "account"]
    return matched.select(*cols).unionByName(lonely_customers.select(*cols)).unionByName(lonely_accounts.select(*cols))


def nested_member_totals(docs: DataFrame, array_col: str, docs_col: str, members_col: str) -> DataFrame:
    """One row: the number of documents and the total length of their nested lists."""
    return docs.agg(
        F.count(F.lit(1)).alias(docs_col),
        F.coalesce(F.sum(F.size(array_col)), F.lit(0)).cast("long").alias(members_col),
    )


def customer_account_orphans(customers: DataFrame, accounts: DataFrame) -> DataFrame:
    """Customers no account names, and (customer, account) pairs whose customer is unknown."""
    ids = customers.select("customer_id").distinct()
    named = accounts.where(F.col("customer_id").isNotNull()).select("customer_id").distinct()
    lonely = ids.join(named, "customer_id", "left_anti").select(
        F.lit("customer_without_account").alias("kind"), "customer_id", F.lit(None).cast("string").alias("account_id")
    )
    orphans = (
        accounts.where(F.col("customer_id").isNotNull())
        .select("customer_id", "account_id")
        .distinct()
        .join(ids, "customer_id", "left_anti")
        .select(F.lit("account_without_customer").alias("kind"), "customer_id", "account_id")
    )
    return lonely.unionByName(orphans)


def top_customers_by_balance(accounts: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` customers with the largest total balance, ties by id, with account counts."""
    totals = counted_accounts(accounts).groupBy("customer_id").agg(
        F.sum("balance").alias("total_balance"), F.count(F.lit(1)).alias("number_accounts")
    )
    top = global_top_k(totals, [F.desc("total_balance"), F.asc("customer_id")], k)
    return top.select("rank", "customer_id", "total_balance", "number_accounts")


def dormant_accounts(accounts: DataFrame, txn: DataFrame) -> DataFrame:
    """Accounts of the account master that no transaction names (exact text).

    The log side is reduced to its distinct account ids (partial aggregation
    absorbs busy accounts) before the anti-join.
    """
    used = txn.where(F.col("account_id").isNotNull()).select("account_id").distinct()
    per_account = accounts.select("customer_id", "account_id", "balance").distinct().groupBy("account_id").agg(
        F.count_distinct("customer_id").alias("owners"), F.sum("balance").alias("total_balance")
    )
    return per_account.join(used, "account_id", "left_anti")


def stay_sort_item() -> Column:
    """Sort key and payload of a stay: by start, end (nulls last), then address."""
    return F.struct(
        F.col("from_date").alias("k_from"),
        F.col("to_date").isNull().alias("k_open"),
        F.col("to_date").alias("k_to"),
        F.col("address_id").alias("k_address"),
    )


def sorted_stays(items: Column) -> Column:
    """Drop the sort-key fields of a sorted list of :func:`stay_sort_item` structs."""
    return F.transform(
        F.sort_array(items),
        lambda x: F.struct(
            x["k_address"].alias("address_id"), x["k_from"].alias("from_date"), x["k_to"].alias("to_date")
        ),
    )


def customer_full_documents(customers: DataFrame, accounts: DataFrame, stays: DataFrame) -> DataFrame:
    """One document per customer id of any of the three tables: names, accounts and stays.

    The three per-customer aggregates are all partitioned on ``customer_id``,
    so the two full joins add no exchange.
    """
    names = customer_names(customers).withColumn("__known", F.lit(True))
    accts = (
        accounts.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.sort_array(F.collect_list(F.when(F.col("balance").isNotNull(), F.struct("account_id", "balance")))).alias(
                "accounts"
            ),
            F.count("balance").cast("int").alias("number_accounts"),
            F.sum("balance").alias("total_balance"),
        )
    )
    lived = stays.groupBy("customer_id").agg(sorted_stays(F.collect_list(stay_sort_item())).alias("stays"))
    docs = names.join(accts, "customer_id", "full").join(lived, "customer_id", "full")
    count = F.coalesce(F.col("number_accounts"), F.lit(0))
    total = F.coalesce(F.col("total_balance"), F.lit(0).cast("long"))
    known = F.col("__known").isNotNull()
    return docs.select(
        "customer_id",
        F.when(known, F.col("forename")).otherwise(F.lit("")).alias("forename"),
        F.when(known, F.col("surname")).otherwise(F.lit("")).alias("surname"),
        F.coalesce(
            F.col("accounts"),
            _empty_array(T.StructType([ACCOUNT_ITEM["account_id"], ACCOUNT_ITEM["balance"]])),
        ).alias("accounts"),
        count.cast("int").alias("number_accounts"),
        total.alias("total_balance"),
        F.coalesce(F.when(count > 0, total.cast("double") / count), F.lit(0.0)).alias("average_balance"),
        F.coalesce(F.col("stays"), _empty_array(STAY_ITEM)).alias("stays"),
    )
