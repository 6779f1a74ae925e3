"""Declared record shapes of the input tables and of the main results."""

from pyspark.sql import types as T

TRANSACTION = T.StructType(
    [
        T.StructField("transaction_id", T.StringType()),
        T.StructField("account_id", T.StringType()),
        T.StructField("transaction_day", T.IntegerType()),
        T.StructField("category", T.StringType()),
        T.StructField("transaction_amount", T.DoubleType()),
    ]
)

TXN_LOG = T.StructType(TRANSACTION.fields + [T.StructField("loaded_at", T.TimestampNTZType())])

CUSTOMER = T.StructType(
    [
        T.StructField("customer_id", T.StringType()),
        T.StructField("forename", T.StringType()),
        T.StructField("surname", T.StringType()),
    ]
)

ACCOUNT = T.StructType(
    [
        T.StructField("customer_id", T.StringType()),
        T.StructField("account_id", T.StringType()),
        T.StructField("balance", T.LongType()),
    ]
)

STAY = T.StructType(
    [
        T.StructField("customer_id", T.StringType()),
        T.StructField("address_id", T.StringType()),
        T.StructField("from_date", T.IntegerType()),
        T.StructField("to_date", T.IntegerType()),
    ]
)

FEED_LINE = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

PERSON_RECORD = T.StructType(
    [
        T.StructField("record_id", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("forename", T.StringType()),
        T.StructField("surname", T.StringType()),
        T.StructField("birth_date", T.DateType()),
        T.StructField("email", T.StringType()),
        T.StructField("phone", T.StringType()),
        T.StructField("updated_at", T.TimestampNTZType()),
    ]
)

WATCHLIST_ENTRY = T.StructType(
    [T.StructField("entry_id", T.StringType()), T.StructField("names", T.ArrayType(T.StringType()))]
)

DAY_ACCOUNT_STATS = T.StructType(
    [
        T.StructField("transaction_day", T.IntegerType()),
        T.StructField("account_id", T.StringType()),
        T.StructField("max_transaction", T.DoubleType()),
        T.StructField("avg_transaction", T.DoubleType()),
        T.StructField("aa_total", T.DoubleType()),
        T.StructField("cc_total", T.DoubleType()),
        T.StructField("ff_total", T.DoubleType()),
    ]
)

GROUP = T.StructType(
    [
        T.StructField("group_id", T.LongType()),
        T.StructField("customer_ids", T.ArrayType(T.StringType())),
        T.StructField("address_id", T.StringType()),
        T.StructField("from_date", T.IntegerType()),
        T.StructField("to_date", T.IntegerType()),
    ]
)

# Input tables by name, with the record each one is read as.
TABLES = {
    "txn_log": TXN_LOG,
    "customer_master": CUSTOMER,
    "account_master": ACCOUNT,
    "occupancy": STAY,
    "txn_feed_lines": FEED_LINE,
    "person_records": PERSON_RECORD,
    "watchlist": WATCHLIST_ENTRY,
}
