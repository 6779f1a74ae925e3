import datetime as dt

from ledgerframe import schemas

LOADED = dt.datetime(2026, 5, 1, 12, 0, 0)


def txn_rows_df(spark, rows):
    """(account, day, category, amount) tuples as a transaction log with generated ids."""
    data = [(f"T{i}", a, d, c, amt, LOADED) for i, (a, d, c, amt) in enumerate(rows)]
    return spark.createDataFrame(data, schemas.TXN_LOG)
