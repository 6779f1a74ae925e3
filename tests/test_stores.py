"""Stored tables rewrite and read no more than they must. The rows are made up for these tests."""

import datetime as dt
import os

from ledgerframe import schemas
from ledgerframe.operators import history, people, trailing
from ledgerframe.plans.storage import shared_root

MAY = dt.datetime(2026, 5, 1)


def test_unrounded_sums_keep_very_large_and_very_small_amounts(spark):
    rows = [("T1", "A", 1, "AA", 12345678901234567890.0, MAY), ("T2", "B", 1, "AA", 0.00000000001234, MAY)]
    got = {r["account_id"]: r["avg_transaction"] for r in trailing.trailing_stats(spark.createDataFrame(rows, schemas.TXN_LOG)).collect()}
    assert got == {"A": 12345678901234567890.0, "B": 0.00000000001234}


def test_exposure_stores_stays_and_not_their_spans(spark):
    stays = spark.range(4000).selectExpr("concat('IND', id) AS customer_id", "concat('ADR', id div 2) AS address_id", "CAST(id AS INT) AS from_date", "CAST(id + 3000 AS INT) AS to_date")
    customers = spark.createDataFrame([("IND0", "Made", "Up")], schemas.CUSTOMER)
    watchlist = spark.createDataFrame([("W1", ["Made Up"])], schemas.TABLES["watchlist"])
    root = shared_root(spark).removeprefix("file:")

    def stored():
        return sum(os.path.getsize(os.path.join(folder, f)) for folder, _, files in os.walk(root) for f in files)

    before = stored()
    found = people.watchlist_exposure(customers, watchlist, spark.createDataFrame([], schemas.ACCOUNT), stays)
    assert sorted(map(tuple, found.collect())) == [("IND0", 0, "IND0"), ("IND1", 1, "IND0")]
    assert stored() - before < 4000 * 200


def test_digest_tells_tables_apart(spark):
    def digest(*rows):
        df = spark.createDataFrame(rows, "a string, b string")
        return df.agg(*history.digest(df)).first()

    some = digest(("x", None), ("y", "z"))
    assert some == digest(("y", "z"), ("x", None))
    assert some != digest((None, "x"), ("y", "z"))
    assert some != digest(("x", None), ("x", None), ("y", "z"))
    assert some != digest(("x", None), ("y", "y"))
