"""Small hand-built inputs with known answers, including the awkward cases."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from ledgerframe import schemas
from ledgerframe.operators import documents, occupancy, quality, reports, trailing
from ledgerframe.sources import conform

LOADED = dt.datetime(2026, 5, 1, 12, 0, 0)


def txn_df(spark, rows):
    """Rows of (id, account, day, category, amount) as a transaction log."""
    return spark.createDataFrame([(*r, LOADED) for r in rows], schemas.TXN_LOG)


def two_account_transactions(spark):
    rows = [(f"T{i:05d}", "ACCOUNT1", i, "AA", 200.0) for i in range(1, 6)]
    rows.append(("T00006", "ACCOUNT1", 5, "CC", 200.0))
    rows += [(f"T{i:05d}", "ACCOUNT2", i - 6, "AA", 100.0) for i in range(7, 12)]
    rows.append(("T00012", "ACCOUNT2", 5, "CC", 100.0))
    return txn_df(spark, rows)


def as_dict(df, key=("transaction_day", "account_id")):
    return {tuple(r[k] for k in key): r.asDict() for r in df.collect()}


def test_two_account_trailing_stats(spark):
    stats = as_dict(trailing.trailing_stats(two_account_transactions(spark)))
    assert len(stats) == 18
    aa = {2: 200, 3: 400, 4: 600, 5: 800, 6: 1000, 7: 800, 8: 600, 9: 400, 10: 200}
    cc = {2: 0, 3: 0, 4: 0, 5: 0, 6: 200, 7: 200, 8: 200, 9: 200, 10: 200}
    for day in range(2, 11):
        one, two = stats[(day, "ACCOUNT1")], stats[(day, "ACCOUNT2")]
        assert one["aa_total"] == aa[day] and one["cc_total"] == cc[day] and one["ff_total"] == 0
        assert one["max_transaction"] == 200 and one["avg_transaction"] == 200
        assert two["aa_total"] * 2 == one["aa_total"] and two["max_transaction"] == 100


def test_two_account_dense_grid_and_floor(spark):
    txn = two_account_transactions(spark)
    floor = trailing.trailing_stats(txn, floor_max=True)
    assert floor.count() == 18
    grid = trailing.dense_grid(floor)
    assert grid.count() == 62
    assert grid.where((F.col("transaction_day") == 1) & (F.col("max_transaction") == 0)).count() == 2


def test_two_account_observed_report(spark):
    report = reports.observed_day_report(two_account_transactions(spark))
    rows = as_dict(report)
    assert len(rows) == 9
    assert rows[(1, None)] == {
        "transaction_day": 1, "account_id": None, "max_transaction": 0.0, "avg_transaction": 0.0,
        "aa_total": 0.0, "cc_total": 0.0, "ff_total": 0.0,
    }
    assert rows[(5, "ACCOUNT1")]["aa_total"] == 800.0 and rows[(5, "ACCOUNT1")]["cc_total"] == 0.0
    assert rows[(2, "ACCOUNT2")]["avg_transaction"] == 100.0


def test_two_account_side_reports(spark):
    txn = two_account_transactions(spark)
    totals = {r["transaction_day"]: r["transaction_sum"] for r in reports.daily_totals(txn).collect()}
    assert totals == {1: 300.0, 2: 300.0, 3: 300.0, 4: 300.0, 5: 600.0}
    pivot = {r["account_id"]: r.asDict() for r in reports.category_avg_pivot(txn).collect()}
    assert pivot["ACCOUNT1"]["aa_avg"] == 200.0 and pivot["ACCOUNT1"]["cc_avg"] == 200.0
    assert pivot["ACCOUNT2"]["aa_avg"] == 100.0 and pivot["ACCOUNT2"]["bb_avg"] is None


def test_window_excludes_report_day(spark):
    stats = trailing.trailing_stats(txn_df(spark, [("T1", "A", 10, "AA", 5.0)]))
    assert sorted(r["transaction_day"] for r in stats.collect()) == [11, 12, 13, 14, 15]


def test_calendar_end(spark):
    stats = trailing.trailing_stats(txn_df(spark, [("T1", "A", 30, "AA", 5.0), ("T2", "A", 31, "AA", 7.0)]))
    rows = stats.collect()
    assert [r["transaction_day"] for r in rows if r["transaction_day"] == 31] == [31]
    assert [r for r in rows if r["transaction_day"] == 31][0]["aa_total"] == 5.0


def test_negative_maximum(spark):
    txn = txn_df(spark, [("T1", "A", 3, "BB", -5.0), ("T2", "A", 3, "BB", -2.0)])
    plain = trailing.trailing_stats(txn).where("transaction_day = 4").first()
    floored = trailing.trailing_stats(txn, floor_max=True).where("transaction_day = 4").first()
    assert plain["max_transaction"] == -2.0 and floored["max_transaction"] == 0.0


def test_empty_windows_give_null_account_rows(spark):
    report = reports.observed_day_report(txn_df(spark, [("T1", "A", 1, "AA", 1.0), ("T2", "B", 10, "AA", 1.0)]))
    rows = report.collect()
    assert len(rows) == 2 and all(r["account_id"] is None for r in rows)
    assert not reports.observed_day_report(
        txn_df(spark, [("T1", "A", 1, "AA", 1.0)]), keep_empty_days=False
    ).collect()


def test_rounded_mean_from_exact_decimals(spark):
    txn = txn_df(spark, [("T1", "A", 1, "AA", 1.00), ("T2", "A", 1, "AA", 1.01), ("T3", "A", 2, "BB", 1.0)])
    row = reports.window_max_avg(txn).where("transaction_day = 2").first()
    assert row["avg_transaction_amount"] == 1.01
    neg = txn_df(spark, [("T1", "A", 1, "AA", -1.00), ("T2", "A", 1, "AA", -1.01), ("T3", "A", 2, "BB", 1.0)])
    assert reports.window_max_avg(neg).where("transaction_day = 2").first()["avg_transaction_amount"] == -1.01


def test_window_of_only_other_categories(spark):
    txn = txn_df(spark, [("T1", "A", 1, "BB", 4.0), ("T2", "B", 2, "BB", 1.0)])
    assert reports.window_category_pivot(txn).where("transaction_day = 2").count() == 0
    row = reports.observed_day_report(txn).where("transaction_day = 2").first()
    assert row["account_id"] == "A" and row["max_transaction"] == 4.0 and row["aa_total"] == 0.0


def test_categories_compare_exactly(spark):
    txn = txn_df(spark, [("T1", "A", 1, "aa", 4.0), ("T2", "A", 1, "AA​", 1.0), ("T3", "A", 1, None, 2.0)])
    row = trailing.trailing_stats(txn).where("transaction_day = 2").first()
    assert row["aa_total"] == 0.0 and row["max_transaction"] == 4.0 and row["avg_transaction"] == 7.0 / 3


def three_customers(spark):
    # Customers and accounts of a public exercise.
    customers = spark.createDataFrame(
        [("C00001", "Bill", "Wright"), ("C00002", "Bob", "Jones"), ("C00003", "John", "Ball")], schemas.CUSTOMER
    )
    accounts = spark.createDataFrame(
        [("C00001", "A001", 50), ("C00002", "A002", 100), ("C00003", "A003", 200), ("C00001", "A004", 300),
         ("C00003", "A005", 400), ("C00003", "A006", 500)],
        schemas.ACCOUNT,
    )
    return customers, accounts


def test_three_customer_documents(spark):
    customers, accounts = three_customers(spark)
    docs = {r["customer_id"]: r for r in documents.customer_documents(customers, accounts).collect()}
    assert len(docs) == 3
    first = docs["C00001"]
    assert (first["forename"], first["surname"]) == ("Bill", "Wright")
    assert [(a["account_id"], a["balance"]) for a in first["accounts"]] == [("A001", 50), ("A004", 300)]
    assert (first["number_accounts"], first["total_balance"], first["average_balance"]) == (2, 350, 175.0)
    assert docs["C00003"]["average_balance"] == pytest.approx(1100 / 3)
    truncated = {r["customer_id"]: r for r in documents.customer_documents(customers, accounts, True).collect()}
    assert truncated["C00003"]["average_balance"] == 366.0
    totals = documents.nested_member_totals(
        documents.customer_documents(customers, accounts), "accounts", "documents", "nested_accounts"
    ).first()
    assert (totals["documents"], totals["nested_accounts"]) == (3, 6)


def test_unmatched_sides_and_negative_means(spark):
    customers = spark.createDataFrame([("C1", "Ann", None), ("C2", "Bo", "Lee")], schemas.CUSTOMER)
    accounts = spark.createDataFrame(
        [("C1", "A1", -3), ("C1", "A2", -4), ("C9", "A9", 10), (None, "A0", 5), ("C1", "A3", None)], schemas.ACCOUNT
    )
    docs = {r["customer_id"]: r for r in documents.customer_documents(customers, accounts).collect()}
    assert set(docs) == {"C1", "C2", "C9"}
    assert docs["C1"]["average_balance"] == -3.5 and docs["C1"]["surname"] is None
    assert (docs["C2"]["accounts"], docs["C2"]["number_accounts"], docs["C2"]["total_balance"]) == ([], 0, 0)
    assert docs["C2"]["average_balance"] == 0.0
    assert (docs["C9"]["forename"], docs["C9"]["surname"]) == ("", "")
    truncated = {r["customer_id"]: r for r in documents.customer_documents(customers, accounts, True).collect()}
    assert truncated["C1"]["average_balance"] == -3.0


def test_pairs_keep_both_unmatched_sides(spark):
    customers = spark.createDataFrame([("C1", "Ann", "X"), ("C2", "Bo", "Y")], schemas.CUSTOMER)
    accounts = spark.createDataFrame([("C1", "A1", 1), ("C9", "A9", 2), (None, "A0", 3)], schemas.ACCOUNT)
    pairs = {r["customer_id"]: r for r in documents.customer_account_pairs(customers, accounts).collect()}
    assert set(pairs) == {"C1", "C2", "C9"}
    assert pairs["C2"]["account"] is None and pairs["C9"]["customer"] is None
    assert pairs["C1"]["account"]["account_id"] == "A1"


def stays_df(spark, rows):
    return spark.createDataFrame(rows, schemas.STAY)


def groups_of(spark, rows):
    out = occupancy.occupancy_groups(stays_df(spark, rows)).collect()
    return sorted((r["address_id"], r["customer_ids"], r["from_date"], r["to_date"]) for r in out)


def test_two_address_stays(spark):
    # Residents and addresses of a public exercise.
    rows = [("BILL", "PERTH", 819, 820), ("MARTIN", "STIRLING", 651, 820), ("BOB", "STIRLING", 819, 820),
            ("JACK", "STIRLING", 821, 823)]
    numbered = occupancy.number_groups(stays_df(spark, rows)).orderBy(F.desc("group_id")).collect()
    assert [(r["group_id"], r["customer_ids"], r["address_id"], r["from_date"], r["to_date"]) for r in numbered] == [
        (3, ["JACK"], "STIRLING", 821, 823),
        (2, ["BOB", "MARTIN"], "STIRLING", 651, 820),
        (1, ["BILL"], "PERTH", 819, 820),
    ]


def test_documented_example(spark):
    # Residents and addresses of a public exercise.
    rows = [("IND0003", "ADR001", 727, 803), ("IND0004", "ADR003", 651, 820), ("IND0007", "ADR003", 1710, 1825),
            ("IND0008", "ADR005", 29, 191), ("IND0001", "ADR003", 1777, 1825), ("IND0002", "ADR003", 1144, 1158)]
    groups = groups_of(spark, rows)
    assert len(groups) == 5
    assert ("ADR003", ["IND0001", "IND0007"], 1710, 1825) in groups


def test_chain_touching_and_adjacent(spark):
    groups = groups_of(spark, [("a", "X", 1, 5), ("b", "X", 5, 9), ("a", "X", 9, 12), ("d", "X", 13, 14)])
    assert groups == [("X", ["a", "b", "a"], 1, 12), ("X", ["d"], 13, 14)]


def test_nested_stays(spark):
    assert groups_of(spark, [("a", "X", 1, 100), ("b", "X", 10, 20), ("c", "X", 50, 60)]) == [
        ("X", ["c", "b", "a"], 1, 100)
    ]


def test_inverted_stay_opens_lonely_group(spark):
    assert groups_of(spark, [("a", "X", 10, 5), ("b", "X", 10, 20)]) == [("X", ["a"], 10, 5), ("X", ["b"], 10, 20)]


def test_open_stays_are_left_out(spark):
    assert groups_of(spark, [("a", "X", 1, None), ("b", "X", 2, 3)]) == [("X", ["b"], 2, 3)]


def test_empty_inputs_keep_schema(spark):
    txn = txn_df(spark, [])
    assert trailing.trailing_stats(txn).columns == schemas.DAY_ACCOUNT_STATS.names
    assert trailing.trailing_stats(txn).count() == 0
    coverage = trailing.stats_coverage(trailing.trailing_stats(txn)).first()
    assert (coverage["stats_rows"], coverage["distinct_accounts"]) == (0, 0)
    groups = occupancy.occupancy_groups(stays_df(spark, []))
    totals = documents.nested_member_totals(groups, "customer_ids", "groups", "members").first()
    assert (totals["groups"], totals["members"]) == (0, 0)
    profile = quality.quality_profile(txn).first()
    assert all(v == 0 for v in profile.asDict().values())


def test_conform_counts_add_up(spark, sf001):
    from ledgerframe.sources.tables import read_txn_log

    raw = read_txn_log(spark, sf001)
    out = conform.conform_txn_log(raw)
    assert out.rows.count() + out.quarantine.count() == raw.count()
    reasons = {r["reason"] for r in out.quarantine.select("reason").distinct().collect()}
    assert reasons <= {"account_id", "transaction_day", "transaction_amount"}


def test_conflicting_customers_quarantined(spark):
    customers = spark.createDataFrame(
        [("C1", "Ann", "Lee"), ("C1", "Ann", "Lee"), ("C2", "Bo", "X"), ("C2", "bo", "X"), ("C3", None, None)],
        schemas.CUSTOMER,
    )
    out = conform.conform_customers(customers)
    assert sorted(tuple(r) for r in out.rows.collect()) == [("C1", "Ann", "Lee"), ("C3", None, None)]
    assert out.quarantine.count() == 2


def feed_lines(spark, files):
    """Received files as (file_name, line_no, line) rows; every line is made up for the test."""
    rows = [(name, i + 1, line) for name, lines in files.items() for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, schemas.FEED_LINE)


HEADER = "﻿transactionId,accountId,transactionDay,category,transactionAmount"


def test_read_rejects_missing_or_retyped_columns(spark, tmp_path):
    from ledgerframe.sources.tables import read_table

    folder = os.path.join(tmp_path, "tables")
    spark.createDataFrame([("C1", "A1", "12")], "customer_id string, `account id` string, balance string").write.parquet(
        os.path.join(folder, "account_master.parquet")
    )
    with pytest.raises(ValueError, match="account_id, balance"):
        read_table(spark, folder, "account_master")


def test_vacancy_gaps(spark):
    rows = [("a", "X", 1, 5), ("b", "X", 6, 9), ("c", "X", 12, 14), ("d", "X", 20, 15), ("e", "X", 30, 31),
            ("f", "Y", 3, 3), ("g", "Z", 1, 2), ("h", "Z", 5, None), ("i", "Z", 9, 9), ("j", "Z", 20, 21)]
    got = sorted(tuple(r) for r in occupancy.vacancy_gaps(stays_df(spark, rows)).collect())
    assert got == [("X", 10, 11, 2), ("X", 15, 29, 15), ("Z", 3, 4, 2)]
