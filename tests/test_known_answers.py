"""Reports, audits and address summaries on small tables made up for these tests, with answers worked out by hand."""

import datetime as dt

import pytest

from ledgerframe import schemas
from ledgerframe.operators import occupancy, quality, reports, trailing

NOON = dt.datetime(2026, 5, 1, 12)
LATER = dt.datetime(2026, 5, 3)
ROWS = [
    ("T1", "A", 1, "AA", 1.0), ("T2", "A", 2, "BB", 2.0), ("T3", "B", 2, "CC", 3.0),
    ("T4", "B", 9, None, 4.0), ("T5", None, 4, "AA", 5.0), ("T6", "B", 3, "DD", 6.0),
]


def log_of(spark, rows):
    return spark.createDataFrame(rows, schemas.TXN_LOG)


def in_order(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.fixture(scope="module")
def txn(spark):
    return log_of(spark, [(*row, NOON) for row in ROWS])


def test_observed_days_need_a_usable_row(txn):
    assert in_order(reports.observed_days(txn)) == [(1,), (2,), (3,), (9,)]


def test_observed_days_meet_the_rows_of_the_five_days_before(txn):
    pairs = reports.observed_window_join(txn).select("report_day", "transaction_id")
    assert in_order(pairs) == [(1, None), (2, "T1"), (3, "T1"), (3, "T2"), (3, "T3"), (9, None)]


def test_category_filter_keeps_three_categories(txn):
    assert in_order(reports.category_filter(txn)) == [(2, "A", "AA", 1.0), (3, "A", "AA", 1.0), (3, "B", "CC", 3.0)]


def test_first_rows_begin_with_days_without_account(txn):
    report = reports.observed_day_report(txn)
    keys = [(None, 1), (None, 9), ("A", 2), ("A", 3), ("B", 3)]
    for n in (3, 100):
        assert [(r["account_id"], r["transaction_day"]) for r in reports.report_first_rows(report, n).collect()] == keys[:n]


def test_coverage_counts_rows_and_accounts(txn):
    stats = trailing.trailing_stats(txn)
    # A has rows for days 2 to 7, B for days 3 to 8 and 10 to 14.
    assert in_order(trailing.stats_coverage(stats)) == [(17, 2)]
    assert [r["account_id"] for r in trailing.covered_accounts(stats).collect()] == ["A", "B"]


def test_repeated_ids_and_their_latest_version(spark):
    first, second = ("T1", "A", 1, "AA", 1.0), ("T1", "A", 1, "AA", 2.0)
    txn = log_of(spark, [(*first, NOON), (*first, NOON), (*second, LATER), ("T2", "A", 1, "AA", 1.0, NOON)])
    assert in_order(quality.duplicate_ids(txn)) == [("T1", 3, 2, NOON, LATER)]
    assert in_order(quality.latest_versions(txn).select("transaction_id", "transaction_amount")) == [("T1", 2.0), ("T2", 1.0)]


def test_a_row_is_late_from_the_second_midnight_on(spark):
    txn = log_of(spark, [("T1", "A", 1, "AA", 1.0, NOON), ("T2", "A", 1, "AA", 1.0, LATER), ("T3", "A", None, "AA", 1.0, LATER)])
    assert in_order(quality.late_arrivals(txn)) == [(1, 2, 1, 24.0)]


def test_accounts_missing_from_the_master(spark, txn):
    accounts = spark.createDataFrame([("C1", "A", 5), ("C2", None, 5)], schemas.ACCOUNT)
    assert in_order(quality.unknown_accounts(txn, accounts)) == [("B", 3, 13.0, 2, 9)]


def test_accounts_ranked_by_their_total_of_the_day(txn):
    ranked = quality.top_accounts_per_day(txn).select("transaction_day", "rank", "account_id", "day_total")
    assert in_order(ranked) == [(1, 1, "A", 1.0), (2, 1, "B", 3.0), (2, 2, "A", 2.0), (3, 1, "B", 6.0), (9, 1, "B", 4.0)]


def test_quality_profile_counts_each_fault(spark):
    rows = [*ROWS, ROWS[0], ("T7", "A", 40, "ZZ", -1.0), ("T8", "A", None, "AA", None)]
    profile = quality.quality_profile(log_of(spark, [(*row, NOON) for row in rows])).first().asDict()
    assert profile == {
        "total_rows": 9, "null_account": 1, "null_day": 1, "null_category": 1, "null_amount": 1, "repeated_rows": 1,
        "repeated_ids": 1, "odd_category": 1, "day_outside": 1, "negative_amount": 1,
    }


def test_address_summary_and_largest_groups(spark):
    stays = spark.createDataFrame([("a", "X", 1, 5), ("b", "X", 4, 9), ("a", "X", 20, 21), ("c", "Y", 1, 2)], schemas.STAY)
    assert in_order(occupancy.address_summary(stays)) == [("X", 3, 2, 2, 2, 1, 21), ("Y", 1, 1, 1, 1, 1, 2)]
    assert in_order(occupancy.largest_groups(stays, 2)) == [(1, "X", 2, 2, 1, 9), (2, "X", 1, 1, 20, 21)]
    history = occupancy.customer_history(stays).select("customer_id", "stay_count", "addresses", "first_day", "last_day")
    assert in_order(history) == [("a", 2, 1, 1, 21), ("b", 1, 1, 4, 9), ("c", 1, 1, 1, 2)]
