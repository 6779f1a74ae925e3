"""Approximate summaries, the sample and the clusters, checked against exact counts and known structure."""

import math

import numpy as np
from pyspark.sql import functions as F

from ledgerframe import schemas
from ledgerframe.functions.predicates import STANDARD_CATEGORIES
from ledgerframe.operators import quality, trailing
from ledgerframe.sources.tables import read_txn_log


def test_approx_distinct_within_five_percent(spark, sf001):
    txn = read_txn_log(spark, sf001)
    exact = {
        r[0]: r[1]
        for r in trailing.usable(txn).groupBy("transaction_day").agg(F.count_distinct("account_id")).collect()
    }
    approx = {r[0]: r[1] for r in quality.approx_distinct_accounts_per_day(txn).collect()}
    assert set(approx) == set(exact)
    assert all(abs(approx[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


def test_quantiles_within_one_percent_in_rank(spark, sf001):
    txn = read_txn_log(spark, sf001)
    got = {r["category"]: r for r in quality.approx_amount_quantiles(txn).collect()}
    rows = txn.where(F.col("category").isNotNull() & F.col("transaction_amount").isNotNull())
    values = {}
    for r in rows.select("category", "transaction_amount").collect():
        values.setdefault(r[0], []).append(r[1])
    for cat, vals in values.items():
        arr = np.sort(np.array(vals))
        n = len(arr)
        assert got[cat]["txn_rows"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = got[cat][col]
            assert np.sum(arr <= v) >= (q - 0.01) * n and np.sum(arr < v) <= (q + 0.01) * n


def test_heavy_hitters_bounds(spark, sf001):
    txn = read_txn_log(spark, sf001)
    counts = {r[0]: r[1] for r in trailing.usable(txn).groupBy("account_id").count().collect()}
    total = sum(counts.values())
    got = {r["account_id"]: r for r in quality.heavy_hitter_accounts(txn).collect()}
    for account, c in counts.items():
        if c >= 0.01 * total:
            assert account in got and abs(got[account]["approx_rows"] - c) <= 0.01 * c
        if c < 0.009 * total:
            assert account not in got


def test_stratified_sample_size_and_repeatability(spark, sf001):
    txn = read_txn_log(spark, sf001)
    a = quality.stratified_sample(txn, seed=11)
    b = quality.stratified_sample(txn, seed=11)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    strata = {r[0]: r[1] for r in trailing.usable(txn).groupBy("category").count().collect()}
    picked = {r[0]: r[1] for r in a.groupBy("category").count().collect()}
    assert set(picked) <= set(STANDARD_CATEGORIES)
    for c in STANDARD_CATEGORIES:
        n = strata.get(c, 0)
        assert abs(picked.get(c, 0) - 0.01 * n) <= 4 * math.sqrt(0.01 * n) + 1


def test_summary_columns(spark, sf001):
    txn = read_txn_log(spark, sf001)
    assert quality.approx_distinct_accounts_per_day(txn).dtypes == [
        ("transaction_day", "int"), ("approx_accounts", "double"),
    ]
    assert quality.approx_amount_quantiles(txn).dtypes == [
        ("category", "string"), ("txn_rows", "bigint"), ("p50", "double"), ("p90", "double"), ("p99", "double"),
    ]
    assert quality.stratified_sample(txn).schema == schemas.TXN_LOG


def test_sample_does_not_depend_on_how_the_table_is_split(spark, sf001):
    txn = read_txn_log(spark, sf001)
    one, many = (quality.stratified_sample(txn.repartition(n), seed=3) for n in (1, 7))
    assert one.count() == many.count() and one.exceptAll(many).isEmpty()
