"""Physical plans have the shape the operators promise."""

import pytest

from ledgerframe.plans import customers, ledger, occupancy, transactions
from ledgerframe.operators import trailing
from ledgerframe.sources.tables import read_txn_log


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def formatted(df) -> str:
    mode = df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    return df._jdf.queryExecution().explainString(mode)


def _all_queries():
    from ledgerframe.cli import jobs

    return [fn for name, fn in sorted(jobs().items()) if not name.endswith("_job")]


@pytest.mark.parametrize("fn", _all_queries(), ids=lambda f: f.__name__)
def test_no_nested_loops_or_python(spark, sf001, fn):
    text = plan(fn(spark, sf001))
    for bad in ("BroadcastNestedLoopJoin", "CartesianProduct", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in text


def test_trailing_scan_is_pruned_and_filtered(spark, sf001):
    text = formatted(trailing.trailing_stats(read_txn_log(spark, sf001)))
    pushed = [line for line in text.splitlines() if line.startswith("PushedFilters")]
    schema = [line for line in text.splitlines() if line.startswith("ReadSchema")]
    assert pushed and "GreaterThanOrEqual(transaction_day,-4)" in pushed[0]
    assert "LessThanOrEqual(transaction_day,30)" in pushed[0] and "IsNotNull(account_id)" in pushed[0]
    assert schema and "loaded_at" not in schema[0] and "transaction_id" not in schema[0]


def test_trailing_stats_shuffles_twice_after_partial_aggregation(spark, sf001):
    text = plan(trailing.trailing_stats(read_txn_log(spark, sf001)))
    assert text.count("Exchange hashpartitioning") == 2
    assert text.count("partial_") >= 2


WINDOW_QUERIES = [
    transactions.trailing_stats_query,
    transactions.customer_trailing_totals_query,
    transactions.window_max_avg_query,
    ledger.report_restatement_job,
]


@pytest.mark.parametrize("fn", WINDOW_QUERIES, ids=lambda f: f.__name__)
def test_copies_to_report_days_are_not_held_before_their_shuffle(spark, sf001, fn):
    lines = plan(fn(spark, sf001)).splitlines()
    copied = [i for i, line in enumerate(lines) if "Generate explode" in line]
    assert copied
    for i in copied:
        while i >= 0 and "Exchange" not in lines[i]:
            assert "HashAggregate" not in lines[i]
            i -= 1


SUMMED_IN_PLACE = [transactions.trailing_stats_query, transactions.window_max_avg_query, transactions.window_documents_query]


@pytest.mark.parametrize("fn", SUMMED_IN_PLACE, ids=lambda f: f.__name__)
def test_windows_are_made_after_the_last_shuffle(spark, sf001, fn):
    text = plan(fn(spark, sf001))
    assert "Exchange" not in text[: text.index("Generate explode")]


def test_coverage_reads_statistics_made_without_copies_in_a_shuffle(spark, sf001, monkeypatch):
    plans = []
    written = transactions.write_table
    monkeypatch.setattr(transactions, "write_table", lambda df, path: plans.append(plan(df)) or written(df, path))
    transactions.stats_coverage_query(spark, sf001)
    assert "Exchange" not in plans[0][: plans[0].index("Generate explode")]


def test_dense_grid_needs_no_join(spark, sf001):
    text = plan(transactions.dense_grid_query(spark, sf001))
    assert "Join" not in text and text.count("Exchange hashpartitioning") == 2


def test_observed_days_are_broadcast(spark, sf001):
    text = plan(transactions.window_max_avg_query(spark, sf001))
    assert "BroadcastHashJoin" in text and "LeftSemi" in text


def test_interval_pairs_join_on_bucket(spark, sf001):
    text = plan(occupancy.occupancy_co_resident_pairs_query(spark, sf001))
    assert "SortMergeJoin" in text or "BroadcastHashJoin" in text
    assert "__bucket" in text


SCALE_QUERIES = [
    transactions.trailing_stats_query,
    transactions.window_max_avg_query,
    transactions.window_documents_query,
    customers.customer_documents_int_avg_query,
    occupancy.occupancy_groups_query,
    occupancy.occupancy_address_summary_query,
]


@pytest.mark.parametrize("fn", SCALE_QUERIES, ids=lambda f: f.__name__)
def test_no_single_partition_exchange_over_rows(spark, sf001, fn):
    text = formatted(fn(spark, sf001))
    assert "SinglePartition" not in text


def test_bounded_broadcast_marks_only_small_tables(spark):
    from ledgerframe.plans.broadcast import bounded_broadcast

    big = spark.range(50).withColumnRenamed("id", "k")
    probe = spark.range(200).withColumnRenamed("id", "k")
    small_side = bounded_broadcast(big, max_rows=100)
    large_side = bounded_broadcast(big, max_rows=10)
    assert small_side.count() == 50 and large_side.count() == 50
    assert "BroadcastHashJoin" in plan(probe.join(small_side, "k"))
    assert "broadcast" not in large_side._jdf.queryExecution().analyzed().toString().lower()


def test_screening_copies_no_days_to_their_windows(spark, sf001):
    text = plan(ledger.txn_screening_job(spark, sf001))
    # Only the rows that busy accounts look up are copied.
    assert text.count("Generate explode") == 1 and "Window" in text


def test_caller_aggregates_hold_only_windows_of_their_own_partition(spark, sf001):
    text = plan(transactions.custom_aggregator_query(spark, sf001))
    assert text.count("Exchange") == 1 and "HashAggregate" not in text[text.index("Exchange") :]
