"""Random inputs checked against direct, single-machine statements of the same rules."""

from collections import defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerframe import schemas
from ledgerframe.operators import occupancy, trailing
from tests.fixtures_util import txn_rows_df

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))

stay = st.tuples(
    st.sampled_from(["c1", "c2", "c3", "c4"]),
    st.sampled_from(["X", "Y"]),
    st.integers(0, 40),
    st.integers(-3, 15),
).map(lambda t: (t[0], t[1], t[2], t[2] + t[3]))


def sweep(stays):
    """The grouping rule stated as a sequential sweep per address."""
    out = []
    by_address = defaultdict(list)
    for s in stays:
        by_address[s[1]].append(s)
    for address in sorted(by_address):
        groups = []
        for cust, _, start, end in sorted(by_address[address], key=lambda s: (s[2], s[3], s[0])):
            if groups and start <= groups[-1][3]:
                g = groups[-1]
                groups[-1] = ([cust] + g[0], g[1], g[2], max(g[3], end))
            else:
                groups.append(([cust], address, start, end))
        out += [(address, members, start, end) for members, address, start, end in groups]
    return out


@SETTINGS
@given(st.lists(stay, max_size=25))
def test_groups_match_sweep(spark, stays):
    df = spark.createDataFrame(stays, schemas.STAY).repartition(3)
    got = sorted(
        (r["address_id"], r["customer_ids"], r["from_date"], r["to_date"])
        for r in occupancy.occupancy_groups(df).collect()
    )
    assert got == sorted(sweep(stays))
    numbered = occupancy.number_groups(df).collect()
    assert sorted(r["group_id"] for r in numbered) == list(range(1, len(got) + 1))
    valid = [g for g in got if g[3] >= g[2]]
    for a in valid:
        for b in valid:
            if a is not b and a[0] == b[0]:
                assert a[3] < b[2] or b[3] < a[2]


txn = st.tuples(
    st.sampled_from(["A", "B", "C"]),
    st.integers(-6, 36),
    st.sampled_from(["AA", "CC", "FF", "BB", None]),
    st.integers(-500, 500).map(lambda c: c / 100),
)


def brute_stats(rows, floor):
    out = {}
    for r in range(1, 32):
        per = defaultdict(list)
        for account, day, cat, amount in rows:
            if r - 5 <= day <= r - 1:
                per[account].append((cat, amount))
        for account, items in per.items():
            amounts = [a for _, a in items]
            mx = max(amounts)
            out[(r, account)] = (
                max(mx, 0.0) if floor else mx,
                round(sum(amounts) / len(amounts), 9),
                *[round(sum(a for c, a in items if c == code), 9) for code in ("AA", "CC", "FF")],
            )
    return out


@SETTINGS
@given(st.lists(txn, max_size=30), st.booleans())
def test_trailing_stats_match_brute_force(spark, rows, floor):
    df = txn_rows_df(spark, rows).repartition(4)
    got = {
        (r["transaction_day"], r["account_id"]): (
            r["max_transaction"], round(r["avg_transaction"], 9),
            round(r["aa_total"], 9), round(r["cc_total"], 9), round(r["ff_total"], 9),
        )
        for r in trailing.trailing_stats(df, floor_max=floor).collect()
    }
    assert got == brute_stats(rows, floor)


@SETTINGS
@given(st.lists(txn.filter(lambda t: t[3] >= 0), max_size=30))
def test_floor_changes_nothing_without_negatives(spark, rows):
    df = txn_rows_df(spark, rows)
    plain = trailing.trailing_stats(df)
    floored = trailing.trailing_stats(df, floor_max=True)
    assert plain.exceptAll(floored).count() == 0 and floored.exceptAll(plain).count() == 0


@SETTINGS
@given(st.lists(txn, max_size=30))
def test_custom_aggregator_reproduces_statistics(spark, rows):
    df = txn_rows_df(spark, rows)
    a = trailing.window_aggregate(df).select(*schemas.DAY_ACCOUNT_STATS.names)
    b = trailing.trailing_stats(df)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_pandas_aggregator_matches_column_aggregator(spark):
    import pandas as pd

    rows = [("A", d, c, float(d * 3 - 10)) for d in range(-4, 33) for c in ("AA", "CC", "BB")]
    df = txn_rows_df(spark, rows)

    def stats(day, account, w):
        amt = w["transaction_amount"]
        return pd.DataFrame(
            [{
                "transaction_day": day, "account_id": account, "max_transaction": amt.max(),
                "avg_transaction": amt.mean(),
                **{f"{c.lower()}_total": float(amt[w["category"] == c].sum()) for c in ("AA", "CC", "FF")},
            }]
        )

    by_pandas = trailing.window_apply_in_pandas(df, stats, schemas.DAY_ACCOUNT_STATS)
    by_columns = trailing.trailing_stats(df)
    joined = by_pandas.alias("p").join(by_columns.alias("c"), ["transaction_day", "account_id"])
    assert joined.count() == by_columns.count() == by_pandas.count()
    assert joined.where(F.abs(F.col("p.avg_transaction") - F.col("c.avg_transaction")) > 1e-9).count() == 0


def test_results_do_not_depend_on_input_partitioning(spark, sf001):
    from ledgerframe.operators import documents, reports
    from ledgerframe.sources.tables import read_accounts, read_customers, read_stays, read_txn_log

    txn = read_txn_log(spark, sf001)
    stays = read_stays(spark, sf001)
    customers, accounts = read_customers(spark, sf001), read_accounts(spark, sf001)
    runs = [
        lambda t, s, c, a: trailing.trailing_stats(t),
        lambda t, s, c, a: reports.observed_day_report(t),
        lambda t, s, c, a: occupancy.assign_groups(s),
        lambda t, s, c, a: documents.customer_documents(c, a).select(
            "customer_id", "number_accounts", "total_balance", "average_balance"
        ),
    ]
    for run in runs:
        one = run(txn.coalesce(1), stays.coalesce(1), customers.coalesce(1), accounts.coalesce(1))
        many = run(txn.repartition(7), stays.repartition(5), customers.repartition(3), accounts.repartition(6))
        assert one.exceptAll(many).count() == 0 and many.exceptAll(one).count() == 0


@SETTINGS
@given(st.lists(stay, max_size=25))
def test_group_members_account_for_every_counted_stay(spark, stays):
    df = spark.createDataFrame(stays, schemas.STAY)
    groups = occupancy.occupancy_groups(df)
    members = groups.agg(F.coalesce(F.sum(F.size("customer_ids")), F.lit(0))).first()[0]
    assert members == len(stays)


def test_report_is_the_filled_outer_join_of_its_parts(spark, sf001):
    from ledgerframe.operators import reports
    from ledgerframe.sources.tables import read_txn_log

    txn = read_txn_log(spark, sf001)
    left = reports.window_max_avg(txn)
    right = reports.window_category_pivot(txn)
    joined = left.join(right, ["transaction_day", "account_id"], "full").select(
        "transaction_day",
        "account_id",
        F.coalesce("max_transaction_amount", F.lit(0.0)).alias("max_transaction"),
        F.coalesce("avg_transaction_amount", F.lit(0.0)).alias("avg_transaction"),
        F.coalesce("aa", F.lit(0.0)).alias("aa_total"),
        F.coalesce("cc", F.lit(0.0)).alias("cc_total"),
        F.coalesce("ff", F.lit(0.0)).alias("ff_total"),
    )
    report = reports.observed_day_report(txn)
    assert report.exceptAll(joined).count() == 0 and joined.exceptAll(report).count() == 0


def python_reason(line):
    """The received-line rules stated directly: first failing check, or None."""
    import re

    text = line[:-1] if line.endswith("\r") else line
    if text == "":
        return "blank"
    fields = text.split(",")
    if len(fields) != 5:
        return "field_count"
    if not re.fullmatch(r"[+-]?[0-9]+", fields[2]) or not -(2**31) <= int(fields[2]) < 2**31:
        return "bad_day"
    if not re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", fields[4]):
        return "bad_amount"
    return None


# Made-up line fragments for the test, some of them deliberately malformed.
piece = st.sampled_from(["T1", "ACC1", "AA", "", " ", "7", "-3", "+12", "1.50", "2.", ".5", "x", "n/a", "1,5", "\r"])


long_stay = st.tuples(
    st.sampled_from(["c1", "c2", "c3", "c4", "c5"]), st.sampled_from(["X", "Y"]), st.integers(0, 60), st.integers(-2, 40)
).map(lambda t: (t[0], t[1], t[2], t[2] + t[3]))


def brute_pairs(stays):
    proper = {s for s in stays if s[3] >= s[2]}
    out = {}
    for a in proper:
        for b in proper:
            if a[1] == b[1] and a[0] < b[0] and a[2] <= b[3] and b[2] <= a[3]:
                key = (a[1], a[0], b[0])
                first, last = max(a[2], b[2]), min(a[3], b[3])
                lo, hi = out.get(key, (first, last))
                out[key] = (min(lo, first), max(hi, last))
    return out


@SETTINGS
@given(st.lists(long_stay, max_size=25), st.sampled_from([1, 3, 8, 64]))
def test_co_resident_pairs_match_brute_force(spark, stays, width):
    df = spark.createDataFrame(stays, schemas.STAY)
    got = {
        (r["address_id"], r["customer_id_1"], r["customer_id_2"]): (r["first_shared_day"], r["last_shared_day"])
        for r in occupancy.co_resident_pairs(df, bucket_days=width).collect()
    }
    assert got == brute_pairs(stays)
    rows = occupancy.co_resident_pairs(df, bucket_days=width).count()
    assert rows == len(got)


@SETTINGS
@given(st.lists(long_stay, max_size=25), st.sampled_from([1, 5, 64]))
def test_customer_overlaps_match_brute_force(spark, stays, width):
    df = spark.createDataFrame(stays, schemas.STAY)
    got = sorted(tuple(r) for r in occupancy.customer_overlaps(df, bucket_days=width).collect())
    proper = sorted({s for s in stays if s[3] >= s[2]})
    expected = sorted(
        (a[0], a[1], a[2], a[3], b[1], b[2], b[3], min(a[3], b[3]) - max(a[2], b[2]) + 1)
        for a in proper
        for b in proper
        if a[0] == b[0] and a[1] < b[1] and a[2] <= b[3] and b[2] <= a[3]
    )
    assert got == expected


@SETTINGS
@given(
    st.lists(st.tuples(st.integers(0, 2), st.integers(0, 60), st.integers(-5, 5)), max_size=80),
    st.integers(1, 6),
    st.sampled_from([1, 2, 16]),
)
def test_top_k_per_group_matches_full_sort(spark, rows, k, buckets):
    from ledgerframe.plans.topk import top_k_per_group

    distinct = {(g, f"a{i:03d}"): v for g, i, v in rows}
    df = spark.createDataFrame([(g, a, v) for (g, a), v in distinct.items()], "g int, a string, v int")
    got = sorted(
        (r["g"], r["rank"], r["a"])
        for r in top_k_per_group(df, ["g"], [F.desc("v"), F.asc("a")], k, "a", buckets).collect()
    )
    expected = []
    for g in sorted({g for g, _ in distinct}):
        members = sorted(((-v, a) for (gg, a), v in distinct.items() if gg == g))[:k]
        expected += [(g, i + 1, a) for i, (_, a) in enumerate(members)]
    assert got == sorted(expected)


@SETTINGS
@given(st.dictionaries(st.text(alphabet="abcXYZ09é", min_size=1, max_size=4), st.integers(0, 9), max_size=40),
       st.integers(1, 9))
def test_running_offsets_match_cumulative_sum(spark, weights, parts):
    from ledgerframe.plans.numbering import running_offsets

    df = spark.createDataFrame(list(weights.items()), "k string, w long").repartition(parts)
    got = {r["k"]: r["offset"] for r in running_offsets(df, "k", "w").collect()}
    total, expected = 0, {}
    for key in sorted(weights, key=lambda s: s.encode("utf-8")):
        expected[key] = total
        total += weights[key]
    assert got == expected
