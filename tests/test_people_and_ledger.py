"""Histories, statements, households, persons and watchlists on small tables made up for these tests, and against plain versions."""

from __future__ import annotations

import datetime as dt
import os
import re
from collections import defaultdict
from itertools import combinations

import pytest

from ledgerframe import schemas
from ledgerframe.operators import households, ledger, occupancy, people
from ledgerframe.plans import history
from ledgerframe.sources.tables import read_table, read_txn_log

MAY = dt.datetime(2026, 5, 1)


def at(day: int, hour: int = 0) -> dt.datetime:
    """A moment of day number ``day``."""
    return MAY + dt.timedelta(days=day - 1, hours=hour)


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=repr)


VERSIONS = [
    ("T1", "A", 1, "AA", 1.0, at(1, 1)), ("T1", "A", 1, "AA", 1.0, at(2)), ("T1", "A", 1, "AA", 2.0, at(2, 5)), ("T1", "A", 1, "AA", 1.0, at(5)),
    ("T2", None, 1, "AA", 1.0, at(1)), ("T2", "B", 1, None, 1.0, at(1)), ("T2", "B", 1, None, 1.0, at(3)),
    ("T3", "C", 1, "AA", 1.0, at(4)), ("T3", "C", 1, None, 1.0, at(6)),
]
EXPECTED = [
    ("T1", 1, "A", 1, "AA", 1.0, at(1, 1), at(2, 5)), ("T1", 2, "A", 1, "AA", 2.0, at(2, 5), at(5)), ("T1", 3, "A", 1, "AA", 1.0, at(5), None),
    ("T2", 1, "B", 1, None, 1.0, at(1), None),
    ("T3", 1, "C", 1, "AA", 1.0, at(4), at(6)), ("T3", 2, "C", 1, None, 1.0, at(6), None),
]


@pytest.mark.parametrize("compact_after", [(), (2,), (1, 2, 3, 4, 5, 6)])
def test_history_is_the_same_however_it_is_loaded_and_compacted(spark, tmp_path, compact_after):
    log, table = spark.createDataFrame(VERSIONS, schemas.TXN_LOG), str(tmp_path / "history")
    for day in range(1, 7):
        for _ in range(2):  # the second run finds nothing new
            history.apply_loads(spark, log, table, at(day).date())
        if day in compact_after:
            history.compact_history(spark, table)
            assert [p.rsplit("/", 2)[1] for p in history._parts(spark, table)] == ["whole"]
    assert rows_of(history.read_history(spark, table)) == EXPECTED


def test_history_ignores_a_part_without_a_marker_and_replaced_files(spark, tmp_path):
    log, table = spark.createDataFrame(VERSIONS, schemas.TXN_LOG), str(tmp_path / "history")
    assert history.read_history(spark, table).isEmpty()
    history.apply_loads(spark, log, table, at(3).date())
    history.compact_history(spark, table)
    files = set(history.read_history(spark, table).inputFiles())
    assert files and all("/whole/" in f for f in files)
    # A run that stopped before its marker was written.
    log.limit(1).write.parquet(f"{table}/delta/through={(at(6).date() - dt.date(1970, 1, 1)).days}")
    history.apply_loads(spark, log, table)
    assert rows_of(history.read_history(spark, table)) == EXPECTED


def test_statements_number_entries_and_round_at_the_end(spark):
    rows = [("T2", "A", 1, None, 0.005, at(1)), ("T1", "A", 1, "AA", 1.0, at(1)), ("T3", "A", 2, "AA", 0.005, at(2)), ("T3", "A", 2, "AA", 9.0, at(1)),
            ("T4", "A", None, "AA", 1.0, at(1)), ("T5", "B", -3, "ZZ", -0.005, at(1))]
    got = ledger.account_statements(spark.createDataFrame(rows, schemas.TXN_LOG).repartition(3))
    assert rows_of(got) == [("A", 1, "T1", 1, "AA", 1.0, 1.0), ("A", 2, "T2", 1, None, 0.005, 1.01), ("A", 3, "T3", 2, "AA", 0.005, 1.01), ("B", 1, "T5", -3, "ZZ", -0.005, -0.01)]


def test_screening_compares_with_the_days_before_and_spreads_busy_accounts(spark):
    rows = [(f"T{i}", "A", 2, "AA", float(i % 7), at(2)) for i in range(300)] + [("U1", "A", 1, "AA", 5.0, at(1)), ("U2", "A", 0, "AA", -1.0, at(1)), ("U3", "B", 31, "AA", 1.0, at(1)), ("U4", "B", 32, "AA", 1.0, at(1))]
    accounts = spark.createDataFrame([("c2", "A", 1), ("c1", "A", 1), ("c1", "A", 2), (None, "B", 1)], schemas.ACCOUNT)
    got = {r["transaction_id"]: tuple(r)[5:] for r in ledger.screened_transactions(spark.createDataFrame(rows, schemas.TXN_LOG), accounts).collect()}
    assert len(got) == 302
    assert got["U1"] == (["c1", "c2"], 1, -1.0, -1.0, True) and got["U3"] == ([], 0, None, None, None)
    assert all(got[f"T{i}"] == (["c1", "c2"], 2, 5.0, 2.0, i % 7 > 5) for i in range(300))


def test_restated_reports_tell_published_from_late_rows(spark):
    rows = [("T1", "A", 1, "AA", 1.0, at(1)), ("T2", "A", 1, "AA", 3.0, at(3)), ("T3", "A", 30, "CC", 2.0, at(40)), ("T4", "B", 1, "AA", 1.0, at(1, 23))]
    got = rows_of(ledger.restated_reports(spark.createDataFrame(rows, schemas.TXN_LOG)))
    assert got == [
        (2, "A", 1, 1, 1.0, 1.0, 3.0, 2.0, 3.0, 0.0, 0.0), (3, "A", 1, 1, 1.0, 1.0, 3.0, 2.0, 3.0, 0.0, 0.0), (31, "A", 0, 1, None, None, 2.0, 2.0, 0.0, 2.0, 0.0),
    ]


def test_a_shared_account_counts_once_per_household(spark):
    stays = spark.createDataFrame([("a", "X", 1, 5), ("b", "X", 5, 9), ("b", "X", 20, 21), ("c", "X", 30, 29), ("d", "Y", 1, None)], schemas.STAY)
    customers = spark.createDataFrame([("a", "Ann", None), ("a", None, "Zed")], schemas.CUSTOMER)
    accounts = spark.createDataFrame([("a", "K", 10), ("b", "K", 10), ("b", "K", 10), ("b", "L", 1), ("b", "M", None)], schemas.ACCOUNT)
    txn = spark.createDataFrame([("T1", "K", 1, "AA", 1.5, at(1))] * 2 + [("T2", "M", 1, "AA", 1.0, at(1)), ("T3", "L", None, "AA", 1.0, at(1))], schemas.TXN_LOG)
    assert rows_of(households.household_documents(stays, customers, accounts, txn)) == [
        ("X", 1, 9, [("a", "Ann", None), ("b", "", "")], [("K", 10), ("L", 1)], 11, 2, 3.0),
        ("X", 20, 21, [("b", "", "")], [("K", 10), ("L", 1)], 11, 2, 3.0),
    ]


def test_peak_counts_a_customer_once_a_day(spark):
    stays = [("a", "X", 1, 9), ("a", "X", 2, 3), ("a", "X", 2, 3), ("b", "X", 5, 6), ("c", "X", 9, 9), ("c", "X", 10, 10), ("d", "X", 4, 3), ("e", "Y", 1, None)]
    assert rows_of(occupancy.peak_residents(spark.createDataFrame(stays, schemas.STAY))) == [("X", 2, 5, 3, ["a", "b"])]


def folded(text):
    return re.sub(" +", " ", text.lower().strip(" ")) if text else ""


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, before = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(row[-1] + 1, before[j] + 1, before[j - 1] + (x != y)))
    return row[-1]


def smallest(links, members):
    """The smallest member reachable from each one."""
    top = {m: m for m in members}

    def find(m):
        while top[m] != m:
            m = top[m]
        return m

    for group in links:
        first = find(group[0])
        for other in group[1:]:
            a, b = sorted((first, find(other)))
            top[b] = first = a
    return {m: find(m) for m in members}


@pytest.mark.parametrize("tables,most", [("sf0.01", 100), ("odd", 100), ("odd", 2)])
def test_persons_match_a_plain_search(spark, data_root, tables, most):
    records = read_table(spark, os.path.join(data_root, tables), "person_records")
    rows = {r["record_id"]: r for r in records.collect()}
    carried = defaultdict(list)
    for i, r in rows.items():
        name = f"{folded(r['forename'])} {folded(r['surname'])}" if folded(r["forename"]) and folded(r["surname"]) else None
        carried[i] = [name, r["birth_date"], folded(r["email"]) or None, re.sub("[^0-9]", "", r["phone"] or "") or None]
    for item in (2, 3):
        counts = defaultdict(int)
        for values in carried.values():
            counts[values[item]] += 1
        for values in carried.values():
            values[item] = values[item] if counts[values[item]] <= most else None
    groups = defaultdict(list)
    for i, values in carried.items():
        if rows[i]["customer_id"] is not None:
            groups["id", rows[i]["customer_id"]].append(i)
        for a, b in combinations(range(4), 2):
            if values[a] is not None and values[b] is not None:
                groups[a, b, values[a], values[b]].append(i)
    persons = defaultdict(list)
    for i, top in smallest(groups.values(), rows).items():
        persons[top].append(i)

    def latest(ids, item, field):
        found = [(rows[i]["updated_at"], i) for i in ids if carried[i][item] is not None]
        return rows[max(found)[1]][field] if found else None

    want = [
        (p, sorted(ids), sorted({rows[i]["customer_id"] for i in ids} - {None}), latest(ids, 0, "forename"), latest(ids, 0, "surname"), latest(ids, 1, "birth_date"), latest(ids, 2, "email"), latest(ids, 3, "phone"))
        for p, ids in persons.items()
    ]
    assert rows_of(people.resolved_persons(records, most)) == sorted(want, key=repr)


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_watchlist_matches_a_plain_search(spark, data_root, tables):
    path = os.path.join(data_root, tables)
    customers, watchlist = read_table(spark, path, "customer_master"), read_table(spark, path, "watchlist")
    names = [(e["entry_id"], folded(n)) for e in watchlist.collect() for n in e["names"] or [] if folded(n)]
    best = {}
    for c in set(customers.collect()):
        first, last = folded(c["forename"]), folded(c["surname"])
        for own in {f"{first} {last}", f"{last} {first}"} if first and last else ():
            for entry, name in names:
                if abs(len(own) - len(name)) * 8 <= max(len(own), len(name)) and (n := edits(own, name)) * 8 <= max(len(own), len(name)):
                    key = c["customer_id"], entry
                    best[key] = min(best.get(key, (n, name)), (n, name))
    assert best and rows_of(people.watchlist_matches(customers, watchlist)) == sorted(((*k, *v) for k, v in best.items()), key=repr)


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_exposure_matches_a_plain_search(spark, data_root, tables):
    path = os.path.join(data_root, tables)
    read = {name: read_table(spark, path, name) for name in ("customer_master", "watchlist", "account_master", "occupancy")}
    names = {folded(n) for e in read["watchlist"].collect() for n in e["names"] or []} - {""}
    near, places = defaultdict(set), defaultdict(set)
    for r in read["account_master"].collect():
        places["account", r["account_id"]].add((r["customer_id"], 0, 0))
    for r in read["occupancy"].where("to_date >= from_date").collect():
        places["address", r["address_id"]].add((r["customer_id"], r["from_date"], r["to_date"]))
    for stays in places.values():
        for (a, a1, a2), (b, b1, b2) in combinations(stays, 2):
            if None not in (a, b) and a1 <= b2 and b1 <= a2:
                near[a].add(b)
                near[b].add(a)
    newest = {r["customer_id"]: r["customer_id"] for r in read["customer_master"].collect() if folded(r["forename"]) and folded(r["surname"]) and f"{folded(r['forename'])} {folded(r['surname'])}" in names}
    want, steps = {}, 0
    while newest:
        want |= {c: (steps, least) for c, least in newest.items()}
        steps, found = steps + 1, defaultdict(list)
        for c, least in newest.items():
            for other in near[c] - want.keys():
                found[other].append(least)
        newest = {c: min(ids) for c, ids in found.items()}
    assert want and rows_of(people.watchlist_exposure(*read.values())) == sorted(((c, *v) for c, v in want.items()), key=repr)


def test_nothing_comes_of_empty_tables(spark):
    empty = {name: spark.createDataFrame([], schema) for name, schema in schemas.TABLES.items()}
    txn, accounts, customers, stays, watchlist = (empty[n] for n in ("txn_log", "account_master", "customer_master", "occupancy", "watchlist"))
    for df in (
        ledger.account_statements(txn), ledger.screened_transactions(txn, accounts), ledger.restated_reports(txn), occupancy.peak_residents(stays),
        households.household_documents(stays, customers, accounts, txn), people.resolved_persons(empty["person_records"]),
        people.watchlist_exposure(customers, watchlist, accounts, stays), people.watchlist_matches(customers, watchlist), people.name_duplicates(customers),
    ):
        assert df.isEmpty()


def test_history_of_the_log_has_an_open_version_for_each_id(spark, sf001):
    rows = history.txn_history_job(spark, sf001)
    assert rows.where("valid_to IS NULL").count() == read_txn_log(spark, sf001).select("transaction_id").distinct().count()
