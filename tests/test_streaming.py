"""Streaming jobs over files the tests deliver in steps, checked against the batch operators."""

import datetime as dt
import os
import time

import pytest
from pyspark.sql import functions as F

from ledgerframe import schemas
from ledgerframe.operators import occupancy as occ
from ledgerframe.streaming import ingest, occupancy
from ledgerframe.sources.tables import read_txn_log

NOW = {"availableNow": True}


def deliver(spark, frames, landing, schema):
    """Write each DataFrame of ``frames`` as one more arriving file in ``landing``, in order."""
    os.makedirs(landing, exist_ok=True)
    base = time.time() - 1000
    for i, rows in enumerate(frames):
        tmp = os.path.join(landing, f"_tmp{i}")
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(tmp)
        part = [f for f in os.listdir(tmp) if f.startswith("part-")][0]
        target = os.path.join(landing, f"f{i:04d}.parquet")
        os.rename(os.path.join(tmp, part), target)
        os.utime(target, (base + i, base + i))


def run(start):
    q = start()
    q.awaitTermination()
    q.stop()


@pytest.fixture(scope="module")
def log_parts(spark, sf001):
    """The sf0.01 log cut into three arrivals by load time."""
    full = read_txn_log(spark, sf001)
    cuts = ["2026-05-10 00:00:00", "2026-05-24 00:00:00"]
    t = F.col("loaded_at")
    c0, c1 = (F.lit(c).cast("timestamp_ntz") for c in cuts)
    return full, [full.where(t < c0), full.where((t >= c0) & (t < c1)), full.where(t >= c1)]


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def feed_rows(name, lines):
    """A received file as (file_name, line_no, line) rows; the lines are made up for the test."""
    return [(name, i + 1, line) for i, line in enumerate(lines)]


def test_feed_stream_loads_each_good_file_once(spark, tmp_path):
    header = "transactionId,accountId,transactionDay,category,transactionAmount"
    files = [
        feed_rows("a.csv", [header, "T1,A1,3,AA,1.50\r", "T2,,4,,2.00"]),
        feed_rows("b.csv", [header, "T3,A1,3,AA,n/a"]),
        feed_rows("c.csv", [header, "T4,A2,-1,BB,-3.25"]),
    ]
    landing = os.path.join(tmp_path, "landing")
    sink, rejected, ckpt = (os.path.join(tmp_path, p) for p in ("sink", "rejected", "ckpt"))
    deliver(spark, files[:2], os.path.join(landing, "s1"), schemas.FEED_LINE)
    start = lambda: ingest.start_feed_ingest(ingest.read_feed_stream(spark, landing + "/*", 1), sink, rejected, ckpt, NOW)
    run(start)
    deliver(spark, files[2:], os.path.join(landing, "s2"), schemas.FEED_LINE)
    run(start)
    run(start)
    got = sorted(tuple(r) for r in ingest.read_ingested(spark, sink).collect())
    assert got == [
        ("a.csv", 2, "T1", "A1", 3, "AA", 1.5), ("a.csv", 3, "T2", "", 4, "", 2.0), ("c.csv", 2, "T4", "A2", -1, "BB", -3.25),
    ]
    assert [tuple(r) for r in ingest.read_rejected(spark, rejected).collect()] == [("b.csv", 2)]


def test_stream_groups_do_not_depend_on_arrival_order(spark, tmp_path, sf001):
    from ledgerframe.sources.tables import read_stays

    stays = read_stays(spark, sf001)
    rows = stays.orderBy(F.xxhash64(*stays.columns)).collect()
    chunks = [rows[i::3] for i in range(3)]
    landing = os.path.join(tmp_path, "landing")
    store, sink, ckpt = (os.path.join(tmp_path, p) for p in ("store", "sink", "ckpt"))
    deliver(spark, chunks, landing, schemas.STAY)
    run(lambda: occupancy.start_stream_groups(occupancy.read_stay_stream(spark, landing, 1), store, sink, ckpt, NOW))
    assert same(occupancy.read_stream_groups(spark, sink), occ.occupancy_groups(stays))
