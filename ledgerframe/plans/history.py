"""A stored version history of transactions, fed by daily loads and compacted now and then.

``<table>/delta/through=<day>`` holds the versions that a run of loads started or
closed, ``<table>/whole/through=<day>`` a compacted history up to that day. Days are
counted from 1970-01-01. A part counts once its marker exists, so a run that
stops halfway is done again by the next one. Readers take the newest compacted
history and only the deltas after it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerframe import schemas
from ledgerframe.operators import history
from ledgerframe.plans.storage import fresh_dir
from ledgerframe.plans.versions import commit, committed
from ledgerframe.sources.tables import read_txn_log

_LOADED, _COMPACTED = "_loaded", "_compacted"
_EPOCH = dt.date(1970, 1, 1)

HISTORY = T.StructType(
    [
        schemas.TRANSACTION["transaction_id"],
        T.StructField("version_no", T.IntegerType()),
        *[schemas.TRANSACTION[c] for c in history.VALUES],
        T.StructField("valid_from", T.TimestampNTZType()),
        T.StructField("valid_to", T.TimestampNTZType()),
    ]
)

TXN_HISTORY_SQL = """
WITH moments AS (
  SELECT transaction_id, loaded_at, account_id, transaction_day, category, transaction_amount FROM txn_log
  QUALIFY row_number() OVER (PARTITION BY transaction_id, loaded_at
                             ORDER BY account_id DESC NULLS LAST, transaction_day DESC NULLS LAST,
                                      category DESC NULLS LAST, transaction_amount DESC NULLS LAST) = 1
), starts AS (
  SELECT * FROM moments WINDOW w AS (PARTITION BY transaction_id ORDER BY loaded_at)
  QUALIFY row_number() OVER w = 1
       OR account_id IS DISTINCT FROM lag(account_id) OVER w OR transaction_day IS DISTINCT FROM lag(transaction_day) OVER w
       OR category IS DISTINCT FROM lag(category) OVER w
       OR transaction_amount IS DISTINCT FROM lag(transaction_amount) OVER w
)
SELECT transaction_id, (row_number() OVER w)::INT AS version_no, account_id, transaction_day, category, transaction_amount,
       loaded_at AS valid_from, lead(loaded_at) OVER w AS valid_to
FROM starts WINDOW w AS (PARTITION BY transaction_id ORDER BY loaded_at)
"""


def _parts(spark: SparkSession, table_dir: str) -> list[str]:
    """The folders that make up the current history."""
    whole = committed(spark, table_dir, _COMPACTED)[-1:]
    deltas = [day for day in committed(spark, table_dir, _LOADED) if not whole or day > whole[0]]
    return [f"{table_dir}/whole/through={day}" for day in whole] + [f"{table_dir}/delta/through={day}" for day in deltas]


def read_history(spark: SparkSession, table_dir: str) -> DataFrame:
    """The current history: one row for each version of each transaction."""
    parts = _parts(spark, table_dir)
    if not parts:
        return spark.createDataFrame([], HISTORY)
    rows = spark.read.schema(HISTORY).parquet(*parts)
    return rows if len(parts) == 1 else history.merged_versions(rows)


def apply_loads(spark: SparkSession, log: DataFrame, table_dir: str, through: dt.date | None = None) -> None:
    """Add the daily loads of ``log`` that the history doesn't hold yet, up to that of ``through`` (None: all)."""
    done = committed(spark, table_dir, _LOADED)[-1:]
    day = F.date_diff(F.col("loaded_at").cast("date"), F.lit(_EPOCH))
    last = (through - _EPOCH).days if through else log.agg(F.max(day)).first()[0]
    if last is None or (done and last <= done[0]):
        return

    def midnight(days: int):
        return F.lit(f"{_EPOCH + dt.timedelta(days)} 00:00:00").cast("timestamp_ntz")

    # Compared as timestamps, so that the scan skips what was loaded before.
    pending = log.where(F.col("loaded_at") < midnight(last + 1))
    current = None
    if done:
        pending = pending.where(F.col("loaded_at") >= midnight(done[0] + 1))
        current = read_history(spark, table_dir).where("valid_to IS NULL")
    history.next_versions(current, pending).write.mode("overwrite").parquet(f"{table_dir}/delta/through={last}")
    commit(spark, table_dir, last, _LOADED)


def compact_history(spark: SparkSession, table_dir: str) -> None:
    """Write the current history as one part and read only that from then on.

    The new part counts only if it holds exactly the rows that the old ones gave.
    Digests of both tell, so rows are compared one by one only if those differ.
    """
    parts = _parts(spark, table_dir)
    if len(parts) < 2 and not any("/delta/" in p for p in parts):
        return
    last = committed(spark, table_dir, _LOADED)[-1]
    path = f"{table_dir}/whole/through={last}"
    before = read_history(spark, table_dir)
    given = Observation()
    before.observe(given, *history.digest(before)).write.mode("overwrite").parquet(path)
    after = spark.read.schema(HISTORY).parquet(path)
    if given.get != after.agg(*history.digest(after)).first().asDict() and not history.changed_rows(before, after).isEmpty():
        raise RuntimeError(f"compaction changed the history; {path} isn't used")
    commit(spark, table_dir, last, _COMPACTED)


def txn_history_job(spark: SparkSession, data_dir: str, days_per_run: int = 16) -> DataFrame:
    """Feed the log to a new history in runs of some daily loads, with a compaction after each run."""
    log, table_dir = read_txn_log(spark, data_dir), fresh_dir(spark, "txn_history")
    first, last = log.agg(F.min("loaded_at").cast("date"), F.max("loaded_at").cast("date")).first()
    while first is not None and first <= last:
        apply_loads(spark, log, table_dir, min(last, first + dt.timedelta(days_per_run - 1)))
        compact_history(spark, table_dir)
        first += dt.timedelta(days_per_run)
    return read_history(spark, table_dir)
