"""Event-time helpers for the transaction log's local timestamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def instant(ts_ntz: Column) -> Column:
    """A local timestamp as an instant, reading it as UTC whatever the session time zone.

    Watermarks need instants; reading the local clock as UTC keeps every
    difference and every day boundary exactly as written.
    """
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_micros(F.timestamp_diff("MICROSECOND", epoch, ts_ntz))
