"""Arrival lateness of log records.

A record's stream time is the largest ``ts`` among records of the same log with
smaller ``seq``: the event time a record-at-a-time stream has already seen when
the record arrives.  A record whose own ``ts`` is behind its stream time arrived
late by the difference.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logloom.operators.ordered import DEFAULT_BUCKET_WIDTH, Scan, dedupe_clustered, prefix_scan, tasks_for, with_bucket


def with_stream_time(logs: DataFrame, bucket_width: int = DEFAULT_BUCKET_WIDTH, keys: tuple[str, ...] = ("log_id",)) -> DataFrame:
    """Distinct records with ``stream_time`` (NULL for the first record of a log)
    and ``lag_us``, the microseconds by which ``ts`` trails it (NULL if not behind)."""
    keys = list(keys)
    rows = dedupe_clustered(with_bucket(logs, "seq", bucket_width), keys, "seq", tasks_for(logs))
    scanned = prefix_scan(rows, keys, ["seq"], [Scan("stream_time", "max", F.col("ts"), inclusive=False)], bucket_width, bucketed=True)
    lag = F.unix_micros(F.col("stream_time")) - F.unix_micros(F.col("ts"))
    return scanned.withColumn("lag_us", F.when(lag > 0, lag))


def late_records(logs: DataFrame, grace_us: int, bucket_width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """Records more than ``grace_us`` microseconds behind their stream time."""
    timed = with_stream_time(logs, bucket_width)
    return timed.where(F.col("lag_us") > grace_us)
