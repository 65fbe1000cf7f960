"""Windows over irregular event times."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logloom.operators.ordered import tasks_for


def busiest_window(df: DataFrame, keys: list[str], order: str, ts: str, seconds: int, bucket_seconds: int = 60) -> DataFrame:
    """Per key, ``peak bigint``, the most records with times from ``t - seconds`` to ``t``, and ``peak_at``, the first such ``t``.

    ``t`` runs over the times of the key's records; both ends count, to the microsecond.  Rows equal in ``keys`` and
    ``order`` are copies of one record.

    Time is cut into buckets of ``bucket_seconds``, each of which also gets the last ``seconds`` of the one before, so a
    key with many records spreads over many tasks.  Copies, equal times and windows are all handled in one shuffle.
    """
    if bucket_seconds < seconds:
        raise ValueError("a bucket must be at least as long as the window")
    width, reach = bucket_seconds * 1_000_000, seconds * 1_000_000
    at = F.unix_micros(F.col(ts))
    timed = df.select(*keys, order, at.alias("at"), F.floor(at / F.lit(width)).cast("bigint").alias("own"))
    buckets = F.when(F.col("at") + reach >= (F.col("own") + 1) * width, F.array("own", F.col("own") + 1)).otherwise(F.array("own"))
    placed = timed.select("*", F.explode(buckets).alias("bucket")).repartition(tasks_for(df), *keys, "bucket")
    per_time = placed.dropDuplicates([*keys, "bucket", order]).groupBy(*keys, "bucket", "own", "at").agg(F.count(F.lit(1)).alias("n"))
    window = Window.partitionBy(*keys, "bucket").orderBy("at").rangeBetween(-reach, 0)
    counted = per_time.withColumn("n", F.sum("n").over(window)).where(F.col("own") == F.col("bucket"))
    best = counted.groupBy(*keys).agg(F.max(F.struct("n", (-F.col("at")).alias("before"))).alias("best"))
    return best.select(*keys, F.col("best.n").alias("peak"), F.timestamp_micros(-F.col("best.before")).alias("peak_at"))
