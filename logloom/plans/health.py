"""Jobs over all log tables together: record health and arrival lag."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.operators.lateness import with_stream_time
from logloom.operators.ordered import BUCKET, DEFAULT_BUCKET_WIDTH, Scan, clustered, prefix_scan, tasks_for, with_bucket
from logloom.operators.windows import busiest_window
from logloom.sources.tables import LOG_TABLES, read_log


def all_logs(spark: SparkSession, tables_dir: str, tables: tuple[str, ...] = LOG_TABLES) -> DataFrame:
    """Every log table's rows with a ``source`` column naming the table."""
    parts = [read_log(spark, tables_dir, t).withColumn("source", F.lit(t)) for t in tables]
    return reduce(lambda a, b: a.unionByName(b), parts)


def log_health_report(
    spark: SparkSession, tables_dir: str, *, bucket_width: int = DEFAULT_BUCKET_WIDTH
) -> DataFrame:
    """Per source table and log: records, repeats, placeholders, late records and time range."""
    keys = ["source", "log_id"]
    # One struct, so that both passes of the scan need the same columns and share one shuffle of the tables.
    record = F.struct("ts", F.col("line").isNull().alias("placeholder")).alias("record")
    logs = all_logs(spark, tables_dir)
    rows = clustered(with_bucket(logs.select(*keys, "seq", record), "seq", bucket_width), keys, tasks_for(logs))
    copies = rows.groupBy(*keys, BUCKET, "seq").agg(F.count(F.lit(1)).alias("copies"), F.max("record").alias("record"))
    distinct = copies.select(*keys, BUCKET, "seq", "copies", "record.*")
    timed = prefix_scan(
        distinct, keys, ["seq"], [Scan("stream_time", "max", F.col("ts"), inclusive=False)], bucket_width, bucketed=True
    )
    return timed.groupBy(*keys).agg(
        F.sum("copies").cast("bigint").alias("records"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_seq"),
        (F.sum("copies") - F.count(F.lit(1))).cast("bigint").alias("repeated"),
        F.count_if("placeholder").cast("bigint").alias("placeholders"),
        F.count_if(F.col("ts") < F.col("stream_time")).cast("bigint").alias("late"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


def ingest_lag_quantiles(
    spark: SparkSession, tables_dir: str, *, accuracy: int = 10000, bucket_width: int = DEFAULT_BUCKET_WIDTH
) -> DataFrame:
    """Per log table, the number of lagging records and approximate median and 99th-percentile lag."""
    timed = with_stream_time(all_logs(spark, tables_dir), bucket_width, keys=("source", "log_id"))
    lagging = timed.where(F.col("lag_us").isNotNull())
    q = lagging.groupBy("source").agg(
        F.count(F.lit(1)).cast("bigint").alias("lagging"),
        F.percentile_approx("lag_us", F.array(F.lit(0.5), F.lit(0.99)), accuracy).alias("p"),
    )
    return q.select("source", "lagging", F.col("p")[0].cast("bigint").alias("p50"), F.col("p")[1].cast("bigint").alias("p99"))


def log_peak_ingest(spark: SparkSession, tables_dir: str, *, seconds: int = 10, bucket_seconds: int = 60) -> DataFrame:
    """Per source table and log, the most records that any ``seconds`` held, both ends included, and when that was first so."""
    peaks = busiest_window(all_logs(spark, tables_dir), ["source", "log_id"], "seq", "ts", seconds, bucket_seconds)
    return peaks.select("source", "log_id", "peak", "peak_at")


_HEALTH_UNION = " UNION ALL ".join(
    f"SELECT '{t}' AS source, log_id, seq, line, ts FROM {t}" for t in LOG_TABLES
)

LOG_HEALTH_REPORT_SQL = f"""
WITH rows AS ({_HEALTH_UNION}),
rec AS (SELECT DISTINCT source, log_id, seq, line, ts FROM rows),
timed AS (
  SELECT *, MAX(ts) OVER (PARTITION BY source, log_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS st
  FROM rec),
d AS (
  SELECT source, log_id, CAST(COUNT(*) AS BIGINT) AS distinct_seq,
         CAST(COUNT(*) FILTER (WHERE line IS NULL) AS BIGINT) AS placeholders,
         CAST(COUNT(*) FILTER (WHERE ts < st) AS BIGINT) AS late
  FROM timed GROUP BY source, log_id),
r AS (SELECT source, log_id, CAST(COUNT(*) AS BIGINT) AS records, MIN(ts) AS first_ts, MAX(ts) AS last_ts
      FROM rows GROUP BY source, log_id)
SELECT source, log_id, records, distinct_seq, records - distinct_seq AS repeated, placeholders, late, first_ts, last_ts
FROM r JOIN d USING (source, log_id)
"""

LOG_PEAK_INGEST_SQL = f"""
WITH rec AS (SELECT DISTINCT source, log_id, seq, ts FROM ({_HEALTH_UNION})),
w AS (
  SELECT source, log_id, ts, COUNT(*) OVER (
    PARTITION BY source, log_id ORDER BY ts RANGE BETWEEN INTERVAL 10 SECONDS PRECEDING AND CURRENT ROW) AS n
  FROM rec)
SELECT source, log_id, CAST(MAX(n) AS BIGINT) AS peak, arg_min(ts, (-n, ts)) AS peak_at FROM w GROUP BY source, log_id
"""
