"""Jobs over tally logs: numbers in groups separated by empty-line markers."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from logloom.functions.parsing import INT64_PATTERN, strict_int64
from logloom.operators.ordered import DEFAULT_BUCKET_WIDTH, Scan, prefix_scan
from logloom.operators.records import first_and_latest
from logloom.operators.sessions import (
    KIND_MARKER,
    KIND_REJECTED,
    KIND_VALUE,
    group_totals,
    number_groups,
    typed_tally,
)
from logloom.operators.topk import global_top_k, top_k_list, top_k_per_key, top_k_total
from logloom.sources.sinks import publish, stage
from logloom.sources.tables import read_log

log = logging.getLogger(__name__)

TABLE = "tally_logs"
QUANTILES = (0.25, 0.5, 0.75, 0.9, 0.99)


def _groups(spark: SparkSession, tables_dir: str, bucket_width: int) -> tuple[DataFrame, DataFrame]:
    typed = typed_tally(read_log(spark, tables_dir, TABLE), bucket_width)
    return typed, group_totals(number_groups(typed, bucket_width))


def session_group_totals(spark: SparkSession, tables_dir: str, *, bucket_width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """Every group of every tally log: number, total, count of values and seq extent."""
    return _groups(spark, tables_dir, bucket_width)[1]


def _group_table(spark: SparkSession, tables_dir: str, bucket_width: int, name: str) -> DataFrame:
    """Per (log, group): total, value count and rejected lines, written once.

    Rejected lines are counted in the same aggregate that sums the groups, and
    the total is observed while the table is written, so validating costs no
    extra pass over the records.  A row without values is not a group.
    """
    numbered = number_groups(typed_tally(read_log(spark, tables_dir, TABLE), bucket_width), bucket_width)
    is_value = F.col("kind") == KIND_VALUE
    per_group = numbered.groupBy("log_id", "group_no").agg(
        F.sum(F.when(is_value, F.col("amount"))).cast("bigint").alias("total"),
        F.count_if(is_value).cast("bigint").alias("n_values"),
        F.count_if(F.col("kind") == KIND_REJECTED).cast("bigint").alias("rejected"),
    )
    seen = Observation(f"{name}_rejected")
    table = stage(per_group.observe(seen, F.sum("rejected").alias("rejected_lines")), name)
    log.info("%s: %s rejected tally lines", name, seen.get.get("rejected_lines"))
    return table


def _per_log_stats(table: DataFrame) -> DataFrame:
    return table.groupBy("log_id").agg(
        F.max(F.when(F.col("n_values") > 0, F.col("total"))).alias("max_total"),
        F.count_if(F.col("n_values") > 0).cast("bigint").alias("n_groups"),
        F.sum("rejected").cast("bigint").alias("rejected"),
    ).where(F.col("n_groups") > 0)


def session_max_total(
    spark: SparkSession,
    tables_dir: str,
    *,
    bucket_width: int = DEFAULT_BUCKET_WIDTH,
    results_root: str | None = None,
) -> DataFrame:
    """Per tally log, the largest group total, the number of groups and of rejected lines."""
    table = _group_table(spark, tables_dir, bucket_width, "tally_max_groups")
    out = _per_log_stats(table).select("log_id", "max_total", "n_groups", "rejected")
    return publish(out, "session_max_total", results_root)


def session_top3_total(
    spark: SparkSession,
    tables_dir: str,
    *,
    k: int = 3,
    bucket_width: int = DEFAULT_BUCKET_WIDTH,
    results_root: str | None = None,
) -> DataFrame:
    """Per tally log, the sum of its k largest group totals (ties take separate places)."""
    groups = _group_table(spark, tables_dir, bucket_width, "tally_top_groups").where(F.col("n_values") > 0)
    top = top_k_per_key(groups, ["log_id"], "total", k).groupBy("log_id").agg(
        F.sum("total").cast("bigint").alias("top3_total")
    )
    counts = groups.groupBy("log_id").agg(F.count("*").cast("bigint").alias("n_groups"))
    out = top.join(counts, "log_id").select("log_id", "top3_total", "n_groups")
    return publish(out, "session_top3_total", results_root)


def board_answers(
    spark: SparkSession, tables_dir: str, *, bucket_width: int = DEFAULT_BUCKET_WIDTH
) -> list[tuple[str, DataFrame, str]]:
    """The result board's tally answers (largest and top-three totals) from one pass over the groups."""
    _, groups = _groups(spark, tables_dir, bucket_width)
    groups = stage(groups.select("log_id", "total"), "tally_board_groups")
    largest = groups.groupBy("log_id").agg(F.max("total").alias("max_total"))
    top3 = top_k_total(groups, ["log_id"], "total", 3, out="top3_total")
    return [("session_max_total", largest, "max_total"), ("session_top3_total", top3, "top3_total")]


def session_top3_list(
    spark: SparkSession, tables_dir: str, *, k: int = 3, bucket_width: int = DEFAULT_BUCKET_WIDTH
) -> DataFrame:
    """Per tally log, its k largest group totals, largest first."""
    _, groups = _groups(spark, tables_dir, bucket_width)
    return top_k_list(groups, ["log_id"], "total", k, out="top_totals")


def session_global_top10(
    spark: SparkSession, tables_dir: str, *, k: int = 10, bucket_width: int = DEFAULT_BUCKET_WIDTH
) -> DataFrame:
    """The k largest groups over all tally logs; ties by log_id, then group number."""
    _, groups = _groups(spark, tables_dir, bucket_width)
    top = global_top_k(groups, "total", k, [F.col("log_id").asc(), F.col("group_no").asc()])
    return top.select("place", "log_id", "group_no", "total")


def session_total_quantiles(
    spark: SparkSession,
    tables_dir: str,
    *,
    quantiles: tuple[float, ...] = QUANTILES,
    accuracy: int = 10000,
    bucket_width: int = DEFAULT_BUCKET_WIDTH,
) -> DataFrame:
    """Approximate quantiles of all group totals (rank error about N / accuracy)."""
    _, groups = _groups(spark, tables_dir, bucket_width)
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    approx = groups.agg(F.percentile_approx("total", qs, accuracy).alias("values"))
    return approx.select(
        F.inline(F.arrays_zip(qs.alias("q"), F.col("values").alias("value")))
    ).select(F.col("q").cast("double"), F.col("value").cast("bigint"))


def tally_typed_parse(
    spark: SparkSession,
    tables_dir: str,
    *,
    bucket_width: int = DEFAULT_BUCKET_WIDTH,
    results_root: str | None = None,
) -> DataFrame:
    """Typed tally rows: one table, parted by ``kind`` into values, markers and rejected lines.

    Returns all distinct non-null records with their ``kind`` and ``amount``.
    """
    typed = typed_tally(read_log(spark, tables_dir, TABLE), bucket_width).select(
        "log_id", "seq", "kind", "amount", "line"
    )
    obs = Observation("tally_kinds")
    typed = typed.observe(
        obs,
        F.count_if(F.col("kind") == KIND_VALUE).alias(KIND_VALUE),
        F.count_if(F.col("kind") == KIND_MARKER).alias(KIND_MARKER),
        F.count_if(F.col("kind") == KIND_REJECTED).alias(KIND_REJECTED),
    )
    written = publish(typed, "tally_typed", results_root, partition_by="kind")
    log.info("tally kinds: %s", obs.get)
    return written


def tally_new_lows(spark: SparkSession, tables_dir: str, *, bucket_width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """Per tally log, the values at or below every earlier value (running-minimum filter)."""
    typed = typed_tally(read_log(spark, tables_dir, TABLE), bucket_width)
    values = typed.where(F.col("kind") == KIND_VALUE)
    scanned = prefix_scan(
        values,
        ["log_id"],
        ["seq"],
        [Scan("_low_before", "min", F.col("amount"), inclusive=False)],
        bucket_width,
        bucketed=True,
    )
    lows = scanned.where(F.col("_low_before").isNull() | (F.col("amount") <= F.col("_low_before")))
    return lows.select("log_id", "seq", "amount")


def tally_ingest_metrics(spark: SparkSession, tables_dir: str, *, results_root: str | None = None) -> DataFrame:
    """Hand tally records on unchanged while observing record, placeholder, marker,
    value and reject counts; return the counts, one row per metric."""
    raw = read_log(spark, tables_dir, TABLE)
    line = F.col("line")
    is_value = line.rlike(INT64_PATTERN) & strict_int64(line).isNotNull()
    obs = Observation("tally_ingest")
    tapped = raw.observe(
        obs,
        F.count(F.lit(1)).alias("records"),
        F.count_if(line.isNull()).alias("placeholders"),
        F.count_if(line == "").alias("markers"),
        F.count_if(is_value).alias("values"),
        F.count_if(line.isNotNull() & (line != "") & ~is_value).alias("rejected"),
    )
    publish(tapped, "tally_passthrough", results_root)
    metrics = obs.get
    return spark.createDataFrame(
        [(name, int(metrics[name])) for name in ("records", "placeholders", "markers", "values", "rejected")],
        "metric string, value bigint",
    )


def log_first_last_line(spark: SparkSession, tables_dir: str, *, table: str = TABLE) -> DataFrame:
    """Per log, the first and the latest non-null line by line number."""
    rows = read_log(spark, tables_dir, table).where(F.col("line").isNotNull())
    return first_and_latest(rows, ["log_id"], "seq", "line").select(
        "log_id", "first_seq", "first_line", "last_seq", "last_line"
    )


def update_readback(changelog: DataFrame) -> DataFrame:
    """First and latest non-null value per (log_id, group_no) of a group-total changelog.

    ``changelog`` has ``log_id, group_no, update_no, value``; values are read, never summed.
    """
    readback = first_and_latest(
        changelog.where(F.col("value").isNotNull()), ["log_id", "group_no"], "update_no", "value"
    )
    return readback.select(
        "log_id",
        "group_no",
        F.col("first_value").cast("bigint"),
        F.col("last_value").cast("bigint").alias("latest_value"),
    )


# Reference SQL (DuckDB) for the tally jobs; the tables are registered as views.
TALLY_GROUPS_SQL = r"""
WITH rec AS (
  SELECT DISTINCT log_id, seq, line FROM tally_logs WHERE line IS NOT NULL
), typed AS (
  SELECT log_id, seq, line,
         CASE WHEN line = '' THEN 'marker'
              WHEN regexp_full_match(line, '[+-]?[0-9]+') AND TRY_CAST(line AS BIGINT) IS NOT NULL THEN 'value'
              ELSE 'rejected' END AS kind,
         CASE WHEN regexp_full_match(line, '[+-]?[0-9]+') THEN TRY_CAST(line AS BIGINT) END AS amount
  FROM rec
), numbered AS (
  SELECT *, 1 + COALESCE(SUM(CASE WHEN kind = 'marker' THEN 1 ELSE 0 END) OVER (
           PARTITION BY log_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS group_no
  FROM typed
), groups AS (
  SELECT log_id, CAST(group_no AS BIGINT) AS group_no, CAST(SUM(amount) AS BIGINT) AS total,
         CAST(COUNT(*) AS BIGINT) AS n_values, MIN(seq) AS first_seq, MAX(seq) AS last_seq
  FROM numbered WHERE kind = 'value' GROUP BY log_id, group_no
), ranked AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY log_id ORDER BY total DESC, group_no) AS place FROM groups
)
"""

SESSION_GROUP_TOTALS_SQL = TALLY_GROUPS_SQL + "SELECT log_id, group_no, total, n_values, first_seq, last_seq FROM groups"

SESSION_MAX_TOTAL_SQL = TALLY_GROUPS_SQL + """
SELECT g.log_id, g.max_total, g.n_groups, CAST(r.rejected AS BIGINT) AS rejected
FROM (SELECT log_id, MAX(total) AS max_total, CAST(COUNT(*) AS BIGINT) AS n_groups FROM groups GROUP BY log_id) g
JOIN (SELECT log_id, COUNT(*) FILTER (WHERE kind = 'rejected') AS rejected FROM typed GROUP BY log_id) r USING (log_id)
"""

SESSION_TOP3_TOTAL_SQL = TALLY_GROUPS_SQL + """
SELECT log_id, CAST(SUM(total) FILTER (WHERE place <= 3) AS BIGINT) AS top3_total, CAST(COUNT(*) AS BIGINT) AS n_groups
FROM ranked GROUP BY log_id
"""

SESSION_TOP3_LIST_SQL = TALLY_GROUPS_SQL + """
SELECT log_id, list(total ORDER BY place) AS top_totals FROM ranked WHERE place <= 3 GROUP BY log_id
"""

SESSION_GLOBAL_TOP10_SQL = TALLY_GROUPS_SQL + """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY total DESC, log_id, group_no) AS INTEGER) AS place, log_id, group_no, total
FROM groups ORDER BY total DESC, log_id, group_no LIMIT 10
"""

TALLY_TYPED_PARSE_SQL = TALLY_GROUPS_SQL + "SELECT log_id, seq, kind, amount, line FROM typed"

TALLY_NEW_LOWS_SQL = TALLY_GROUPS_SQL + """
SELECT log_id, seq, amount FROM (
  SELECT log_id, seq, amount, MIN(amount) OVER (
    PARTITION BY log_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS low_before
  FROM typed WHERE kind = 'value')
WHERE low_before IS NULL OR amount <= low_before
"""

TALLY_INGEST_METRICS_SQL = r"""
WITH c AS (
  SELECT COUNT(*) AS records,
         COUNT(*) FILTER (WHERE line IS NULL) AS placeholders,
         COUNT(*) FILTER (WHERE line = '') AS markers,
         COUNT(*) FILTER (WHERE regexp_full_match(line, '[+-]?[0-9]+') AND TRY_CAST(line AS BIGINT) IS NOT NULL) AS "values"
  FROM tally_logs)
SELECT metric, CAST(value AS BIGINT) AS value FROM (
  SELECT 'records' AS metric, records AS value FROM c
  UNION ALL SELECT 'placeholders', placeholders FROM c
  UNION ALL SELECT 'markers', markers FROM c
  UNION ALL SELECT 'values', "values" FROM c
  UNION ALL SELECT 'rejected', records - placeholders - markers - "values" FROM c)
"""

LOG_FIRST_LAST_LINE_SQL = r"""
SELECT log_id,
       MIN(seq) AS first_seq, arg_min(line, seq) AS first_line,
       MAX(seq) AS last_seq, arg_max(line, seq) AS last_line
FROM tally_logs WHERE line IS NOT NULL GROUP BY log_id
"""
