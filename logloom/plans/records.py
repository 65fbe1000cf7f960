"""Jobs that publish records, scan text files, gather answers and run caller functions."""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Mapping
from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.functions.times import utc_day
from logloom.operators.records import envelope, first_header
from logloom.sources.locations import job_dir
from logloom.sources.sinks import merge_keyed, publish, read_versions, stage
from logloom.sources.tables import LOG_TABLES, distinct_records, read_log, read_table
from logloom.sources.text import read_text_logs

log = logging.getLogger(__name__)


def publish_envelopes(records: DataFrame, out_dir: str) -> DataFrame:
    """Append envelopes whose ``message_id`` the folder does not hold yet; return what was new.

    The message id is a hash of the record's key and position, so a replay of
    the same records appends nothing.
    """
    spark = records.sparkSession
    try:
        existing = spark.read.parquet(out_dir).select("message_id")
        new = records.join(existing, "message_id", "left_anti")
    except Exception as err:
        if "PATH_NOT_FOUND" not in str(err) and "UNABLE_TO_INFER_SCHEMA" not in str(err):
            raise
        new = records
    new.write.mode("append").parquet(out_dir)
    return new


def record_envelope(
    spark: SparkSession, tables_dir: str, *, table: str = "round_logs", out_dir: str | None = None
) -> DataFrame:
    """Keyed records with stable message ids and a line-number header, published idempotently."""
    records = envelope(distinct_records(read_log(spark, tables_dir, table)))
    source = hashlib.sha256(tables_dir.encode()).hexdigest()[:16]
    target = out_dir or job_dir(spark, "envelopes", table, source)
    published = publish_envelopes(records, target)
    held = spark.read.parquet(target)
    if published is records:  # the folder was new and holds nothing else
        return held
    return held.join(records.select("message_id"), "message_id", "left_semi")


def text_log_scan(spark: SparkSession, folder: str, *, results_root: str | None = None) -> DataFrame:
    """Numbered lines of a folder of text logs, written as a table."""
    return publish(read_text_logs(spark, folder), "text_log_lines", results_root)


#: The answers of the result board by the table that they come from.
ANSWERS = {
    "tally_logs": ("session_max_total", "session_top3_total"),
    "round_logs": ("round_score_by_action", "round_score_by_outcome"),
    "pack_logs": ("pack_half_common_rank", "pack_triple_common_rank"),
    "range_logs": ("range_contained_pairs", "range_overlapping_pairs"),
    "yard_logs": ("yard_tops_single_moves", "yard_tops_block_moves"),
    "signal_logs": ("signal_marker_4", "signal_marker_14"),
    "shell_logs": ("tree_small_dirs_total", "tree_dir_to_delete"),
}


def board_of(spark: SparkSession, tables: str | Mapping[str, DataFrame]) -> DataFrame:
    """``log_id, answer, value``: every per-log answer of the fourteen log jobs that isn't null, as text.

    Answers that share an intermediate (tally groups, scored rounds, pair
    counts, ledger replay, signal run lengths, directory totals) are taken
    from one computation of it.
    """
    from logloom.plans import packs, ranges, rounds, shell, signal, tally, yard

    answers = [a for plan in (tally, rounds, packs, ranges, yard, signal, shell) for a in plan.board_answers(spark, tables)]
    parts = [
        df.select("log_id", F.lit(name).alias("answer"), F.col(column).cast("string").alias("value"))
        for name, df, column in answers
    ]
    return reduce(DataFrame.unionByName, parts).where(F.col("value").isNotNull())


def result_board(spark: SparkSession, tables_dir: str, *, results_root: str | None = None) -> DataFrame:
    """Every per-log answer of the fourteen log jobs, merged into one keyed results table."""
    merged, changes = merge_keyed(board_of(spark, tables_dir), "result_board", ["log_id", "answer"], results_root)
    log.info("result board merge: %s", changes)
    return merged


def result_nightly_refresh(spark: SparkSession, tables_dir: str, *, results_root: str | None = None) -> DataFrame:
    """Bring the stored result board up to date with the last day's records; return the answers that changed.

    The last day is the latest UTC day of any record.  The board before it is the newest one stored
    for an earlier day; if there is none, it is worked out from the earlier records and stored.  Only logs
    with records on the last day are answered anew.  Their changed answers replace the old ones, and
    answers that are gone are deleted.  A second run for the same day finds its board stored and leaves it alone.

    Returns ``log_id, answer, old_value, new_value``; a value is null where that board has no such answer.
    """
    tables = {name: read_log(spark, tables_dir, name) for name in LOG_TABLES}
    rules = {"score_rules": read_table(spark, tables_dir, "score_rules")}
    latest = reduce(DataFrame.union, [t.agg(F.max("ts").alias("ts")) for t in tables.values()])
    day = latest.agg(utc_day(F.max("ts"))).first()[0]
    name = f"nightly_board/{hashlib.sha256(tables_dir.encode()).hexdigest()[:16]}"
    keys = ["log_id", "answer"]

    old = board_through(spark, name, F.col("through") < F.lit(day), results_root)
    if old is None:
        stock = {n: t.where(utc_day("ts") < F.lit(day)) for n, t in tables.items()}
        old = publish(board_of(spark, stock | rules), f"{name}/through={day and day - timedelta(days=1)}", results_root)

    touched = {n: t.where(utc_day("ts") == F.lit(day)).select("log_id").distinct() for n, t in tables.items()}
    answered = board_of(spark, {n: t.join(touched[n], "log_id", "left_semi") for n, t in tables.items()} | rules)
    asked = reduce(DataFrame.union, [touched[n].select("log_id", F.explode(F.array(*map(F.lit, a))).alias("answer")) for n, a in ANSWERS.items()])
    before = old.join(asked, keys, "left_semi").withColumnRenamed("value", "old_value")
    both = before.join(answered.withColumnRenamed("value", "new_value"), keys, "full_outer")
    changes = stage(both.where(~F.col("old_value").eqNullSafe(F.col("new_value"))).select(*keys, "old_value", "new_value"), "board_changes")

    if board_through(spark, name, F.col("through") == F.lit(day), results_root) is None:
        added = changes.where("new_value is not null").select(*keys, F.col("new_value").alias("value"))
        publish(old.join(changes, keys, "left_anti").unionByName(added), f"{name}/through={day}", results_root)
    return changes


def board_through(spark: SparkSession, name: str, wanted: Column, root: str | None) -> DataFrame | None:
    """The newest stored board whose last day ``through`` fits ``wanted``, or None."""
    versions = read_versions(spark, name, root)
    newest = versions and versions.where(wanted).agg(F.max(F.struct("through", "run")).alias("v")).first().v
    return newest and versions.where((F.col("through") == newest.through) & (F.col("run") == newest.run)).select("log_id", "answer", "value")


def rekey_by_header(records: DataFrame, header: str, *, results_root: str | None = None) -> DataFrame:
    """Make the value of each record's first ``header`` its key; set records without that header aside.

    ``records`` are envelopes: ``message_id, key, value, ts, headers``.  All go to one table, parted by ``has_header``
    into re-keyed records and quarantine.  Returns the re-keyed ones as ``message_id, key, old_key, value, ts``.
    """
    named = records.withColumn("found", first_header(F.col("headers"), header))
    out = named.select(
        "message_id", F.col("found.text").alias("key"), F.col("key").alias("old_key"), "value", "ts", F.col("found").isNotNull().alias("has_header")
    )
    return publish(out, "rekeyed_records", results_root, partition_by="has_header").where("has_header").drop("has_header")


RECORD_ENVELOPE_SQL = r"""
SELECT sha256(log_id || chr(31) || CAST(seq AS VARCHAR)) AS message_id, log_id AS key, line AS value, ts,
       [{'key': 'seq', 'value': encode(CAST(seq AS VARCHAR))}] AS headers
FROM (SELECT DISTINCT log_id, seq, line, ts FROM round_logs)
"""
