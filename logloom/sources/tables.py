"""Log tables: reading and redelivery handling.

A log table has the columns ``log_id string, seq bigint, line string, ts
timestamp``.  Rows equal in ``(log_id, seq)`` are exact copies of one record, so
any copy may stand for it.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LOG_TABLES = (
    "tally_logs",
    "round_logs",
    "pack_logs",
    "range_logs",
    "yard_logs",
    "shell_logs",
    "signal_logs",
)

LOG_SCHEMA = "log_id string, seq bigint, line string, ts timestamp"


def read_table(spark: SparkSession, tables_dir: str | Mapping[str, DataFrame], name: str) -> DataFrame:
    """One table of a folder of ``<name>.parquet`` tables, or of tables given by name."""
    if isinstance(tables_dir, Mapping):
        return tables_dir[name]
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def read_log(spark: SparkSession, tables_dir: str | Mapping[str, DataFrame], name: str) -> DataFrame:
    """A log table with its four columns in their canonical types."""
    df = read_table(spark, tables_dir, name)
    return df.select(
        F.col("log_id").cast("string").alias("log_id"),
        F.col("seq").cast("bigint").alias("seq"),
        F.col("line").cast("string").alias("line"),
        F.col("ts").cast("timestamp").alias("ts"),
    )


def distinct_records(df: DataFrame, keys: tuple[str, ...] = ("log_id", "seq")) -> DataFrame:
    """One row per record: redelivered copies collapse to one.

    The record keys are never null in a log table; saying so here lets every
    join on them infer nothing new, so plans that read the records several
    times share one de-duplicating shuffle.
    """
    present = None
    for k in keys:
        c = F.col(k).isNotNull()
        present = c if present is None else present & c
    return df.where(present).dropDuplicates(list(keys))
