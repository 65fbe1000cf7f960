"""Marker-delimited sessions over tally logs.

A tally line is a value (an optionally signed 64-bit decimal integer), a marker
(exactly ``""``), a placeholder (NULL) or a rejected line.  A marker closes the
current group; group numbers start at 1 and count the markers before a value,
so repeated markers skip numbers and make no empty group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logloom.functions.parsing import strict_int64
from logloom.operators.ordered import (
    BUCKET,
    DEFAULT_BUCKET_WIDTH,
    Scan,
    dedupe_clustered,
    prefix_scan,
    tasks_for,
    with_bucket,
)

KIND_VALUE = "value"
KIND_MARKER = "marker"
KIND_REJECTED = "rejected"


def classify_tally(df: DataFrame, line: str = "line") -> DataFrame:
    """Add ``kind`` (value, marker, rejected; NULL for a NULL line) and ``amount``."""
    amount = strict_int64(line)
    kind = (
        F.when(F.col(line).isNull(), F.lit(None).cast("string"))
        .when(F.col(line) == "", KIND_MARKER)
        .when(amount.isNotNull(), KIND_VALUE)
        .otherwise(KIND_REJECTED)
    )
    return df.withColumn("amount", amount).withColumn("kind", kind)


def typed_tally(logs: DataFrame, bucket_width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """One row per record with a non-null line: ``log_id, seq, kind, amount, line``,
    clustered by (log, bucket) for the running scans that follow."""
    return classify_tally(cluster_records(logs.where(F.col("line").isNotNull()), bucket_width))


def cluster_records(rows: DataFrame, bucket_width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """One row per (log_id, seq), clustered by (log, bucket)."""
    return dedupe_clustered(with_bucket(rows, "seq", bucket_width), ["log_id"], "seq", tasks_for(rows))


def number_groups(typed: DataFrame, bucket_width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """Add ``group_no`` = 1 + the number of markers with smaller ``seq`` in the log.

    ``typed`` must come from :func:`typed_tally` with the same bucket width.
    """
    is_marker = F.when(F.col("kind") == KIND_MARKER, 1).otherwise(0).cast("bigint")
    scanned = prefix_scan(
        typed,
        ["log_id"],
        ["seq"],
        [Scan("_markers_before", "sum", is_marker, inclusive=False)],
        bucket_width,
        bucketed=True,
    )
    return scanned.withColumn("group_no", F.col("_markers_before") + 1).drop("_markers_before")


def group_totals(numbered: DataFrame) -> DataFrame:
    """One row per group: ``log_id, group_no, total, n_values, first_seq, last_seq``."""
    values = numbered.where(F.col("kind") == KIND_VALUE)
    return values.groupBy("log_id", "group_no").agg(
        F.sum("amount").cast("bigint").alias("total"),
        F.count("*").cast("bigint").alias("n_values"),
        F.min("seq").alias("first_seq"),
        F.max("seq").alias("last_seq"),
    )


def tally_groups(logs: DataFrame, bucket_width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """Group totals of raw tally records (validation, redelivery and numbering included)."""
    return group_totals(number_groups(typed_tally(logs, bucket_width), bucket_width))


__all__ = [
    "BUCKET",
    "classify_tally",
    "typed_tally",
    "number_groups",
    "group_totals",
    "tally_groups",
]
