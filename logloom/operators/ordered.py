"""Order-dependent scans that stay parallel when one log is huge.

A running value over a log ordered by ``seq`` (a running count of markers, a
running minimum, the latest non-null value) is a window with
``partitionBy(log_id)``, which puts a whole log into one task.  Here every log
is cut into buckets of ``bucket_width`` consecutive order values; the scan runs
per ``(log, bucket)`` and one small table of per-bucket summaries carries the
values of all earlier buckets into each bucket.  Big logs thus spread over many
tasks and the carried table has one row per bucket.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

DEFAULT_BUCKET_WIDTH = 1 << 16
BUCKET = "_bucket"
#: Rows that one task sorts at most, unless one bucket has more.
TASK_ROWS = 1_000_000


@dataclass(frozen=True)
class Scan:
    """One running value: ``kind`` is sum, min, max or last (latest non-null)."""

    name: str
    kind: str
    value: Column
    inclusive: bool = True


def with_bucket(df: DataFrame, order: str, width: int) -> DataFrame:
    """Add the bucket of each row, ``floor(order / width)``."""
    return df.withColumn(BUCKET, F.floor(F.col(order) / F.lit(width)).cast("bigint"))


def tasks_for(rows: DataFrame | int, session: SparkSession | None = None) -> int:
    """Tasks to deal ``rows`` (or so many rows of ``session``) to, so that what each one sorts stays small.

    Spark's own number of shuffle partitions is fixed, so with it a task's share would grow with the table.
    """
    n, session = (rows, session) if isinstance(rows, int) else (rows.count(), rows.sparkSession)
    return max(int(session.conf.get("spark.sql.shuffle.partitions")), -(-n // TASK_ROWS))


def clustered(df: DataFrame, keys: list[str], tasks: int | None = None) -> DataFrame:
    """Hash-partition rows by ``keys`` plus the bucket, so scans, joins and
    de-duplication keyed on a superset reuse one shuffle.

    Keys are never null.  Saying so before the shuffle keeps a later join on them from
    adding that filter to one of its sides only, which would shuffle the rows twice.

    ``tasks`` comes from :func:`tasks_for` where the rows are many.
    """
    present = F.col(BUCKET).isNotNull()
    for key in keys:
        present = present & F.col(key).isNotNull()
    return df.where(present).repartition(*([tasks] if tasks else []), *keys, BUCKET)


def dedupe_clustered(df: DataFrame, keys: list[str], order: str, tasks: int | None = None) -> DataFrame:
    """Cluster by (keys, bucket) and keep one row per (keys, order value).

    Because the partitioning keys are a subset of the de-duplication keys, the
    de-duplication runs inside the same shuffle as the later scan.
    """
    return clustered(df, keys, tasks).dropDuplicates([*keys, BUCKET, order])


def _bucket_summary(kind: str, col: Column, order_cols: list[str]) -> Column:
    if kind == "sum":
        return F.sum(col)
    if kind == "min":
        return F.min(col)
    if kind == "max":
        return F.max(col)
    if kind == "last":
        key = F.struct(*[F.col(c) for c in order_cols])
        return F.max_by(col, F.when(col.isNotNull(), key))
    raise ValueError(f"unknown scan kind {kind!r}")


def _window_agg(kind: str, col: Column, w) -> Column:
    if kind == "sum":
        return F.sum(col).over(w)
    if kind == "min":
        return F.min(col).over(w)
    if kind == "max":
        return F.max(col).over(w)
    if kind == "last":
        return F.last(col, ignorenulls=True).over(w)
    raise ValueError(f"unknown scan kind {kind!r}")


def _combine(kind: str, carried: Column, within: Column) -> Column:
    if kind == "sum":
        return F.coalesce(carried, F.lit(0)) + F.coalesce(within, F.lit(0))
    if kind == "min":
        return F.least(carried, within)
    if kind == "max":
        return F.greatest(carried, within)
    if kind == "last":
        return F.coalesce(within, carried)
    raise ValueError(f"unknown scan kind {kind!r}")


def prefix_scan(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    scans: list[Scan],
    bucket_width: int = DEFAULT_BUCKET_WIDTH,
    bucketed: bool = False,
) -> DataFrame:
    """Add one column per scan: the running value over rows of the same ``keys``
    ordered by ``order`` (unique within ``keys``), up to and including the row
    (``inclusive``) or strictly before it.

    The first order column must be a non-negative integer; buckets are cut on
    it.  Pass ``bucketed=True`` when ``df`` already went through
    :func:`dedupe_clustered` or :func:`clustered` with the same keys.
    """
    first = order[0]
    if not bucketed:
        df = clustered(with_bucket(df, first, bucket_width), keys)
    part = [*keys, BUCKET]
    inputs = {f"_in_{s.name}": s.value for s in scans}
    df = df.withColumns(inputs)

    summary = df.groupBy(*part).agg(
        *[_bucket_summary(s.kind, F.col(f"_in_{s.name}"), order).alias(f"_b_{s.name}") for s in scans]
    )
    earlier = Window.partitionBy(*keys).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    carried = summary.select(
        *part,
        *[_window_agg(s.kind, F.col(f"_b_{s.name}"), earlier).alias(f"_c_{s.name}") for s in scans],
    )
    base = Window.partitionBy(*part).orderBy(*order)
    within = {}
    for s in scans:
        frame = base.rowsBetween(Window.unboundedPreceding, 0 if s.inclusive else -1)
        within[f"_w_{s.name}"] = _window_agg(s.kind, F.col(f"_in_{s.name}"), frame)
    out = df.withColumns(within).join(carried, part, "left")
    out = out.withColumns(
        {s.name: _combine(s.kind, F.col(f"_c_{s.name}"), F.col(f"_w_{s.name}")) for s in scans}
    )
    drop = [*inputs, *within, *[f"_c_{s.name}" for s in scans]]
    return out.drop(*drop)
