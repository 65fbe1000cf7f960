"""Set operations on the letters of lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logloom.functions.letters import letter_set


def halves(line: Column) -> tuple[Column, Column]:
    """The first floor(L/2) code points and the rest."""
    half = F.floor(F.length(line) / 2).cast("int")
    return F.substring(line, 1, half), line.substr(half + 1, F.lit(1 << 30))


def half_letter_sets(line: Column) -> tuple[Column, Column]:
    left, right = halves(line)
    return letter_set(left), letter_set(right)


def common_in_halves(line: Column) -> Column:
    """Distinct letters found in both halves of a line."""
    left, right = half_letter_sets(line)
    return F.array_intersect(left, right)


def chunk_common(df: DataFrame, keys: list[str], order: str, size: int, items: str) -> DataFrame:
    """Per chunk of ``size`` consecutive order values (``order div size``), the
    items common to all ``size`` members.

    Returns ``keys, chunk_no, members, common``; ``common`` is NULL unless the
    chunk has all ``size`` members.  The grouping is a partial-then-final
    aggregate on ``(keys, chunk_no)``, so no chunk ever holds more than
    ``size`` rows.  ``df`` must hold one row per order value.
    """
    chunked = df.withColumn("chunk_no", F.floor(F.col(order) / size).cast("bigint"))
    grouped = chunked.groupBy(*keys, "chunk_no").agg(
        F.count(F.lit(1)).alias("members"), F.collect_list(F.col(items)).alias("_sets")
    )
    common = F.aggregate(
        F.slice(F.col("_sets"), 2, size), F.col("_sets")[0], lambda acc, s: F.array_intersect(acc, s)
    )
    return grouped.select(
        *keys, "chunk_no", "members", F.when(F.col("members") == size, common).alias("common")
    )
