"""Top-k of keyed totals.

Ranking uses ``row_number`` with a ``<= k`` filter, which Spark plans as a
window group limit: every task keeps only its local top k per key before the
shuffle, so a key with millions of groups ships k rows per task.  Ties take
separate places.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_key(
    df: DataFrame, keys: list[str], value: str, k: int, tiebreak: list[Column] | None = None
) -> DataFrame:
    """Rows holding the k largest ``value`` per key, with ``place`` 1..k."""
    order = [F.col(value).desc(), *(tiebreak or [])]
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("place", F.row_number().over(w)).where(F.col("place") <= k)


def top_k_list(df: DataFrame, keys: list[str], value: str, k: int, out: str = "top_values") -> DataFrame:
    """Per key, the k largest values, largest first (duplicates kept)."""
    top = top_k_per_key(df, keys, value, k)
    return top.groupBy(*keys).agg(
        F.transform(
            F.array_sort(F.collect_list(F.struct(F.col("place"), F.col(value).alias("v")))),
            lambda s: s["v"],
        ).alias(out)
    )


def top_k_total(df: DataFrame, keys: list[str], value: str, k: int, out: str = "top_total") -> DataFrame:
    """Per key, the sum of its k largest values (fewer if the key has fewer)."""
    return top_k_per_key(df, keys, value, k).groupBy(*keys).agg(F.sum(value).cast("bigint").alias(out))


def global_top_k(df: DataFrame, value: str, k: int, tiebreak: list[Column]) -> DataFrame:
    """The k rows with the largest ``value`` overall, numbered ``place`` 1..k.

    Planned as a take-ordered: each task keeps its own k best rows.
    """
    ordered = df.orderBy(F.col(value).desc(), *tiebreak).limit(k)
    w = Window.orderBy(F.col(value).desc(), *tiebreak)
    return ordered.withColumn("place", F.row_number().over(w).cast("int"))
