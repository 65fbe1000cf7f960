"""Record-level operators: read-back of keyed values, envelopes and taps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def first_and_latest(df: DataFrame, keys: list[str], order: str, value: str) -> DataFrame:
    """Per key, the value at the smallest and at the largest ``order``.

    Adds ``first_<order>``, ``first_<value>``, ``last_<order>``, ``last_<value>``
    (with ``first_value``/``last_value`` when ``value`` is named ``value``).
    Runs as a partial-then-final aggregate, so a hot key costs one row per task.
    """
    pair = F.struct(F.col(order).alias("o"), F.col(value).alias("v"))
    agg = df.groupBy(*keys).agg(F.min(pair).alias("_first"), F.max(pair).alias("_last"))
    return agg.select(
        *keys,
        F.col("_first.o").alias(f"first_{order}"),
        F.col("_first.v").alias(f"first_{value}"),
        F.col("_last.o").alias(f"last_{order}"),
        F.col("_last.v").alias(f"last_{value}"),
    )


def message_id(key: Column, position: Column) -> Column:
    """Stable id of a record: SHA-256 hex of key, a 0x1F byte and the position in decimal."""
    return F.sha2(F.concat(key, F.lit("\u001f"), position.cast("string")), 256)


def envelope(df: DataFrame, key: str = "log_id", position: str = "seq", value: str = "line", ts: str = "ts") -> DataFrame:
    """Keyed records with a stable message id and a header carrying the position."""
    header = F.struct(F.lit("seq").alias("key"), F.encode(F.col(position).cast("string"), "UTF-8").alias("value"))
    return df.select(
        message_id(F.col(key), F.col(position)).alias("message_id"),
        F.col(key).alias("key"),
        F.col(value).alias("value"),
        F.col(ts).alias("ts"),
        F.array(header).alias("headers"),
    )


def first_header(headers: Column, name: str) -> Column:
    """``text``, the UTF-8 value of the first header called ``name``, in a struct that is null if there is none.

    Names match exactly.  Names may repeat, and later headers of the same name don't count.
    """
    same = F.filter(headers, lambda h: h["key"] == name)
    return F.when(F.size(same) > 0, F.struct(F.decode(F.get(same, 0)["value"], "UTF-8").alias("text")))
