"""Caller-supplied functions: scalar, aggregate, table, and table with state over a key's rows in order.

Callers write plain pandas code; these wrappers run it as Arrow-batched pandas
UDFs inside Spark tasks.  Prefer native column expressions where one exists:
these are for logic that has none.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def scalar_function(fn: Callable[[pd.Series], pd.Series], return_type: str) -> Callable[..., Column]:
    """A column function from a Series-to-Series pandas function."""
    return F.pandas_udf(fn, return_type)


#: Partial results of one key are merged in so many groups before the last merge.
MERGE_GROUPS = 256


def aggregate_function(
    df: DataFrame, key: str, column: str, partial: Callable[[pd.Series], object], merge: Callable[[pd.Series], object], state_type: str
) -> DataFrame:
    """``key`` and ``column`` with the aggregate of its non-null values for each key.

    ``partial`` reduces some values of a key to a state, before any shuffle; ``merge``
    reduces some states to one.  No task holds all values of a key.
    """
    rows = df.where(F.col(column).isNotNull()).select(key, column)
    key_type = df.schema[key].dataType.simpleString()

    def reduce_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            groups = batch.groupby(key, dropna=False, sort=False)[column]
            states = [(value, partial(values)) for value, values in groups]
            yield pd.DataFrame(states, columns=[key, column])

    @F.pandas_udf(state_type)
    def merged(states: pd.Series) -> object:
        return merge(states)

    states = rows.mapInPandas(reduce_batches, f"`{key}` {key_type}, `{column}` {state_type}")
    in_groups = states.groupBy(key, F.pmod(F.spark_partition_id(), F.lit(MERGE_GROUPS)).alias("_group")).agg(merged(column).alias(column))
    return in_groups.groupBy(key).agg(merged(column).alias(column))


def table_function(
    df: DataFrame, fn: Callable[[pd.DataFrame], pd.DataFrame], schema: str
) -> DataFrame:
    """Zero or more output rows per input row: ``fn`` maps each Arrow batch of
    rows to the rows it produces."""

    def batches(it: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in it:
            yield fn(pdf)

    return df.mapInPandas(batches, schema)


def register_ordered_function(spark: SparkSession, name: str, function: type, schema: str) -> None:
    """Give SQL a table function that sees the rows of one key in order and keeps state between them.

    ``function`` is a class with a method ``eval(row)`` that yields tuples of ``schema``, and may have ``terminate()``, called
    after a key's last row.  Each key gets an instance of its own.  SQL calls it as
    ``SELECT * FROM name(TABLE(t) PARTITION BY key ORDER BY position)``.
    """
    spark.udtf.register(name, F.udtf(function, returnType=schema))


def apply_in_order(rows: DataFrame, name: str, key: str, order: list[str]) -> DataFrame:
    """What a registered function yields over ``rows``, key by key; keys are spread over tasks."""
    query = f"SELECT * FROM {name}(TABLE({{rows}}) PARTITION BY `{key}` ORDER BY {', '.join(f'`{c}`' for c in order)})"
    return rows.sparkSession.sql(query, rows=rows)
