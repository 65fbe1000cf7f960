"""Caller functions applied to tally records, one of each shape.

The functions below stand for a caller's own logic; each has a plain SQL
equivalent, which makes the job a check of the three wrappers:

* scalar: the length of a line in code points (``length(line)``);
* aggregate: the largest value of a log (``max`` over parsed values);
* table: one row per digit character of a value line (``posexplode``).
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.operators.extend import aggregate_function, scalar_function, table_function
from logloom.operators.sessions import KIND_VALUE, classify_tally
from logloom.sources.tables import distinct_records, read_log

TABLE = "tally_logs"


def line_length(lines: pd.Series) -> pd.Series:
    return lines.str.len().astype("int64")


def largest(values: pd.Series) -> int:
    """Of values as well as of partial results."""
    return int(values.max())


def digits(batch: pd.DataFrame) -> pd.DataFrame:
    rows = [
        (log_id, seq, i, ch)
        for log_id, seq, line in batch[["log_id", "seq", "line"]].itertuples(index=False)
        for i, ch in enumerate(line)
        if ch.isascii() and ch.isdigit()
    ]
    return pd.DataFrame(rows, columns=["log_id", "seq", "pos", "digit"])


def custom_record_functions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per tally log: total line length (scalar), largest value (aggregate) and digit rows (table)."""
    recs = classify_tally(distinct_records(read_log(spark, tables_dir, TABLE).where(F.col("line").isNotNull())))
    length_of = scalar_function(line_length, "bigint")
    per_log = recs.groupBy("log_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("records"),
        F.sum(length_of(F.col("line"))).cast("bigint").alias("total_chars"),
    )
    values = recs.where(F.col("kind") == KIND_VALUE)
    maxima = aggregate_function(values, "log_id", "amount", largest, largest, "bigint").withColumnRenamed("amount", "max_value")
    digit_rows = table_function(values.select("log_id", "seq", "line"), digits, "log_id string, seq bigint, pos bigint, digit string")
    digit_counts = digit_rows.groupBy("log_id").agg(F.count(F.lit(1)).cast("bigint").alias("digit_rows"))
    return (
        per_log.join(maxima, "log_id", "left")
        .join(digit_counts, "log_id", "left")
        .select("log_id", "records", "total_chars", "max_value", F.coalesce("digit_rows", F.lit(0)).cast("bigint").alias("digit_rows"))
    )


CUSTOM_RECORD_FUNCTIONS_SQL = r"""
WITH rec AS (SELECT DISTINCT log_id, seq, line FROM tally_logs WHERE line IS NOT NULL),
v AS (SELECT log_id, seq, line, TRY_CAST(line AS BIGINT) AS amount FROM rec
      WHERE regexp_full_match(line, '[+-]?[0-9]+') AND TRY_CAST(line AS BIGINT) IS NOT NULL)
SELECT r.log_id, r.records, r.total_chars, m.max_value, CAST(COALESCE(d.digit_rows, 0) AS BIGINT) AS digit_rows
FROM (SELECT log_id, CAST(COUNT(*) AS BIGINT) AS records, CAST(SUM(length(line)) AS BIGINT) AS total_chars FROM rec GROUP BY log_id) r
LEFT JOIN (SELECT log_id, MAX(amount) AS max_value FROM v GROUP BY log_id) m USING (log_id)
LEFT JOIN (SELECT log_id, SUM(length(regexp_replace(line, '[^0-9]', '', 'g'))) AS digit_rows FROM v GROUP BY log_id) d USING (log_id)
"""
