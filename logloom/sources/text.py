"""Plain text log files read into numbered lines.

The text source has no line numbers, and a large file is read by several
tasks.  Each task's rows of one file split are contiguous and in file order,
so a line's number is the number of lines in earlier splits of its file plus
its distance from the first line of its own split.  Splits are keyed by ``_metadata.file_path`` and
``_metadata.file_block_start``; only the small per-split counts are summed in
order, never the lines themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

TEXT_SCHEMA = "value string"


def read_text_logs(spark: SparkSession, folder: str, suffix: str = ".txt") -> DataFrame:
    """``log_id, seq, line`` for every line of the ``*<suffix>`` files of a folder.

    ``log_id`` is the file name without ``suffix``; ``seq`` is the 0-based line
    number.  Lines end at ``\\n`` only, so ``\\r``, tabs and spaces stay, and
    empty lines are rows.
    """
    raw = (
        spark.read.schema(TEXT_SCHEMA)
        .option("lineSep", "\n")
        .option("pathGlobFilter", f"*{suffix}")
        .text(folder)
        .select(
            F.col("value").alias("line"),
            F.col("_metadata.file_path").alias("file"),
            F.col("_metadata.file_name").alias("file_name"),
            F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("_ord"),
        )
    )
    counts = raw.groupBy("file", "block").agg(F.count(F.lit(1)).alias("_n"), F.min("_ord").alias("_first"))
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("file", "block", (F.coalesce(F.sum("_n").over(earlier), F.lit(0)) - F.col("_first")).alias("_offset"))
    numbered = raw.join(F.broadcast(offsets), ["file", "block"])  # one row per split
    log_id = F.expr(f"substring(file_name, 1, length(file_name) - {len(suffix)})")
    return numbered.select(
        log_id.alias("log_id"), (F.col("_offset") + F.col("_ord")).cast("bigint").alias("seq"), "line"
    )
