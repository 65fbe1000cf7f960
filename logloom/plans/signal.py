"""Jobs over signal logs: where runs of all-different symbols first end."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logloom.operators.ordered import DEFAULT_BUCKET_WIDTH
from logloom.operators.sequences import first_run_end, first_run_ends, longest_run, run_profile, runs, symbol_positions
from logloom.sources.sinks import publish, stage
from logloom.sources.tables import read_log

TABLE = "signal_logs"


def signal_symbol_positions(
    spark: SparkSession, tables_dir: str, *, bucket_width: int = DEFAULT_BUCKET_WIDTH
) -> DataFrame:
    """One row per symbol of every log's joined sequence, with its 0-based position."""
    return symbol_positions(read_log(spark, tables_dir, TABLE), bucket_width)


def _runs(spark: SparkSession, tables_dir: str, bucket_width: int) -> DataFrame:
    return runs(read_log(spark, tables_dir, TABLE), bucket_width)


def board_answers(
    spark: SparkSession, tables_dir: str, *, bucket_width: int = DEFAULT_BUCKET_WIDTH
) -> list[tuple[str, DataFrame, str]]:
    """The result board's signal answers: both markers from one run-length pass."""
    ends = stage(first_run_ends(_runs(spark, tables_dir, bucket_width), (4, 14)), "signal_markers")
    return [("signal_marker_4", ends, "marker_4"), ("signal_marker_14", ends, "marker_14")]


def signal_marker_4(
    spark: SparkSession, tables_dir: str, *, bucket_width: int = DEFAULT_BUCKET_WIDTH, results_root: str | None = None
) -> DataFrame:
    """Per signal log, the 1-based end of the first run of four different symbols."""
    return publish(first_run_end(_runs(spark, tables_dir, bucket_width), 4), "signal_marker_4", results_root)


def signal_marker_14(spark: SparkSession, tables_dir: str, *, bucket_width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """Per signal log, the 1-based end of the first run of fourteen different symbols."""
    return first_run_end(_runs(spark, tables_dir, bucket_width), 14)


def signal_longest_run(spark: SparkSession, tables_dir: str, *, bucket_width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """Per signal log, the longest all-different run and where it first ends."""
    return longest_run(_runs(spark, tables_dir, bucket_width))


def signal_run_profile(spark: SparkSession, tables_dir: str, *, bucket_width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """Per signal log and run length n, where the first run of n different symbols ends."""
    return run_profile(_runs(spark, tables_dir, bucket_width), bucket_width)
