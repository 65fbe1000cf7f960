"""Jobs over yard logs: one ledger of lists and moves per log."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.operators.ledger import (
    INT32_MAX,
    classify_lines,
    initial_lists,
    item_journeys,
    ledger_layout,
    ledger_moves,
    replay,
    short_moves,
    top_items,
)
from logloom.sources.sinks import publish
from logloom.sources.tables import read_log

log = logging.getLogger(__name__)

TABLE = "yard_logs"


def _parts(spark: SparkSession, tables_dir: str):
    recs, layout = ledger_layout(read_log(spark, tables_dir, TABLE))
    return recs, layout, initial_lists(recs, layout), ledger_moves(recs, layout)


def yard_line_classify(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every ledger line labelled drawing, numbers, split, move or other; typed move fields."""
    recs, layout = ledger_layout(read_log(spark, tables_dir, TABLE))
    c = classify_lines(recs, layout)
    is_move = F.col("kind") == "move"

    def as_int(name: str):
        return F.when(is_move & (F.col(name) <= INT32_MAX), F.col(name).cast("int"))

    return c.select("log_id", "seq", "kind", as_int("n").alias("n"), as_int("src").alias("src"), as_int("dst").alias("dst"))


def yard_initial_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per ledger, one row per drawn list with its items bottom first."""
    recs, layout = ledger_layout(read_log(spark, tables_dir, TABLE))
    return initial_lists(recs, layout)


def _final(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    _, layout, lists, moves = _parts(spark, tables_dir)
    return layout, replay(lists, moves)


def _tops(spark: SparkSession, tables_dir: str, items: str) -> DataFrame:
    layout, final = _final(spark, tables_dir)
    per_log = final.groupBy("log_id").agg(top_items(items).alias("tops"), F.max("applied").alias("applied"))
    return layout.join(per_log, "log_id", "left").select(
        "log_id",
        F.coalesce(F.col("tops"), F.lit("")).alias("tops"),
        F.coalesce(F.col("applied"), F.lit(0)).cast("bigint").alias("applied"),
    )


def yard_tops_single_moves(spark: SparkSession, tables_dir: str, *, results_root: str | None = None) -> DataFrame:
    """Per ledger, the list tops after moving items one at a time; the count of applied moves."""
    return publish(_tops(spark, tables_dir, "single_items"), "yard_tops_single_moves", results_root)


def yard_tops_block_moves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per ledger, the list tops after moving whole blocks; the count of applied moves."""
    return _tops(spark, tables_dir, "block_items")


def board_answers(spark: SparkSession, tables_dir: str) -> list[tuple[str, DataFrame, str]]:
    """The result board's ledger answers: tops after both replays, from one replay pass."""
    layout, final = _final(spark, tables_dir)
    both = final.groupBy("log_id").agg(
        top_items("single_items").alias("single_tops"), top_items("block_items").alias("block_tops")
    )
    per_log = layout.select("log_id").join(both, "log_id", "left").select(
        "log_id", *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("single_tops", "block_tops")]
    )
    return [("yard_tops_single_moves", per_log, "single_tops"), ("yard_tops_block_moves", per_log, "block_tops")]


def yard_final_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per ledger and list, the final contents after both replays, bottom first."""
    _, final = _final(spark, tables_dir)
    return final.select("log_id", "list_id", "single_items", "block_items")


def yard_item_journeys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per ledger and drawn item, its place after both replays and the number of moves that carried it."""
    _, _, lists, moves = _parts(spark, tables_dir)
    return item_journeys(lists, moves)


def yard_move_audit(spark: SparkSession, tables_dir: str, *, results_root: str | None = None) -> DataFrame:
    """Ledger lines after the drawing that are not cleanly applied moves, with the reason."""
    _, _, lists, moves = _parts(spark, tables_dir)
    short = short_moves(lists, moves).withColumn("short", F.lit(True))
    flagged = moves.join(short, ["log_id", "seq"], "left").select(
        "log_id",
        "seq",
        "line",
        F.when(~F.col("well_formed"), "malformed")
        .when(~F.col("valid"), "unknown_list")
        .when(F.col("short"), "short")
        .alias("reason"),
    )
    return publish(flagged.where(F.col("reason").isNotNull()), "yard_move_quarantine", results_root)


def lists_json(final: DataFrame, items: str) -> DataFrame:
    """Per ledger, ``{"1":[...],"2":[...]}`` with list numbers ascending, and the item count."""
    entry = F.concat(F.lit('"'), F.col("list_id").cast("string"), F.lit('":'), F.to_json(F.col(items)))
    return final.groupBy("log_id").agg(
        F.concat(
            F.lit("{"),
            F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("list_id", entry.alias("e")))), lambda s: s["e"]), ","),
            F.lit("}"),
        ).alias("lists_json"),
        F.sum(F.size(F.col(items))).cast("bigint").alias("item_count"),
    )


def read_lists_json(df: DataFrame, k: str = "k") -> DataFrame:
    """Read ``lists_json`` back into one array per list 1..k; a missing or null list reads as empty."""
    parsed = F.from_json(F.col("lists_json"), "map<string,array<string>>")
    numbers = F.when(F.col(k) > 0, F.sequence(F.lit(1), F.col(k))).otherwise(F.array().cast("array<int>"))
    return df.select(
        "log_id",
        "lists_json",
        F.transform(
            numbers,
            lambda i: F.coalesce(F.try_element_at(parsed, i.cast("string")), F.array().cast("array<string>")),
        ).alias("lists"),
    )


def yard_state_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per ledger, the final lists after block moves as one compact JSON document.

    ``item_count`` counts the items of the arrays that are read back from the document.
    """
    layout, final = _final(spark, tables_dir)
    docs = lists_json(final, "block_items")
    empty = F.lit("{}")
    out = layout.join(docs, "log_id", "left").select(
        "log_id",
        F.coalesce(F.col("lists_json"), empty).alias("lists_json"),
        "k",
    )
    items = F.aggregate("lists", F.lit(0).cast("bigint"), lambda n, items: n + F.size(items))
    return read_lists_json(out).select("log_id", "lists_json", items.alias("item_count"))
