"""Ledgers of last-in-first-out lists and the moves between them.

A ledger log starts with a drawing of numbered lists (top row first; list i has
its item at 0-based character ``4i-3``), then a row of list numbers, an empty
line, and moves ``move N from S to D``.  Parsing is done with column
expressions; only the replay, a fold over one ledger's moves in ``seq`` order,
runs in pandas, streaming each task's sorted ledgers batch by batch.
"""

from __future__ import annotations

from random import Random

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logloom.functions.parsing import token_count
from logloom.operators.rope import move_top, rope_of, walk
from logloom.sources.sinks import stage
from logloom.sources.tables import distinct_records

MOVE_PATTERN = r"\Amove ([0-9]+) from ([0-9]+) to ([0-9]+)\z"
INT32_MAX = 2**31 - 1
INT64_MAX = 2**63 - 1


def ledger_layout(logs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Distinct non-null records and one row per ledger with a split:
    ``log_id, split_seq, numbers_seq, k`` (k = 0 when no line precedes the split)."""
    recs = distinct_records(logs.where(F.col("line").isNotNull())).select("log_id", "seq", "line")
    splits = recs.where(F.col("line") == "").groupBy("log_id").agg(F.min("seq").alias("split_seq"))
    before = recs.join(splits, "log_id").where(F.col("seq") < F.col("split_seq"))
    numbers = before.groupBy("log_id").agg(F.max_by(F.struct("seq", "line"), "seq").alias("_n"))
    layout = splits.join(numbers, "log_id", "left").select(
        "log_id",
        "split_seq",
        F.col("_n.seq").alias("numbers_seq"),
        F.coalesce(token_count(F.col("_n.line")), F.lit(0)).cast("int").alias("k"),
    )
    # One row per ledger, joined by every later step: written once instead of
    # being recomputed (two passes over the records) inside each of them.
    return recs, stage(layout, "ledger_layout")


def parse_move(line):
    """``n``, ``src``, ``dst`` as bigint (NULL when the line is not a move or a number overflows)."""
    matched = line.rlike(MOVE_PATTERN)
    return {
        name: F.when(matched, F.regexp_extract(line, MOVE_PATTERN, i + 1).try_cast("bigint"))
        for i, name in enumerate(("n", "src", "dst"))
    } | {"is_move": F.coalesce(matched, F.lit(False))}


def classify_lines(recs: DataFrame, layout: DataFrame) -> DataFrame:
    """Every record labelled split, numbers, drawing, move or other, with typed move fields."""
    joined = recs.join(layout, "log_id", "left").withColumns(parse_move(F.col("line")))
    seq = F.col("seq")
    kind = (
        F.when(F.col("split_seq").isNull(), "other")
        .when(seq == F.col("split_seq"), "split")
        .when(seq == F.col("numbers_seq"), "numbers")
        .when(seq < F.col("split_seq"), "drawing")
        .when(F.col("is_move"), "move")
        .otherwise("other")
    )
    return joined.withColumn("kind", kind)


def initial_lists(recs: DataFrame, layout: DataFrame) -> DataFrame:
    """``log_id, list_id, items`` for lists 1..k of each ledger, bottom item first."""
    drawing = recs.join(layout, "log_id").where(F.col("seq") < F.col("numbers_seq"))
    cells = drawing.select(
        "log_id",
        "seq",
        F.inline(
            F.transform(
                F.sequence(F.lit(1), F.greatest(F.col("k"), F.lit(1))),
                lambda i: F.struct(
                    i.alias("list_id"), F.substring(F.col("line"), i * 4 - 2, 1).alias("item")
                ),
            )
        ),
    ).where(F.col("item").rlike(r"\A[A-Z]\z"))
    stacked = cells.groupBy("log_id", "list_id").agg(
        F.transform(
            F.array_sort(F.collect_list(F.struct((-F.col("seq")).alias("o"), F.col("item").alias("v")))),
            lambda s: s["v"],
        ).alias("items")
    )
    all_lists = layout.where(F.col("k") > 0).select(
        "log_id", F.explode(F.sequence(F.lit(1), F.col("k"))).alias("list_id")
    )
    return all_lists.join(stacked, ["log_id", "list_id"], "left").select(
        "log_id",
        F.col("list_id").cast("int"),
        F.coalesce(F.col("items"), F.array().cast("array<string>")).alias("items"),
    )


def ledger_moves(recs: DataFrame, layout: DataFrame) -> DataFrame:
    """Moves after each ledger's split, with ``valid`` telling whether both lists exist.

    ``n`` beyond 64 bits moves everything, so it is clamped to the largest bigint.
    """
    after = recs.join(layout, "log_id").where(F.col("seq") > F.col("split_seq"))
    parsed = after.withColumns(parse_move(F.col("line")))
    matched = F.col("line").rlike(MOVE_PATTERN)

    def in_range(c: str):
        return F.col(c).isNotNull() & (F.col(c) >= 1) & (F.col(c) <= F.col("k"))

    return parsed.select(
        "log_id",
        "seq",
        "line",
        matched.alias("well_formed"),
        (matched & in_range("src") & in_range("dst")).alias("valid"),
        F.coalesce(F.col("n"), F.when(matched, F.lit(INT64_MAX))).alias("n"),
        "src",
        "dst",
    )


REPLAY_SCHEMA = "log_id string, list_id int, single_items array<string>, block_items array<string>, applied bigint"
SHORT_SCHEMA = "log_id string, seq bigint"
LIST_EVENT, BLOCK_LIST_EVENT, MOVE_EVENT = 0, 1, 2


def _ledger_events(lists: DataFrame, moves: DataFrame) -> DataFrame:
    """Lists then valid moves of each ledger as one stream, clustered by ledger and sorted.

    ``kind`` puts a ledger's lists (by ``list_id``) before its moves (by
    ``seq``).  The sort runs inside each partition and spills to disk, so a
    huge ledger streams through its task instead of being held in memory.
    """
    no_int = F.lit(None).cast("bigint")

    def list_events(kind: int, items: str) -> DataFrame:
        return lists.select(
            "log_id", F.lit(kind).alias("kind"), F.col("list_id").cast("bigint").alias("pos"), F.col(items).alias("items"),
            no_int.alias("n"), no_int.alias("src"), no_int.alias("dst"),
        )

    lists_part = list_events(LIST_EVENT, "items")
    if "block_items" in lists.columns:
        lists_part = lists_part.unionByName(list_events(BLOCK_LIST_EVENT, "block_items"))
    moves_part = moves.where("valid").select(
        "log_id", F.lit(MOVE_EVENT).alias("kind"), F.col("seq").alias("pos"),
        F.lit(None).cast("array<string>").alias("items"), "n", "src", "dst",
    )
    events = lists_part.unionByName(moves_part)
    return events.repartition("log_id").sortWithinPartitions("log_id", "kind", "pos")


def _fold_ledgers(batches, start, step, finish, columns):
    """Fold each ledger's sorted events with ``step``; ``finish`` adds its output rows.

    Only the current ledger's state and one batch of events are in memory.
    """
    out = {c: [] for c in columns}
    current, state = None, None
    for batch in batches:
        for log_id, kind, pos, items, n, src, dst in batch.itertuples(index=False):
            if log_id != current:
                if current is not None:
                    finish(current, state, out)
                current, state = log_id, start()
            step(state, kind, pos, items, n, src, dst)
        if out[columns[0]]:
            yield pd.DataFrame(out, columns=columns)
            out = {c: [] for c in columns}
    if current is not None:
        finish(current, state, out)
    if out[columns[0]]:
        yield pd.DataFrame(out, columns=columns)


def _replay_start():
    return {"single": {}, "block": {}, "applied": 0}


def _replay_step(state, kind, pos, items, n, src, dst):
    single, block = state["single"], state["block"]
    if kind == LIST_EVENT:
        single[int(pos)] = list(items)
        block[int(pos)] = list(items)
        return
    if kind == BLOCK_LIST_EVENT:
        block[int(pos)] = list(items)
        return
    src, dst = int(src), int(dst)
    if src not in single or dst not in single:
        return
    state["applied"] += 1
    take = min(int(n), len(single[src]))
    if take == 0 or src == dst:
        return
    moved = single[src][-take:]
    del single[src][-take:]
    single[dst].extend(reversed(moved))
    moved = block[src][-take:]
    del block[src][-take:]
    block[dst].extend(moved)


def _replay_finish(log_id, state, out):
    for list_id in sorted(state["single"]):
        out["log_id"].append(log_id)
        out["list_id"].append(list_id)
        out["single_items"].append(state["single"][list_id])
        out["block_items"].append(state["block"][list_id])
        out["applied"].append(state["applied"])


def _short_start():
    return {"sizes": {}, "short": []}


def _short_step(state, kind, pos, items, n, src, dst):
    sizes = state["sizes"]
    if kind == LIST_EVENT:
        sizes[int(pos)] = len(items)
        return
    src, dst = int(src), int(dst)
    if src not in sizes or dst not in sizes:
        return
    take = min(int(n), sizes[src])
    if int(n) > sizes[src]:
        state["short"].append(int(pos))
    sizes[src] -= take
    sizes[dst] += take


def _short_finish(log_id, state, out):
    for seq in state["short"]:
        out["log_id"].append(log_id)
        out["seq"].append(seq)


def replay(lists: DataFrame, moves: DataFrame) -> DataFrame:
    """Final lists of every ledger after its valid moves in ``seq`` order, both ways.

    ``single_items`` moves items one at a time (a block arrives reversed),
    ``block_items`` moves each block whole.  Both are bottom first.  A replay
    is a fold over the ledger's moves in order: ledgers are spread over tasks,
    and each task streams its ledgers' sorted moves with bounded memory.

    Lists that a replay has changed already differ between the two ways: ``lists``
    then holds the second one as ``block_items``.
    """
    columns = ["log_id", "list_id", "single_items", "block_items", "applied"]

    def fold(batches):
        yield from _fold_ledgers(batches, _replay_start, _replay_step, _replay_finish, columns)

    return _ledger_events(lists, moves).mapInPandas(fold, REPLAY_SCHEMA)


JOURNEY_SCHEMA = (
    "log_id string, start_list int, start_level int, item string, single_list int, single_level int, single_moves bigint, "
    "block_list int, block_level int, block_moves bigint"
)


def _journey_start():
    return {"random": Random(0), "single": {}, "block": {}}


def _journey_step(state, kind, pos, items, n, src, dst):
    if kind == LIST_EVENT:
        drawn = [(int(pos), level, item) for level, item in enumerate(items, 1)]
        state["single"][int(pos)], state["block"][int(pos)] = (rope_of(drawn, state["random"]) for _ in range(2))
    elif src != dst and src in state["single"] and dst in state["single"]:
        move_top(state["single"], int(n), int(src), int(dst), turn=True)
        move_top(state["block"], int(n), int(src), int(dst), turn=False)


def _journey_finish(log_id, state, out):
    ends = {
        way: {item: (list_id, level, moves) for list_id, rope in state[way].items() for level, (item, moves) in enumerate(walk(rope), 1)}
        for way in ("single", "block")
    }
    for item, single in ends["single"].items():
        for column, value in zip(out, (log_id, *item, *single, *ends["block"][item]), strict=True):
            out[column].append(value)


def item_journeys(lists: DataFrame, moves: DataFrame) -> DataFrame:
    """Where each drawn item lies after both replays, and how many moves carried it.

    Lists are ropes, so a move costs the logarithm of its lists' sizes however many items it takes.
    """
    columns = [c.split(" ")[0] for c in JOURNEY_SCHEMA.split(", ")]

    def fold(batches):
        yield from _fold_ledgers(batches, _journey_start, _journey_step, _journey_finish, columns)

    return _ledger_events(lists, moves).mapInPandas(fold, JOURNEY_SCHEMA)


def short_moves(lists: DataFrame, moves: DataFrame) -> DataFrame:
    """Valid moves asking for more items than their source list holds at that point."""
    columns = ["log_id", "seq"]

    def fold(batches):
        yield from _fold_ledgers(batches, _short_start, _short_step, _short_finish, columns)

    return _ledger_events(lists, moves).mapInPandas(fold, SHORT_SCHEMA)


def top_items(items: str) -> Column:
    """Aggregate: the top item of each list of a ledger in list order, empty lists skipped."""
    top = F.try_element_at(F.col(items), F.lit(-1))
    return F.array_join(
        F.transform(F.array_sort(F.collect_list(F.struct("list_id", top.alias("t")))), lambda s: s["t"]), ""
    )


def tops(final_lists: DataFrame, items: str, out: str = "tops") -> DataFrame:
    """Per ledger, the top item of each list in list order, empty lists skipped."""
    return final_lists.groupBy("log_id").agg(top_items(items).alias(out))
