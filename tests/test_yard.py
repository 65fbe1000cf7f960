from __future__ import annotations

import datetime as dt
import random

import pytest

from pyspark.sql import functions as F

from logloom.operators.ledger import initial_lists, ledger_layout, ledger_moves, replay, tops
from logloom.plans import yard

LOG_DDL = "log_id string, seq bigint, line string, ts timestamp"
SAMPLE = [
    "    [D]    ",
    "[N] [C]    ",
    "[Z] [M] [P]",
    " 1   2   3 ",
    "",
    "move 1 from 2 to 1",
    "move 3 from 1 to 3",
    "move 2 from 2 to 1",
    "move 1 from 1 to 2",
]


def _log(spark, lines, log_id="y"):
    base = dt.datetime(2026, 6, 1, tzinfo=dt.timezone.utc)
    return spark.createDataFrame([(log_id, i, s, base) for i, s in enumerate(lines)], LOG_DDL)


def test_sample_replay(spark):
    recs, layout = ledger_layout(_log(spark, SAMPLE))
    lists = initial_lists(recs, layout)
    assert sorted((r.list_id, r["items"]) for r in lists.collect()) == [(1, ["Z", "N"]), (2, ["M", "C", "D"]), (3, ["P"])]
    final = replay(lists, ledger_moves(recs, layout))
    assert tops(final, "single_items").first().tops == "CMZ"
    assert tops(final, "block_items").first().tops == "MCD"


def _brute(lines):
    split = lines.index("")
    k = len(lines[split - 1].split())
    stacks = {i: [] for i in range(1, k + 1)}
    for row in reversed(lines[: split - 1]):
        for i in range(1, k + 1):
            ch = row[4 * i - 3] if len(row) > 4 * i - 3 else " "
            if "A" <= ch <= "Z":
                stacks[i].append(ch)
    single = {i: list(v) for i, v in stacks.items()}
    block = {i: list(v) for i, v in stacks.items()}
    import re

    for line in lines[split + 1:]:
        m = re.fullmatch(r"move ([0-9]+) from ([0-9]+) to ([0-9]+)", line)
        if not m:
            continue
        n, s, d = map(int, m.groups())
        if not (1 <= s <= k and 1 <= d <= k):
            continue
        for _ in range(min(n, len(single[s]))):
            single[d].append(single[s].pop())
        take = min(n, len(block[s]))
        moved = block[s][len(block[s]) - take:]
        del block[s][len(block[s]) - take:]
        block[d].extend(moved)
    return single, block


@pytest.mark.parametrize("batch_rows", [None, 3])
def test_replay_matches_brute_force(spark, batch_rows):
    # With 3-row batches a ledger's lists and moves span many batches of the fold.
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if batch_rows:
        spark.conf.set(key, str(batch_rows))
    try:
        _check_random_ledgers(spark)
    finally:
        spark.conf.unset(key)


def _check_random_ledgers(spark):
    rnd = random.Random(3)
    logs = {}
    for j in range(4):
        k = rnd.randint(2, 6)
        height = rnd.randint(1, 5)
        rows = []
        for _ in range(height):
            cells = [f"[{rnd.choice('ABCDEFG')}]" if rnd.random() < 0.7 else "   " for _ in range(k)]
            rows.append(" ".join(cells).rstrip() if rnd.random() < 0.3 else " ".join(cells))
        nums = " ".join(f" {i} " for i in range(1, k + 1))
        moves = []
        for _ in range(rnd.randint(1, 40)):
            moves.append(f"move {rnd.randint(0, 4)} from {rnd.randint(0, k + 1)} to {rnd.randint(1, k)}")
        moves.append("Move 1 from 1 to 2")
        logs[f"y{j}"] = rows + [nums, ""] + moves
    df = None
    for log_id, lines in logs.items():
        part = _log(spark, lines, log_id)
        df = part if df is None else df.unionByName(part)
    recs, layout = ledger_layout(df)
    final = replay(initial_lists(recs, layout), ledger_moves(recs, layout))
    got = {(r.log_id, r.list_id): (r.single_items, r.block_items) for r in final.collect()}
    for log_id, lines in logs.items():
        single, block = _brute(lines)
        for i in single:
            assert got[(log_id, i)] == (single[i], block[i]), (log_id, i)


def test_json_round_trip(spark):
    final = replay(*_lists_and_moves(spark))
    docs = yard.lists_json(final, "block_items")
    assert docs.first().lists_json == '{"1":["M"],"2":["C"],"3":["P","Z","N","D"]}'
    back = yard.read_lists_json(docs.withColumn("k", F.lit(4))).first().lists
    assert back == [["M"], ["C"], ["P", "Z", "N", "D"], []]


def _lists_and_moves(spark):
    recs, layout = ledger_layout(_log(spark, SAMPLE))
    return initial_lists(recs, layout), ledger_moves(recs, layout)


def _table_ledgers(tables_dir):
    import pandas as pd

    df = pd.read_parquet(f"{tables_dir}/yard_logs.parquet")
    df = df[df["line"].notna()].drop_duplicates(["log_id", "seq"]).sort_values(["log_id", "seq"])
    return {k: (list(g["seq"]), list(g["line"])) for k, g in df.groupby("log_id")}


def _expected(tables_dir):
    import re

    pat = re.compile(r"move ([0-9]+) from ([0-9]+) to ([0-9]+)")
    out = {"classify": {}, "initial": {}, "final": {}, "tops": {}, "audit": {}, "json": {}}
    for log_id, (seqs, lines) in _table_ledgers(tables_dir).items():
        if "" not in lines:
            for s in seqs:
                out["classify"][(log_id, s)] = ("other", None, None, None)
            continue
        split = lines.index("")
        k = len(lines[split - 1].split(" ")) - lines[split - 1].split(" ").count("") if split > 0 else 0
        stacks = {i: [] for i in range(1, k + 1)}
        for row in reversed(lines[: max(split - 1, 0)]):
            chars = list(row)
            for i in range(1, k + 1):
                ch = chars[4 * i - 3] if len(chars) > 4 * i - 3 else " "
                if len(ch) == 1 and "A" <= ch <= "Z":
                    stacks[i].append(ch)
        for i in range(1, k + 1):
            out["initial"][(log_id, i)] = list(stacks[i])
        single = {i: list(v) for i, v in stacks.items()}
        block = {i: list(v) for i, v in stacks.items()}
        applied = 0
        for idx, (s, line) in enumerate(zip(seqs, lines)):
            kind = "split" if idx == split else "numbers" if idx == split - 1 else "drawing" if idx < split else None
            m = pat.fullmatch(line) if idx > split else None
            if kind is None:
                kind = "move" if m else "other"
            nums = [int(x) if int(x) <= 2**31 - 1 else None for x in m.groups()] if m else [None] * 3
            out["classify"][(log_id, s)] = (kind, *nums)
            if idx <= split:
                continue
            if not m:
                out["audit"][(log_id, s)] = "malformed"
                continue
            n, src, dst = map(int, m.groups())
            if not (1 <= src <= k and 1 <= dst <= k):
                out["audit"][(log_id, s)] = "unknown_list"
                continue
            applied += 1
            if n > len(single[src]):
                out["audit"][(log_id, s)] = "short"
            take = min(n, len(single[src]))
            for _ in range(take):
                single[dst].append(single[src].pop())
            moved = block[src][len(block[src]) - take:]
            del block[src][len(block[src]) - take:]
            block[dst].extend(moved)
        for i in range(1, k + 1):
            out["final"][(log_id, i)] = (single[i], block[i])
        out["tops"][log_id] = (
            "".join(single[i][-1] for i in range(1, k + 1) if single[i]),
            "".join(block[i][-1] for i in range(1, k + 1) if block[i]),
            applied,
        )
        import json

        out["json"][log_id] = (
            "{" + ",".join(f'"{i}":' + json.dumps(block[i], separators=(",", ":"), ensure_ascii=False) for i in range(1, k + 1)) + "}",
            sum(len(v) for v in block.values()),
        )
    return out


def test_jobs_match_brute_force(spark, tables):
    want = _expected(tables)
    got = {(r.log_id, r.seq): (r.kind, r.n, r.src, r.dst) for r in yard.yard_line_classify(spark, tables).collect()}
    assert got == want["classify"]
    got = {(r.log_id, r.list_id): list(r["items"]) for r in yard.yard_initial_lists(spark, tables).collect()}
    assert got == want["initial"]
    got = {(r.log_id, r.list_id): (list(r.single_items), list(r.block_items)) for r in yard.yard_final_lists(spark, tables).collect()}
    assert got == want["final"]
    single = {r.log_id: (r.tops, r.applied) for r in yard.yard_tops_single_moves(spark, tables).collect()}
    block = {r.log_id: (r.tops, r.applied) for r in yard.yard_tops_block_moves(spark, tables).collect()}
    assert single == {k: (v[0], v[2]) for k, v in want["tops"].items()}
    assert block == {k: (v[1], v[2]) for k, v in want["tops"].items()}
    got = {(r.log_id, r.seq): r.reason for r in yard.yard_move_audit(spark, tables).collect()}
    assert got == want["audit"]
    got = {r.log_id: (r.lists_json, r.item_count) for r in yard.yard_state_json(spark, tables).collect()}
    assert got == want["json"]
