from __future__ import annotations

import datetime as dt
import re

import pandas as pd
import pytest

from logloom.plans import shell
from tests.oracle import assert_same

INT64 = re.compile(r"[+-]?[0-9]+")
LOG_DDL = "log_id string, seq bigint, line string, ts timestamp"

SAMPLE = """$ cd /
$ ls
dir a
14848514 b.txt
8504156 c.dat
dir d
$ cd a
$ ls
dir e
29116 f
2557 g
62596 h.lst
$ cd e
$ ls
584 i
$ cd ..
$ cd ..
$ cd d
$ ls
4060174 j
8033020 d.log
5626152 d.ext
7214296 k""".split("\n")


def _size(tok):
    if INT64.fullmatch(tok) and -(2**63) <= int(tok) < 2**63:
        return int(tok)
    return None


def brute(lines_by_log):
    """Plain sequential walk of each transcript, as the transcript reads."""
    leaves, totals, listings, announced, kinds = [], {}, {}, set(), {}
    for log_id, rows in lines_by_log.items():
        path = []
        for seq, line in rows:
            t = line.split(" ")
            size = _size(t[0])
            if t[0] == "$" and len(t) >= 3 and t[1] == "cd":
                kinds[(log_id, seq)] = ("leave" if t[2] == ".." else "enter", None if t[2] == ".." else t[2], None)
            elif size is not None:
                kinds[(log_id, seq)] = ("leaf", line.split(" ", 1)[1] if " " in line else None, size)
            else:
                kinds[(log_id, seq)] = ("other", None, None)
            if line == "$ ls":
                listings[(log_id, tuple(path))] = listings.get((log_id, tuple(path)), 0) + 1
            if line.startswith("dir "):
                announced.add((log_id, tuple(path) + (line[4:],)))
            kind = kinds[(log_id, seq)][0]
            if kind == "enter":
                path.append(t[2])
            elif kind == "leave":
                if path:
                    path.pop()
            elif kind == "leaf":
                leaves.append((log_id, seq, tuple(path), size))
                for i in range(1, len(path) + 1):
                    key = (log_id, tuple(path[:i]))
                    totals[key] = totals.get(key, 0) + size
    return leaves, totals, listings, announced, kinds


def _table(tables_dir):
    df = pd.read_parquet(f"{tables_dir}/shell_logs.parquet")
    df = df[df["line"].notna()].drop_duplicates(["log_id", "seq"]).sort_values(["log_id", "seq"])
    return {k: list(zip(g["seq"], g["line"])) for k, g in df.groupby("log_id")}


def _log(spark, lines, log_id="s"):
    base = dt.datetime(2026, 6, 1, tzinfo=dt.timezone.utc)
    return spark.createDataFrame([(log_id, i, s, base) for i, s in enumerate(lines)], LOG_DDL)


def test_sample_totals(spark, tmp_path):
    from logloom.operators.tree import directory_totals, transcript

    for width in (3, 1 << 16):
        paths, lines = transcript(_log(spark, SAMPLE), width)
        totals = {tuple(r.path): r.total for r in directory_totals(paths, lines).collect()}
        assert totals == {("/",): 48381165, ("/", "a"): 94853, ("/", "a", "e"): 584, ("/", "d"): 24933642}
        small = shell.small_dirs(directory_totals(paths, lines)).first()
        assert (small.small_sum, small.small_dirs) == (95437, 2)
        best = shell.dir_to_delete(directory_totals(paths, lines)).first()
        assert best.delete_total == 24933642


def test_messy_transcript_small_buckets(spark):
    from logloom.operators.tree import directory_totals, line_paths, transcript

    # made-up transcript with leaves at the top, leaving an empty path, a root re-entered mid-log
    lines = ["5 top", "$ cd ..", "$ cd /", "$ cd x", "10 a b", "$ cd ..", "$ cd ..", "$ cd ..", "7 lost",
             "$ cd /", "$ cd y", "$ cd z", "3 q", "$ cd /", "2 deep", "$ cd", "$  cd w", "-4 neg"]
    want_leaves, want_totals, *_ = brute({"s": list(enumerate(lines))})
    for width in (1, 2, 5):
        paths, rows = transcript(_log(spark, lines), width)
        leaves = line_paths(paths, rows.where("kind = 'leaf'"))
        got = sorted((r.log_id, r.seq, tuple(r.path), r.size) for r in leaves.collect())
        assert got == sorted(want_leaves)
        got = {(r.log_id, tuple(r.path)): r.total for r in directory_totals(paths, rows).collect()}
        assert got == want_totals


def test_jobs_match_brute_force(spark, tables):
    leaves, totals, listings, announced, kinds = brute(_table(tables))
    got = {(r.log_id, r.seq): (r.kind, r.name, r.size) for r in shell.shell_line_classify(spark, tables).collect()}
    assert got == kinds
    got = sorted((r.log_id, r.seq, tuple(r.path), r.size) for r in shell.shell_leaf_paths(spark, tables).collect())
    assert got == sorted(leaves)
    got = {(r.log_id, tuple(r.path)): (r.total, r.depth) for r in shell.shell_dir_totals(spark, tables).collect()}
    assert got == {k: (v, len(k[1])) for k, v in totals.items()}
    got = {r.log_id: (r.small_sum, r.small_dirs) for r in shell.tree_small_dirs_total(spark, tables).collect()}
    want = {}
    for (log_id, _), total in totals.items():
        s, c = want.get(log_id, (0, 0))
        want[log_id] = (s + (total if total < 100000 else 0), c + (1 if total < 100000 else 0))
    assert got == want
    got = {r.log_id: (r.root_total, r.need, r.delete_total) for r in shell.tree_dir_to_delete(spark, tables).collect()}
    want = {}
    for (log_id, path), total in totals.items():
        if path == ("/",):
            need = 30000000 - (70000000 - total)
            above = [t for (l2, _), t in totals.items() if l2 == log_id and t > need]
            want[log_id] = (total, need, min(above) if above else None)
    assert got == want
    got = {(r.log_id, tuple(r.path)): r.listings for r in shell.shell_repeat_listings(spark, tables).collect()}
    assert got == {k: v for k, v in listings.items() if v >= 2}
    got = {(r.log_id, tuple(r.path)) for r in shell.shell_empty_dirs(spark, tables).collect()}
    assert got == {a for a in announced if a not in totals}


def test_routing_matches_reference_sql(spark, tables):
    assert_same(shell.shell_line_routing(spark, tables), shell.SHELL_LINE_ROUTING_SQL, tables)


def test_distinct_names_close(spark, tables):
    _, _, _, _, kinds = brute(_table(tables))
    names = [v[1] for v in kinds.values() if v[0] == "leaf" and v[1] is not None]
    row = shell.leaf_name_distinct_approx(spark, tables).first()
    assert row.leaves == len(names)
    assert abs(row.distinct_names - len(set(names))) <= 0.02 * len(set(names))
