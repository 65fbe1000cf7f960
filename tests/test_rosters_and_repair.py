"""Smallest rosters of ranges against a plain search, and repaired lines."""

from __future__ import annotations

from datetime import datetime
from itertools import combinations
from random import Random

from pyspark.sql import functions as F

from logloom.plans import ranges, repair
from tests.oracle import assert_same

ROWS = "log_id string, seq long, line string, ts timestamp"
WHEN = datetime(2026, 6, 1)


def plain_roster(held):
    """Take the range that reaches furthest for the smallest integer not covered yet."""
    open_points, chosen = {p for lo, hi, *_ in held for p in range(lo, hi + 1)}, []
    while open_points:
        lo, hi, seq, side = min((r for r in held if r[0] <= min(open_points) <= r[1]), key=lambda r: (-r[1], r[2], r[3]))
        chosen.append((len(chosen) + 1, seq, side, lo, hi))
        open_points -= {*range(lo, hi + 1)}
    return chosen


def test_rosters_equal_a_plain_search(spark):
    draw, rows = Random(5), []
    for log in range(40):
        widest = draw.choice([3, 12, 40])
        for seq in range(draw.choice([1, 4, 30])):
            a, b = draw.randrange(60), draw.randrange(60)
            rows.append((f"log{log}", seq, f"{a}-{a + draw.randrange(-2, widest) if a > 2 else a},{b}-{b + draw.randrange(widest)}", WHEN))
    rows += [("example", 0, "2-4,6-8", WHEN), ("example", 1, "2-3,4-5", WHEN), ("example", 2, "10-10,5-3", WHEN), ("none", 0, "3-1,2-1", WHEN), ("none", 1, None, WHEN), ("top", 0, f"{2**63 - 2}-{2**63 - 1},0-0", WHEN)]
    tables = {"range_logs": spark.createDataFrame(rows + rows[:50], ROWS)}
    found = {}
    for r in ranges.range_smallest_roster(spark, tables, bucket_width=16).orderBy("log_id", "place").collect():
        found.setdefault(r.log_id, []).append(tuple(r)[1:])
    held = {}
    for log, seq, line, _ in rows:
        for side, part in enumerate((line or "1-0,1-0").split(","), 1):
            lo, hi = map(int, part.split("-"))
            if lo <= hi:
                held.setdefault(log, []).append((lo, hi, seq, side))
    assert found == {log: plain_roster(r) for log, r in held.items()}
    assert [r[3:] for r in found["example"]] == [(2, 4), (4, 5), (6, 8), (10, 10)]
    points = lambda some: {p for lo, hi, *_ in some for p in range(lo, hi + 1)}
    for log in [log for log, r in held.items() if len(r) <= 8]:
        assert all(points(few) != points(held[log]) for few in combinations(held[log], len(found[log]) - 1))


def test_rosters_cover_what_all_ranges_cover(spark, tables):
    roster = ranges.range_smallest_roster(spark, tables)
    logs = {"range_logs": roster.select("log_id", F.col("place").alias("seq"), F.format_string("%d-%d,1-0", "lo", "hi").alias("line"), F.lit(WHEN).alias("ts"))}
    covered = lambda source: {(r.log_id, r.covered) for r in ranges.range_union_coverage(spark, source).collect()}
    assert covered(logs) == covered(tables)


def test_repaired_lines(spark, tables, tmp_path):
    found = repair.rejected_line_repair(spark, tables, results_root=str(tmp_path))
    assert_same(found, repair.REJECTED_LINE_REPAIR_SQL, tables)
    written = [spark.read.parquet(f"{tmp_path}/tables/{name}").count() for name in ("repaired_lines", "dead_letter_lines")]
    assert written == [found.where("repaired is not null").count(), found.where("repaired is null").count()]


def test_lines_damaged_for_the_test(spark, tmp_path):
    lines = {
        "tally_logs": {"32 870": "32870", "\t": "", "　+５\r": "+5", "1,5": None, "9" * 19: None, "n/a": None},
        "round_logs": {"a  y": "A Y", "Ｃz": "C Z", "D X": None, "": None, "A Y\n": "A Y"},
        "range_logs": {"1-2, 3-4": "1-2,3-4", "1-2;3-4": None, "1-2": None, "１-2,3-4": "1-2,3-4"},
        "yard_logs": {"Move 3 from 1 to 2 ": "move 3 from 1 to 2", "mv 3 from 1 to 2": None, "move 3 from 1": None},
    }
    first = {"yard_logs": [("log", -1, "", WHEN)]}
    logs = {name: spark.createDataFrame(first.get(name, []) + [("log", i, line, WHEN) for i, line in enumerate(given)] * 2, ROWS) for name, given in lines.items()}
    found = repair.rejected_line_repair(spark, logs, results_root=str(tmp_path)).collect()
    assert len(found) == sum(map(len, lines.values()))
    assert all(lines[r.source][r.line] == r.repaired for r in found)
