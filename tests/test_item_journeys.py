"""Items followed through a ledger's moves, against moving them one by one."""

from __future__ import annotations

from random import Random

from logloom.operators import rope
from logloom.plans import yard


def test_ropes_equal_lists():
    random = Random(5)
    plain = {k: [(k, i, 0) for i in range(random.randint(0, 40))] for k in range(5)}
    for turn in (True, False):
        lists = {k: rope.rope_of([item[:2] for item in items], random) for k, items in plain.items()}
        want = {k: [list(item) for item in items] for k, items in plain.items()}
        for _ in range(2000):
            source, target = random.sample(range(5), 2)
            n = random.randint(0, 12)
            moved = want[source][max(0, len(want[source]) - n) :]
            del want[source][max(0, len(want[source]) - n) :]
            for item in moved:
                item[2] += 1
            want[target] += moved[::-1] if turn else moved
            rope.move_top(lists, n, source, target, turn)
        assert {k: [[*item, moves] for item, moves in rope.walk(r)] for k, r in lists.items()} == want


def test_journeys_end_where_the_final_lists_have_the_items(spark, tables):
    rows = yard.yard_item_journeys(spark, tables).collect()
    starts = {(r.log_id, r.list_id, i): item for r in yard.yard_initial_lists(spark, tables).collect() for i, item in enumerate(r["items"], 1)}
    final = yard.yard_final_lists(spark, tables).collect()
    assert len(rows) == len(starts) and {(r.log_id, r.start_list, r.start_level): r.item for r in rows} == starts
    for way in ("single", "block"):
        places = {(r.log_id, r.list_id, i): item for r in final for i, item in enumerate(r[f"{way}_items"], 1)}
        assert {(r.log_id, r[f"{way}_list"], r[f"{way}_level"]): r.item for r in rows} == places


def test_example(spark):
    """The drawing has lists ZN, MCD and P, bottom first."""
    lines = ["    [D]    ", "[N] [C]    ", "[Z] [M] [P]", " 1   2   3 ", "", "move 1 from 2 to 1", "move 3 from 1 to 3", "move 2 from 2 to 1", "move 1 from 1 to 2"]
    logs = spark.createDataFrame([*enumerate(lines)], "seq long, line string").selectExpr("'a' as log_id", "seq", "line", "current_timestamp() as ts")
    m = yard.yard_item_journeys(spark, {"yard_logs": logs}).where("item = 'M'").first()
    assert tuple(m)[1:] == (2, 1, "M", 2, 1, 2, 1, 1, 1)
