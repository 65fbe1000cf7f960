"""Keyed state gives the batch answers whatever order lines arrive in."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F
from logloom.streaming import folds
from logloom.streaming.keyed import OrderedLog


class Value:
    """A stand-in for a value in Spark's state."""

    def __init__(self):
        self.value = None

    def exists(self):
        return self.value is not None

    def get(self):
        return self.value

    def update(self, value):
        self.value = value


class Values(dict):
    """A stand-in for a map in Spark's state."""

    getValue, containsKey, updateValue = dict.__getitem__, dict.__contains__, dict.__setitem__


def ordered_log(fold, page):
    log = OrderedLog(fold, page)
    log.pages, log.memory, log.lines, log.known = Value(), Value(), Values(), Values()
    return log


def feed(log, lines):
    pages = list(log.pages.get()[0]) if log.pages.exists() else []
    changed = log.file(lines, pages)
    log.pages.update((pages,))
    return log.apply(pages, changed) if changed else []


@pytest.mark.parametrize("order", ["forward", "backward", "mixed"])
def test_groups_in_any_order_of_arrival(order):
    rng = random.Random(order)
    lines = {i * rng.randint(1, 3) + i * 7: rng.choice(["", "", "5", "-3", "9223372036854775"]) for i in range(300)}
    seqs = sorted(lines, reverse=order == "backward")
    if order == "mixed":
        rng.shuffle(seqs)
    log, groups = ordered_log(folds.GroupTotals(), page=8), {}
    for at in range(0, len(seqs), 23):
        batch = seqs[max(0, at - 5) : at + 23]  # some lines come twice
        for group, total, n, deleted in feed(log, {s: lines[s] for s in batch}):
            groups[group] = None if deleted else (total, n)
    want, group = {}, 1
    for seq in sorted(lines):
        if lines[seq]:
            total, n = want.get(group, (0, 0))
            want[group] = total + int(lines[seq]), n + 1
        else:
            group += 1
    assert {g: v for g, v in groups.items() if v} == want


def test_lines_at_the_end_read_only_the_last_page():
    log = ordered_log(folds.GroupTotals(), page=10)
    feed(log, {i: "1" for i in range(100)})
    read = []
    log.lines.getValue = lambda key: read.append(key) or log.lines[key]
    feed(log, {100: "", 101: "4"})
    assert set(read) == {(90,)}


def land_in_thirds(rows, source, run, backward):
    """Let each log's lines land in three steps, from its end if ``backward``, and run the query after each."""
    sizes = rows.groupBy("log_id").agg((F.max("seq") + 1).alias("n"))
    thirds = rows.join(sizes, "log_id").withColumn("third", F.floor(F.col("seq") * 3 / F.col("n")))
    for third in (2, 1, 0) if backward else (0, 1, 2):
        thirds.where(F.col("third") == third).select(rows.columns).write.mode("append").parquet(source)
        run()


def test_a_stretch_tells_its_markers():
    log, groups = ordered_log(folds.StretchTotals(), page=4), {}
    for lines in ({1: "5", 9: "2"}, {3: "", 4: "", 7: ""}, {2: "", 12: ""}):
        groups |= {group: (total, n) for group, total, n, _ in feed(log, lines)}
    assert groups == {1: (5, 1), 2: (0, 0), 3: (0, 0), 4: (0, 0), 5: (2, 1), 6: (0, 0)}
