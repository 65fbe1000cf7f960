"""Answers that apply a log's lines in order, one line at a time.

Each class says how a line changes what is known (``carry``), what a line settles for good (``parts``), and how
the published rows follow from both.  Everything is plain data that can be written as JSON.  :mod:`logloom.streaming.keyed`
feeds the lines in order, whatever order they arrive in.
"""

from __future__ import annotations

import json
import re

from logloom.functions.parsing import INT64_PATTERN

MOVE = re.compile(r"move ([0-9]+) from ([0-9]+) to ([0-9]+)")
INTEGER = re.compile(INT64_PATTERN.removeprefix(r"\A").removesuffix(r"\z"))


class GroupTotals:
    """Totals of the groups between markers.  A value is a decimal number, or empty for a marker."""

    columns = "group_no bigint, total bigint, n_values bigint"

    def start(self) -> dict:
        return {"group": 1, "total": 0, "n": 0}

    def step(self, carry: dict, parts: dict, value: str) -> None:
        if value:
            carry["total"] += int(value)
            carry["n"] += 1
        else:
            parts |= self.open_group(carry)
            carry.update(group=carry["group"] + 1, total=0, n=0)

    def open_group(self, carry: dict) -> dict:
        return {str(carry["group"]): [carry["total"], carry["n"]]} if carry["n"] else {}

    def publish(self, old: list[dict], new: list[dict], carry: dict, memory: dict) -> tuple[list[tuple], dict]:
        """Groups that changed; ``memory`` is the open group as it was last published."""
        now_open = self.open_group(carry)
        before = {k: v for part in [*old, memory] for k, v in part.items()}
        after = {k: v for part in [*new, now_open] for k, v in part.items()}
        changed = [k for k in before.keys() | after.keys() if before.get(k) != after.get(k)]
        return [(int(k), *after.get(k, before.get(k)), k not in after) for k in changed], now_open


class StretchTotals(GroupTotals):
    """Totals of the groups in a stretch of a log, also of empty ones: their number tells how many markers it has."""

    def open_group(self, carry: dict) -> dict:
        return {str(carry["group"]): [carry["total"], carry["n"]]}


class StretchTops(StretchTotals):
    """Of the groups in a stretch of a log, the ``k`` largest, and the first and the last, which may go on in other stretches."""

    def __init__(self, k: int = 3):
        self.k = k

    def start(self) -> dict:
        return super().start() | {"first": {}, "top": []}

    def step(self, carry: dict, parts: dict, value: str) -> None:
        if not value and carry["group"] == 1:
            carry["first"] = self.open_group(carry)
        elif not value and carry["n"] and (len(carry["top"]) < self.k or carry["total"] > carry["top"][-1][0]):
            carry["top"] = sorted([*carry["top"], [carry["total"], carry["n"], carry["group"]]], reverse=True)[: self.k]
        super().step(carry, {}, value)

    def publish(self, old: list[dict], new: list[dict], carry: dict, memory: dict) -> tuple[list[tuple], dict]:
        """``memory`` has the groups that were last published."""
        now = carry["first"] | {str(group): [total, n] for total, n, group in carry["top"]} | self.open_group(carry)
        changed = [k for k in memory.keys() | now.keys() if memory.get(k) != now.get(k)]
        return [(int(k), *now.get(k, memory.get(k)), k not in now) for k in changed], now


class FirstRuns:
    """Where the first runs of 4 and 14 different symbols end, over all lines joined."""

    columns = "marker_4 bigint, marker_14 bigint"

    def start(self) -> dict:
        return {"length": 0, "begin": 0, "last": {}, "4": None, "14": None}

    def step(self, carry: dict, parts: dict, value: str) -> None:
        if carry["14"] is None:
            last, begin = carry["last"], carry["begin"]
            for at, symbol in enumerate(value, carry["length"]):
                begin = max(begin, last.get(symbol, -1) + 1)
                last[symbol] = at
                for size in (4, 14):
                    if at - begin + 1 >= size and carry[str(size)] is None:
                        carry[str(size)] = at + 1
            carry["begin"] = begin
        carry["length"] += len(value)

    def publish(self, old: list[dict], new: list[dict], carry: dict, memory: dict) -> tuple[list[tuple], dict]:
        return [(carry["4"], carry["14"], False)] if carry["length"] else [], memory


class LedgerTops:
    """The top items of a ledger's lists after its moves, made item by item and as blocks."""

    columns = "single_tops string, block_tops string"

    def start(self) -> dict:
        return {"cells": {}, "latest": None, "single": None, "block": None}

    def step(self, carry: dict, parts: dict, value: str) -> None:
        if carry["single"] is None:
            self.draw(carry, value)
        elif move := MOVE.fullmatch(value):
            n, source, target = map(int, move.groups())
            self.move(carry, n, source - 1, target - 1)

    def draw(self, carry: dict, line: str) -> None:
        """Take in the drawing.  Its last line before the empty one has the numbers, so each line waits for the next."""
        if line:
            for i, item in enumerate((carry["latest"] or "")[1::4]):
                if "A" <= item <= "Z":
                    carry["cells"][str(i)] = item + carry["cells"].get(str(i), "")
            carry["latest"] = line
            return
        count = sum(map(bool, (carry["latest"] or "").split(" ")))
        lists = [carry["cells"].get(str(i), "") for i in range(count)]
        carry.update(cells={}, latest=None, single=lists, block=lists[:])

    def move(self, carry: dict, n: int, source: int, target: int) -> None:
        if source == target or not (0 <= source < len(carry["single"]) and 0 <= target < len(carry["single"])):
            return
        for lists, turn in ((carry["single"], -1), (carry["block"], 1)):
            keep = max(0, len(lists[source]) - n)
            lists[target] += lists[source][keep:][::turn]
            lists[source] = lists[source][:keep]

    def publish(self, old: list[dict], new: list[dict], carry: dict, memory: dict) -> tuple[list[tuple], dict]:
        if carry["single"] is None:
            return [], memory
        return [(*("".join(items[-1:] for items in carry[way]) for way in ("single", "block")), False)], memory


class TreeUsage:
    """The sum of all small directories and the size of the best one to delete."""

    columns = "small_sum bigint, delete_total bigint"

    def __init__(self, small: int, disk: int, needed: int):
        self.small, self.disk, self.needed = small, disk, needed

    def start(self) -> dict:
        return {"path": []}

    def step(self, carry: dict, parts: dict, value: str) -> None:
        first, *rest = value.split(" ")
        if first == "$" and len(rest) > 1 and rest[0] == "cd":
            carry["path"] = carry["path"][:-1] if rest[1] == ".." else [*carry["path"], rest[1]]
        elif carry["path"] and INTEGER.fullmatch(first) and -(2**63) <= int(first) < 2**63:
            files = parts.setdefault(json.dumps(carry["path"]), [0, 0])
            files[0] += int(first)
            files[1] += 1

    def publish(self, old: list[dict], new: list[dict], carry: dict, memory: dict) -> tuple[list[tuple], dict]:
        """``memory`` has the size and number of the files right in each directory."""
        for sign, parts in [*((-1, p) for p in old), *((1, p) for p in new)]:
            for path, (size, n) in parts.items():
                held = memory.setdefault(path, [0, 0])
                held[0] += sign * size
                held[1] += sign * n
        memory = {path: held for path, held in memory.items() if held[1]}
        totals: dict[tuple, int] = {}
        for path, (size, _) in memory.items():
            names = tuple(json.loads(path))
            for depth in range(1, len(names) + 1):
                totals[names[:depth]] = totals.get(names[:depth], 0) + size
        if not totals:
            return [], memory
        root = totals.get(("/",))
        large = [] if root is None else [t for t in totals.values() if t > self.needed - (self.disk - root)]
        return [(sum(t for t in totals.values() if t < self.small), min(large, default=None), False)], memory
