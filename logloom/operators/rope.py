"""Sequences of items that are cut and joined in logarithmic time.

A rope is a binary tree in the order of its items, kept flat by random priorities.  Turning a whole rope
round and counting a move of all its items touch the root only; both are handed down when a part is looked at.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from random import Random


class Rope:
    """One item with the ropes of all items before and after it.  An empty rope is None."""

    __slots__ = ("item", "moves", "priority", "size", "before", "after", "owed", "turned")

    def __init__(self, item, priority: float):
        self.item, self.priority, self.moves = item, priority, 0
        self.size, self.before, self.after = 1, None, None
        self.owed, self.turned = 0, False

    def settle(self) -> None:
        """Hand moves and turns that are still owed down to both parts."""
        if self.turned:
            self.before, self.after, self.turned = self.after, self.before, False
            for part in (self.before, self.after):
                if part:
                    part.turned = not part.turned
        if self.owed:
            for part in (self.before, self.after):
                if part:
                    part.moves += self.owed
                    part.owed += self.owed
            self.owed = 0

    def measure(self) -> Rope:
        self.size = 1 + length(self.before) + length(self.after)
        return self


def length(rope: Rope | None) -> int:
    return rope.size if rope else 0


def cut(rope: Rope | None, count: int) -> tuple[Rope | None, Rope | None]:
    """The first ``count`` items and the rest."""
    if rope is None:
        return None, None
    rope.settle()
    first = length(rope.before)
    if count <= first:
        left, rope.before = cut(rope.before, count)
        return left, rope.measure()
    rope.after, right = cut(rope.after, count - first - 1)
    return rope.measure(), right


def join(left: Rope | None, right: Rope | None) -> Rope | None:
    if left is None or right is None:
        return left or right
    if left.priority > right.priority:
        left.settle()
        left.after = join(left.after, right)
        return left.measure()
    right.settle()
    right.before = join(left, right.before)
    return right.measure()


def rope_of(items: Iterable, random: Random) -> Rope | None:
    rope = None
    for item in items:
        rope = join(rope, Rope(item, random.random()))
    return rope


def walk(rope: Rope | None) -> Iterator[tuple]:
    """Each item in order, with the number of its moves."""
    waiting = []
    while rope or waiting:
        while rope:
            rope.settle()
            waiting.append(rope)
            rope = rope.before
        rope = waiting.pop()
        yield rope.item, rope.moves
        rope = rope.after


def move_top(lists: dict[int, Rope | None], count: int, source: int, target: int, turn: bool) -> None:
    """Move the last ``count`` items, or all if there are fewer, to the end of another list; ``turn`` reverses them."""
    rest, moved = cut(lists[source], max(0, length(lists[source]) - count))
    if moved:
        moved.moves += 1
        moved.owed += 1
        moved.turned ^= turn
    lists[source], lists[target] = rest, join(lists[target], moved)
