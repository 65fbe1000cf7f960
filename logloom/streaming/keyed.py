"""Ordered logs in Spark's keyed state.

Lines arrive in any order, and ``seq`` has gaps, so a line may always turn out to come before others that are applied.
The state of a log therefore holds its lines in pages of consecutive ``seq``, and what was known after each page.  New lines at the
end go on from the last page.  A late line goes on from the page before its own, and only until what is
known is the same as before.  State lies in Spark's RocksDB state store and its checkpoint, so a
micro-batch reads only the pages that it needs, and a restarted query resumes.
"""

from __future__ import annotations

import json
from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from logloom.operators.ordered import BUCKET

#: Lines of a page; a page that has grown to twice as many is split.
PAGE = 2048
#: The first page takes in all lines before the second one.
FIRST = -(1 << 63)
PROVIDER = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


class OrderedLog(StatefulProcessor):
    """Applies the lines of one log, or of what else ``keys`` name, in order by one of :mod:`logloom.streaming.folds`."""

    def __init__(self, fold, page: int = PAGE, keys: tuple[str, ...] = ("log_id",)):
        self.fold, self.page, self.keys = fold, page, keys

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.pages = handle.getValueState("pages", "firsts array<bigint>")
        self.lines = handle.getMapState("lines", "first bigint", "seqs array<bigint>, texts array<string>")
        self.known = handle.getMapState("known", "first bigint", "carry string, parts string")
        self.memory = handle.getValueState("memory", "value string")

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        pages = list(self.pages.get()[0]) if self.pages.exists() else []
        changed = set().union(*(self.file(lines, pages) for lines in in_order(rows, 8 * self.page)))
        if not changed:
            return
        self.pages.update((pages,))
        found = self.apply(pages, changed)
        names = [c.split(" ")[0] for c in self.fold.columns.split(", ")]
        if found:
            yield pd.DataFrame([(*key, *row) for row in found], columns=[*self.keys, *names, "deleted"], dtype=object)

    def file(self, arrived: dict[int, str], pages: list[int]) -> set[int]:
        """Put new lines into their pages and return the pages that changed; copies of known lines change nothing."""
        placed: dict[int, dict[int, str]] = {}
        for seq, text in arrived.items():
            placed.setdefault(pages[bisect_right(pages, seq) - 1] if pages else FIRST, {})[seq] = text
        changed = set()
        for page, new in placed.items():
            held = dict(zip(*self.lines.getValue((page,)), strict=True)) if pages else {}
            if new.keys() <= held.keys():
                continue
            ordered = sorted((new | held).items())
            size = len(ordered) if len(ordered) <= 2 * self.page else self.page
            for at in range(0, len(ordered), size):  # a page's name is its first ``seq`` when it was split off
                part = dict(ordered[at : at + size])
                first = ordered[at][0] if at else page
                if at or not pages:
                    insort(pages, first)
                self.lines.updateValue((first,), (list(part), list(part.values())))
                changed.add(first)
        return changed

    def apply(self, pages: list[int], changed: set[int]) -> list[tuple]:
        """Go on from the page before the first change; return the rows to publish."""
        at = bisect_left(pages, min(changed))
        carry = json.loads(self.known.getValue((pages[at - 1],))[0]) if at else self.fold.start()
        old, new, waiting = [], [], set(changed)
        for page in pages[at:]:
            before = self.known.getValue((page,)) if self.known.containsKey((page,)) else None
            texts, parts = self.lines.getValue((page,))[1], {}
            for text in texts:
                self.fold.step(carry, parts, text)
            after = json.dumps(carry), json.dumps(parts)
            self.known.updateValue((page,), after)
            old += [json.loads(before[1])] if before else []
            new.append(parts)
            waiting.discard(page)
            if not waiting and before and before[0] == after[0]:
                carry = json.loads(self.known.getValue((pages[-1],))[0])
                break
        memory = json.loads(self.memory.get()[0]) if self.memory.exists() else {}
        found, memory = self.fold.publish(old, new, carry, memory)
        self.memory.update((json.dumps(memory),))
        return found

    def close(self) -> None:
        pass


def in_order(rows: Iterator[pd.DataFrame], size: int) -> Iterator[dict[int, str]]:
    """A log's new lines by ``seq``, ``size`` at a time.  They wait as Arrow data, which is much smaller than Python's objects."""
    held = pa.concat_tables([pa.table({"seq": pa.array(r["seq"], pa.int64()), "value": pa.array(r["value"], pa.large_string())}) for r in rows])
    held = held.sort_by("seq")
    for at in range(0, len(held), size):
        yield dict(zip(*(c.to_pylist() for c in held.slice(at, size).columns), strict=True))


def fold_logs(values: DataFrame, fold, page: int = PAGE) -> DataFrame:
    """Answers of a stream of ``log_id, seq, value string``, as updates: ``log_id``, the fold's columns and ``deleted``.

    Rows equal in ``log_id`` and ``seq`` are copies.  An update replaces earlier rows of its key.  If the values have the
    bucket of their ``seq``, each bucket of a log is answered on its own, so that no task holds a whole log.
    """
    keys = {"log_id": "string"} | ({BUCKET: "bigint"} if BUCKET in values.columns else {})
    schema = ", ".join([*map(" ".join, keys.items()), fold.columns, "deleted boolean"])
    return values.groupBy(*keys).transformWithStateInPandas(OrderedLog(fold, page, tuple(keys)), schema, "Update", "None")


def start_with_state(writer, session):
    """Start a query with the state store that keyed state needs; the session's own setting stays."""
    before = session.conf.get(PROVIDER, None)
    session.conf.set(PROVIDER, ROCKSDB)
    try:
        return writer.start()  # the query keeps the settings of this moment
    finally:
        session.conf.unset(PROVIDER) if before is None else session.conf.set(PROVIDER, before)
