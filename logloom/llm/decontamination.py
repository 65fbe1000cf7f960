"""Benchmark passages inside documents, by Wu-Manber search over words.

The patterns are all windows of ``window`` consecutive words of the benchmark items.
The search slides over a document by the length of the patterns.  The last two words
under the window look up how far it can move without missing an occurrence; only
where that is zero are the patterns that end in these two words compared, word for
word.  Items shorter than a window are patterns of their own length, searched per
length.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.sources.sinks import stage

#: Word bytes (ASCII letters and digits, all non-ASCII) in lower case; every other byte becomes a blank.
WORD_BYTES = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in bytes(range(256)).lower())
#: Benchmark text in one set of search tables; a larger benchmark is searched in several passes.
PASS_BYTES = 2 << 20

FOUND = "struct<n_words:bigint,spans:array<struct<begin:bigint,end:bigint>>,items:array<string>>"
SPAN_TYPE = pa.struct([("begin", pa.int64()), ("end", pa.int64())])
FOUND_TYPE = pa.struct([("n_words", pa.int64()), ("spans", pa.list_(SPAN_TYPE)), ("items", pa.list_(pa.string()))])


def words_of(text: str | None) -> list[bytes]:
    """The words of a text: runs of ASCII letters, digits and non-ASCII characters, with A-Z in lower case."""
    return (text or "").encode().translate(WORD_BYTES).split()


class PassageIndex:
    """Shift tables and suffix buckets over the word windows of benchmark items, one set for each window length."""

    def __init__(self, items: Iterable[tuple[str, str | None]], window: int = 10):
        self.tables: dict[int, tuple[dict, dict]] = defaultdict(lambda: ({}, defaultdict(list)))
        for item, text in items:
            words = words_of(text)
            if not words:
                continue
            size = min(window, len(words))
            shifts, buckets = self.tables[size]
            back = min(2, size)
            for end in range(back, len(words) + 1):
                block = (words[end - back], words[end - 1])
                shifts[block] = min(shifts.get(block, size), max(0, size - end))
                if end >= size:
                    buckets[block].append((words, end - size, item))

    def search(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """Where the windows of the items occur, as (first word, end), and whose they are."""
        spans, found, total = [], set(), len(words)
        for size, (shifts, buckets) in self.tables.items():
            back = min(2, size)
            furthest, end = size - back + 1, size
            while end <= total:
                block = (words[end - back], words[end - 1])
                step = shifts.get(block, furthest)
                if step:
                    end += step
                    continue
                here = words[end - size : end]
                owners = {item for text, begin, item in buckets[block] if text[begin] == here[0] and text[begin : begin + size] == here}
                if owners:
                    spans.append((end - size, end))
                    found |= owners
                end += 1
        return spans, found


def merged(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """The same ground in spans that lie apart and in order."""
    out: list[tuple[int, int]] = []
    for begin, end in sorted(spans):
        if out and begin <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((begin, end))
    return out


def search_column(spark: SparkSession, items: list[tuple[str, str | None]], window: int, text: Column, before: Column) -> Column:
    """Search ``text`` for the items and add what was found ``before`` them."""
    shared = spark.sparkContext.broadcast(items)

    @F.arrow_udf(FOUND)
    def search(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        index = PassageIndex(shared.value, window)
        for texts, earlier in batches:
            rows = []
            for t, e in zip(texts, earlier, strict=True):
                words, old = words_of(t.as_py()), e.as_py() or {"spans": [], "items": []}
                spans, found = index.search(words)
                spans = merged(spans + [(s["begin"], s["end"]) for s in old["spans"]])
                rows.append({"n_words": len(words), "spans": [{"begin": a, "end": b} for a, b in spans], "items": sorted(found.union(old["items"]))})
            yield pa.array(rows, FOUND_TYPE)

    return search(text, before)


def find_passages(
    docs: DataFrame, items: DataFrame, text_column: str = "text", item_id: str = "item_id", item_text: str = "text", window: int = 10
) -> DataFrame:
    """Add to each document where it repeats ``window`` consecutive words of a benchmark item.

    Adds the column ``found`` (replacing one of that name) with the fields ``n_words``;
    ``spans``, the repeated stretches as word positions, apart and in order; and ``items``, the ids
    of the items as strings, sorted.  An item of fewer words than a window is found as a
    whole; one without words, or null, is never found.  Null texts have no words.  Items with
    equal text are all reported, a null id as "null".

    The driver and each task hold the search tables of about ``PASS_BYTES`` of benchmark text.
    A larger benchmark is cut by a hash of its rows and searched in as many passes over the
    documents, each of which reads what the last one wrote.
    """
    passes = 1 + (items.agg(F.sum(F.octet_length(item_text))).first()[0] or 0) // PASS_BYTES
    bench = items.select(F.coalesce(F.col(item_id).cast("string"), F.lit("null")).alias("id"), F.col(item_text).alias("text"))
    kept = [c for c in docs.columns if c != "found"]
    out = docs.select(*kept, F.lit(None).cast(FOUND).alias("found"))
    for k in range(passes):
        part = bench.where(F.pmod(F.xxhash64("id", "text"), F.lit(passes)) == k).collect()
        out = out.select(*kept, search_column(out.sparkSession, [tuple(r) for r in part], window, F.col(text_column), F.col("found")).alias("found"))
        if passes > 1:
            out = stage(out, "passages")
    return out
