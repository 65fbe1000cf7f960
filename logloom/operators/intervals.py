"""Closed integer intervals: parsing, comparison, expansion and union size.

A range ``lo-hi`` holds the integers lo..hi, both ends included; ``lo > hi`` is
an empty range.  Comparisons use the endpoints only, so their cost does not
grow with the width of a range.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logloom.operators.ordered import DEFAULT_BUCKET_WIDTH, Scan, prefix_scan

RANGE_PAIR_PATTERN = r"\A([0-9]+)-([0-9]+),([0-9]+)-([0-9]+)\z"
BOUNDS = ("lo1", "hi1", "lo2", "hi2")


def parse_range_pair(line: Column) -> dict[str, Column]:
    """The four bounds of ``lo1-hi1,lo2-hi2`` (ASCII digits, 64-bit) and ``valid``."""
    matched = line.rlike(RANGE_PAIR_PATTERN)
    bounds = {
        name: F.when(matched, F.regexp_extract(line, RANGE_PAIR_PATTERN, i + 1).try_cast("bigint"))
        for i, name in enumerate(BOUNDS)
    }
    valid = matched
    for b in bounds.values():
        valid = valid & b.isNotNull()
    bounds = {name: F.when(valid, b) for name, b in bounds.items()}
    return {"valid": F.coalesce(valid, F.lit(False)), **bounds}


def non_empty(lo: Column, hi: Column) -> Column:
    return lo <= hi


def size(lo: Column, hi: Column) -> Column:
    """Number of integers in lo..hi (0 when empty)."""
    return F.when(lo <= hi, hi - lo + 1).otherwise(F.lit(0)).cast("bigint")


def overlaps(lo1: Column, hi1: Column, lo2: Column, hi2: Column) -> Column:
    """Both ranges non-empty and sharing at least one integer."""
    return non_empty(lo1, hi1) & non_empty(lo2, hi2) & (F.greatest(lo1, lo2) <= F.least(hi1, hi2))


def contains_either(lo1: Column, hi1: Column, lo2: Column, hi2: Column) -> Column:
    """Both ranges non-empty and one holding the other."""
    return (
        non_empty(lo1, hi1)
        & non_empty(lo2, hi2)
        & (((lo1 <= lo2) & (hi2 <= hi1)) | ((lo2 <= lo1) & (hi1 <= hi2)))
    )


def shared_size(lo1: Column, hi1: Column, lo2: Column, hi2: Column) -> Column:
    """Number of integers in both ranges."""
    return F.when(overlaps(lo1, hi1, lo2, hi2), F.least(hi1, hi2) - F.greatest(lo1, lo2) + 1).otherwise(
        F.lit(0)
    ).cast("bigint")


def expand(lo: Column, hi: Column) -> Column:
    """One element per integer of lo..hi; an empty array for an empty range.

    Spark's ``sequence(5, 3)`` counts down, so the empty case is guarded.
    """
    return F.when(lo <= hi, F.sequence(lo, hi)).otherwise(F.array().cast("array<bigint>"))


def union_size(
    ranges: DataFrame, keys: list[str], bucket_width: int = DEFAULT_BUCKET_WIDTH
) -> DataFrame:
    """Per key, the number of distinct integers covered by its non-empty ``lo``..``hi`` ranges.

    Ranges are ordered by ``(lo, hi)``; each adds the integers above the largest
    ``hi`` of the ranges before it: ``max(0, hi - max(lo - 1, hi_before))``.
    Of ranges with equal ``lo`` only the widest can add anything, so they are
    reduced to it before the shuffle; the scan then holds each ``lo`` of a key once.
    ``lo`` must be non-negative.
    """
    widest = ranges.where(F.col("lo") <= F.col("hi")).groupBy(*keys, "lo")
    ordered = widest.agg(F.max("hi").alias("hi"), F.count(F.lit(1)).alias("_n"))
    scanned = prefix_scan(
        ordered, keys, ["lo", "hi"], [Scan("_hi_before", "max", F.col("hi"), inclusive=False)], bucket_width
    )
    start = F.greatest(F.col("lo") - 1, F.coalesce(F.col("_hi_before"), F.col("lo") - 1))
    added = F.greatest(F.col("hi") - start, F.lit(0))
    return scanned.groupBy(*keys).agg(
        F.sum(added).cast("bigint").alias("covered"), F.sum("_n").cast("bigint").alias("ranges")
    )


def coverage_profile(
    ranges: DataFrame, keys: list[str], bucket_width: int = DEFAULT_BUCKET_WIDTH
) -> DataFrame:
    """Per key, how many of its non-empty ``lo``..``hi`` ranges cover each stretch: ``lo, hi, depth bigint``.

    Stretches are as long as possible, follow each other without holes and include gaps of depth 0.  A sweep
    over the ends: the depth rises where a range begins and falls behind its end.  Ends at one place are
    added up before the shuffle, and places where nothing changes in sum are dropped.
    ``lo`` must be non-negative.
    """
    whole = ranges.where(F.col("lo") <= F.col("hi"))
    # The place behind the largest 64-bit integer can't be written, so it counts as that integer with ``behind`` = 1.
    last = F.col("hi") == F.lit((1 << 63) - 1)
    after = F.struct(F.when(last, F.col("hi")).otherwise(F.col("hi") + F.when(last, 0).otherwise(1)).alias("at"), last.cast("int").alias("behind"), F.lit(-1).alias("step"))
    begin = F.struct(F.col("lo").alias("at"), F.lit(0).alias("behind"), F.lit(1).alias("step"))
    ends = whole.select(*keys, F.inline(F.array(begin, after)))
    turns = ends.groupBy(*keys, "at", "behind").agg(F.sum("step").alias("step")).where("step != 0")
    scans = [Scan("lo", "last", F.col("at"), inclusive=False), Scan("depth", "sum", F.col("step"), inclusive=False)]
    swept = prefix_scan(turns, keys, ["at", "behind"], scans, bucket_width).where("lo is not null")
    return swept.select(*keys, "lo", (F.col("at") - 1 + F.col("behind")).alias("hi"), F.col("depth").cast("bigint").alias("depth"))


def smallest_cover(ranges: DataFrame, bucket_width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """Per log, the fewest of its non-empty ranges ``log_id, seq, side, lo, hi`` that cover all it covers, with their ``place``.

    Going up from the smallest integer that isn't covered yet, the range that reaches furthest is taken
    (on ties that with the smallest ``seq``, then ``side``).  Ranges that end before an earlier one can't be taken; they are
    dropped by a bucketed scan, so the last step, which goes through a log in order, reads only
    ranges that each reach at least as far as all before.  ``lo`` must be non-negative.
    """
    best = F.max(F.struct("hi", (-F.col("seq")).alias("seq"), (-F.col("side")).alias("side"))).alias("best")
    widest = ranges.where(F.col("lo") <= F.col("hi")).groupBy("log_id", "lo").agg(best).select("log_id", "lo", "best.*")
    scan = Scan("_before", "max", F.col("hi"), inclusive=False)
    steps = prefix_scan(widest, ["log_id"], ["lo"], [scan], bucket_width).where("_before is null or hi >= _before")
    ordered = steps.select("log_id", "lo", "hi", "seq", "side").repartition("log_id").sortWithinPartitions("log_id", "lo")
    chosen = "log_id string, place bigint, seq bigint, side int, lo bigint, hi bigint"
    return ordered.mapInPandas(_take_furthest, chosen)


def _take_furthest(batches):
    """Go through ranges by log and ``lo``; ``seq`` and ``side`` are negative, so the largest tuple is the one to take."""
    log, place, covered, need, best = None, 0, -1, 0, None

    def taken():
        hi, seq, side, lo = best
        return log, place + 1, -seq, -side, lo, hi

    for batch in batches:
        out = []
        for log_id, lo, hi, seq, side in batch.itertuples(index=False, name=None):
            if best and (log_id != log or lo > need):
                out.append(taken())
                place, covered, best = place + 1, best[0], None
            if log_id != log:
                log, place, covered = log_id, 0, -1
            if hi > covered:
                need = need if best else max(lo, covered + 1)
                best = max(best or (-1,), (hi, seq, side, lo))
        yield pd.DataFrame(out, columns=["log_id", "place", "seq", "side", "lo", "hi"])
    if best:
        yield pd.DataFrame([taken()], columns=["log_id", "place", "seq", "side", "lo", "hi"])
