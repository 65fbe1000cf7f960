"""Symbol sequences and runs of all-different symbols.

A log's sequence is its lines joined in ``seq`` order; every code point is a
symbol.  For position ``p`` let ``prev(p)`` be the previous position holding the
same symbol (-1 if none).  The longest all-different run ending at ``p`` has
length ``run(p) = p - max(prev(q) for q <= p)``.  The first run of ``n``
different symbols ends (1-based) at ``1 + min(p : run(p) >= n)``.  Both maxima
are bucketed scans over positions, so a long sequence spreads over many tasks.
"""

from __future__ import annotations

from collections.abc import Iterable

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logloom.operators.ordered import BUCKET, DEFAULT_BUCKET_WIDTH, Scan, clustered, dedupe_clustered, prefix_scan, tasks_for, with_bucket

#: Code points that there are, so no all-different run is longer.
SYMBOLS = 0x110000
#: Symbols of text that weigh as much in a task as one row.
ROW_SYMBOLS = 16


def _placed_lines(logs: DataFrame, bucket_width: int, tasks: int | None = None) -> DataFrame:
    """``log_id, line, n, offset``: each line with its length and the position of its first symbol."""
    records = with_bucket(logs.where(F.col("line").isNotNull()), "seq", bucket_width)
    lines = dedupe_clustered(records, ["log_id"], "seq", tasks).select(
        "log_id", BUCKET, "seq", "line", F.length("line").cast("bigint").alias("n")
    )
    length = Scan("offset", "sum", F.col("n"), inclusive=False)
    scanned = prefix_scan(lines, ["log_id"], ["seq"], [length], bucket_width, bucketed=True)
    return scanned.select("log_id", "line", "n", F.col("offset").cast("bigint").alias("offset"))


def symbol_positions(logs: DataFrame, bucket_width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """``log_id, pos, symbol``: one row per code point of each log's joined sequence."""
    # split("", "") is [""], so an empty line must not be exploded at all
    symbols = F.when(F.col("n") > 0, F.split(F.col("line"), "", -1))
    exploded = _placed_lines(logs, bucket_width).select("log_id", "offset", F.posexplode(symbols).alias("i", "symbol"))
    return exploded.select("log_id", (F.col("offset") + F.col("i")).alias("pos"), "symbol")


def tasks_for_texts(lines: int, symbols: int, session: SparkSession) -> int:
    """Tasks to deal lines to that stay text.

    Up to a number of tasks that its settings name, Spark writes each row of a shuffle straight to a file.  For more tasks it first
    gathers all that a reading task has, so there are more only where each one's share of text would be large.
    """
    direct = int(session.conf.get("spark.shuffle.sort.bypassMergeThreshold", "200"))
    return min(tasks_for(symbols, session), max(direct, tasks_for(lines, session), tasks_for(symbols // ROW_SYMBOLS, session)))


def clustered_texts(logs: DataFrame, bucket_width: int = DEFAULT_BUCKET_WIDTH, exploded: bool = False) -> DataFrame:
    """``log_id, begin, text`` and the bucket of ``bucket_width`` positions: lines cut where buckets end, clustered by (log, bucket).

    Say ``exploded`` if the tasks will make a row of each symbol.
    """
    lines, symbols = logs.agg(F.count("line"), F.coalesce(F.sum(F.length("line")), F.lit(0))).first()
    tasks = tasks_for(symbols, logs.sparkSession) if exploded else tasks_for_texts(lines, symbols, logs.sparkSession)
    first, last = (F.floor(at / F.lit(bucket_width)).cast("bigint") for at in (F.col("offset"), F.col("offset") + F.col("n") - 1))
    lines = _placed_lines(logs, bucket_width, tasks).where("n > 0").withColumn(BUCKET, F.explode(F.sequence(first, last)))
    begin = F.greatest(F.col("offset"), F.col(BUCKET) * bucket_width)
    skipped = (begin - F.col("offset")).cast("int")
    size = (F.col(BUCKET) + 1) * bucket_width - begin
    pieces = lines.select("log_id", BUCKET, begin.alias("begin"), F.substring(F.col("line"), skipped + 1, size.cast("int")).alias("text"))
    return clustered(pieces, ["log_id"], tasks)


def clustered_positions(logs: DataFrame, bucket_width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """The rows of :func:`symbol_positions` with their bucket of ``bucket_width`` positions, clustered by (log, bucket).

    They are shuffled as text, which is much less than a row per symbol.
    """
    dealt = clustered_texts(logs, bucket_width, exploded=True)
    exploded = dealt.select("log_id", BUCKET, "begin", F.posexplode(F.split("text", "", -1)).alias("i", "symbol"))
    return exploded.select("log_id", BUCKET, (F.col("begin") + F.col("i")).alias("pos"), "symbol")


def run_lengths(positions: DataFrame, bucket_width: int = DEFAULT_BUCKET_WIDTH, order: str = "pos") -> DataFrame:
    """Add ``run``: the length of the longest all-different run ending at each position.

    Positions are shuffled once, by (log, bucket of ``bucket_width``
    positions), unless they come from :func:`clustered_positions`.  Inside a bucket ``prev`` is a lag per symbol; the first
    occurrence of a symbol in a bucket takes the symbol's last position in
    earlier buckets, and the running maximum of ``prev`` starts from the
    largest ``prev`` of earlier buckets.  Both carried values come from small
    per-(log, bucket, symbol) and per-(log, bucket) tables, so the positions
    themselves never move again.

    ``order`` may name another column, such as a time, that rises with ``pos``; it
    then orders the symbols and is returned too.
    """
    rows = positions if BUCKET in positions.columns else clustered(with_bucket(positions, "pos", bucket_width), ["log_id"])
    same_symbol = Window.partitionBy("log_id", BUCKET, "symbol").orderBy(order)
    local = rows.withColumn("_local_prev", F.lag("pos").over(same_symbol))

    per_symbol = local.groupBy("log_id", BUCKET, "symbol").agg(
        F.max("pos").alias("_last"), F.max("_local_prev").alias("_local_max")
    )
    earlier_buckets = Window.partitionBy("log_id", "symbol").orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    per_symbol = per_symbol.withColumn("_carried", F.max("_last").over(earlier_buckets))
    per_bucket = per_symbol.groupBy("log_id", BUCKET).agg(
        F.map_from_entries(
            F.collect_list(F.when(F.col("_carried").isNotNull(), F.struct("symbol", "_carried")))
        ).alias("_carry"),
        F.greatest(F.max("_local_max"), F.max("_carried")).alias("_bucket_max"),
    )
    before = Window.partitionBy("log_id").orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    per_bucket = per_bucket.withColumn("_blocked_before", F.max("_bucket_max").over(before)).drop("_bucket_max")

    prev = F.coalesce(F.col("_local_prev"), F.try_element_at(F.col("_carry"), F.col("symbol")), F.lit(-1).cast("bigint"))
    upto = Window.partitionBy("log_id", BUCKET).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    blocked = F.greatest(F.max("_prev").over(upto), F.coalesce(F.col("_blocked_before"), F.lit(-1).cast("bigint")))
    joined = local.join(per_bucket, ["log_id", BUCKET], "left").withColumn("_prev", prev)
    return joined.select("log_id", *dict.fromkeys(["pos", order]), "symbol", (F.col("pos") - blocked).cast("int").alias("run"))


def growing_runs(text: str) -> list[int]:
    """Where runs of 1, 2, 3 and more different symbols first end in ``text``, as 0-based positions."""
    last, begin, ends = {}, 0, []
    for at, symbol in enumerate(text):
        begin = max(begin, last.get(symbol, -1) + 1)
        last[symbol] = at
        if at - begin == len(ends):  # a run grows by one symbol at most
            ends.append(at)
    return ends


def different_start(symbols: Iterable[str]) -> str:
    """The symbols before the first repeated one."""
    seen = {}
    for symbol in symbols:
        if symbol in seen:
            break
        seen[symbol] = None
    return "".join(seen)


def _inner_runs(texts: pd.Series) -> pd.DataFrame:
    """The runs inside each text, and the all-different text that it begins and ends with."""
    found = [(growing_runs(t), different_start(t), different_start(reversed(t))[::-1]) for t in texts]
    return pd.DataFrame(found, columns=["ends", "head", "tail"])


def _crossing_runs(bucket_width: int):
    """A function of the tails of earlier buckets and a bucket's own head: the runs from those into it, as positions in it."""

    def ends(tails: list[str], head: str) -> list[int]:
        before = ""
        for tail in reversed(tails):
            before = tail + before
            if len(tail) < bucket_width:  # a repeat in that bucket ends all runs from before it
                break
        return [at - len(before) for at in growing_runs(before + head)] if before else []

    def crossing(tails: pd.Series, heads: pd.Series) -> pd.Series:
        return pd.Series(list(map(ends, tails, heads)))

    return crossing


def runs(logs: DataFrame, bucket_width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """``log_id, pos, run`` of raw signal records wherever a bucket of positions first has a run of another length.

    These few rows settle where a log's first run of each length ends, as all rows of :func:`run_lengths` do.
    Each bucket is searched as text.  A run from earlier buckets lies in the all-different text right before the
    bucket and the one that the bucket begins with, so only these short texts are carried on.
    """
    pieces = F.array_sort(F.collect_list(F.struct("begin", "text")))
    text = F.array_join(F.transform(pieces, lambda piece: piece["text"]), "")
    texts = clustered_texts(logs, bucket_width).groupBy("log_id", BUCKET).agg(text.alias("text"))
    search = F.pandas_udf(_inner_runs, "ends array<int>, head string, tail string")
    inner = texts.select("log_id", BUCKET, search("text").alias("inner"))
    earlier = Window.partitionBy("log_id").orderBy(BUCKET).rowsBetween(-(-(-SYMBOLS // bucket_width)), -1)
    carried = inner.select("log_id", BUCKET, "inner.*", F.collect_list("inner.tail").over(earlier).alias("tails"))
    both = carried.withColumn("crossing", F.pandas_udf(_crossing_runs(bucket_width), "array<int>")("tails", "head"))
    placed = [
        F.transform(ends, lambda at, i: F.struct((F.col(BUCKET) * bucket_width + at).alias("pos"), (i + 1).alias("run"))) for ends in ("ends", "crossing")
    ]
    return both.select("log_id", F.inline(F.concat(*placed)))


def first_run_end(runs_df: DataFrame, n: int, out: str = "marker") -> DataFrame:
    """Per log with a run of ``n`` different symbols, the 1-based end of the first one."""
    ends = runs_df.where(F.col("run") >= n).groupBy("log_id").agg((F.min("pos") + 1).cast("bigint").alias(out))
    return ends


def first_run_ends(runs_df: DataFrame, sizes: tuple[int, ...]) -> DataFrame:
    """Per log, a column ``marker_<n>`` for each of ``sizes``: what :func:`first_run_end` finds, or null."""
    ends = [(F.min(F.when(F.col("run") >= n, F.col("pos"))) + 1).cast("bigint").alias(f"marker_{n}") for n in sizes]
    return runs_df.groupBy("log_id").agg(*ends)


def longest_run(runs_df: DataFrame) -> DataFrame:
    """Per log, the longest all-different run and the 1-based end of its first occurrence."""
    best = runs_df.groupBy("log_id").agg(F.max(F.struct(F.col("run"), (-F.col("pos")).alias("neg"))).alias("b"))
    return best.select(
        "log_id", F.col("b.run").cast("int").alias("longest"), (1 - F.col("b.neg")).cast("bigint").alias("first_end")
    )


def run_profile(runs_df: DataFrame, bucket_width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """Per log and n from 1 to its longest run, the 1-based end of the first run of n different symbols.

    From one position to the next a run grows by one symbol at most, so the first position with a run of at
    least n symbols has a run of exactly n.
    """
    return runs_df.groupBy("log_id", F.col("run").alias("n")).agg((F.min("pos") + 1).cast("bigint").alias("first_end"))
