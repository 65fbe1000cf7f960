"""Directory trees walked by terminal transcripts.

A transcript enters a directory with ``$ cd <name>``, leaves with ``$ cd ..``
(nothing happens at the top) and lists sized leaves as ``<size> <name>``.  The
path in force at a line depends on every earlier line of the log.  It is
rebuilt without a per-log sequential pass:

1. depth: with ``s`` the running sum of +1 (enter) and -1 (leave), the depth
   after a line is ``s - least(0, running min of s)``, the walk reflected at 0;
2. the directory open at level ``L`` at a line is the latest enter that reached
   level ``L`` at or before it, a "latest value" scan per (log, level);
3. an enter's path is the names open at levels 1..L at that line.

All three are bucketed scans (:mod:`logloom.operators.ordered`), so a huge
transcript spreads over many tasks.  Directory totals then roll leaf sizes up
every path prefix with one partial-then-final aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logloom.functions.parsing import after_first_space, first_token, space_tokens, strict_int64
from logloom.operators.ordered import (
    BUCKET,
    DEFAULT_BUCKET_WIDTH,
    Scan,
    dedupe_clustered,
    prefix_scan,
    with_bucket,
)
from logloom.sources.sinks import stage



def empty_path() -> Column:
    return F.array().cast("array<string>")


def classify_shell_line(line: Column) -> dict[str, Column]:
    """``kind`` (enter, leave, leaf, other), ``name``, ``size`` and depth ``step`` of a line."""
    tokens = space_tokens(line)
    t0 = F.try_element_at(tokens, F.lit(1))
    t1 = F.try_element_at(tokens, F.lit(2))
    t2 = F.try_element_at(tokens, F.lit(3))
    is_cd = (t0 == "$") & (t1 == "cd") & t2.isNotNull()
    size = strict_int64(t0)
    kind = (
        F.when(is_cd & (t2 == ".."), "leave")
        .when(is_cd, "enter")
        .when(size.isNotNull(), "leaf")
        .otherwise("other")
    )
    name = F.when(kind == "enter", t2).when(kind == "leaf", after_first_space(line))
    step = F.when(kind == "enter", 1).when(kind == "leave", -1).otherwise(0).cast("bigint")
    return {"kind": kind, "name": name, "size": F.when(kind == "leaf", size), "step": step}


def classified(logs: DataFrame, bucket_width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """Distinct non-null transcript lines with their kind, name, size and step,
    clustered by (log, bucket)."""
    rows = with_bucket(logs.where(F.col("line").isNotNull()), "seq", bucket_width)
    rows = dedupe_clustered(rows, ["log_id"], "seq")
    return rows.withColumns(classify_shell_line(F.col("line")))


def with_depth(lines: DataFrame, bucket_width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """Add ``depth``: the number of open directories after each line.

    ``lines`` must come from :func:`classified` (clustered by log and bucket).
    With ``s`` the running sum of steps and ``m`` the running minimum of ``s``,
    the depth is ``s - least(0, m)``.  Both are found in one bucketed pass:
    inside a bucket they are windows over the bucket's own steps; a bucket
    carries in ``S``, the sum of all earlier steps, and ``M``, the lowest
    running sum reached in earlier buckets, which come from a table with one
    row per bucket (``M`` of bucket ``k`` is the minimum over earlier buckets
    ``j`` of ``S_j`` plus the lowest running sum inside ``j``).
    """
    part = ["log_id", BUCKET]
    upto = Window.partitionBy(*part).orderBy("seq").rowsBetween(Window.unboundedPreceding, 0)
    walked = lines.withColumn("_ws", F.sum("step").over(upto))
    walked = walked.withColumn("_wm", F.min("_ws").over(upto))
    per_bucket = walked.groupBy(*part).agg(F.sum("step").alias("_total"), F.min("_ws").alias("_low"))
    earlier = Window.partitionBy("log_id").orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    per_bucket = per_bucket.withColumn("_S", F.coalesce(F.sum("_total").over(earlier), F.lit(0).cast("bigint")))
    per_bucket = per_bucket.withColumn("_M", F.min(F.col("_S") + F.col("_low")).over(earlier)).select(*part, "_S", "_M")
    joined = walked.join(per_bucket, part, "left")
    s = F.col("_S") + F.col("_ws")
    m = F.least(F.col("_M"), F.col("_S") + F.col("_wm"))
    return joined.withColumn("depth", (s - F.least(F.lit(0), m)).cast("int")).drop("_ws", "_wm", "_S", "_M")


def resolve_paths(depths: DataFrame, bucket_width: int = DEFAULT_BUCKET_WIDTH) -> tuple[DataFrame, DataFrame]:
    """Directory paths in force.

    Returns ``(enters, lines)``: ``enters`` has ``log_id, enter_seq, path`` for
    every enter line (its full path, itself last); ``lines`` has every line with
    ``container_seq``, the enter line of the innermost open directory (NULL at
    depth 0).
    """
    enters = depths.where(F.col("kind") == "enter").select(
        "log_id", "seq", F.col("depth").alias("level"), "name", F.lit("enter").alias("role")
    )
    ancestors = enters.select(
        "log_id",
        "seq",
        F.explode(F.when(F.col("level") > 1, F.sequence(F.lit(1), F.col("level") - 1))).alias("level"),
        F.lit(None).cast("string").alias("name"),
        F.lit("ancestor").alias("role"),
    )
    probes = depths.where((F.col("kind") != "enter") & (F.col("depth") >= 1)).select(
        "log_id", "seq", F.col("depth").alias("level"), F.lit(None).cast("string").alias("name"),
        F.lit("probe").alias("role"),
    )
    events = enters.unionByName(ancestors).unionByName(probes)
    # log, level and seq are never null here; stating it keeps the scan's two
    # reads of ``events`` identical, so they share one shuffle.
    events = events.where(F.col("log_id").isNotNull() & F.col("level").isNotNull() & F.col("seq").isNotNull())
    open_dir = F.when(F.col("role") == "enter", F.struct(F.col("seq").alias("at"), F.col("name").alias("name")))
    scanned = stage(
        prefix_scan(events, ["log_id", "level"], ["seq"], [Scan("open", "last", open_dir)], bucket_width).drop(BUCKET),
        "open_directories",
    )
    paths = (
        scanned.where(F.col("role") != "probe")
        .groupBy("log_id", "seq")
        .agg(
            F.transform(
                F.array_sort(F.collect_list(F.struct("level", F.col("open.name").alias("name")))),
                lambda s: s["name"],
            ).alias("path")
        )
        .select("log_id", F.col("seq").alias("enter_seq"), "path")
    )
    containers = scanned.where(F.col("role") == "probe").select(
        "log_id", "seq", F.col("open.at").alias("container_seq")
    )
    lines = depths.join(containers, ["log_id", "seq"], "left")
    return paths, lines


def line_paths(paths: DataFrame, lines: DataFrame) -> DataFrame:
    """Lines with ``path``, the directory path in force at the line ([] at depth 0)."""
    joined = lines.join(paths.withColumnRenamed("enter_seq", "container_seq"), ["log_id", "container_seq"], "left")
    return joined.withColumn("path", F.coalesce(F.col("path"), empty_path()))


def directory_totals(paths: DataFrame, lines: DataFrame) -> DataFrame:
    """``log_id, path, depth, total``: sizes of all leaves at or below each directory.

    Leaf sizes are first summed per containing directory, then added to every
    prefix of that directory's path.
    """
    leaves = lines.where((F.col("kind") == "leaf") & F.col("container_seq").isNotNull())
    direct = leaves.groupBy("log_id", "container_seq").agg(F.sum("size").alias("direct"))
    located = direct.join(paths.withColumnRenamed("enter_seq", "container_seq"), ["log_id", "container_seq"])
    per_path = located.groupBy("log_id", "path").agg(F.sum("direct").alias("direct"))
    prefixes = per_path.select(
        "log_id",
        F.explode(F.transform(F.sequence(F.lit(1), F.size("path")), lambda i: F.slice(F.col("path"), 1, i))).alias("path"),
        "direct",
    )
    return prefixes.groupBy("log_id", "path").agg(F.sum("direct").cast("bigint").alias("total")).select(
        "log_id", "path", F.size("path").cast("int").alias("depth"), "total"
    )


def transcript(logs: DataFrame, bucket_width: int = DEFAULT_BUCKET_WIDTH) -> tuple[DataFrame, DataFrame]:
    """``(paths, lines)`` of :func:`resolve_paths` for raw transcript records.

    The lines with their depth are written once and read back, as both the
    path scan and the callers read them.
    """
    depths = stage(with_depth(classified(logs, bucket_width), bucket_width).drop(BUCKET), "transcript_depths")
    return resolve_paths(depths, bucket_width)


def listings(paths: DataFrame, lines: DataFrame, bucket_width: int = DEFAULT_BUCKET_WIDTH) -> tuple[DataFrame, DataFrame]:
    """``(listings, files)`` of a transcript, as :func:`transcript` gives it.

    A listing begins at a line ``$ ls`` and ends before the next line whose first token is ``$``:
    ``log_id, listing_seq, path``.  Its files are the sized leaves with a name in it, also as ``log_id, listing_seq, path, name,
    size, seq``; of a name that it repeats, the last.
    """
    # A command's own place and kind, carried to the lines below it.
    command = F.when(first_token("line") == "$", F.struct("seq", (F.col("line") == "$ ls").alias("lists")))
    placed = prefix_scan(lines, ["log_id"], ["seq"], [Scan("command", "last", command)], bucket_width).drop(BUCKET)
    listed = line_paths(paths, placed.where("command.lists")).select(
        "log_id", F.col("command.seq").alias("listing_seq"), "path", "seq", "kind", "name", "size"
    )
    listed = stage(listed, "directory_listings")
    files = listed.where("kind = 'leaf' and name is not null").groupBy("log_id", "listing_seq", "path", "name")
    latest = files.agg(F.max(F.struct("seq", "size")).alias("leaf")).select("log_id", "listing_seq", "path", "name", "leaf.size", "leaf.seq")
    return listed.where("seq = listing_seq").select("log_id", "listing_seq", "path"), latest
