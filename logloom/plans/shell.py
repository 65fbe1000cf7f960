"""Jobs over shell transcripts: line kinds, leaf paths and directory-tree answers."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.functions.parsing import first_token, strict_int64
from logloom.operators.extend import apply_in_order, register_ordered_function
from logloom.operators.ordered import DEFAULT_BUCKET_WIDTH
from logloom.operators.tree import (
    classify_shell_line,
    directory_totals,
    line_paths,
    listings,
    transcript,
)
from logloom.sources.locations import job_dir, run_id
from logloom.sources.sinks import merge_keyed, publish, stage
from logloom.sources.tables import distinct_records, read_log

log = logging.getLogger(__name__)
TABLE = "shell_logs"
# Directory sizes the tree answers are measured against.
SMALL_DIR_LIMIT = 100_000
DISK_SIZE = 70_000_000
SPACE_NEEDED = 30_000_000


def _transcript(spark: SparkSession, tables_dir: str, bucket_width: int):
    return transcript(read_log(spark, tables_dir, TABLE), bucket_width)


def shell_line_classify(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every transcript line labelled enter, leave, leaf or other, with its name and size."""
    rows = distinct_records(read_log(spark, tables_dir, TABLE).where(F.col("line").isNotNull()))
    return rows.withColumns(classify_shell_line(F.col("line"))).select("log_id", "seq", "kind", "name", "size")


def shell_leaf_paths(spark: SparkSession, tables_dir: str, *, bucket_width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """Every sized leaf with the directory path it was listed in."""
    paths, lines = _transcript(spark, tables_dir, bucket_width)
    leaves = line_paths(paths, lines.where(F.col("kind") == "leaf"))
    return leaves.select("log_id", "seq", "path", "size")


def shell_dir_totals(spark: SparkSession, tables_dir: str, *, bucket_width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """Per transcript and directory path, the total size of all leaves at or below it."""
    paths, lines = _transcript(spark, tables_dir, bucket_width)
    return directory_totals(paths, lines)


def small_dirs(totals: DataFrame, limit: int = SMALL_DIR_LIMIT) -> DataFrame:
    """Per log with a directory: the sum and count of directory totals below ``limit``."""
    small = F.col("total") < limit
    return totals.groupBy("log_id").agg(
        F.coalesce(F.sum(F.when(small, F.col("total"))), F.lit(0)).cast("bigint").alias("small_sum"),
        F.count_if(small).cast("bigint").alias("small_dirs"),
    )


def dir_to_delete(totals: DataFrame, disk: int = DISK_SIZE, needed: int = SPACE_NEEDED) -> DataFrame:
    """Per log with a root, the smallest directory total strictly above the space to free."""
    root = totals.where(F.col("path") == F.array(F.lit("/"))).select(
        "log_id", F.col("total").alias("root_total")
    ).withColumn("need", (F.lit(needed) - (F.lit(disk) - F.col("root_total"))).cast("bigint"))
    candidates = totals.join(root, "log_id").where(F.col("total") > F.col("need"))
    best = candidates.groupBy("log_id").agg(F.min("total").alias("delete_total"))
    return root.join(best, "log_id", "left").select("log_id", "root_total", "need", "delete_total")


def board_answers(
    spark: SparkSession, tables_dir: str, *, bucket_width: int = DEFAULT_BUCKET_WIDTH
) -> list[tuple[str, DataFrame, str]]:
    """The result board's tree answers from one set of directory totals."""
    totals = stage(shell_dir_totals(spark, tables_dir, bucket_width=bucket_width), "tree_board_totals")
    return [
        ("tree_small_dirs_total", small_dirs(totals), "small_sum"),
        ("tree_dir_to_delete", dir_to_delete(totals), "delete_total"),
    ]


def tree_small_dirs_total(
    spark: SparkSession, tables_dir: str, *, bucket_width: int = DEFAULT_BUCKET_WIDTH, results_root: str | None = None
) -> DataFrame:
    """Per transcript, the sum of directory totals below 100000 and their count."""
    totals = shell_dir_totals(spark, tables_dir, bucket_width=bucket_width)
    return publish(small_dirs(totals), "tree_small_dirs_total", results_root)


def tree_dir_to_delete(
    spark: SparkSession, tables_dir: str, *, bucket_width: int = DEFAULT_BUCKET_WIDTH, results_root: str | None = None
) -> DataFrame:
    """Per transcript, the smallest directory whose removal frees enough space."""
    totals = shell_dir_totals(spark, tables_dir, bucket_width=bucket_width)
    return publish(dir_to_delete(totals), "tree_dir_to_delete", results_root)


def shell_empty_dirs(spark: SparkSession, tables_dir: str, *, bucket_width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """Directories announced by ``dir x`` lines that have no sized leaf below them."""
    paths, lines = _transcript(spark, tables_dir, bucket_width)
    announced = line_paths(paths, lines.where(F.col("line").startswith("dir "))).select(
        "log_id", F.array_append(F.col("path"), F.expr("substring(line, 5)")).alias("path")
    ).distinct()
    totals = directory_totals(paths, lines).select("log_id", "path")
    return announced.join(totals, ["log_id", "path"], "left_anti")


def shell_repeat_listings(spark: SparkSession, tables_dir: str, *, bucket_width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """Directory paths whose contents were listed (``$ ls``) more than once."""
    paths, lines = _transcript(spark, tables_dir, bucket_width)
    listings = line_paths(paths, lines.where(F.col("line") == "$ ls"))
    counts = listings.groupBy("log_id", "path").agg(F.count(F.lit(1)).cast("bigint").alias("listings"))
    return counts.where(F.col("listings") >= 2)


def shell_file_catalogue(
    spark: SparkSession, tables_dir: str, *, bucket_width: int = DEFAULT_BUCKET_WIDTH, results_root: str | None = None
) -> DataFrame:
    """The files that each directory's last listing names, merged into the stored catalogue.

    A last listing without files removes the directory's files.  A directory that its parent no longer names stays.
    """
    listed, files = listings(*_transcript(spark, tables_dir, bucket_width), bucket_width)
    last = listed.groupBy("log_id", "path").agg(F.max("listing_seq").alias("listing_seq"))
    current = files.join(last, ["log_id", "path", "listing_seq"], "left_semi").select("log_id", "path", "name", "size", "seq")
    merged, changes = merge_keyed(current, "shell_file_catalogue", ["log_id", "path", "name"], results_root)
    log.info("file catalogue merge: %s", changes)
    return merged


class ListingChanges:
    """Compares each listing of a directory with the one before it.

    Its rows are those of one transcript: a row without a name opens a listing, the others are the listing's files.
    """

    def __init__(self):
        self.known: dict[tuple, dict[str, int]] = {}
        self.listing, self.files = None, {}

    def eval(self, row):
        if row["name"] is not None:
            self.files[row["name"]] = row["size"]
            return
        yield from self.terminate()
        self.listing, self.files = row, {}

    def terminate(self):
        if self.listing is None:
            return
        log_id, seq, path = (self.listing[c] for c in ("log_id", "listing_seq", "path"))
        before = self.known.get(tuple(path), {})
        for name in before.keys() | self.files.keys():
            old, new = before.get(name), self.files.get(name)
            if old != new:
                yield log_id, seq, path, name, "added" if old is None else "removed" if new is None else "resized", old, new
        self.known[tuple(path)] = self.files


LISTING_CHANGES_SCHEMA = "log_id string, listing_seq bigint, path array<string>, name string, change string, old_size bigint, new_size bigint"


def shell_listing_changes(
    spark: SparkSession,
    tables_dir: str,
    *,
    function: type = ListingChanges,
    schema: str = LISTING_CHANGES_SCHEMA,
    bucket_width: int = DEFAULT_BUCKET_WIDTH,
    results_root: str | None = None,
) -> DataFrame:
    """Run a function over each transcript's listings in line order, with state between them, and write what it yields.

    The function given reports the files that came, went or changed size since a directory's listing before.  A caller's
    own one takes rows of ``log_id, listing_seq, path, name, size, seq``; it stays registered for SQL as ``over_listings``.
    """
    listed, files = listings(*_transcript(spark, tables_dir, bucket_width), bucket_width)
    opened = listed.select("*", F.lit(None).cast("string").alias("name"), F.lit(None).cast("bigint").alias("size"), F.col("listing_seq").alias("seq"))
    register_ordered_function(spark, "over_listings", function, schema)
    return publish(apply_in_order(opened.unionByName(files), "over_listings", "log_id", ["seq"]), "shell_listing_changes", results_root)


def route_branch(line) -> F.Column:
    """First matching branch: command (``$ ``), dir (``dir ``), leaf (integer first token), else NULL."""
    return (
        F.when(line.startswith("$ "), "command")
        .when(line.startswith("dir "), "dir")
        .when(strict_int64(first_token(line)).isNotNull(), "leaf")
    )


def shell_line_routing(spark: SparkSession, tables_dir: str, *, output_root: str | None = None) -> DataFrame:
    """Route lines to one output folder per branch; return line counts per log and branch.

    Lines matching no branch are dropped; their count is observed while writing and logged.
    """
    from pyspark.sql import Observation

    rows = distinct_records(read_log(spark, tables_dir, TABLE).where(F.col("line").isNotNull()))
    routed = rows.select("log_id", "seq", "line", route_branch(F.col("line")).alias("branch"))
    obs = Observation("shell_routing")
    routed = routed.observe(obs, F.count_if(F.col("branch").isNull()).alias("dropped"))
    out = job_dir(spark, "routes", "shell_logs", f"run={run_id()}", root=output_root)
    routed.where(F.col("branch").isNotNull()).write.partitionBy("branch").parquet(out)
    log.info("transcript lines that match no branch: %s", obs.get["dropped"])
    written = spark.read.parquet(out)
    return written.groupBy("log_id", "branch").agg(F.count(F.lit(1)).cast("bigint").alias("lines"))


def leaf_name_distinct_approx(spark: SparkSession, tables_dir: str, *, lg_config_k: int = 16) -> DataFrame:
    """Approximate count of distinct leaf names over all transcripts, and the exact leaf count.

    Uses a mergeable HyperLogLog sketch (relative standard error about
    ``1.04 / 2**(lg_config_k / 2)``, 0.4% at the default), so each task ships one
    fixed-size sketch however many names it sees.
    """
    rows = distinct_records(read_log(spark, tables_dir, TABLE).where(F.col("line").isNotNull()))
    kinds = rows.withColumns(classify_shell_line(F.col("line")))
    named = kinds.where((F.col("kind") == "leaf") & F.col("name").isNotNull())
    return named.agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("name", lg_config_k)).cast("bigint").alias("distinct_names"),
        F.count(F.lit(1)).cast("bigint").alias("leaves"),
    )


SHELL_LINE_ROUTING_SQL = r"""
WITH rec AS (SELECT DISTINCT log_id, seq, line FROM shell_logs WHERE line IS NOT NULL),
b AS (
  SELECT log_id,
         CASE WHEN starts_with(line, '$ ') THEN 'command'
              WHEN starts_with(line, 'dir ') THEN 'dir'
              WHEN regexp_full_match(CASE WHEN strpos(line, ' ') > 0 THEN substr(line, 1, strpos(line, ' ') - 1) ELSE line END, '[+-]?[0-9]+')
                   AND TRY_CAST(CASE WHEN strpos(line, ' ') > 0 THEN substr(line, 1, strpos(line, ' ') - 1) ELSE line END AS BIGINT) IS NOT NULL
              THEN 'leaf' END AS branch
  FROM rec)
SELECT log_id, branch, CAST(COUNT(*) AS BIGINT) AS lines FROM b WHERE branch IS NOT NULL GROUP BY log_id, branch
"""
