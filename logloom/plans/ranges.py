"""Jobs over range logs: one pair of closed integer ranges per line, ``lo1-hi1,lo2-hi2``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.operators.intervals import (
    contains_either,
    coverage_profile,
    expand,
    overlaps,
    parse_range_pair,
    shared_size,
    size,
    smallest_cover,
    union_size,
)
from logloom.operators.ordered import DEFAULT_BUCKET_WIDTH
from logloom.sources.sinks import publish
from logloom.sources.tables import distinct_records, read_log

TABLE = "range_logs"
#: Sections of a range that are expanded in one array.
EXPAND_BLOCK = 1 << 16


def typed_ranges(logs: DataFrame) -> DataFrame:
    """Distinct non-null lines with ``valid`` and the four bounds (NULL when not valid)."""
    rows = distinct_records(logs.where(F.col("line").isNotNull()))
    return rows.withColumns(parse_range_pair(F.col("line")))


def _typed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return typed_ranges(read_log(spark, tables_dir, TABLE))


def range_typed_parse(spark: SparkSession, tables_dir: str, *, results_root: str | None = None) -> DataFrame:
    """Typed range pairs: one table, parted into valid lines and quarantine by ``valid``."""
    t = _typed(spark, tables_dir)
    lo1, hi1, lo2, hi2 = (F.col(c) for c in ("lo1", "hi1", "lo2", "hi2"))
    out = t.select(
        "log_id", "seq", "valid", "lo1", "hi1", "lo2", "hi2",
        F.when(F.col("valid"), lo1 > hi1).alias("empty1"),
        F.when(F.col("valid"), lo2 > hi2).alias("empty2"),
        "line",
    )
    return publish(out, "range_typed", results_root, partition_by="valid")


def _pair_counts(t: DataFrame) -> DataFrame:
    lo1, hi1, lo2, hi2 = (F.col(c) for c in ("lo1", "hi1", "lo2", "hi2"))
    return t.groupBy("log_id").agg(
        F.count_if(F.col("valid") & contains_either(lo1, hi1, lo2, hi2)).cast("bigint").alias("contained"),
        F.count_if(F.col("valid") & overlaps(lo1, hi1, lo2, hi2)).cast("bigint").alias("overlapping"),
        F.count_if(F.col("valid")).cast("bigint").alias("pairs"),
        F.count_if(~F.col("valid")).cast("bigint").alias("rejected"),
    )


def range_contained_pairs(spark: SparkSession, tables_dir: str, *, results_root: str | None = None) -> DataFrame:
    """Per range log, pairs where one range holds the other; parsed and rejected line counts."""
    out = _pair_counts(_typed(spark, tables_dir)).select("log_id", "contained", "pairs", "rejected")
    return publish(out, "range_contained_pairs", results_root)


def range_overlapping_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per range log, pairs whose ranges share an integer; parsed and rejected line counts."""
    return _pair_counts(_typed(spark, tables_dir)).select("log_id", "overlapping", "pairs", "rejected")


def board_answers(spark: SparkSession, tables_dir: str) -> list[tuple[str, DataFrame, str]]:
    """The result board's range answers: both pair counts from one aggregate."""
    counts = _pair_counts(_typed(spark, tables_dir))
    return [("range_contained_pairs", counts, "contained"), ("range_overlapping_pairs", counts, "overlapping")]


def range_shared_sections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per parsed pair, the sizes of both ranges and of their intersection."""
    t = _typed(spark, tables_dir).where("valid")
    lo1, hi1, lo2, hi2 = (F.col(c) for c in ("lo1", "hi1", "lo2", "hi2"))
    out = t.select(
        "log_id",
        "seq",
        size(lo1, hi1).alias("size1"),
        size(lo2, hi2).alias("size2"),
        shared_size(lo1, hi1, lo2, hi2).alias("shared"),
    )
    return out.withColumn(
        "contained",
        (F.col("size1") > 0) & (F.col("size2") > 0)
        & ((F.col("shared") == F.col("size1")) | (F.col("shared") == F.col("size2"))),
    )


def range_section_expand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per parsed pair, side and integer section of that side's range."""
    per_side = _both_sides(spark, tables_dir)
    # A wide range is cut into blocks first, each of which is one array of sections.
    starts = F.sequence("lo", "hi", F.lit(EXPAND_BLOCK))
    blocks = per_side.where("lo <= hi").select("log_id", "seq", "side", "hi", F.explode(starts).alias("lo"))
    last = F.when(F.col("hi") - F.col("lo") < EXPAND_BLOCK, F.col("hi")).otherwise(F.col("lo") + (EXPAND_BLOCK - 1))
    return blocks.select("log_id", "seq", F.col("side").cast("int"), F.explode(expand(F.col("lo"), last)).alias("section"))


def range_union_coverage(
    spark: SparkSession, tables_dir: str, *, bucket_width: int = DEFAULT_BUCKET_WIDTH
) -> DataFrame:
    """Per range log, the number of distinct integers covered by its non-empty ranges."""
    return union_size(_both_sides(spark, tables_dir), ["log_id"], bucket_width)


def _both_sides(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both ranges of every parsed line: ``log_id, seq, side, lo, hi``."""
    sides = F.array(
        F.struct(F.lit(1).alias("side"), F.col("lo1").alias("lo"), F.col("hi1").alias("hi")),
        F.struct(F.lit(2).alias("side"), F.col("lo2").alias("lo"), F.col("hi2").alias("hi")),
    )
    return _typed(spark, tables_dir).where("valid").select("log_id", "seq", F.inline(sides))


def range_coverage_profile(
    spark: SparkSession, tables_dir: str, *, bucket_width: int = DEFAULT_BUCKET_WIDTH
) -> DataFrame:
    """Per range log, how many ranges cover each stretch of sections, gaps in between included."""
    return coverage_profile(_both_sides(spark, tables_dir), ["log_id"], bucket_width)


def range_smallest_roster(
    spark: SparkSession, tables_dir: str, *, bucket_width: int = DEFAULT_BUCKET_WIDTH
) -> DataFrame:
    """Per range log, the fewest ranges that still cover every section covered by all of them."""
    return smallest_cover(_both_sides(spark, tables_dir), bucket_width)


RANGES_SQL = r"""
WITH rec AS (SELECT DISTINCT log_id, seq, line FROM range_logs WHERE line IS NOT NULL),
m AS (
  SELECT log_id, seq, line,
         regexp_full_match(line, '([0-9]+)-([0-9]+),([0-9]+)-([0-9]+)') AS matched,
         TRY_CAST(regexp_extract(line, '^([0-9]+)-([0-9]+),([0-9]+)-([0-9]+)$', 1) AS BIGINT) AS a,
         TRY_CAST(regexp_extract(line, '^([0-9]+)-([0-9]+),([0-9]+)-([0-9]+)$', 2) AS BIGINT) AS b,
         TRY_CAST(regexp_extract(line, '^([0-9]+)-([0-9]+),([0-9]+)-([0-9]+)$', 3) AS BIGINT) AS c,
         TRY_CAST(regexp_extract(line, '^([0-9]+)-([0-9]+),([0-9]+)-([0-9]+)$', 4) AS BIGINT) AS d
  FROM rec),
t AS (
  SELECT log_id, seq, line,
         COALESCE(matched AND a IS NOT NULL AND b IS NOT NULL AND c IS NOT NULL AND d IS NOT NULL, FALSE) AS valid,
         a AS lo1, b AS hi1, c AS lo2, d AS hi2
  FROM m),
v AS (SELECT * FROM t WHERE valid)
"""

RANGE_TYPED_PARSE_SQL = RANGES_SQL + """
SELECT log_id, seq, valid,
       CASE WHEN valid THEN lo1 END AS lo1, CASE WHEN valid THEN hi1 END AS hi1,
       CASE WHEN valid THEN lo2 END AS lo2, CASE WHEN valid THEN hi2 END AS hi2,
       CASE WHEN valid THEN lo1 > hi1 END AS empty1, CASE WHEN valid THEN lo2 > hi2 END AS empty2, line
FROM t
"""

RANGE_PAIR_COUNTS_SQL = RANGES_SQL + """
, counts AS (
  SELECT log_id,
    CAST(COUNT(*) FILTER (WHERE valid AND lo1 <= hi1 AND lo2 <= hi2
         AND ((lo1 <= lo2 AND hi2 <= hi1) OR (lo2 <= lo1 AND hi1 <= hi2))) AS BIGINT) AS contained,
    CAST(COUNT(*) FILTER (WHERE valid AND lo1 <= hi1 AND lo2 <= hi2 AND greatest(lo1, lo2) <= least(hi1, hi2)) AS BIGINT) AS overlapping,
    CAST(COUNT(*) FILTER (WHERE valid) AS BIGINT) AS pairs,
    CAST(COUNT(*) FILTER (WHERE NOT valid) AS BIGINT) AS rejected
  FROM t GROUP BY log_id)
"""

RANGE_CONTAINED_PAIRS_SQL = RANGE_PAIR_COUNTS_SQL + "SELECT log_id, contained, pairs, rejected FROM counts"
RANGE_OVERLAPPING_PAIRS_SQL = RANGE_PAIR_COUNTS_SQL + "SELECT log_id, overlapping, pairs, rejected FROM counts"

RANGE_SHARED_SECTIONS_SQL = RANGES_SQL + """
, s AS (
  SELECT log_id, seq,
         CAST(CASE WHEN lo1 <= hi1 THEN hi1 - lo1 + 1 ELSE 0 END AS BIGINT) AS size1,
         CAST(CASE WHEN lo2 <= hi2 THEN hi2 - lo2 + 1 ELSE 0 END AS BIGINT) AS size2,
         CAST(CASE WHEN lo1 <= hi1 AND lo2 <= hi2 AND greatest(lo1, lo2) <= least(hi1, hi2)
                   THEN least(hi1, hi2) - greatest(lo1, lo2) + 1 ELSE 0 END AS BIGINT) AS shared
  FROM v)
SELECT log_id, seq, size1, size2, shared,
       size1 > 0 AND size2 > 0 AND (shared = size1 OR shared = size2) AS contained
FROM s
"""

RANGE_SECTION_EXPAND_SQL = RANGES_SQL + """
SELECT log_id, seq, 1 AS side, unnest(range(lo1, hi1 + 1)) AS section FROM v WHERE lo1 <= hi1
UNION ALL
SELECT log_id, seq, 2 AS side, unnest(range(lo2, hi2 + 1)) AS section FROM v WHERE lo2 <= hi2
"""

RANGE_COVERAGE_PROFILE_SQL = RANGES_SQL + """
, r AS (
  SELECT log_id, lo1 AS lo, hi1 AS hi FROM v WHERE lo1 <= hi1
  UNION ALL SELECT log_id, lo2, hi2 FROM v WHERE lo2 <= hi2),
e AS (SELECT log_id, lo AS p, 1 AS step FROM r UNION ALL SELECT log_id, hi + 1, -1 FROM r),
s AS (SELECT log_id, p, SUM(step) AS step FROM e GROUP BY log_id, p HAVING SUM(step) <> 0)
SELECT log_id, lo, hi, depth FROM (
  SELECT log_id, p AS lo, LEAD(p) OVER w - 1 AS hi, CAST(SUM(step) OVER w AS BIGINT) AS depth FROM s
  WINDOW w AS (PARTITION BY log_id ORDER BY p))
WHERE hi IS NOT NULL
"""

RANGE_UNION_COVERAGE_SQL = RANGES_SQL + """
, r AS (
  SELECT log_id, lo1 AS lo, hi1 AS hi FROM v WHERE lo1 <= hi1
  UNION ALL SELECT log_id, lo2, hi2 FROM v WHERE lo2 <= hi2),
pts AS (SELECT DISTINCT log_id, unnest(range(lo, hi + 1)) AS p FROM r)
SELECT c.log_id, CAST(c.covered AS BIGINT) AS covered, CAST(n.ranges AS BIGINT) AS ranges
FROM (SELECT log_id, COUNT(*) AS covered FROM pts GROUP BY log_id) c
JOIN (SELECT log_id, COUNT(*) AS ranges FROM r GROUP BY log_id) n USING (log_id)
"""
