"""Jobs over pack logs: lines of letters, compared by halves and in groups of three."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.functions.letters import rank_sum, sort_by_rank
from logloom.operators.lateness import late_records
from logloom.operators.ordered import DEFAULT_BUCKET_WIDTH
from logloom.operators.sets import chunk_common, common_in_halves, half_letter_sets
from logloom.functions.letters import letter_set
from logloom.sources.sinks import publish
from logloom.sources.tables import distinct_records, read_log

TABLE = "pack_logs"
GROUP_SIZE = 3


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distinct_records(read_log(spark, tables_dir, TABLE).where(F.col("line").isNotNull()))


def pack_typed_parse(spark: SparkSession, tables_dir: str, *, results_root: str | None = None) -> DataFrame:
    """Halves and letter sets of every pack line; one table, parted into clean lines and quarantine by ``clean``."""
    lines = _lines(spark, tables_dir)
    n = F.length("line")
    left, right = half_letter_sets(F.col("line"))
    typed = lines.select(
        "log_id",
        "seq",
        n.cast("int").alias("n_chars"),
        ((n > 0) & (n % 2 == 0) & F.col("line").rlike(r"\A[A-Za-z]+\z")).alias("clean"),
        F.array_sort(left).alias("left_items"),
        F.array_sort(right).alias("right_items"),
        "line",
    )
    return publish(typed, "pack_typed", results_root, partition_by="clean")


def pack_half_common_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per pack log, the rank sum of letters found in both halves of each line."""
    scored = _lines(spark, tables_dir).withColumn("score", rank_sum(common_in_halves(F.col("line"))))
    return scored.groupBy("log_id").agg(
        F.sum("score").cast("bigint").alias("rank_sum"), F.count(F.lit(1)).cast("bigint").alias("lines")
    )


def _groups(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    lines = _lines(spark, tables_dir).withColumn("letters", letter_set(F.col("line")))
    groups = chunk_common(lines, ["log_id"], "seq", GROUP_SIZE, "letters")
    return lines, groups


def pack_group_common_letters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per complete group of three lines, the letters in all three and their rank sum."""
    _, groups = _groups(spark, tables_dir)
    complete = groups.where(F.col("common").isNotNull())
    return complete.select(
        "log_id",
        F.col("chunk_no").alias("group_no"),
        sort_by_rank(F.col("common")).alias("letters"),
        rank_sum(F.col("common")).alias("score"),
    )


def pack_triple_common_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per pack log, the rank sum of letters common to each complete group of three."""
    lines, groups = _groups(spark, tables_dir)
    per_log = groups.groupBy("log_id").agg(
        F.coalesce(F.sum(rank_sum(F.col("common"))), F.lit(0)).cast("bigint").alias("rank_sum"),
        F.count("common").cast("bigint").alias("n_groups"),
    )
    return per_log


def board_answers(spark: SparkSession, tables_dir: str) -> list[tuple[str, DataFrame, str]]:
    """The result board's pack answers: half and group rank sums."""
    return [
        ("pack_half_common_rank", pack_half_common_rank(spark, tables_dir), "rank_sum"),
        ("pack_triple_common_rank", pack_triple_common_rank(spark, tables_dir), "rank_sum"),
    ]


def pack_late_records(
    spark: SparkSession, tables_dir: str, *, grace_seconds: float = 1.0, bucket_width: int = DEFAULT_BUCKET_WIDTH
) -> DataFrame:
    """Pack records that a zero-grace time join with a ``grace_seconds`` window drops as late."""
    late = late_records(read_log(spark, tables_dir, TABLE), int(grace_seconds * 1_000_000), bucket_width)
    return late.select("log_id", "seq", "ts", "lag_us")


PACKS_SQL = r"""
WITH rec AS (SELECT DISTINCT log_id, seq, line FROM pack_logs WHERE line IS NOT NULL),
positions AS (
  SELECT log_id, seq, line, length(line) AS n, unnest(range(1, length(line) + 1)) AS pos FROM rec
),
chars AS (SELECT log_id, seq, n, pos, substr(line, pos, 1) AS ch FROM positions),
letters AS (
  SELECT DISTINCT log_id, seq, ch,
         CASE WHEN pos <= n // 2 THEN 1 ELSE 2 END AS half
  FROM chars WHERE regexp_full_match(ch, '[A-Za-z]')
),
rank_of AS (
  SELECT DISTINCT ch, CASE WHEN ch BETWEEN 'a' AND 'z' THEN ascii(ch) - 96 ELSE ascii(ch) - 38 END AS rank
  FROM letters
)
"""

PACK_HALF_COMMON_RANK_SQL = PACKS_SQL + """
, common AS (
  SELECT l.log_id, l.seq, l.ch FROM letters l
  WHERE l.half = 1 AND EXISTS (SELECT 1 FROM letters r WHERE r.log_id = l.log_id AND r.seq = l.seq AND r.half = 2 AND r.ch = l.ch)
), line_scores AS (
  SELECT rec.log_id, rec.seq, COALESCE(SUM(rank_of.rank), 0) AS score
  FROM rec LEFT JOIN common USING (log_id, seq) LEFT JOIN rank_of USING (ch)
  GROUP BY rec.log_id, rec.seq
)
SELECT log_id, CAST(SUM(score) AS BIGINT) AS rank_sum, CAST(COUNT(*) AS BIGINT) AS lines FROM line_scores GROUP BY log_id
"""

PACK_GROUPS_SQL = PACKS_SQL + """
, line_letters AS (SELECT DISTINCT log_id, seq, ch FROM letters),
grp AS (SELECT log_id, seq // 3 AS group_no, COUNT(*) AS members FROM rec GROUP BY 1, 2),
common AS (
  SELECT log_id, seq // 3 AS group_no, ch FROM line_letters GROUP BY 1, 2, 3 HAVING COUNT(*) = 3
), complete AS (
  SELECT g.log_id, g.group_no, c.ch, r.rank FROM grp g
  LEFT JOIN common c ON c.log_id = g.log_id AND c.group_no = g.group_no
  LEFT JOIN rank_of r ON r.ch = c.ch
  WHERE g.members = 3
)
"""

PACK_GROUP_COMMON_LETTERS_SQL = PACK_GROUPS_SQL + """
SELECT log_id, CAST(group_no AS BIGINT) AS group_no,
       COALESCE(list(ch ORDER BY rank) FILTER (WHERE ch IS NOT NULL), []) AS letters,
       CAST(COALESCE(SUM(rank), 0) AS BIGINT) AS score
FROM complete GROUP BY log_id, group_no
"""

PACK_TRIPLE_COMMON_RANK_SQL = PACK_GROUPS_SQL + """
, group_scores AS (SELECT log_id, group_no, COALESCE(SUM(rank), 0) AS score FROM complete GROUP BY 1, 2)
SELECT r.log_id, CAST(COALESCE(SUM(g.score), 0) AS BIGINT) AS rank_sum, CAST(COUNT(g.group_no) AS BIGINT) AS n_groups
FROM (SELECT DISTINCT log_id FROM rec) r LEFT JOIN group_scores g USING (log_id) GROUP BY r.log_id
"""

PACK_LATE_RECORDS_SQL = r"""
WITH rec AS (SELECT DISTINCT log_id, seq, ts FROM pack_logs),
timed AS (
  SELECT log_id, seq, ts, MAX(ts) OVER (PARTITION BY log_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS st
  FROM rec)
SELECT log_id, seq, ts, CAST(epoch_us(st) - epoch_us(ts) AS BIGINT) AS lag_us
FROM timed WHERE epoch_us(st) - epoch_us(ts) > 1000000
"""

PACK_TYPED_PARSE_SQL = r"""
WITH rec AS (SELECT DISTINCT log_id, seq, line FROM pack_logs WHERE line IS NOT NULL)
SELECT log_id, seq, CAST(length(line) AS INTEGER) AS n_chars,
       length(line) > 0 AND length(line) % 2 = 0 AND regexp_full_match(line, '[A-Za-z]+') AS clean,
       list_sort(list_distinct(regexp_extract_all(substr(line, 1, length(line) // 2), '[A-Za-z]'))) AS left_items,
       list_sort(list_distinct(regexp_extract_all(substr(line, length(line) // 2 + 1), '[A-Za-z]'))) AS right_items,
       line
FROM rec
"""
