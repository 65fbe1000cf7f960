"""Second chance for rejected log lines.

Many rejected lines hold a good one that was damaged on its way: stray blanks, the wrong letter case, or
full-width characters.  Such a line is squeezed (no white space, ASCII width, lower case), and what is left spells at
most one line that its table accepts.  That line replaces it; all others stay rejected.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.functions.parsing import strict_int64
from logloom.operators.intervals import parse_range_pair
from logloom.operators.ledger import MOVE_PATTERN
from logloom.operators.sessions import KIND_REJECTED, classify_tally
from logloom.sources.sinks import publish, stage
from logloom.sources.tables import distinct_records, read_log

#: Full-width forms of the visible ASCII characters, in the same order as these.
VISIBLE = "".join(map(chr, range(0x21, 0x7F)))
FULL_WIDTH = "".join(map(chr, range(0xFF01, 0xFF5F)))
ROUND_PATTERN = r"\A[ABC] [XYZ]\z"


def squeeze(line: Column) -> Column:
    """``line`` without white space, in ASCII width and with lower-case ASCII letters."""
    dense = F.regexp_replace(line, r"\p{IsWhite_Space}+", "")
    return F.translate(dense, FULL_WIDTH + string.ascii_uppercase, VISIBLE.lower() + string.ascii_lowercase)


def spelled_again(pattern: str, line: Column) -> Column:
    """The squeezed ``line`` where it matches ``pattern``, with a space between the groups."""
    groups = [F.regexp_extract(line, pattern, i + 1) for i in range(pattern.count("("))]
    return F.when(line.rlike(pattern), F.concat_ws(" ", *groups))


#: For each table, the accepted line that a squeezed one spells, or NULL.
ACCEPTED = {
    "tally_logs": lambda s: F.when((s == "") | strict_int64(s).isNotNull(), s),
    "round_logs": lambda s: F.upper(spelled_again(r"\A([abc])([xyz])\z", s)),
    "range_logs": lambda s: F.when(parse_range_pair(s)["valid"], s),
    "yard_logs": lambda s: spelled_again(r"\A(move)([0-9]+)(from)([0-9]+)(to)([0-9]+)\z", s),
}


def rejected_lines(spark: SparkSession, tables_dir: str, source: str) -> DataFrame:
    """The distinct records of one log table whose line its parser doesn't accept: ``log_id, seq, line, ts``."""
    logs = read_log(spark, tables_dir, source).where("line is not null")
    line = F.col("line")
    if source == "tally_logs":
        rejected = classify_tally(logs).where(F.col("kind") == KIND_REJECTED)
    elif source == "round_logs":
        rejected = logs.where(~line.rlike(ROUND_PATTERN))
    elif source == "range_logs":
        rejected = logs.where(~parse_range_pair(line)["valid"])
    else:  # in a ledger, moves begin behind the first empty line
        moves_after = logs.where(line == "").groupBy("log_id").agg(F.min("seq").alias("split_seq"))
        rejected = logs.where(~line.rlike(MOVE_PATTERN)).join(moves_after, "log_id").where("seq > split_seq")
    # Copies of a record are equal, so they are told apart only after the good lines are gone.
    return distinct_records(rejected.select("log_id", "seq", "line", "ts"))


def rejected_line_repair(spark: SparkSession, tables_dir: str, *, results_root: str | None = None) -> DataFrame:
    """Every rejected line of four log tables with the good line it was meant to be, or NULL.

    Writes the repaired records to ``repaired_lines``, one folder for each source with the columns of a log table, and
    all others to ``dead_letter_lines``.
    """
    found = None
    for source, accepted in ACCEPTED.items():
        lines = rejected_lines(spark, tables_dir, source).withColumn("source", F.lit(source))
        repaired = lines.withColumn("repaired", accepted(squeeze(F.col("line"))))
        found = repaired if found is None else found.unionByName(repaired)
    found = stage(found, "rejected_lines", results_root)
    good = F.col("repaired").isNotNull()
    publish(found.where(good).select("source", "log_id", "seq", F.col("repaired").alias("line"), "ts"), "repaired_lines", results_root, partition_by="source")
    publish(found.where(~good).select("source", "log_id", "seq", "line", "ts"), "dead_letter_lines", results_root, partition_by="source")
    return found.select("source", "log_id", "seq", "line", "repaired")


REJECTED_LINE_REPAIR_SQL = rf"""
WITH lines AS (
  SELECT DISTINCT 'tally_logs' AS source, log_id, seq, line FROM tally_logs
  WHERE line <> '' AND NOT (regexp_full_match(line, '[+-]?[0-9]+') AND TRY_CAST(line AS BIGINT) IS NOT NULL)
  UNION ALL SELECT DISTINCT 'round_logs', log_id, seq, line FROM round_logs WHERE NOT regexp_full_match(line, '[ABC] [XYZ]')
  UNION ALL SELECT DISTINCT 'range_logs', log_id, seq, line FROM range_logs WHERE NOT regexp_full_match(line, '[0-9]+-[0-9]+,[0-9]+-[0-9]+')
  UNION ALL SELECT DISTINCT 'yard_logs', log_id, seq, line FROM yard_logs y
  WHERE NOT regexp_full_match(line, 'move [0-9]+ from [0-9]+ to [0-9]+')
    AND seq > (SELECT MIN(seq) FROM yard_logs s WHERE s.log_id = y.log_id AND s.line = '')),
squeezed AS (
  SELECT *, translate(
    regexp_replace(line, '[\x{{9}}-\x{{D}}\x{{20}}\x{{85}}\x{{A0}}\x{{1680}}\x{{2000}}-\x{{200A}}\x{{2028}}\x{{2029}}\x{{202F}}\x{{205F}}\x{{3000}}]', '', 'g'),
    '{FULL_WIDTH}{string.ascii_uppercase}', '{VISIBLE.lower().replace("'", "''")}{string.ascii_lowercase}') AS s
  FROM lines)
SELECT source, log_id, seq, line, CASE
  WHEN source = 'tally_logs' AND (s = '' OR regexp_full_match(s, '[+-]?[0-9]+') AND TRY_CAST(s AS BIGINT) IS NOT NULL) THEN s
  WHEN source = 'round_logs' AND regexp_full_match(s, '[abc][xyz]') THEN upper(s[1] || ' ' || s[2])
  WHEN source = 'range_logs' AND regexp_full_match(s, '[0-9]+-[0-9]+,[0-9]+-[0-9]+') THEN s
  WHEN source = 'yard_logs' AND regexp_full_match(s, 'move[0-9]+from[0-9]+to[0-9]+')
    THEN regexp_replace(s, 'move([0-9]+)from([0-9]+)to([0-9]+)', 'move \1 from \2 to \3')
  END AS repaired
FROM squeezed
"""
