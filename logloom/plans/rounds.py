"""Jobs over round logs: ``"<opponent> <code>"`` lines scored by a rule table.

The opponent is the text before the first space and the code the text after
the last space, taken exactly.  The code is read either as the player's action
or as the wanted outcome (X loss, Y draw, Z win).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.functions.parsing import first_token, last_token
from logloom.operators.rules import score_pairs
from logloom.sources.sinks import publish
from logloom.sources.tables import distinct_records, read_log, read_table

TABLE = "round_logs"
RULES = "score_rules"
# The wanted outcome each code names when the code is read as an outcome.
OUTCOME_OF_CODE = {"X": "loss", "Y": "draw", "Z": "win"}


def parse_rounds(logs: DataFrame) -> DataFrame:
    """Distinct non-null rounds with ``opponent`` and ``code``."""
    rows = distinct_records(logs.where(F.col("line").isNotNull()))
    return rows.select("log_id", "seq", "line", first_token("line").alias("opponent"), last_token("line").alias("code"))


def wanted_outcome(code: str = "code"):
    mapping = F.create_map(*[F.lit(x) for kv in OUTCOME_OF_CODE.items() for x in kv])
    return F.try_element_at(mapping, F.col(code))


def scored_rounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct round with its points under both readings of the code (NULL when unscored)."""
    rounds = parse_rounds(read_log(spark, tables_dir, TABLE)).withColumn("outcome_wanted", wanted_outcome())
    rules = read_table(spark, tables_dir, RULES)
    by_action = score_pairs(rounds, rules, ["opponent", "code"], ["opponent", "action"]).withColumnRenamed(
        "points", "action_points"
    )
    outcome_rules = rules.select("opponent", "outcome", "points")
    both = score_pairs(by_action, outcome_rules, ["opponent", "outcome_wanted"], ["opponent", "outcome"])
    return both.withColumnRenamed("points", "outcome_points")


def _per_log_score(scored: DataFrame, points: str) -> DataFrame:
    return scored.groupBy("log_id").agg(
        F.coalesce(F.sum(points), F.lit(0)).cast("bigint").alias("total_score"),
        F.count(points).cast("bigint").alias("scored"),
        F.count_if(F.col(points).isNull()).cast("bigint").alias("unscored"),
    )


def round_score_by_action(spark: SparkSession, tables_dir: str, *, results_root: str | None = None) -> DataFrame:
    """Per round log, the total score when the code is the player's action."""
    rounds = parse_rounds(read_log(spark, tables_dir, TABLE))
    rules = read_table(spark, tables_dir, RULES)
    scored = score_pairs(rounds, rules, ["opponent", "code"], ["opponent", "action"])
    return publish(_per_log_score(scored, "points"), "round_score_by_action", results_root)


def round_score_by_outcome(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per round log, the total score when the code names the wanted outcome."""
    rounds = parse_rounds(read_log(spark, tables_dir, TABLE)).withColumn("outcome_wanted", wanted_outcome())
    rules = read_table(spark, tables_dir, RULES)
    scored = score_pairs(rounds, rules, ["opponent", "outcome_wanted"], ["opponent", "outcome"])
    return _per_log_score(scored, "points")


def board_answers(spark: SparkSession, tables_dir: str) -> list[tuple[str, DataFrame, str]]:
    """The result board's round answers: both readings of the code scored in one pass."""
    scored = scored_rounds(spark, tables_dir)
    per_log = scored.groupBy("log_id").agg(
        F.coalesce(F.sum("action_points"), F.lit(0)).cast("bigint").alias("by_action"),
        F.coalesce(F.sum("outcome_points"), F.lit(0)).cast("bigint").alias("by_outcome"),
    )
    return [("round_score_by_action", per_log, "by_action"), ("round_score_by_outcome", per_log, "by_outcome")]


def round_outcome_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per round log, wins, draws, losses and unscored rounds when the code is the action."""
    rounds = parse_rounds(read_log(spark, tables_dir, TABLE))
    rules = read_table(spark, tables_dir, RULES).select("opponent", "action", "outcome")
    joined = rounds.join(rules, (rounds.opponent == rules.opponent) & (rounds.code == rules.action), "left")
    return joined.groupBy("log_id").agg(
        F.count_if(F.col("outcome") == "win").cast("bigint").alias("wins"),
        F.count_if(F.col("outcome") == "draw").cast("bigint").alias("draws"),
        F.count_if(F.col("outcome") == "loss").cast("bigint").alias("losses"),
        F.count_if(F.col("outcome").isNull()).cast("bigint").alias("unscored"),
    )


def round_score_all_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One total over every round log, for both readings of the code."""
    scored = scored_rounds(spark, tables_dir)
    return scored.agg(
        F.coalesce(F.sum("action_points"), F.lit(0)).cast("bigint").alias("by_action"),
        F.coalesce(F.sum("outcome_points"), F.lit(0)).cast("bigint").alias("by_outcome"),
        F.count(F.lit(1)).cast("bigint").alias("rounds"),
    )


def round_typed_parse(spark: SparkSession, tables_dir: str, *, results_root: str | None = None) -> DataFrame:
    """Strict round rows: one table, parted into valid lines and quarantine by ``valid``."""
    rows = distinct_records(read_log(spark, tables_dir, TABLE).where(F.col("line").isNotNull()))
    valid = F.col("line").rlike(r"\A[ABC] [XYZ]\z")
    typed = rows.select(
        "log_id",
        "seq",
        valid.alias("valid"),
        F.when(valid, F.substring("line", 1, 1)).alias("opponent"),
        F.when(valid, F.substring("line", 3, 1)).alias("code"),
        "line",
    )
    return publish(typed, "round_typed", results_root, partition_by="valid")


ROUNDS_SQL = r"""
WITH rec AS (SELECT DISTINCT log_id, seq, line FROM round_logs WHERE line IS NOT NULL),
parsed AS (
  SELECT log_id, seq, line,
         CASE WHEN strpos(line, ' ') > 0 THEN substr(line, 1, strpos(line, ' ') - 1) ELSE line END AS opponent,
         regexp_extract(line, '[^ ]*$') AS code
  FROM rec),
scored AS (
  SELECT p.*, a.points AS action_points, a.outcome AS action_outcome, o.points AS outcome_points
  FROM parsed p
  LEFT JOIN score_rules a ON a.opponent = p.opponent AND a.action = p.code
  LEFT JOIN score_rules o ON o.opponent = p.opponent
       AND o.outcome = CASE p.code WHEN 'X' THEN 'loss' WHEN 'Y' THEN 'draw' WHEN 'Z' THEN 'win' END)
"""

ROUND_SCORE_BY_ACTION_SQL = ROUNDS_SQL + """
SELECT log_id, CAST(COALESCE(SUM(action_points), 0) AS BIGINT) AS total_score,
       CAST(COUNT(action_points) AS BIGINT) AS scored, CAST(COUNT(*) - COUNT(action_points) AS BIGINT) AS unscored
FROM scored GROUP BY log_id
"""

ROUND_SCORE_BY_OUTCOME_SQL = ROUNDS_SQL + """
SELECT log_id, CAST(COALESCE(SUM(outcome_points), 0) AS BIGINT) AS total_score,
       CAST(COUNT(outcome_points) AS BIGINT) AS scored, CAST(COUNT(*) - COUNT(outcome_points) AS BIGINT) AS unscored
FROM scored GROUP BY log_id
"""

ROUND_OUTCOME_COUNTS_SQL = ROUNDS_SQL + """
SELECT log_id,
       CAST(COUNT(*) FILTER (WHERE action_outcome = 'win') AS BIGINT) AS wins,
       CAST(COUNT(*) FILTER (WHERE action_outcome = 'draw') AS BIGINT) AS draws,
       CAST(COUNT(*) FILTER (WHERE action_outcome = 'loss') AS BIGINT) AS losses,
       CAST(COUNT(*) FILTER (WHERE action_outcome IS NULL) AS BIGINT) AS unscored
FROM scored GROUP BY log_id
"""

ROUND_SCORE_ALL_LOGS_SQL = ROUNDS_SQL + """
SELECT CAST(COALESCE(SUM(action_points), 0) AS BIGINT) AS by_action,
       CAST(COALESCE(SUM(outcome_points), 0) AS BIGINT) AS by_outcome,
       CAST(COUNT(*) AS BIGINT) AS rounds
FROM scored
"""

ROUND_TYPED_PARSE_SQL = r"""
SELECT log_id, seq, regexp_full_match(line, '[ABC] [XYZ]') AS valid,
       CASE WHEN regexp_full_match(line, '[ABC] [XYZ]') THEN substr(line, 1, 1) END AS opponent,
       CASE WHEN regexp_full_match(line, '[ABC] [XYZ]') THEN substr(line, 3, 1) END AS code,
       line
FROM (SELECT DISTINCT log_id, seq, line FROM round_logs WHERE line IS NOT NULL)
"""
