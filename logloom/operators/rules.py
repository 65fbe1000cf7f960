"""Rule-table scoring: look up each (category, category) pair in a small rule table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

def score_pairs(
    rounds: DataFrame, rules: DataFrame, left: list[str], right: list[str], points: str = "points"
) -> DataFrame:
    """Left-join ``rules`` on ``left`` = ``right`` columns; rounds without a rule get NULL points."""
    keyed = rules.select(*[F.col(r).alias(f"_rule_{i}") for i, r in enumerate(right)], F.col(points).alias("_points"))
    cond = None
    for i, col in enumerate(left):
        c = F.col(col) == F.col(f"_rule_{i}")
        cond = c if cond is None else cond & c
    joined = rounds.join(keyed, cond, "left")
    return joined.drop(*[f"_rule_{i}" for i in range(len(right))]).withColumnRenamed("_points", points)
