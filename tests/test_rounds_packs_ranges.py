from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from logloom.functions.letters import rank_sum, sort_by_rank
from logloom.operators.intervals import contains_either, overlaps, parse_range_pair, union_size
from logloom.operators.sets import common_in_halves
from logloom.plans import packs, ranges, rounds
from tests.oracle import assert_same


@pytest.mark.parametrize(
    "job,sql",
    [
        (rounds.round_score_by_action, rounds.ROUND_SCORE_BY_ACTION_SQL),
        (rounds.round_score_by_outcome, rounds.ROUND_SCORE_BY_OUTCOME_SQL),
        (rounds.round_outcome_counts, rounds.ROUND_OUTCOME_COUNTS_SQL),
        (rounds.round_score_all_logs, rounds.ROUND_SCORE_ALL_LOGS_SQL),
        (rounds.round_typed_parse, rounds.ROUND_TYPED_PARSE_SQL),
        (packs.pack_typed_parse, packs.PACK_TYPED_PARSE_SQL),
        (packs.pack_half_common_rank, packs.PACK_HALF_COMMON_RANK_SQL),
        (packs.pack_group_common_letters, packs.PACK_GROUP_COMMON_LETTERS_SQL),
        (packs.pack_triple_common_rank, packs.PACK_TRIPLE_COMMON_RANK_SQL),
        (packs.pack_late_records, packs.PACK_LATE_RECORDS_SQL),
        (ranges.range_typed_parse, ranges.RANGE_TYPED_PARSE_SQL),
        (ranges.range_contained_pairs, ranges.RANGE_CONTAINED_PAIRS_SQL),
        (ranges.range_overlapping_pairs, ranges.RANGE_OVERLAPPING_PAIRS_SQL),
        (ranges.range_shared_sections, ranges.RANGE_SHARED_SECTIONS_SQL),
        (ranges.range_section_expand, ranges.RANGE_SECTION_EXPAND_SQL),
        (ranges.range_union_coverage, ranges.RANGE_UNION_COVERAGE_SQL),
    ],
)
def test_matches_reference_sql(spark, tables, job, sql):
    assert_same(job(spark, tables), sql, tables)


def test_union_coverage_small_buckets(spark, sf_small):
    assert_same(ranges.range_union_coverage(spark, sf_small, bucket_width=5), ranges.RANGE_UNION_COVERAGE_SQL, sf_small)


def test_rule_examples(spark):
    rows = [("A", "Y"), ("B", "X"), ("C", "Z")]
    df = spark.createDataFrame(rows, "opponent string, code string")
    rules = spark.createDataFrame(
        [("A", "X", "draw", 4), ("A", "Y", "win", 8), ("A", "Z", "loss", 3),
         ("B", "X", "loss", 1), ("B", "Y", "draw", 5), ("B", "Z", "win", 9),
         ("C", "X", "win", 7), ("C", "Y", "loss", 2), ("C", "Z", "draw", 6)],
        "opponent string, action string, outcome string, points int",
    )
    from logloom.operators.rules import score_pairs

    by_action = score_pairs(df, rules, ["opponent", "code"], ["opponent", "action"])
    assert by_action.agg(F.sum("points")).first()[0] == 15
    wanted = df.withColumn("w", rounds.wanted_outcome())
    by_outcome = score_pairs(wanted, rules, ["opponent", "w"], ["opponent", "outcome"])
    assert by_outcome.agg(F.sum("points")).first()[0] == 12


def test_letter_examples(spark):
    lines = ["vJrwpWtwJgWrhcsFMMfFFhFp", "jqHRNqRjqzjGDLGLrsFMfFZSrLrFZsSL", "PmmdzqPrVvPwwTWBwg",
             "wMqvLMZHhHMvwLHjbvcjnnSBnvTQFn", "ttgJtRGJQctTZtZT", "CrZsJsPPZsGzwwsLwLmpwMDw"]
    df = spark.createDataFrame([(line,) for line in lines], "line string")
    got = df.select(rank_sum(common_in_halves(F.col("line"))).alias("s")).agg(F.sum("s")).first()[0]
    assert got == 157
    sorted_letters = spark.range(1).select(sort_by_rank(F.array(*[F.lit(x) for x in "ZaAz"]))).first()[0]
    assert sorted_letters == ["a", "z", "A", "Z"]


def test_interval_examples(spark):
    pairs = ["2-4,6-8", "2-3,4-5", "5-7,7-9", "2-8,3-7", "6-6,4-6", "2-6,4-8", "8-91,8-91", "5-3,1-9", "1-2;3-4"]
    df = spark.createDataFrame([(p,) for p in pairs], "line string").withColumns(parse_range_pair(F.col("line")))
    c = [F.col(x) for x in ("lo1", "hi1", "lo2", "hi2")]
    got = df.agg(F.count_if(contains_either(*c)), F.count_if(overlaps(*c)), F.count_if(~F.col("valid"))).first()
    assert tuple(got) == (3, 5, 1)


def test_union_size_brute_force(spark):
    import random

    rnd = random.Random(7)
    rows = []
    for key in ("a", "b"):
        for _ in range(60):
            lo = rnd.randint(0, 200)
            rows.append((key, lo, lo + rnd.randint(-3, 40)))
    df = spark.createDataFrame(rows, "k string, lo bigint, hi bigint")
    got = {r.k: (r.covered, r.ranges) for r in union_size(df, ["k"], bucket_width=16).collect()}
    for key in ("a", "b"):
        pts = {p for k, lo, hi in rows if k == key for p in range(lo, hi + 1)}
        n = sum(1 for k, lo, hi in rows if k == key and lo <= hi)
        assert got[key] == (len(pts), n)
