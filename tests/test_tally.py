from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from logloom.operators.sessions import tally_groups
from logloom.plans import tally
from tests.oracle import assert_same

LOG_DDL = "log_id string, seq bigint, line string, ts timestamp"


def _log(spark, lines, log_id="t"):
    import datetime as dt

    base = dt.datetime(2026, 6, 1, tzinfo=dt.timezone.utc)
    rows = [(log_id, i, line, base + dt.timedelta(seconds=i)) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, LOG_DDL)


SAMPLE = ["1000", "2000", "3000", "", "4000", "", "5000", "6000", "", "7000", "8000", "9000", "", "10000"]


@pytest.mark.parametrize("width", [1, 3, 1 << 16])
def test_sample_groups(spark, width):
    groups = tally_groups(_log(spark, SAMPLE), bucket_width=width)
    got = sorted((r.group_no, r.total, r.n_values) for r in groups.collect())
    assert got == [(1, 6000, 3), (2, 4000, 1), (3, 11000, 2), (4, 24000, 3), (5, 10000, 1)]


def test_markers_repeat_and_dirt(spark):
    # made-up dirt: leading markers, repeated markers, rejected lines and a redelivered copy
    lines = ["", "", "5", " 6", "7\r", "+8", "", "", "-2", "1,000", "9223372036854775808", "n/a"]
    df = _log(spark, lines)
    df = df.unionByName(df.where(F.col("seq") == 2))
    got = sorted((r.group_no, r.total, r.n_values) for r in tally_groups(df, bucket_width=2).collect())
    assert got == [(3, 13, 2), (5, -2, 1)]


@pytest.mark.parametrize(
    "job,sql",
    [
        (tally.session_group_totals, tally.SESSION_GROUP_TOTALS_SQL),
        (tally.session_max_total, tally.SESSION_MAX_TOTAL_SQL),
        (tally.session_top3_total, tally.SESSION_TOP3_TOTAL_SQL),
        (tally.session_top3_list, tally.SESSION_TOP3_LIST_SQL),
        (tally.session_global_top10, tally.SESSION_GLOBAL_TOP10_SQL),
        (tally.tally_typed_parse, tally.TALLY_TYPED_PARSE_SQL),
        (tally.tally_new_lows, tally.TALLY_NEW_LOWS_SQL),
        (tally.tally_ingest_metrics, tally.TALLY_INGEST_METRICS_SQL),
        (tally.log_first_last_line, tally.LOG_FIRST_LAST_LINE_SQL),
    ],
)
def test_matches_reference_sql(spark, tables, job, sql):
    assert_same(job(spark, tables), sql, tables)


def test_small_buckets_match_reference_sql(spark, sf_small):
    assert_same(tally.session_group_totals(spark, sf_small, bucket_width=37), tally.SESSION_GROUP_TOTALS_SQL, sf_small)
    assert_same(tally.tally_new_lows(spark, sf_small, bucket_width=11), tally.TALLY_NEW_LOWS_SQL, sf_small)


def test_quantiles_within_rank_tolerance(spark, sf_small):
    from tests.oracle import duckdb_result

    totals = sorted(duckdb_result(tally.SESSION_GROUP_TOTALS_SQL, sf_small)["total"].tolist())
    n = len(totals)
    rows = tally.session_total_quantiles(spark, sf_small).collect()
    assert [r.q for r in rows] == [0.25, 0.5, 0.75, 0.9, 0.99]
    for r in rows:
        ranks = [i + 1 for i, t in enumerate(totals) if t == r.value]
        assert ranks and any(abs(rank - r.q * n) <= 0.01 * n + 1e-9 for rank in ranks), (r, n)
