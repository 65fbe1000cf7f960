from __future__ import annotations

import hashlib
import os

import pytest
from pyspark.sql import functions as F

from logloom.plans import custom, health, records
from logloom.sources.text import read_text_logs
from tests.oracle import assert_same, duckdb_result


def test_health_matches_reference_sql(spark, tables):
    assert_same(health.log_health_report(spark, tables), health.LOG_HEALTH_REPORT_SQL, tables)


def test_health_small_buckets(spark, sf_small):
    assert_same(health.log_health_report(spark, sf_small, bucket_width=13), health.LOG_HEALTH_REPORT_SQL, sf_small)


def test_custom_functions_match_sql(spark, tables):
    assert_same(custom.custom_record_functions(spark, tables), custom.CUSTOM_RECORD_FUNCTIONS_SQL, tables)


def test_lag_quantiles_within_rank_tolerance(spark, sf_small):
    lags_sql = " UNION ALL ".join(
        f"""SELECT '{t}' AS source, lag FROM (
              SELECT epoch_us(MAX(ts) OVER (PARTITION BY log_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) - epoch_us(ts) AS lag
              FROM (SELECT DISTINCT log_id, seq, ts FROM {t})) WHERE lag > 0"""
        for t in ("tally_logs", "round_logs", "pack_logs", "range_logs", "yard_logs", "shell_logs", "signal_logs")
    )
    lags = duckdb_result(lags_sql, sf_small)
    got = {r.source: r for r in health.ingest_lag_quantiles(spark, sf_small).collect()}
    assert set(got) == set(lags["source"])
    for source, group in lags.groupby("source"):
        values = sorted(group["lag"].tolist())
        n = len(values)
        row = got[source]
        assert row.lagging == n
        for q, v in ((0.5, row.p50), (0.99, row.p99)):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and any(abs(rank - q * n) <= 0.01 * n + 1 for rank in ranks), (source, q)


def test_envelope_ids_and_replay(spark, sf_small, tmp_path):
    out = str(tmp_path / "envelopes")
    first = records.record_envelope(spark, sf_small, out_dir=out)
    rows = first.collect()
    distinct = duckdb_result("SELECT COUNT(*) AS n FROM (SELECT DISTINCT log_id, seq FROM round_logs)", sf_small)["n"][0]
    assert len(rows) == distinct
    r = rows[0]
    seq = r.headers[0].value.decode()
    assert r.headers[0].key == "seq"
    assert r.message_id == hashlib.sha256(f"{r.key}\x1f{seq}".encode()).hexdigest()
    records.record_envelope(spark, sf_small, out_dir=out)
    assert spark.read.parquet(out).count() == distinct


def test_text_scan_numbers_lines_across_splits(spark, tmp_path):
    folder = tmp_path / "logs"
    folder.mkdir()
    # made-up log lines with empty lines, carriage returns, tabs and non-ASCII text
    lines_a = [f"line {i}" if i % 7 else "" for i in range(3000)] + ["tail\r", "\tx", "é ü"]
    (folder / "a.txt").write_text("".join(x + "\n" for x in lines_a), encoding="utf-8", newline="")
    (folder / "b.txt").write_text("\n\nz\n", encoding="utf-8", newline="")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    spark.conf.set("spark.sql.files.openCostInBytes", "0")
    try:
        df = read_text_logs(spark, str(folder))
        assert spark.read.text(str(folder)).rdd.getNumPartitions() > 3
        got = sorted((r.log_id, r.seq, r.line) for r in df.collect())
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.unset("spark.sql.files.openCostInBytes")
    want = sorted([("a", i, x) for i, x in enumerate(lines_a)] + [("b", 0, ""), ("b", 1, ""), ("b", 2, "z")])
    assert got == want


def test_result_board_merges(spark, sf_small, tmp_path):
    root = str(tmp_path / "results")
    board = records.result_board(spark, sf_small, results_root=root)
    n = board.count()
    assert n > 0
    assert board.select("log_id", "answer").distinct().count() == n
    again = records.result_board(spark, sf_small, results_root=root)
    assert again.count() == n
    answers = {r.answer for r in again.select("answer").distinct().collect()}
    assert "session_max_total" in answers and "tree_dir_to_delete" in answers


def test_result_board_equals_each_job(spark, tables, tmp_path):
    sf_small = tables
    from logloom.plans import packs, ranges, rounds, shell, signal, tally, yard

    root = str(tmp_path / "results")
    jobs = {
        "session_max_total": (lambda: tally.session_max_total(spark, sf_small, results_root=root), "max_total"),
        "session_top3_total": (lambda: tally.session_top3_total(spark, sf_small, results_root=root), "top3_total"),
        "round_score_by_action": (lambda: rounds.round_score_by_action(spark, sf_small, results_root=root), "total_score"),
        "round_score_by_outcome": (lambda: rounds.round_score_by_outcome(spark, sf_small), "total_score"),
        "pack_half_common_rank": (lambda: packs.pack_half_common_rank(spark, sf_small), "rank_sum"),
        "pack_triple_common_rank": (lambda: packs.pack_triple_common_rank(spark, sf_small), "rank_sum"),
        "range_contained_pairs": (lambda: ranges.range_contained_pairs(spark, sf_small, results_root=root), "contained"),
        "range_overlapping_pairs": (lambda: ranges.range_overlapping_pairs(spark, sf_small), "overlapping"),
        "yard_tops_single_moves": (lambda: yard.yard_tops_single_moves(spark, sf_small, results_root=root), "tops"),
        "yard_tops_block_moves": (lambda: yard.yard_tops_block_moves(spark, sf_small), "tops"),
        "signal_marker_4": (lambda: signal.signal_marker_4(spark, sf_small, results_root=root), "marker"),
        "signal_marker_14": (lambda: signal.signal_marker_14(spark, sf_small), "marker"),
        "tree_small_dirs_total": (lambda: shell.tree_small_dirs_total(spark, sf_small, results_root=root), "small_sum"),
        "tree_dir_to_delete": (lambda: shell.tree_dir_to_delete(spark, sf_small, results_root=root), "delete_total"),
    }
    want = set()
    for name, (job, column) in jobs.items():
        for r in job().select("log_id", column).collect():
            if r[column] is not None:
                want.add((r.log_id, name, str(r[column])))
    board = records.result_board(spark, sf_small, results_root=root)
    got = {(r.log_id, r.answer, r.value) for r in board.collect()}
    assert got == want
