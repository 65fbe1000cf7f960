"""Coverage profiles, busiest windows, nightly refresh and re-keying."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from logloom.plans import health, ranges, records
from logloom.sources.tables import LOG_TABLES, read_table
from tests.oracle import assert_same

RANGE_ROWS = "log_id string, seq long, line string, ts timestamp"


def range_logs(spark, lines):
    when = datetime(2026, 6, 1)
    return {"range_logs": spark.createDataFrame([(log, i, line, when) for i, (log, line) in enumerate(lines)], RANGE_ROWS)}


def test_coverage_profile(spark, tables):
    assert_same(ranges.range_coverage_profile(spark, tables, bucket_width=16), ranges.RANGE_COVERAGE_PROFILE_SQL, tables)
    profile = ranges.range_coverage_profile(spark, tables).where("depth > 0").groupBy("log_id").agg(F.sum(F.expr("hi - lo + 1")).alias("covered"))
    union = ranges.range_union_coverage(spark, tables).select("log_id", "covered")
    assert {tuple(r) for r in profile.collect()} == {tuple(r) for r in union.collect()}


def test_ranges_at_the_64_bit_limit(spark):
    top = 2**63 - 1
    tables = range_logs(spark, [("a", f"{top - 7}-{top},1-2"), ("b", "2-4,6-8"), ("b", "2-3,4-5"), ("b", "10-10,5-3"), ("c", f"{top}-{top},{top}-{top}")])
    assert ranges.range_section_expand(spark, tables).where("log_id = 'a'").count() == 10
    found = {tuple(r) for r in ranges.range_coverage_profile(spark, tables).collect()}
    assert found == {
        ("a", 1, 2, 1), ("a", 3, top - 8, 0), ("a", top - 7, top, 1), ("c", top, top, 2),
        ("b", 2, 4, 2), ("b", 5, 8, 1), ("b", 9, 9, 0), ("b", 10, 10, 1),
    }


@pytest.mark.parametrize("bucket_seconds", [10, 60])
def test_busiest_window(spark, tables, bucket_seconds):
    assert_same(health.log_peak_ingest(spark, tables, bucket_seconds=bucket_seconds), health.LOG_PEAK_INGEST_SQL, tables)


def test_nightly_refresh(spark, sf_small, tmp_path):
    root = str(tmp_path)
    found = {(r.log_id, r.answer): (r.old_value, r.new_value) for r in records.result_nightly_refresh(spark, sf_small, results_root=root).collect()}
    again = {(r.log_id, r.answer): (r.old_value, r.new_value) for r in records.result_nightly_refresh(spark, sf_small, results_root=root).collect()}
    tables = {name: read_table(spark, sf_small, name) for name in LOG_TABLES}
    day = max(t.agg(F.max(F.to_date("ts"))).first()[0] for t in tables.values())
    stock = {n: t.where(F.to_date("ts") < F.lit(day)) for n, t in tables.items()} | {"score_rules": read_table(spark, sf_small, "score_rules")}
    old, new = ({(r.log_id, r.answer): r.value for r in records.board_of(spark, t).collect()} for t in (stock, sf_small))
    changed = {k: (old.get(k), new.get(k)) for k in old.keys() | new.keys() if old.get(k) != new.get(k)}
    assert found == again == changed and changed
    name = next(tmp_path.glob("tables/nightly_board/*")).name
    stored = records.board_through(spark, f"nightly_board/{name}", F.col("through") == F.lit(day), root)
    assert {(r.log_id, r.answer): r.value for r in stored.collect()} == new
    assert len([*tmp_path.glob("tables/nightly_board/*/through=*/run=*")]) == 2


def test_rekeying_takes_the_first_header_of_a_name(spark, tmp_path):
    rows = [("m1", "k", "v", [("Index", b"0"), ("index", "é".encode()), ("index", b"2")]), ("m2", "k", "v", []), ("m3", "k", None, [("INDEX", b"1")]), ("m4", "k", "v", None)]
    df = spark.createDataFrame(rows, "message_id string, key string, value string, headers array<struct<key:string,value:binary>>").withColumn("ts", F.current_timestamp())
    found = records.rekey_by_header(df, "index", results_root=str(tmp_path))
    assert [(r.message_id, r.key, r.old_key) for r in found.collect()] == [("m1", "é", "k")]
    aside = spark.read.parquet(f"{tmp_path}/tables/rekeyed_records").where("not has_header")
    assert {r.message_id for r in aside.collect()} == {"m2", "m3", "m4"}
