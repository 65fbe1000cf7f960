"""What one task holds stays small as logs grow."""

from __future__ import annotations

import datetime as dt

import pandas as pd
import pytest
from pyspark.sql import functions as F

from logloom.operators import ordered
from logloom.operators.lateness import with_stream_time
from logloom.operators.sequences import clustered_positions, first_run_end, runs, symbol_positions
from logloom.operators.sessions import cluster_records
from logloom.operators.windows import busiest_window
from logloom.plans import records, signal
from logloom.sources.text import read_text_logs
from logloom.streaming.keyed import in_order

TIME = dt.datetime(2026, 6, 1, tzinfo=dt.timezone.utc)


@pytest.fixture
def logs(spark, monkeypatch):
    monkeypatch.setattr(ordered, "TASK_ROWS", 10)
    rows = [("a", i, "xyz" * (i % 3), TIME + dt.timedelta(seconds=i)) for i in range(310)]
    return spark.createDataFrame(rows, "log_id string, seq bigint, line string, ts timestamp")


def plan(df, capsys):
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out


def test_busiest_window_takes_more_tasks_for_more_rows(logs, capsys):
    assert ", 31), REPARTITION_BY_NUM" in plan(busiest_window(logs, ["log_id"], "seq", "ts", 10), capsys)


def test_stream_time_takes_more_tasks_for_more_rows(logs, capsys):
    assert ", 31), REPARTITION_BY_NUM" in plan(with_stream_time(logs), capsys)


def test_typed_records_take_more_tasks_for_more_rows(logs, capsys):
    assert ", 31), REPARTITION_BY_NUM" in plan(cluster_records(logs), capsys)


@pytest.mark.parametrize("width", [4, 1 << 16])
def test_symbols_are_dealt_as_text(logs, capsys, width):
    dealt = clustered_positions(logs, width)
    assert ", 93), REPARTITION_BY_NUM" in plan(dealt, capsys)
    assert sorted(map(tuple, dealt.drop(ordered.BUCKET).collect())) == sorted(map(tuple, symbol_positions(logs, width).collect()))


def test_text_lines_are_numbered_without_a_sort_of_lines(spark, tmp_path, capsys):
    (tmp_path / "a.txt").write_text("x\n\ny\n")
    scan = read_text_logs(spark, str(tmp_path))
    assert plan(scan, capsys).count("Window [") == 1  # over splits
    assert sorted(map(tuple, scan.collect())) == [("a", 0, "x"), ("a", 1, ""), ("a", 2, "y")]


def test_first_envelopes_are_read_back_without_a_join(logs, tmp_path, capsys):
    logs.write.parquet(f"{tmp_path}/round_logs.parquet")
    first = records.record_envelope(logs.sparkSession, str(tmp_path), out_dir=f"{tmp_path}/out")
    assert "Join" not in plan(first, capsys)
    assert first.count() == 310


def test_lines_wait_in_order_and_in_parts():
    batches = [pd.DataFrame({"seq": [5, 1, 9], "value": ["e", "a", "i"]}), pd.DataFrame({"seq": [3, 1], "value": ["c", "a"]})]
    assert list(in_order(iter(batches), 2)) == [{1: "a"}, {3: "c", 5: "e"}, {9: "i"}]


def test_first_runs_deal_their_lines_to_more_tasks(logs, tmp_path, capsys):
    logs.write.parquet(f"{tmp_path}/signal_logs.parquet")
    made = plan(signal.signal_marker_14(logs.sparkSession, str(tmp_path)), capsys)
    assert made.count(", 93), REPARTITION_BY_NUM") == made.count("REPARTITION_BY_NUM") > 1  # once with their places, once as text


def test_first_runs_make_no_row_per_symbol(logs, capsys):
    found = first_run_end(runs(logs), 3)
    assert "posexplode" not in plan(found, capsys)
    assert [tuple(r) for r in found.collect()] == [("a", 3)]


def test_long_lines_are_not_gathered_before_they_are_dealt(logs, capsys):
    long = logs.where("seq < 4").withColumn("line", F.repeat(F.lit("ab"), 500))  # 400 times what a task sorts
    found = first_run_end(runs(long), 2)
    made = plan(found, capsys)
    assert made.count(", 200), REPARTITION_BY_NUM") == made.count("REPARTITION_BY_NUM") > 1
    assert [tuple(r) for r in found.collect()] == [("a", 2)]
