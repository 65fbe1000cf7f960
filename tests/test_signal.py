from __future__ import annotations

import datetime as dt
import random

import pandas as pd
import pytest

from logloom.operators.sequences import first_run_end, longest_run, run_lengths, run_profile, runs, symbol_positions
from logloom.plans import signal

LOG_DDL = "log_id string, seq bigint, line string, ts timestamp"
EXAMPLES = {
    "mjqjpqmgbljsphdztnvjfqwrcgsmlb": (7, 19),
    "bvwbjplbgvbhsrlpgdmjqwftvncz": (5, 23),
    "nppdvjthqldpwncqszvftbrmjlhg": (6, 23),
    "nznrnfrfntjfmvfwmzdfjlvtqnbhcprsg": (10, 29),
    "zcfzfwzzqfrljwzlrfnpqdbhtmscgvjw": (11, 26),
}


def _logs(spark, seqs):
    base = dt.datetime(2026, 6, 1, tzinfo=dt.timezone.utc)
    rows = [(k, i, line, base) for k, lines in seqs.items() for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, LOG_DDL)


def brute_profile(text):
    out = {}
    for n in range(1, len(set(text)) + 1):
        for e in range(n, len(text) + 1):
            if len(set(text[e - n:e])) == n:
                out[n] = e
                break
    return out


@pytest.mark.parametrize("width", [4, 1 << 16])
def test_examples(spark, width):
    # the first example is split over two lines: positions run on across lines
    seqs = {f"e{i}": [s] for i, s in enumerate(EXAMPLES)}
    seqs["e0"] = ["mjqjpqmgb", "ljsphdztnvjfqwrcgsmlb"]
    seqs["short"] = ["abcabcd"]
    runs_df = run_lengths(symbol_positions(_logs(spark, seqs), width), width)
    m4 = {r.log_id: r.marker for r in first_run_end(runs_df, 4).collect()}
    m14 = {r.log_id: r.marker for r in first_run_end(runs_df, 14).collect()}
    for i, (text, (a, b)) in enumerate(EXAMPLES.items()):
        assert m4[f"e{i}"] == a and m14[f"e{i}"] == b
    assert "short" not in m14
    longest = {r.log_id: (r.longest, r.first_end) for r in longest_run(runs_df).collect()}
    assert longest["short"] == (4, 7)
    prof = {}
    for r in run_profile(runs_df, width).collect():
        prof.setdefault(r.log_id, {})[r.n] = r.first_end
    for i, text in enumerate(EXAMPLES):
        assert prof[f"e{i}"] == brute_profile(text)


def _brute_runs(text):
    """Run length ending at every position, by a plain walk."""
    last, start, out = {}, 0, []
    for p, ch in enumerate(text):
        if ch in last and last[ch] >= start:
            start = last[ch] + 1
        last[ch] = p
        out.append(p - start + 1)
    return out


@pytest.mark.parametrize("width", [1, 2, 3, 7, 1 << 16])
def test_run_lengths_random_across_buckets(spark, width):
    rng = random.Random(width)
    seqs = {}
    for k in range(12):
        # small alphabets repeat symbols often; lines of length 0 are empty records
        alphabet = "abcdefghijklmnop"[: rng.randint(1, 16)]
        seqs[f"r{k}"] = ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 9))) for _ in range(rng.randint(1, 6))]
    runs_df = run_lengths(symbol_positions(_logs(spark, seqs), width), width)
    got = {}
    for r in runs_df.collect():
        got.setdefault(r.log_id, {})[r.pos] = r.run
    for k, lines in seqs.items():
        want = _brute_runs("".join(lines))
        assert [got.get(k, {}).get(p) for p in range(len(want))] == want, k
        assert len(got.get(k, {})) == len(want)


def _sequences(tables_dir):
    df = pd.read_parquet(f"{tables_dir}/signal_logs.parquet")
    df = df[df["line"].notna()].drop_duplicates(["log_id", "seq"]).sort_values(["log_id", "seq"])
    return {k: "".join(g["line"]) for k, g in df.groupby("log_id")}


def _first_end(text, n):
    last = {}
    start = 0
    for p, ch in enumerate(text):
        if ch in last and last[ch] >= start:
            start = last[ch] + 1
        last[ch] = p
        if p - start + 1 >= n:
            return p + 1
    return None


def test_jobs_match_brute_force(spark, tables):
    seqs = _sequences(tables)
    got = {r.log_id: r.marker for r in signal.signal_marker_4(spark, tables).collect()}
    assert got == {k: _first_end(t, 4) for k, t in seqs.items() if _first_end(t, 4)}
    got = {r.log_id: r.marker for r in signal.signal_marker_14(spark, tables).collect()}
    assert got == {k: _first_end(t, 14) for k, t in seqs.items() if _first_end(t, 14)}
    prof = {}
    for r in signal.signal_run_profile(spark, tables).collect():
        prof.setdefault(r.log_id, {})[r.n] = r.first_end
    for k, t in seqs.items():
        if not t:
            continue
        want, n = {}, 1
        while (e := _first_end(t, n)) is not None:
            want[n] = e
            n += 1
        assert prof[k] == want, k
    longest = {r.log_id: (r.longest, r.first_end) for r in signal.signal_longest_run(spark, tables).collect()}
    assert longest == {k: (max(prof[k]), prof[k][max(prof[k])]) for k in prof}
    counts = signal.signal_symbol_positions(spark, tables).groupBy("log_id").count().collect()
    assert {r.log_id: r["count"] for r in counts} == {k: len(t) for k, t in seqs.items() if t}


@pytest.mark.parametrize("width", [1, 3, 7, 1 << 16])
def test_runs_found_in_text_match_a_walk_over_symbols(spark, width):
    rng = random.Random(width)
    seqs = {"long": ["".join(rng.sample("abcdefghijklmnopqrstuvwxyz😀é", 28)) * 2], "empty": [""]}
    for k in range(20):
        alphabet = "abcdefghijklmno😀"[: rng.randint(1, 16)]
        seqs[f"r{k}"] = ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 9))) for _ in range(rng.randint(1, 6))]
    logs = _logs(spark, seqs)
    got = {}
    for r in run_profile(runs(logs.union(logs), width), width).collect():
        got.setdefault(r.log_id, {})[r.n] = r.first_end
    assert got == {k: brute_profile("".join(lines)) for k, lines in seqs.items() if "".join(lines)}


def test_runs_make_few_rows_of_long_lines(spark):
    found = runs(_logs(spark, {"a": ["abcd" * 20_000, "abcde"]}))
    assert found.count() < 20
    assert longest_run(found).first()[1:] == (5, 80_005)
