"""File catalogues and listing changes against a plain walk of each transcript."""

from __future__ import annotations

import re

import pandas as pd

from logloom.plans import shell


def plain_listings(tables):
    """Every listing as ``(log_id, seq, path, {name: (size, seq)})``, in order."""
    df = pd.read_parquet(f"{tables}/shell_logs.parquet")
    df = df[df["line"].notna()].drop_duplicates(["log_id", "seq"]).sort_values(["log_id", "seq"])
    found = []
    for log_id, rows in df.groupby("log_id"):
        path, listing = [], None
        for seq, line in zip(rows["seq"], rows["line"]):
            tokens = line.split(" ")
            if tokens[0] == "$":
                listing = None
            if len(tokens) > 2 and tokens[:2] == ["$", "cd"]:
                path = path[:-1] if tokens[2] == ".." else [*path, tokens[2]]
            elif line == "$ ls":
                listing = {}
                found.append((log_id, seq, tuple(path), listing))
            elif listing is not None and len(tokens) > 1 and re.fullmatch("[+-]?[0-9]+", tokens[0]) and abs(int(tokens[0])) < 2**63:
                listing[line.split(" ", 1)[1]] = (int(tokens[0]), seq)
    return found


def test_catalogue_holds_the_last_listings(spark, tables, tmp_path):
    last = {(log_id, path): files for log_id, _, path, files in plain_listings(tables)}
    want = {(log_id, path, name, size, seq) for (log_id, path), files in last.items() for name, (size, seq) in files.items()}
    for _ in range(2):  # a second run adds nothing
        found = shell.shell_file_catalogue(spark, tables, bucket_width=64, results_root=str(tmp_path)).collect()
        assert len(found) == len(want) and {(r.log_id, tuple(r.path), r.name, r.size, r.seq) for r in found} == want


def test_changes_lead_to_the_catalogue(spark, tables, tmp_path):
    known, want = {}, set()
    for log_id, seq, path, files in plain_listings(tables):
        before, now = known.get((log_id, path), {}), {name: size for name, (size, _) in files.items()}
        for name in before.keys() | now.keys():
            old, new = before.get(name), now.get(name)
            if old != new:
                want.add((log_id, seq, path, name, "added" if old is None else "removed" if new is None else "resized", old, new))
        known[log_id, path] = now
    found = shell.shell_listing_changes(spark, tables, results_root=str(tmp_path)).collect()
    assert len(found) == len(want) and {(r.log_id, r.listing_seq, tuple(r.path), *r[3:]) for r in found} == want


class Counter:
    """A caller's own function: numbers the listings of each transcript."""

    def __init__(self):
        self.count = 0

    def eval(self, row):
        if row["name"] is None:
            self.count += 1
            yield row["log_id"], row["listing_seq"], self.count


def test_a_callers_function_runs_in_order(spark, sf_small, tmp_path):
    found = shell.shell_listing_changes(spark, sf_small, function=Counter, schema="log_id string, seq bigint, number int", results_root=str(tmp_path))
    want, count = set(), {}
    for log_id, seq, *_ in plain_listings(sf_small):
        count[log_id] = count.get(log_id, 0) + 1
        want.add((log_id, seq, count[log_id]))
    assert {tuple(r) for r in found.collect()} == want
