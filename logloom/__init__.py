"""logloom: Spark-native analytics over ordered text logs and keyed record streams.

Each log is a table of ``(log_id, seq, line, ts)`` rows; ``seq`` orders a log and
repeated ``(log_id, seq)`` rows are redelivered copies.  The package turns such
logs into typed rows and answers per-log questions (marker-delimited sessions,
top-k, rule-table scoring, set intersections, interval comparisons, distinct
runs, ledger replay, directory-tree rollups) with DataFrame plans that stay
correct when one log holds a large share of all rows.
"""

__version__ = "0.1.0"
