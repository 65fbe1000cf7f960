"""Structured Streaming forms of the log jobs.

Order-free answers (duplicate suppression, the archive, round scores, range counts, the
three-way time join) run as native streaming operators.  Answers that depend
on ``seq`` order are folds over a log's lines in Spark's keyed state
(:mod:`logloom.streaming.keyed`), which takes lines in any order of arrival.
"""
