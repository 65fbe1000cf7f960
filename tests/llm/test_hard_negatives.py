"""Hard negatives against a search of all rows."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from logloom.llm import hard_negatives


def plain_search(rows, is_anchor):
    """The expected rows, by scoring every pair with Python's integers."""
    ids = {i for i, _, _ in rows}
    good = {i: (label, [int(np.floor(256.0 * x)) for x in v]) for i, label, v in rows
            if i is not None and label is not None and v is not None and all(x is not None and np.isfinite(x) for x in v)}
    assert len(ids) >= len(good)
    out = set()
    for a, (label, vector) in good.items():
        if not is_anchor(a):
            continue
        scored = sorted((-sum(x * y for x, y in zip(vector, other)), i, l) for i, (l, other) in good.items() if i != a)
        for s, positive, _ in [x for x in scored if x[2] == label][:5]:
            fitting = [(-t, i) for t, i, l in scored if l != label and 30 * -s <= 100 * -t <= 90 * -s][:10]
            out |= {(a, positive, rank, i, -s, t) for rank, (t, i) in enumerate(fitting, 1)}
    return out


@pytest.mark.parametrize("anchors, window", [(8192, 256), (7, 5)])
def test_negatives_equal_a_search_of_all_pairs(spark, monkeypatch, anchors, window):
    monkeypatch.setattr(hard_negatives, "ANCHORS", anchors)
    monkeypatch.setattr(hard_negatives, "WINDOW", window)
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(6, 12))
    rows = [(i, int(rng.integers(4)), (centres[i % 6] + rng.normal(size=12) * (i % 5) / 4).tolist()) for i in range(300)]
    rows += [(300 + i, i % 4, rows[7][2]) for i in range(40)]  # equal vectors: ties go by id
    odd = [None, [], [0.0] * 12, [float("nan")] * 12, [None] * 12, [float("inf")] * 12, [1.0] * 5, [3e6] * 12]
    rows += [(400 + i, 1, v) for i, v in enumerate(odd)] + [(500, None, [1.0] * 12), (None, 1, [1.0] * 12)]
    df = spark.createDataFrame(rows, "vec_id long, label int, embedding array<double>").withColumn("score", F.lit("x"))
    found = hard_negatives.mine_hard_negatives(df.union(df.limit(20)), anchor=F.col("vec_id") % 10 == 0)
    assert {tuple(r) for r in found.collect()} == plain_search(rows, lambda i: i % 10 == 0)


def test_no_vectors(spark):
    none = spark.createDataFrame([], "vec_id long, label int, embedding array<double>")
    assert hard_negatives.mine_hard_negatives(none, anchor=F.lit(True)).count() == 0
    assert hard_negatives.mine_hard_negatives(spark.createDataFrame([(1, 2, [1.0])], none.schema), anchor=F.lit(True)).count() == 0


def test_bounds_hold_for_every_pair():
    rng = np.random.default_rng(1)
    vectors = np.floor(256 * rng.normal(size=(400, 8)) * rng.random((400, 1))).astype(np.int64)
    references = hard_negatives.choose_references(vectors[:50].astype(float), 5)
    angles = np.arccos(np.clip(hard_negatives.unit(vectors.astype(float)) @ references.T, -1, 1))
    norms, scores = np.linalg.norm(vectors, axis=1), vectors @ vectors.T
    order = np.argsort(angles[:, 0])
    for window in np.array_split(order, 80):
        low, high = hard_negatives.score_bounds(norms, angles, norms[window], angles[window])
        assert (scores[:, window] >= low[:, None]).all() and (scores[:, window] <= high[:, None]).all()
    assert (high < norms * norms[window].max() * 0.9).any()  # the bounds do rule something out
