"""Hard negatives for contrastive training, by angular triangle filtering.

Components become integers, so scores (inner products) are exact.  Each vector is stored with its norm and its
angles to a few reference directions.  The angle between two vectors lies between the difference and the sum
of their angles to any reference; the cosines of these limits times both norms, widened by the error of rounding,
bound their score.  Rows are read in windows of vectors that lie close together.  A window is
scored only for the anchors whose wanted range of scores its bounds overlap.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logloom.sources.sinks import stage

#: Reference directions, and the rows that they are chosen from.  They decide on speed only.
REFERENCES, SAMPLE = 16, 512
#: Anchors held by a task, parts that the rows are dealt into for each such block, and rows in a window.
ANCHORS, PARTS, WINDOW = 8192, 16, 256
LOWEST, HIGHEST = np.iinfo(np.int64).min, np.iinfo(np.int64).max


def unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-300)


def choose_references(rows: np.ndarray, count: int = REFERENCES) -> np.ndarray:
    """Unit vectors of a sample, each as far as possible from those before it."""
    rows = unit(rows[np.abs(rows).max(axis=1, initial=0) > 0])
    chosen, nearest = rows[:1], rows @ rows[:1].T
    while 0 < len(chosen) < min(count, len(rows)):
        new = rows[nearest.max(axis=1).argmin()][None]
        chosen, nearest = np.vstack([chosen, new]), np.hstack([nearest, rows @ new.T])
    return chosen


def score_bounds(norms: np.ndarray, angles: np.ndarray, window_norms: np.ndarray, window_angles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The least and largest score that each anchor may have with a row of a window."""
    near, far = window_angles.min(axis=0), window_angles.max(axis=0)
    apart = np.maximum(np.maximum(near - angles, angles - far), 0).max(axis=1, initial=0)
    together = np.minimum(np.minimum(angles + far, 2 * np.pi - angles - near), np.pi).min(axis=1, initial=np.pi)
    high, low = np.cos(apart), np.cos(together)
    least, most = window_norms.min(), window_norms.max()
    slack = 1e-7 * norms * most + 1
    return norms * np.minimum(low * least, low * most) - slack, norms * np.maximum(high * least, high * most) + slack


def exact_scores(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of integer vectors; in floating point where that is exact too, as it is faster."""
    largest = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1]
    return (a.astype(float) @ b.T.astype(float)).astype(np.int64) if largest < 2**53 else a @ b.T


class BestRows:
    """For each anchor and each of its ranges of scores, the ``k`` best rows seen so far."""

    def __init__(self, anchors: dict[str, np.ndarray], lows: np.ndarray, highs: np.ndarray, k: int, same_label: bool, window: int):
        self.window = window
        self.anchors, self.lows, self.highs, self.k, self.same = anchors, lows, highs, k, same_label
        self.scores = np.full((*lows.shape, k), LOWEST)
        self.ids = np.full((*lows.shape, k), HIGHEST)
        self.found = np.zeros(lows.shape, np.int64)

    def offer(self, rows: dict[str, np.ndarray]) -> None:
        for at in range(0, len(rows["id"]), self.window):
            self.offer_window({name: column[at : at + self.window] for name, column in rows.items()})

    def offer_window(self, rows: dict[str, np.ndarray]) -> None:
        low, high = score_bounds(self.anchors["norm"], self.anchors["angles"], rows["norm"], rows["angles"])
        needed = np.maximum(self.lows, self.scores[:, :, -1])
        near = np.nonzero(((high[:, None] >= needed) & (low[:, None] <= self.highs) & (self.lows <= self.highs)).any(axis=1))[0]
        if not len(near):
            return
        scores = exact_scores(self.anchors["vector"][near], rows["vector"])
        allowed = (self.anchors["label"][near, None] == rows["label"]) == self.same
        allowed &= self.anchors["id"][near, None] != rows["id"]
        for r in range(self.lows.shape[1]):
            fits = allowed & (scores >= needed[near, r, None]) & (scores <= self.highs[near, r, None])
            if fits.shape[1] > self.k and fits.sum() > 4 * self.k * len(near):
                fits &= scores >= np.partition(np.where(fits, scores, LOWEST), -self.k, axis=1)[:, -self.k, None]
            a, row = np.nonzero(fits)
            if len(a):
                self.merge(r, near[a], scores[a, row], rows["id"][row])

    def merge(self, r: int, anchors: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        touched = np.unique(anchors)
        held = np.arange(self.k) < self.found[touched, r, None]
        anchors = np.concatenate([np.repeat(touched, held.sum(axis=1)), anchors])
        scores, ids = np.concatenate([self.scores[touched, r][held], scores]), np.concatenate([self.ids[touched, r][held], ids])
        order = np.lexsort((ids, ~scores, anchors))  # ~ turns the order round and can't overflow
        anchors, scores, ids = anchors[order], scores[order], ids[order]
        place = np.arange(len(anchors)) - np.searchsorted(anchors, anchors)
        best = place < self.k
        self.scores[anchors[best], r, place[best]], self.ids[anchors[best], r, place[best]] = scores[best], ids[best]
        self.found[touched, r] = np.minimum(np.bincount(anchors)[touched], self.k)

    def result(self) -> pa.RecordBatch:
        a, r, place = np.nonzero(np.arange(self.k) < self.found[:, :, None])
        return pa.RecordBatch.from_arrays(
            [pa.array(self.anchors["id"][a]), pa.array(r.astype(np.int32)), pa.array(self.scores[a, r, place]), pa.array(self.ids[a, r, place])],
            ["anchor", "range", "score", "id"],
        )


def arrays_of(batch: pa.RecordBatch) -> dict[str, np.ndarray]:
    """The id, label, norm, angles and vector columns of a batch as arrays."""
    n = batch.num_rows
    table = lambda name, dtype: np.frombuffer(b"".join(batch.column(name).to_pylist()), dtype).reshape(n, -1)
    plain = {name: batch.column(name).to_numpy(zero_copy_only=False) for name in ("id", "label", "norm")}
    return plain | {"angles": table("angles", "<f8"), "vector": table("vector", "<i8")}


def measured(vectors: DataFrame, scale: int) -> DataFrame:
    """Integer vectors with their norms and their angles to references, as ``id, label, anchor, vector, norm, angles, near``."""
    dims = vectors.agg(F.max(F.size("vector"))).first()[0] or 0
    sampled = vectors.orderBy(F.xxhash64("id")).limit(SAMPLE).select("vector").collect()

    def whole(lists: list) -> np.ndarray:
        out = np.zeros((len(lists), dims))
        for i, v in enumerate(lists):
            out[i, : len(v)] = v
        return np.clip(np.floor(scale * out), -(2.0**62), 2.0**62).astype("<i8")

    references = choose_references(whole([r.vector for r in sampled]).astype(float))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vector = whole(batch.column("vector").to_pylist())
            norm = np.linalg.norm(vector.astype(float), axis=1)
            cosines = unit(vector.astype(float)) @ references.T if len(references) else np.zeros((len(vector), 0))
            angles = np.arccos(np.clip(cosines, -1, 1)).astype("<f8")
            near = angles.argmin(axis=1) + angles.min(axis=1) / 4 if len(references) else norm  # by reference, then by angle
            rows = lambda table: pa.array([r.tobytes() for r in table], pa.binary())
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("id", "label", "anchor")), rows(vector), pa.array(norm), rows(angles), pa.array(near)],
                ["id", "label", "anchor", "vector", "norm", "angles", "near"],
            )

    return stage(vectors.mapInArrow(measure, "id long, label long, anchor boolean, vector binary, norm double, angles binary, near double"), "measured_vectors")


def best_rows(anchors: DataFrame, rows: DataFrame, blocks: int, k: int, same_label: bool, low: int, high: int) -> DataFrame:
    """The ``k`` best rows for each anchor and range: ``anchor, range, best array<struct<score, id>>``, best first.

    An anchor has one range for each entry of ``goals``: from ``low`` to ``high`` per cent of it, or all scores if that is null.
    """
    columns = ["id", "label", "norm", "angles", "vector", "goals", "near"]
    block = F.pmod(F.xxhash64("id"), F.lit(blocks)) * PARTS
    all_parts, all_blocks = F.sequence(F.lit(0), F.lit(PARTS - 1)), F.sequence(F.lit(0), F.lit(blocks - 1))
    asked = anchors.select(*columns, F.lit(0).alias("kind"), F.explode(F.transform(all_parts, lambda p: block + p)).alias("block"))
    part = F.pmod(F.xxhash64("id", F.lit(1)), F.lit(PARTS))
    searched = rows.withColumn("goals", F.lit(None).cast("array<bigint>")).select(
        *columns, F.lit(1).alias("kind"), F.explode(F.transform(all_blocks, lambda b: b * PARTS + part)).alias("block")
    )

    window = WINDOW

    def start(batches: list[pa.RecordBatch]) -> BestRows:
        held = arrays_of(pa.Table.from_batches(batches).combine_chunks().to_batches()[0])
        goals = [g for batch in batches for g in batch.column("goals").to_pylist()]
        lows, highs = np.ones((2, len(goals), max(map(len, goals))), np.int64) * np.array([1, 0])[:, None, None]  # no score fits
        for i, goal in enumerate(goals):
            for r, score in enumerate(goal):
                lows[i, r], highs[i, r] = (LOWEST, HIGHEST) if score is None else (-(-low * score // 100), high * score // 100)
        return BestRows(held, lows, highs, k, same_label, window)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, waiting, best = None, [], None
        for batch in batches:
            blocks_, kinds = batch.column("block").to_numpy(), batch.column("kind").to_numpy()
            ends = [*(np.nonzero((np.diff(blocks_) != 0) | (np.diff(kinds) != 0))[0] + 1), batch.num_rows]
            for begin, end in zip([0, *ends], ends, strict=False):
                if end == begin:
                    continue
                piece = batch.slice(begin, end - begin)
                if blocks_[begin] != current:
                    if best:
                        yield best.result()
                    current, waiting, best = blocks_[begin], [], None
                if kinds[begin] == 0:
                    waiting.append(piece)
                elif waiting:
                    best = best or start(waiting)
                    best.offer(arrays_of(piece))
        if best:
            yield best.result()

    dealt = asked.union(searched).repartition("block").sortWithinPartitions("block", "kind", "near")
    found = dealt.mapInArrow(search, "anchor long, range int, score long, id long")
    # At most k rows come from each part.
    ranked = F.array_sort(F.collect_list(F.struct(F.expr("~score").alias("order"), "id", "score")))
    return found.groupBy("anchor", "range").agg(F.slice(ranked, 1, k).alias("best"))


def mine_hard_negatives(
    df: DataFrame, anchor: Column, id_column: str = "vec_id", vector_column: str = "embedding", label_column: str = "label",
    positives: int = 5, negatives: int = 10, low: int = 30, high: int = 90, scale: int = 256,
) -> DataFrame:
    """For each anchor and each of its best positives, the best rows of other labels that score ``low`` to ``high`` per cent of the positive.

    A component ``x`` counts as ``floor(scale * x)``; a score is the inner product, which must fit 64 bits.  Rows for
    which the condition ``anchor`` holds are searched against all rows.  An anchor's positives are the ``positives``
    best other rows with its label, and at most ``negatives`` rows are returned for each.  Higher scores come first, ties by smaller id.
    Returns ``anchor_id, positive_id, rank int`` (from 1), ``negative_id, positive_score, negative_score``.

    Rows with a null id, label or vector, or a null or non-finite component, take no part.  Rows with equal ids count
    once.  Shorter vectors count as if filled with zeros.  Labels are integers.

    Anchors are dealt into blocks of bounded size and rows into parts; each task streams one part past one block.
    """
    whole = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vectors = df.select(
        F.col(id_column).cast("bigint").alias("id"), F.col(label_column).cast("bigint").alias("label"),
        F.coalesce(anchor, F.lit(False)).alias("anchor"), F.col(vector_column).cast("array<double>").alias("vector"),
    )
    usable = vectors.where(F.col("id").isNotNull() & F.col("label").isNotNull() & F.coalesce(whole, F.lit(False)))
    rows = measured(usable.dropDuplicates(["id"]), scale)
    anchors = rows.where("anchor").drop("anchor")
    blocks, rows = -(-max(1, anchors.count()) // ANCHORS), rows.drop("anchor")

    any_score = F.array(F.lit(None).cast("bigint"))
    near = stage(best_rows(anchors.withColumn("goals", any_score), rows, blocks, positives, True, low, high), "best_positives")
    asking = anchors.join(near.select(F.col("anchor").alias("id"), F.col("best.score").alias("goals")), "id")
    far = best_rows(asking, rows, blocks, negatives, False, low, high)
    pairs = far.join(near.select("anchor", F.col("best").alias("positives")), "anchor")
    each = pairs.select("anchor", F.get("positives", "range").alias("positive"), F.posexplode("best").alias("at", "negative"))
    return each.select(
        F.col("anchor").alias("anchor_id"), F.col("positive.id").alias("positive_id"), (F.col("at") + 1).alias("rank"),
        F.col("negative.id").alias("negative_id"), F.col("positive.score").alias("positive_score"), F.col("negative.score").alias("negative_score"),
    )
