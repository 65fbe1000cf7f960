"""Selection of documents like a target sample, by importance resampling.

Two generative models over hashed words and word pairs are counted: one over the target sample,
one over the whole raw corpus.  A document's log weight is the log ratio of its chances under
the two.  Documents are drawn without return in proportion to their weights: each gets its log
weight plus Gumbel noise as its key, and the largest keys are taken.

Sums over long texts hide a few words that no target document would use, such as insults.  Where labelled
rejects are given, words that they use and targets hardly ever do are therefore weighed on
their own, and no other part of a text makes up for them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logloom.sources.sinks import stage

#: Words and runs of other signs are the units of the models; case is kept.
UNIT = regex.compile(r"\w+|[^\w\s]+")
#: Hash buckets of a model, and counts added for each bucket to smooth it: evenly to the raw model, by the raw chances to the target model.
BUCKETS, ADDED = 1 << 14, 1.0
#: How many targets should hold a word that they avoid at least, and how much rarer it is.
EXPECTED, RARER = 8.0, 100.0
#: Targets that are taken to hold a word besides those that do, which bounds what one word can say.
UNSEEN = 0.1
#: Labelled documents that make up the target sample at most, and the rejects; more don't change the models much.
TARGET_ROWS = 20_000
#: Units hashed at a time, which bounds the memory of a very long text.
CHUNK = 200_000


class UnitHashes(dict):
    """The 64-bit hash of each unit; forgets all when full."""

    def __missing__(self, unit: str) -> int:
        if len(self) > 300_000:
            self.clear()
        value = xxhash.xxh3_64_intdigest(unit)
        if len(unit) < 64:
            self[unit] = value
        return value


def buckets_of(text: str | None, hashes: UnitHashes) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The buckets of all units and neighbouring pairs of a text, and the hashes of its units, in parts."""
    units = UNIT.findall(text or "")
    for at in range(0, len(units), CHUNK):
        part = units[at : at + CHUNK + 1]
        whole = np.fromiter(map(hashes.__getitem__, part), np.uint64, len(part))
        h = whole >> np.uint64(32)
        pairs = (h[:-1] * np.uint64(0x9E3779B97F4A7C15) + h[1:]) * np.uint64(0xC2B2AE3D27D4EB4F) >> np.uint64(40)
        yield (np.concatenate([h[:CHUNK], pairs]) % np.uint64(BUCKETS)).astype(np.int64), whole[:CHUNK].view(np.int64)


def sample_of(ids: DataFrame, id_column: str) -> DataFrame:
    """At most ``TARGET_ROWS`` of the ids, picked by hash."""
    return ids.select(F.col(id_column).alias("id")).where("id is not null").distinct().orderBy(F.xxhash64("id"), "id").limit(TARGET_ROWS)


def weigh(docs: DataFrame, target: DataFrame, id_column: str = "doc_id", text_column: str = "text", rejects: DataFrame | None = None) -> DataFrame:
    """Add ``log_weight double`` to ``docs``: the log ratio of a text's chances under the target and the raw model.

    The raw model counts all rows of ``docs``.  ``target`` holds the ids of target documents among them, and
    ``rejects`` those of documents that are none; at most ``TARGET_ROWS`` of each are used.  A text with words that
    targets avoid weighs less than 0.  Empty and null texts weigh 0, as everything does without targets.
    """
    chosen = sample_of(target, id_column).withColumn("hit", F.lit(1))
    if rejects is not None:
        chosen = chosen.union(sample_of(rejects, id_column).withColumn("hit", F.lit(2))).groupBy("id").agg(F.max("hit").alias("hit"))
    marked = docs.select(F.col(text_column).alias("text"), F.col(id_column).alias("id")).join(F.broadcast(chosen), "id", "left")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, counts = UnitHashes(), np.zeros((2, BUCKETS), np.int64)  # units of all and of target documents
        for batch in batches:
            for text, hit in zip(batch.column(0), batch.column(1).to_pylist(), strict=True):
                for buckets, _ in buckets_of(text.as_py(), hashes):
                    got = np.bincount(buckets, minlength=BUCKETS)
                    counts[0] += got
                    counts[1] += got * (hit == 1)
        used = np.nonzero(counts.any(axis=0))[0]
        yield pa.RecordBatch.from_arrays([pa.array(used), *map(pa.array, counts[:, used])], ["bucket", "a", "b"])

    counted = marked.select("text", "hit").mapInArrow(count, "bucket bigint, a bigint, b bigint")
    rows = counted.groupBy("bucket").agg(F.sum("a").alias("a"), F.sum("b").alias("b")).toArrow()  # one for each bucket
    model = np.zeros((2, BUCKETS))
    model[:, rows.column(0).to_numpy()] = np.stack([rows.column(i).to_numpy() for i in (1, 2)])
    added = ADDED * BUCKETS
    raw = (model[0] + ADDED) / (model[0].sum() + added)
    ratio = np.log((model[1] + added * raw) / (model[1].sum() + added) / raw)  # few targets leave the raw chances as they are
    avoided = avoided_words(marked.where("hit is not null").select("text", "hit")) if rejects is not None else (np.zeros(0, np.int64), np.zeros(0))
    return docs.withColumn("log_weight", log_ratio(docs, ratio, avoided, text_column))


def avoided_words(labelled: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of words that targets avoid, ascending, and their log ratios.

    ``labelled(text, hit)`` holds targets (``hit`` 1) and rejects (2).  Each word is counted on its own, by how many
    of them hold it; only words that are avoided reach the driver.
    """

    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = UnitHashes()
        for batch in batches:
            for text, hit in zip(batch.column(0), batch.column(1).to_pylist(), strict=True):
                held = np.unique(np.concatenate([np.zeros(0, np.int64), *(part for _, part in buckets_of(text.as_py(), hashes))]))
                yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(np.full(len(held), hit == 1))], ["word", "target"])

    targets, everyone = labelled.agg(F.count_if(F.col("hit") == 1), F.count("*")).first()
    holding = labelled.mapInArrow(words, "word bigint, target boolean").groupBy("word").agg(F.count_if("target").alias("targets"), F.count("*").alias("n"))
    expected = F.col("n") * (targets / max(1, everyone))
    avoided = holding.select("word", "targets", expected.alias("expected")).where((F.col("expected") >= EXPECTED) & (F.col("targets") * RARER <= F.col("expected")))
    rows = avoided.select("word", F.log((F.col("targets") + UNSEEN) / F.col("expected")).alias("ratio")).orderBy("word").toArrow()
    return rows.column(0).to_numpy(), rows.column(1).to_numpy()


def log_ratio(docs: DataFrame, ratio: np.ndarray, avoided: tuple[np.ndarray, np.ndarray], text_column: str) -> Column:
    # Most words are told from the avoided ones by their first 16 bits.
    names, weights = avoided
    starts = np.zeros(1 << 16, bool)
    starts[names.view(np.uint64) >> np.uint64(48)] = True
    shared = docs.sparkSession.sparkContext.broadcast((ratio, names, weights, starts, UnitHashes()))

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        ratio, names, weights, starts, hashes = shared.value
        out = []
        for text in texts:
            whole = against = 0.0
            for buckets, words in buckets_of(text.as_py(), hashes):
                whole += float(ratio[buckets].sum())
                likely = words[starts[words.view(np.uint64) >> np.uint64(48)]]
                if len(likely):
                    at = np.searchsorted(names, likely).clip(max=len(names) - 1)
                    against += float(weights[at][names[at] == likely].sum())
            out.append(min(whole, 0.0) + against if against else whole)
        return pa.array(out, pa.float64())

    return score(F.col(text_column))


def sampling_keys(weighed: DataFrame, id_column: str = "doc_id", seed: int = 0) -> DataFrame:
    """Add ``sampling_key double`` (replacing one of that name): the log weight plus Gumbel noise from a hash of the id.

    All columns of ``weighed`` are written once on the way; leave out what isn't needed.
    """
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), id_column), 11) + 0.5) / float(1 << 53)
    return stage(weighed.withColumn("sampling_key", F.col("log_weight") - F.log(-F.log(uniform))), "sampling_keys")


def share_like(weighed: DataFrame, target: DataFrame, id_column: str = "doc_id", missed: float = 0.001) -> float:
    """The share of rows that weigh as much as all but the share ``missed`` of the target documents; 1 without targets."""
    cut = weighed.join(target.select(id_column).distinct(), id_column, "left_semi").agg(F.percentile_approx("log_weight", missed, 100_000)).first()[0]
    return 1.0 if cut is None else weighed.agg(F.avg((F.col("log_weight") >= cut).cast("double"))).first()[0]


def draw(keyed: DataFrame, share: float) -> DataFrame:
    """The ``share`` of the rows with the largest ``sampling_key``; rows that tie with the last one, such as repeated rows, are all drawn."""
    wanted = round(keyed.count() * min(1.0, share))
    return keyed.where(F.col("sampling_key") >= nth_largest(keyed, "sampling_key", wanted)) if wanted else keyed.limit(0)


def resample(weighed: DataFrame, share: float, id_column: str = "doc_id", seed: int = 0) -> DataFrame:
    """Draw the ``share`` of the rows without return, in proportion to the exponent of ``log_weight``."""
    return draw(sampling_keys(weighed, id_column, seed), share)


def nth_largest(df: DataFrame, column: str, n: int, bins: int = 1000) -> float:
    """The ``n``-th largest value of a column, by counts in ever finer bins; the driver sees ``bins`` counts at a time."""
    low, high = df.agg(F.min(column), F.max(column)).first()
    above = 0
    while low < high:
        width = (high - low) / bins
        place = F.least(F.floor((F.col(column) - low) / width), F.lit(bins - 1)).alias("bin")
        found = df.where(F.col(column).between(low, high)).groupBy(place).agg(F.count("*"), F.min(column), F.max(column)).collect()
        for _, count, least, most in sorted(found, reverse=True):
            if above + count >= n:
                break
            above += count
        if above + count == n:
            return least
        low, high = least, most
    return low
