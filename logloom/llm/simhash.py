"""Near-duplicate documents by SimHash fingerprints.

A fingerprint bit is set if it is set in over half of the document's shingle
hashes, so texts that share most shingles differ in few bits.  Pairs within a bit
distance are found with the pigeonring principle: cut 64 bits into ``max_bits + 1``
segments on a ring.  If two fingerprints differ in at most ``max_bits`` bits, then from
some segment on, every chain of ``l`` consecutive segments differs in less than ``l``
bits.  The first two steps of that chain are the join key (one segment equal, the next
at most one bit apart), the longer chains are checked on the candidates, and the full
distance last.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logloom.llm.components import connected_components
from logloom.sources.sinks import stage

#: The eight bits of each byte value, highest first.
BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.int64)
#: Shingles hashed at a time, which bounds the memory of a very long text.
CHUNK = 100_000


def simhash(text: str | None, shingle_words: int = 3) -> int:
    """The 64-bit fingerprint of a text, as an unsigned number; 0 if it has no words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    total = max(1, len(words) - shingle_words + 1)
    bits = np.zeros((8, 8), np.int64)
    for at in range(0, total, CHUNK):
        part = words[at : at + CHUNK + shingle_words - 1]
        shingles = zip(*(part[k:] for k in range(shingle_words)), strict=False) if len(part) >= shingle_words else [part]
        digests = b"".join(map(xxhash.xxh64_digest, map(b" ".join, shingles), repeat(42)))
        columns = np.frombuffer(digests, np.uint8).reshape(-1, 8) + np.arange(0, 2048, 256)
        bits += np.bincount(columns.ravel(), minlength=2048).reshape(8, 256) @ BYTE_BITS
    return int.from_bytes(np.packbits(bits.ravel() * 2 > total).tobytes(), "big")


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """The SimHash fingerprint of a text column, as a signed 64-bit number."""

    @F.arrow_udf("bigint")
    def of(texts: pa.Array) -> pa.Array:
        values = np.fromiter((simhash(t.as_py(), shingle_words) for t in texts), np.uint64, len(texts))
        return pa.array(values.view(np.int64))

    return of(text)


def segments(count: int) -> list[tuple[int, int]]:
    """Cut 64 bits into ``count`` segments: (lowest bit, width) each."""
    cuts = [64 * k // count for k in range(count + 1)]
    return [(a, b - a) for a, b in zip(cuts, cuts[1:], strict=False)]


def close_pairs(fingerprints: DataFrame, max_bits: int) -> DataFrame:
    """All pairs ``a < b`` of the distinct values ``fp`` that differ in 1 to ``max_bits`` bits; a pair may repeat."""
    ring = segments(max_bits + 1)
    own, near = [], []
    for i, (low, width) in enumerate(ring):
        next_low, next_width = ring[(i + 1) % len(ring)]
        take = lambda fp, lo, w: F.shiftrightunsigned(fp, lo).bitwiseAND(F.lit((1 << w) - 1))
        first, second = take(F.col("fp"), low, width), take(F.col("fp"), next_low, next_width)
        key = lambda s, i=i, first=first: F.struct(F.lit(i).cast("byte").alias("i"), F.xxhash64(first, s).alias("bits"))
        own.append(key(second))
        near += [key(second)] + [key(second.bitwiseXOR(F.lit(1 << bit))) for bit in range(next_width)]
    left = fingerprints.select(F.col("fp").alias("a"), F.explode(F.array(*near)).alias("key")).select("a", "key.*")
    right = fingerprints.select(F.col("fp").alias("b"), F.explode(F.array(*own)).alias("key")).select("b", "key.*")
    differ = F.col("a").bitwiseXOR(F.col("b"))
    chains = F.lit(True)
    for length in range(3, len(ring)):
        masks = [sum(((1 << w) - 1) << lo for lo, w in (ring * 2)[i : i + length]) for i in range(len(ring))]
        signed = [m - (1 << 64) if m >> 63 else m for m in masks]
        mask = F.element_at(F.array(*[F.lit(m).cast("bigint") for m in signed]), F.col("i") + 1)
        chains = chains & (F.bit_count(differ.bitwiseAND(mask)) < length)
    return left.join(right, ["i", "bits"]).where("a < b").where(chains & (F.bit_count(differ) <= max_bits)).select("a", "b")


def near_duplicates(df: DataFrame, id_column: str, text_column: str, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """Group the documents of ``df`` whose fingerprints link at ``max_bits`` or fewer differing bits (at least 1).

    Returns ``<id_column>, fingerprint bigint, component_id bigint``: one row for each row of
    ``df``, with the smallest id that it reaches over links, itself included.  Words are
    split at ASCII white space after lower-casing A-Z.  A text with fewer words than a
    shingle is one shingle; a null text or one without words has fingerprint 0 and links
    like any other.  Ids are whole numbers; rows with a null id link as others do, and a
    group of null ids alone has a null ``component_id``.

    Equal fingerprints collapse to one before the search, so copies cost nothing there,
    and a fingerprint has at most ``C(64, 1) + ... + C(64, max_bits)`` partners.
    """
    prints = df.select(F.col(id_column).cast("bigint").alias("id"), fingerprint(F.col(text_column), shingle_words).alias("fp"))
    prints = stage(prints, "fingerprints")
    distinct = stage(prints.groupBy("fp").agg(F.min("id").alias("first_id")), "distinct_fingerprints")
    members = connected_components(close_pairs(distinct, max_bits)).withColumnRenamed("node", "fp")
    joined = members.join(distinct, "fp")
    firsts = joined.groupBy("component").agg(F.min("first_id").alias("component_id"))
    reached = joined.join(firsts, "component").select("fp", "component_id")
    labels = distinct.join(reached, "fp", "left").select("fp", F.coalesce("component_id", "first_id").alias("component_id"))
    return prints.join(labels, "fp").select(F.col("id").alias(id_column), F.col("fp").alias("fingerprint"), "component_id")
