"""Near-duplicate vectors by spherical-cap filters.

A filter is a direction; a vector belongs to all filters whose direction it exceeds in inner
product by a threshold.  Vectors that point nearly the same way share filters, others hardly
ever.  The directions are the words of a random product code: the coordinates are cut into
blocks, each with a small codebook, and a direction is one codeword from each block.  All vectors
are turned by one random rotation first, so that none has its length in a few blocks only.  A vector
finds its filters among millions by combining the best codewords block by block and dropping
every start that can't reach the threshold any more.  Several codes are searched, each with a rotation of its own: a
pair that shares no filter of one code does so in another.  Vectors are joined on their filters and verified by cosine.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logloom.llm.components import connected_components
from logloom.sources.sinks import stage

#: Independent codes; unrelated vectors that a filter holds on average; filters of one code that a pair at the threshold shares.
CODES, STRANGERS, SHARED = 8, 4.0, 3.0
#: Most codewords in one block's codebook, and members of a filter compared in one piece.
CODEWORDS, PIECE = 1000, 512


def cap_chances(dims: int, cosine: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For heights of a cap: the chance that a random unit vector lies in it, and that a partner at ``cosine`` does too."""
    x = np.linspace(-1, 1, 4001)[1:-1]
    density = (1 - x * x) ** ((dims - 3) / 2)
    density /= density.sum()
    upper = lambda d: np.cumsum(d[::-1])[::-1]
    side = (1 - x * x) ** ((max(dims, 3) - 4) / 2)
    side = upper(side / side.sum())
    heights, alone = x[2000::20], upper(density)[2000::20]
    both = [
        (density[i:] * np.interp((h - cosine * x[i:]) / (math.sqrt(1 - cosine**2) * np.sqrt(1 - x[i:] ** 2)), x, side, left=1, right=0)).sum()
        for i, h in zip(range(2000, len(x), 20), heights, strict=True)
    ]
    return heights, alone, np.array(both)


class ProductCode:
    """The filters for ``count`` vectors of ``dims`` coordinates; the same for the same arguments."""

    def __init__(self, dims: int, count: int, cosine: float, seed: int = 0):
        heights, alone, both = cap_chances(max(dims, 4), cosine)
        at = int(np.argmin(np.abs(np.log(np.maximum(alone, 1e-300)) - math.log(min(0.05, STRANGERS / count)))))
        self.height, filters = heights[at], SHARED / both[at]
        self.blocks = min(dims, max(2, math.ceil(math.log(filters) / math.log(CODEWORDS))))
        rng, self.books = np.random.default_rng([seed, dims]), []
        self.rotation = np.linalg.qr(np.random.default_rng([seed, dims, 1]).normal(size=(dims, dims)))[0]
        for part in np.array_split(np.arange(dims), self.blocks):
            book = rng.normal(size=(math.ceil(filters ** (1 / self.blocks)), len(part)))
            self.books.append((part, (book / np.linalg.norm(book, axis=1, keepdims=True) * math.sqrt(len(part) / dims)).T))

    def filters_of(self, vectors: np.ndarray) -> list[np.ndarray]:
        """The numbers of all filters that each unit vector exceeds, in ascending order."""
        vectors = vectors @ self.rotation
        scores = [vectors[:, part] @ book for part, book in self.books]
        rest = np.cumsum([s.max(axis=1) for s in scores[::-1]], axis=0)[::-1]
        out = []
        for v in range(len(vectors)):
            sums, names = np.zeros(1), np.zeros(1, np.int64)
            for b, score in enumerate(scores):
                bound = self.height - (rest[b + 1][v] if b + 1 < len(scores) else 0)
                useful = np.nonzero(score[v] >= bound - sums.max(initial=-9))[0]
                reached = sums[:, None] + score[v][useful]
                i, j = np.nonzero(reached >= bound)
                sums, names = reached[i, j], names[i] * score.shape[1] + useful[j]
            out.append(np.sort(names))
        return out


class Filters:
    """The filters of all codes together, numbered apart."""

    def __init__(self, dims: int, count: int, cosine: float):
        self.codes = [ProductCode(dims, count, cosine, seed) for seed in range(CODES)]

    def filters_of(self, vectors: np.ndarray) -> list[np.ndarray]:
        """The numbers of all filters that each unit vector exceeds, in ascending order."""
        found = [[(k << 56) + names for names in code.filters_of(vectors)] for k, code in enumerate(self.codes)]
        return [np.concatenate(names) for names in zip(*found, strict=True)]


def packed(rows: np.ndarray) -> list[bytes]:
    """Vectors as bytes, with 32 bits for each component where these hold them exactly, else 64."""
    with np.errstate(over="ignore"):
        short = rows.astype("<f4")
    return [(s if e else r).tobytes() for s, r, e in zip(short, rows.astype("<f8"), (short == rows).all(axis=1), strict=True)]


def unpacked(vectors: list[bytes], dims: int) -> np.ndarray:
    if len({*map(len, vectors)}) == 1:
        return np.frombuffer(b"".join(vectors), f"<f{len(vectors[0]) // dims}").reshape(-1, dims).astype(float)
    return np.array([np.frombuffer(v, f"<f{len(v) // dims}") for v in vectors], float)


def unit_rows(vectors: list | np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Vectors of equal length at length 1 in double precision, and which of them have a direction."""
    rows = vectors if isinstance(vectors, np.ndarray) else np.array([[np.nan if x is None else x for x in v] for v in vectors], float)
    with np.errstate(all="ignore"):
        largest = np.abs(rows).max(axis=1, keepdims=True, initial=0)
        rows = rows / largest  # first, so that squares neither vanish nor overflow
        rows /= np.linalg.norm(rows, axis=1, keepdims=True)
    return rows, np.isfinite(rows).all(axis=1) & np.isfinite(largest[:, 0]) & (largest[:, 0] > 0)


def compare(dims: int, rows: dict[str, list], cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Compare the members of one filter, or of one pair of its pieces.

    Returns how many vectors each member links to, counting a pair only in the first filter that
    its two members share, and the position of the first member that it reaches here.
    """
    unit, _ = unit_rows(unpacked(rows["vector"], dims))
    linked, piece = unit @ unit.T >= cosine, np.array(rows["own"])
    np.fill_diagonal(linked, False)
    if len(set(rows["own"])) > 1 or rows["pair"][0][0] != rows["pair"][0][1]:
        linked &= piece[:, None] != piece[None]
    if not linked.any():
        return np.zeros(len(piece), np.int64), np.arange(len(piece))
    names, column = np.unique(np.frombuffer(b"".join(rows["earlier"]), "<i8"), return_inverse=True)
    has = np.zeros((len(piece), len(names)), np.float32)
    has[np.repeat(np.arange(len(piece)), [len(e) // 8 for e in rows["earlier"]]), column] = 1
    links = (linked & (has @ has.T == 0)) @ np.array(rows["copies"])
    root = np.arange(len(piece))
    while True:
        lower = np.minimum(root, np.where(linked, root[None], len(root)).min(axis=1))
        if (lower == root).all():
            return links, root
        root = lower


def link_vectors(df: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", cosine: float = 0.95) -> DataFrame:
    """Link vectors whose cosine is at least ``cosine`` (above 0, below 1) and group them by reach.

    Returns one row for each row of ``df``: ``<id_column>``, ``n_links bigint`` (other vectors linked
    directly) and ``component_id bigint`` (the smallest id reached over links, itself included).  Cosines are in
    double precision, and no pair below the threshold is linked.  Vectors that are null, empty or zero, or hold null or
    non-finite values, link with nothing, nor do vectors of different lengths with each other.

    Equal vectors collapse to one before the search.  A filter with more than ``PIECE`` members is compared
    piece by piece, each pair of pieces on its own, so no task holds a whole group.  Pairs are counted
    where they are found and never written out.
    """
    vectors = df.select(F.col(id_column).cast("bigint").alias("id"), F.col(vector_column).cast("array<double>").alias("vector"))
    unique = stage(vectors.groupBy("vector").agg(F.min("id").alias("rep"), F.count("*").alias("copies")), "distinct_vectors")
    count = max(1, unique.count())

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes: dict[int, Filters] = {}
        for batch in batches:
            names, short = [np.zeros(0, np.int64)] * batch.num_rows, [b""] * batch.num_rows
            lists = batch.column("vector").to_pylist()
            by_size: dict[int, list[int]] = {}
            for i, v in enumerate(lists):
                if v:
                    by_size.setdefault(len(v), []).append(i)
            for dims, members in by_size.items():
                if dims not in codes:
                    codes[dims] = Filters(dims, count, cosine)
                unit, valid = unit_rows([lists[i] for i in members])
                members = np.array(members)[valid]
                if not len(members):
                    continue
                for i, found, own in zip(members, codes[dims].filters_of(unit[valid]), packed(np.array([lists[i] for i in members], float)), strict=True):
                    names[i], short[i] = found, own
            sizes = pa.array([len(v or []) for v in lists], pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column("rep"), batch.column("copies"), sizes, pa.array(short, pa.binary()), pa.array(names, pa.list_(pa.int64())), pa.array([n.astype("<i8").tobytes() for n in names], pa.binary())],
                ["rep", "copies", "dims", "vector", "filters", "names"],
            )

    schema = "rep bigint, copies bigint, dims int, vector binary, filters array<bigint>, names binary"
    members = stage(unique.mapInArrow(decode, schema).where("size(filters) > 0"), "vector_filters")
    # A row goes to each of its filters with the names of those before, which tell where a pair has met already.
    member = members.select("rep", "copies", "dims", "vector", "names", F.posexplode("filters").alias("at", "filter"))
    member = member.withColumn("earlier", F.expr("substring(names, 1, 8 * at)")).drop("names", "at")
    pieces = member.groupBy("dims", "filter").agg(F.ceil(F.count("*") / PIECE).alias("pieces"), F.count("*").alias("n")).where("n > 1")
    placed = member.join(pieces, ["dims", "filter"]).withColumn("own", F.pmod(F.xxhash64("rep"), F.col("pieces")))
    pair = F.transform(F.sequence(F.lit(0).cast("bigint"), F.col("pieces") - 1), lambda k: F.array(F.least(k, "own"), F.greatest(k, "own")))
    grouped = placed.select("dims", "filter", F.explode(pair).alias("pair"), "own", "rep", "copies", "vector", "earlier")

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for key, rows in groups(batches):
            if len(rows["rep"]) > 1:
                links, root = compare(key[0], rows, cosine)
                reps = np.array(rows["rep"])
                some = (links > 0) | (root != np.arange(len(root)))
                yield pa.RecordBatch.from_arrays([pa.array(reps[some]), pa.array(links[some]), pa.array(reps[root[some]])], ["rep", "links", "reached"])

    keys = ["dims", "filter", "pair"]
    found = stage(grouped.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(link, "rep bigint, links bigint, reached bigint"), "vector_links")
    links = found.groupBy("rep").agg(F.sum("links").alias("links"))
    reach = connected_components(found.select(F.col("rep").alias("a"), F.col("reached").alias("b"))).withColumnRenamed("node", "rep")
    firsts = reach.groupBy("component").agg(F.min("rep").alias("first"))
    labels = unique.join(links, "rep", "left").join(reach.join(firsts, "component").select("rep", "first"), "rep", "left")
    alone = ~directed(F.col("vector"))
    labels = labels.select(
        "vector", F.when(alone, 0).otherwise(F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.when(~alone, F.coalesce("first", "rep")).alias("component_id"),
    )
    joined = vectors.join(labels, vectors["vector"].eqNullSafe(labels["vector"]))
    return joined.select(F.col("id").alias(id_column), "n_links", F.coalesce("component_id", "id").alias("component_id"))


def directed(vector):
    """Whether a vector has a direction: it holds finite values only, not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple, dict[str, list]]]:
    """The rows of each ``(dims, filter, pair)`` in a sorted stream, as lists by column."""
    key, rows = None, {}
    for batch in batches:
        columns = batch.to_pydict()
        keys = list(zip(columns["dims"], columns["filter"], map(tuple, columns["pair"]), strict=True))
        begin = 0
        for end in range(1, len(keys) + 1):
            if end < len(keys) and keys[end] == keys[begin]:
                continue
            part = {c: v[begin:end] for c, v in columns.items()}
            if keys[begin] == key:
                rows = {c: rows[c] + part[c] for c in rows}
            else:
                if key is not None:
                    yield key, rows
                key, rows = keys[begin], part
            begin = end
    if key is not None:
        yield key, rows
