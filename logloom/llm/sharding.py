"""A uniform random shuffle of a table into shards of exact size.

The rows lie in blocks.  How many rows of each block go to each slot range of each
shard is drawn first, as a random matrix with the exact row and column sums
(multivariate hypergeometric).  Each block then permutes its rows and deals them
out by its line of the matrix, and each slot range permutes what it received.  All
orders of the table are equally likely, no shard size is left to chance, and no
task sorts more than one block or one slot range.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Above this population numpy's own hypergeometric sampler refuses to draw.
NUMPY_POPULATION = 10**9


def even_sizes(total: int, parts: int) -> np.ndarray:
    """``total`` cut into ``parts`` whole numbers at most one apart, larger ones first."""
    return total // parts + (np.arange(parts) < total % parts)


def draw_count(rng: np.random.Generator, good: int, bad: int, draws: int) -> int:
    """How many of ``draws`` rows, taken without return, are among the ``good`` ones."""
    if good + bad < NUMPY_POPULATION:
        return int(rng.hypergeometric(good, bad, draws)) if draws else 0
    low, high = max(0, draws - bad), min(good, draws)
    if low == high:
        return low
    mean = draws * good / (good + bad)
    spread = 12 * (mean * bad / (good + bad)) ** 0.5 + 12
    k = np.arange(max(low, int(mean - spread)), min(high, int(mean + spread)) + 1, dtype=float)
    steps = np.log((good - k[:-1]) * (draws - k[:-1]) / ((k[:-1] + 1) * (bad - draws + k[:-1] + 1)))
    logs = np.concatenate([[0.0], np.cumsum(steps)])
    weights = np.cumsum(np.exp(logs - logs.max()))
    return int(k[np.searchsorted(weights, rng.random() * weights[-1])])


def communication_matrix(rows: np.ndarray, columns: np.ndarray, seed: int) -> np.ndarray:
    """A random matrix of counts with row sums ``rows`` and column sums ``columns``, as a uniform shuffle gives."""
    rng, left = np.random.default_rng(seed), columns.astype(np.int64).copy()
    out = np.zeros((len(rows), len(columns)), np.int64)
    for i, n in enumerate(map(int, rows)):
        rest = int(left.sum())
        for j, size in enumerate(map(int, left)):
            if not n:
                break
            rest -= size
            out[i, j] = draw_count(rng, size, rest, n)
            n -= out[i, j]
        left -= out[i]
    return out


def shuffle_into_shards(
    df: DataFrame, key: list[str], shards: int, seed: int = 0, blocks: int = 256, ranges: int = 16
) -> DataFrame:
    """Put every row of ``df`` into one of ``shards`` shards, in uniformly random order.

    Returns the columns of ``df`` with ``shard`` (from 0; sizes at most one apart) and
    ``slot`` (the row's place in its shard, gapless from 0); columns of these names in
    ``df`` are replaced.  ``key`` names the columns that identify a row.  Rows with equal
    or null keys are ordered by their other columns; rows equal in all columns are
    interchangeable and each gets a slot.  The result depends only on the rows and ``seed``.
    An empty table gives an empty result.

    ``blocks`` and ``shards * ranges`` are the numbers of units that are permuted side by
    side; the driver holds their product in counts and nothing else.  Select only the
    columns to be exchanged: each row moves twice.
    """
    row = F.struct("*")
    whole = F.xxhash64(*df.columns)
    name = F.xxhash64(*key)
    dealt = df.select(
        row.alias("row"),
        F.pmod(F.xxhash64(F.lit(seed), name), F.lit(blocks)).cast("int").alias("block"),
        F.xxhash64(F.lit(seed + 1), name, whole).alias("first"),
        F.xxhash64(F.lit(seed + 2), name, whole).alias("second"),
    )
    sizes = np.zeros(blocks, np.int64)
    for block, n in dealt.groupBy("block").count().collect():
        sizes[block] = n
    shard_sizes = even_sizes(int(sizes.sum()), shards)
    cells = np.concatenate([even_sizes(int(n), ranges) for n in shard_sizes])
    begins = np.concatenate([np.cumsum(c) - c for c in cells.reshape(shards, ranges)])
    ends = np.cumsum(communication_matrix(sizes, cells, seed).ravel())
    starts = np.cumsum(sizes) - sizes
    shared = df.sparkSession.sparkContext.broadcast((ends, starts, begins))

    @F.arrow_udf("cell int, begin bigint")
    def cell_of(block: pa.Array, rank: pa.Array) -> pa.Array:
        ends, starts, begins = shared.value
        at = np.searchsorted(ends, starts[block.to_numpy()] + rank.to_numpy(), side="right") % len(begins)
        return pa.StructArray.from_arrays([pa.array(at, pa.int32()), pa.array(begins[at], pa.int64())], ["cell", "begin"])

    in_block = F.row_number().over(Window.partitionBy("block").orderBy("first")) - 1
    in_cell = F.row_number().over(Window.partitionBy("to.cell").orderBy("second")) - 1
    kept = [F.col("row")[c].alias(c) for c in df.columns if c not in ("shard", "slot")]
    return (
        dealt.select("row", "second", "block", in_block.alias("rank"))
        .select("row", "second", cell_of("block", "rank").alias("to"))
        .select("row", "to", in_cell.alias("at"))
        .select(*kept, F.floor(F.col("to.cell") / ranges).cast("int").alias("shard"), (F.col("to.begin") + F.col("at")).alias("slot"))
    )
