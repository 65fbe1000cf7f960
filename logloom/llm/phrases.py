"""Phrases whose words stand together more often than chance has it, by vertical partitioning of a suffix tree.

The tree of all word suffixes, cut off at the longest phrase, is never built as a whole:

1. Words are counted, and then pairs of neighbours.  A phrase can be frequent only if its words and pairs are, so suffixes
   start at frequent pairs and end where the next pair isn't frequent.  A bitmap of bounded size holds the hashes of what is
   frequent; a false hit costs time and changes no count.
2. Equal suffixes are added up.  They are the leaves of the tree, each with its total.
3. Leaves are grouped by their first words.  A prefix with more leaves than one group may hold is extended by its next word, until
   every group fits the memory of a task.
4. Each group's subtree is built on its own, and the count of a phrase is the total of the leaves below its node.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from logloom.sources.sinks import stage

#: Bits of a bitmap of frequent words or pairs, and how many one of its rows holds.
BITS, ROW_BITS = 1 << 26, 1 << 15
#: Different strings that a task counts before it hands their totals on.
COUNTED = 500_000
#: Ranges that the hashes of pairs are counted in: so many, and one more for each ``PAIRS`` words.
PARTS, PAIRS = 1024, 4_000_000
#: Leaves of one group.
LEAVES = 200_000
#: Bytes of a text as words and ends of pieces: ASCII capitals become small, a tab becomes a blank, and END parts pieces.
END = b"\xff"
LETTERS = bytes(b + 32 if 65 <= b <= 90 else 255 if b in b".,;:!?\n\x0b\x0c\r" else 32 if b == 9 else b for b in range(256))


def words_of(text: str | None) -> list[bytes]:
    """The words of a text in order, with END between pieces."""
    return (text or "").encode().translate(LETTERS).replace(END, b" \xff ").split()


def bitmap(positions: DataFrame) -> np.ndarray:
    """A bitmap of ``BITS`` bits with those of the column ``at`` set."""
    rows = positions.groupBy(F.floor(F.col("at") / ROW_BITS).alias("row")).agg(F.bitmap_construct_agg(F.col("at") % ROW_BITS).alias("bits"))
    out = np.zeros((BITS // ROW_BITS, ROW_BITS // 8), np.uint8)
    for row, bits in rows.collect():
        out[row] = np.frombuffer(bits, np.uint8)
    return out.reshape(-1)


def is_set(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether the bit of each hash is set; hash 0 stands for nothing."""
    at = hashes % np.uint64(8 * len(bits))
    return (bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1).astype(bool) & (hashes != 0)


class FrequentWords(dict):
    """The hashes of a language's words, 0 for rare ones; remembers words seen before."""

    def __init__(self, lang: str, bits: np.ndarray):
        super().__init__({END: 0})
        self.key, self.bits = lang.encode() + b"\t", bits

    def __missing__(self, word: bytes) -> int:
        found = xxh64_intdigest(self.key + word, 42)
        found *= bool(is_set(self.bits, np.array([found], np.uint64))[0])
        if len(self) >= 2 * COUNTED:
            self.clear()
            self[END] = 0
        self[word] = found
        return found

    def pairs(self, words: list[bytes]) -> np.ndarray:
        """A hash for each pair of neighbours, 0 if one of them is rare."""
        hashes = np.fromiter(map(self.__getitem__, words), np.uint64, len(words))
        a, b = hashes[:-1], hashes[1:]
        mixed = (a * np.uint64(0x9E3779B97F4A7C15) ^ b) * np.uint64(0xD6E8FEB86659FD93)
        return (mixed ^ mixed >> np.uint64(32)) * ((a != 0) & (b != 0))


class Languages(dict):
    """The frequent words of each language."""

    def __init__(self, bits: np.ndarray):
        super().__init__()
        self.bits = bits

    def __missing__(self, lang: str) -> FrequentWords:
        self[lang] = FrequentWords(lang, self.bits)
        return self[lang]

    def __reduce__(self):
        return Languages, (self.bits,)


def frequent_pairs(texts: DataFrame, known: Broadcast, least: int, parts: int) -> DataFrame:
    """``at``, the place in a bitmap of each pair hash that occurs ``least`` times or more.

    Hashes are counted in ``parts`` ranges.  A task sends those of one range together, sorted, which takes a
    few bytes for each.
    """
    width = np.uint64(-(-(1 << 64) // parts))
    bits = BITS
    binary = lambda arrays: pa.array([x.tobytes() for x in arrays], pa.binary())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[np.ndarray] = []

        def rows() -> pa.RecordBatch:
            hashes, counts = np.unique(np.concatenate([np.zeros(0, np.uint64), *waiting]), return_counts=True)
            waiting.clear()
            part, first = np.unique(hashes // width, return_index=True)
            cut = lambda values: binary(np.split(values, first[1:]) if len(first) else [])
            return pa.RecordBatch.from_arrays([pa.array(part.astype(np.int64)), cut(hashes), cut(counts.astype(np.uint32))], ["part", "hashes", "counts"])

        for batch in batches:
            for lang, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                found = known.value[lang].pairs(words_of(text))
                waiting.append(found[found != 0])
            if sum(map(len, waiting)) >= 8 * COUNTED:
                yield rows()
        yield rows()

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, held = None, []

        def frequent() -> pa.RecordBatch:
            hashes, counts = (np.concatenate([np.frombuffer(row[k], kind) for row in held]) for k, kind in ((0, np.uint64), (1, np.uint32)))
            order = hashes.argsort()
            hashes = hashes[order]
            first = np.nonzero(np.diff(hashes, prepend=~hashes[:1]))[0]
            often = hashes[first][np.add.reduceat(counts[order].astype(np.int64), first) >= least]
            return pa.RecordBatch.from_arrays([pa.array((often % np.uint64(bits)).astype(np.int64))], ["at"])

        for batch in batches:
            for part, *row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if part != current and held:
                    yield frequent()
                    held.clear()
                current = part
                held.append(row)
        if held:
            yield frequent()

    counted_ = texts.mapInArrow(count, "part long, hashes binary, counts binary")
    return counted_.repartition("part").sortWithinPartitions("part").mapInArrow(add, "at long")


def counted(docs: DataFrame, strings) -> DataFrame:
    """``lang, phrase, n``: how often ``strings(lang, words)`` yields each string, with totals of parts of the table still apart."""
    most = COUNTED

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, Counter] = {}

        def rows() -> Iterator[pa.RecordBatch]:
            for lang, counts in totals.items():
                columns = [pa.array([lang] * len(counts), pa.string()), pa.array(list(counts), pa.binary()).cast(pa.string()), pa.array(list(counts.values()), pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, ["lang", "phrase", "n"])
            totals.clear()

        for batch in batches:
            for lang, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                totals.setdefault(lang, Counter()).update(strings(lang, words_of(text)))
                if sum(map(len, totals.values())) >= most:
                    yield from rows()
        yield from rows()

    return docs.mapInArrow(count, "lang string, phrase string, n long")


def frequent_only(counts: DataFrame, least: int) -> DataFrame:
    return counts.groupBy("lang", "phrase").agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def suffixes(words: list[bytes], pairs: np.ndarray, longest: int) -> Iterator[bytes]:
    """From each frequent pair on, the words up to ``longest`` or the first pair that isn't frequent."""
    starts, stops = np.nonzero(pairs)[0], np.nonzero(~np.append(pairs, False))[0]
    ends = np.minimum(stops[np.searchsorted(stops, starts)] + 1, starts + longest)
    return (b" ".join(words[i:end]) for i, end in zip(starts.tolist(), ends.tolist(), strict=True))


def first_words(phrase: Column, count: int | Column) -> Column:
    """The first ``count`` words, or the last ones if it is negative."""
    return F.call_function("substring_index", phrase, F.lit(" "), F.lit(count))


def grouped_by_prefix(leaves: DataFrame, longest: int) -> DataFrame:
    """Add ``depth``, the number of first words that name a leaf's group; no group has more than ``LEAVES`` leaves.

    Few prefixes are too large, at most one for each ``LEAVES`` leaves.
    """
    leaves = leaves.withColumn("depth", F.lit(1))
    for depth in range(1, longest):
        prefix = first_words(F.col("phrase"), depth)
        large = leaves.where(F.col("depth") == depth).groupBy("lang", prefix.alias("prefix")).count().where(F.col("count") > LEAVES)
        large = stage(large.select(F.col("lang").alias("_lang"), "prefix"), "large_prefixes")
        if large.isEmpty():
            break
        deeper = leaves.join(large, (F.col("lang") == F.col("_lang")) & (prefix == F.col("prefix")) & (F.col("depth") == depth), "left")
        leaves = deeper.withColumn("depth", F.col("depth") + F.col("prefix").isNotNull().cast("int")).drop("_lang", "prefix")
    return leaves


def node_totals(leaves: DataFrame, longest: int, least: int) -> DataFrame:
    """``lang, phrase, n`` for phrases of two words or more: totals of the leaves below each node of the groups' subtrees.

    A node above the prefix of its group has parts of its total in several groups.  All others are whole, and
    left out if they are below ``least``.
    """

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, tree, found = None, Counter(), []

        def finish() -> None:
            if tree:
                lang, _, depth = current
                found.extend((lang, p, n) for p, n in tree.items() if n >= least or p.count(" ") + 1 < depth)
                tree.clear()

        def rows() -> pa.RecordBatch:
            columns = [pa.array(c, kind) for c, kind in zip(zip(*found, strict=True), (pa.string(), pa.string(), pa.int64()), strict=True)]
            found.clear()
            return pa.RecordBatch.from_arrays(columns, ["lang", "phrase", "n"])

        for batch in batches:
            for lang, prefix, depth, phrase, n in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if (lang, prefix, depth) != current:
                    finish()
                    current = lang, prefix, depth
                at = phrase.find(" ")
                while (at := phrase.find(" ", at + 1)) >= 0:
                    tree[phrase[:at]] += n
                tree[phrase] += n
            if found:
                yield rows()
        finish()
        if found:
            yield rows()

    placed = grouped_by_prefix(leaves, longest).withColumn("prefix", first_words(F.col("phrase"), F.col("depth")))
    groups = placed.select("lang", "prefix", "depth", "phrase", "n").repartition("lang", "prefix").sortWithinPartitions("lang", "prefix", "depth")
    return groups.mapInArrow(build, "lang string, phrase string, n long")


def find_phrases(
    docs: DataFrame, text_column: str = "text", lang_column: str = "lang", longest: int = 5, least: int = 100, top: int = 2000
) -> DataFrame:
    """The ``top`` phrases of two to ``longest`` words for each language, by how much their parts attract each other.

    Texts are cut at ``. , ; : ! ?`` and line ends into pieces, and these at blanks and tabs into words; ASCII capitals count as
    small letters.  ``n`` is the number of all words of a language and ``a`` that of a phrase's occurrences, at least ``least``.
    Of all cuts of a phrase in two parts that occur ``l`` and ``r`` times, the one with the least ``score = floor(1000 * a * n / (l * r))``
    counts, the first on ties.  Phrases that occur only inside one longer phrase are left out.

    Returns ``lang, rank int`` (from 1), ``phrase, a, l, r, n, score``, ranked by score, then ``a``, then phrase.  Counts are
    exact.  A null language is called ``und``; null and empty texts have no words.
    """
    texts = docs.select(F.coalesce(F.col(lang_column), F.lit("und")).alias("lang"), F.col(text_column).alias("text"))
    context = docs.sparkSession.sparkContext
    key = F.xxhash64(F.concat("lang", F.lit("\t"), "phrase"))

    words = stage(counted(texts, lambda _, words: (w for w in words if w != END)).groupBy("lang", "phrase").agg(F.sum("n").alias("n")), "word_counts")
    sizes = words.groupBy("lang").agg(F.sum("n").alias("n"))
    frequent_words = words.where(F.col("n") >= least)
    known: Broadcast = context.broadcast(Languages(bitmap(frequent_words.select(F.pmod(key, F.lit(BITS)).alias("at")))))
    parts = PARTS + sum(r.n for r in sizes.select(F.sum("n").alias("n")).collect() if r.n) // PAIRS
    pairs: Broadcast = context.broadcast(bitmap(frequent_pairs(texts, known, least, parts)))
    endings = counted(texts, lambda lang, words: suffixes(words, is_set(pairs.value, known.value[lang].pairs(words)), longest))
    leaves = stage(endings.groupBy("lang", "phrase").agg(F.sum("n").alias("n")), "phrase_leaves")
    phrases = stage(frequent_only(node_totals(leaves, longest, least), least), "frequent_phrases")

    counts = phrases.union(frequent_words)
    spaces = F.size(F.split("phrase", " ")) - 1
    halves = phrases.select("lang", "phrase", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), spaces)).alias("k"), spaces.alias("spaces"))
    halves = halves.select(
        "lang", "phrase", "a", "k", first_words(F.col("phrase"), F.col("k")).alias("left"), first_words(F.col("phrase"), F.col("k") - F.col("spaces") - 1).alias("right")
    )
    part = lambda side, count: counts.select("lang", F.col("phrase").alias(side), F.col("n").alias(count))
    scored = halves.join(part("left", "l"), ["lang", "left"]).join(part("right", "r"), ["lang", "right"]).join(F.broadcast(sizes), "lang")
    wide = lambda c: F.col(c).cast("decimal(19,0)")
    thousand = (F.col("a").cast("decimal(15,0)") * F.lit(1000).cast("decimal(4,0)")).cast("decimal(19,0)")
    scored = scored.withColumn("product", thousand * wide("n")).withColumn("expected", wide("l") * wide("r")).withColumn("score", F.expr("product div expected"))
    best = scored.groupBy("lang", "phrase").agg(F.min(F.struct("score", "k", "a", "l", "r", "n")).alias("best")).select("lang", "phrase", "best.*")

    # A phrase that stands in a longer one each time does so in one that is longer by a word.
    shorter = F.array(first_words(F.col("phrase"), spaces), first_words(F.col("phrase"), -spaces))
    covered = phrases.where(spaces > 1).select("lang", F.explode(shorter).alias("phrase"), "n").groupBy("lang", "phrase").agg(F.max("n").alias("longer"))
    left = best.join(covered, ["lang", "phrase"], "left").where("longer is null or longer < a")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = left.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
