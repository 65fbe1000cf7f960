"""Secrets in texts: known forms, and long strings that look random.

Known forms are matched by pattern.  Besides them, every long run of letters and digits is tested for
randomness over the alphabet that it seems to be written in: equal use of the symbols
(chi-squared), runs above and below the middle of the alphabet, and correlation of neighbours.
Strings that fail are names, numbers or words and are cleared.  How small a p-value must be for
that is set over all strings of the corpus together, so that at most the share ``CLEARED_WRONG`` of
the cleared strings is expected to be random (Benjamini-Hochberg); long strings, which give
the tests more power, get a larger share of the error than short ones.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logloom.sources.sinks import stage

#: Known forms in the order in which spans at one place are listed: pattern, group whose length counts, least length.
#: Where the whole match counts, the pattern itself asks for that length, so short runs of a few letters make no rows.
FORMS = {
    "assign": (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    "access": (r"AKIA[A-Z0-9]{12,}", 0, 16),
    "hex": (r"[0-9a-f]{32,}", 0, 32),
}
#: Strings to test for randomness: at least this pattern, with both letters and digits.
CANDIDATE = r"[A-Za-z0-9+/_-]{20,}"
ALPHABETS = {
    r"^[0-9a-f]+$": "0123456789abcdef",
    r"^[0-9a-z]+$": "0123456789abcdefghijklmnopqrstuvwxyz",
    r"^[0-9A-Z]+$": "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    r"": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/-_",
}
CLEARED_WRONG = 0.05
#: P-values are counted in steps of 1/20 of a power of e, down to e^-700.
STEPS, LEAST = 20, 700


def upper_tail(z: Column) -> Column:
    """The chance that a standard normal value exceeds ``z``, to about 1 %."""
    a = F.abs(z)
    tail = 0.5 * F.exp(-0.717 * a - 0.416 * a * a)
    return F.when(z >= 0, tail).otherwise(1 - tail)


def randomness(string: Column) -> Column:
    """A p-value for the hypothesis that the symbols of ``string`` were drawn at random from its alphabet."""
    alphabet = F.lit("")
    for pattern, symbols in reversed(ALPHABETS.items()):
        alphabet = F.when(string.rlike(pattern), F.lit(symbols)).otherwise(alphabet)
    inputs = F.struct(F.length(alphabet).cast("double").alias("k"), F.transform(F.split(string, ""), lambda c: (F.instr(alphabet, c) - 1).cast("double")).alias("v"))
    # The array of one lets the tests name the values without working them out again.
    return F.transform(F.array(inputs), lambda x: smallest_p(x["k"], x["v"]))[0]


def smallest_p(k: Column, v: Column) -> Column:
    """The combined p-value of the three tests on values ``v`` from 0 to ``k - 1``."""
    n, total = F.size(v).cast("double"), lambda values: F.aggregate(values, F.lit(0.0), lambda a, b: a + b)
    squares = total(F.transform(F.array_distinct(v), lambda s: F.pow(F.size(F.filter(v, lambda x: x == s)).cast("double"), 2.0)))
    uneven = (k / n * squares - n - (k - 1)) / F.sqrt(2 * (k - 1) * (n - 1) / n)
    following = F.slice(v, F.lit(2), F.size(v) - 1)
    pairs = F.zip_with(F.slice(v, F.lit(1), F.size(v) - 1), following, lambda a, b: F.struct(a.alias("a"), b.alias("b")))
    changes = total(F.transform(pairs, lambda p: ((p["a"] < k / 2) != (p["b"] < k / 2)).cast("double")))
    runs = (changes - (n - 1) / 2) / F.sqrt((n - 1) / 4)
    middle = (k - 1) / 2
    together = total(F.transform(pairs, lambda p: (p["a"] - middle) * (p["b"] - middle))) / ((k * k - 1) / 12) / F.sqrt(n - 1)
    return F.least(F.lit(1.0), 3 * F.least(upper_tail(uneven), 2 * upper_tail(F.abs(runs)), 2 * upper_tail(F.abs(together))))


def found(text: Column, kind: str, order: int, pattern: str, test) -> Column:
    """All matches of a pattern from left to right, with the length of the gap before each.

    ``test(match)`` gives ``(kept, p)``.  The last element has a gap only.
    """
    both = F.arrays_zip(F.split(text, pattern).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"))
    return F.transform(
        both,
        lambda m, i: F.struct(
            F.lit(kind).alias("kind"), F.lit(order).alias("order"), i.alias("i"), F.length(m["gap"]).alias("gap"), F.length(m["match"]).alias("size"),
            test(m["match"])[0].alias("kept"), test(m["match"])[1].cast("double").alias("p"),
        ),
    )


def find_secrets(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row for each document: ``<id_column>`` and ``spans``, its secrets by place.

    ``spans array<struct<begin: bigint, order: int, end: bigint, kind: string>>`` counts in characters, the end
    exclusive.  Kinds are those of ``FORMS`` and "random" for strings that the randomness tests did
    not clear, which may cover others.  Null and empty texts have no spans; repeated rows and null
    ids keep a row each.
    """
    text, parts = F.col("text"), []
    for order, (kind, (pattern, group, least)) in enumerate(FORMS.items()):
        measured = (lambda m, p=pattern, g=group: F.regexp_extract(m, p, g)) if group else (lambda m: m)
        parts.append(found(text, kind, order, pattern, lambda m, f=measured, n=least: (F.length(f(m)) >= n, F.lit(None))))
    mixed = lambda m: m.rlike("[0-9]") & m.rlike("[A-Za-z]")
    parts.append(found(text, "random", len(FORMS), CANDIDATE, lambda m: (mixed(m), F.when(mixed(m), randomness(m)))))
    # A row's number tells documents apart here and is used for nothing else.
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    rows = rows.select("row", "id", F.explode(F.concat(*parts)).alias("m")).select("row", "id", "m.*")
    before = Window.partitionBy("row", "order").orderBy("i").rowsBetween(Window.unboundedPreceding, 0)
    end = F.sum(F.col("gap") + F.coalesce("size", F.lit(0))).over(before)
    placed = rows.withColumn("end", end).groupBy("row", "id").agg(
        F.collect_list(F.when(F.col("kept"), F.struct((F.col("end") - F.col("size")).alias("begin"), "order", "end", "kind", "p"))).alias("spans")
    )
    placed = stage(placed, "secret_candidates")
    return placed.select(F.col("id").alias(id_column), F.array_sort(F.transform(F.filter("spans", kept_by(placed)), lambda s: s.dropFields("p"))).alias("spans"))


def kept_by(placed: DataFrame):
    """Which spans stay: all without a p-value, and those whose p-value is too large to clear them."""
    tested = placed.select(F.explode("spans").alias("s")).where("s.p is not null").select((F.col("s.end") - F.col("s.begin")).alias("n"), "s.p")
    total, mean = tested.agg(F.count("*"), F.avg("n")).first()
    if not total:
        return lambda s: F.lit(True)
    step = lambda p, n: F.ceil(F.greatest(F.ln(p * F.lit(mean) / n), F.lit(-float(LEAST))) * STEPS)
    counts = sorted(tested.groupBy(step(F.col("p"), F.col("n")).alias("step")).count().collect())  # at most STEPS * LEAST rows and a few
    limit, seen = None, 0
    for at, count in counts:
        seen += count
        if at / STEPS <= math.log(CLEARED_WRONG * seen / total):
            limit = at
    return lambda s: s["p"].isNull() | (F.lit(limit is None) | (step(s["p"], s["end"] - s["begin"]) > F.lit(limit if limit is not None else 0)))
