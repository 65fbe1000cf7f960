"""Removal of passages that stand in the corpus before, by winnowing.

A passage is a run of at least ``min_words`` words, wherever it starts and ends in its lines.  Line ends move
when text is copied, so texts are cut into lines of their own, which begin where the words say so: at the word with the smallest hash
among the first half of a run.  Every run of ``min_words`` words holds such a beginning with half a run behind it, and the hash
of that half is its fingerprint; the corpus keeps only a few per document.

Documents with a fingerprint in common are compared around it, in both directions, as far as a run can reach.  Mostly all of
that is equal to an earlier document and one hash tells so.  Only where it isn't, at the ends of a passage or around an
altered word, runs are compared one by one, and once for all documents that are equal there.  Words in a run that stands
in an earlier document are deleted.  Within one document only passages of
whole lines count as repeated, since prose repeats its phrases.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logloom.sources.sinks import stage

#: Bits of a number that hold the place of a word; the bits above hold its hash.
PLACE_BITS = 30
#: White space on both sides of a deleted passage, parted by "|": of two line ends one goes, and else a line end outlasts spaces.
JOINT = r"\n[^\n]*\|[^\n]*(?=\n)|^[^\n]*\|(?=[^\n]*\n)|\|[^\n]*\z"


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often lambdas in it name it."""
    return F.transform(F.array(value), body)[0]


def word_hashes(text: str) -> Column:
    return F.transform(F.array_remove(F.split(text, r"\s+"), ""), lambda w: F.xxhash64(w))


def phrase_hashes(hashes: Column, words: int) -> Column:
    """For each place in an array of word hashes, the hash of ``words`` words from there on (fewer at the end)."""
    return bind(hashes, lambda h: F.transform(h, lambda x, i: F.xxhash64(x, *[F.get(h, i + k) for k in range(1, words)])))


def phrase_words(min_words: int) -> int:
    """Words of a phrase: three, or half a run if that is less."""
    return min((min_words + 1) // 2, 3)


def stretch(phrases: Column, at: Column, begin: int, end: int, words: int) -> list[Column]:
    """Hashes of the phrases of ``words`` words that cover words ``at + begin`` to ``at + end``: far fewer to hash again than the words."""
    return [F.get(phrases, at + k) for k in (*range(begin, end - words, words), max(begin, end - words))]


def least_of_next(values: Column, length: int) -> Column:
    """For each value of an array, the smallest of ``length`` from there on (fewer at the end), by tripling."""

    def joined(*steps: int) -> Callable[[Column], Column]:
        return lambda v: F.transform(v, lambda x, i: F.least(x, *[F.get(v, i + step) for step in steps]))

    done = 1
    while done < length:
        step = min(2 * done, length - done)
        values = bind(values, joined(min(done, step), step))
        done += step
    return values


def fingerprints(hashes: Column, min_words: int) -> Column:
    """``at, print, around, reach`` for each beginning: its place, the hash of half a run from there, the hash of
    the other words that runs with this half can reach, and how many words these have from there on at most."""
    half = (min_words + 1) // 2
    before = min_words - half  # words of a run that can stand before its beginning
    words = phrase_words(min_words)

    def of(phrases: Column) -> Column:
        # Single words would do, but frequent ones with a small hash would make many beginnings.
        placed = F.transform(phrases, lambda x, i: F.shiftleft(x, PLACE_BITS).bitwiseOR(i.cast("bigint")))
        runs = F.greatest(F.size(phrases) - min_words + 1, F.lit(0))
        first = F.transform(F.array_distinct(F.slice(least_of_next(placed, before + 1), 1, runs)), lambda x: x.bitwiseAND((1 << PLACE_BITS) - 1).cast("int"))
        # With very short runs, phrases take in some words behind the reach too. Texts that differ there are compared by runs.
        around = lambda at: bind(F.greatest(at - before, F.lit(0)), lambda begin: F.xxhash64(
            at - begin, *stretch(phrases, begin, 0, before, words), *stretch(phrases, at, half, half + before, words)
        ))
        return F.transform(first, lambda at: F.struct(
            at.alias("at"), F.xxhash64(*stretch(phrases, at, 0, half, words)).alias("print"),
            around(at).alias("around"),
            F.least(F.size(phrases) - at, F.lit(min_words)).alias("reach"),
        ))

    return bind(phrase_hashes(hashes, words), of)


def runs_of_earlier_documents(docs: DataFrame, min_words: int) -> DataFrame:
    """For ``docs(id, text)``: ``id, at``, the first words (from 0) of runs of ``min_words`` words that a smaller id holds too.

    Of runs that follow each other closely, the first and the last are enough.
    """
    before = min_words // 2
    several = lambda df, key: df.groupBy(key).agg(F.min("id").alias("first_id"), F.max("id").alias("last_id")).where("first_id < last_id").drop("last_id")
    prints = stage(docs.select("id", F.inline(fingerprints(word_hashes("text"), min_words))), "fingerprints")
    shared = stage(prints.join(several(prints, "print").select("print"), "print"), "shared_fingerprints")
    # One document stands for all that are equal around a fingerprint: the first.
    firsts = shared.groupBy("print", "around").agg(F.min("id").alias("first_id"))
    varied = firsts.groupBy("print").agg((F.min("around") < F.max("around")).alias("varied"))
    met = stage(shared.join(firsts.join(varied, "print"), ["print", "around"]).where("id > first_id or varied"), "met_fingerprints")
    ends = F.array(F.greatest(F.col("at") - before, F.lit(0)), F.col("at") + F.col("reach") - min_words)
    whole = met.where("id > first_id").select("id", F.explode(ends).alias("at"))

    open_ends = met.where("id = first_id").groupBy("id").agg(F.collect_set("at").alias("places"))
    near = lambda at: F.sequence(F.greatest(at - before, F.lit(0)), at)
    words = phrase_words(min_words)
    runs = bind(phrase_hashes(word_hashes("text"), words), lambda p: F.transform(
        F.filter(F.array_distinct(F.flatten(F.transform("places", near))), lambda i: i <= F.size(p) - min_words),
        lambda i: F.struct(i.alias("at"), F.xxhash64(*stretch(p, i, 0, min_words, words)).alias("run")),
    ))
    runs = stage(docs.join(open_ends, "id").select("id", F.inline(runs)), "runs")
    return whole.union(runs.join(several(runs, "run"), "run").where("id > first_id").select("id", "at"))


def runs_of_earlier_lines(docs: DataFrame, min_words: int) -> DataFrame:
    """The same for passages of whole lines that stand further up in their own document."""
    filled = F.filter(F.split("text", "\n"), lambda line: line.rlike(r"\S"))
    repeating = docs.where(bind(filled, lambda lines: F.size(F.array_distinct(lines)) < F.size(lines)))
    # A row's number keeps rows with equal ids apart and is used for nothing else.
    lines = repeating.select("id", F.monotonically_increasing_id().alias("row"), F.posexplode(F.split("text", "\n")).alias("line", "content"))
    lines = lines.select("id", "row", "line", F.xxhash64("content").alias("hash"), F.regexp_count("content", F.lit(r"\S+")).alias("words")).where("words > 0")
    doc = Window.partitionBy("id", "row")
    lines = lines.withColumn("end", F.sum("words").over(doc.orderBy("line").rowsBetween(Window.unboundedPreceding, 0))).withColumn("begin", F.col("end") - F.col("words"))
    ahead, behind = doc.orderBy("begin").rangeBetween(0, min_words - 1), doc.orderBy("end").rangeBetween(1 - min_words, 0)
    run = lambda w: F.struct(F.min("begin").over(w).alias("from"), F.max("end").over(w).alias("to"), F.xxhash64(F.collect_list("hash").over(w)).alias("run"))
    runs = lines.select("id", "row", run(ahead).alias("ahead"), run(behind).alias("behind")).select("id", "row", F.explode(F.array("ahead", "behind")).alias("r"))
    runs = runs.select("id", "row", "r.*").where(F.col("to") - F.col("from") >= min_words)
    later = runs.withColumn("top", F.min("from").over(Window.partitionBy("id", "row", "run"))).where("from > top")
    return later.select("id", F.explode(F.sequence(F.col("from").cast("int"), F.col("to").cast("int") - min_words)).alias("at"))


def without(text: str, cuts: str) -> Column:
    """``text`` without the words of ``cuts``, ascending ``(begin, end)`` that don't touch, and the number of lines these stood in; NULL if they end behind it."""
    words = F.regexp_extract_all(F.concat(F.lit("\n"), text, F.lit("\n")), F.lit(r"\s*\S+|\s+"), F.lit(0))  # with the space before each; the last is the space at the end
    space = lambda word: F.regexp_extract(word, r"^\s*", 0)

    def rest(w: Column) -> Column:
        def after(cut: Column, i: Column) -> Column:
            word, until = F.get(w, cut["end"]), F.coalesce(F.get(F.col(cuts), i + 1)["begin"], F.size(w))
            joint = F.regexp_replace(F.concat(space(F.get(w, cut["begin"])), F.lit("|"), space(word)), JOINT, "")
            return F.concat(joint, F.regexp_replace(word, r"^\s+", ""), F.array_join(F.slice(w, cut["end"] + 2, F.greatest(until - cut["end"] - 1, F.lit(0))), ""))

        ends = lambda begin, end: F.regexp_count(F.array_join(F.slice(w, begin + 1, end - begin), ""), F.lit("\n"))

        def count(seen: Column, cut: Column) -> Column:
            """Go on counting line ends from the last cut, so that each word is looked at once."""
            first = seen["line"] + ends(seen["at"], cut["begin"] + 1)
            lines = F.struct(first.alias("first"), ends(cut["begin"] + 1, cut["end"]).alias("more"))
            return bind(lines, lambda n: F.struct(
                cut["end"].alias("at"), (n["first"] + n["more"]).alias("line"),
                (seen["touched"] + n["more"] + F.when(n["first"] == seen["line"], 0).otherwise(1)).alias("touched"),
            ))
        padded = F.concat(F.array_join(F.slice(w, 1, F.get(F.col(cuts), F.lit(0))["begin"]), ""), F.array_join(F.transform(cuts, after), ""))
        start = F.struct(F.lit(0).alias("at"), F.lit(0).alias("line"), F.lit(0).alias("touched"))
        touched = F.aggregate(cuts, start, count)["touched"]
        rest = F.struct(F.regexp_replace(padded, r"\A\n|\n\z", "").alias("text"), touched.alias("lines"))
        return F.when(F.element_at(cuts, -1)["end"] < F.size(w), rest)

    return bind(words, rest)


def remove_repeated_passages(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", min_words: int = 50) -> DataFrame:
    """Delete passages of ``min_words`` or more words of ``text_column`` that stand earlier in the corpus.

    "Earlier" is in a document with a smaller id, or, for whole lines, further up in the same one; a passage's first
    place stays.  White space doesn't count in a passage and goes with it.  Returns the columns of ``docs`` with
    ``n_lines`` and ``n_removed``, ints: all lines, and those deleted or cut (replacing any of these names);
    a text that is repeated as a whole becomes empty.  Null texts stay null with no lines.  Rows
    with a null id are left as they are.  Rows with equal ids are not compared with each other, and
    what is deleted from one is deleted from all that are long enough.
    """
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).where("id is not null and text is not null")
    runs = runs_of_earlier_documents(texts, min_words).union(runs_of_earlier_lines(texts, min_words))
    first = lambda a: F.filter(a, lambda x, i: (i == 0) | (x > F.get(a, i - 1) + min_words))
    last = lambda a: F.filter(a, lambda x, i: (i == F.size(a) - 1) | (F.get(a, i + 1) > x + min_words))
    cuts = lambda a: F.zip_with(first(a), last(a), lambda b, e: F.struct(b.alias("begin"), (e + min_words).alias("end")))
    marked = runs.groupBy("id").agg(F.sort_array(F.collect_set("at")).alias("at")).select(F.col("id").alias("_cut_id"), bind(F.col("at"), cuts).alias("_cuts"))
    kept = [c for c in docs.columns if c not in ("n_lines", "n_removed")]
    both = docs.select(*kept).join(marked, F.col(id_column) == F.col("_cut_id"), "left")
    rest = both.select(*kept, F.when(F.col("_cuts").isNotNull(), without(text_column, "_cuts")).alias("_rest"))
    return rest.select(
        *[F.when(F.col("_rest").isNull(), F.col(c)).otherwise(F.col("_rest.text")).alias(c) if c == text_column else c for c in kept],
        F.coalesce(F.size(F.split(text_column, "\n")), F.lit(0)).alias("n_lines"), F.coalesce("_rest.lines", F.lit(0)).alias("n_removed"),
    )
