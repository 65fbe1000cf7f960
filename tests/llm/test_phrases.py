"""Phrases against counting every run of words."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pytest

from logloom.llm import phrases


def plain_phrases(rows, least, top):
    counts, size = {}, Counter()
    for text, lang in rows:
        own = counts.setdefault(lang or "und", Counter())
        low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", low):
            words = re.findall(r"[^\x20\x09]+", piece)
            size[lang or "und"] += len(words)
            own.update(" ".join(words[i : i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    out = set()
    for lang, own in counts.items():
        good = {tuple(p.split(" ")): a for p, a in own.items() if a >= least}
        found = []
        for phrase, a in good.items():
            if len(phrase) == 1 or any(100 * b >= 100 * a and len(q) > len(phrase) and f" {' '.join(phrase)} " in f" {' '.join(q)} " for q, b in good.items()):
                continue
            cuts = [(1000 * a * size[lang] // (good[phrase[:k]] * good[phrase[k:]]), k) for k in range(1, len(phrase))]
            score, k = min(cuts)
            found.append((-score, -a, " ".join(phrase).encode(), good[phrase[:k]], good[phrase[k:]]))
        out |= {(lang, i, p.decode(), -a, l, r, size[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(found)[:top], 1)}
    return out


@pytest.mark.parametrize("bits, leaves, top", [(1 << 26, 200_000, 2000), (1 << 15, 5, 20)])
def test_phrases_equal_a_plain_count(spark, monkeypatch, bits, leaves, top):
    """The second case has a bitmap with many false hits, and groups so small that long prefixes are needed."""
    monkeypatch.setattr(phrases, "BITS", bits)
    monkeypatch.setattr(phrases, "LEAVES", leaves)
    monkeypatch.setattr(phrases, "COUNTED", 300)
    rng = np.random.default_rng(6)
    known = [*"abcdefgh", "the", "THE", "É", "é", "x\x00", "x\x1c", "\xa0", "😀"]
    ends = [" ", " ", " ", " ", "  ", "\t", ". ", ",", "\n", "\x0b"]
    rows = [("".join(w + str(rng.choice(ends)) for w in rng.choice(known, rng.integers(0, 60))), str(rng.choice(["en", "fr"]))) for _ in range(150)]
    rows += [("new york city hall is new york", None)] * 12 + [("a a a a a a a", "en")] * 9 + [(None, "en"), ("", None), (" . ", "de"), ("once only", "xx")]
    rows += [(" ".join(f"w{i % 700}" for i in range(30_000)), "long")]
    df = spark.createDataFrame([(t, l, 1, "x") for t, l in rows], "text string, lang string, n int, phrase string").repartition(3)
    found = phrases.find_phrases(df, least=10, top=top)
    assert {tuple(r) for r in found.collect()} == plain_phrases(rows, 10, top)


def test_no_texts(spark):
    assert phrases.find_phrases(spark.createDataFrame([], "text string, lang string")).count() == 0
    assert phrases.find_phrases(spark.createDataFrame([(None, None)], "text string, lang string")).count() == 0
