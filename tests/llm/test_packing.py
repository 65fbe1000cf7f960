"""Packed sequences against their contract, and the choice of cuts against trying all of them."""

from __future__ import annotations

import os
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from logloom.llm import packing, words
from logloom.llm.words import WordEncoder

SENTENCES = " ".join(f"Sentence {i} of a long text says that {'very ' * (i % 9)}little happens here." for i in range(4000))
TEXTS = [None, "", "One. Two!", SENTENCES, "no end " * 9000, "<|endoftext|> don't É ß\x1c😀", "One. Two!", SENTENCES[:5000]]


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize("length, at_once", [(4096, 256), (64, 3)])
def test_every_id_lies_in_one_piece(spark, monkeypatch, length, at_once):
    monkeypatch.setattr(packing, "WINDOWS_AT_ONCE", at_once)
    rows = [(i, t, "x", 1) for i, t in enumerate(TEXTS)] + [(None, "null id", "x", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string, start int").coalesce(2)
    pieces = packing.pack_documents(docs, vocabulary("word_bpe_49k.json"), end_id=2, length=length).collect()
    library = Tokenizer.from_file(vocabulary("word_bpe_49k.json"))
    library.encode_special_tokens = True
    documents, sequences = defaultdict(list), defaultdict(list)
    for p in pieces:
        documents[p.doc_id].append(p)
        sequences[p.sequence_id].append(p)
    for i, text, *_ in rows:
        own = sorted(documents[i], key=lambda p: p.start)
        ids = [x for p in own for x in np.frombuffer(p.ids, "<u4").tolist()]
        assert ids == [*library.encode(text or "", add_special_tokens=False).ids, 2]
        assert [p.start for p in own] == np.cumsum([0, *[len(p.ids) // 4 for p in own]]).tolist()[:-1] and {p.doc_tokens for p in own} == {len(ids)}
    padding = total = 0
    for own in sequences.values():
        own.sort(key=lambda p: p.offset)
        ends = np.cumsum([0, *[len(p.ids) // 4 for p in own]]).tolist()
        assert [p.offset for p in own] == ends[:-1] and 0 < ends[-1] <= length
        padding += 0 if ends[-1] & (ends[-1] - 1) == 0 else length - ends[-1]
        total += ends[-1]
    assert padding < (0.01 if length == 4096 else 0.2) * total


def test_cuts_are_the_cheapest():
    rng = np.random.default_rng(0)
    for _ in range(200):
        cuts, length = np.cumsum(rng.integers(1, 8, rng.integers(1, 40))), int(rng.integers(8, 20))
        prices = rng.integers(0, 9, len(cuts))
        best = [0] + [10**9] * len(cuts)
        places = [0, *cuts.tolist()]
        for j in range(1, len(places)):
            best[j] = min(best[i] + length - (places[j] - places[i]) + prices[j - 1] for i in range(j) if places[j] - places[i] <= length)
        chosen = packing.choose_cuts(cuts, prices, length)
        price = dict(zip(cuts.tolist(), prices.tolist(), strict=True))
        assert sum(length - (b - a) + price[b] for a, b in zip([0, *chosen], chosen, strict=False)) == best[-1]


def test_no_documents(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert packing.pack_documents(none, vocabulary("word_bpe_49k.json"), end_id=2).count() == 0


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_words_encode_as_the_library_does(name):
    with open(vocabulary(name), encoding="utf-8") as saved:
        encoder = WordEncoder(saved.read())
    rng, letters = np.random.default_rng(3), [*" \n\t'abcABCsStTéÉßÄœ1.,;-_<|>😀́　\x1cΣİª\xa0\x85"]
    texts = ["".join(rng.choice(letters, rng.integers(0, 25))) for _ in range(8000)]
    for text in [*texts, *[t or "" for t in TEXTS], "a\n" * 5000, "it'S don't"]:
        assert encoder.encode(text).tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids


def test_plain_words_need_no_pattern(monkeypatch):
    with open(vocabulary("byte_bpe_50k.json"), encoding="utf-8") as saved:
        encoder = WordEncoder(saved.read())
    encoder.encode("the")
    monkeypatch.setattr(words, "PLAIN", None)
    assert encoder.encode("the cat sat").tolist() == encoder.tokenizer.encode("the cat sat", add_special_tokens=False).ids
