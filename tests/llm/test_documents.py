"""Document operators against brute force on small tables with odd rows.  All texts, keys and passwords here are made up."""

from __future__ import annotations

import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from logloom.llm import bpe, decontamination, line_dedup, quality, queries, secrets, sharding, simhash, token_files

SCHEMA = "doc_id long, text string, shard string, found string, spans int"
LONG = " ".join(f"w{i % 977}" for i in range(120_000))
PASSAGE = " ".join(f"passage{i}" for i in range(60))
TEXTS = [None, "", " \n\t ", "One two", "one TWO", "a  b\n c ", "é ß 😀 don't", PASSAGE, f"intro\n{PASSAGE}\nend", f"x\n\n{PASSAGE}", LONG, LONG, "<|endoftext|>"]


@pytest.fixture(scope="module")
def docs(spark):
    """Odd rows, with columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, None, "x", None) for i, t in enumerate(TEXTS)], SCHEMA)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def test_shards_are_even_and_gapless(spark, docs, no_docs):
    repeated = docs.union(docs).union(spark.createDataFrame([(None, "n", None, None, None)] * 3, SCHEMA))
    rows = sharding.shuffle_into_shards(repeated, ["doc_id"], shards=4, blocks=5, ranges=2).collect()
    assert Counter(r.doc_id for r in rows) == Counter([*range(len(TEXTS))] * 2 + [None] * 3)
    slots = [sorted(r.slot for r in rows if r.shard == s) for s in range(4)]
    assert max(map(len, slots)) - min(map(len, slots)) <= 1 and all(s == [*range(len(s))] for s in slots)
    assert sharding.shuffle_into_shards(no_docs, ["doc_id"], 4).count() == 0


def test_shards_receive_whole_texts(spark, docs, tmp_path, monkeypatch):
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    shuffle = sharding.shuffle_into_shards
    monkeypatch.setattr(sharding, "shuffle_into_shards", lambda *a, **b: shuffle(*a, **b).withColumn("text", F.concat("text", F.lit("+"))))
    found = {r.doc_id: (r.size, r.text_crc32) for r in queries.document_shards(spark, str(tmp_path)).collect()}
    assert found == {i: (8, 0) if t is None else (len(t.encode()) + 9, zlib.crc32(f"{t}+".encode())) for i, t in enumerate(TEXTS)}


def test_communication_matrix_keeps_its_sums():
    rows, columns = np.array([5, 0, 9, 6]), np.array([7, 7, 6])
    drawn = [sharding.communication_matrix(rows, columns, seed) for seed in range(400)]
    assert all((m.sum(axis=1) == rows).all() and (m.sum(axis=0) == columns).all() for m in drawn)
    assert np.allclose(np.mean(drawn, axis=0), np.outer(rows, columns) / 20, atol=0.25)


@pytest.mark.parametrize("max_bits", [1, 2, 4])
def test_close_pairs_equal_all_pairs(spark, max_bits):
    rng = np.random.default_rng(max_bits)
    values = {0, -1}
    for base in rng.integers(-(2**63), 2**63 - 1, 8):
        for _ in range(12):
            flips = sum(1 << int(b) for b in rng.choice(64, rng.integers(0, 6), replace=False))
            values.add(int(np.uint64(int(base) % 2**64 ^ flips).astype(np.int64)))
    found = simhash.close_pairs(spark.createDataFrame([(v,) for v in values], "fp long"), max_bits)
    want = {(a, b) for a in values for b in values if a < b and ((a ^ b) % 2**64).bit_count() <= max_bits}
    assert {(r.a, r.b) for r in found.collect()} == want


def test_near_duplicates(docs, no_docs):
    found = {r.doc_id: r for r in simhash.near_duplicates(docs, "doc_id", "text").collect()}
    assert [found[i].fingerprint for i in range(3)] == [0, 0, 0] and {found[i].component_id for i in range(3)} == {0}
    assert found[4].component_id == 3 and found[11].component_id == 10
    assert simhash.near_duplicates(no_docs, "doc_id", "text").count() == 0


def test_passages_equal_a_plain_scan(spark, docs, no_docs):
    items = [(1, " ".join(f"PASSAGE{i}," for i in range(5, 30))), (2, "one two"), (3, None), (None, "don"), (5, "..."), (6, "one two")]
    bench = spark.createDataFrame(items, "item_id long, text string")
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    words = lambda t: word.findall((t or "").translate({i: i + 32 for i in range(65, 91)}))
    found = {r.doc_id: r.found for r in decontamination.find_passages(docs, bench).collect()}
    for i, text in enumerate(TEXTS):
        own, hit, owners = words(text), set(), set()
        for item, t in items:
            w = words(t)
            for k in range(len(w) - min(10, len(w)) + 1 if w else 0):
                part = w[k : k + 10]
                for at in (a for a in range(len(own) - len(part) + 1) if own[a : a + len(part)] == part):
                    hit.update(range(at, at + len(part)))
                    owners.add("null" if item is None else str(item))
        assert (found[i].n_words, found[i]["items"]) == (len(own), sorted(owners))
        assert {p for s in found[i].spans for p in range(s.begin, s.end)} == hit
    assert decontamination.find_passages(no_docs, bench).count() == 0
    assert decontamination.find_passages(docs, bench.limit(0)).where("size(found.items) > 0").count() == 0


def test_large_benchmarks_are_searched_in_passes(spark, docs, monkeypatch):
    bench = spark.createDataFrame([(1, "one two"), (2, PASSAGE), (3, "endoftext")], "item_id long, text string")
    once = decontamination.find_passages(docs, bench).select("doc_id", "found").collect()
    monkeypatch.setattr(decontamination, "PASS_BYTES", 200)
    assert sorted(decontamination.find_passages(docs, bench).select("doc_id", "found").collect()) == sorted(once)


def test_repeated_passages(docs, no_docs):
    left = {r.doc_id: r for r in line_dedup.remove_repeated_passages(docs).collect()}
    assert left[7].text == PASSAGE and left[8].text == "intro\nend" and left[9].text == "x\n" and left[11].text == ""
    assert all(left[i].text == TEXTS[i] and left[i].n_removed == 0 for i in (*range(8), 10, 12))
    assert line_dedup.remove_repeated_passages(no_docs).count() == 0


def test_passages_inside_lines_equal_a_plain_search(spark):
    rng, size = np.random.default_rng(2), 7
    shared = [[f"p{k}w{i}" for i in range(12)] for k in range(6)]
    texts = []
    for d in range(60):
        words = []
        for part in range(5):
            begin, end = sorted(rng.integers(0, 13, 2))
            words += [f"d{d}part{part}word{i}" for i in range(rng.integers(0, 5))] + shared[rng.integers(6)][begin:end]
        texts.append("".join(w + str(rng.choice([" ", "  ", "\n"], p=[0.8, 0.1, 0.1])) for w in words))
    found = line_dedup.remove_repeated_passages(spark.createDataFrame([*enumerate(texts)], "doc_id long, text string"), min_words=size)
    left, seen = {r.doc_id: r for r in found.collect()}, set()
    for d, text in enumerate(texts):
        words = text.split()
        runs = [tuple(words[i : i + size]) for i in range(len(words) - size + 1)]
        cut = {i + k for i, run in enumerate(runs) if run in seen for k in range(size)}
        seen.update(runs)
        assert left[d].text.split() == [w for i, w in enumerate(words) if i not in cut] and (left[d].n_removed > 0) == bool(cut)
        assert cut or left[d].text == text


@pytest.mark.parametrize("size", [1, 2, 5, 50])
def test_fingerprints_of_phrases_tell_runs_apart(spark, size):
    """Stretches are hashed by few phrases, yet each word in them counts, and equal runs have an equal beginning."""
    words = [f"w{i}" for i in range(160)]
    texts = [words, ["new", *words[30:130], "end"], *(words[:i] + ["other"] + words[i + 1 :] for i in range(60, 70)), words[: size - 1]]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "id int, text string")
    phrases = line_dedup.phrase_hashes(line_dedup.word_hashes("text"), line_dedup.phrase_words(size))
    run = F.xxhash64(*line_dedup.stretch(phrases, F.lit(40), 0, size, line_dedup.phrase_words(size)))
    hashes = [r.run for r in docs.select("id", run.alias("run")).orderBy("id").collect()]
    assert all((hashes[i + 2] == hashes[0]) == (60 + i >= 40 + size) for i in range(10))
    found = [{(r.at, r.print) for r in row.f} for row in docs.select("id", line_dedup.fingerprints(line_dedup.word_hashes("text"), size).alias("f")).orderBy("id").collect()]
    assert not found[-1]
    for i in range(30, 131 - size):
        own, copied = ({(at - begin, h) for at, h in f if 0 <= at - begin <= size // 2} for f, begin in ((found[0], i), (found[1], i - 29)))
        assert own & copied


def test_line_ends_around_deleted_passages(spark):
    texts = [PASSAGE, f"one {PASSAGE} two", f"three\n{PASSAGE} four\n", f"\n five {PASSAGE}\nsix", f"{PASSAGE}\n\n", f"a\n{PASSAGE}\nb\n{PASSAGE}"]
    found = line_dedup.remove_repeated_passages(spark.createDataFrame([*enumerate(texts)], "doc_id long, text string"))
    got = {r.doc_id: (r.text, r.n_lines, r.n_removed) for r in found.collect()}
    assert got == {0: (PASSAGE, 1, 0), 1: ("one two", 1, 1), 2: ("three\nfour\n", 3, 1), 3: ("\n five\nsix", 3, 1), 4: ("\n", 3, 1), 5: ("a\nb", 4, 2)}


def test_many_passages_in_a_long_text(spark):
    """Line ends are counted once, so thousands of cuts take seconds."""
    passage = [" ".join(f"p{k}w{i}" for i in range(10)) for k in range(4000)]
    long = "".join(f"own{k}\n{p}\nmore{k} " for k, p in enumerate(passage))
    found = line_dedup.remove_repeated_passages(spark.createDataFrame([(1, "\n".join(passage)), (2, long)], "doc_id long, text string"), min_words=10)
    left = {r.doc_id: r for r in found.collect()}
    assert left[2].text.split() == [w for k in range(4000) for w in (f"own{k}", f"more{k}")]
    assert (left[1].n_removed, left[2].n_removed) == (0, 4000)


def test_encoding_equals_the_library(spark, docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    tokens = bpe.read_ranks(path)
    library = tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks={t: i for i, t in enumerate(tokens)}, special_tokens={})
    for r in docs.select("doc_id", bpe.encode_and_decode(spark, tokens, F.col("text")).alias("c")).collect():
        text = TEXTS[r.doc_id] or ""
        assert r.c.ids == library.encode_ordinary(text) and bytes(r.c.decoded) == text.encode()
    own, rng = bpe.ByteBpe(tokens), np.random.default_rng(1)
    for _ in range(3000):
        text = "".join(rng.choice([*" \n\t'sabé1.😀 "], rng.integers(0, 30)))
        assert own.encode(text).tolist() == library.encode_ordinary(text)


def test_token_files_read_back(spark, docs, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer, start = Tokenizer.from_file(path), 0
    tokenizer.encode_special_tokens = True
    token_files.write_token_files(docs.repartition(5), f"{tmp_path}/new", path, end_id=2)
    rows = {r.id: r for r in token_files.read_token_files(spark, f"{tmp_path}/new").collect()}
    for i, text in enumerate(TEXTS):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert (rows[i].start, rows[i].n_tokens, np.frombuffer(rows[i].ids, "<u4").tolist()) == (start, len(ids), ids)
        start += len(ids)


def test_quality_weights_find_held_out_junk(spark):
    rng = np.random.default_rng(0)
    good = lambda: " ".join(rng.choice(["the", "river", "runs", "to", "sea", "and", "back"], 60))
    junk = lambda: " ".join(rng.choice(["###", "BUY", "$$$", "NOW", "|", "CLICK"], 60))
    rows = [(i, junk() if i % 5 == 0 else good()) for i in range(400)] + [(400, None), (401, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    target = spark.createDataFrame([(i,) for i in range(100) if i % 5], "doc_id long")
    weighed = quality.weigh(docs, target)
    drawn = {r.doc_id for r in quality.resample(weighed, share=322 / 402).collect()}
    assert drawn == {i for i in range(402) if i >= 400 or i % 5}
    assert quality.resample(weighed.limit(0), 0.5).count() == 0


def test_one_word_that_targets_avoid_outweighs_a_long_text(spark):
    rng = np.random.default_rng(0)
    text = lambda bad: " ".join([*rng.choice(["the", "river", "runs", "to", "sea", "and", "back"], 300), *["dunce"] * bad])
    rows = [(i, text(i % 4 == 0)) for i in range(400)] + [(400, None), (401, ""), (None, text(0)), (3, text(0))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    ids = lambda some: spark.createDataFrame([(i,) for i in some], "doc_id long")
    target, rejects = ids(i for i in range(200) if i % 4), ids([*range(0, 200, 4), None])
    keyed = quality.sampling_keys(quality.weigh(docs, target, rejects=rejects))
    assert {r.doc_id for r in keyed.where("log_weight < -3").collect()} == set(range(0, 400, 4))  # half of them have no label
    share = quality.share_like(keyed, target)
    assert 300 <= share * len(rows) <= 304 and quality.draw(keyed, share).where("doc_id % 4 = 0 and doc_id < 400").count() <= 6
    none = docs.limit(0)
    assert quality.share_like(keyed, ids([])) == 1 and quality.weigh(none, ids([]), rejects=ids([])).count() == 0
    assert quality.weigh(docs, ids([]), rejects=rejects).where("log_weight != 0").count() == 0


def test_avoided_words_are_found_among_many_others(spark):
    words = lambda i: " ".join(f"word{i * 2000 + k}" for k in range(2000))  # 600,000 words that stand in one target each
    insults = [f"dunce{k}" for k in range(40)]
    rows = [(words(i), 1) for i in range(300)] + [(" ".join(insults), 2)] * 30
    found, ratios = quality.avoided_words(spark.createDataFrame(rows, "text string, hit int").repartition(8))
    assert found.tolist() == sorted(int(np.uint64(quality.UnitHashes()[w]).view(np.int64)) for w in insults) and (ratios < -3).all()


def test_secrets_keep_places_and_clear_words(spark, docs, no_docs):
    key = "q7Zt1Xb9Lw3Rk8Vn2Mc5Pd6HsJ4f"
    texts = ["é password = 'abcdefgh1' x", f"key {key} and release-notes-1111111111111111111111", None, "", "token: short"]
    rows = spark.createDataFrame([*enumerate(texts), (None, "AKIA" + "Q2" * 8)], "doc_id long, text string")
    found = {r.doc_id: [(s.kind, s.begin, s.end) for s in r.spans] for r in secrets.find_secrets(rows).collect()}
    assert found == {0: [("assign", 2, 23)], 1: [("random", 4, 32)], 2: [], 3: [], 4: [], None: found[None]}
    assert ("access", 0, 20) in found[None]
    assert secrets.find_secrets(docs).count() == len(TEXTS) and secrets.find_secrets(no_docs).count() == 0
