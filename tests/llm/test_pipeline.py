"""Each stage of the pipeline on small tables.  All texts are made up."""

from __future__ import annotations

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
SENTENCE = "It rained all night and by the morning the river had left its bed and stood in the lower gardens of the town"


def documents(spark, texts):
    return spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in texts], SCHEMA)


@pytest.fixture
def tables(spark, tmp_path):
    spark.createDataFrame([(1, " ".join(f"question{i}" for i in range(12)))], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_one_row_of_each_group_stays(spark, tables):
    rows = [(5, SENTENCE), (3, SENTENCE), (3, SENTENCE), (None, SENTENCE), (None, "alone " * 9), (None, "alone " * 9), (7, "quite another text"), (8, "")]
    left = corpus_pipeline.drop_near_duplicates(spark, documents(spark, rows), tables).collect()
    assert sorted((str(r.doc_id), r.text) for r in left) == sorted([("3", SENTENCE), ("None", "alone " * 9), ("7", "quite another text"), ("8", "")])


def test_passages_and_benchmark_texts_go(spark, tables):
    passage = " ".join(f"word{i}" for i in range(60))
    docs = documents(spark, [(1, passage), (2, f"before\n{passage}\nafter"), (3, passage), (4, None)])
    left = {r.doc_id: (r.text, r.n_chars) for r in corpus_pipeline.remove_repeated_lines(spark, docs, tables).collect()}
    assert left == {1: (passage, len(passage)), 2: ("before\nafter", 12), 4: (None, 0)}
    docs = documents(spark, [(1, "so: " + " ".join(f"question{i}" for i in range(1, 12))), (2, "question1 question2"), (3, None)])
    assert {r.doc_id for r in corpus_pipeline.drop_contaminated(spark, docs, tables).collect()} == {2, 3}


def test_texts_survive_encoding(spark, tables):
    coded = corpus_pipeline.encode(spark, documents(spark, [(1, SENTENCE), (2, None), (None, "é😀")]), tables).collect()
    assert len(coded) == 3 and all(r.round_trip and r.n_tokens == len(r.ids) for r in coded)


def test_run_keeps_the_columns_of_documents(spark, sf_small):
    result = corpus_pipeline.run(spark, sf_small)
    before = spark.read.parquet(f"{sf_small}/documents.parquet")
    assert 0 < result.count() <= before.count() and result.join(before, "doc_id", "left_anti").count() == 0
