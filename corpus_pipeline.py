"""From raw documents to token ids: five stages, each on all that the one before kept.

Every stage takes ``(spark, docs, tables_dir)`` and returns a DataFrame; ``run`` writes each
result as Parquet in the shared folder and reads it back for the next stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.llm import bpe, decontamination, line_dedup, simhash
from logloom.llm.queries import good_documents, tokenizer_file
from logloom.sources.sinks import stage
from logloom.sources.tables import read_table

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def select_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the documents drawn towards those labelled good and clean."""
    return good_documents(docs, read_table(spark, tables_dir, "labels"), COLUMNS).select(COLUMNS)


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages of 50 or more words that stand in an earlier document; drop documents of which nothing is left."""
    rest = line_dedup.remove_repeated_passages(docs, min_words=50)
    changed = F.col("n_removed") > 0
    left = rest.where(~changed | (F.trim("text") != "")).withColumn("n_chars", F.when(changed, F.length("text")).otherwise(F.col("n_chars")))
    return left.select(COLUMNS)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one row of each group of near-duplicates: the one with the smallest id.

    Rows with equal ids are rows of their own, of which one at most stays in a group.  A row without an id stays only if no
    other row of its group has one.
    """
    rows = docs.withColumn("row", F.monotonically_increasing_id())
    groups = simhash.near_duplicates(rows, "row", "text", shingle_words=3, max_bits=2)
    best = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row"))["row"]
    kept = groups.join(rows.select("row", "doc_id"), "row").groupBy("component_id").agg(best.alias("row"))
    return rows.join(kept, "row", "left_semi").select(COLUMNS)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that repeat ten consecutive words of a benchmark item."""
    found = decontamination.find_passages(docs, read_table(spark, tables_dir, "benchmark"))
    return found.where(F.size("found.items") == 0).select(COLUMNS)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Encode each text to ids and check that they decode to the same bytes."""
    tokens = bpe.read_ranks(tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    coded = docs.select("doc_id", "lang", "source", "text", bpe.encode_and_decode(spark, tokens, F.col("text")).alias("coded"))
    same = F.col("coded.decoded") == F.coalesce("text", F.lit("")).cast("binary")
    return coded.select("doc_id", "lang", "source", "coded.ids", F.size("coded.ids").alias("n_tokens"), same.alias("round_trip"))


STAGES = [
    ("quality classifier", select_quality),
    ("line dedup", remove_repeated_lines),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("byte-level BPE", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table of documents."""
    docs = read_table(spark, tables_dir, "documents")
    for name, function in STAGES:
        docs = stage(function(spark, docs, tables_dir), name.replace(" ", "_"))
    return docs
