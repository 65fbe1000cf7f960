"""The operators of this package applied to a folder of tables, with production parameters.

Every job takes ``(spark, tables_dir)`` and works on whole tables and whole texts.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.llm import bpe, chat, decontamination, embedding_dedup, line_dedup, packing, phrases, quality, secrets, sharding, simhash, token_files
from logloom.sources.locations import job_dir, run_id
from logloom.sources.tables import read_table


def tokenizer_file(name: str) -> str:
    """A file of the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deal all documents, texts included, into 24 shards in random order, with counts at most one apart.

    Sizes and checksums are those of the texts that the shards received.
    """
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    placed = sharding.shuffle_into_shards(docs, ["doc_id"], shards=24)
    text = F.coalesce("text", F.lit(""))
    return placed.select(
        "doc_id", (F.octet_length(text) + 8).cast("bigint").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"),
    )


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group documents whose fingerprints of three-word shingles differ in at most two bits."""
    found = simhash.near_duplicates(read_table(spark, tables_dir, "documents"), "doc_id", "text", shingle_words=3, max_bits=2)
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count for each document the words that repeat ten consecutive words of a benchmark item."""
    docs = read_table(spark, tables_dir, "documents")
    found = decontamination.find_passages(docs.select("doc_id", "text"), read_table(spark, tables_dir, "benchmark")).select("doc_id", "found.*")
    n_hit = F.aggregate("spans", F.lit(0).cast("bigint"), lambda n, s: n + s["end"] - s["begin"])
    return found.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"),
    )


def repeated_passages_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without the passages of 50 or more words that stand in an earlier one."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return line_dedup.remove_repeated_passages(docs, min_words=50)


def token_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode every text with the multilingual vocabulary, decode it again and digest both."""
    tokens = bpe.read_ranks(tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    coded = bpe.encode_and_decode(spark, tokens, F.col("text")).alias("coded")
    docs = read_table(spark, tables_dir, "documents").select("doc_id", coded).select("doc_id", "coded.*")
    return docs.select(
        "doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def good_documents(docs: DataFrame, labels: DataFrame, columns: list[str]) -> DataFrame:
    """Draw the documents that read like those labelled good and clean, and unlike those labelled poor or toxic.

    Returns ``columns`` of ``docs`` with ``log_weight`` and ``sampling_key``.
    """
    good = F.coalesce((F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0), F.lit(False))
    bad = F.coalesce((F.col("quality") == 0) | (F.col("toxic") == 1), F.lit(False))
    target = labels.where(good).select("doc_id")
    weighed = quality.weigh(docs, target, rejects=labels.where(bad).select("doc_id"))
    keyed = quality.sampling_keys(weighed.select(*columns, "log_weight"))
    return quality.draw(keyed, quality.share_like(keyed, target))


def quality_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents that resampling towards the labelled good ones draws, with their weights."""
    docs, labels = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")
    return good_documents(docs, labels, ["doc_id"])


def token_file_contents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as flat files of token ids and digest what a reader finds in them."""
    folder = job_dir(spark, "token_files", run_id())
    docs = read_table(spark, tables_dir, "documents")
    token_files.write_token_files(docs, folder, tokenizer_file("byte_bpe_50k.json"), end_id=2)
    return token_files.read_token_files(spark, folder).select(F.col("id").alias("doc_id"), "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def span_list(spans: Column) -> Column:
    """Spans as text: kind:begin:end, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["begin"], s["end"])), ",")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find passwords, access keys, long hex strings and other random-looking strings in all documents."""
    found = secrets.find_secrets(read_table(spark, tables_dir, "documents"))
    of = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint")
    known = F.filter("spans", lambda s: s["order"] < len(secrets.FORMS))
    return found.select(
        "doc_id", *[of(kind).alias(f"n_{kind}") for kind in secrets.FORMS], F.sha2(span_list(known), 256).alias("base_sha256"), span_list(F.col("spans")).alias("spans")
    )


def embedding_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Link all embeddings with a cosine of 0.95 or more; the smallest id of each group is kept."""
    found = embedding_dedup.link_vectors(read_table(spark, tables_dir, "embeddings"), cosine=0.95)
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack all documents into sequences of at most 4096 tokens; one row for each piece of a document."""
    docs = read_table(spark, tables_dir, "documents")
    pieces = packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json"), end_id=2)
    length = (F.octet_length("ids") / 4).cast("bigint")
    return pieces.select("doc_id", "start", length.alias("length"), F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def frequent_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2000 phrases of each language whose words attract each other most."""
    return phrases.find_phrases(read_table(spark, tables_dir, "documents"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations and digest the turns and the learned text that are read back from the result."""
    out = chat.format_conversations(turns).withColumn("turns", chat.parse_turns(F.col("formatted")))
    loss = chat.loss_text(F.col("formatted"), F.col("loss_spans"))
    digest = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return out.select(
        "conv_id", F.size("turns").cast("bigint").alias("n_turns"), F.sha2(digest, 256).alias("turns_sha256"),
        F.length(loss).cast("bigint").alias("loss_chars"), F.sha2(loss, 256).alias("loss_sha256"), F.length("formatted").cast("bigint").alias("formatted_chars"),
    )
