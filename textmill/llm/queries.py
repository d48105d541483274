"""The corpus operators applied to the tables of a data folder."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textmill.llm.columns import whole_id, whole_text
from textmill.llm.decontamination import contained_items
from textmill.llm.language_id import identify_languages
from textmill.llm.line_dedup import drop_repeated_lines
from textmill.llm.packing import pack_documents
from textmill.llm.personal_data import FORMS, describe, find_personal_data
from textmill.llm.quality_rules import judge_documents
from textmill.llm.sharding import assign_shards, choose_shard, document_sizes, number_slots, shard_tree
from textmill.llm.simhash import near_duplicates
from textmill.llm.vector_codes import compress_vectors, with_label_error
from textmill.llm.web_archives import archive_and_read
from textmill.llm.wrappers import extract_text
from textmill.sources.lines import spread


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def _word_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def deduplicated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Lines of all documents without those that an earlier document has, as counts and a digest."""
    docs = _table(spark, sf_dir, "documents").select("doc_id", "text")
    n_lines = F.size(F.split(whole_text("text"), "\n")).cast("long")
    kept = drop_repeated_lines(docs.withColumn("n_lines", n_lines), n_dropped="n_dropped")
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def similar_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """SimHash fingerprint and group of near duplicates of every document."""
    found = near_duplicates(_table(spark, sf_dir, "documents"), words_per_shingle=3, max_bits=2)
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return found.select(F.col("doc").alias("doc_id"), digits.alias("fingerprint"), F.col("component").alias("component_id"))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality measures of every document and whether the rules keep it."""
    judged = judge_documents(_table(spark, sf_dir, "documents"), _table(spark, sf_dir, "labels"))
    return judged.select(
        F.col("doc").alias("doc_id"), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "stratum", "symbol_share", "repeat_share", "dup_line_share", "capital_share", "toxic_share",
    )


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 4096 tokens."""
    pieces = pack_documents(_table(spark, sf_dir, "documents"), _word_tokenizer(), end_id=2)
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the share of the item's shingles found in it."""
    found = contained_items(_table(spark, sf_dir, "documents"), _table(spark, sf_dir, "benchmark"))
    return found.select(F.col("doc").alias("doc_id"), F.col("item").alias("item_id"), "shingles", "containment")


def sharded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The shard of each document among 40, its slot there, and its shard if there were one more."""
    sized = document_sizes(_table(spark, sf_dir, "documents"))
    placed = number_slots(assign_shards(sized, shard_tree(40)))
    grown = choose_shard(whole_id("doc_id"), shard_tree(41))["shard"]
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", grown.alias("grown_shard"), "region", "rack"
    )


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every web page."""
    texts = extract_text(_table(spark, sf_dir, "pages"))
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every web page as it reads back from the archives it was written to."""
    records = archive_and_read(spark, _table(spark, sf_dir, "pages"))
    return records.select(
        F.col("id").alias("page_id"), "payload_bytes", "payload_digest", F.col("type").alias("record_type"), "refers_to"
    )


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal data in every document: how much of each kind, and where."""
    found = find_personal_data(spread(_table(spark, sf_dir, "documents")))
    counts = [
        F.size(F.filter("base", lambda s: s["order"] == order)).cast("long").alias(f"n_{kind}")
        for order, kind in enumerate(FORMS)
    ]
    return found.select(
        F.col("doc").alias("doc_id"), *counts, F.sha2(describe(F.col("base")), 256).alias("base_sha256"), describe(F.col("spans")).alias("spans")
    )


def vector_codes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every embedding as eight codebook entries, with the error of that and a digest of the codebooks."""
    codes = compress_vectors(_table(spark, sf_dir, "embeddings"), parts=8, entries=16, rounds=6, scale=4096)
    digest = hashlib.sha256(",".join(map(str, codes.codebooks.ravel().tolist())).encode()).hexdigest()
    return with_label_error(codes.rows).select(
        F.col("id").alias("vec_id"), F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of them, by a hash of the id."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    docs = _table(spark, sf_dir, "documents")
    found = identify_languages(docs, learn=~held_out)
    return found.select(
        F.col("doc").alias("doc_id"), (F.crc32(F.col("doc").cast("string")) % 4 == 2).alias("held_out"),
        F.col("lang").alias("lang_pred"), F.col("margin").alias("score"),
    )
