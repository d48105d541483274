"""The whole TF-IDF job: a folder of post export files to one vector line per post.

Three stages, each writing its own saved output under a work folder so
that a stopped job can restart from what is complete:

1. counts: read every file as lines, count N over all lines, parse and
   segment the posts, and save TF and N;
2. document frequency: read the saved TF only and save DF;
3. weights: read saved TF, N and DF (dropping damaged lines), weight the
   terms and write the vector lines to the target, replacing older output.

When a stage ends, its manifest records what it was made from (input
listing, lexicon, stop list and parameters) and the listing of what it
wrote. Its output is reused only while both still hold; any other output
under that name is partial, stale or foreign and is rewritten.
"""

from __future__ import annotations

import hashlib
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textmill.operators import tfidf
from textmill.operators.dictionary import TextRules
from textmill.operators.tokens import remove_stopwords, segment_docs
from textmill.session import (
    listing_digest,
    read_small_text,
    write_small_text,
)
from textmill.sources import term_stats
from textmill.sources.lines import read_lines, spread
from textmill.sources.posts import ingest_post_text

STAGES = ("counts", "df", "weights")


def _manifest_path(work: str, stage: str) -> str:
    return f"{work.rstrip('/')}/stages/{stage}"


def _rules_digest(rules: TextRules) -> str:
    """Digest of every word that decides how posts are cut and filtered."""
    parts: list = [rules.han_words, rules.stop_terms]
    for table in (rules.han_lexicon, rules.stop_table):
        if table is not None:
            mixed = F.xxhash64("word").cast("decimal(38,0)")
            parts.append([str(value) for value in table.agg(F.count(F.lit(1)), F.sum(mixed)).first()])
    return hashlib.sha256(json.dumps(parts).encode()).hexdigest()


def _stage_outputs(work: str, output: str, stage: str) -> list[str]:
    if stage == "counts":
        return [term_stats.stat_path(work, "tf"), term_stats.stat_path(work, "size")]
    if stage == "df":
        return [term_stats.stat_path(work, "df")]
    return [output]


def _manifest(spark: SparkSession, work: str, output: str, stage: str, made_from: dict) -> str:
    listings = [listing_digest(spark, path) for path in _stage_outputs(work, output, stage)]
    return json.dumps({**made_from, "stage": stage, "written": listings}, sort_keys=True)


def post_tokens(lines: DataFrame, rules: TextRules) -> DataFrame:
    """Stop-word-free post tokens ``doc_id, pos, term`` from raw export lines."""
    posts = ingest_post_text(lines)
    return remove_stopwords(segment_docs(posts, rules, ["doc_id"]), rules)


def run_counts_stage(spark: SparkSession, input_path: str, work: str, rules: TextRules) -> None:
    """Save TF and N. N counts every line read, blank and rejected ones included."""
    lines = read_lines(spark, input_path).select("value")
    tf = tfidf.term_frequency(post_tokens(spread(lines), rules))
    term_stats.write_tf(tf, work)
    term_stats.write_size(tfidf.corpus_size(lines), work)


def run_df_stage(spark: SparkSession, work: str) -> None:
    """Save DF, computed from the saved TF output alone."""
    tf = term_stats.load_tf(spark, work)
    term_stats.write_df(tfidf.document_frequency(tf), work)


def run_weights_stage(spark: SparkSession, work: str, output: str, idf: str = "integer") -> None:
    """Weight the saved TF rows and write one vector line per post to ``output``."""
    tf = term_stats.load_tf(spark, work)
    size = term_stats.load_size(spark, work)
    df = term_stats.load_df(spark, work)
    weights = tfidf.tfidf_weights(tf, df, size, idf)
    lines = tfidf.document_vector_lines(tfidf.document_vectors(weights))
    lines.select("line").write.mode("overwrite").text(output)


def run_tfidf_job(
    spark: SparkSession,
    input_path: str,
    output: str,
    work: str,
    rules: TextRules,
    idf: str = "integer",
) -> list[str]:
    """Run or resume the three stages; returns the names of the stages that ran."""
    made_from = {"input": listing_digest(spark, input_path), "rules": _rules_digest(rules)}
    ran: list[str] = []
    for stage in STAGES:
        if stage == "weights":
            made_from["idf"] = idf
        recorded = read_small_text(spark, _manifest_path(work, stage))
        if not ran and recorded == _manifest(spark, work, output, stage, made_from):
            continue
        if stage == "counts":
            run_counts_stage(spark, input_path, work, rules)
        elif stage == "df":
            run_df_stage(spark, work)
        else:
            run_weights_stage(spark, work, output, idf)
        write_small_text(spark, _manifest_path(work, stage), _manifest(spark, work, output, stage, made_from))
        ran.append(stage)
    return ran


def read_vector_lines(spark: SparkSession, output: str) -> DataFrame:
    """``doc_id, line`` for every line written by the job."""
    return spark.read.text(output).select(
        F.substring_index("value", "\t", 1).alias("doc_id"), F.col("value").alias("line")
    )
