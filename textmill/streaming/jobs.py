"""Streaming versions of the batch jobs, built on Structured Streaming.

Inputs are folders that receive new Parquet files of raw lines
(``line_id, source_file, value``). Each job keeps its progress in a
checkpoint folder, so a stopped job resumes after the last committed
micro-batch. Counts are kept in result tables to which each micro-batch adds
its own part (:mod:`textmill.streaming.store`); nothing is held in memory
between batches, and late lines simply count when they arrive.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from textmill.functions.text import strip_one_cr
from textmill.operators import profile, tfidf
from textmill.operators.dictionary import TextRules
from textmill.operators.readings import year_bucket
from textmill.operators.tokens import remove_stopwords, segment_docs
from textmill.sources.posts import classify_post_lines
from textmill.sources.readings import classify_reading_lines
from textmill.streaming import store

LINE_SCHEMA = "line_id bigint, source_file string, value string"


FILES_PER_BATCH = 16


def line_stream(spark: SparkSession, input_path: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Raw lines from Parquet files arriving in ``input_path``, at most ``files_per_batch`` per micro-batch."""
    return spark.readStream.schema(LINE_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(input_path)


def _run(writer, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


TERM_COUNTS = store.Table("doc_id string, term string, tf bigint", ("doc_id", "term"), {"tf": "sum"})
LINE_COUNT = store.Table("key string, n_docs bigint", ("key",), {"n_docs": "sum"})
ITEM_COUNTS = store.Table("item string, n bigint", ("item",), {"n": "sum"})
PROFILE_COUNTS = store.Table("kind string, item string, n bigint", ("kind", "item"), {"n": "sum"})
YEAR_RANGES = store.Table(
    "year int, n_readings bigint, min_temp int, max_temp int", ("year",), {"n_readings": "sum", "min_temp": "min", "max_temp": "max"}
)


def _adding_job(
    lines: DataFrame, parts: dict[str, tuple[store.Table, Callable[[DataFrame], DataFrame]]], checkpoint: str, available_now: bool
) -> StreamingQuery:
    """Add each micro-batch to the tables in ``parts``: by path, the table and what a batch contributes to it."""

    def write(batch: DataFrame, batch_id: int) -> None:
        for path, (table, contribution) in parts.items():
            store.record(contribution(batch), path, batch_id)
            store.maybe_snapshot(batch.sparkSession, path, table, batch_id)

    return _run(lines.writeStream.foreachBatch(write), checkpoint, available_now)


# ------------------------------------------------------------- posts


def ingest_posts_stream(
    spark: SparkSession, input_path: str, output: str, checkpoint: str, available_now: bool = True,
    files_per_batch: int = FILES_PER_BATCH,
) -> StreamingQuery:
    """Append accepted posts to ``output/accepted`` and rejected lines to ``output/rejected``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        classified = classify_post_lines(batch).persist()
        accepted = classified.where(F.col("reason").isNull()).select("line_id", "doc_id", "text")
        rejected = classified.where(F.col("reason").isNotNull()).select("line_id", "source_file", "value", "reason")
        accepted.write.mode("overwrite").parquet(f"{output}/accepted/batch_id={batch_id}")
        rejected.write.mode("overwrite").parquet(f"{output}/rejected/batch_id={batch_id}")
        classified.unpersist()

    return _run(line_stream(spark, input_path, files_per_batch).writeStream.foreachBatch(write), checkpoint, available_now)


def post_counts_stream(
    spark: SparkSession, input_path: str, output: str, checkpoint: str, rules: TextRules, available_now: bool = True,
    files_per_batch: int = FILES_PER_BATCH,
) -> StreamingQuery:
    """Keep the term counts of every post, and the number of lines N, current as lines arrive.

    A repeated id adds to its post's counts. Document frequencies and
    weights follow from these two tables when they are read, so a growing N
    or DF rewrites nothing.
    """

    def term_counts(batch: DataFrame) -> DataFrame:
        posts = classify_post_lines(batch).where(F.col("reason").isNull())
        return tfidf.term_frequency(remove_stopwords(segment_docs(posts, rules, ["line_id", "doc_id"]), rules))

    def line_count(batch: DataFrame) -> DataFrame:
        return batch.agg(F.count(F.lit(1)).alias("n_docs")).select(F.lit("lines").alias("key"), "n_docs")

    parts = {f"{output}/tf": (TERM_COUNTS, term_counts), f"{output}/n": (LINE_COUNT, line_count)}
    return _adding_job(line_stream(spark, input_path, files_per_batch), parts, checkpoint, available_now)


def read_term_frequency(spark: SparkSession, output: str) -> DataFrame:
    """Current ``doc_id, term, tf``."""
    return store.current(spark, f"{output}/tf", TERM_COUNTS)


def _read_size(spark: SparkSession, output: str) -> DataFrame:
    return store.current(spark, f"{output}/n", LINE_COUNT).select("n_docs")


def read_document_frequency(spark: SparkSession, output: str) -> DataFrame:
    """Current ``term, df, n_docs``."""
    df = tfidf.document_frequency(read_term_frequency(spark, output))
    return df.withColumn("n_docs", _read_size(spark, output).scalar())


def read_tfidf_weights(spark: SparkSession, output: str, idf: str = "integer") -> DataFrame:
    """Current ``doc_id, term, tf, df, n_docs, weight``."""
    tf = read_term_frequency(spark, output)
    weights = tfidf.tfidf_weights(tf, tfidf.document_frequency(tf), _read_size(spark, output), idf)
    return weights.select("doc_id", "term", "tf", "df", "n_docs", "weight")


# --------------------------------------------------------- free text


def _text_lines(lines: DataFrame) -> DataFrame:
    return lines.select("line_id", strip_one_cr(F.col("value")).alias("line"))


def token_counts_stream(
    spark: SparkSession, input_path: str, output: str, checkpoint: str, rules: TextRules, available_now: bool = True,
    files_per_batch: int = FILES_PER_BATCH,
) -> StreamingQuery:
    """Keep ``item, n`` current: how often each token occurs in the free text."""
    parts = {output: (ITEM_COUNTS, lambda batch: profile.token_counts(_text_lines(batch), rules))}
    return _adding_job(line_stream(spark, input_path, files_per_batch), parts, checkpoint, available_now)


def profile_counts_stream(
    spark: SparkSession, input_path: str, output: str, checkpoint: str, rules: TextRules, available_now: bool = True,
    files_per_batch: int = FILES_PER_BATCH,
) -> StreamingQuery:
    """All four profile features; each arriving line is ranked for keywords on its own."""
    parts = {output: (PROFILE_COUNTS, lambda batch: profile.text_profile_counts(_text_lines(batch), rules))}
    return _adding_job(line_stream(spark, input_path, files_per_batch), parts, checkpoint, available_now)


# ---------------------------------------------------------- readings


def readings_stream(
    spark: SparkSession, input_path: str, output: str, checkpoint: str, available_now: bool = True,
    files_per_batch: int = FILES_PER_BATCH,
) -> StreamingQuery:
    """Append parsed readings to ``output/table`` (partitioned by bucket), bad lines to ``output/quarantine``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        classified = classify_reading_lines(batch).persist()
        good = classified.where(F.col("reason").isNull()).select(
            "line_id", year_bucket(F.col("year")).alias("bucket"), "year", "temp", "ts", "line",
            F.lit(batch_id).alias("batch_id"),
        )
        good.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
            "bucket", "batch_id"
        ).parquet(f"{output}/table")
        bad = classified.where(F.col("reason").isNotNull()).select("line_id", "source_file", "value", "reason")
        bad.write.mode("overwrite").parquet(f"{output}/quarantine/batch_id={batch_id}")
        classified.unpersist()

    return _run(line_stream(spark, input_path, files_per_batch).writeStream.foreachBatch(write), checkpoint, available_now)


def year_range_stream(
    spark: SparkSession, input_path: str, output: str, checkpoint: str, available_now: bool = True,
    files_per_batch: int = FILES_PER_BATCH,
) -> StreamingQuery:
    """Keep each year's number of readings and its temperature range current."""

    def ranges(batch: DataFrame) -> DataFrame:
        readings = classify_reading_lines(batch).where(F.col("reason").isNull())
        return readings.groupBy("year").agg(
            F.count(F.lit(1)).alias("n_readings"), F.min("temp").alias("min_temp"), F.max("temp").alias("max_temp")
        )

    return _adding_job(line_stream(spark, input_path, files_per_batch), {output: (YEAR_RANGES, ranges)}, checkpoint, available_now)
