"""Whole readings job: temperature log files to sorted, year-bucketed text outputs.

The target must not exist: the job refuses to write over earlier output.
In strict mode a well-dated line with a bad temperature fails the job. All
lines are then parsed and saved in the shared work folder before the target
is written, so a failed run leaves no target folder behind.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textmill.session import path_exists, reliable_checkpoint
from textmill.sources.lines import number_written_lines, read_lines, spread
from textmill.sources.readings import ingest_readings, ingest_readings_strict
from textmill.sources.sinks import write_year_buckets, year_bucket_fields


def run_year_buckets_job(spark: SparkSession, input_path: str, output: str, strict: bool = False) -> None:
    if path_exists(spark, output):
        raise FileExistsError(f"output folder already exists: {output}")
    lines = spread(read_lines(spark, input_path).select("value"))
    readings = reliable_checkpoint(ingest_readings_strict(lines)) if strict else ingest_readings(lines)
    write_year_buckets(readings, output)


def read_bucket_lines(spark: SparkSession, output: str) -> DataFrame:
    """``bucket, pos, year, temp, line``: each written line with its 1-based line number in its bucket."""
    numbered = number_written_lines(spark, output, ["bucket"])
    return year_bucket_fields(numbered).select("bucket", F.col("pos").cast("bigint").alias("pos"), "year", "temp", "line")
