"""Parse-and-quarantine jobs: accepted rows and rejected lines in separate outputs.

One scan classifies every line and one write stores it under
``status=accepted`` or ``status=rejected``, so bad input is kept apart
from good input without reading the source twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textmill.session import new_work_dir, path_exists
from textmill.sources.posts import classify_post_lines
from textmill.sources.readings import classify_reading_lines

POST_COLUMNS = ["line_id", "doc_id", "text"]
READING_COLUMNS = ["line_id", "ts", "year", "temp", "line"]
REJECT_COLUMNS = ["line_id", "source_file", "value", "reason"]


def write_split(classified: DataFrame, path: str, accepted_cols: list[str], mode: str = "overwrite") -> None:
    status = F.when(F.col("reason").isNull(), F.lit("accepted")).otherwise(F.lit("rejected"))
    keep = list(dict.fromkeys(accepted_cols + REJECT_COLUMNS))
    classified.select(*keep, status.alias("status")).write.mode(mode).partitionBy("status").parquet(path)


def read_accepted(spark: SparkSession, path: str, accepted_cols: list[str]) -> DataFrame:
    return spark.read.parquet(f"{path}/status=accepted").select(*accepted_cols)


def read_rejected(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(f"{path}/status=rejected").select(*REJECT_COLUMNS)


def _read_rejected_or_empty(spark: SparkSession, path: str, like: DataFrame) -> DataFrame:
    if path_exists(spark, f"{path}/status=rejected"):
        return read_rejected(spark, path)
    return like.select(*REJECT_COLUMNS).limit(0)


def split_post_lines(spark: SparkSession, lines: DataFrame, path: str | None = None) -> DataFrame:
    """Store accepted posts and rejected post lines apart; return the rejected lines."""
    path = path or new_work_dir(spark, "post-quarantine")
    classified = classify_post_lines(lines)
    write_split(classified, path, POST_COLUMNS)
    return _read_rejected_or_empty(spark, path, classified)


def split_reading_lines(spark: SparkSession, lines: DataFrame, path: str | None = None) -> DataFrame:
    """Store parsed readings and rejected log lines apart; return the rejected lines."""
    path = path or new_work_dir(spark, "reading-quarantine")
    classified = classify_reading_lines(lines)
    write_split(classified, path, READING_COLUMNS)
    return _read_rejected_or_empty(spark, path, classified)
