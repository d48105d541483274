"""Line-oriented text files: reading folders as lines and writing tables as files."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textmill.operators.positions import ordered_positions

# Lines that one task writes when a table is exported.
ROWS_PER_FILE = 2_000_000
# Lines whose text one task processes.
LINES_PER_TASK = 100_000


def spread(df: DataFrame, lines_per_task: int = LINES_PER_TASK) -> DataFrame:
    """Give a scan of lines at least one partition per core and at most about ``lines_per_task`` lines in each.

    Lines compress well, so one split of a file can hold millions of them,
    and their terms take many times the room. A file stored as a single row
    group isn't split at all. Scans in enough partitions are left alone.
    """
    tasks = max(df.sparkSession.sparkContext.defaultParallelism, math.ceil(df.count() / lines_per_task))
    if df.rdd.getNumPartitions() >= tasks:
        return df
    # Rows with an id differ, and hashing them needs no sort. Lines alone may be equal, so they are dealt in turn.
    return df.repartition(tasks, *(df.columns if len(df.columns) > 1 else []))


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Every line of every file under ``path``; blank lines are rows.

    Lines end at LF, CR or CRLF, so a trailing carriage return is not part
    of the value. Hive-style folder names (``key=value``) become columns.
    """
    return spark.read.text(path)


def number_written_lines(spark: SparkSession, path: str, groups: list[str]) -> DataFrame:
    """``value`` and ``pos``, the 1-based number of each line within ``groups`` (partition columns; none: all lines).

    Part files are numbered on in name order, the order in which sorted
    ranges are written, and lines within a file as they stand there.
    """
    lines = spark.read.text(path).select(
        *groups,
        F.col("_metadata.file_name").alias("_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_row"),
        "value",
    )
    return ordered_positions(lines, groups, ["_file", "_block", "_row"]).select(*groups, "pos", "value")


def write_lines_by_source(
    table: DataFrame,
    path: str,
    source: str = "source_file",
    order: str = "line_id",
    value: str = "value",
    mode: str = "errorifexists",
    rows_per_file: int = ROWS_PER_FILE,
) -> None:
    """Write ``value`` lines into one folder per source, in ``order`` order.

    A source of up to ``rows_per_file`` lines is always one file. A larger
    one is cut into that many ranges of ``order`` as needed, each written by
    one task; its part files, in name order, continue one another.
    """
    sources = table.groupBy(source).agg(F.count(F.lit(1)).alias("_n"), F.min(order).alias("_low"), F.max(order).alias("_high"))
    total = sources.agg(F.sum("_n")).first()[0] or 0
    span = F.col("_high") - F.col("_low") + 1
    chunk = F.floor((F.col(order) - F.col("_low")) * F.ceil(F.col("_n") / rows_per_file) / span)
    (
        table.join(sources, source)
        .withColumn("_chunk", chunk)
        .repartitionByRange(max(1, math.ceil(total / rows_per_file)), source, "_chunk")
        .sortWithinPartitions(source, order)
        .select(source, value)
        .write.mode(mode)
        .partitionBy(source)
        .text(path)
    )
