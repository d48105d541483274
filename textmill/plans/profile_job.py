"""Whole text-profile jobs: a folder of free-text files to a frequency report.

Each line read is one document. The four feature counts are computed in
one scan and one shuffle and saved to an intermediate Parquet store
(replaced on every run), from which the report is written:

* unranked: ``label+item<TAB>n`` lines sorted by the key ``label+item``;
* ranked: ``n<TAB>label+item`` lines by count descending, then kind, then item.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textmill.operators import profile
from textmill.operators.dictionary import TextRules
from textmill.sources.lines import number_written_lines, read_lines, spread
from textmill.sources.sinks import checkpoint_counts, write_ordered_lines
from textmill.functions.text import strip_one_cr


def profile_counts_from_files(spark: SparkSession, input_path: str, rules: TextRules) -> DataFrame:
    """``kind, item, n`` over every line of every file under ``input_path``."""
    lines = spread(read_lines(spark, input_path)).select(strip_one_cr(F.col("value")).alias("line"))
    return profile.text_profile_counts(lines, rules)


def run_text_profile_report(
    spark: SparkSession, input_path: str, output: str, store: str, rules: TextRules, single_file: bool = False
) -> None:
    counts = checkpoint_counts(profile_counts_from_files(spark, input_path, rules), store)
    key = F.concat(profile.kind_label(F.col("kind")), F.col("item"))
    write_ordered_lines(counts, profile.key_value_line(counts), [key], output, single_file)


def write_ranked_report(counts: DataFrame, output: str, single_file: bool = False) -> None:
    """Write ``n<TAB>label+item`` lines, highest count first, then by kind and item."""
    order = [F.col("n").desc(), F.col("kind"), F.col("item")]
    write_ordered_lines(counts, profile.ranked_line(counts), order, output, single_file)


def run_ranked_profile_report(
    spark: SparkSession, input_path: str, output: str, store: str, rules: TextRules, single_file: bool = False
) -> None:
    write_ranked_report(checkpoint_counts(profile_counts_from_files(spark, input_path, rules), store), output, single_file)


def read_report(spark: SparkSession, output: str) -> DataFrame:
    """``pos, line``: each written line with its 1-based line number."""
    return number_written_lines(spark, output, []).select(F.col("pos").cast("bigint").alias("pos"), F.col("value").alias("line"))
