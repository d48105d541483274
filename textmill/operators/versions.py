"""The stored post table and its history, kept current as export lines arrive.

Each portion of lines has a folder of its own with two tables: ``current``,
the latest version of every post so far, and ``history``, the versions that
this portion ended. A portion that stopped midway is taken in again and
replaces what it had written.

One post may have any number of lines: places come from a sort that spreads
a post over many tasks, and a line meets the one before it by a join.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textmill.operators.positions import ordered_positions
from textmill.session import reliable_checkpoint

VERSION = "doc_id string, version int, text string, first_line_id bigint, n_lines bigint"


def next_versions(current: DataFrame, posts: DataFrame) -> DataFrame:
    """The versions in ``current``, continued and followed by those that ``posts`` begins, with ``is_current``.

    ``posts`` has ``line_id, doc_id, text``; all its lines come after those in
    ``current``. A line whose text is that of the line before repeats its version.
    """
    arrived = posts.select(
        "doc_id", F.lit(1).alias("version"), "text", F.col("line_id").alias("first_line_id"), F.lit(1).cast("long").alias("n_lines")
    )
    rows = reliable_checkpoint(ordered_positions(current.unionByName(arrived), ["doc_id"], ["first_line_id"]))
    before = rows.select("doc_id", (F.col("pos") + 1).alias("pos"), F.struct("text").alias("before"))
    begun = rows.join(before, ["doc_id", "pos"], "left").where(F.col("before").isNull() | ~F.col("before.text").eqNullSafe(F.col("text")))
    begun = reliable_checkpoint(ordered_positions(begun.drop("before"), ["doc_id"], ["pos"], pos="number"))
    following = begun.select("doc_id", (F.col("number") - 1).alias("number"), F.col("pos").alias("end"))
    posts_so_far = rows.groupBy("doc_id").agg(F.max("pos").alias("last"), F.max("version").alias("stored"))
    joined = begun.join(following, ["doc_id", "number"], "left").join(posts_so_far, "doc_id")
    return joined.select(
        "doc_id",
        # A stored version comes first and has the highest number until now.
        (F.col("stored") + F.col("number") - 1).cast("int").alias("version"),
        "text",
        "first_line_id",
        (F.coalesce("end", F.col("last") + 1) - F.col("pos") - 1 + F.col("n_lines")).alias("n_lines"),
        F.col("end").isNull().alias("is_current"),
    )


def take_portion(spark: SparkSession, posts: DataFrame, store: str, number: int) -> None:
    """Take in portion ``number`` (from 1) of ``posts`` on top of the tables in the folder ``store``."""
    current = spark.read.parquet(f"{store}/{number - 1}/current") if number > 1 else spark.createDataFrame([], VERSION)
    versions = reliable_checkpoint(next_versions(current, posts))
    versions.where("NOT is_current").drop("is_current").write.mode("overwrite").parquet(f"{store}/{number}/history")
    versions.where("is_current").drop("is_current").write.mode("overwrite").parquet(f"{store}/{number}/current")


def read_versions(spark: SparkSession, store: str, number: int) -> DataFrame:
    """``doc_id, version, text, first_line_id, n_lines, is_current`` after portion ``number``."""
    ended = [spark.read.parquet(f"{store}/{n}/history") for n in range(1, number + 1)]
    current = spark.read.parquet(f"{store}/{number}/current")
    return reduce(DataFrame.unionByName, ended).withColumn("is_current", F.lit(False)).unionByName(current.withColumn("is_current", F.lit(True)))
