"""Saved TF-IDF statistics as tab-separated text: TF, corpus size N and DF.

Each statistic is its own output folder so a later stage can read exactly
what it needs and restart from it:

* ``tf/``: ``doc_id<TAB>term<TAB>tf``
* ``size/``: the single line ``count<TAB>N``
* ``df/``: ``term<TAB>df``

Readers drop damaged lines (wrong field count, a count that is not ASCII
digits) instead of failing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SIZE_KEY = "count"
_DIGITS = r"^[0-9]+\z"


def stat_path(root: str, stat: str) -> str:
    return f"{root.rstrip('/')}/{stat}"


def write_tf(tf: DataFrame, root: str, mode: str = "overwrite") -> None:
    line = F.concat_ws("\t", "doc_id", "term", F.col("tf").cast("string"))
    tf.select(line.alias("value")).write.mode(mode).text(stat_path(root, "tf"))


def write_size(size: DataFrame, root: str, mode: str = "overwrite") -> None:
    line = F.concat(F.lit(SIZE_KEY + "\t"), F.col("n_docs").cast("string"))
    size.select(line.alias("value")).coalesce(1).write.mode(mode).text(stat_path(root, "size"))


def write_df(df: DataFrame, root: str, mode: str = "overwrite") -> None:
    line = F.concat_ws("\t", "term", F.col("df").cast("string"))
    df.select(line.alias("value")).write.mode(mode).text(stat_path(root, "df"))


def save_term_stats(tf: DataFrame, size: DataFrame, df: DataFrame, root: str) -> None:
    """Write the three statistics, replacing older outputs."""
    write_tf(tf, root)
    write_size(size, root)
    write_df(df, root)


def _fields(spark: SparkSession, path: str, n: int) -> DataFrame:
    parts = F.split(F.col("value"), "\t")
    lines = spark.read.text(path).select(parts.alias("f"))
    last = F.get(F.col("f"), n - 1)
    good = (F.size("f") == n) & last.rlike(_DIGITS) & last.try_cast("bigint").isNotNull()
    return lines.where(good)


def load_tf(spark: SparkSession, root: str) -> DataFrame:
    """``doc_id, term, tf`` from lines with exactly three fields and a numeric count."""
    f = _fields(spark, stat_path(root, "tf"), 3)
    return f.select(
        F.get("f", 0).alias("doc_id"),
        F.get("f", 1).alias("term"),
        F.get("f", 2).cast("bigint").alias("tf"),
    )


def load_size(spark: SparkSession, root: str) -> DataFrame:
    """``n_docs`` from the line ``count<TAB>N``."""
    f = _fields(spark, stat_path(root, "size"), 2)
    return f.where(F.get("f", 0) == SIZE_KEY).select(F.get("f", 1).cast("bigint").alias("n_docs"))


def load_df(spark: SparkSession, root: str) -> DataFrame:
    """``term, df`` from lines with exactly two fields and a numeric count."""
    f = _fields(spark, stat_path(root, "df"), 2)
    return f.select(F.get("f", 0).alias("term"), F.get("f", 1).cast("bigint").alias("df"))


def stats_as_rows(tf: DataFrame | None, size: DataFrame | None, df: DataFrame | None) -> DataFrame:
    """One table ``stat, doc_id, term, n`` holding whichever statistics are given."""
    parts = []
    if tf is not None:
        parts.append(tf.select(F.lit("tf").alias("stat"), "doc_id", "term", F.col("tf").alias("n")))
    if size is not None:
        parts.append(
            size.select(
                F.lit("size").alias("stat"),
                F.lit(None).cast("string").alias("doc_id"),
                F.lit(None).cast("string").alias("term"),
                F.col("n_docs").alias("n"),
            )
        )
    if df is not None:
        parts.append(
            df.select(
                F.lit("df").alias("stat"),
                F.lit(None).cast("string").alias("doc_id"),
                "term",
                F.col("df").alias("n"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def load_term_stats(spark: SparkSession, root: str) -> DataFrame:
    """All three saved statistics read back as ``stat, doc_id, term, n``."""
    return stats_as_rows(load_tf(spark, root), load_size(spark, root), load_df(spark, root))
