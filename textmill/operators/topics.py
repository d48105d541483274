"""Topics that posts name between hash signs, and the words that mark them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from textmill.functions.text import trim_ascii
from textmill.operators.tfidf import idf_factor


def topics_of(text: Column) -> Column:
    """The texts between one ``#`` and the next, read in pairs from the left; empty ones are left out."""
    parts = F.split(text, "#")
    closed = F.filter(F.slice(parts, 1, F.size(parts) - 1), lambda part, i: i % 2 == 1)
    return F.filter(F.transform(closed, trim_ascii), lambda topic: topic != "")


def topic_report(posts: DataFrame, tf: DataFrame, df: DataFrame, size: DataFrame, k: int = 3) -> DataFrame:
    """``topic, n_posts, terms``: each topic with its posts and up to ``k`` terms that stand out in them.

    A term's score is its count over the topic's posts times its inverse
    document frequency; terms inside the topic's own text don't count.
    """
    on = posts.select("doc_id", F.explode(topics_of(F.col("text"))).alias("topic")).distinct()
    counts = on.groupBy("topic").agg(F.count(F.lit(1)).alias("n_posts"))
    used = on.join(tf, "doc_id").groupBy("topic", "term").agg(F.sum("tf").alias("n"))
    scored = (
        used.where(~F.contains("topic", "term")).join(df, "term")
        .withColumn("n_docs", size.select("n_docs").scalar())
        .withColumn("score", F.round(F.col("n") * idf_factor(F.col("n_docs"), F.col("df")), 6))
    )
    best = Window.partitionBy("topic").orderBy(F.desc("score"), "term")
    top = scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    terms = top.groupBy("topic").agg(F.transform(F.array_sort(F.collect_list(F.struct("rank", "term"))), lambda t: t["term"]).alias("terms"))
    none = F.array().cast("array<string>")
    return counts.join(terms, "topic", "left").select("topic", "n_posts", F.coalesce("terms", none).alias("terms"))
