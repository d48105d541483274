"""Term statistics and TF-IDF weights over post tokens.

Plan shape: token rows are pre-aggregated inside each task and shuffled
once on (doc_id, term) for TF; DF is a second, map-side-combined count
of the TF rows by term, so a term found in most posts sends one partial
row per task; the TF-DF join is left to adaptive execution, which
broadcasts DF when its measured size is small and otherwise splits the
skewed join partitions of very common terms. N is a single-row aggregate
read as a scalar subquery.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Weight layout: grouping commas, at most 5 decimals, half-even rounding.
WEIGHT_FORMAT = "#,##0.#####"


def term_frequency(tokens: DataFrame) -> DataFrame:
    """``doc_id, term, tf``: token rows per (post, term); lines sharing an id add up."""
    return tokens.groupBy("doc_id", "term").agg(F.count(F.lit(1)).alias("tf"))


def document_frequency(tf: DataFrame) -> DataFrame:
    """``term, df``: the number of distinct posts holding each term.

    Counted as the posts whose ``tf`` is positive, which is every TF row.
    Reading ``tf`` keeps the TF aggregate intact in this branch, so Spark
    reuses the TF shuffle instead of tokenising the corpus a second time.
    """
    return tf.groupBy("term").agg(F.count_if(F.col("tf") > 0).alias("df"))


def corpus_size(lines: DataFrame) -> DataFrame:
    """``n_docs``: every input line counts, rejected and repeated ones included."""
    return lines.agg(F.count(F.lit(1)).alias("n_docs"))


def attach_corpus_size(tf: DataFrame, size: DataFrame) -> DataFrame:
    """Every TF row with ``n_docs``, read from the single-row ``size`` as a scalar subquery."""
    return tf.withColumn("n_docs", size.select("n_docs").scalar())


def attach_document_frequency(tf: DataFrame, df: DataFrame) -> DataFrame:
    return tf.join(df, on="term", how="inner")


def idf_factor(n_docs: Column, df: Column, idf: str = "integer") -> Column:
    """``ln(N div df)`` (integer division, the default) or ``ln(N / df)``."""
    if idf == "integer":
        # (N - N mod df) is a multiple of df, so this quotient is exact.
        quotient = ((n_docs - F.pmod(n_docs, df)) / df).cast("bigint")
        return F.ln(quotient)
    if idf == "real":
        return F.ln(n_docs / df)
    raise ValueError(f"idf must be 'integer' or 'real', not {idf!r}")


def tfidf_weights(tf: DataFrame, df: DataFrame, size: DataFrame, idf: str = "integer") -> DataFrame:
    """``doc_id, term, tf, df, n_docs, weight`` with ``weight = tf * idf``.

    No smoothing or normalisation: with integer division a term in more
    than half of the posts weighs 0, and such rows stay.
    """
    joined = attach_document_frequency(attach_corpus_size(tf, size), df)
    weight = F.col("tf") * idf_factor(F.col("n_docs"), F.col("df"), idf)
    return joined.select("doc_id", "term", "tf", "df", "n_docs", weight.alias("weight"))


def document_vectors(weights: DataFrame) -> DataFrame:
    """``doc_id, terms``: each post's (term, weight) entries sorted by term."""
    entries = F.struct(F.col("term"), F.col("weight"))
    return weights.groupBy("doc_id").agg(F.array_sort(F.collect_list(entries)).alias("terms"))


def format_weight(weight: Column) -> Column:
    return F.call_function("format_number", weight, F.lit(WEIGHT_FORMAT))


def vector_line(doc_id: Column, terms: Column, sep: str = "") -> Column:
    """``doc_id`` then, per entry, a TAB and the term joined to its formatted weight."""
    rendered = F.transform(terms, lambda e: F.concat(e["term"], F.lit(sep), format_weight(e["weight"])))
    return F.concat_ws("\t", doc_id, rendered)


def document_vector_lines(vectors: DataFrame, sep: str = "") -> DataFrame:
    return vectors.select("doc_id", vector_line(F.col("doc_id"), F.col("terms"), sep).alias("line"))


def top_weighted_terms(weights: DataFrame, k: int = 3) -> DataFrame:
    """``doc_id, rank, term, weight``: the ``k`` heaviest terms of each post.

    The rank filter lets Spark keep only ``k`` rows per post in each task
    before the shuffle, so a post with a huge vocabulary is never
    gathered whole.
    """
    w = Window.partitionBy("doc_id").orderBy(F.col("weight").desc(), F.col("term"))
    ranked = weights.select("doc_id", "term", "weight", F.row_number().over(w).alias("rank"))
    return ranked.where(F.col("rank") <= k).select(
        "doc_id", F.col("rank").cast("int").alias("rank"), "term", "weight"
    )


def top_posts_per_term(weights: DataFrame, k: int = 10) -> DataFrame:
    """``term, rank, doc_id, weight, df``: the ``k`` posts in which each term weighs most.

    As in :func:`top_weighted_terms`, each task keeps ``k`` rows per term
    before the shuffle.
    """
    w = Window.partitionBy("term").orderBy(F.col("weight").desc(), F.col("doc_id"))
    ranked = weights.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("term", "rank", "doc_id", "weight", "df")


def corpus_vocabulary(tf: DataFrame, size: DataFrame) -> DataFrame:
    """``term, df, cf, idf, idf_real`` for every term."""
    per_term = tf.groupBy("term").agg(F.count_if(F.col("tf") > 0).alias("df"), F.sum("tf").alias("cf"))
    with_n = per_term.withColumn("n_docs", size.select("n_docs").scalar())
    return with_n.select(
        "term",
        "df",
        F.col("cf").cast("bigint").alias("cf"),
        idf_factor(F.col("n_docs"), F.col("df"), "integer").alias("idf"),
        idf_factor(F.col("n_docs"), F.col("df"), "real").alias("idf_real"),
    )


def duplicate_post_ids(posts: DataFrame) -> DataFrame:
    """``doc_id, n_lines, n_texts, first_line_id`` for ids on two or more lines.

    Ids are counted first (a shuffle of ids only); texts are compared only
    for the ids that repeat.
    """
    per_id = posts.groupBy("doc_id").agg(
        F.count(F.lit(1)).alias("n_lines"), F.min("line_id").alias("first_line_id")
    )
    repeated = per_id.where(F.col("n_lines") >= 2)
    texts = (
        posts.join(repeated.select("doc_id"), on="doc_id", how="left_semi")
        .groupBy("doc_id")
        .agg(F.count_distinct("text").alias("n_texts"))
    )
    return repeated.join(texts, on="doc_id", how="inner").select(
        "doc_id", "n_lines", "n_texts", "first_line_id"
    )
