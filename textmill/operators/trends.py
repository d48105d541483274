"""What is new in each export file: terms that a clearly larger share of posts uses than before."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: The log-likelihood ratio that chance exceeds once in a thousand comparisons.
CLEARLY_MORE = 10.83


def _surprise(seen: Column, expected: Column) -> Column:
    return F.when(seen > 0, seen * F.log(seen / expected)).otherwise(0.0)


def trending_terms(posts: DataFrame, terms: DataFrame, least_score: float = CLEARLY_MORE) -> DataFrame:
    """``source_file, term, n_posts, n_before, score`` for the terms on the rise in each file.

    ``posts`` has ``line_id, source_file, doc_id``, ``terms`` has
    ``source_file, doc_id, term``. Files follow each other by their smallest
    line id; a post counts once in each file that has it. The score is the
    log-likelihood ratio of the term's share in the file and in all files
    before. Terms are counted inside each task before they are compared, so
    the windows hold one row for each file.
    """
    files = posts.groupBy("source_file").agg(F.min("line_id").alias("start"), F.count_distinct("doc_id").alias("all"))
    earlier = Window.rowsBetween(Window.unboundedPreceding, -1)
    files = files.withColumn("all_before", F.coalesce(F.sum("all").over(earlier.orderBy("start", "source_file")), F.lit(0)))
    counts = terms.distinct().groupBy("source_file", "term").agg(F.count(F.lit(1)).alias("n_posts"))
    before = F.sum("n_posts").over(earlier.partitionBy("term").orderBy("start", "source_file"))
    both = counts.join(files, "source_file").withColumn("n_before", F.coalesce(before, F.lit(0)))
    a, b, here, past = (F.col(name) for name in ("n_posts", "n_before", "all", "all_before"))
    share = (a + b) / (here + past)
    score = 2 * (
        _surprise(a, here * share) + _surprise(b, past * share)
        + _surprise(here - a, here * (1 - share)) + _surprise(past - b, past * (1 - share))
    )
    risen = both.where((past > 0) & (a * past > b * here)).withColumn("score", score).where(F.col("score") >= least_score)
    return risen.select("source_file", "term", "n_posts", "n_before", "score")
