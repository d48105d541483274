"""Phrases that many lines share: series of terms within a sentence, with the exact number of lines.

A phrase can only be frequent if all series within it are. So lengths are
searched in steps, 1, 2, 3-4, 5-8 and so on, and before each step the texts
are cut down to the runs in which every series of the last length was
frequent. The number of steps grows with the logarithm of the longest phrase.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from textmill.session import reliable_checkpoint


def _series(run: Column, lengths: range) -> Column:
    """The phrase of every series of terms in ``run`` that has one of ``lengths``."""

    def starting_at(start: Column) -> Column:
        of_length = lambda n: F.array_join(F.slice(run, start + 1, n), " ")
        fitting = F.filter(F.array(*map(F.lit, lengths)), lambda n: start + n <= F.size(run))
        return F.transform(fitting, of_length)

    return F.flatten(F.transform(run, lambda _, start: starting_at(start)))


def _shared(texts: DataFrame, lengths: range, min_lines: int) -> DataFrame:
    """``n_terms, phrase, n_lines`` for the phrases of these lengths in at least ``min_lines`` lines."""
    # Strings are hashed to find the distinct ones; structs would be compared each with each.
    within = F.array_distinct(F.flatten(F.transform("runs", lambda run: _series(run, lengths))))
    counts = texts.select("n", F.explode(within).alias("phrase")).groupBy("phrase").agg(F.sum("n").alias("n_lines"))
    return counts.where(F.col("n_lines") >= min_lines).select(F.size(F.split("phrase", " ")).alias("n_terms"), "phrase", "n_lines")


def _cut_to(texts: DataFrame, shared: DataFrame, length: int) -> DataFrame:
    """``texts`` with only those runs longer than ``length`` whose every series of that length is in ``shared``."""
    each = texts.select("text_id", "n", F.posexplode("runs").alias("run_no", "run")).where(F.size("run") > length)
    starts = F.transform(F.slice("run", 1, F.size("run") - length + 1), lambda _, start: F.struct(
        start.alias("start"), F.slice("run", start + 1, length).alias("terms")))
    places = each.select("text_id", "n", "run_no", F.inline(starts)).withColumn("phrase", F.array_join("terms", " "))
    # Partitioned by text once, for the window and both groupings.
    places = places.join(shared.select("phrase"), "phrase", "left_semi").repartition("text_id")
    # Starts in a row keep the same distance to their number.
    number = F.row_number().over(Window.partitionBy("text_id", "run_no").orderBy("start"))
    runs = places.withColumn("island", F.col("start") - number).groupBy("text_id", "n", "run_no", "island").agg(
        F.array_sort(F.collect_list(F.struct("start", F.get("terms", F.lit(0)).alias("term")))).alias("first"),
        F.max_by("terms", "start").alias("last"),
    )
    run = F.concat(F.transform("first", lambda x: x["term"]), F.slice("last", 2, length))
    return runs.where(F.size("first") > 1).groupBy("text_id", "n").agg(F.collect_list(run).alias("runs"))


def _without_parts(phrases: DataFrame) -> DataFrame:
    """``phrases`` without those that a longer one contains and equals in lines.

    Counts never rise with length, so comparing with one term more is enough.
    """
    terms = F.split("phrase", " ")
    parts = F.array(F.slice(terms, 1, F.col("n_terms") - 1), F.slice(terms, 2, F.col("n_terms") - 1))
    contained = phrases.select(F.explode(parts).alias("part"), "n_lines").select(F.array_join("part", " ").alias("phrase"), "n_lines")
    return phrases.join(contained, ["phrase", "n_lines"], "left_anti")


def frequent_phrases(lines: DataFrame, min_lines: int = 10) -> DataFrame:
    """``phrase, n_terms, n_lines``: series of two or more terms that at least ``min_lines`` lines have.

    ``lines`` has ``sentences``, an array of term arrays, one row per line.
    A phrase counts once a line and never crosses sentences; it is left out
    if a longer one that contains it is in as many lines. Equal lines are
    searched once, for all of them. Lines without sentences add nothing.
    """
    distinct = lines.where(F.size("sentences") > 0).groupBy(F.col("sentences").alias("runs")).agg(F.count(F.lit(1)).alias("n"))
    texts = reliable_checkpoint(distinct.withColumn("text_id", F.monotonically_increasing_id()))
    found, lengths = [], range(1, 2)
    while True:
        found.append(reliable_checkpoint(_shared(texts, lengths, min_lines)))
        longest = lengths[-1]
        longest_shared = found[-1].where(F.col("n_terms") == longest)
        if longest_shared.isEmpty():
            break
        texts = reliable_checkpoint(_cut_to(texts, longest_shared, longest))
        lengths = range(longest + 1, 2 * longest + 1)
    phrases = reduce(DataFrame.unionByName, found).where("n_terms > 1")
    return _without_parts(phrases).select("phrase", "n_terms", "n_lines")
