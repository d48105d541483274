"""Words that the texts use but a lexicon lacks, found by how their characters occur.

A substring is taken for a word if it is frequent, if its parts meet far more
often than by chance (cohesion), and if many different characters stand
before and after it (freedom).

All substrings are counted once, combined within each task. A word's parts
are at least as frequent as the word, so only frequent substrings are kept
and compared. Neighbours are counted in a second pass, for the few
candidates that hold together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textmill.functions.rows import with_fields_once
from textmill.functions.text import HAN_CHAR
from textmill.session import reliable_checkpoint

#: Candidates that are sent to every task; more are joined by a shuffle.
BROADCAST_CANDIDATES = 1_000_000


def _windows(texts: DataFrame, text: str, size: int) -> DataFrame:
    """``window``, one row per Han character: it and the characters after it in its run, up to ``size`` in all."""
    found = F.regexp_extract_all(F.col(text), F.lit(f"(?=({HAN_CHAR}{{1,{size}}}))"), 1)
    return with_fields_once(texts.select(text), _windows=found).select(F.explode("_windows").alias("window"))


def substring_counts(texts: DataFrame, text: str, longest: int, min_count: int) -> DataFrame:
    """``part, n``: how often each substring of up to ``longest`` Han characters occurs, if at least ``min_count`` times."""
    window = F.col("window")
    starts = [F.when(F.length(window) >= length, F.substring(window, 1, length)) for length in range(1, longest + 1)]
    parts = _windows(texts, text, longest).select(F.explode(F.array(*starts)).alias("part")).where("part is not null")
    return parts.groupBy("part").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_count)


def cohesion(counts: DataFrame, n_chars: int) -> DataFrame:
    """``word, n, cohesion`` for every counted substring of two or more characters.

    Cohesion is the smallest ``ln(p(word) / (p(a) * p(b)))`` over all cuts
    into ``a`` and ``b``, with ``p`` the count over the number of characters.
    """
    word = F.col("part")
    cuts = counts.where(F.length(word) > 1).select(
        word.alias("word"), F.col("n").alias("n_word"), F.explode(F.sequence(F.lit(1), F.length(word) - 1)).alias("cut")
    )
    cuts = cuts.select("word", "n_word", F.expr("left(word, cut)").alias("a"), F.expr("substring(word, cut + 1)").alias("b"))
    cuts = cuts.join(counts.toDF("a", "n_a"), "a").join(counts.toDF("b", "n_b"), "b")
    together = F.ln(F.col("n_word") * F.lit(float(n_chars)) / (F.col("n_a").cast("double") * F.col("n_b")))
    return cuts.groupBy("word").agg(F.first("n_word").alias("n"), F.min(together).alias("cohesion"))


def freedom(texts: DataFrame, text: str, words: DataFrame, longest: int, few: bool) -> DataFrame:
    """``word, freedom``: the smaller entropy of the characters before and after each of ``words(word, n)``.

    The edge of a run counts as one more character. It is next to all those
    of a word's ``n`` occurrences that have no other neighbour. If the words
    are ``few``, they are sent to every task. Else all substrings' neighbours
    are counted first, so that only counts are moved to the words.
    """
    window = F.col("window")

    def neighbour(side, length):
        word, char = (F.substring(window, 2, length), F.substring(window, 1, 1)) if side == "before" else (
            F.substring(window, 1, length), F.substring(window, length + 1, 1))
        return F.struct(F.when(F.length(window) > length, word).alias("word"), F.lit(side).alias("side"), char.alias("char"))

    pairs = F.array(*[neighbour(side, length) for side in ("before", "after") for length in range(2, longest + 1)])
    found = _windows(texts, text, longest + 1).select(F.inline(pairs)).where("word is not null")
    if few:
        found = found.join(F.broadcast(words.select("word")), "word")
    near = found.groupBy("word", "side", "char").agg(F.count(F.lit(1)).alias("c"))
    if not few:
        near = near.join(words.select("word"), "word")
    # Entropy from counts c of n in all: ln(n) - sum(c * ln(c)) / n.
    sums = [F.sum(F.when(F.col("side") == side, x)).alias(f"{side}_{name}")
            for side in ("before", "after") for name, x in (("n", F.col("c")), ("logs", F.col("c") * F.ln("c")))]

    def entropy(side):
        edge = F.col("n") - F.coalesce(f"{side}_n", F.lit(0))
        logs = F.coalesce(f"{side}_logs", F.lit(0.0)) + F.when(edge > 0, edge * F.ln(edge)).otherwise(0.0)
        return F.ln("n") - logs / F.col("n")

    return words.join(near.groupBy("word").agg(*sums), "word", "left").select("word", F.least(entropy("before"), entropy("after")).alias("freedom"))


def discover_new_words(
    texts: DataFrame, lexicon: DataFrame, text: str = "text", longest: int = 4,
    min_count: int = 10, min_cohesion: float = 3.0, min_freedom: float = 1.0,
) -> DataFrame:
    """``word, n, cohesion, freedom``: likely words of 2 to ``longest`` Han characters that ``lexicon(word)`` lacks.

    ``n`` counts all occurrences in ``texts``, overlapping ones too. Texts
    that are null, empty or without Han characters add nothing.
    """
    counts = reliable_checkpoint(substring_counts(texts, text, longest, min_count))
    n_chars = texts.agg(F.sum(F.regexp_count(F.col(text), F.lit(HAN_CHAR)))).first()[0] or 0
    tight = cohesion(counts, n_chars).where(F.col("cohesion") >= min_cohesion)
    unknown = reliable_checkpoint(tight.join(lexicon.select("word"), "word", "left_anti"))
    few = unknown.count() <= BROADCAST_CANDIDATES
    free = freedom(texts, text, unknown.select("word", "n"), longest, few).where(F.col("freedom") >= min_freedom)
    return unknown.join(free, "word").select("word", "n", "cohesion", "freedom")
