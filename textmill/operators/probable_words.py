"""Segmentation into the most probable words, by how often the lexicon's words occur.

Longest-match segmentation always takes the longest word. Here each run of
Han characters is cut where the words' frequencies make the whole cut most
probable. Words of a lexicon of up to ``MAX_COMPILED_WORDS`` entries are
broadcast; of a longer one, each text is joined to the words that it holds.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textmill.functions.text import HAN_CHAR
from textmill.operators.dictionary import MAX_COMPILED_WORDS
from textmill.operators.segment_join import RUNS
from textmill.session import reliable_checkpoint, ship_by_value

ship_by_value(__name__)

#: Costs are whole millionths, so that equal cuts tie exactly.
SCALE = 1_000_000


def word_costs(lexicon: DataFrame) -> tuple[DataFrame, int]:
    """``word, cost`` of each distinct word, and the cost of a character that is not in the lexicon.

    A word's cost is the negative logarithm of its share of all counts. A
    missing count or one below 1 is 1; of repeated words the largest counts.
    """
    counts = lexicon.where(F.col("word").isNotNull()).groupBy("word").agg(
        F.greatest(F.coalesce(F.max("freq"), F.lit(1)), F.lit(1)).alias("count")
    )
    total = counts.agg(F.sum("count")).first()[0] or 1
    cost = F.round(SCALE * F.log(F.lit(float(total)) / F.col("count"))).cast("long")
    return counts.select("word", cost.alias("cost")), math.floor(SCALE * math.log(total) + 0.5)


def cut_run(run: str, costs: dict[str, int], unknown: int, longest: int) -> list[str]:
    """The cut of ``run`` with the lowest total cost; ties go to fewer words, then to the longer first word."""
    best = [(0, 0, 0)] * (len(run) + 1)  # from each place to the end: cost, words, minus the first word's length
    for i in range(len(run) - 1, -1, -1):
        cost, words, _ = best[i + 1]
        best[i] = (costs.get(run[i], unknown) + cost, words + 1, -1)
        for end in range(i + 2, min(i + longest, len(run)) + 1):
            own = costs.get(run[i:end])
            if own is not None:
                best[i] = min(best[i], (own + best[end][0], best[end][1] + 1, i - end))
    terms, i = [], 0
    while i < len(run):
        end = i - best[i][2]
        terms.append(run[i:end])
        i = end
    return terms


def _terms(runs, han, costs, unknown, longest) -> list[str]:
    cut = [cut_run(run, costs, unknown, longest) if is_han else [run] for run, is_han in zip(runs, han)]
    return [term for terms in cut for term in terms]


def segment_most_probable(
    docs: DataFrame, lexicon: DataFrame, keep: list[str], text: str = "text", max_broadcast_words: int = MAX_COMPILED_WORDS,
) -> DataFrame:
    """``keep`` columns, ``pos`` and ``term``: the most probable words of each text, in order.

    A run of letters or digits that are not Han is one term. A null text has
    no terms; with an empty lexicon every Han character is a term.
    """
    words, unknown = word_costs(lexicon)
    han_words = reliable_checkpoint(words.where(F.col("word").rlike(rf"^{HAN_CHAR}+\z")))
    size, longest = han_words.agg(F.count(F.lit(1)), F.max(F.length("word"))).first()
    longest = longest or 1
    runs = F.regexp_extract_all(F.col(text), F.lit(RUNS), F.lit(0))
    pieces = docs.select(*keep, F.coalesce(runs, F.array().cast("array<string>")).alias("_runs"))
    pieces = pieces.withColumn("_han", F.transform("_runs", lambda run: run.rlike("^" + HAN_CHAR)))

    if size <= max_broadcast_words:
        shared = docs.sparkSession.sparkContext.broadcast({r.word: r.cost for r in han_words.toLocalIterator()})

        @F.pandas_udf("array<string>")
        def cut_all(runs: pd.Series, han: pd.Series) -> pd.Series:
            return pd.Series([_terms(r, h, shared.value, unknown, longest) for r, h in zip(runs, han)], dtype=object)

        # Not marked so, the cutting would run a second time in a filter for texts without terms.
        cut = pieces.select(*keep, cut_all.asNondeterministic()("_runs", "_han").alias("_terms"))
    else:

        @F.pandas_udf("array<string>")
        def cut_each(runs: pd.Series, han: pd.Series, words: pd.Series, costs: pd.Series) -> pd.Series:
            rows = zip(runs, han, words, costs)
            return pd.Series([_terms(r, h, dict(zip(w, c)), unknown, longest) for r, h, w, c in rows], dtype=object)

        found = _with_own_words(pieces, han_words, longest)
        cut = found.select(*keep, cut_each("_runs", "_han", "_words.word", "_words.cost").alias("_terms"))
    return cut.select(*keep, F.posexplode("_terms").alias("pos", "term"))


def _with_own_words(pieces: DataFrame, words: DataFrame, longest: int) -> DataFrame:
    """``pieces`` plus ``_words``: the words, with their costs, that occur in each row's runs."""
    base = reliable_checkpoint(pieces.withColumn("_row", F.monotonically_increasing_id()))
    run = base.select("_row", F.explode("_runs").alias("run")).where(F.col("run").rlike("^" + HAN_CHAR))
    places = run.select("_row", "run", F.explode(F.sequence(F.lit(1), F.length("run"))).alias("at"))
    parts = places.select("_row", F.explode(F.transform(
        F.sequence(F.lit(1), F.least(F.lit(longest), F.length("run") - F.col("at") + 1)), lambda n: F.substring("run", F.col("at"), n)
    )).alias("word"))
    held = parts.join(words, "word").distinct().groupBy("_row").agg(F.collect_list(F.struct("word", "cost")).alias("_words"))
    none = F.array().cast("array<struct<word:string,cost:bigint>>")
    return base.join(held, "_row", "left").withColumn("_words", F.coalesce("_words", none))
