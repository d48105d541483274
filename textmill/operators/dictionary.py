"""Dictionary-driven text rules: segmentation, stop words and function words.

Word lists of up to ``MAX_COMPILED_WORDS`` entries are read once on the
driver and compiled into regular expressions that travel with the query
plan, so tokenising and filtering run inside each task with no join and no
shuffle. A longer list stays a table, and is joined, with the same results.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textmill.functions.text import (
    membership_regex,
    segment_regex,
)

# Two stop words always added to the stop list, on top of the table's entries.
EXTRA_STOPWORDS = ("一直", "觉得")

# The longest word list that is compiled into a plan.
MAX_COMPILED_WORDS = 2_000_000

HAN_WORD = r"^\p{IsHan}+\z"


def _take_at_most(df: DataFrame, column: str, limit: int) -> list[str] | None:
    """The distinct values of ``column``, or None when there are more than ``limit``.

    At most ``limit + 1`` values ever reach the driver.
    """
    values = df.select(F.col(column).alias("v")).where(F.col("v").isNotNull()).distinct()
    rows = values.limit(limit + 1).collect()
    return None if len(rows) > limit else [r.v for r in rows]


def _compiled_or_table(df: DataFrame, column: str, limit: int) -> tuple[list[str], DataFrame | None]:
    """The distinct values as a list, or, where there are too many, an empty list and a table of ``word``."""
    words = _take_at_most(df, column, limit)
    if words is not None:
        return words, None
    return [], df.select(F.col(column).alias("word")).where(F.col("word").isNotNull()).distinct()


@dataclass(frozen=True)
class TextRules:
    """Token, stop-word and function-word rules.

    Each of the three word lists is compiled, or, if it is too long, held as
    a table of ``word``. ``token_regex`` is then None, and segmentation runs
    as joins (:mod:`textmill.operators.segment_join`).
    """

    token_regex: str | None
    stop_regex: str | None
    function_word_regex: str | None
    han_words: tuple[str, ...]
    stop_terms: tuple[str, ...]
    function_words: tuple[str, ...]
    han_lexicon: DataFrame | None = None
    stop_table: DataFrame | None = None
    function_table: DataFrame | None = None


def text_rules(
    lexicon: DataFrame | None,
    stopwords: DataFrame | None,
    extra_stopwords=EXTRA_STOPWORDS,
    max_compiled_words: int = MAX_COMPILED_WORDS,
) -> TextRules:
    """Build the rules from a ``lexicon(word, is_content)`` and ``stopwords(term)`` table.

    Only lexicon words made entirely of Han characters can match inside a
    Han run, so only those enter the segmentation regex. The stop set is
    every stop term as stored (no trimming or case folding) plus the extras.
    Function words are lexicon words that some row marks ``is_content``
    false.
    """
    han_words, function_words, stops = [], [], []
    han_lexicon = function_table = stop_table = None
    if lexicon is not None:
        han_rows = lexicon.where(F.col("word").rlike(HAN_WORD))
        han_words, han_lexicon = _compiled_or_table(han_rows, "word", max_compiled_words)
        function_words, function_table = _compiled_or_table(lexicon.where(~F.col("is_content")), "word", max_compiled_words)
    if stopwords is not None:
        stops, stop_table = _compiled_or_table(stopwords, "term", max_compiled_words)
    if stop_table is not None and extra_stopwords:
        extras = stop_table.sparkSession.createDataFrame([(w,) for w in extra_stopwords], "word string")
        stop_table = stop_table.unionByName(extras).distinct()
    stops = [] if stop_table is not None else sorted({*stops, *extra_stopwords})
    return TextRules(
        token_regex=None if han_lexicon is not None else segment_regex(han_words),
        stop_regex=membership_regex(stops),
        function_word_regex=membership_regex(function_words),
        han_words=tuple(sorted(han_words)),
        stop_terms=tuple(stops),
        function_words=tuple(sorted(function_words)),
        han_lexicon=han_lexicon,
        stop_table=stop_table,
        function_table=function_table,
    )
