"""Token tables: tokenising, segmenting, stop-word and function-word removal,
and sentence splitting.

Each line is processed inside its own row: the token array is produced
by one regular expression, filtered with array functions and exploded
only at the end. None of these operators shuffles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textmill.functions.rows import with_fields_once
from textmill.functions.text import (
    DIGITS_ONLY,
    SENTENCE_BREAK,
    WORD_RUN,
    extract_tokens,
)
from textmill.operators.dictionary import TextRules
from textmill.operators.segment_join import with_terms_by_join
from textmill.session import reliable_checkpoint

#: Words that are looked up in a set held by the plan; a longer list is matched by its regular expression.
WORDS_IN_SET = 5000


def word_runs(text: Column) -> Column:
    """Maximal runs of letters or digits; everything else separates."""
    return extract_tokens(text, WORD_RUN)


def segment(text: Column, rules: TextRules) -> Column:
    """Forward longest-match segmentation of ``text`` into an array of terms.

    Needs compiled rules; :func:`with_terms` also handles a lexicon that
    is too large to compile.
    """
    if rules.token_regex is None:
        raise ValueError("the lexicon is too large to compile; use with_terms")
    return extract_tokens(text, rules.token_regex)


def _is_listed(term: Column, words: tuple[str, ...], regex: str) -> Column:
    """True for a term that equals one of ``words``, which ``regex`` matches."""
    return term.isin(*words) if len(words) <= WORDS_IN_SET else term.rlike(regex)


def without_stopwords(terms: Column, rules: TextRules) -> Column:
    """The array ``terms`` with the compiled stop words removed, order kept."""
    if rules.stop_regex is None:
        return terms
    return F.filter(terms, lambda t: ~_is_listed(t, rules.stop_terms, rules.stop_regex))


def _without_listed(df: DataFrame, column: str, words: DataFrame) -> DataFrame:
    """``df`` with the members of ``words`` removed from its array ``column``, by a join."""
    base = reliable_checkpoint(df.withColumn("_lrow", F.monotonically_increasing_id()))
    terms = base.select("_lrow", F.explode(F.array_distinct(column)).alias("word"))
    listed = terms.join(words, "word", "left_semi").groupBy("_lrow").agg(F.collect_set("word").alias("_listed"))
    kept = F.filter(column, lambda t: ~F.array_contains("_listed", t))
    joined = base.join(listed, "_lrow", "left")
    return joined.withColumn(column, F.when(F.col("_listed").isNull(), F.col(column)).otherwise(kept)).drop("_lrow", "_listed")


def is_content_term(term: Column, rules: TextRules) -> Column:
    """True for a term that is neither a compiled function word nor made only of digits."""
    # Most terms start with a character from U+4E00 to U+9FFF, none of which is a digit.
    cond = ((term >= "\u4e00") & (term < "\ua000")) | ~term.rlike(DIGITS_ONLY)
    if rules.function_word_regex is not None:
        cond = cond & ~_is_listed(term, rules.function_words, rules.function_word_regex)
    return cond


def with_content_terms(df: DataFrame, terms: str, out: str, rules: TextRules) -> DataFrame:
    """``df`` plus ``out``: the content words among the array ``terms``, in order."""
    content = df.withColumn(out, F.filter(terms, lambda t: is_content_term(t, rules)))
    return content if rules.function_table is None else _without_listed(content, out, rules.function_table)


def explode_terms(df: DataFrame, terms: Column, keep: list[str]) -> DataFrame:
    """One row per array element, with its 0-based position ``pos``.

    The array is evaluated once per row, before the explode, so the
    non-empty filter Spark infers from the explode cannot pull a second
    copy of the tokeniser below an earlier repartition.
    """
    arrays = with_fields_once(df, _terms=terms)
    return arrays.select(*keep, F.posexplode("_terms").alias("pos", "term"))


def with_terms(df: DataFrame, text: Column, rules: TextRules, out: str = "terms", drop_stops: bool = False) -> DataFrame:
    """``df`` plus ``out``, the segmented terms of ``text`` (stop words removed if asked)."""
    if rules.token_regex is None:
        found = with_terms_by_join(df, text, rules.han_lexicon, out)
    else:
        found = with_fields_once(df, **{out: segment(text, rules)})
    if not drop_stops:
        return found
    if rules.stop_table is not None:
        return _without_listed(found, out, rules.stop_table)
    return found.withColumn(out, without_stopwords(F.col(out), rules))


def with_sentences(df: DataFrame, text: Column, rules: TextRules, out: str = "sentences") -> DataFrame:
    """``df`` plus ``out``: the stop-word-free sentences of ``text`` (see :func:`sentence_terms`)."""
    if rules.token_regex is not None and rules.stop_table is None:
        return with_fields_once(df, **{out: sentence_terms(text, rules)})
    base = reliable_checkpoint(df.withColumn("_srow", F.monotonically_increasing_id()).withColumn("_stext", text))
    pieces = base.select("_srow", F.posexplode(F.split("_stext", SENTENCE_BREAK)).alias("piece_no", "piece"))
    terms = with_terms(pieces, F.col("piece"), rules, "terms", drop_stops=True).where(F.size("terms") > 0)
    per_row = terms.groupBy("_srow").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("piece_no", "terms"))), lambda x: x["terms"]).alias(out)
    )
    joined = base.join(per_row.hint("merge"), on="_srow", how="left")
    empty = F.array().cast("array<array<string>>")
    return joined.withColumn(out, F.coalesce(F.col(out), empty)).drop("_srow", "_stext")


def tokenize_docs(docs: DataFrame, keep: list[str], text: str = "text") -> DataFrame:
    """Tokens at letter/digit boundaries, without a dictionary."""
    return explode_terms(docs, word_runs(F.col(text)), keep)


def segment_docs(docs: DataFrame, rules: TextRules, keep: list[str], text: str = "text") -> DataFrame:
    """Dictionary-segmented tokens, one row per token with its position."""
    arrays = with_terms(docs, F.col(text), rules, "_terms")
    return arrays.select(*keep, F.posexplode("_terms").alias("pos", "term"))


def remove_stopwords(tokens: DataFrame, rules: TextRules) -> DataFrame:
    """Drop tokens equal to a stop word; positions stay as they were."""
    if rules.stop_table is not None:
        return _other_tokens(tokens, rules.stop_table)
    if rules.stop_regex is None:
        return tokens
    return tokens.where(~_is_listed(F.col("term"), rules.stop_terms, rules.stop_regex))


def content_words(tokens: DataFrame, rules: TextRules) -> DataFrame:
    """Keep content words: function words and digit-only tokens removed."""
    content = tokens.where(is_content_term(F.col("term"), rules))
    return content if rules.function_table is None else _other_tokens(content, rules.function_table)


def _other_tokens(tokens: DataFrame, words: DataFrame) -> DataFrame:
    return tokens.join(words.withColumnRenamed("word", "term"), "term", "left_anti").select(*tokens.columns)


def filtered_terms(text: Column, rules: TextRules) -> Column:
    """Segmented terms of ``text`` without stop words, in order."""
    return without_stopwords(segment(text, rules), rules)


def sentence_terms(text: Column, rules: TextRules) -> Column:
    """Array of sentences, each the stop-word-free terms of one piece of text.

    Text is cut at every run of sentence terminators; pieces left without
    terms are dropped, so positions count kept sentences only.
    """
    pieces = F.split(text, SENTENCE_BREAK)
    sentences = F.transform(pieces, lambda p: filtered_terms(p, rules))
    return F.filter(sentences, lambda s: F.size(s) > 0)


def split_sentences(lines: DataFrame, rules: TextRules, text: str = "line") -> DataFrame:
    arrays = with_sentences(lines.select("line_id", text), F.col(text), rules, "_sentences")
    return arrays.select("line_id", F.posexplode("_sentences").alias("sent_no", "terms"))
