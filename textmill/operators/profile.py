"""Frequency profile of free text: four tagged feature counts and their ranks.

Each line of text is one document. The four features are its tokens
(stop words removed), its top three keywords, its sentences rendered as
``[a, b]``, and its content words. The combined profile is computed in a
single scan of the text and a single shuffle: every line emits all of its
(kind, item) pairs, which are counted with map-side partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from textmill.functions.text import render_list, strip_one_cr
from textmill.operators.dictionary import TextRules
from textmill.operators.keywords import TOP_K, top_keywords, with_keyword_array
from textmill.operators.tokens import with_content_terms, with_sentences, with_terms
from textmill.session import reliable_checkpoint

# Report labels per feature kind: the text written before each item in the reports.
KIND_LABELS = {
    "token": "分词：",
    "keyword": "关键词：",
    "sentence": "自动断句加去除停用词：",
    "content_word": "实词分词并去除停用词： ",
}
# Different counts up to which their ranks are broadcast.
MAX_COUNTS = 500_000
KINDS = ("content_word", "keyword", "sentence", "token")


def line_documents(text_lines: DataFrame) -> DataFrame:
    """``line_id, line``: each input line without one trailing carriage return."""
    return text_lines.select("line_id", strip_one_cr(F.col("value")).alias("line"))


def line_terms(lines: DataFrame, rules: TextRules) -> DataFrame:
    """``line_id, terms``: stop-word-free terms of each line, in order."""
    return with_terms(lines, F.col("line"), rules, "terms", drop_stops=True).select("line_id", "terms")


def _count_items(items: DataFrame) -> DataFrame:
    return items.groupBy("item").agg(F.count(F.lit(1)).alias("n"))


def token_counts(lines: DataFrame, rules: TextRules) -> DataFrame:
    terms = line_terms(lines, rules)
    return _count_items(terms.select(F.explode("terms").alias("item")))


def content_word_counts(lines: DataFrame, rules: TextRules) -> DataFrame:
    terms = with_content_terms(line_terms(lines, rules), "terms", "content", rules)
    return _count_items(terms.select(F.explode("content").alias("item")))


def sentence_counts(lines: DataFrame, rules: TextRules) -> DataFrame:
    arrays = with_sentences(lines, F.col("line"), rules, "_sentences")
    sentences = arrays.select(F.explode("_sentences").alias("terms"))
    return _count_items(sentences.select(render_list(F.col("terms")).alias("item")))


def line_keywords(lines: DataFrame, rules: TextRules, k: int = TOP_K) -> DataFrame:
    """``line_id, rank, term, score``: up to ``k`` keywords per line."""
    return top_keywords(line_terms(lines, rules), ["line_id"], "terms", k)


def keyword_counts(lines: DataFrame, rules: TextRules, k: int = TOP_K) -> DataFrame:
    picked = line_keywords(lines, rules, k)
    return _count_items(picked.select(F.col("term").alias("item")))


def text_profile_counts(lines: DataFrame, rules: TextRules, k: int = TOP_K, by: tuple[str, ...] = ()) -> DataFrame:
    """``*by, kind, item, n`` for all four features, from one scan and one shuffle.

    ``by`` names extra columns of ``lines`` (such as the source file) to
    count within; map-side partial aggregation keeps a large group cheap.
    """
    # Sentence breaks are never part of a term, so the terms of all sentences
    # are those of the line.
    docs = with_sentences(lines, F.col("line"), rules, "_sentences")
    docs = docs.select(*by, F.flatten("_sentences").alias("terms"), F.transform("_sentences", render_list).alias("sentences"))
    docs = with_keyword_array(docs, "terms", k)
    docs = with_content_terms(docs, "terms", "content", rules)
    features = {"token": "terms", "keyword": "keywords", "sentence": "sentences", "content_word": "content"}
    kinds = F.array(*[F.struct(F.lit(kind).alias("kind"), F.col(items).alias("items")) for kind, items in features.items()])
    exploded = docs.select(*by, F.inline(kinds)).select(*by, "kind", F.explode("items").alias("item"))
    return exploded.groupBy(*by, "kind", "item").agg(F.count(F.lit(1)).alias("n"))


def kind_label(kind: Column) -> Column:
    expr = None
    for k, label in KIND_LABELS.items():
        expr = (F.when(kind == k, F.lit(label)) if expr is None else expr.when(kind == k, F.lit(label)))
    return expr


def key_value_line(profile: DataFrame) -> Column:
    """``label + item TAB n``."""
    return F.concat(kind_label(F.col("kind")), F.col("item"), F.lit("\t"), F.col("n").cast("string"))


def ranked_line(profile: DataFrame) -> Column:
    """``n TAB label + item``."""
    return F.concat(F.col("n").cast("string"), F.lit("\t"), kind_label(F.col("kind")), F.col("item"))


def _count_ranks(profile: DataFrame, by: list[str]) -> DataFrame:
    # The histogram of counts is small: k distinct counts need at least
    # k(k+1)/2 occurrences, so it has at most sqrt(2 * total) rows.
    hist = profile.groupBy(*by, "n").agg(F.count(F.lit(1)).alias("_c"))
    above = Window.partitionBy(*by).orderBy(F.col("n").desc()).rowsBetween(Window.unboundedPreceding, -1)
    hist = hist.withColumn("rank", F.lit(1) + F.coalesce(F.sum("_c").over(above), F.lit(0))).drop("_c")
    hist = reliable_checkpoint(hist)
    # Most items have a count of one, so joining on the count would gather
    # them in one task; the histogram goes to them instead.
    if hist.count() <= MAX_COUNTS:
        hist = F.broadcast(hist)
    return profile.join(hist, on=[*by, "n"], how="inner")


def rank_by_count(profile: DataFrame) -> DataFrame:
    """``rank, n, kind, item``: rank = 1 + number of rows with a larger count."""
    return _count_ranks(profile, []).select(
        F.col("rank").cast("bigint").alias("rank"), "n", "kind", "item"
    )


def rank_within_kind(profile: DataFrame) -> DataFrame:
    """``kind, rank, n, item``: ranks counted within each kind."""
    return _count_ranks(profile, ["kind"]).select(
        "kind", F.col("rank").cast("bigint").alias("rank"), "n", "item"
    )
