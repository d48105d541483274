"""Ready-made jobs over a folder of input tables.

Every function here takes ``(spark, data_dir)``, reads the tables it
needs from ``data_dir/<name>.parquet`` and returns a DataFrame. They are
thin compositions of the operators in :mod:`textmill.operators` and
:mod:`textmill.sources`, which take and return DataFrames and can be
used directly on any table with the same columns.

Input tables:

* ``post_lines(line_id, source_file, value)``: a microblog export, one
  ``id<TAB>text`` line per row;
* ``text_lines(line_id, source_file, value)``: free text, one document per line;
* ``reading_lines(line_id, source_file, value)``: temperature logs;
* ``lexicon(word, is_content, ...)`` and ``stopwords(term)``: reference tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textmill.operators import keywords as kw
from textmill.functions.text import SENTENCE_BREAK, render_list, strip_one_cr
from textmill.operators import profile, readings, sketches, tagger, tfidf, tokens, topics
from textmill.operators.dictionary import TextRules, text_rules
from textmill.operators.new_words import discover_new_words as find_new_words
from textmill.operators import centrality, levels, phrases, similar_posts, themes, trends
from textmill.operators.probable_words import segment_most_probable
from textmill.plans import quarantine
from textmill.plans.profile_job import write_ranked_report
from textmill.plans.strict import run_strict
from textmill.session import listing_digest, new_work_dir
from textmill.sources import posts, readings as reading_source
from textmill.sources import sinks, term_stats
from textmill.sources.lines import read_lines, spread, write_lines_by_source

#: Readings are short and parsed into a single row each.
READINGS_PER_TASK = 1_000_000
_RULES: dict[tuple, TextRules] = {}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def rules_for(spark: SparkSession, data_dir: str) -> TextRules:
    """Text rules from ``lexicon`` and ``stopwords`` in ``data_dir``, built anew when their files change."""
    names = ("lexicon", "stopwords")
    listings = [listing_digest(spark, f"{data_dir.rstrip('/')}/{name}.parquet") for name in names]
    key = (spark.sparkContext.applicationId, data_dir, *listings)
    if key not in _RULES:
        _RULES[key] = text_rules(*[read_table(spark, data_dir, name) for name in names])
    return _RULES[key]


# ---------------------------------------------------------------- posts


def post_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_table(spark, data_dir, "post_lines"))


def ingest_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return posts.ingest_posts(post_lines(spark, data_dir))


def quarantine_rejected_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected export lines with reasons, stored apart from the accepted posts."""
    return quarantine.split_post_lines(spark, post_lines(spark, data_dir))


def corpus_size(spark: SparkSession, data_dir: str) -> DataFrame:
    return tfidf.corpus_size(read_table(spark, data_dir, "post_lines"))


def duplicate_post_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return tfidf.duplicate_post_ids(ingest_posts(spark, data_dir))


def tokenize_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return tokens.tokenize_docs(ingest_posts(spark, data_dir), ["line_id", "doc_id"])


def segment_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    rules = rules_for(spark, data_dir)
    return tokens.segment_docs(ingest_posts(spark, data_dir), rules, ["line_id", "doc_id"])


def segment_posts_most_probable(spark: SparkSession, data_dir: str) -> DataFrame:
    """The posts' words, cut where the lexicon's frequencies make the whole cut most probable."""
    lexicon = read_table(spark, data_dir, "lexicon")
    return segment_most_probable(ingest_posts(spark, data_dir), lexicon, ["line_id", "doc_id"])


def remove_stopwords(spark: SparkSession, data_dir: str) -> DataFrame:
    rules = rules_for(spark, data_dir)
    return tokens.remove_stopwords(segment_posts(spark, data_dir), rules)


def content_words(spark: SparkSession, data_dir: str) -> DataFrame:
    rules = rules_for(spark, data_dir)
    return tokens.content_words(remove_stopwords(spark, data_dir), rules)


def term_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    return tfidf.term_frequency(remove_stopwords(spark, data_dir))


def document_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    return tfidf.document_frequency(term_frequency(spark, data_dir))


def attach_corpus_size(spark: SparkSession, data_dir: str) -> DataFrame:
    return tfidf.attach_corpus_size(term_frequency(spark, data_dir), corpus_size(spark, data_dir))


def attach_document_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    tf = term_frequency(spark, data_dir)
    return tfidf.attach_document_frequency(tf, tfidf.document_frequency(tf)).select(
        "doc_id", "term", "tf", "df"
    )


def _weights(spark: SparkSession, data_dir: str, idf: str) -> DataFrame:
    tf = term_frequency(spark, data_dir)
    return tfidf.tfidf_weights(tf, tfidf.document_frequency(tf), corpus_size(spark, data_dir), idf)


def tfidf_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    return _weights(spark, data_dir, "integer")


def tfidf_weights_real(spark: SparkSession, data_dir: str) -> DataFrame:
    return _weights(spark, data_dir, "real")


def document_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return tfidf.document_vectors(tfidf_weights(spark, data_dir))


def document_vector_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return tfidf.document_vector_lines(document_vectors(spark, data_dir))


def top_weighted_terms_per_post(spark: SparkSession, data_dir: str) -> DataFrame:
    return tfidf.top_weighted_terms(tfidf_weights(spark, data_dir), k=3)


def topic_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every #topic# of the posts, with its number of posts and the words that mark them."""
    tf = term_frequency(spark, data_dir)
    return topics.topic_report(
        ingest_posts(spark, data_dir), tf, tfidf.document_frequency(tf), corpus_size(spark, data_dir)
    )


def post_search_index(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Write an index from each term to the ten posts it weighs most in, replacing an older one at ``path``, and read it."""
    path = path or new_work_dir(spark, "post-index")
    tfidf.top_posts_per_term(tfidf_weights(spark, data_dir), k=10).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def corpus_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    return tfidf.corpus_vocabulary(term_frequency(spark, data_dir), corpus_size(spark, data_dir))


def recommend_similar_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to five other posts with the most similar words for the reader of each post."""
    return similar_posts.recommend_similar_posts(tfidf_weights(spark, data_dir))


def group_posts_by_theme(spark: SparkSession, data_dir: str) -> DataFrame:
    """All posts split into twenty themes by their words."""
    return themes.group_by_theme(tfidf_weights(spark, data_dir))


def trending_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each export file, the terms that a clearly larger share of posts uses than in the files before."""
    accepted = posts.classify_post_lines(post_lines(spark, data_dir)).where(F.col("reason").isNull())
    found = tokens.with_terms(accepted, F.col("text"), rules_for(spark, data_dir), "terms", drop_stops=True)
    return trends.trending_terms(accepted, found.select("source_file", "doc_id", F.explode("terms").alias("term")))


def discover_new_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of the posts that the lexicon lacks, such as slang and names."""
    return find_new_words(ingest_posts(spark, data_dir), read_table(spark, data_dir, "lexicon"))


def _post_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    rules = rules_for(spark, data_dir)
    posts_df = ingest_posts(spark, data_dir)
    return tokens.with_terms(posts_df, F.col("text"), rules, "terms", drop_stops=True).select(
        "line_id", "doc_id", "terms"
    )


def extract_post_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    return kw.top_keywords(_post_terms(spark, data_dir), ["line_id", "doc_id"])


def post_keyword_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    picked = extract_post_keywords(spark, data_dir)
    return picked.groupBy("term").agg(F.count(F.lit(1)).alias("n_posts"))


def post_term_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """``term_a, term_b, n_lines``: post lines whose keyword graph links the two terms."""
    pairs = kw.cooccurrence_counts(_post_terms(spark, data_dir))
    return pairs.select("term_a", "term_b", F.col("n_docs").alias("n_lines"))


def central_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """All terms of the posts, scored by their place in one word graph of the whole export."""
    return centrality.central_terms(_post_terms(spark, data_dir))


# ------------------------------------------------------------ free text


def text_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.line_documents(spread(read_table(spark, data_dir, "text_lines")))


def segment_text_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    rules = rules_for(spark, data_dir)
    return tokens.segment_docs(text_documents(spark, data_dir), rules, ["line_id"], text="line")


def split_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    rules = rules_for(spark, data_dir)
    return tokens.split_sentences(text_documents(spark, data_dir), rules)


def frequent_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Phrases that ten or more lines of free text share, such as slogans and shop boilerplate."""
    lines = text_documents(spark, data_dir)
    return phrases.frequent_phrases(tokens.with_sentences(lines, F.col("line"), rules_for(spark, data_dir)))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.token_counts(text_documents(spark, data_dir), rules_for(spark, data_dir))


def keyword_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.keyword_counts(text_documents(spark, data_dir), rules_for(spark, data_dir))


def sentence_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.sentence_counts(text_documents(spark, data_dir), rules_for(spark, data_dir))


def content_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.content_word_counts(text_documents(spark, data_dir), rules_for(spark, data_dir))


def extract_line_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.line_keywords(text_documents(spark, data_dir), rules_for(spark, data_dir))


def line_keyword_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    rules = rules_for(spark, data_dir)
    terms = profile.line_terms(text_documents(spark, data_dir), rules)
    return kw.rank_terms(terms, ["line_id"]).select("line_id", "term", "degree", "score")


def text_profile_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.text_profile_counts(text_documents(spark, data_dir), rules_for(spark, data_dir))


def check_hand_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every hand-tagged word with the tag that a tagger gives it which never saw its sentence."""
    return tagger.check_tags(read_table(spark, data_dir, "tagged_sentences"))


def content_words_by_tagger(spark: SparkSession, data_dir: str) -> DataFrame:
    """``line_id, sent_no, pos, term, tag``: the free text's content words, by their part of speech in context."""
    rules = rules_for(spark, data_dir)
    lexicon = read_table(spark, data_dir, "lexicon")
    counts = tagger.learn_tags(read_table(spark, data_dir, "tagged_sentences"), lexicon)
    pieces = text_documents(spark, data_dir).select("line_id", F.posexplode(F.split("line", SENTENCE_BREAK)).alias("sent_no", "piece"))
    sentences = tokens.with_terms(pieces, F.col("piece"), rules).where(F.size("terms") > 0)
    found = tagger.content_terms(sentences, counts, lexicon, ["line_id", "sent_no"])
    return tokens.remove_stopwords(found, rules)


def profile_counts_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """``source_file, kind, item, n``: the four profile features counted per source file."""
    lines = spread(read_table(spark, data_dir, "text_lines")).select(
        "line_id", "source_file", strip_one_cr(F.col("value")).alias("line")
    )
    return profile.text_profile_counts(lines, rules_for(spark, data_dir), by=("source_file",))


def rank_profile_by_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ranks of all profile items; the ranked report is written to a new folder of the shared storage."""
    counts = sinks.checkpoint_counts(text_profile_counts(spark, data_dir), new_work_dir(spark, "profile-store"))
    write_ranked_report(counts, new_work_dir(spark, "ranked-profile"))
    return profile.rank_by_count(counts)


def rank_profile_within_kind(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ranks of the profile items within their kind; the counts are stored first, since ranking reads them twice."""
    counts = sinks.checkpoint_counts(text_profile_counts(spark, data_dir), new_work_dir(spark, "profile-store"))
    return profile.rank_within_kind(counts)


# ------------------------------------------------------------- readings


def reading_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_table(spark, data_dir, "reading_lines"), READINGS_PER_TASK)


def ingest_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return reading_source.ingest_readings(reading_lines(spark, data_dir))


def ingest_readings_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strict parse run as a job; raises ``BadInputError`` when a bad temperature stops it."""
    return run_strict(reading_source.ingest_readings_strict(reading_lines(spark, data_dir)))


def quarantine_rejected_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dropped log lines with reasons, stored apart from the parsed readings."""
    return quarantine.split_reading_lines(spark, reading_lines(spark, data_dir))


def rolled_over_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return reading_source.rolled_over_readings(reading_lines(spark, data_dir))


def sort_readings_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return readings.sort_readings_by_year(ingest_readings(spark, data_dir))


def _station_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    parsed = reading_source.classify_reading_lines(reading_lines(spark, data_dir)).where(F.col("reason").isNull())
    return parsed.select("line_id", "source_file", "ts", "temp")


def unusual_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings far outside what their station measures in that month."""
    return readings.unusual_readings(_station_readings(spark, data_dir))


def warm_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each station's warm spells: five or more days in a row far above its normal daily maximum."""
    return readings.warm_spells(_station_readings(spark, data_dir))


def station_level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each station's history, split where its level shifts: sensors that were moved, replaced or faulty."""
    return levels.station_level_shifts(_station_readings(spark, data_dir))


def hottest_reading_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return readings.hottest_reading_per_year(ingest_readings(spark, data_dir))


def year_temperature_range(spark: SparkSession, data_dir: str) -> DataFrame:
    return readings.year_temperature_range(ingest_readings(spark, data_dir))



# --------------------------------------------------- files and stores


def scan_post_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the posts as one folder of text per source file, then read the folder as lines."""
    folder = new_work_dir(spark, "post-files")
    write_lines_by_source(read_table(spark, data_dir, "post_lines"), folder)
    return read_lines(spark, folder).select("value")


def save_term_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save TF, N and DF as text outputs and return what reads back."""
    root = new_work_dir(spark, "term-stats")
    tf = term_frequency(spark, data_dir)
    term_stats.save_term_stats(tf, corpus_size(spark, data_dir), tfidf.document_frequency(tf), root)
    return term_stats.load_term_stats(spark, root)


def write_year_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write parsed readings into three sorted year buckets and read them back."""
    folder = new_work_dir(spark, "year-buckets")
    sinks.write_year_buckets(ingest_readings(spark, data_dir), folder)
    return sinks.read_year_buckets(spark, folder)


# ------------------------------------------------- approximate answers


def approx_document_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.approx_document_frequency(remove_stopwords(spark, data_dir))


def approx_vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    lexicon = read_table(spark, data_dir, "lexicon")
    return sketches.approx_vocabulary_size(remove_stopwords(spark, data_dir), lexicon)


def approx_top_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    terms = profile.line_terms(text_documents(spark, data_dir), rules_for(spark, data_dir))
    return sketches.approx_top_items(terms.select("terms"), k=100)


def approx_distinct_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    rules = rules_for(spark, data_dir)
    arrays = tokens.with_sentences(text_documents(spark, data_dir), F.col("line"), rules, "_s")
    sentences = arrays.select(F.explode("_s").alias("terms"))
    items = sentences.select(render_list(F.col("terms")).alias("item"))
    return sketches.approx_distinct_items(items).select(F.col("n_est").alias("n_sentences_est"))
