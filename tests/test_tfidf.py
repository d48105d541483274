import pytest
from pyspark.sql import functions as F

from helpers import lines_df, rules
from textmill.operators import tfidf
from textmill.operators.tokens import remove_stopwords, segment_docs
from textmill.sources.posts import ingest_posts

POSTS = ["p1\tapple apple pear", "p2\tapple plum", "p3\tapple fig fig\tignored", "p4\tpear the kiwi", "orphan"]

EXPECTED = {
    ("p1", "apple"): (2, 3, 0.0, 1.02165),
    ("p1", "pear"): (1, 2, 0.69315, 0.91629),
    ("p2", "apple"): (1, 3, 0.0, 0.51083),
    ("p2", "plum"): (1, 1, 1.60944, 1.60944),
    ("p3", "apple"): (1, 3, 0.0, 0.51083),
    ("p3", "fig"): (2, 1, 3.21888, 3.21888),
    ("p4", "kiwi"): (1, 1, 1.60944, 1.60944),
    ("p4", "pear"): (1, 2, 0.69315, 0.91629),
}


@pytest.fixture()
def stats(spark):
    r = rules(spark, stops=["the"])
    lines = lines_df(spark, POSTS)
    tokens = remove_stopwords(segment_docs(ingest_posts(lines), r, ["line_id", "doc_id"]), r)
    tf = tfidf.term_frequency(tokens)
    return tf, tfidf.document_frequency(tf), tfidf.corpus_size(lines)


@pytest.mark.parametrize("idf,col", [("integer", 2), ("real", 3)])
def test_weights_match_fixture(stats, idf, col):
    tf, df, size = stats
    got = {(r.doc_id, r.term): r for r in tfidf.tfidf_weights(tf, df, size, idf).collect()}
    assert set(got) == set(EXPECTED)
    for key, exp in EXPECTED.items():
        r = got[key]
        assert (r.tf, r.df, r.n_docs) == (exp[0], exp[1], 5)
        assert round(r.weight, 5) == pytest.approx(exp[col], abs=1e-9)


def test_vector_line_text(stats):
    tf, df, size = stats
    lines = tfidf.document_vector_lines(tfidf.document_vectors(tfidf.tfidf_weights(tf, df, size)))
    got = {r.doc_id: r.line for r in lines.collect()}
    assert got["p1"] == "p1\tapple0\tpear0.69315"
    assert got["p3"] == "p3\tapple0\tfig3.21888"
    assert "orphan" not in got


def test_weight_format(spark):
    df = spark.createDataFrame([(0.0,), (0.693147,), (1234.5,), (2.0,)], "w double")
    got = [r.s for r in df.select(tfidf.format_weight(F.col("w")).alias("s")).collect()]
    assert got == ["0", "0.69315", "1,234.5", "2"]


def test_laws(stats):
    tf, df, size = stats
    n = size.first().n_docs
    assert df.agg(F.sum("df")).first()[0] == tf.count()
    assert df.where((F.col("df") < 1) | (F.col("df") > n)).count() == 0


def test_top_weighted_terms(stats):
    tf, df, size = stats
    top = tfidf.top_weighted_terms(tfidf.tfidf_weights(tf, df, size), k=1)
    got = {r.doc_id: r.term for r in top.collect()}
    assert got == {"p1": "pear", "p2": "plum", "p3": "fig", "p4": "kiwi"}


def test_empty_input(spark):
    lines = lines_df(spark, [])
    r = rules(spark, stops=["the"])
    tokens = remove_stopwords(segment_docs(ingest_posts(lines), r, ["line_id", "doc_id"]), r)
    tf = tfidf.term_frequency(tokens)
    assert tfidf.corpus_size(lines).first().n_docs == 0
    assert tfidf.tfidf_weights(tf, tfidf.document_frequency(tf), tfidf.corpus_size(lines)).count() == 0
