import math
import uuid
from collections import Counter

import pytest

from helpers import lines_df, rules
from textmill import catalog
from textmill.operators import sketches, tfidf
from textmill.plans import tfidf_job
from textmill.session import shared_dir
from textmill.sources.lines import write_lines_by_source

POSTS = {"p1": "fox fox owl", "p2": "fox elk", "p3": "owl", "p4": "sea sea sea", "p5": "fox"}
COUNTS = {doc: Counter(text.split()) for doc, text in POSTS.items()}
DF = Counter(t for counts in COUNTS.values() for t in counts)


def test_corpus_vocabulary(spark):
    rows = [(d, t, n) for d, counts in COUNTS.items() for t, n in counts.items()]
    tf = spark.createDataFrame(rows, "doc_id string, term string, tf long")
    found = tfidf.corpus_vocabulary(tf, spark.createDataFrame([(9,)], "n_docs long")).collect()
    total = sum(COUNTS.values(), Counter())
    assert {r.term: (r.df, r.cf) for r in found} == {t: (DF[t], total[t]) for t in DF}
    for r in found:
        assert r.idf == pytest.approx(math.log(9 // r.df)) and r.idf_real == pytest.approx(math.log(9 / r.df))


def test_vocabulary_size_with_repeated_lexicon_words(spark):
    tokens = spark.createDataFrame([(t,) for t in ["fox", "fox", "owl", "elk", "sea"]], "term string")
    lexicon = spark.createDataFrame([("fox",), ("fox",), ("sea",), ("other",)], "word string")
    row = sketches.approx_vocabulary_size(tokens, lexicon).first()
    assert (row.n_terms_est, row.n_unknown_est) == (4, 2)


def test_vectors_with_exact_division(spark):
    base = f"{shared_dir(spark)}/tests/real-{uuid.uuid4().hex[:8]}"
    write_lines_by_source(lines_df(spark, [f"{d}\t{t}" for d, t in POSTS.items()]), f"{base}/in")
    tfidf_job.run_tfidf_job(spark, f"{base}/in", f"{base}/out", f"{base}/work", rules(spark), idf="real")
    found = {}
    for row in tfidf_job.read_vector_lines(spark, f"{base}/out").collect():
        found[row.doc_id] = {x[:3]: float(x[3:]) for x in row.line.split("\t")[1:]}
    assert found == {d: {t: pytest.approx(n * math.log(5 / DF[t]), abs=1e-5) for t, n in c.items()} for d, c in COUNTS.items()}


def test_posts_with_a_term_among_their_keywords(spark, tmp_path):
    # Up to three distinct terms, all of them are keywords.
    texts = ["a\tfox owl", "b\tfox", "a\tfox elk fox", "no text"]
    lines_df(spark, texts).write.parquet(f"{tmp_path}/post_lines.parquet")
    spark.createDataFrame([("狐狸", True)], "word string, is_content boolean").write.parquet(f"{tmp_path}/lexicon.parquet")
    spark.createDataFrame([("the",)], "term string").write.parquet(f"{tmp_path}/stopwords.parquet")
    expected = {"fox": 3, "owl": 1, "elk": 1}
    found = catalog.post_keyword_counts(spark, str(tmp_path))
    assert {tuple(r)[0]: tuple(r)[1] for r in found.collect()} == expected
