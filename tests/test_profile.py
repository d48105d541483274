from helpers import rules
from textmill import catalog
from textmill.operators import profile


def _lines(spark):
    return spark.createDataFrame(
        [(1, "red fox. red fox!"), (2, ""), (3, "the fox runs 42")], "line_id bigint, line string"
    )


EXPECTED = {
    ("token", "fox"): 3, ("token", "red"): 2, ("token", "42"): 1, ("token", "runs"): 1,
    ("keyword", "fox"): 2, ("keyword", "42"): 1, ("keyword", "red"): 1, ("keyword", "runs"): 1,
    ("sentence", "[red, fox]"): 2, ("sentence", "[fox, runs, 42]"): 1,
    ("content_word", "fox"): 3, ("content_word", "red"): 2, ("content_word", "runs"): 1,
}


def test_profile_counts_fixture(spark):
    r = rules(spark, stops=["the"])
    got = {(x.kind, x.item): x.n for x in profile.text_profile_counts(_lines(spark), r).collect()}
    assert got == EXPECTED


def test_single_feature_counts_agree(spark):
    r = rules(spark, stops=["the"])
    lines = _lines(spark)
    for kind, fn in [("token", profile.token_counts), ("keyword", profile.keyword_counts),
                     ("sentence", profile.sentence_counts), ("content_word", profile.content_word_counts)]:
        got = {(kind, x.item): x.n for x in fn(lines, r).collect()}
        assert got == {k: v for k, v in EXPECTED.items() if k[0] == kind}


def test_ranks(spark):
    r = rules(spark, stops=["the"])
    counts = profile.text_profile_counts(_lines(spark), r)
    ranks = {(x.kind, x.item): x.rank for x in profile.rank_by_count(counts).collect()}
    assert {k for k, v in ranks.items() if v == 1} == {("token", "fox"), ("content_word", "fox")}
    assert sum(1 for v in ranks.values() if v == 3) == 4
    assert {v for k, v in ranks.items() if EXPECTED[k] == 1} == {7}
    within = {(x.kind, x.item): x.rank for x in profile.rank_within_kind(counts).collect()}
    assert within[("keyword", "fox")] == 1 and within[("keyword", "42")] == 2


def test_counts_by_source_sum_to_corpus_counts(spark, sf001):
    from pyspark.sql import functions as F

    from textmill import catalog

    by_source = catalog.profile_counts_by_source(spark, sf001)
    summed = by_source.groupBy("kind", "item").agg(F.sum("n").cast("bigint").alias("n"))
    whole = catalog.text_profile_counts(spark, sf001)
    assert summed.exceptAll(whole).count() == 0 and whole.exceptAll(summed).count() == 0
    assert by_source.select("source_file").distinct().count() > 1


def test_ranks_within_kind_count_the_text_once(spark, tmp_path):
    tables = {
        "text_lines": spark.createDataFrame([(1, "a", "big red fox. big owl"), (2, "a", "big fox")], "line_id long, source_file string, value string"),
        "lexicon": spark.createDataFrame([("fox", True)], "word string, is_content boolean"),
        "stopwords": spark.createDataFrame([("the",)], "term string"),
    }
    for name, table in tables.items():
        table.write.parquet(f"{tmp_path}/{name}.parquet")
    ranked = catalog.rank_profile_within_kind(spark, str(tmp_path))
    assert {r.item: (r["rank"], r.n) for r in ranked.where("kind = 'token'").collect()} == {"big": (1, 3), "fox": (2, 2), "red": (3, 1), "owl": (3, 1)}
    # The ranks are joined to stored counts, not to a second count of the text.
    assert not [path for path in ranked.inputFiles() if "text_lines" in path]


def test_only_terms_and_sentences_travel_to_the_keyword_ranking(spark):
    r = rules(spark, stops=["the"], function_words=["runs"])
    plan = profile.text_profile_counts(_lines(spark), r)._jdf.queryExecution().optimizedPlan().toString()
    (ranking,) = [line for line in plan.splitlines() if "MapInArrow" in line]
    assert "terms#" in ranking and "sentences#" in ranking and "content#" not in ranking
