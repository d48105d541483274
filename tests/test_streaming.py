import os
import uuid

from helpers import lines_df, rules
from textmill.operators import tfidf
from textmill.operators.dictionary import text_rules
from textmill.operators.tokens import remove_stopwords, segment_docs
from textmill.session import shared_dir
from textmill.sources.posts import ingest_posts
from textmill.streaming import jobs, store

FIRST = ["a\tx y", "b\tx z", "c\tx", "d\ty", "e\tz", "f\tq"]
SECOND = ["g\tw"]


def folder(spark, label):
    return f"{shared_dir(spark)}/tests/{label}-{uuid.uuid4().hex[:8]}"


def batch_weights(spark, values, r):
    lines = lines_df(spark, values)
    tokens = remove_stopwords(segment_docs(ingest_posts(lines), r, ["line_id", "doc_id"]), r)
    tf = tfidf.term_frequency(tokens)
    return tfidf.tfidf_weights(tf, tfidf.document_frequency(tf), tfidf.corpus_size(lines))


def run_twice(spark, start):
    src, ck = folder(spark, "arrivals"), folder(spark, "ck")
    lines = FIRST + SECOND
    everything = lines_df(spark, lines)
    everything.where("line_id <= 6").coalesce(1).write.parquet(src)
    start(src, ck).awaitTermination()
    everything.where("line_id > 6").coalesce(1).write.mode("append").parquet(src)
    start(src, ck).awaitTermination()


def test_tfidf_stream_reads_current_n_on_unchanged_rows(spark):
    r = rules(spark)
    out = folder(spark, "tfidf")
    run_twice(spark, lambda i, c: jobs.post_counts_stream(spark, i, out, c, r))
    got = sorted(tuple(x) for x in jobs.read_tfidf_weights(spark, out).collect())
    exp = sorted(tuple(x) for x in batch_weights(spark, FIRST + SECOND, r).collect())
    assert got == exp
    assert {x[4] for x in got} == {7}


def test_term_frequency_stream_adds_up_across_a_restart(spark):
    r = rules(spark)
    out = folder(spark, "tf")
    run_twice(spark, lambda i, c: jobs.post_counts_stream(spark, i, out, c, r))
    got = sorted(tuple(x) for x in jobs.read_term_frequency(spark, out).collect())
    lines = lines_df(spark, FIRST + SECOND)
    tokens = remove_stopwords(segment_docs(ingest_posts(lines), r, ["line_id", "doc_id"]), r)
    assert got == sorted(tuple(x) for x in tfidf.term_frequency(tokens).collect())


def test_a_replayed_batch_counts_once(spark):
    r = rules(spark)
    out, src, ck = folder(spark, "replay"), folder(spark, "arrivals"), folder(spark, "ck")
    lines_df(spark, FIRST).coalesce(1).write.parquet(src)
    jobs.post_counts_stream(spark, src, out, ck, r).awaitTermination()
    commits = os.path.join(ck.removeprefix("file:"), "commits")
    for name in os.listdir(commits):  # as if the job had stopped just before it committed
        os.remove(os.path.join(commits, name))
    lines_df(spark, SECOND).coalesce(1).write.mode("append").parquet(src)
    jobs.post_counts_stream(spark, src, out, ck, r).awaitTermination()
    expected = sorted(map(tuple, batch_weights(spark, FIRST + SECOND, r).collect()))
    assert sorted(map(tuple, jobs.read_tfidf_weights(spark, out).collect())) == expected
    frequencies = {x.term: (x.df, x.n_docs) for x in jobs.read_document_frequency(spark, out).collect()}
    assert frequencies == {"x": (3, 7), "y": (2, 7), "z": (2, 7), "q": (1, 7), "w": (1, 7)}


def test_text_streams_with_word_lists_too_long_to_compile(spark):
    lexicon = spark.createDataFrame([("北京", True), ("大学", True), ("很", False), ("好", False)], "word string, is_content boolean")
    stops = spark.createDataFrame([("the",), ("a",)], "term string")
    results = []
    for limit in (100, 1):
        r = text_rules(lexicon, stops, max_compiled_words=limit)
        out = folder(spark, "long-lists")
        src = folder(spark, "arrivals")
        lines_df(spark, ["北京大学很好。the 北京 42", "a the", "大学一直好 x"]).write.parquet(src)
        jobs.profile_counts_stream(spark, src, out, folder(spark, "ck"), r).awaitTermination()
        results.append(sorted(map(tuple, store.current(spark, out, jobs.PROFILE_COUNTS).collect())))
    assert results[0] == results[1]
    assert ("content_word", "北京", 2) in results[0] and ("token", "the", 1) not in results[0]


def test_token_and_year_streams(spark):
    out, src = folder(spark, "tokens"), folder(spark, "arrivals")
    lines_df(spark, ["x y x", "", "y the"]).write.parquet(src)
    jobs.token_counts_stream(spark, src, out, folder(spark, "ck"), rules(spark, stops=["the"])).awaitTermination()
    assert sorted(map(tuple, store.current(spark, out, jobs.ITEM_COUNTS).collect())) == [("x", 2), ("y", 2)]
    out = folder(spark, "years")
    readings = ["2001-06-01 12:00:00\t30℃", "2001-06-02 12:00:00\t-4℃", "2002-06-01 12:00:00\t7℃", "bad"]

    def start(i, c):
        return jobs.year_range_stream(spark, i, out, c)

    src, ck = folder(spark, "arrivals"), folder(spark, "ck")
    for part in (readings[:1], readings[1:]):
        lines_df(spark, part).write.mode("append").parquet(src)
        start(src, ck).awaitTermination()
    assert sorted(map(tuple, store.current(spark, out, jobs.YEAR_RANGES).collect())) == [(2001, 2, -4, 30), (2002, 1, 7, 7)]


def test_snapshots_hold_all_earlier_batches(spark):
    path = folder(spark, "store")
    table = store.Table("k string, v bigint", ("k",), {"v": "sum"})
    for batch_id, rows in enumerate([[("a", 1), ("b", 1)], [("a", 2)], [("c", 3)], [("b", 4)], [("a", 5)]]):
        for _ in range(2):  # every batch runs twice
            store.record(spark.createDataFrame(rows, table.schema), path, batch_id)
            store.maybe_snapshot(spark, path, table, batch_id, every=2)
    assert store.latest_snapshot(spark, path) == 3
    assert sorted(map(tuple, store.current(spark, path, table).collect())) == [("a", 8), ("b", 5), ("c", 3)]
