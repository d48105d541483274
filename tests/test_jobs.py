import os
import uuid

import pytest

from helpers import lines_df, rules
from textmill.plans import profile_job, readings_job, tfidf_job
from textmill.session import path_exists, shared_dir
from textmill.sources import term_stats
from textmill.sources.lines import read_lines, write_lines_by_source


def folder(spark, label):
    root = shared_dir(spark).removeprefix("file:")
    return f"{root}/tests/{label}-{uuid.uuid4().hex[:8]}"


POSTS = ["p1\tapple apple pear", "p2\tapple plum", "p3\tapple fig fig\tignored", "p4\tpear the kiwi", "orphan", ""]


def test_export_round_trip_keeps_blank_lines_and_drops_one_cr(spark):
    values = ["a\tb", "", "x\r", "  ", "tail\t"]
    out = folder(spark, "export")
    write_lines_by_source(lines_df(spark, values, source="posts/p-00.txt"), out)
    back = sorted(r.value for r in read_lines(spark, out).collect())
    assert back == sorted(["a\tb", "", "x", "  ", "tail\t"])
    assert len([f for f in os.listdir(out) if f.startswith("source_file=")]) == 1


def test_tfidf_job_stages_and_restart(spark):
    r = rules(spark, stops=["the"])
    src, work, out = folder(spark, "in"), folder(spark, "work"), folder(spark, "out")
    write_lines_by_source(lines_df(spark, POSTS), src)
    assert tfidf_job.run_tfidf_job(spark, src, out, work, r) == ["counts", "df", "weights"]
    first = {x.doc_id: x.line for x in tfidf_job.read_vector_lines(spark, out).collect()}
    assert first["p1"] == "p1\tapple1.38629\tpear1.09861"  # N = 6: the blank line counts
    assert term_stats.load_size(spark, work).first().n_docs == 6
    # A finished job reruns nothing; a damaged DF stage is redone with everything after it.
    assert tfidf_job.run_tfidf_job(spark, src, out, work, r) == []
    spark.createDataFrame([("apple\t1",)], "value string").write.mode("overwrite").text(term_stats.stat_path(work, "df"))
    assert tfidf_job.run_tfidf_job(spark, src, out, work, r) == ["df", "weights"]
    assert {x.doc_id: x.line for x in tfidf_job.read_vector_lines(spark, out).collect()} == first


@pytest.mark.parametrize("change", ["target", "tf", "lexicon", "stops"])
def test_tfidf_rerun_equals_a_new_run_after_any_change(spark, change):
    texts = ["p1\t北京大学 生活", "p2\t大学生活 生活 the fig", "p3\t北京 the"]
    old = rules(spark, words=["北京", "大学"], stops=["the"])
    new = {"lexicon": rules(spark, words=["京大", "学生"], stops=["the"]), "stops": rules(spark, words=["北京", "大学"], stops=["fig"])}.get(change, old)
    src, work, out, fresh, target = (folder(spark, x) for x in ("in", "work", "out", "fresh", "target"))
    write_lines_by_source(lines_df(spark, texts), src)
    tfidf_job.run_tfidf_job(spark, src, out, work, old)
    foreign = spark.createDataFrame([("other\tx1",)], "value string")
    if change in ("target", "tf"):
        foreign.write.mode("overwrite").text(out if change == "target" else term_stats.stat_path(work, "tf"))
    assert tfidf_job.run_tfidf_job(spark, src, out, work, new) == (["weights"] if change == "target" else ["counts", "df", "weights"])
    tfidf_job.run_tfidf_job(spark, src, target, fresh, new)
    lines = [sorted(x.line for x in tfidf_job.read_vector_lines(spark, path).collect()) for path in (out, target)]
    assert lines[0] == lines[1] != []


def test_small_sources_are_one_file_and_large_ones_continue(spark):
    table = lines_df(spark, [f"small {i}" for i in range(50)], "a").unionByName(lines_df(spark, [f"large {i}" for i in range(700)], "b"))
    table = table.unionByName(lines_df(spark, [f"other {i}" for i in range(90)], "c"))
    out = folder(spark, "sources")
    write_lines_by_source(table, out, rows_per_file=100)
    files = {s: sorted(f for f in os.listdir(f"{out}/source_file={s}") if f.startswith("part")) for s in "abc"}
    assert len(files["a"]) == len(files["c"]) == 1 < len(files["b"])
    large = [line for f in files["b"] for line in open(f"{out}/source_file=b/{f}", encoding="utf-8").read().splitlines()]
    assert large == [f"large {i}" for i in range(700)]


@pytest.mark.parametrize("single_file", [True, False])
def test_report_files_are_in_order(spark, single_file):
    counts = spark.createDataFrame([("token", f"w{i:04d}", i * 7 % 50 + 1) for i in range(600)], "kind string, item string, n bigint")
    out = folder(spark, "ranked")
    profile_job.write_ranked_report(counts.repartition(7), out, single_file)
    parts = sorted(f for f in os.listdir(out) if f.startswith("part"))
    lines = [line for f in parts for line in open(f"{out}/{f}", encoding="utf-8").read().splitlines()]
    assert lines == [f"{n}\t分词：{item}" for _, item, n in sorted(map(tuple, counts.collect()), key=lambda r: (-r[2], r[1]))]
    assert not single_file or len(parts) == 1
    assert [r.line for r in profile_job.read_report(spark, out).orderBy("pos").collect()] == lines


def test_year_bucket_files_are_sorted(spark):
    lines = [f"{1990 + i % 9}-06-01 12:00:00\t{i * 13 % 40}℃" for i in range(300)]
    src, out = folder(spark, "logs"), folder(spark, "buckets")
    write_lines_by_source(lines_df(spark, lines), src)
    readings_job.run_year_buckets_job(spark, src, out)
    for bucket in os.listdir(out):
        if bucket.startswith("bucket="):
            parts = sorted(f for f in os.listdir(f"{out}/{bucket}") if f.startswith("part"))
            rows = [line.split("\t", 2) for f in parts for line in open(f"{out}/{bucket}/{f}", encoding="utf-8").read().splitlines()]
            assert rows == sorted(rows, key=lambda r: (int(r[0]), int(r[1]), r[2])) != []


def test_readings_job_refuses_existing_target_and_strict_leaves_nothing(spark):
    good = ["2001-06-01 12:00:00\t30℃", "2004-08-08 13:00:00\t35℃", "2002-07-20 15:00:00\t10℃"]
    src, out = folder(spark, "logs"), folder(spark, "buckets")
    write_lines_by_source(lines_df(spark, good), src)
    readings_job.run_year_buckets_job(spark, src, out)
    got = sorted(tuple(x) for x in readings_job.read_bucket_lines(spark, out).collect())
    assert [g[:4] for g in got] == [(0, 1, 2001, 30), (0, 2, 2004, 35), (1, 1, 2002, 10)]
    with pytest.raises(FileExistsError):
        readings_job.run_year_buckets_job(spark, src, out)
    bad_src, bad_out = folder(spark, "badlogs"), folder(spark, "badbuckets")
    write_lines_by_source(lines_df(spark, good + ["2003-05-05 10:00:00\t21.5℃"]), bad_src)
    with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
        readings_job.run_year_buckets_job(spark, bad_src, bad_out, strict=True)
    assert not path_exists(spark, bad_out)


def test_profile_reports(spark):
    r = rules(spark, stops=["the"])
    src = folder(spark, "text")
    write_lines_by_source(lines_df(spark, ["red fox. red fox!", "", "the fox runs 42"]), src)
    out, store = folder(spark, "report"), folder(spark, "store")
    profile_job.run_ranked_profile_report(spark, src, out, store, r)
    lines = [x.line for x in profile_job.read_report(spark, out).orderBy("pos").collect()]
    assert lines[:2] == ["3\t实词分词并去除停用词： fox", "3\t分词：fox"]  # ties: kind order
    assert [int(x.split("\t")[0]) for x in lines] == sorted((int(x.split("\t")[0]) for x in lines), reverse=True)
    assert len(lines) == 13
