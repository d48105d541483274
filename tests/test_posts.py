from pyspark.sql import functions as F

from helpers import lines_df, rows
from textmill.sources.posts import ingest_posts, rejected_posts


def test_ingest_examples(spark):
    lines = lines_df(spark, ["a\tx\ty", "a\t", "a x", "a\t\tx", "  b \t　text \r", "\tx", "", "   ", "c_1\tz"])
    got = rows(ingest_posts(lines))
    assert got == [(1, "a", "x"), (4, "a", ""), (5, "b", "　text"), (9, "c_1", "z")]


def test_reject_reasons_partition_the_lines(spark):
    values = ["a\tx", "", " \t ", "only", "a\t", "\tx", "  \tx", "p\tq\r"]
    lines = lines_df(spark, values)
    rejected = {r.line_id: r.reason for r in rejected_posts(lines).collect()}
    assert rejected == {2: "blank", 3: "blank", 4: "fields", 5: "fields", 6: "empty_id", 7: "empty_id"}
    accepted = {r.line_id for r in ingest_posts(lines).collect()}
    assert accepted | set(rejected) == set(range(1, len(values) + 1))
    assert not accepted & set(rejected)


def test_repeated_ids_stay_separate(spark):
    lines = lines_df(spark, ["7\tone", "7\tone", " 7 \ttwo"])
    assert ingest_posts(lines).where(F.col("doc_id") == "7").count() == 3
