import re

from pyspark.sql import functions as F

from textmill import catalog


def final_plan(df) -> str:
    """Operator tree of the adaptive plan as it finally ran."""
    df.collect()
    jvm = df.sparkSession.sparkContext._jvm
    mode = jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    text = df._jdf.queryExecution().explainString(mode)
    tree = text.split("\n\n(1)")[0]
    return tree.split("== Initial Plan ==")[0]


def count(plan: str, node: str) -> int:
    return len(re.findall(rf"[-+] \*? ?{node} \(", plan))


def test_tfidf_plan_tokenises_once_without_python(spark, sf001):
    plan = final_plan(catalog.tfidf_weights(spark, sf001))
    assert "Python" not in plan and "MapInArrow" not in plan
    # Parse, segment and explode run once; DF reuses the TF shuffle.
    assert count(plan, "Generate") == 3
    assert "ReusedExchange" in plan


def test_profile_counts_shuffle_once(spark, sf001):
    plan = final_plan(catalog.text_profile_counts(spark, sf001))
    # One exchange spreads the single-file input, one counts the items.
    assert count(plan, "Exchange") == 2
    assert count(plan, "MapInArrow") == 1


def test_positions_and_ranks_leave_rows_in_place(spark, sf001):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        # As for large inputs: nothing is broadcast for its estimated size.
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        positions = final_plan(catalog.sort_readings_by_year(spark, sf001))
        ranks = final_plan(catalog.rank_profile_by_count(spark, sf001))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    for plan in (positions, ranks):
        assert "BroadcastHashJoin" in plan
        assert count(plan, "Window") == count(plan, "Exchange") == 0


def test_results_do_not_depend_on_partition_count(spark, sf001):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = catalog.tfidf_weights(spark, sf001).withColumn("weight", F.round("weight", 9)).collect()
        b = catalog.text_profile_counts(spark, sf001).collect()
        spark.conf.set("spark.sql.shuffle.partitions", "11")
        c = catalog.tfidf_weights(spark, sf001).withColumn("weight", F.round("weight", 9)).collect()
        d = catalog.text_profile_counts(spark, sf001).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert sorted(a) == sorted(c)
    assert sorted(b) == sorted(d)
