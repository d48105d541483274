from pyspark.sql import functions as F

from textmill.sources.lines import spread


def test_no_task_gets_many_more_lines_than_asked(spark):
    values = spark.range(6000, numPartitions=4).select(F.lit("same text").alias("value"))
    rows = spark.range(6000, numPartitions=4).withColumn("value", F.lit("same text"))
    for lines in (values, rows):
        found = spread(lines, 500)
        sizes = found.groupBy(F.spark_partition_id()).count().collect()
        assert len(sizes) == 12 and max(r["count"] for r in sizes) < 700
        assert found.exceptAll(lines).isEmpty() and found.count() == 6000


def test_scans_in_enough_parts_are_left_alone(spark):
    lines = spark.range(6000, numPartitions=16)
    assert spread(lines, 500) is lines
