import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from textmill.operators.positions import ordered_positions


def test_positions_equal_row_number_with_a_hot_group(spark):
    rng = random.Random(3)
    # One group holds most rows, so it must span several tasks.
    data = [(0 if rng.random() < 0.6 else rng.randint(1, 9), rng.randint(-5, 5), i) for i in range(3000)]
    df = spark.createDataFrame(data, "g int, v int, id bigint")
    got = ordered_positions(df, ["g"], ["v", "id"], num_partitions=7)
    w = Window.partitionBy("g").orderBy("v", "id")
    exp = df.withColumn("pos", F.row_number().over(w))
    assert sorted(got.select("g", "v", "id", "pos").collect()) == sorted(exp.collect())


def test_positions_without_groups_and_null_groups(spark):
    df = spark.createDataFrame([(None, 3), (None, 1), (1, 2)], "g int, v int")
    got = {(r.g, r.v, r.pos) for r in ordered_positions(df, ["g"], ["v"]).collect()}
    assert got == {(None, 1, 1), (None, 3, 2), (1, 2, 1)}
    flat = sorted((r.v, r.pos) for r in ordered_positions(df, [], ["v"]).collect())
    assert flat == [(1, 1), (2, 2), (3, 3)]
