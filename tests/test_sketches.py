import random
from collections import Counter

from pyspark.sql import functions as F

from textmill import catalog
from textmill.operators.sketches import approx_top_items


def test_heavy_hitters_within_bound_when_counters_evict(spark):
    rng = random.Random(5)
    words = [f"w{i}" for i in range(400)]
    weights = [1.0 / (i + 1) for i in range(400)]
    docs = [[rng.choices(words, weights)[0] for _ in range(rng.randint(0, 30))] for _ in range(800)]
    df = spark.createDataFrame([(d,) for d in docs], "terms array<string>").repartition(4)
    capacity, k = 40, 10
    got = {r.item: r.n_est for r in approx_top_items(df, k=k, capacity=capacity).collect()}
    exact = Counter(t for d in docs for t in d)
    total = sum(exact.values())
    # Each task undercounts by at most its own rows / (capacity + 1); summed, total / (capacity + 1).
    err = total / (capacity + 1)
    kth = sorted(exact.values(), reverse=True)[k - 1]
    assert len(got) == k
    for item, est in got.items():
        assert exact[item] - err <= est <= exact[item]
    for item, n in exact.items():
        if n > kth + 2 * err:
            assert item in got


def test_small_distinct_counts_are_exact(spark, sf001):
    est = catalog.approx_document_frequency(spark, sf001)
    exact = catalog.document_frequency(spark, sf001)
    small = exact.where(F.col("df") <= 100).join(est, "term")
    assert small.where(F.col("df") != F.col("df_est")).count() == 0
    assert est.count() == exact.count()
    n = catalog.approx_distinct_sentences(spark, sf001).first().n_sentences_est
    assert n == catalog.sentence_counts(spark, sf001).count()
