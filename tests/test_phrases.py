import random

from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from textmill.operators.phrases import _series, frequent_phrases


def phrases_by_hand(lines, min_lines):
    counts = {}
    for sentences in lines:
        within = {tuple(s[i:j]) for s in sentences for i in range(len(s)) for j in range(i + 2, len(s) + 1)}
        for phrase in within:
            counts[phrase] = counts.get(phrase, 0) + 1
    often = {p: n for p, n in counts.items() if n >= min_lines}
    inside = lambda p, q: len(q) > len(p) and any(q[i : i + len(p)] == p for i in range(len(q)))
    return {(" ".join(p), len(p), n) for p, n in often.items() if not any(m == n and inside(p, q) for q, m in often.items())}


def found(spark, lines, min_lines):
    df = spark.createDataFrame([(x,) for x in lines], "sentences array<array<string>>")
    rows = [tuple(r) for r in frequent_phrases(df, min_lines).collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


def test_leaves_out_parts_with_as_many_lines(spark):
    lines = [[["big", "red", "fox"]], [["big", "red", "fox"]], [["one", "big", "red"]]]
    assert found(spark, lines, 2) == {("big red", 2, 3), ("big red fox", 3, 2)}


def test_equals_a_count_of_all_series(spark):
    rng = random.Random(5)
    slogan = [f"s{i}" for i in range(11)]
    lines = [None, [], [["alone"]]]
    for _ in range(120):
        sentences = [[rng.choice("abcd") for _ in range(rng.randint(1, 9))] for _ in range(rng.randint(1, 3))]
        if rng.random() < 0.2:
            start = rng.randint(0, 3)
            sentences.append(["x"] + slogan[start:] + [rng.choice("abcd")])
        lines += [sentences] * rng.choice([1, 1, 1, 4])
    expected = phrases_by_hand([x or [] for x in lines], 6)
    assert max(n for _, n, _ in expected) > 8
    assert found(spark, lines, 6) == expected


def test_no_lines(spark):
    assert found(spark, [], 1) == set()


def test_series_are_strings(spark):
    """Only values such as strings are hashed by array_distinct; a long line has thousands of series."""
    df = spark.range(1).select(_series(F.array(*map(F.lit, "abc")), range(2, 4)).alias("series"))
    assert df.schema["series"].dataType.elementType == StringType()
    assert sorted(df.first().series) == ["a b", "a b c", "b c"]
