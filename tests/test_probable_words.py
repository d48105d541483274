import random
from itertools import product

import pytest

from textmill.operators import probable_words as pw

LEXICON = "word string, freq long"


def all_cuts(run):
    for marks in product([0, 1], repeat=len(run) - 1):
        cut, start = [], 0
        for i, mark in enumerate(marks, 1):
            if mark:
                cut.append(run[start:i])
                start = i
        yield [*cut, run[start:]]


def test_every_cut_compared(spark):
    rng = random.Random(3)
    words = {"".join(rng.choices("研究生命", k=rng.randint(1, 4))): rng.choice([None, 0, 1, 5, 5, 50]) for _ in range(25)}
    table = spark.createDataFrame(list(words.items()), LEXICON)
    costs, unknown = pw.word_costs(table)
    costs = {r.word: r.cost for r in costs.collect()}
    for _ in range(150):
        run = "".join(rng.choices("研究生命的", k=rng.randint(1, 9)))
        price = lambda w: costs.get(w, unknown)
        allowed = [cut for cut in all_cuts(run) if all(len(w) == 1 or w in costs for w in cut)]
        expected = min(allowed, key=lambda cut: (sum(map(price, cut)), len(cut), [-len(w) for w in cut]))
        assert pw.cut_run(run, costs, unknown, 4) == expected


@pytest.mark.parametrize("broadcast", [100, 0])
def test_texts_with_broadcast_and_with_joined_words(spark, broadcast):
    lexicon = spark.createDataFrame([("研究", 100), ("研究生", 10), ("研究生", None), ("生命", 100), ("命", 1), ("ab", 9), (None, 3)], LEXICON)
    texts = [(1, "研究生命"), (1, "研究生命"), (2, "x9研究生，命 ab的"), (3, None), (4, ""), (5, "!")]
    docs = spark.createDataFrame(texts, "line_id long, text string")
    found = pw.segment_most_probable(docs, lexicon, ["line_id"], max_broadcast_words=broadcast)
    second = ["x9", "研究生", "命", "ab", "的"]
    assert sorted(map(tuple, found.collect())) == sorted([(1, 0, "研究"), (1, 1, "生命")] * 2 + [(2, i, t) for i, t in enumerate(second)])
    plain = pw.segment_most_probable(docs, lexicon.limit(0), ["line_id"], max_broadcast_words=broadcast).where("line_id = 2")
    assert [r.term for r in plain.orderBy("pos").collect()] == ["x9", "研", "究", "生", "命", "ab", "的"]
