import math
import random
import re
from collections import Counter

import pytest

from textmill.operators import new_words


def discover_by_hand(texts, lexicon, min_count, min_cohesion, min_freedom):
    runs = [run for text in texts if text for run in re.findall("[一-鿿]+", text)]
    total = sum(map(len, runs))
    counts, before, after = Counter(), {}, {}
    for run in runs:
        for start in range(len(run)):
            for end in range(start + 1, min(start + 4, len(run)) + 1):
                word = run[start:end]
                counts[word] += 1
                before.setdefault(word, Counter())[run[start - 1] if start else "edge"] += 1
                after.setdefault(word, Counter())[run[end] if end < len(run) else "edge"] += 1

    def entropy(found):
        n = sum(found.values())
        return -sum(c / n * math.log(c / n) for c in found.values())

    result = {}
    for word, n in counts.items():
        if len(word) > 1 and n >= min_count and word not in lexicon:
            cohesion = min(math.log(n * total / (counts[word[:k]] * counts[word[k:]])) for k in range(1, len(word)))
            freedom = min(entropy(before[word]), entropy(after[word]))
            if cohesion >= min_cohesion and freedom >= min_freedom:
                result[word] = (n, pytest.approx(cohesion), pytest.approx(freedom))
    return result


@pytest.mark.parametrize("broadcast", [0, 1000])
def test_equals_a_plain_count(spark, monkeypatch, broadcast):
    monkeypatch.setattr(new_words, "BROADCAST_CANDIDATES", broadcast)
    rng = random.Random(4)
    words = ["".join(rng.choices("天地人山水火木金土日月星", k=rng.choice([1, 2, 2, 3, 4]))) for _ in range(25)]
    texts = ["".join(rng.choices(words, k=12)) + rng.choice(["，", "x", " 12"]) + rng.choice(words) for _ in range(300)]
    texts += [None, "", "abc", texts[0], texts[0], "天" * 5000]
    lexicon = set(words[:10])
    expected = discover_by_hand(texts, lexicon, 5, 1.0, 0.8)
    assert len(expected) > 10
    table = spark.createDataFrame([(t,) for t in texts], "text string")
    known = spark.createDataFrame([(w,) for w in [*lexicon, *lexicon]], "word string")
    found = new_words.discover_new_words(table, known, min_count=5, min_cohesion=1.0, min_freedom=0.8)
    got = {r.word: (r.n, r.cohesion, r.freedom) for r in found.collect()}
    assert got == expected
    again = new_words.discover_new_words(table, known.union(found.select("word")), min_count=5, min_cohesion=1.0, min_freedom=0.8)
    assert again.collect() == []


def test_nothing_to_find(spark):
    known = spark.createDataFrame([], "word string")
    assert new_words.discover_new_words(spark.createDataFrame([], "text string"), known).collect() == []
    assert new_words.discover_new_words(spark.createDataFrame([("天地",)], "text string"), known).collect() == []


def test_a_window_for_every_han_character(spark):
    texts = spark.createDataFrame([("天地人山水x火",), ("\U00020000地",), (None,)], "text string")
    found = sorted(r.window for r in new_words._windows(texts, "text", 3).collect())
    assert found == sorted(["天地人", "地人山", "人山水", "山水", "水", "火", "\U00020000地", "地"])


def test_neighbours_are_counted_before_they_meet_many_words(spark):
    texts = spark.createDataFrame([("天地人山水",)], "text string")
    words = spark.createDataFrame([("天地", 1), ("地人", 1)], "word string, n bigint")
    found = new_words.freedom(texts, "text", words, 4, few=False)
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Join Inner") < plan.index("Aggregate [word#", plan.index("Join Inner")) and "side#" in plan[plan.index("Join Inner"):]
    assert {r.word for r in found.collect()} == {"天地", "地人"}
