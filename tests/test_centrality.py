import random

import numpy as np
import pytest

from textmill.operators import centrality
from textmill.operators.centrality import central_terms


def scores(spark, texts):
    docs = spark.createDataFrame([(t,) for t in texts], "terms array<string>")
    return {r.term: (r.n_neighbours, r.strength, r.score) for r in central_terms(docs, tolerance=1e-4).collect()}


def test_terms_of_two_short_texts(spark):
    got = scores(spark, [["fox", "red"], ["fox", "run"], ["alone"], []])
    assert got["fox"] == (2, 2, pytest.approx(1.459459, rel=1e-4))
    assert got["red"] == got["run"] == (1, 1, pytest.approx(0.770270, rel=1e-4))
    assert got["alone"] == (0, 0, 0.15)


@pytest.mark.parametrize("broadcast_terms", [centrality.BROADCAST_TERMS, 0])
def test_equals_the_solved_equations(spark, monkeypatch, broadcast_terms):
    monkeypatch.setattr(centrality, "BROADCAST_TERMS", broadcast_terms)
    rng = random.Random(8)
    words = [f"w{i}" for i in range(40)]
    texts = [[words[min(int(rng.expovariate(0.15)), 39)] for _ in range(rng.randint(0, 9))] for _ in range(80)]
    texts += [["p", "q"], ["q", "r"], ["hot", "w0"]] + [["hot", "w1"]] * 200
    names = sorted({w for t in texts for w in t})
    weights = np.zeros((len(names), len(names)))
    for text in texts:
        close = {frozenset((a, b)) for i, a in enumerate(text) for b in text[i + 1 : i + 5] if a != b}
        for a, b in map(sorted, close):
            i, j = names.index(a), names.index(b)
            weights[i, j] += 1
            weights[j, i] += 1
    strength = weights.sum(axis=0)
    solved = np.linalg.solve(np.eye(len(names)) - 0.85 * weights / np.maximum(strength, 1), np.full(len(names), 0.15))
    got = scores(spark, texts)
    assert set(got) == set(names)
    for i, name in enumerate(names):
        assert got[name] == ((weights[i] > 0).sum(), strength[i], pytest.approx(solved[i], rel=1e-4))


def test_no_texts(spark):
    assert scores(spark, []) == {}
