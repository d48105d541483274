import math
import random

import numpy as np
import pytest

from textmill.llm import hard_negatives
from textmill.llm.hard_negatives import angles, directions, mine_negatives, score_intervals


def mine_by_hand(rows, every, scale=256, positives=5, negatives=10):
    whole = [
        (i, [math.floor(scale * x) for x in v], label)
        for i, v, label in rows
        if label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)
    ]
    found = set()
    for a, vector, label in whole:
        if a % every:
            continue
        scored = sorted((-sum(x * y for x, y in zip(vector, v)), i, other) for i, v, other in whole if i != a)
        for p_score, p, _ in [s for s in scored if s[2] == label][:positives]:
            fits = [s for s in scored if s[2] != label and 30 * -p_score <= 100 * -s[0] <= 90 * -p_score]
            found |= {(a, p, rank, n, -p_score, -n_score) for rank, (n_score, n, _) in enumerate(fits[:negatives], 1)}
    return found


@pytest.fixture
def vectors(spark):
    def build(rows, partitions=3):
        data = [(i, v, label, 1, "x", 2) for i, v, label in rows]
        return spark.createDataFrame(data, "vec_id long, embedding array<float>, label int, id int, score string, search int").repartition(partitions)

    return build


def some_rows(size=6):
    rng = random.Random(8)
    centres = [[rng.gauss(0, 1) for _ in range(size)] for _ in range(6)]
    rows = [(i, [float(np.float32(c + rng.gauss(0, 0.6))) for c in rng.choice(centres)], i % 5) for i in range(600)]
    rows += [(600 + i, rows[20][1], i % 2) for i in range(80)]
    odd = [None, [None] * size, [math.inf] * size, [math.nan] * size]
    return rows + [(1000 + i, v, 1) for i, v in enumerate(odd)] + [(1020, [0.0] * size, 2), (1021, rows[0][1], None), (1040, [-v for v in rows[0][1]], 3)]


@pytest.mark.parametrize("anchors, gathered", [(4096, 2_000_000), (7, 50)])
def test_equals_a_plain_search(vectors, monkeypatch, anchors, gathered):
    monkeypatch.setattr(hard_negatives, "ANCHORS", anchors)
    monkeypatch.setattr(hard_negatives, "GATHERED", gathered)
    monkeypatch.setattr(hard_negatives, "WINDOW", 16)
    rows = some_rows()
    got = mine_negatives(vectors(rows), is_anchor=lambda i: i % 20 == 0).collect()
    expected = mine_by_hand(rows, every=20)
    assert len(expected) > 500
    assert len(got) == len(expected)
    assert {tuple(r) for r in got} == expected


def test_intervals_hold_all_scores():
    rng = np.random.default_rng(4)
    for spread in (0.01, 0.3, 3):
        vectors = np.floor(256 * (rng.normal(size=8) + spread * rng.normal(size=(50, 8)))).astype(np.int64)
        anchors = np.vstack([np.floor(256 * rng.normal(size=(200, 8))).astype(np.int64), vectors[:3], 0 * vectors[:1]])
        units, norms = directions(vectors)
        anchor_units, anchor_norms = directions(anchors)
        references, _ = directions(rng.normal(size=(6, 8)) * 100)
        near = angles(units, references)
        least, most = score_intervals(angles(anchor_units, references), anchor_norms, near.min(axis=0), near.max(axis=0), norms)
        scores = anchors @ vectors.T
        assert (scores.min(axis=1) >= least).all() and (scores.max(axis=1) <= most).all()
        assert spread > 1 or (most - least < 2 * anchor_norms * norms.max()).any()


def test_no_anchors_no_positives_no_rows(vectors):
    rows = some_rows()
    assert mine_negatives(vectors(rows), is_anchor=lambda i: i < 0).collect() == []
    assert mine_negatives(vectors([(0, [1.0, 0.0], 1), (1, [1.0, 0.0], 2)]), is_anchor=lambda i: i == 0).collect() == []
    assert mine_negatives(vectors([]), is_anchor=lambda i: i == 0).collect() == []
