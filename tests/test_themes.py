import math
import random

from textmill.operators import themes
from textmill.operators.themes import group_by_theme


def weights_table(spark, posts):
    rows = [(i, t, 2, w) for i, v in posts.items() for t, w in v.items()]
    return spark.createDataFrame(rows, "doc_id string, term string, df long, weight double")


def unit(vector):
    norm = math.sqrt(sum(w * w for w in vector.values()))
    return {t: w / norm for t, w in vector.items()}


def cosine(a, b):
    return sum(w * b.get(t, 0) for t, w in a.items())


def check_laws(posts, rows, k):
    """Every post once, no empty theme, exact similarities; returns the share of posts that are closest to their own theme."""
    assert sorted(r.doc_id for r in rows) == sorted(posts)
    assert {r.theme for r in rows} == set(range(k))
    sums = [{} for _ in range(k)]
    for r in rows:
        for term, w in unit(posts[r.doc_id]).items():
            sums[r.theme][term] = sums[r.theme].get(term, 0) + w
    centres = [unit(s) for s in sums]
    closest = 0
    for r in rows:
        found = [cosine(unit(posts[r.doc_id]), c) for c in centres]
        assert abs(found[r.theme] - r.similarity) < 1e-9
        closest += found[r.theme] >= max(found) - 1e-9
    return closest / len(rows)


def test_themes_of_posts_on_different_subjects(spark):
    rng = random.Random(1)
    posts = {f"p{i}": {f"{'abc'[i % 3]}{rng.randrange(6)}": rng.uniform(1, 3) for _ in range(5)} for i in range(120)}
    rows = group_by_theme(weights_table(spark, posts | {"none": {"a1": 0.0}}), k=3, settled=0).collect()
    assert check_laws(posts, rows, 3) >= 0.95
    subjects = {(r.theme, int(r.doc_id[1:]) % 3) for r in rows}
    assert len(subjects) == 3


def test_few_posts_equal_posts_and_none(spark):
    few = {f"p{i}": {f"t{i}": 1.0, "t": 0.5} for i in range(4)}
    assert check_laws(few, group_by_theme(weights_table(spark, few), k=20).collect(), 4) == 1
    equal = {f"p{i:02}": {"t": 1.0, "u": 2.0} for i in range(30)}
    assert check_laws(equal, group_by_theme(weights_table(spark, equal), k=5).collect(), 5) == 1
    assert group_by_theme(weights_table(spark, {}), k=5).collect() == []


def test_rounds_store_no_vectors_again(spark, monkeypatch):
    stored = []
    store = themes.reliable_checkpoint
    monkeypatch.setattr(themes, "reliable_checkpoint", lambda df: stored.append(df.columns) or store(df))
    rng = random.Random(2)
    posts = {f"p{i}": {f"t{rng.randrange(12)}": rng.uniform(1, 3) for _ in range(4)} for i in range(60)}
    check_laws(posts, group_by_theme(weights_table(spark, posts), k=3, settled=0, rounds=6).collect(), 3)
    assert len(stored) > 2
    assert sum("entries" in columns for columns in stored) == 1


def test_similarities_count_terms_that_are_not_sent(spark, monkeypatch):
    monkeypatch.setattr(themes, "CENTRE_TERMS", 3)
    rng = random.Random(4)
    posts = {f"p{i}": {f"{'abc'[i % 3]}{rng.randrange(9)}": rng.uniform(1, 3) for _ in range(5)} for i in range(60)}
    check_laws(posts, group_by_theme(weights_table(spark, posts), k=3).collect(), 3)
