import random

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from textmill.operators.keywords import rank_batch, rank_terms


def reference_scores(seq, window=4, rounds=20):
    nodes = sorted(set(seq))
    nbrs = {t: set() for t in nodes}
    for i, a in enumerate(seq):
        for b in seq[i + 1:i + 1 + window]:
            if a != b:
                nbrs[a].add(b)
                nbrs[b].add(a)
    s = {t: 1_000_000_000 for t in nodes}
    for _ in range(rounds):
        s = {t: 150_000_000 + (85 * sum(s[j] // len(nbrs[j]) for j in nbrs[t])) // 100 for t in nodes}
    ranked = sorted(nodes, key=lambda t: (-s[t], t))
    return [(t, len(nbrs[t]), s[t], ranked.index(t) + 1) for t in nodes]


WORDS = st.lists(st.lists(st.sampled_from(["a", "b", "c", "d", "é", "北", "Z", "aa"]), max_size=25), max_size=6)


@settings(max_examples=150, deadline=None)
@given(WORDS)
def test_batch_kernel_matches_brute_force(docs):
    out = rank_batch(pa.array(docs, pa.list_(pa.string())))
    got = sorted(zip(out["doc"].tolist(), out["term"].to_pylist(), out["degree"].tolist(),
                     out["score"].tolist(), out["rank"].tolist()))
    exp = sorted((i, t, d, s, r) for i, seq in enumerate(docs) for t, d, s, r in reference_scores(seq))
    assert got == exp


def test_top_k_in_spark(spark):
    rng = random.Random(7)
    docs = [(i, [rng.choice("abcdefgh") for _ in range(rng.randint(0, 30))]) for i in range(200)]
    df = spark.createDataFrame(docs, "line_id bigint, terms array<string>").repartition(3)
    got = sorted((r.line_id, r.rank, r.term, r.score) for r in rank_terms(df, ["line_id"], top_k=3).collect())
    exp = sorted((i, r, t, s) for i, seq in docs for t, _, s, r in reference_scores(seq) if r <= 3)
    assert got == exp


def test_isolated_terms_stay_candidates(spark):
    out = rank_batch(pa.array([["solo"], ["x", "x"]], pa.list_(pa.string())))
    assert out["term"].to_pylist() == ["solo", "x"]
    assert out["score"].tolist() == [150_000_000, 150_000_000]


def test_cooccurrence_edges_match_degrees(spark):
    from pyspark.sql import functions as F

    from textmill.operators.keywords import cooccurrence_counts

    rng = random.Random(11)
    docs = [(i, [rng.choice("abcdefg") for _ in range(rng.randint(0, 12))]) for i in range(150)]
    df = spark.createDataFrame(docs, "line_id bigint, terms array<string>")
    pairs = cooccurrence_counts(df)
    expected = {}
    for _, seq in docs:
        edges = {tuple(sorted((a, b))) for i, a in enumerate(seq) for b in seq[i + 1:i + 5] if a != b}
        for e in edges:
            expected[e] = expected.get(e, 0) + 1
    assert {(r.term_a, r.term_b): r.n_docs for r in pairs.collect()} == expected
    degrees = rank_terms(df, ["line_id"]).agg(F.sum("degree")).first()[0]
    assert 2 * sum(expected.values()) == degrees
