import random

import xxhash

from textmill.llm import simhash
from textmill.llm.components import connected_components


def fingerprint_by_hand(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups_by_hand(prints):
    """prints: id -> fingerprint. The smallest id reachable over links of at most two bits."""
    group = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if group[a] > group[b] and (prints[a] ^ prints[b]).bit_count() <= 2:
                    group[a], changed = group[b], True
    return group


def unsigned(value):
    return value & (2**64 - 1)


def test_documents_with_copies_and_odd_rows(documents):
    rng = random.Random(3)
    words = [f"w{i}" for i in range(60)]
    base = [" ".join(rng.choices(words, k=k)) for k in (3, 40, 200, 400)]
    rows = [(1, None), (2, ""), (3, " \n"), (4, "One"), (5, "one"), (6, "Élan a"), (7, "word " * 30_000)]
    for text in base:
        for _ in range(6):
            copy = text.split()
            copy[rng.randrange(len(copy))] = "changed"
            rows.append((len(rows) + 1, rng.choice([" ", "\n"]).join(copy)))
    rows = [(i * 7 % 101, t) for i, t in rows]
    got = {r.doc: r for r in simhash.near_duplicates(documents(rows)).collect()}
    expected = {i: fingerprint_by_hand(t) for i, t in rows}
    assert {i: unsigned(r.fingerprint) for i, r in got.items()} == expected
    assert {i: r.component for i, r in got.items()} == groups_by_hand(expected)
    kept = simhash.drop_near_duplicates(documents(rows)).collect()
    assert {r.doc_id for r in kept} == set(groups_by_hand(expected).values())


def test_empty_table(documents):
    assert simhash.near_duplicates(documents([])).collect() == []


def test_crowded_fingerprints_link_like_sparse_ones(spark, monkeypatch):
    rng = random.Random(9)
    values = {rng.getrandbits(64) for _ in range(40)}
    for seed in list(values)[:3]:
        for _ in range(70):
            values.add(seed ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) ^ (rng.random() < 0.3) * (1 << rng.randrange(64)))
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    prints = spark.createDataFrame([(v,) for v in signed], "fingerprint long")
    expected = groups_by_hand({v: unsigned(v) for v in signed})
    for pairwise in (10**6, 64, 3):
        monkeypatch.setattr(simhash, "PAIRWISE", pairwise)
        links = simhash.similar_fingerprints(prints)
        roots = {r.vertex: r.root for r in connected_components(links).collect()}
        assert {v: roots.get(v, v) for v in signed} == expected


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(100, 160)] + [(5, i) for i in range(6, 60)] + [(70, 71), (71, 70), (72, 72)]
    random.Random(1).shuffle(edges)
    roots = {r.vertex: r.root for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    expected = {i: 100 for i in range(100, 161)} | {i: 5 for i in range(5, 60)} | {70: 70, 71: 70}
    assert roots == expected
    assert connected_components(spark.createDataFrame([], "a long, b long")).collect() == []
