import random

import pytest

from textmill.llm import decontamination as d


def shingles(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}


def by_hand(docs, items):
    found = set()
    for doc, text in docs:
        for item, wanted in items:
            own = shingles(wanted)
            if own and len(own & shingles(text)) >= 0.8 * len(own):
                found.add((doc, item))
    return found


@pytest.mark.parametrize("filter_bits", [1 << 22, 1 << 8])
def test_items_inside_documents(spark, documents, monkeypatch, filter_bits):
    monkeypatch.setattr(d, "FILTER_BITS", filter_bits)
    rng = random.Random(filter_bits)
    words = [f"w{i}" for i in range(500)]
    text = lambda k: " ".join(rng.choices(words, k=k))
    items = [(i, text(rng.randint(5, 90))) for i in range(40)]
    items += [(40, None), (41, ""), (42, "one two three"), (43, "a b c d e"), (44, items[0][1])]
    docs = [(1, None), (2, ""), (3, "one two three"), (4, "x A b C d e y"), (5, "the same words " * 5000)]
    for i in range(6, 150):
        item = rng.choice(items[:40])[1].split()
        part = rng.choice([1.0, 1.0, 0.9, 0.5])
        inside = " ".join(item[: int(len(item) * part)])
        docs.append((i, rng.choice([f"{text(rng.choice([0, 50, 3000]))} {inside}\n{text(30)}", text(100)])))
    table = spark.createDataFrame([(i, t, 0) for i, t in items], "item_id long, text string, doc long")
    found = d.contained_items(documents(docs), table)
    assert {(r.doc, r.item) for r in found.collect()} == by_hand(docs, items)
    kept = {r.doc_id for r in d.drop_contaminated(documents(docs), table).collect()}
    assert kept == {i for i, _ in docs} - {doc for doc, _ in by_hand(docs, items)}


def test_a_phrase_in_all_items_and_documents(spark, documents):
    rng = random.Random(4)
    text = lambda k: " ".join(f"w{rng.randrange(900)}" for _ in range(k))
    phrase = "which of the following is true about"
    items = [(i, f"{phrase} {text(20)}") for i in range(60)]
    docs = [(i, f"{text(40)} {phrase if i % 5 else items[i % 60][1]} {text(40)}") for i in range(200)]
    found = d.contained_items(documents(docs), spark.createDataFrame(items, "item_id long, text string"))
    assert {(r.doc, r.item) for r in found.collect()} == by_hand(docs, items) == {(i, i % 60) for i in range(0, 200, 5)}


def test_empty_tables_and_null_ids(spark, documents):
    items = spark.createDataFrame([(None, "a b c d e f")], "item_id long, text string")
    assert d.contained_items(documents([]), items).collect() == []
    assert d.contained_items(documents([(1, "a b c d e f")]), items.limit(0)).collect() == []
    assert len(d.contained_items(documents([(None, "a b c d e f"), (None, "a b c d e f")]), items).collect()) == 1
    assert d.drop_contaminated(documents([(None, "a b c d e f")]), items).collect() == []
