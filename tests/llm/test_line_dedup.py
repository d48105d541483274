import random
import re
from collections import defaultdict

from textmill.llm.line_dedup import drop_repeated_lines, keep_bitmaps


def by_hand(rows, min_chars=10):
    def key(line):
        line = line.strip(" \t\n\x0b\f\r")
        return re.sub("[A-Z]", lambda m: m[0].lower(), line)

    holders = defaultdict(set)
    for doc, text in rows:
        for line in (text or "").split("\n"):
            holders[key(line)].add(-1 if doc is None else doc)
    out = []
    for doc, text in rows:
        doc = -1 if doc is None else doc
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < min_chars or min(holders[key(x)]) == doc]
        out.append(("\n".join(kept), len(lines) - len(kept)))
    return sorted(out)


def check(documents, rows):
    got = drop_repeated_lines(documents(rows), n_dropped="gone")
    assert got.columns == ["doc_id", "text", "version", "pos", "keep", "gone"]
    found = sorted((r.text, r.gone) for r in got.collect())
    assert [(t[:60], len(t), n) for t, n in found] == [(t[:60], len(t), n) for t, n in by_hand(rows)]
    assert found == by_hand(rows)


def test_odd_rows(documents):
    rows = [
        (3, "A shared line here\nown line of three\n"),
        (1, "\ta SHARED line here \nshort\nA shared line here"),
        (2, "a shared line here"),
        (2, "short\na shared line here"),
        (4, None), (5, ""), (None, "own line of three"), (6, "ÉTÉ est là, oui\nété est là, oui"), (7, "été est là, oui"),
        (8, "\n\n"), (9, "x" * 50_000), (10, "x" * 50_000 + "\n" + "y\n" * 3000),
    ]
    check(documents, rows)


def test_empty_table(documents):
    assert keep_bitmaps(documents([])).collect() == []
    assert drop_repeated_lines(documents([])).collect() == []


def test_frequent_lines_that_span_partitions(spark, documents):
    rng = random.Random(5)
    lines = ["the most frequent line"] * 30 + [f"line number {i:05d}" for i in range(40)]
    rows = [(i, "\n".join(rng.choices(lines, k=rng.randint(0, 9)))) for i in range(1, 400)]
    rng.shuffle(rows)
    check(documents, rows)
