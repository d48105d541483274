import math
import random
from collections import Counter

from pyspark.sql import functions as F

from textmill.llm import quality_rules as q


def measures_by_hand(text):
    text = text or ""
    blanks = " \t\n\x0b\f\r"
    words = text.encode().split()
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    seen = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(5)}
    lines = [line for line in text.split("\n") if line.strip(blanks)]
    return (
        len(words), sum(len(w.decode()) for w in words), sum(c in "#*$%&|<>" for c in text),
        len(lines) - len(set(lines)), len(covered),
    )


def test_measures(documents):
    rng = random.Random(2)
    texts = [None, "", " \n ", "a", "a b c d e", "a " * 40, "a b c d e f a b c d e", "x\n\n x\nx\nX", "é|<b># ü ß\x0bv"]
    texts += [" ".join(rng.choices(["a", "b", "c", "d"], k=k)) for k in (8, 30, 90, 300)] + ["w%d " * 3000, "ab " * 30_000]
    got = q.text_measures(documents(list(enumerate(texts)))).orderBy("doc_id").collect()
    columns = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    assert [tuple(r[c] for c in columns) for r in got] == [measures_by_hand(t) for t in texts]


def test_binomial_tail(spark):
    cases = [(0, 100), (3, 100), (4, 500), (0, 1), (20, 900), (2, 3000), (60, 5000)]
    share = 0.02
    frame = spark.createDataFrame(cases, "k long, n long").withColumn("p", q.binomial_tail(F.col("k"), F.col("n"), share))
    for r in frame.collect():
        exact = sum(math.comb(r.n, i) * share**i * (1 - share) ** (r.n - i) for i in range(r.k + 1))
        assert math.isclose(r.p, exact if r.k < r.n * share else 1.0, rel_tol=1e-7)


def build(spark, n, rng):
    """Invented texts: plain ones, ones full of symbols and ones with rude words."""
    vocabulary = [a + b for a in "bcdfgklmnprst" for b in ("an", "ero", "ilt", "omu")]
    docs, labels = [], []
    for i in range(n):
        words = [rng.choice(vocabulary) for _ in range(40)]
        kind = rng.choice(["plain"] * 6 + ["symbols", "rude"])
        if kind == "symbols":
            words = [w + "###" for w in words]
        if kind == "rude":
            words[rng.randrange(40)], words[rng.randrange(40)] = "fiddlestick", "Nincompoop,"
        docs.append((i, " ".join(words), rng.choice(["en", "fr"]), kind))
        if i % 2:
            labels.append((i, int(kind != "symbols"), int(kind == "rude")))
    return (
        spark.createDataFrame(docs, "doc_id long, text string, lang string, kind string"),
        spark.createDataFrame(labels, "doc_id long, quality int, toxic int"),
    )


def test_bad_documents_go_and_good_ones_stay(spark):
    docs, labels = build(spark, 8000, random.Random(4))
    kept = {r.kind: r["count"] for r in q.keep_good_documents(docs, labels).groupBy("kind").count().collect()}
    assert kept == {"plain": docs.where("kind = 'plain'").count()}


def test_without_labels_and_with_odd_rows(spark):
    docs = spark.createDataFrame(
        [(None, None, None, 1), (1, "one two three four five six seven eight nine ten", None, 2), (1, "short", "en", 3),
         (1, "short", "en", 3), (2, "a " * 500, "en", 4)],
        "doc_id long, text string, lang string, stratum int",
    )
    labels = spark.createDataFrame([(1, None, None), (None, 1, 0)], "doc_id long, quality int, toxic int")
    for some in (labels, labels.limit(0)):
        assert [r.stratum for r in q.keep_good_documents(docs, some).collect()] == [2]
    assert q.keep_good_documents(docs.limit(0), labels).collect() == []


def test_a_rule_too_strict_for_a_language_keeps_its_milder_cutoff(spark):
    rows = []
    for i in range(1500):
        for lang in ("en", "fr"):
            good, held_out = i % 4 > 0, i % 3 > 0
            # A tenth of the good held-out French documents looks like the milder half of the bad ones.
            share = (0.06 if lang == "fr" and held_out and i % 10 == 1 else 0.0) if good else (0.06, 0.35)[i % 8 > 3]
            rows.append((lang, good, held_out, share))
    table = spark.createDataFrame(rows, "stratum string, good boolean, held_out boolean, symbol_share double")
    table = table.withColumns({rule: F.lit(0.0) for rule in q.RULES if rule != "symbol_share"})
    found = {r.stratum: {x.rule: x.cutoff for x in r.rules} for r in q.choose_cutoffs(table).collect()}
    assert found == {"en": {"symbol_share": 0.05}, "fr": {"symbol_share": 0.07}}


def test_languages_with_few_labels_share_their_rules(spark):
    rows = [("big", True, True)] * 400 + [("a", True, True)] * 50 + [("b", True, True)] * 20 + [("b", False, False)]
    table = spark.createDataFrame(rows, "stratum string, good boolean, held_out boolean")
    assert {tuple(r) for r in q.pool_small_strata(table).collect()} == {("big", "=big"), ("a", "few labels"), ("b", "few labels")}
