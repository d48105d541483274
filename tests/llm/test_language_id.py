import random

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from textmill.llm.language_id import count_phrases, identify_languages, suffix_automaton

#: Invented syllables that stand for two languages.
SYLLABLES = {"aa": ["lo", "mi", "ra", "ten", "su"], "bb": ["krz", "uv", "ol", "dje", "an"]}


def phrases_by_hand(text, known):
    count = start = 0
    while start < len(text):
        end = start + 1
        while end < len(text) and text[start : end + 1] in known:
            end += 1
        count, start = count + 1, end
    return count


@given(st.text("abc", max_size=40), st.text("abcd", max_size=40))
def test_phrases_are_the_longest_known_substrings(known, text):
    assert count_phrases(text, suffix_automaton(known)) == phrases_by_hand(text, known)


def write(rng, lang, n):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))).capitalize() for _ in range(n))


def test_unseen_texts_and_odd_rows(spark):
    rng = random.Random(2)
    rows = [(i, write(rng, lang, 30), lang, 1) for i, lang in enumerate(["aa", "bb"] * 20)]
    rows += [(i, write(rng, lang, 8), None, 1) for i, lang in enumerate(["aa", "bb"] * 10, 100)]
    rows += [(200, None, "aa", 1), (201, "", "bb", 1), (202, "12 - 3\n", "aa", 1), (203, "krzuv " * 30_000, None, 1), (204, "日本", None, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, share int")
    got = {r.doc: r for r in identify_languages(docs, learn=F.col("doc_id") % 4 != 2).collect()}
    assert len(got) == len(rows)
    for i, text, _, _ in rows[:60]:
        assert got[i].lang == ("aa" if i % 2 == 0 else "bb")
        assert 0 < got[i].margin <= 1
    assert {i: got[i].lang for i in (200, 201, 202, 203)} == {200: "und", 201: "und", 202: "und", 203: "bb"}
    assert got[204].lang in ("aa", "bb")
    assert got[200].margin == 0


def test_nothing_or_one_language_learned(spark):
    docs = spark.createDataFrame([(1, "lo mi", "aa"), (2, "ra", None)], "doc_id long, text string, lang string")
    assert {r.lang for r in identify_languages(docs, learn=F.lit(False)).collect()} == {"und"}
    assert {(r.lang, r.margin) for r in identify_languages(docs, learn=F.lit(True)).collect()} == {("aa", 1.0)}
    assert identify_languages(docs.limit(0), learn=F.lit(True)).collect() == []
