import itertools
import os
import random

import numpy as np
from pyspark.sql import functions as F

from textmill import catalog
from textmill.operators import tagger

TOKENS = "sent_id long, tokens array<struct<word string, tag string>>, words string"


def sentences(spark, rows):
    return spark.createDataFrame([(i, tokens, "x") for i, tokens in enumerate(rows)], TOKENS)


def learn_by_hand(rows):
    """Tag counts, pair counts and word counts from lists of (word, tag)."""
    used, follows, seen = {}, {}, {}
    for tokens in rows:
        tags = ["edge", *[t for _, t in tokens], "edge"]
        for a, b in zip(tags, tags[1:]):
            follows[a, b] = follows.get((a, b), 0) + 1
        for word, tag in tokens:
            used[tag] = used.get(tag, 0) + 1
            seen[word, tag] = seen.get((word, tag), 0) + 1
    return used, follows, seen


def best_by_hand(words, used, follows, seen):
    """Try every series of tags; return the best score and a function that scores a series."""
    names = [*used, "edge"]

    def score(tags):
        total = 0.0
        for a, b in zip(["edge", *tags], [*tags, "edge"]):
            row = [follows.get((a, c), 0) + tagger.UNSEEN_PAIR for c in names]
            total += np.log((follows.get((a, b), 0) + tagger.UNSEEN_PAIR) / sum(row))
        for word, tag in zip(words, tags):
            general = used[tag] / sum(used.values())
            n = sum(seen.get((word, t), 0) for t in used)
            total += np.log((seen.get((word, tag), 0) + tagger.UNSEEN_WEIGHT * general) / (n + tagger.UNSEEN_WEIGHT) / general)
        return total

    return max(map(score, itertools.product(used, repeat=len(words)))), score


def test_each_sentence_is_tagged_by_the_others_alone(spark):
    rng = random.Random(6)
    rows = [[(rng.choice("abcde"), rng.choice("nvu")) for _ in range(rng.randint(1, 5))] for _ in range(40)]
    rows += [rows[0], [(w, "n") for w, _ in rows[1]]]
    found = {}
    for r in tagger.check_tags(sentences(spark, rows)).collect():
        found.setdefault(r.sent_id, {})[r.pos] = r
    assert len(found) == len(rows)
    for i, tokens in enumerate(rows):
        words = [w for w, _ in tokens]
        others = [o for o in rows if [w for w, _ in o] != words]
        best, score = best_by_hand(words, *learn_by_hand(others))
        got = [found[i][pos] for pos in range(len(tokens))]
        assert [(r.word, r.tag) for r in got] == tokens
        assert abs(score([r.predicted for r in got]) - best) < 1e-9


def test_odd_sentences(spark):
    rows = [None, [], [None, ("a", None), (None, "n")], [("12", "m"), ("b", "v")], [("345", None), ("b", "v")]]
    got = sorted(tuple(r) for r in tagger.check_tags(sentences(spark, rows)).select("sent_id", "pos", "word", "tag", "predicted").collect())
    assert [r[:2] for r in got] == [(2, 0), (2, 1), (2, 2), (3, 0), (3, 1), (4, 0), (4, 1)]
    assert got[0][2:4] == (None, None)
    assert all(r[4] is not None for r in got)
    assert got[5][4] == "m"
    alone = tagger.check_tags(sentences(spark, [[("a", "n")], [("a", "n")]])).collect()
    assert [r.predicted for r in alone] == [None, None]
    assert tagger.check_tags(sentences(spark, [])).collect() == []


def test_tagging_without_a_model(spark):
    counts = tagger.learn_tags(sentences(spark, []))
    df = spark.createDataFrame([(1, ["a"]), (2, [])], "id int, terms array<string>")
    assert [r.tags for r in tagger.tag_terms(df, counts).collect()] == [None, None]


def test_context_beats_the_word_alone_and_the_dictionary(spark):
    """On real-sized tables, over words that others tag in different ways."""
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    checked = catalog.check_hand_tags(spark, data_dir).where("word is not null and tag is not null").cache()
    usual = checked.groupBy("word", "tag").count().groupBy("word").agg(
        F.max_by("tag", "count").alias("usual"), F.count(F.lit(1)).alias("kinds")
    )
    lexicon = catalog.read_table(spark, data_dir, "lexicon")
    by_word = lexicon.groupBy("word").agg(F.min("is_content").alias("flag"))
    nature = lexicon.groupBy("nature").agg((F.avg(F.col("is_content").cast("int")) > 0.5).alias("content"))
    both = checked.join(usual.where("kinds > 1"), "word").join(by_word, "word")
    both = both.join(nature.toDF("tag", "truth"), "tag").join(nature.toDF("predicted", "guess"), "predicted")
    row = both.agg(
        F.count_if(F.col("predicted") != F.col("tag")).alias("context"),
        F.count_if(F.col("usual") != F.col("tag")).alias("word"),
        F.count_if(F.col("guess") != F.col("truth")).alias("content"),
        F.count_if(F.col("flag") != F.col("truth")).alias("flag"),
    ).first()
    assert row.context < 0.6 * row.word
    assert row.content < row.flag
