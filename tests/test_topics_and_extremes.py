import math
import random
import re
from collections import Counter, defaultdict
from datetime import datetime

from pyspark.sql import functions as F

from textmill.operators import tfidf, topics


def test_topics_and_their_terms(spark):
    rng = random.Random(4)
    words = ["fox", "owl", "elk", "the", "sea", "sky"]
    texts = [(f"p{i % 40}", " ".join(rng.choices(words, k=6)) + rng.choice(["", "#sea#", "# sky life# x #owl#", "#a# b #c", "##", "#sea#sea#"])) for i in range(60)]
    posts = spark.createDataFrame(texts, "doc_id string, text string")
    tf = posts.select("doc_id", F.explode(F.regexp_extract_all("text", F.lit(r"\w+"), F.lit(0))).alias("term")).groupBy("doc_id", "term").agg(F.count("*").alias("tf"))
    size = spark.createDataFrame([(60,)], "n_docs long")
    counts, holders = Counter(), defaultdict(set)
    terms_of = defaultdict(Counter)
    for doc, text in texts:
        for word in re.findall(r"\w+", text):
            terms_of[doc][word] += 1
        for topic in re.findall("#([^#]*)#", text):
            if topic.strip():
                holders[topic.strip()].add(doc)
    df = Counter(t for terms in terms_of.values() for t in terms)
    expected = {}
    for topic, docs in holders.items():
        total = Counter()
        for doc in docs:
            total.update(terms_of[doc])
        best = sorted((-round(n * math.log(60 // df[t]), 6), t) for t, n in total.items() if t not in topic)
        expected[topic] = (len(docs), [t for _, t in best[:3]])
    found = topics.topic_report(posts, tf, tfidf.document_frequency(tf), size).collect()
    assert {r.topic: (r.n_posts, r.terms) for r in found} == expected


def test_best_posts_of_each_term(spark):
    rng = random.Random(1)
    rows = [(f"d{i}", t, float(rng.randint(0, 4)), 30) for i in range(30) for t in ("x", "X", "y")]
    weights = spark.createDataFrame(rows, "doc_id string, term string, weight double, df long")
    found = sorted((r.term, r["rank"], r.doc_id) for r in tfidf.top_posts_per_term(weights, 4).collect())
    expected = [(t, i + 1, d) for t in ("X", "x", "y") for i, (_, d) in enumerate(sorted((-w, d) for d, u, w, _ in rows if u == t)[:4])]
    assert found == expected
