import math
import random

from textmill.operators.trends import trending_terms


def test_terms_on_the_rise(spark):
    rng = random.Random(6)
    rows = []
    for line in range(900):
        name = ("c", "a", "b")[line // 300]
        words = {w for w in ("sea", "sky", "owl") if rng.random() < (0.6 if (w, name) in {("owl", "a"), ("sky", "b")} else 0.2)}
        rows.append((line, name, f"p{rng.randrange(400)}", sorted(words)))
    posts = spark.createDataFrame(rows, "line_id long, source_file string, doc_id string, terms array<string>")
    found = trending_terms(posts, posts.selectExpr("source_file", "doc_id", "explode(terms) AS term"))

    expected = {}
    for i, name in enumerate(("c", "a", "b")):
        earlier = ("c", "a", "b")[:i]
        sizes = lambda names: sum(len({d for _, f, d, _ in rows if f == n}) for n in names)
        users = lambda names, w: sum(len({d for _, f, d, t in rows if f == n and w in t}) for n in names)
        for word in ("sea", "sky", "owl") if i else ():
            a, all_a, b, all_b = users([name], word), sizes([name]), users(earlier, word), sizes(earlier)
            share = (a + b) / (all_a + all_b)
            pairs = [(a, all_a * share), (b, all_b * share), (all_a - a, all_a * (1 - share)), (all_b - b, all_b * (1 - share))]
            score = 2 * sum(o * math.log(o / e) for o, e in pairs if o)
            if a / all_a > b / all_b and score >= 10.83:
                expected[name, word] = (a, b, round(score, 6))
    assert {(r.source_file, r.term): (r.n_posts, r.n_before, round(r.score, 6)) for r in found.collect()} == expected
    assert ("a", "owl") in expected and ("b", "sky") in expected
