import random

from textmill.operators.versions import read_versions, take_portion

SCHEMA = "line_id long, doc_id string, text string"


def versions_by_hand(posts):
    found = {}
    for line_id, doc_id, text in sorted(posts):
        versions = found.setdefault(doc_id, [])
        if versions and versions[-1][0] == text:
            versions[-1][2] += 1
        else:
            versions.append([text, line_id, 1])
    return sorted((d, i, *v, i == len(vs)) for d, vs in found.items() for i, v in enumerate(vs, 1))


def test_portions_give_the_same_as_all_at_once(spark, tmp_path):
    rng = random.Random(2)
    posts = [(i, text_id, text) for i, (text_id, text) in enumerate([("a", "A"), ("a", "A"), ("a", "B"), ("a", "A")])]
    posts += [(i, rng.choice(["hot", "hot", "b", "c", "d", f"p{i}"]), rng.choice(["", "x", "y"])) for i in range(4, 300)]
    expected = versions_by_hand(posts)
    assert expected[:3] == [("a", 1, "A", 0, 2, False), ("a", 2, "B", 2, 1, False), ("a", 3, "A", 3, 1, True)]
    for name, cuts in {"once": [0, 300], "portions": [0, 3, 170, 170, 300]}.items():
        store = str(tmp_path / name)
        for number, (start, end) in enumerate(zip(cuts, cuts[1:]), 1):
            part = spark.createDataFrame(posts[start:end], SCHEMA)
            take_portion(spark, part, store, number)
            if number == 2:  # as after a stop
                take_portion(spark, part, store, number)
        assert sorted(tuple(r) for r in read_versions(spark, store, len(cuts) - 1).collect()) == expected
