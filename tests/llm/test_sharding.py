import zlib
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from textmill.llm.sharding import Shard, assign_shards, document_sizes, number_slots, shard_tree


def places(docs, tree):
    return {r.doc_id: (r.region, r.rack, r.shard) for r in assign_shards(docs, tree).collect()}


def test_a_new_shard_takes_rows_only_into_itself(spark):
    docs = spark.range(20_000).toDF("doc_id")
    for n in (1, 7, 8, 40):
        before, after = places(docs, shard_tree(n)), places(docs, shard_tree(n + 1))
        moved = [i for i in before if before[i][2] != after[i][2]]
        assert {after[i][2] for i in moved} == {n}
        assert abs(len(moved) - 20_000 / (n + 1)) < 5 * (20_000 / (n + 1)) ** 0.5


def test_shares_follow_weights_and_changes_stay_in_their_subtree(spark):
    docs = spark.range(30_000).toDF("doc_id")
    tree = [Shard(0, 0, 0, 1.0), Shard(0, 0, 1, 2.0), Shard(0, 1, 2, 1.0), Shard(1, 2, 3, 2.0), Shard(1, 2, 4, 0.0)]
    before = places(docs, tree)
    counts = Counter(shard for _, _, shard in before.values())
    for shard in tree:
        assert abs(counts[shard.number] - 5000 * shard.weight) < 350
    heavier = [Shard(0, 0, 1, 3.0) if s.number == 1 else s for s in tree]
    after = places(docs, heavier)
    assert {after[i] for i in before if before[i] != after[i]} == {(0, 0, 1)}


def test_slots_and_sizes_of_odd_rows(documents):
    rows = [(i % 300, "é" * (i % 5)) for i in range(900)] + [(None, None)] * 3 + [(7, "x" * 100_000)]
    sized = assign_shards(document_sizes(documents(rows)), shard_tree(5))
    slots = defaultdict(list)
    result = number_slots(sized, blocks=8).collect()
    for r in result:
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    expected = [(len((t or "").encode()) + 16, zlib.crc32((t or "").encode())) for _, t in rows]
    assert sorted((r["size"], r.text_crc32) for r in result) == sorted(expected)
    assert number_slots(sized.where(F.lit(False))).collect() == []
