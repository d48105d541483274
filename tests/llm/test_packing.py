import os
import random
from itertools import groupby

import numpy as np
from tokenizers import Tokenizer

from textmill.llm.packing import Packing, choose_cuts, pack_documents

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def least_cost(points, costs, length):
    """All ways to cut, tried one by one."""
    best = {0: 0}
    for j, (p, c) in enumerate(zip(points, costs)):
        options = [v + length + c for q, v in best.items() if q < p <= q + length]
        if options:
            best[p] = min(options)
    return best[points[-1]]


def test_cuts_cost_the_least():
    rng = random.Random(8)
    for _ in range(200):
        points = sorted(rng.sample(range(1, 80), rng.randint(8, 40)))
        points = [p for p in points] + [80]
        gaps = max(b - a for a, b in zip([0, *points], points))
        costs = [rng.choice([0, 1, 5]) for _ in points]
        length = gaps + rng.randint(0, 12)
        cuts = choose_cuts(points, costs, length)
        assert max(b - a for a, b in zip([0, *cuts], cuts)) <= length and cuts[-1] == 80
        assert length * len(cuts) + sum(c for p, c in zip(points, costs) if p in cuts) == least_cost(points, costs, length)


def check(rows, pieces, length):
    tokenizer = Tokenizer.from_file(PATH)
    expected = sorted(tuple(tokenizer.encode(t or "", add_special_tokens=False).ids) + (2,) for _, t in rows)
    by_doc = {}
    for p in pieces:
        assert p.length == len(p.ids) // 4 > 0
        by_doc.setdefault(p.doc_id, []).append(p)
    found = []
    for some in by_doc.values():
        some.sort(key=lambda p: (p.start, p.sequence_id))
        assert all(p.start == sum(q.length for q in some[:i]) for i, p in enumerate(some))
        assert {p.doc_tokens for p in some} == {sum(p.length for p in some)}
        found.append(tuple(np.frombuffer(b"".join(p.ids for p in some), "<u4").tolist()))
    assert sorted(found) == expected
    waste = 0
    for _, group in groupby(sorted(pieces, key=lambda p: (p.sequence_id, p.offset)), key=lambda p: p.sequence_id):
        size = 0
        for p in group:
            assert p.offset == size
            size += p.length
        assert size <= length
        waste += 0 if size.bit_count() == 1 else length - size
    return waste


def test_every_token_is_placed_once(documents):
    rng = random.Random(6)
    words = ["It's", "Étude", "naïve.", "σίγμαΣ", "x...", "end.", "42,", "a-b", "é", "́x", "“Hi”,", "<|endoftext|>", "a b.", "漢字。", "\x01", "don't."]
    rows = [(1, None), (2, ""), (3, " \n\t"), (None, "no id."), (4, "word " * 20_000), (5, "x" * 3000)]
    rows += [(i, rng.choice([" ", "\n"]).join(rng.choices(words, k=rng.randint(1, 600)))) for i in range(6, 120)]
    small = Packing(length=512, inner_cut=32, inner_step=16, segment=4000)
    waste = check(rows, pack_documents(documents(rows).coalesce(2), PATH, how=small).collect(), 512)
    assert waste < 0.02 * sum(len(t or "") for _, t in rows)
    check(rows, pack_documents(documents(rows).coalesce(1), PATH).collect(), 4096)


def test_special_strings_get_the_ids_of_a_plain_call(documents):
    rows = [(1, "a <|endoftext|> b"), (2, "a<|endoftext|>b. It's"), (3, "A <|ENDOFTEXT|> b"), (4, "<|startoftext|>"), (5, "<| endoftext |>"), (6, "plain")]
    check(rows, pack_documents(documents(rows), PATH).collect(), 4096)


def test_empty_table(documents):
    assert pack_documents(documents([]), PATH).collect() == []
