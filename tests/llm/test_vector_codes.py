import math
import random

import numpy as np
import pytest

from textmill.llm.vector_codes import compress_vectors, curve_positions, with_label_error


def compress_by_hand(rows, parts, entries, rounds, scale):
    """rows: (id, vector, label). Codes and errors by id, and the codebooks, by comparing everything with everything."""
    kept = sorted((i, v) for i, v, _ in rows if v is not None and all(x is not None and math.isfinite(x) for x in v))
    width = len(kept[0][1]) // parts
    cut = {
        i: [[math.floor(scale * x) for x in v[p * width : (p + 1) * width]] for p in range(parts)] for i, v in kept
    }
    books = [[cut[i][p] for i, _ in kept[:entries]] for p in range(parts)]

    def nearest(value, book):
        return min((sum((a - b) ** 2 for a, b in zip(value, entry)), e) for e, entry in enumerate(book))

    for _ in range(rounds):
        for p, book in enumerate(books):
            groups = {}
            for value in cut.values():
                groups.setdefault(nearest(value[p], book)[1], []).append(value[p])
            for e, group in groups.items():
                book[e] = [sum(column) // len(group) for column in zip(*group)]
    found = {i: [nearest(value[p], books[p]) for p in range(parts)] for i, value in cut.items()}
    return {i: (bytes(e for _, e in f), sum(d for d, _ in f)) for i, f in found.items()}, books


@pytest.fixture
def vectors(spark):
    def build(rows, partitions=3):
        data = [(i, v, label, "x", 1, 2) for i, v, label in rows]
        schema = "vec_id long, embedding array<float>, label int, code string, error int, id int"
        return spark.createDataFrame(data, schema).repartition(partitions)

    return build


def some_rows():
    rng = random.Random(5)
    centres = [[rng.uniform(-1, 1) for _ in range(12)] for _ in range(5)]
    rows = [(3 * i, [float(np.float32(c + rng.gauss(0, 0.1))) for c in centres[i % 5]], i % 4 or None) for i in range(400)]
    rows += [(2000 + i, rows[0][1], 1) for i in range(150)]
    return rows


def test_codes_equal_a_plain_search(vectors):
    rows = some_rows()
    odd = [(1, None, 1), (2, [None] * 12, 1), (4, [math.inf] + [0.0] * 11, 1), (5, [math.nan] * 12, 2), (7, [], 2), (8, [1.0], 2)]
    expected, books = compress_by_hand(rows, parts=4, entries=8, rounds=3, scale=64)
    codes = compress_vectors(vectors(rows + odd), parts=4, entries=8, rounds=3, scale=64)
    got = with_label_error(codes.rows).collect()
    assert {r.id: (bytes(r.code), r.error) for r in got} == expected
    assert len(got) == len(rows)
    assert codes.codebooks.tolist() == books
    label = {i: group for i, _, group in rows}
    for r in got:
        assert r.label_error == sum(e for i, (_, e) in expected.items() if label[i] == label[r.id])


def test_few_rows_and_none(vectors):
    few = [(9, [1.0, 2.0, 3.0], None), (4, [1.0, -2.0, 3e38], 1)]
    codes = compress_vectors(vectors(few), parts=2, entries=16)
    assert {r.id: (bytes(r.code), r.error) for r in codes.rows.collect()} == {4: (b"\0\0", 0), 9: (b"\1\1", 0)}
    assert codes.codebooks.shape == (2, 2, 2)
    nothing = compress_vectors(vectors([(1, None, 1)]))
    assert with_label_error(nothing.rows).collect() == []
    assert nothing.codebooks.size == 0


def test_the_curve_visits_every_cell_once_and_moves_one_step_at_a_time():
    cells = np.array([(x, y, z) for x in range(8) for y in range(8) for z in range(8)]) * 256
    cells = np.vstack([cells, [[2047, 2047, 2047]]])
    path = cells[np.argsort(curve_positions(cells), kind="stable")] // 256
    steps = np.abs(np.diff(path, axis=0)).sum(axis=1)
    assert sorted(set(steps.tolist())) == [0, 1]
