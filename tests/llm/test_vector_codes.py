"""Vectors here are made up for the tests."""

import numpy as np
import pytest

from quantlake.llm import vector_codes
from quantlake.llm.vector_codes import encode, nearest_entries, walsh_hadamard


def test_transform_keeps_distances_and_orders_by_sign_changes():
    x, y = np.random.default_rng(1).integers(-99, 99, (2, 7, 5))
    assert (((walsh_hadamard(x) - walsh_hadamard(y)) ** 2).sum(1) == 8 * ((x - y) ** 2).sum(1)).all()
    assert walsh_hadamard(np.eye(4, dtype=int)).T.tolist() == [[1, 1, 1, 1], [1, 1, -1, -1], [1, -1, -1, 1], [1, -1, 1, -1]]


def plain(vectors, parts, entries, rounds):
    """Nearest entries by comparing with all of them, in Python's whole numbers."""
    cut = lambda v: [list(map(int, p)) for p in np.array_split(np.array(v, object), parts)]
    rows = [cut(v) for v in vectors]
    books = [[r[p] for r in rows[:entries]] for p in range(parts)]
    distance = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    near = lambda part, book: min((distance(part, e), i) for i, e in enumerate(book))
    for _ in range(rounds):
        for p, book in enumerate(books):
            codes = [near(r[p], book)[1] for r in rows]
            for i in set(codes):
                own = [r[p] for r, c in zip(rows, codes) if c == i]
                book[i] = [sum(c) // len(own) for c in zip(*own)]
    found = [[near(r[p], books[p]) for p in range(parts)] for r in rows]
    return [([i for _, i in f], sum(d for d, _ in f)) for f in found], books


@pytest.mark.parametrize("width, scale", [(12, 9), (10, 9), (12, 10 ** 10)])
def test_codes_equal_plain_comparison(spark, monkeypatch, width, scale):
    monkeypatch.setattr(vector_codes, "BLOCK_VECTORS", 50)
    draw = np.random.default_rng(3)
    vectors = draw.integers(-scale // 2, scale // 2, (230, width))
    vectors[60:120] = vectors[60]
    if scale > 9:
        vectors //= 10 ** 3
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)] + [(500, None, "x"), (501, [1], "x"), (None, [1] * width, "x")]
    coded, books = encode(spark.createDataFrame(rows, "id long, vector array<long>, codes string").repartition(3), 4, 8, 2)
    want, want_books = plain(vectors, 4, 8, 2)
    got = coded.orderBy("id").collect()
    assert [r.id for r in got] == list(range(230))
    assert [(r.codes, r.error) for r in got] == want
    assert [b.tolist() for b in books] == want_books


def test_no_vectors(spark):
    coded, books = encode(spark.createDataFrame([], "id long, vector array<long>"))
    assert coded.count() == 0 and len(books) == 16


def test_first_of_equal_entries():
    entry, distance = nearest_entries(np.array([[1, 1], [5, 5]]), np.array([[0, 1], [1, 0], [5, 5], [5, 5]]))
    assert entry.tolist() == [0, 2] and distance.tolist() == [1, 0]
