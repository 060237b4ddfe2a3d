"""Vector codes against a plain k-means in whole numbers that looks at every vector and entry."""

from __future__ import annotations

import math
import random

from orderlens.llm import vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, code string"


def brute_force(rows):
    vectors = {}
    for i, v, label, _ in rows:
        if v is not None and all(x is not None and math.isfinite(x) for x in v):
            vectors[i] = [math.floor(4096 * x) for x in v]
    size = len(next(iter(vectors.values()))) // 8
    parts = {i: [v[p * size : (p + 1) * size] for p in range(8)] for i, v in vectors.items()}
    books = [[parts[i][p] for i in sorted(parts)[:16]] for p in range(8)]

    def nearest(part, book):
        return min((sum((x - y) ** 2 for x, y in zip(part, entry)), e) for e, entry in enumerate(book))

    for _ in range(6):
        for p, book in enumerate(books):
            near = [[] for _ in book]
            for v in parts.values():
                near[nearest(v[p], book)[1]].append(v[p])
            books[p] = [[sum(c) // len(c) for c in zip(*group)] if group else entry for group, entry in zip(near, book)]
    found = {i: [nearest(v[p], books[p]) for p in range(8)] for i, v in parts.items()}
    return {i: ("".join(f"{e:02x}" for _, e in f), sum(d for d, _ in f)) for i, f in found.items()}, books


def sample_vectors(n, size=16):
    rng = random.Random(3)
    rows = [(i, [round(rng.gauss(0, 0.3), 1) for _ in range(size)], rng.choice([None, 1, 2]), "x") for i in range(n)]
    copies = [(n + i, rows[2][1], 1, "x") for i in range(n)]
    odd = [(-1, None, 1, "x"), (-2, [None] + [0.0] * (size - 1), 1, "x"), (-3, [float("nan")] * size, 2, "x"), (-4, [float("inf")] * size, 2, "x")]
    return odd + rows + copies


def test_codes_equal_brute_force(spark):
    rows = sample_vectors(150)
    coded, books = vector_codes.compress_vectors(spark.createDataFrame(rows, SCHEMA).repartition(5))
    got = coded.collect()
    want, want_books = brute_force(rows)
    assert books.tolist() == want_books
    assert {r.vec_id: (r.code, r.error) for r in got} == want
    sums = {}
    for r in got:
        sums[r.label] = sums.get(r.label, 0) + r.error
    assert all(r.label_error == sums[r.label] for r in got)


def test_few_vectors_have_no_error(spark):
    rows = [r for r in sample_vectors(3) if 0 <= r[0] < 3]
    coded, books = vector_codes.compress_vectors(spark.createDataFrame(rows, SCHEMA))
    assert [r.error for r in coded.collect()] == [0, 0, 0] and books.shape == (8, 3, 2)


def test_other_lengths_and_empty_tables(spark):
    rows = [(0, [1.0] * 10, 1, ""), (1, [2.0] * 4, 1, ""), (2, [3.0] * 10, 1, "")]
    coded, _ = vector_codes.compress_vectors(spark.createDataFrame(rows, SCHEMA))
    assert sorted(r.vec_id for r in coded.collect()) == [0, 2]
    coded, _ = vector_codes.compress_vectors(spark.createDataFrame(rows[:0], SCHEMA))
    assert coded.count() == 0
