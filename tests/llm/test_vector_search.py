"""Top-k search against all inner products."""

from __future__ import annotations

import random

import numpy as np
import pytest

from listlens.llm import vector_search as V


@pytest.mark.parametrize("zeros", [0.0, 0.8])
def test_matches_all_products(spark, monkeypatch, zeros):
    monkeypatch.setattr(V, "SHARD_ROWS", 90)
    monkeypatch.setattr(V, "BLOCK_ROWS", 9)
    rng = random.Random(8)
    weigh = lambda: [0 if rng.random() < zeros else rng.randrange(-9, 10) for _ in range(12)]
    rows = [(i * 2, weigh()) for i in range(300)]
    rows += [(1000 + i, rows[5][1]) for i in range(9)] + [(2001, [3]), (2002, [])]
    vectors = spark.createDataFrame([*rows, (7, None), (None, [1]), (9, [None, 1])], "vec_id long, weights array<long>")
    queries = [r for r in rows if r[0] % 14 == 0 or r[0] > 2000]
    expected = []
    for q, w in queries:
        scores = sorted((-sum(a * b for a, b in zip(w, v)), i) for i, v in rows if i != q)
        expected += [(q, r + 1, i, -s) for r, (s, i) in enumerate(scores[:5])]
    got = V.top_k(vectors, spark.createDataFrame(queries, vectors.schema)).collect()
    assert sorted(map(tuple, got)) == sorted(expected)


def test_few_and_none(spark):
    schema = "vec_id long, weights array<long>"
    two = spark.createDataFrame([(1, [1, 2]), (2, [3, 4])], schema)
    assert sorted(map(tuple, V.top_k(two, two).collect())) == [(1, 1, 2, 11), (2, 1, 1, 11)]
    assert V.top_k(two.limit(0), two).count() == V.top_k(two, two.limit(0)).count() == 0


def test_zero_vector_in_a_later_step_beats_negative_scores():
    vectors = np.array([[1], [2], [4], [0]])
    steps = [(0, V.Postings(vectors[:2])), (2, V.Postings(vectors[2:]))]
    assert V.search(np.array([-1]), -1, np.arange(4), steps, 1) == [(0, 3)]
