"""Vector searches against brute force. All vectors are made up."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from hireflow.llm import neighbours, topk

SCHEMA = "vec_id long, embedding array<float>, label int"


def _vectors(spark, rows, seed=0):
    x = np.random.default_rng(seed).normal(size=(rows, 16)).astype(np.float32)
    x[rows // 2 :] = x[rows // 2]  # half of all rows are equal
    odd = [(None, [1.0] * 16, 0), (9001, None, 0), (9002, [], 0), (9003, [None, 1.0], 0), (9004, [float("nan")] * 16, 0), (9005, [1.0, 2.0], 0), (9005, [1.0, 2.0], 0)]
    return x, spark.createDataFrame([(i, v.tolist(), 0) for i, v in enumerate(x)] + odd, SCHEMA)


def test_largest_products_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(topk, "ROWS", 100)
    monkeypatch.setattr(topk, "QUERIES", 10)
    x, vectors = _vectors(spark, 600)
    whole = np.floor(x.astype(float) * 256).astype(int)
    want = []
    for q in range(0, 600, 20):
        score = whole @ whole[q]
        best = [i for i in np.lexsort((np.arange(600), -score)) if i != q][:5]
        want += [(q, rank + 1, i, score[i]) for rank, i in enumerate(best)]
    got = topk.largest_products(vectors, F.col("vec_id") % 20 == 0)
    assert sorted(map(tuple, got.collect())) == want


def test_whole_numbers_beyond_exact_floats():
    big = np.array([[1 << 31, 3]])
    assert topk.products(big, big)[0, 0] == (1 << 62) + 9


def test_nearest_neighbours_recall(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "SHARD", 500)
    x, vectors = _vectors(spark, 3000)
    got = {}
    for r in neighbours.nearest_neighbours(vectors, F.col("vec_id") % 50 == 0).collect():
        got.setdefault(r.query_id, {})[r.rank] = (r.vec_id, r.score)
    found = 0
    for q in range(0, 3000, 50):
        apart = np.sqrt(((x.astype(float) - x[q].astype(float)) ** 2).sum(1))
        best = [i for i in np.lexsort((np.arange(3000), apart)) if i != q][:10]
        assert sorted(got[q]) == list(range(1, 11))
        assert all(np.isclose(score, apart[i]) for i, score in got[q].values())
        found += len({i for i, _ in got[q].values()} & set(best))
    assert found >= 0.9 * 600


@pytest.mark.parametrize("search", [topk.largest_products, neighbours.nearest_neighbours])
def test_few_and_no_vectors(spark, search):
    three = spark.createDataFrame([(i, [1.0, float(i)], 0) for i in range(3)], SCHEMA)
    assert [r["rank"] for r in search(three, F.col("vec_id") == 0).collect()] == [1, 2]
    assert search(three.limit(0), F.lit(True)).collect() == []
