"""Vector codes against a plain version. All vectors are made up."""

import numpy as np
import pytest

from hireflow.llm import codes

SCHEMA = "vec_id long, embedding array<float>, label int, error string, vector int"


def _plain(x, entries, rounds):
    """Codebooks, codes and errors of whole-number vectors (row, part, position) in id order."""
    books = x[:entries].transpose(1, 0, 2).copy()
    measure = lambda: ((x[:, :, None] - books) ** 2).sum(-1)
    for _ in range(rounds):
        nearest = measure().argmin(-1)
        for part in range(x.shape[1]):
            for entry in set(nearest[:, part].tolist()):
                own = x[nearest[:, part] == entry, part]
                books[part, entry] = own.sum(0) // len(own)
    return books, measure().argmin(-1), measure().min(-1).sum(-1)


@pytest.mark.parametrize("rows, entries", [(700, 16), (900, 64), (5, 16), (1, 16)])
def test_codes_equal_a_plain_version(spark, rows, entries):
    x = np.random.default_rng(rows).normal(size=(rows, 24)).astype(np.float32)
    x[rows // 2:] = x[rows // 2]  # half of all rows are equal
    odd = [(9001, None), (9002, []), (9003, [None] * 24), (9004, [float("nan")] * 24), (9005, [float("inf")] * 24), (9006, [1.0, 2.0])]
    table = spark.createDataFrame([(i, v.tolist(), i % 3, "old", 1) for i, v in enumerate(x)] + [(i, v, None, None, None) for i, v in odd], SCHEMA)
    found = codes.compress_vectors(table.repartition(3), rounds=3, entries=entries)
    books, nearest, error = _plain(np.floor(x.astype(float) * 4096).astype(np.int64).reshape(rows, 8, 3), entries, 3)
    assert (found.codebooks == books).all()
    assert {r.vec_id: (r.codes, r.error) for r in found.rows.collect()} == {i: (nearest[i].tolist(), error[i]) for i in range(rows)}


def test_nearest_entry_with_ties():
    rng = np.random.default_rng(1)
    for size in (1, 2, 16, 64):
        entries, points = rng.integers(-3, 3, (size, 2)), rng.integers(-6, 6, (500, 2))
        apart = ((points[:, None] - entries) ** 2).sum(-1)
        found, error = codes.nearest_entry(codes.sort_entries(entries), points)
        assert (found == apart.argmin(1)).all() and (error == apart.min(1)).all()


def test_no_usable_vectors_and_odd_lengths(spark):
    table = spark.createDataFrame([(1, None, 0, None, 1)], SCHEMA)
    for rows in (table, table.limit(0)):
        assert codes.compress_vectors(rows).rows.collect() == []
    with pytest.raises(ValueError):
        codes.compress_vectors(spark.createDataFrame([(1, [1.0] * 9, 0, None, 1)], SCHEMA))
