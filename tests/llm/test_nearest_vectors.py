"""Nearest vectors against a comparison with all others."""

import numpy as np
from pyspark.sql import functions as F

from ledgerframe.llm.nearest_vectors import nearest_vectors


def test_nearest_of_few_and_odd_vectors(spark):
    rows = [(0, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [2.0, 0.1]), (3, [0.0, 0.0]), (4, None), (5, [1.0, float("nan")]), (6, [1.0, None]), (7, [-1.0, 0.0])]
    found = nearest_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), F.col("vec_id") % 2 == 0)
    assert [tuple(r)[:3] for r in found.orderBy("query_id", "rank").collect()] == [(0, 1, 1), (0, 2, 2), (0, 3, 7), (2, 1, 0), (2, 2, 1), (2, 3, 7)]
    assert nearest_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>"), F.col("vec_id") >= 0).count() == 0


def test_ties_of_many_scaled_copies_go_to_the_smallest_ids(spark):
    # Powers of two leave the cosine the same to the last bit.
    rng = np.random.default_rng(3)
    rows = [(int(i), [3.0 * 2.0 ** (k - 200), 4.0 * 2.0 ** (k - 200), 0.0]) for k, i in enumerate(rng.permutation(401))]
    rows += [(1000 + i, x) for i, x in enumerate(rng.normal(size=(100, 3)).tolist())]
    found = nearest_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id").isin(0, 3, 400))
    assert [(r.query_id, r.vec_id) for r in found.orderBy("query_id", "rank").collect()] == [
        *((0, i) for i in (1, 2, 3, 4, 5)), *((3, i) for i in (0, 1, 2, 4, 5)), *((400, i) for i in (0, 1, 2, 3, 4))
    ]


def test_recall_over_clustered_vectors(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(40, 16))[rng.integers(0, 40, 3000)] + 0.4 * rng.normal(size=(3000, 16))
    found = nearest_vectors(spark.createDataFrame(list(enumerate(x.tolist())), "vec_id long, embedding array<double>"), F.col("vec_id") % 50 == 0).collect()
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = unit[::50] @ unit.T
    near[np.arange(60), np.arange(0, 3000, 50)] = -2
    expected = {(50 * q, v) for q, row in enumerate(np.argsort(-near, 1)[:, :5].tolist()) for v in row}
    assert len(expected & {(r.query_id, r.vec_id) for r in found}) >= 0.95 * len(expected)
