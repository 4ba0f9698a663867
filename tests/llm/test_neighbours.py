"""Approximate neighbours against exact ones."""

import numpy as np
from pyspark.sql import functions as F

from railpulse.llm import neighbours
from railpulse.llm.neighbours import BUCKET_ROWS, axes_to_join, nearest_buckets, nearest_neighbours


def test_recall_and_scores(spark):
    points = np.random.default_rng(5).normal(size=(3000, 32))
    points[100:140] = points[0]  # many copies of a query
    df = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], "vec_id long, embedding array<double>")
    got = nearest_neighbours(df, F.col("vec_id") % 100 == 0).toPandas()
    hits = 0
    for query, rows in got.groupby("query_id"):
        distance = np.sqrt(np.square(points - points[query]).sum(axis=1))
        distance[query] = np.inf
        rows = rows.sort_values("rank")
        assert list(rows["rank"]) == list(range(1, 11)) and np.allclose(rows.score, distance[rows.vec_id], rtol=1e-12)
        hits += len(set(rows.vec_id) & set(np.lexsort((np.arange(3000), distance))[:10]))
    assert hits >= 0.9 * 300
    assert list(got[got.query_id == 0].sort_values("rank").vec_id) == list(range(100, 110))


def test_small_and_unusable_vectors(spark):
    rows = [(0, [1.0, 0.0]), (1, [0.0, 1.0]), (2, [-1.0, 0.0]), (3, [0.0, 0.0]), (4, None), (5, [float("nan"), 1.0]),
            (6, [None, 1.0]), (None, [1.0, 1.0])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = nearest_neighbours(df, F.col("vec_id") % 100 == 0).orderBy("rank").collect()
    assert [(r.query_id, r.rank, r.vec_id) for r in got] == [(0, 1, 1), (0, 2, 2)]
    assert nearest_neighbours(df.limit(0), F.lit(True)).count() == 0


def test_buckets_keep_their_size():
    """A hundred times the vectors: the same number in a bucket, so the same number compared with a query."""
    for rows in (2_000, 200_000, 20_000_000):
        axes = axes_to_join(rows, 64)
        assert rows / np.prod([2.0 * n for n in axes]) <= BUCKET_ROWS
        assert rows / np.prod([2.0 * n for n in axes]) > BUCKET_ROWS / 2
    assert axes_to_join(10, 64) == []


def test_nearest_buckets_come_in_order():
    points = np.random.default_rng(3).normal(size=(50, 16))
    buckets = nearest_buckets(points, 0, [16, 4], 20)
    assert (buckets[:, 0] == nearest_buckets(points, 0, [16, 4], 1)[:, 0]).all()
    assert all(len(set(row)) == 20 for row in buckets)


def test_repeated_ids_and_large_buckets(spark, monkeypatch):
    """Repeated rows and ids push out no neighbour, also where a bucket is divided among tasks."""
    monkeypatch.setattr(neighbours, "BLOCK_VALUES", 40)
    near = [(1, [1.0, 0.01 * i]) for i in range(1, 30)] * 2
    rows = [(0, [1.0, 0.0])] + near + [(i, [1.0, 0.5 + i / 100]) for i in range(2, 60)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = neighbours.nearest_neighbours(df, F.col("vec_id") == 0, k=5).orderBy("rank").collect()
    assert [r.vec_id for r in got] == [1, 2, 3, 4, 5] and abs(got[0].score - 0.01) < 1e-12
