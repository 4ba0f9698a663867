"""Approximate nearest neighbours by cross-polytope hashing.

A vector's direction is turned by a fast pseudo-random rotation (sign flips and
Hadamard transforms) and hashed to the nearest signed coordinate axis. The more
vectors there are, the more rotations are joined into one hash, so that a bucket
holds about as many vectors in a large table as in a small one. Several such
hashes give several tables. A query looks up its nearest buckets in each table,
and what it finds is ranked by exact distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from railpulse.llm.text import cut

TABLES = 16
PROBES = 32
# Different vectors in an average bucket, however many there are in all.
BUCKET_ROWS = 16
# Numbers in the vectors that one task compares at a time.
BLOCK_VALUES = 2_000_000

_KEYS = ["length", "table", "part", "block"]


def rotate(vectors: np.ndarray, table: int) -> np.ndarray:
    """Turn rows by three rounds of random signs and a Hadamard transform, padded to a power of two."""
    size = 1 << max(0, vectors.shape[1] - 1).bit_length()
    out = np.zeros((len(vectors), size))
    out[:, :vectors.shape[1]] = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    signs = np.random.default_rng([table, size]).choice([-1.0, 1.0], size=(3, size))
    for flips in signs:
        out *= flips
        half = 1
        while half < size:
            pairs = out.reshape(len(out), -1, 2, half)
            left, right = pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]
            out = np.stack([left, right], axis=2).reshape(len(out), size)
            half *= 2
        out /= np.sqrt(size)
    return out


def axes_to_join(rows: int, length: int) -> list[int]:
    """How many coordinate axes each joined rotation may choose from, for so many vectors of this length."""
    buckets, axes = rows / BUCKET_ROWS, []
    while buckets > 2 * length:
        axes.append(length)
        buckets /= 2 * length
    return axes + [ceil(buckets / 2)] if buckets > 1 else axes


def nearest_buckets(vectors: np.ndarray, table: int, axes: list[int], probes: int) -> np.ndarray:
    """The ``probes`` nearest buckets of each row in one table, nearest first.

    A bucket is as far away as its axes fall short of the nearest ones, squared
    and summed over the rotations. Without rotations all rows share one bucket.
    """
    codes, missing = np.zeros((len(vectors), 1), dtype=np.int64), np.zeros((len(vectors), 1))
    for i, count in enumerate(axes):
        turned = rotate(vectors, table + i * TABLES)[:, :count]
        signed = np.concatenate([turned, -turned], axis=1)
        short = np.square(signed.max(axis=1, keepdims=True) - signed)
        missing = (missing[:, :, None] + short[:, None, :]).reshape(len(vectors), -1)
        codes = (codes[:, :, None] * 2 * count + np.arange(2 * count)).reshape(len(vectors), -1)
        best = np.argsort(missing, axis=1, kind="stable")[:, :probes]
        missing, codes = np.take_along_axis(missing, best, 1), np.take_along_axis(codes, best, 1)
    return codes


def _usable(vector: Column) -> Column:
    """A vector with direction: numbers only, all finite, not all zero."""
    finite = F.forall(vector, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    return vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0)


def _deal(vectors: DataFrame, axes: dict[int, list[int]], tables: int, probes: int) -> DataFrame:
    """Rows ``id, vector, length, table, code``, one for each of a vector's ``probes`` nearest buckets in each table."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for length, part in batch.groupby(batch["vector"].map(len)):
                matrix = np.stack(part["vector"].to_numpy()).astype(float)
                codes = [nearest_buckets(matrix, table, axes[length], probes) for table in range(tables)]
                yield pd.DataFrame({"id": part["id"], "vector": [v.tobytes() for v in matrix], "length": length,
                                    "codes": [[c[i].tolist() for c in codes] for i in range(len(matrix))]})

    dealt = cut(vectors.mapInPandas(run, "id BIGINT, vector BINARY, length INT, codes ARRAY<ARRAY<BIGINT>>"))
    return (dealt.select("id", "vector", "length", F.posexplode("codes").alias("table", "codes"))
            .select("id", "vector", "length", "table", F.explode("codes").alias("code")))


def _nearest_in_part(k: int):
    def search(stored: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        found = [pd.DataFrame({"question": [], "vec_id": [], "score": []})]
        if len(stored) and len(asked):
            stored = stored.sort_values("code")
            ids, codes = stored["id"].to_numpy(), stored["code"].to_numpy()
            matrix = np.frombuffer(b"".join(stored["vector"])).reshape(len(ids), -1)
            asked = asked.assign(start=np.searchsorted(codes, asked["code"], "left"),
                                 end=np.searchsorted(codes, asked["code"], "right"))
            for question, places in asked[asked["start"] < asked["end"]].groupby("id"):
                rows = np.concatenate([np.arange(a, b) for a, b in zip(places["start"], places["end"])])
                distance = np.sqrt(np.square(matrix[rows] - np.frombuffer(places["vector"].iloc[0])).sum(axis=1))
                order = np.lexsort((ids[rows], distance))
                _, first = np.unique(ids[rows][order], return_index=True)  # an id may have several vectors
                best = order[np.sort(first)[:k]]
                found.append(pd.DataFrame({"question": question, "vec_id": ids[rows][best], "score": distance[best]}))
        return pd.concat(found[1:] or found)

    return search


def _search(stored: DataFrame, questions: DataFrame, counts: dict[int, int], k: int, tables: int, probes: int) -> DataFrame:
    """The ``k`` nearest of ``stored`` found for each question, as ``question, vec_id, score``; no tables: of all."""
    axes = {length: axes_to_join(n, length) if tables else [] for length, n in counts.items()}
    stored, asked = _deal(stored, axes, max(tables, 1), 1), _deal(questions, axes, max(tables, 1), probes)
    # Buckets are searched many at a time. One that is too large for a task is divided, and its queries go to every block.
    size = F.greatest(F.lit(1), F.floor(F.lit(BLOCK_VALUES) / F.col("length")))
    large = cut(stored.groupBy("length", "table", "code").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > size)
                .select("length", "table", "code", F.ceil(F.col("n") / size).alias("blocks")))
    if large.isEmpty():
        stored, asked = stored.withColumn("blocks", F.lit(1)), asked.withColumn("blocks", F.lit(1))
    else:
        stored, asked = (df.join(large, ["length", "table", "code"], "left").fillna(1, "blocks") for df in (stored, asked))
    part = F.pmod(F.xxhash64("code"), F.ceil(F.lit(max(counts.values(), default=0) + 1) / size)).alias("part")
    stored = stored.select("*", part, F.pmod(F.xxhash64("id"), "blocks").alias("block"))
    asked = asked.select("*", part, F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks").cast("long") - 1)).alias("block"))
    found = (stored.groupBy(*_KEYS).cogroup(asked.groupBy(*_KEYS))
             .applyInPandas(_nearest_in_part(k), "question BIGINT, vec_id BIGINT, score DOUBLE"))
    found = found.groupBy("question", "vec_id").agg(F.min("score").alias("score"))  # tables find a row again
    rank = F.row_number().over(Window.partitionBy("question").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k)


def nearest_neighbours(vectors: DataFrame, queries: Column, k: int = 10, tables: int = TABLES,
                       probes: int = PROBES) -> DataFrame:
    """The ``k`` nearest vectors found for every row on which ``queries`` holds.

    ``vectors`` needs ``vec_id`` and ``embedding``. Returns ``query_id, rank,
    vec_id, score``: ranks from 1, scores are Euclidean distances of the original
    vectors in double precision, ties go to the smaller ``vec_id``, and a row is
    no neighbour of itself. Rows with a null id, or a vector that is null, empty,
    zero or holds a null or a non-finite number, take no part. Vectors are
    compared with those of their own length. Repeated rows count once; an id with
    several vectors is as near as the nearest of them. A query that finds fewer
    than ``k`` is compared with all vectors.

    Each query is compared with at most about ``tables * probes * BUCKET_ROWS``
    vectors, so the work grows with the number of queries and vectors, not with
    their product.
    """
    usable = cut(vectors.select(F.col("vec_id").cast("long").alias("id"),
                                F.col("embedding").cast("array<double>").alias("vector"),
                                F.coalesce(queries, F.lit(False)).alias("asked"))
                 .where(F.col("id").isNotNull() & _usable(F.col("vector"))).distinct())
    # Of rows with one vector only the first k and a query's own can be among its nearest.
    copy = F.dense_rank().over(Window.partitionBy("vector").orderBy("id"))
    stored = cut(usable.select("id", "vector").withColumn("copy", copy).where(F.col("copy") <= k + 1))
    counts = {r["length"]: r["n"] for r in stored.where("copy = 1").groupBy(F.size("vector").alias("length"))
              .agg(F.count(F.lit(1)).alias("n")).collect()}  # one row for each length of vectors
    stored = stored.select("id", "vector")
    # Equal queries are searched for once.
    questions = cut(usable.where("asked").select("vector").distinct().select(F.monotonically_increasing_id().alias("id"), "vector"))
    found = cut(_search(stored, questions, counts, k + 1, tables, probes))
    full = found.where(F.col("rank") == k + 1).select(F.col("question").alias("id"))
    short = cut(questions.join(full, "id", "left_anti"))
    if not short.isEmpty():
        found = (found.join(full, found["question"] == full["id"], "left_semi")
                 .unionByName(_search(stored, short, counts, k + 1, 0, 1)))
    asked = (usable.where("asked").select(F.col("id").alias("query_id"), "vector")
             .join(questions.withColumnRenamed("id", "question"), "vector").select("query_id", "question"))
    nearest = (asked.join(found.drop("rank"), "question").where("vec_id != query_id")
               .groupBy("query_id", "vec_id").agg(F.min("score").alias("score")))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return nearest.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
