"""Whitening of embeddings by spectral divide and conquer.

The covariance of all vectors is split by polar decompositions: the unitary polar
factor of the covariance, shifted to the middle of its spectrum, gives the
projector on the directions of large variance, and both halves are split again
until single directions are left. The polar factor comes from the dynamically
weighted Halley iteration in its QR form.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_PRECISION = np.finfo(float).eps


def polar_factor(matrix: np.ndarray) -> np.ndarray:
    """Unitary polar factor of a symmetric matrix, by the dynamically weighted Halley iteration."""
    size = len(matrix)
    factor = matrix / np.linalg.norm(matrix)
    least = min(1.0, max(1 / np.linalg.norm(np.linalg.inv(factor)), _PRECISION))  # bounds the singular values
    for _ in range(40):
        square = least * least
        step = np.cbrt(4 * (1 - square) / square**2) if square < 1 else 0.0
        a = np.sqrt(1 + step) + 0.5 * np.sqrt(8 - 4 * step + 8 * (2 - square) / (square * np.sqrt(1 + step)))
        b = (a - 1) ** 2 / 4
        c = a + b - 1
        both, _ = np.linalg.qr(np.vstack([np.sqrt(c) * factor, np.eye(size)]))
        moved = b / c * factor + (a - b / c) / np.sqrt(c) * both[:size] @ both[size:].T
        moved = (moved + moved.T) / 2
        least = min(1.0, least * (a + b * square) / (1 + c * square))
        change, factor = np.linalg.norm(moved - factor), moved
        if change < np.cbrt(_PRECISION) ** 2 and 1 - least < 1e-8:
            break
    return factor


def principal_directions(covariance: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, falling, and unit eigenvectors (columns) of a symmetric matrix."""
    scale = np.linalg.norm(covariance)
    found: list[tuple[float, np.ndarray]] = []
    open_blocks = [(covariance, np.eye(len(covariance)))]
    while open_blocks:
        block, basis = open_blocks.pop()
        middle = np.diag(block)
        if len(block) == 1 or np.linalg.norm(block - np.diag(middle)) <= 8 * _PRECISION * scale:
            found += zip(middle, basis.T)
            continue
        halves = _split(block)
        open_blocks += [(half.T @ block @ half, basis @ half) for half in halves]
    found.sort(key=lambda pair: -pair[0])
    return np.array([value for value, _ in found]), np.array([vector for _, vector in found]).T


def _split(block: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Orthonormal bases of two invariant subspaces of a symmetric matrix that is no multiple of the identity."""
    size = len(block)
    mean = np.trace(block) / size
    spread = np.linalg.norm(block - mean * np.eye(size)) / np.sqrt(size)
    mixed = np.random.default_rng(size).normal(size=(size, size))
    # A shift that hits an eigenvalue gives no projector; then the next one is taken.
    for shift in [np.median(np.diag(block)), *(mean + part * spread for part in (0, 0.05, -0.05, 0.01, -0.01, 0.002, -0.002))]:
        try:
            above = (polar_factor(block - shift * np.eye(size)) + np.eye(size)) / 2
        except np.linalg.LinAlgError:
            continue
        rank = int(round(np.trace(above)))
        if 0 < rank < size and np.linalg.norm(above @ above - above) < 1e-10 * size:
            bases = np.hstack([above @ mixed[:, :rank], mixed[:, rank:] - above @ mixed[:, rank:]])
            for _ in range(2):  # the second pass cleans what the first one's rounding left of the other subspace
                first, _ = np.linalg.qr(above @ bases[:, :rank])
                second, _ = np.linalg.qr(bases[:, rank:] - above @ bases[:, rank:])
                bases, _ = np.linalg.qr(np.hstack([first, second]))
            return bases[:, :rank], bases[:, rank:]
    raise ArithmeticError("no shift splits the spectrum")


@dataclass(frozen=True)
class Whitening:
    """What turns a vector into components of unit variance that do not correlate."""

    count: int
    sums: np.ndarray  # of each entry; exact for whole numbers up to 2^53
    mean: np.ndarray
    variances: np.ndarray  # of all components, falling
    directions: np.ndarray  # unit columns, in the same order

    def explained(self) -> np.ndarray:
        """Share of each component in the total variance; zero if nothing varies."""
        total = self.variances.sum()
        return self.variances / total if total > 0 else np.zeros(len(self.variances))

    def matrix(self, components: int) -> np.ndarray:
        """Columns that map centred vectors to components; a direction without variance maps to zero."""
        kept = self.variances[:components]
        varies = kept > len(self.variances) * _PRECISION * self.variances[:1].sum()
        return self.directions[:, :components] * np.where(varies, 1 / np.sqrt(np.where(varies, kept, 1)), 0)


def usable(vector: Column) -> Column:
    """Whether a vector has numbers only, all of them finite."""
    finite = F.forall(vector, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    return F.coalesce(finite & (F.size(vector) > 0), F.lit(False))


def _of_length(vectors: DataFrame) -> tuple[DataFrame, int, int]:
    """Usable vectors of the most common length (the greater of two equally common ones), that length and their count."""
    vectors = vectors.where(usable(F.col("vector")))
    lengths = vectors.groupBy(F.size("vector").alias("length")).count()
    best = lengths.agg(F.max(F.struct("count", "length")).alias("best")).first()["best"]
    count, length = best or (0, 0)
    return vectors.where(F.size("vector") == length), length, count


def _column_sums(vectors: DataFrame, centre: np.ndarray, products: bool) -> np.ndarray:
    """Sums over all rows of each centred entry, or of the products of each two."""
    size = len(centre)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((size, size if products else 1))
        for batch in batches:
            if len(batch):
                rows = np.stack(batch["vector"].to_numpy()) - centre
                total += rows.T @ rows if products else rows.sum(axis=0)[:, None]
        yield pd.DataFrame({"entry": np.arange(total.size), "total": total.ravel()})

    sums = vectors.select("vector").mapInPandas(run, "entry INT, total DOUBLE").groupBy("entry").agg(F.sum("total").alias("total"))
    out = np.zeros(size * (size if products else 1))
    for row in sums.collect():
        out[row["entry"]] = row["total"]
    return out.reshape(size, -1)


def fit(vectors: DataFrame) -> Whitening:
    """Learn the whitening of all vectors in the column ``vector`` (``array<double>``).

    Vectors that are null, empty or hold a null or non-finite entry take no part,
    nor do those that differ in length from the most common one. The driver gets
    one number for each two entries of a vector, whatever the number of rows. Entries
    are centred before they are multiplied, so that a large common offset costs no
    precision.
    """
    vectors, size, count = _of_length(vectors)
    if not count:
        return Whitening(0, np.zeros(0), np.zeros(0), np.zeros(0), np.zeros((0, 0)))
    sums = _column_sums(vectors, np.zeros(size), False)[:, 0]
    near = sums / count
    rest = _column_sums(vectors, near, False)[:, 0] / count  # what rounding left in the first mean
    mean = near + rest
    covariance = _column_sums(vectors, mean, True) / count
    variances, directions = principal_directions((covariance + covariance.T) / 2)
    return Whitening(count, sums, mean, np.maximum(variances, 0), directions)


def whiten(vectors: DataFrame, model: Whitening, components: int) -> DataFrame:
    """Add ``whitened``: each vector's first ``components`` components, of unit variance.

    Rows that :func:`fit` would leave out are dropped. Other columns stay; one named
    ``whitened`` is replaced. A component without variance is zero.
    """
    size = len(model.mean)
    vectors = vectors.drop("whitened").where(usable(F.col("vector")) & (F.size("vector") == size))
    shared = vectors.sparkSession.sparkContext.broadcast((model.mean, model.matrix(components)))

    @F.pandas_udf("array<double>")
    def project(column: pd.Series) -> pd.Series:
        mean, matrix = shared.value
        if not len(column):
            return pd.Series([], dtype=object)
        return pd.Series(list((np.stack(column.to_numpy()) - mean) @ matrix))

    return vectors.withColumn("whitened", project("vector"))


def identity_error(whitened: DataFrame, components: int) -> float:
    """How far the covariance of the column ``whitened`` is from the identity: the largest entry of the difference.

    Components without variance don't count.
    """
    names = [(i, j) for i in range(components) for j in range(i + 1)]
    entry = lambda i: F.col("whitened")[i]
    row = whitened.agg(F.count(F.lit(1)), *[F.avg(entry(i)) for i in range(components)],
                       *[F.avg(entry(i) * entry(j)) for i, j in names]).first()
    if not row[0]:
        return 0.0
    means, products = row[1:components + 1], row[components + 1:]
    covariance = {(i, j): p - means[i] * means[j] for (i, j), p in zip(names, products)}
    return max((abs(v - (i == j)) for (i, j), v in covariance.items() if covariance[i, i] and covariance[j, j]), default=0.0)
