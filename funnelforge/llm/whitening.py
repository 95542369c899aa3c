"""Whitening of vectors: their leading principal components, each scaled to unit variance.

Spark sums the vectors and the products of their centred entries. The leading eigenvalues
and eigenvectors of the resulting covariance, whose size depends on the number of
dimensions only, come from a contour integral around them: solving with the covariance at
complex shifts along a circle, and summing up, leaves the space of the eigenvectors whose
eigenvalues lie inside. Counts of eigenvalues, taken from the signs of pivots, say how many
there must be.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelforge.sources.io import store_scratch

#: Shifts on the upper half of the circle; those on the lower half give the conjugate results.
SHIFTS = 16
#: Rounds of integration; a few suffice unless very many eigenvalues nearly agree.
ROUNDS = 100


def eigenvalues_above(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues of a symmetric matrix exceed ``shift``.

    They are as many as the positive eigenvalues of the pivots, of one or two rows each,
    in a symmetric elimination of the shifted matrix.
    """
    rest, above = matrix - shift * np.eye(len(matrix)), 0
    while rest.any():
        diagonal = rest.diagonal()
        off = np.abs(rest - np.diag(diagonal))
        largest = np.abs(diagonal).argmax()
        pivot = [largest] if abs(diagonal[largest]) >= 0.64 * off.max() else list(np.unravel_index(off.argmax(), off.shape))
        block = rest[np.ix_(pivot, pivot)]
        above += int((np.linalg.eigvalsh(block) > 0).sum())
        other = np.delete(np.arange(len(rest)), pivot)
        rest = rest[np.ix_(other, other)] - rest[np.ix_(other, pivot)] @ np.linalg.solve(block, rest[np.ix_(pivot, other)])
    return above


def _cut(matrix: np.ndarray, most: int, low: float, high: float) -> tuple[float, float]:
    """Two close bounds: more than ``most`` eigenvalues exceed the lower one, and ``most`` or fewer the higher one."""
    while high - low > 1e-3 * high + 1e-9:
        middle = (low + high) / 2
        low, high = (middle, high) if eigenvalues_above(matrix, middle) > most else (low, middle)
    return low, high


def leading_components(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues of a covariance, falling, and their unit eigenvectors as columns.

    There are ``count`` of them, or fewer if the others are zero to double precision.
    """
    size = len(matrix)
    bound = np.abs(matrix).sum(axis=0).max(initial=0)
    if not bound or not count:
        return np.zeros(0), np.zeros((size, 0))
    scaled, count = matrix / bound, min(count, size)
    top = _cut(scaled, 0, 0.0, 2.0)[1]
    low = _cut(scaled, count - 1, -1e-3, top)[0]
    expected = eigenvalues_above(scaled, low)
    centre, radius = (low + top) / 2, (top - low) / 2
    turns = np.exp(1j * np.pi * (np.arange(SHIFTS) + 0.5) / SHIFTS)
    basis = np.random.default_rng(0).standard_normal((size, min(size, 2 * expected + 8)))
    exact = 8 * size * np.finfo(float).eps
    for _ in range(ROUNDS):
        solved = [turn * np.linalg.solve((centre + radius * turn) * np.eye(size) - scaled, basis) for turn in turns]
        space = np.linalg.qr(np.sum(solved, axis=0).real)[0]
        values, mixed = np.linalg.eigh(space.T @ scaled @ space)
        values, basis = values[::-1], space @ mixed[:, ::-1]
        errors = np.linalg.norm(scaled @ basis - basis * values, axis=0)[:count]
        if errors.max() <= exact and values[expected - 1] >= low - exact:
            kept = values[:count] > exact
            return values[:count][kept] * bound, basis[:, :count][:, kept]
    raise ArithmeticError("the leading components of the covariance did not converge")


def _matrix(column: pa.Array) -> np.ndarray:
    """A batch of vectors of one length as the rows of a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _summed(vectors: DataFrame, part: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum of the arrays that ``part`` makes of batches of vectors, flattened. Its size is the dimensions' alone."""

    def sum_in_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if len(batch):
                own = part(_matrix(batch.column(0))).ravel()
                total = own if total is None else total + own
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["cell", "value"])

    cells = vectors.mapInArrow(sum_in_task, f"cell bigint, value {kind}").groupBy("cell").agg(F.sum("value").alias("value"))
    return cells.toPandas().sort_values("cell")["value"].to_numpy()


def _deviations(away: np.ndarray) -> pa.Array:
    """Sums of squares of each row, exact; NULL where one does not fit 64 bits."""
    if np.abs(away).max(initial=0) < 2 ** 31 / max(1, away.shape[1]) ** 0.5:
        return pa.array((away * away).sum(axis=1))
    sums = (away.astype(object) ** 2).sum(axis=1)
    return pa.array([s if s < 2**63 else None for s in sums], pa.int64())


def whiten_vectors(df: DataFrame, id_column: str, vector_column: str, components: int) -> DataFrame:
    """Each vector's place on the leading principal components, in standard deviations.

    Returns (id, component, n, deviation, whitened, explained, identity_error), one row for
    each vector and component. The components are fitted to the distinct vectors, ``n`` of
    them; ``deviation`` is n squared times the vector's squared distance from their mean,
    ``explained`` the component's share of the variance, and ``identity_error`` how far the
    covariance of the whitened vectors is from the identity at most.

    Vectors hold whole numbers and no NULLs. Where lengths differ, the most frequent one
    counts (the longest of those) and other vectors have no rows. Components without
    variance are left out, so that equal vectors alone give no rows.
    """
    vectors = df.select(F.col(id_column).alias("id"), F.col(vector_column).cast("array<bigint>").alias("vector"))
    vectors = vectors.where("size(vector) > 0")
    usual = vectors.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    size = usual["size"] if usual else 0
    vectors = vectors.where(F.size("vector") == size)
    fitted = store_scratch(vectors.select("vector").distinct(), "distinct-vectors")
    if usual:
        *sums, n = map(int, _summed(fitted, lambda x: np.append(x.sum(axis=0), len(x)), "bigint"))
    else:
        sums, n = [], 1
    sums = np.array(sums, np.int64)

    def centred(x: np.ndarray) -> np.ndarray:
        return (x * n - sums) / n

    covariance = _summed(fitted, lambda x: centred(x).T @ centred(x), "double").reshape(size, size) / n if usual else np.zeros((0, 0))
    values, directions = leading_components(covariance, components)
    scaled, explained = directions / np.sqrt(values), values / covariance.trace() if len(values) else values
    error = 0.0
    if len(values):
        products = _summed(fitted, lambda x: (centred(x) @ scaled).T @ (centred(x) @ scaled), "double")
        error = float(np.abs(products.reshape(len(values), -1) / n - np.eye(len(values))).max())

    def whiten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, count = len(batch), len(values)
            if not rows or not count:
                continue
            away, each = _matrix(batch.column(1)) * n - sums, np.repeat(np.arange(rows), count)
            columns = [
                batch.column(0).take(pa.array(each)),
                pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), rows)),
                pa.array(np.full(len(each), n)),
                _deviations(away).take(pa.array(each)),
                pa.array((away / n @ scaled).ravel()),
                pa.array(np.tile(explained, rows)),
                pa.array(np.full(len(each), error)),
            ]
            yield pa.RecordBatch.from_arrays(columns, names)

    names = ["id", "component", "n", "deviation", "whitened", "explained", "identity_error"]
    kind = vectors.schema["id"].dataType.simpleString()
    types = [kind, "int", "bigint", "bigint", "double", "double", "double"]
    return vectors.mapInArrow(whiten, ", ".join(f"{name} {kind}" for name, kind in zip(names, types, strict=True)))


def whitened_embeddings_job(spark: SparkSession, root: str) -> DataFrame:
    """All embeddings on their 16 leading components, in units of 1/64 counted from one million units below zero."""
    embeddings = spark.read.parquet(f"{root}/embeddings.parquet")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 64) + 1_000_000)
    usable = embeddings.where(F.col("embedding").isNotNull() & finite).select("vec_id", whole.alias("vector"))
    return whiten_vectors(usable, "vec_id", "vector", 16).withColumnRenamed("id", "vec_id")
