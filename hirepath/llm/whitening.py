"""Whitening embeddings: their principal components with equal variance along each.

The centred table is reduced to one triangular matrix by QR decompositions of its blocks, so products of
large numbers are never subtracted from each other. That matrix is made bidiagonal by Householder
reflections; the differential quotient-difference algorithm with shifts (dqds) finds its singular values,
and twisted factorisations the direction of each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirepath.llm.stored import stored
from hirepath.llm.vectors import matrix, padded, total, usable

EPS = np.finfo(float).eps
CLUSTER = 1e-3  # eigenvalues closer than this share of their size get their directions set at right angles
BRANCHES = 256  # tasks that join the triangles of all blocks before the last one


def triangle(vectors: DataFrame, count: int, sums: np.ndarray) -> np.ndarray:
    """The triangular factor of the centred rows of a table of whole-numbered vectors."""

    def reduced(blocks: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
        held = None
        for block in blocks:
            if len(block):
                held = np.linalg.qr(block if held is None else np.vstack([held, block]), mode="r")
        if held is not None:
            yield pa.RecordBatch.from_pydict({"row": pa.array(list(held), pa.list_(pa.float64()))})

    def centred(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return reduced((count * matrix(batch.column(0)) - sums) / count for batch in batches)

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return reduced(matrix(batch.column(0)) for batch in batches if batch.num_rows)

    rows = vectors.mapInArrow(centred, "row array<double>")
    for tasks in (BRANCHES, 1):
        rows = rows.repartition(tasks).mapInArrow(joined, "row array<double>")
    held = np.array([row.row for row in rows.collect()])
    return np.vstack([held, np.zeros((len(sums) - len(held), len(sums)))])


def bidiagonal(square: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal and upper diagonal of U'AV, and V, by Householder reflections from both sides."""
    a, n = square.copy(), len(square)
    right = np.eye(n)

    def mirror(x: np.ndarray) -> np.ndarray:
        v = x.copy()
        v[0] += np.copysign(np.linalg.norm(x), x[0])
        length = np.linalg.norm(v)
        return v / length if length else v

    for k in range(n):
        v = mirror(a[k:, k])
        a[k:, k:] -= 2 * np.outer(v, v @ a[k:, k:])
        if k < n - 2:
            v = mirror(a[k, k + 1 :])
            a[k:, k + 1 :] -= 2 * np.outer(a[k:, k + 1 :] @ v, v)
            right[:, k + 1 :] -= 2 * np.outer(right[:, k + 1 :] @ v, v)
    return np.diag(a).copy(), np.diag(a, 1).copy(), right


def dqds(diagonal: np.ndarray, upper: np.ndarray) -> np.ndarray:
    """The squared singular values of a bidiagonal matrix, largest first."""
    found, parts = [], [(diagonal**2, upper**2, 0.0)]
    while parts:
        q, e, moved = parts.pop()
        cuts = np.flatnonzero(e <= (10 * EPS) ** 2 * (moved + np.minimum(q[:-1], q[1:])))
        if len(q) == 1:
            found.append(moved + q[0])
        elif len(cuts):
            cut = cuts[-1] + 1
            parts += [(q[:cut], e[: cut - 1], moved), (q[cut:], e[cut:], moved)]
        else:
            # The smaller eigenvalue of the last two rows, less what ties them together.
            tie, above = np.sqrt(q[-1] * e[-1]), q[-2] + e[-1]
            shift = max(0.0, (above + q[-1]) / 2 - np.hypot((above - q[-1]) / 2, tie) - tie)
            while (step := _transformed(q, e, shift)) is None:
                shift = shift / 4 if shift > EPS * q[-1] else 0.0
            parts.append((*step, moved + shift))
    return np.sort(found)[::-1]


def _transformed(q: np.ndarray, e: np.ndarray, shift: float) -> tuple[np.ndarray, np.ndarray] | None:
    """One dqds step, or None if the shift exceeds the smallest eigenvalue."""
    new_q, new_e, d = np.empty_like(q), np.empty_like(e), q[0] - shift
    for i in range(len(e)):
        if d < 0:
            return None
        new_q[i] = d + e[i]
        ratio = q[i + 1] / new_q[i] if new_q[i] else 0.0
        new_e[i], d = e[i] * ratio, d * ratio - shift
    new_q[-1] = d
    return None if d < 0 else (new_q, new_e)


def twisted(diagonal: np.ndarray, upper: np.ndarray, value: float) -> np.ndarray:
    """The right singular vector of a bidiagonal matrix for a squared singular value.

    B'B less that value is factorised from the top and from the bottom; both meet at the row where the
    remainder is smallest, from which the vector follows without subtractions.
    """
    n, tiny = len(diagonal), EPS * max(np.abs(diagonal).max(), np.abs(upper).max(initial=0), 1e-290)
    own = np.where(np.abs(diagonal) < tiny, tiny, diagonal)
    pivots, factors = own**2, upper / own[:-1]
    down, up, s, p = np.zeros(n - 1), np.zeros(n - 1), np.zeros(n), np.zeros(n)
    s[0], p[-1] = -value, pivots[-1] - value
    for i in range(n - 1):
        down[i] = pivots[i] * factors[i] / ((s[i] + pivots[i]) or tiny**2)
        s[i + 1] = down[i] * factors[i] * s[i] - value
    for i in range(n - 2, -1, -1):
        ratio = pivots[i] / ((pivots[i] * factors[i] ** 2 + p[i + 1]) or tiny**2)
        up[i], p[i] = factors[i] * ratio, p[i + 1] * ratio - value
    meet = int(np.argmin(np.abs(s + p + value)))
    z = np.zeros(n)
    z[meet] = 1
    for i in range(meet - 1, -1, -1):
        z[i] = -down[i] * z[i + 1]
    for i in range(meet, n - 1):
        z[i + 1] = -up[i] * z[i]
    return z / np.linalg.norm(z)


def principal(square: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, float]:
    """The ``k`` largest eigenvalues of A'A, their unit eigenvectors as columns, and the sum of all eigenvalues."""
    diagonal, upper, right = bidiagonal(square)
    values = dqds(diagonal, upper)
    kept = values[:k][values[:k] > len(square) * EPS * values[0]]
    within, random = np.zeros((len(square), len(kept))), np.random.default_rng(1)
    covariance = np.diag(diagonal**2 + np.r_[0, upper**2]) + np.diag(diagonal[:-1] * upper, 1) + np.diag(diagonal[:-1] * upper, -1)
    for i, value in enumerate(kept):
        near = within[:, :i][:, kept[:i] - value < CLUSTER * value]
        z = twisted(diagonal, upper, value)
        z -= near @ (near.T @ z)
        if np.linalg.norm(z) < 0.5:  # the value repeats; any direction of its space at right angles will do
            z = random.normal(size=len(z))
            for _ in range(3):
                z = np.linalg.solve(covariance - value * (1 + 4 * EPS) * np.eye(len(z)), z - near @ (near.T @ z))
                z /= np.linalg.norm(z)
            z -= near @ (near.T @ z)
        z -= near @ (near.T @ z)
        within[:, i] = z / np.linalg.norm(z)
    return kept, right @ within, float(values.sum())


def whiten(vectors: DataFrame, components: int = 16, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Each vector along the leading principal components, scaled to unit variance; one row for each of them.

    Components must be whole numbers. The fit is over distinct vectors: ``n`` of them with sums S. Returns
    (vec_id, component from 1, n, deviation, whitened, explained, identity_error): ``deviation`` is the exact
    sum of (n*x - S)^2, null beyond the range of a long; ``explained`` is the component's share of all
    variance; ``identity_error`` is the largest entry of the whitened covariance less the identity.

    Vectors that are null or hold null or non-finite components take no part; shorter ones are filled with
    zeros. Components without variance are left out, so equal vectors and empty tables give no rows.
    """
    rows = vectors.select(F.col(id_col).alias("vec_id"), F.col(vector_col).alias("vector")).filter(usable(F.col("vector")))
    length = rows.agg(F.max(F.size("vector"))).first()[0] or 0
    rows = rows.select("vec_id", padded(F.col("vector"), length).cast("array<long>").alias("vector"))
    distinct = stored(rows.select("vector").distinct(), "distinct-vectors")
    count = distinct.count()
    schema = "vec_id long, component int, n long, deviation long, whitened double, explained double"
    sums = total(distinct, lambda block: block.sum(0), "long") if count and length else np.zeros(0, "int64")
    if not len(sums):
        return vectors.sparkSession.createDataFrame([], schema + ", identity_error double")
    values, directions, everything = principal(triangle(distinct, count, sums), components)
    scale, k = directions / np.sqrt(values / count), len(values)

    def whitened(block: np.ndarray) -> np.ndarray:
        return (count * block - sums) / count @ scale

    products = total(distinct, lambda block: whitened(block).T @ whitened(block))
    error = float(np.abs(products.reshape(k, k) / count - np.eye(k)).max(initial=0))

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            away = count * matrix(batch.column("vector")) - sums
            if np.square(away, dtype="float64").sum(1).max(initial=0) < 2.0**62:
                deviation = pa.array((away**2).sum(1))
            else:
                exact = (away.astype(object) ** 2).sum(1)
                deviation = pa.array([int(d) if d < 1 << 63 else None for d in exact], pa.int64())
            each, m = np.repeat(np.arange(len(away)), k), len(away)
            columns = [batch.column("vec_id").take(pa.array(each)), np.tile(np.arange(1, k + 1, dtype="int32"), m), np.full(m * k, count), deviation.take(pa.array(each)), (away / count @ scale).ravel(), np.tile(values / everything, m)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["vec_id", "component", "n", "deviation", "whitened", "explained"])

    return rows.select(F.col("vec_id").cast("long").alias("vec_id"), "vector").mapInArrow(project, schema).withColumn("identity_error", F.lit(error))
