"""Whitens vectors along their strongest components.

Coordinates are rounded to whole steps, so that counts and sums are exact. Each
distinct rounded vector counts once; Spark adds up their sums and centred products
into one covariance matrix, whose size depends on the vectors' length alone.

The components come from contour integration. Inertia counts tell how many
eigenvalues lie above any bound, which places an interval around the wanted ones with
a gap below it. A contour through its ends is integrated by quadrature: at each node
the matrix, shifted by a complex number, is solved. The sum of these solutions keeps
eigenvectors inside the interval and fades all others. It is applied to a
small subspace, and Rayleigh-Ritz steps extract the components, until they
satisfy the eigenvalue equation and are as many as the inertia counts say.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.batches import sliced
from marquee.llm.steps import settle

COMPONENTS = 16
#: Coordinates are rounded down to 1 / STEPS and moved by ORIGIN steps.
STEPS, ORIGIN = 64, 1_000_000
#: Quadrature nodes on the half circle above the interval.
NODES = 16
#: The gap below the interval, as a share of its length, at least.
GAP = 0.002
#: Residuals of the eigenvalue equation, as a share of the largest eigenvalue, at most.
RESIDUAL = 1e-13
SLICE_VALUES = 1 << 20
MERGERS = 16


class Components(NamedTuple):
    values: np.ndarray
    #: One unit vector per column.
    vectors: np.ndarray


def _tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonal and squared off-diagonal of a tridiagonal matrix with the same eigenvalues."""
    a = matrix.copy()
    for k in range(len(a) - 2):
        v = a[k + 1:, k].copy()
        v[0] += np.copysign(np.linalg.norm(v), v[0])
        length = v @ v
        if length > 0:
            rest = a[k + 1:, k:]
            rest -= np.outer(v, 2 / length * (v @ rest))
            rest = a[k:, k + 1:]
            rest -= np.outer(2 / length * (rest @ v), v)
    return np.diagonal(a).copy(), np.diagonal(a, -1) ** 2


def _count_above(diagonal: np.ndarray, squares: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """How many eigenvalues exceed each bound: the positive pivots of the shifted matrix."""
    tiny = np.finfo(float).tiny ** 0.5
    pivot, count = np.full(len(bounds), np.inf), np.zeros(len(bounds), np.int64)
    for d, square in zip(diagonal, np.append(0, squares), strict=True):
        pivot = d - bounds - square / pivot
        pivot = np.where(np.abs(pivot) < tiny, -tiny, pivot)
        count += pivot > 0
    return count


def _eigenvalue_bounds(diagonal: np.ndarray, squares: np.ndarray, reach: float) -> np.ndarray:
    """Every eigenvalue, in falling order, narrowed down by inertia counts."""
    low, high = np.full(len(diagonal), -reach), np.full(len(diagonal), reach)
    wanted = np.arange(len(diagonal))
    for _ in range(50):
        middle = (low + high) / 2
        above = _count_above(diagonal, squares, middle) > wanted
        low, high = np.where(above, middle, low), np.where(above, high, middle)
    return (low + high) / 2


def strongest_components(covariance: np.ndarray, most: int = COMPONENTS) -> Components:
    """Eigenvalues, falling, and unit eigenvectors; directions without variance are left out."""
    size, trace = len(covariance), float(np.trace(covariance))
    if not trace > 0:
        return Components(np.zeros(0), np.zeros((size, 0)))
    matrix = covariance / trace
    diagonal, squares = _tridiagonal(matrix)
    near = _eigenvalue_bounds(diagonal, squares, 2.0)
    wanted = min(most, int((near > size * 1e-14).sum()))
    top = near[0] * 1.05
    gaps = near[wanted - 1:] - np.append(near[wanted:], -top)
    inside = wanted + int(np.argmax(gaps > GAP * (top - near[wanted - 1:])))
    low = near[inside - 1] - gaps[inside - wanted] / 2
    inside = int(_count_above(diagonal, squares, np.array([low]))[0])
    middle, radius = (top + low) / 2, (top - low) / 2
    nodes, weights = np.polynomial.legendre.leggauss(NODES)
    projector = np.zeros_like(matrix)
    for node, weight in zip(nodes, weights, strict=True):
        turn = np.exp(0.5j * np.pi * (1 + node))
        solved = np.linalg.solve((middle + radius * turn) * np.eye(size) - matrix, np.eye(size))
        projector += weight / 2 * (radius * turn * solved).real
    space = np.random.Generator(np.random.PCG64(13)).standard_normal((size, min(size, inside + max(8, inside // 2))))
    for _ in range(500):
        space, _ = np.linalg.qr(projector @ space)
        values, turns = np.linalg.eigh(space.T @ matrix @ space)
        values, space = values[::-1], space @ turns[:, ::-1]
        error = np.linalg.norm(matrix @ space[:, :wanted] - space[:, :wanted] * values[:wanted], axis=0)
        if (values > low).sum() == inside and error.max() <= RESIDUAL * size * values[0]:
            return Components(values[:wanted] * trace, space[:, :wanted])
    raise ArithmeticError("the components did not settle")


def _rounded(column: pa.Array, size: int) -> np.ndarray:
    steps = np.floor(column.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * STEPS)
    if len(steps) and np.abs(steps).max() >= 2.0**62:
        raise OverflowError("a coordinate is too large to be counted in whole steps")
    return steps.astype(np.int64).reshape(-1, size) + ORIGIN


def _read(column: pa.Array, size: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), "<i8").reshape(-1, size)


def _added_up(fit: DataFrame, size: int, part: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum over all vectors of the fit list of ``part``, which adds up a block of them.

    Each task makes one row of its sum; MERGERS tasks add these up, and one task their sums.
    """
    none = part(np.zeros((0, size), np.int64))

    def added(blocks: Iterable[np.ndarray]) -> Iterator[pa.RecordBatch]:
        total = sum(blocks, start=none)
        yield pa.record_batch({"total": pa.array([total.tobytes()], pa.binary())})

    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return added(part(_read(batch["x"], size)) for batch in sliced(batches, "x", limit=8 * SLICE_VALUES))

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return added(np.frombuffer(total.as_buffer(), none.dtype).reshape(none.shape) for batch in batches for total in batch["total"])

    totals = fit.mapInArrow(first, "total binary")
    for tasks in (MERGERS, 1):
        totals = totals.repartition(tasks).mapInArrow(merge, "total binary")
    return np.frombuffer(totals.first()["total"], none.dtype).reshape(none.shape)


def _deviations(x: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    """Exact squared distances from the mean, times n squared."""
    far = float(np.abs(x).max(initial=0)) * n + float(np.abs(sums).max())
    if x.shape[1] * far * far >= 2.0**62:
        apart = np.abs(x - sums / n).max(initial=0) * n + 1
        if far >= 2.0**62 or x.shape[1] * apart * apart >= 2.0**62:
            x, sums = x.astype(object), sums.astype(object)
    return ((n * x - sums) ** 2).sum(axis=1).astype(np.int64)


def whiten(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", most: int = COMPONENTS) -> DataFrame:
    """One row per vector and component: its id, component, n, deviation, whitened, explained and identity_error.

    Components are numbered from 1 by falling variance, ``most`` at most; directions
    without variance are left out, so fewer than two distinct vectors give no rows.
    n is the number of distinct rounded vectors, deviation the sum of (n * x - sum)
    squared over the coordinates, whitened the centred vector's length along the component in
    standard deviations, explained the component's share of the variance, and
    identity_error how far the covariance of all whitened vectors is from the
    identity. Vectors that are null or empty, or hold null or non-finite entries,
    are left out, and so are those of another length than most have. Repeated ids keep their rows.
    Other columns are ignored. A deviation beyond the range of a long is an error.
    """
    finite = F.forall("v", lambda c: c.isNotNull() & (F.abs(c) < float("inf")))
    usable = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("v")).where(finite & (F.size("v") > 0))
    common = usable.groupBy(F.size("v").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    kind = f"id {dict(vectors.dtypes)[id_col]}, deviation long, whitened array<double>"
    size = common["size"] if common else 1
    usable = usable.where(F.size("v") == size)

    def rounded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, "v", limit=SLICE_VALUES):
            yield pa.record_batch({"x": pa.array([row.tobytes() for row in _rounded(batch["v"], size)], pa.binary())})

    fit = settle(usable.select("v").mapInArrow(rounded, "x binary").distinct())
    n = fit.count()
    sums = _added_up(fit, size, lambda x: x.sum(axis=0)) if n else np.zeros(size, np.int64)
    mean = sums / max(n, 1)

    def products(x: np.ndarray) -> np.ndarray:
        centred = x - mean
        return centred.T @ centred

    covariance = _added_up(fit, size, products) / n if n > 1 else np.zeros((size, size))
    found = strongest_components(covariance, most)
    turn = found.vectors / np.sqrt(found.values)
    count = len(found.values)

    def whitened_products(x: np.ndarray) -> np.ndarray:
        white = np.column_stack(((x - mean) @ turn, np.ones(len(x))))
        return white.T @ white

    error = 0.0
    if count:
        moments = _added_up(fit, size, whitened_products) / n
        error = float(np.abs(moments[:-1, :-1] - np.outer(moments[-1, :-1], moments[-1, :-1]) - np.eye(count)).max())

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, "v", limit=SLICE_VALUES):
            x = _rounded(batch["v"], size)
            white = ((x - mean) @ turn).ravel()
            yield pa.record_batch({
                "id": batch["id"], "deviation": _deviations(x, n, sums),
                "whitened": pa.ListArray.from_arrays(pa.array(np.arange(len(x) + 1) * count, pa.int32()), pa.array(white)),
            })

    shares = F.array(*[F.lit(float(v)) for v in found.values / max(np.trace(covariance), 1e-300)]).cast("array<double>")
    return usable.mapInArrow(project, kind).select("id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        F.col("id").alias(id_col), (F.col("at") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
        F.get(shares, F.col("at")).alias("explained"), F.lit(error).alias("identity_error"))
