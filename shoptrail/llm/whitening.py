"""Whitening of embeddings: components with unit variance and no correlation.

The covariance is exact. Vectors are put on an integer grid, and the products of
all dimensions are counted bit by bit: each dimension is shifted to start at 0,
bit plane after bit plane is packed into 64-bit words across the rows, and the
set bits that two planes share are counted and weighted. Only the sums of these
products, a few numbers per pair of dimensions, leave the tasks. They are
centred as integers, so no digit is lost however far the data lie from 0.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROWS_AT_ONCE = 8192
# Grid values are exact as doubles below this.
LARGEST = 2.0**53
# Components with less of the variance than this can't be told from rounding.
SMALLEST_SHARE = 1e-10


@dataclass(frozen=True)
class Whitening:
    """What ``fit`` learns; ``axes`` has a unit column per component, largest variance first."""

    scale: float
    length: int
    count: int
    sums: np.ndarray
    axes: np.ndarray
    variances: np.ndarray
    total_variance: float

    def centred(self, points: np.ndarray) -> np.ndarray:
        """``count * x - sums`` of grid points, as exact integers."""
        far = float(np.abs(points).max(initial=0)) * self.count + float(np.abs(self.sums).max(initial=0))
        if far * far * self.length < 2.0**62:
            return points * self.count - self.sums.astype(np.int64)
        return points.astype(object) * self.count - self.sums

    def whiten(self, centred: np.ndarray) -> np.ndarray:
        """Coordinates of centred points on the components, each with variance 1."""
        return (centred / self.count).astype(np.float64) @ (self.axes / np.sqrt(self.variances))


def bit_planes(points: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bit planes of columns of non-negative integers, packed across rows.

    Returns the planes as rows of 64-bit words, the bit of each, and where the
    planes of each column start. Planes without any bit are left out, but for a
    column's first.
    """
    bits = np.arange(max(1, int(points.max(initial=0)).bit_length()))
    padded = np.zeros((-(-len(points) // 64) * 64, points.shape[1]), np.int64)
    padded[: len(points)] = points
    planes = np.stack([np.packbits((padded.T >> bit) & 1 > 0, axis=1) for bit in bits], axis=1)
    used = planes.any(axis=2) | (bits == 0)
    column, bit = np.nonzero(used)
    return planes[used].view(np.uint64), bit, np.searchsorted(column, np.arange(points.shape[1]))


def cross_products(points: np.ndarray) -> np.ndarray:
    """Exact sums of products of all pairs of columns of non-negative integers."""
    planes, bit, starts = bit_planes(points)
    shared = np.zeros((len(planes), len(planes)), np.int64)
    for k, plane in enumerate(planes):
        shared[k, k:] = np.bitwise_count(planes[k:] & plane).sum(axis=1, dtype=np.int64)
    shared += np.triu(shared, 1).T
    exact = 2 * int(bit.max()) + 2 + len(points).bit_length() > 62
    weight = 2 ** (bit.astype(object) if exact else bit)
    return np.add.reduceat(np.add.reduceat(shared * np.outer(weight, weight), starts, 0), starts, 1)


def moments(points: np.ndarray) -> np.ndarray:
    """Sums of products of all pairs of columns, a last column of ones added to them.

    The ones give each column's sum and the number of rows.
    """
    low, rows = points.min(axis=0).astype(object), len(points)
    shifted = np.column_stack([points - points.min(axis=0), np.ones(rows, np.int64)])
    products = cross_products(shifted).astype(object)
    sums = products[-1, :-1]
    between = products[:-1, :-1] + np.outer(low, sums) + np.outer(sums, low) + rows * np.outer(low, low)
    whole = (sums + rows * low)[:, None]
    return np.block([[between, whole], [whole.T, np.array([[rows]], object)]])


def grid_points(vectors: pa.Array, length: int, scale: float) -> tuple[np.ndarray, np.ndarray]:
    """Which vectors take part, and ``floor(scale * x)`` of those.

    Vectors with null, non-finite or immensely large entries don't.
    """
    values = np.floor(scale * vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, length))
    usable = (np.abs(values) < LARGEST).all(axis=1)
    return usable, values[usable].astype(np.int64)


def _summed(df: DataFrame, task, kind: str) -> dict[tuple[int, int], Decimal | float]:
    """Sums over all tasks of the square matrices that ``task`` makes of its batches."""

    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(task(batch.slice(at, ROWS_AT_ONCE)) for batch in batches for at in range(0, batch.num_rows, ROWS_AT_ONCE))
        if not isinstance(total, int):
            i, j = np.triu_indices(len(total))
            values = total[i, j].tolist()
            cells = pa.array([Decimal(v) for v in values], pa.decimal128(38, 0)) if kind.startswith("decimal") else pa.array(values)
            yield pa.RecordBatch.from_arrays([pa.array(i, pa.int32()), pa.array(j, pa.int32()), cells], ["i", "j", "value"])

    cells = df.mapInArrow(totals, f"i int, j int, value {kind}").groupBy("i", "j").agg(F.sum("value").alias("value"))
    return {(row["i"], row["j"]): row["value"] for row in cells.collect()}


def _square(cells: dict, size: int, dtype) -> np.ndarray:
    out = np.zeros((size, size), dtype)
    for (i, j), value in cells.items():
        out[i, j] = out[j, i] = int(value) if dtype is object else value
    return out


def _vectors(df: DataFrame, vector: str, length: int) -> DataFrame:
    return df.where(F.size(F.col(f"`{vector}`")) == length).select(F.col(f"`{vector}`").alias("vector"))


def fit(df: DataFrame, components: int = 32, scale: float = 64, vector: str = "embedding") -> Whitening | None:
    """Learn the whitening of all vectors of the most common length.

    Grid points are ``floor(scale * x)``. Vectors that are null, of another
    length, or hold null or non-finite entries are left out; repeated ones count
    each time. At most ``components`` components are kept, and only those along
    which the data vary. None if no vector is left.
    """
    sizes = df.where(F.size(F.col(f"`{vector}`")) > 0).groupBy(F.size(F.col(f"`{vector}`")).alias("length")).count()
    if (common := sizes.orderBy(F.desc("count"), "length").first()) is None:
        return None
    length = common["length"]

    def products(batch: pa.RecordBatch):
        _, points = grid_points(batch.column(0), length, scale)
        return moments(points) if len(points) else 0

    total = _square(_summed(_vectors(df, vector, length), products, "decimal(38,0)"), length + 1, object)
    if not (count := total[-1, -1]):
        return None
    sums = total[-1, :-1]
    covariance = ((total[:-1, :-1] * count - np.outer(sums, sums)) / count**2).astype(np.float64)
    variances, axes = np.linalg.eigh(covariance)
    kept = [k for k in np.argsort(-variances)[:components] if variances[k] > SMALLEST_SHARE * np.trace(covariance)]
    return Whitening(scale, length, count, sums, axes[:, kept], variances[kept], float(np.trace(covariance)))


def identity_error(df: DataFrame, model: Whitening, vector: str = "embedding") -> float:
    """Largest difference between the covariance of the whitened vectors and the identity, measured on all of them."""

    def products(batch: pa.RecordBatch):
        _, points = grid_points(batch.column(0), model.length, model.scale)
        values = np.column_stack([model.whiten(model.centred(points)), np.ones(len(points))])
        return values.T @ values if len(points) else 0

    size = len(model.variances)
    total = _square(_summed(_vectors(df, vector, model.length), products, "double"), size + 1, np.float64)
    mean = total[-1, :-1] / model.count
    return float(np.abs(total[:-1, :-1] / model.count - np.outer(mean, mean) - np.eye(size)).max(initial=0))


def whitened(df: DataFrame, model: Whitening | None, vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """Whitened coordinates, one row per vector and component.

    Returns ``vec_id``, ``component`` from 1, ``deviation`` (squared distance of the
    grid point from the mean, times the squared number of fitted vectors, exact),
    ``whitened`` and ``explained`` (the component's share of all variance). Vectors
    that ``fit`` leaves out have no rows; without a model there are none at all.
    """
    id_type = df.schema[vec_id].dataType.simpleString()
    schema = f"vec_id {id_type}, component int, deviation decimal(38,0), whitened double, explained double"
    if model is None:
        return df.sparkSession.createDataFrame([], schema)
    size = len(model.variances)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, ROWS_AT_ONCE):
                batch = whole.slice(at, ROWS_AT_ONCE)
                usable, points = grid_points(batch.column(1), model.length, model.scale)
                centred = model.centred(points)
                deviation = pa.array([Decimal(d) for d in (centred * centred).sum(axis=1).tolist()], pa.decimal128(38, 0))
                each = pa.array(np.repeat(np.arange(len(points)), size))
                columns = [
                    batch.column(0).filter(pa.array(usable)).take(each),
                    pa.array(np.tile(np.arange(1, size + 1, dtype=np.int32), len(points))),
                    deviation.take(each),
                    pa.array(model.whiten(centred).ravel()),
                    pa.array(np.tile(model.variances / model.total_variance, len(points))),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["vec_id", "component", "deviation", "whitened", "explained"])

    rows = df.where(F.size(F.col(f"`{vector}`")) == model.length).select(F.col(f"`{vec_id}`").alias("vec_id"), F.col(f"`{vector}`").alias("vector"))
    return rows.mapInArrow(project, schema)
