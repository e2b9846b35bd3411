"""Whitened embeddings: decorrelated directions of equal variance.

The covariance is factored by pivoted Cholesky, and one-sided Jacobi rotations make
the factor's columns orthogonal.  Their squared lengths are then the eigenvalues and
their directions the components, without squaring small eigenvalues away.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow.llm.tables import land, spark_schema

#: Partial sums that one task adds up.
FAN_IN = 64

_WHITE = pa.schema(
    [
        ("vec_id", pa.int64()),
        ("deviation", pa.decimal128(38, 0)),
        ("whitened", pa.list_(pa.float64())),
    ]
)


def finite(vector: Column) -> Column:
    """True for vectors that are not null and hold neither null nor non-finite entries."""
    sound = F.forall(
        vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))
    )
    return F.coalesce(sound, F.lit(False))


def on_grid(vector: Column, steps: int, shift: int = 0) -> Column:
    """Entries as whole numbers of steps, ``steps`` to 1, rounded down, plus ``shift``.

    Entries over 2**31 steps from 0 count as that far, so that sums stay exact.
    """
    most = float(1 << 31)
    place = lambda x: F.greatest(F.least(x.cast("double") * steps, F.lit(most)), F.lit(-most))
    return F.transform(vector, lambda x: F.floor(place(x)) + F.lit(shift).cast("long"))


def _matrix(vectors: pa.ListArray) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def _add_up(frame: DataFrame, measure, kind: pa.DataType, name: str) -> dict[int, np.ndarray]:
    """Sums over all rows of ``frame``, by place, of the arrays that ``measure`` gives for a batch.

    Every task adds up what it sees; a tree of tasks then merges a bounded number
    of partial sums at a time, so only the final sums reach the caller.
    """
    schema = pa.schema([("place", pa.int32()), ("part", pa.list_(kind))])

    def run(batches: Iterator[pa.RecordBatch], measured) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            if batch.num_rows:
                for place, part in measured(batch):
                    sums[place] = sums[place] + part if place in sums else part
        if sums:
            parts = pa.array(list(sums.values()), type=schema.field("part").type)
            yield pa.RecordBatch.from_arrays([pa.array(sums, type=pa.int32()), parts], schema=schema)

    def stored(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray]]:
        lists = batch.column("part")
        for i, place in enumerate(batch.column("place").to_pylist()):
            yield place, lists[i].values.to_numpy(zero_copy_only=False)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return run(batches, stored)

    level = land(frame.mapInArrow(lambda b: run(b, measure), spark_schema(schema)), name)
    parts = level.where("place = 0").count()
    while parts > 1:
        parts = math.ceil(parts / FAN_IN)
        level = land(level.repartition(parts).mapInArrow(merge, level.schema), name)
    return {row["place"]: np.array(row["part"]) for row in level.collect()}


def _covariance(frame: DataFrame, column: str, count: int, centred, name: str) -> np.ndarray:
    """Mean outer product of the vectors that ``centred`` makes of a matrix of ``column``."""

    def outer(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray]]:
        rows = centred(_matrix(batch.column(column)))
        return enumerate(rows.T @ rows)

    sums = _add_up(frame.select(column), outer, pa.float64(), name)
    return np.array([sums[i] for i in range(len(sums))]) / count


def pivoted_cholesky(matrix: np.ndarray) -> np.ndarray:
    """A factor L of a symmetric, semidefinite matrix: L times its transpose is the matrix.

    Each step takes the row with the largest remaining diagonal and ends when
    nothing but rounding is left, so L has as many columns as the matrix has rank.
    Reordered by pivots, L is triangular.
    """
    size = len(matrix)
    factor = np.zeros((size, size))
    left = np.diag(matrix).astype(np.float64)
    least = size * np.finfo(np.float64).eps * left.max(initial=0)
    for k in range(size):
        pivot = int(np.argmax(left))
        if left[pivot] <= least:
            return factor[:, :k]
        column = matrix[:, pivot] - factor[:, :k] @ factor[pivot, :k]
        column[left == -np.inf] = 0
        factor[:, k] = column / math.sqrt(left[pivot])
        left -= factor[:, k] ** 2
        left[pivot] = -np.inf
    return factor


def rotate_orthogonal(factor: np.ndarray, sweeps: int = 40) -> np.ndarray:
    """One-sided Jacobi: rotate pairs of columns until all are orthogonal.

    A round-robin schedule deals the columns into disjoint pairs, which turn at
    once.  Rotations leave the product of the factor with its transpose as it is.
    """
    turned = factor.copy()
    width = factor.shape[1]
    order = np.arange(width + width % 2)
    for _ in range(sweeps):
        worst = 0.0
        for _ in range(len(order) - 1):
            left, right = order[: len(order) // 2], order[len(order) // 2 :][::-1]
            real = (left < width) & (right < width)
            left, right = left[real], right[real]
            a, b = turned[:, left], turned[:, right]
            aa, bb, ab = (a * a).sum(axis=0), (b * b).sum(axis=0), (a * b).sum(axis=0)
            worst = max(worst, float(np.max(np.abs(ab) / np.sqrt(aa * bb), initial=0)))
            slope = (bb - aa) / np.where(ab == 0, 1, 2 * ab)
            tangent = np.where(slope < 0, -1, 1) / (np.abs(slope) + np.hypot(1, slope))
            tangent[ab == 0] = 0
            cosine = 1 / np.hypot(1, tangent)
            turned[:, left] = cosine * (a - tangent * b)
            turned[:, right] = cosine * (tangent * a + b)
            order = np.r_[order[:1], np.roll(order[1:], 1)]
        if worst < 1e-15 * max(width, 8):
            break
    return turned


@dataclass(frozen=True)
class Whitening:
    """Mean and leading components of ``count`` integer vectors.

    ``sums`` are the exact sums per dimension.  Column k of ``components`` has unit
    length and variance ``variances[k]``, in falling order; ``total`` is the variance
    of all dimensions together.
    """

    count: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total: float

    def centre(self, rows: np.ndarray) -> np.ndarray:
        """Rows less the mean; the mean's whole part goes first, which is exact."""
        whole = self.sums // self.count
        return (rows - whole) - (self.sums - self.count * whole) / self.count

    def whiten(self, rows: np.ndarray) -> np.ndarray:
        return self.centre(rows) @ (self.components / np.sqrt(self.variances))

    def deviation(self, rows: np.ndarray) -> pa.Array:
        """Exact squared distance from the mean, times the square of the count."""
        size = np.abs(self.count * self.centre(rows)).max(initial=0)
        if rows.shape[1] * size**2 < 2**62 and self.count * np.abs(rows).max(initial=0) < 2**62:
            return pa.array(((self.count * rows - self.sums) ** 2).sum(axis=1)).cast(pa.decimal128(38, 0))
        apart = self.count * rows.astype(object) - self.sums.astype(object)
        exact = (apart**2).sum(axis=1)
        return pa.array([v if v < 10**38 else None for v in exact], type=pa.decimal128(38, 0))

    def apply(self, vectors: DataFrame) -> DataFrame:
        """``vec_id``, ``deviation`` and ``whitened`` of vectors like the fitted ones."""

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if not batch.num_rows:
                    continue
                rows = _matrix(batch.column("embedding"))
                white = pa.array(list(self.whiten(rows)), type=_WHITE.field("whitened").type)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("vec_id"), self.deviation(rows), white], schema=_WHITE
                )

        return vectors.select("vec_id", "embedding").mapInArrow(run, spark_schema(_WHITE))

    def identity_error(self, vectors: DataFrame) -> float:
        """How far the covariance of the whitened vectors is from the identity, at its worst entry.

        Whitened vectors are centred already, since they come from centred ones.
        """
        found = _covariance(vectors, "embedding", self.count, self.whiten, "whitened")
        return float(np.abs(found - np.eye(len(found))).max(initial=0))


def fit_whitening(vectors: DataFrame, most: int = 32) -> Whitening | None:
    """Fit up to ``most`` components to all of ``vectors``.

    ``embedding`` holds arrays of whole numbers (bigint), all of one length and
    without nulls; ``same_length`` selects such rows.  Whole numbers add up exactly,
    so the mean does not depend on how rows are partitioned.  Directions without
    variance give no component.  None if there are no vectors, or if they are empty.
    """

    def measure(batch: pa.RecordBatch) -> list[tuple[int, np.ndarray]]:
        rows = _matrix(batch.column("embedding"))
        return [(0, np.array([len(rows)])), (1, rows.sum(axis=0))]

    sums = _add_up(vectors.select("embedding"), measure, pa.int64(), "sums")
    if not sums or not len(sums[1]):
        return None
    count = int(sums[0][0])
    width = len(sums[1])
    mean = Whitening(count, sums[1], np.eye(width), np.ones(width), 0.0)
    covariance = _covariance(vectors, "embedding", count, mean.centre, "scatter")
    turned = rotate_orthogonal(pivoted_cholesky(covariance))
    variances = (turned**2).sum(axis=0)
    order = np.argsort(-variances, kind="stable")[:most]
    return Whitening(
        count,
        sums[1],
        turned[:, order] / np.sqrt(variances[order]),
        variances[order],
        float(np.trace(covariance)),
    )


def same_length(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``embedding`` of the sound vectors of the most common length.

    Vectors of other lengths have no covariance with them.  Of equally common
    lengths, the greatest counts.
    """
    sound = vectors.where(finite(F.col("embedding"))).select("vec_id", "embedding")
    length = F.size("embedding").alias("length")
    common = sound.groupBy(length).count().orderBy(F.desc("count"), F.desc("length")).first()
    return sound.where(F.size("embedding") == (common["length"] if common else 0))
