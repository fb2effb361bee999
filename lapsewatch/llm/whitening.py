"""Whitening of embeddings with exact covariances, found from variances of sums (polarisation)."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Entries are taken as whole steps of 1/1024, moved up so that common ones are positive.
STEPS, SHIFT = 1024, 100_000
_WIDEST = 2.0 ** 62


@dataclass
class Whitening:
    """Fitted on ``n`` vectors: ``sums`` per dimension, and components by falling variance."""

    n: int
    sums: list[int]
    variances: np.ndarray
    axes: np.ndarray
    total: float

    @property
    def centres(self) -> list[int]:
        """The whole number nearest to each dimension's mean."""
        return [(2 * s + self.n) // (2 * self.n) for s in self.sums]


def usable(df: DataFrame, vector: str = "embedding") -> DataFrame:
    """Rows whose vector is not null, not empty, and holds finite entries only."""
    finite = F.forall(vector, lambda c: F.coalesce(~F.isnan(c) & (F.abs(c) < F.lit(float("inf"))), F.lit(False)))
    return df.where(F.col(vector).isNotNull() & (F.size(vector) > 0) & finite)


def _whole(column: pa.Array, size: int) -> np.ndarray:
    """Vectors of one Arrow column as rows of whole numbers."""
    entries = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size)
    return np.clip(np.floor(entries * STEPS), -_WIDEST, _WIDEST).astype(np.int64) + SHIFT


def _centred(x: np.ndarray, centres: list[int]) -> np.ndarray:
    """``x`` without ``centres``; as Python integers where squares of sums could leave 64 bits."""
    widest = max((max(abs(int(lo) - c), abs(int(hi) - c)) for lo, hi, c in zip(x.min(0), x.max(0), centres)), default=0)
    if 4 * widest * widest * max(x.size, 1) >= 2 ** 62:
        return x.astype(object) - np.array(centres, object)
    return x - np.array(centres, np.int64)


def _totals(df: DataFrame, vector: str, size: int, of_batch) -> list[int]:
    """Exact sums over all vectors of what ``of_batch`` returns for a matrix of whole numbers."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = None
        for batch in batches:
            if batch.num_rows:
                own = [int(v) for v in of_batch(_whole(batch.column(0), size))]
                sums = own if sums is None else [a + b for a, b in zip(sums, own)]
        if sums is not None:
            yield pa.RecordBatch.from_arrays([pa.array(range(len(sums)), pa.int32()),
                                              pa.array([Decimal(v) for v in sums], pa.decimal128(38, 0))], ["at", "value"])

    parts = df.select(vector).mapInArrow(run, "at int, value decimal(38,0)")
    return [int(r.value) for r in parts.groupBy("at").agg(F.sum("value").alias("value")).orderBy("at").collect()]


def _squares(z: np.ndarray) -> list[int]:
    """Sums of squares of every dimension, then of every sum of two dimensions."""
    out = list((z * z).sum(0))
    for i in range(z.shape[1] - 1):
        both = z[:, i + 1:] + z[:, i:i + 1]
        out.extend((both * both).sum(0))
    return out


def fit(df: DataFrame, vector: str = "embedding") -> Whitening | None:
    """Components of all usable vectors of ``df``; None if there are none.

    Cov(a, b) is half of Var(a + b) - Var(a) - Var(b). The variances come from whole numbers: squares
    of values centred at the whole number nearest to their mean are added up exactly, and the rest of
    the mean is taken off exactly. What comes back to the driver depends on the number of dimensions
    only. All vectors must have the same length, or a ValueError says so. Repeated rows count each time.
    """
    rows = usable(df, vector)
    n, size, most = rows.agg(F.count("*"), F.min(F.size(vector)), F.max(F.size(vector))).first()
    if not n:
        return None
    if size != most:
        raise ValueError(f"vectors have between {size} and {most} entries")
    model = Whitening(n, _totals(rows, vector, size, lambda x: x.astype(object).sum(0) if np.abs(x).max() > 2 ** 40 else x.sum(0)),
                      np.zeros(0), np.zeros((0, 0)), 0.0)
    centres = model.centres
    squares = _totals(rows, vector, size, lambda x: _squares(_centred(x, centres)))
    rest = [s - n * c for s, c in zip(model.sums, centres)]
    # n * n times each variance, exactly.
    single = [n * q - r * r for q, r in zip(squares, rest)]
    cov = np.diag([float(Fraction(v, n * n)) for v in single])
    at = size
    for i in range(size):
        for j in range(i + 1, size):
            both = n * squares[at] - (rest[i] + rest[j]) ** 2
            cov[i, j] = cov[j, i] = float(Fraction(both - single[i] - single[j], 2 * n * n))
            at += 1
    values, vectors = np.linalg.eigh(cov)
    vectors = vectors[:, ::-1].T
    # The largest entry of each axis is positive, so that its direction does not depend on the solver.
    vectors = vectors * np.sign(vectors[np.arange(size), np.abs(vectors).argmax(1)])[:, None]
    model.variances, model.axes, model.total = values[::-1].clip(0), vectors, float(np.trace(cov))
    return model


def transform(df: DataFrame, model: Whitening, key: str = "vec_id", vector: str = "embedding", components: int = 8) -> DataFrame:
    """``key``, ``deviation`` and ``whitened`` of every usable vector.

    ``deviation`` is the exact sum over dimensions of (n * x - sum)^2. ``whitened`` holds up to
    ``components`` coordinates of variance 1; one is null if its component has no variance.
    """
    n, size = model.n, len(model.sums)
    centres = model.centres
    rest = [s - n * c for s, c in zip(model.sums, centres)]
    flat = model.variances <= max(model.total, 1.0) * 1e-13
    scale = np.where(flat, np.nan, np.sqrt(np.where(flat, 1.0, model.variances)))[:components]
    axes = model.axes[:components] / scale[:, None]
    schema = T.StructType([T.StructField(key, df.schema[key].dataType), T.StructField("deviation", T.DecimalType(38, 0)),
                           T.StructField("whitened", T.ArrayType(T.DoubleType()))])
    small = n * n * size < 2 ** 62

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            z = _centred(_whole(batch.column(1), size), centres)
            widest = int(np.abs(z).max()) + 1
            exact = z if small and n * n * size * widest * widest < 2 ** 62 else z.astype(object)
            away = ((exact * n - np.array(rest, exact.dtype)) ** 2).sum(1)
            flat_rows = ((z.astype(np.float64) - np.array([r / n for r in rest])) @ axes.T).ravel()
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(z) + 1) * len(axes), pa.int32()), pa.array(flat_rows, mask=np.isnan(flat_rows)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([Decimal(int(v)) for v in away], pa.decimal128(38, 0)), lists], schema.names)

    return usable(df, vector).select(key, vector).mapInArrow(run, schema)


def identity_error(whitened: DataFrame, size: int) -> float | None:
    """Largest difference between the covariance of the ``whitened`` column and the identity, over components with variance."""
    def entry(i):
        return F.col("whitened")[i]

    pairs = [(i, j) for i in range(size) for j in range(i, size)]
    found = whitened.agg(*(F.covar_pop(entry(i), entry(j)).alias(f"c{i}_{j}") for i, j in pairs)).first()
    gaps = [abs(v - (i == j)) for (i, j), v in zip(pairs, found) if v is not None]
    return max(gaps, default=None)
