"""Whitening of embeddings along their strongest principal components.

Spark sums the covariance of the distinct vectors.  Its eigenvectors are found
in single precision first and then corrected by matrix products in extended
precision (Ogita and Aishima's refinement), which doubles the correct digits
each time.  Eigenvalues too close together for that correction are separated
by solving the small problem in the space that their vectors span.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from thermoload.llm.vectors import is_finite, matrix
from thermoload.session import ship_package
from thermoload.storage import read_table, work_root

# Components weaker than this share of the total variance are rounding noise and are left out.
LEAST_SHARE = 1e-13
MAX_STEPS = 12


def refined_eigenvectors(symmetric: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues (falling) and unit eigenvectors (columns) to double precision."""
    scale = float(np.abs(symmetric).max()) or 1.0
    a = (symmetric / scale).astype(np.longdouble)
    x = np.linalg.eigh(a.astype(np.float32))[1].astype(np.longdouble)
    before = np.inf
    for _ in range(MAX_STEPS):
        x, values, change = _correct(a, x)
        if change < 1e-17 or before < 1e-6 and change > before / 2:
            break  # what still changes is rounding
        before = change
    order = np.argsort(-values, kind="stable")
    x = x[:, order]
    x /= np.sqrt((x * x).sum(axis=0))
    return values[order].astype(np.float64) * scale, x.astype(np.float64)


def _correct(a: np.ndarray, x: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
    """One refinement step: better vectors, their eigenvalues and the largest change."""
    n = len(a)
    skew = np.eye(n, dtype=a.dtype) - x.T @ x
    image = x.T @ a @ x
    values = np.diag(image) / (1 - np.diag(skew))
    rest = image - np.diag(values)
    # Eigenvalues nearer to each other than the error in ``image`` cannot be told apart yet.
    near = 2 * (np.linalg.norm(rest.astype(float)) + np.linalg.norm(a.astype(float)) * np.linalg.norm(skew.astype(float)))
    gap = values[None, :] - values[:, None]
    apart = np.abs(gap) > near
    # Half of the skewness makes the vectors orthogonal; the rest is a rotation, so its halves must cancel.
    middle = (values[None, :] + values[:, None]) / 2
    turn = np.where(apart, (rest + middle * skew) / np.where(apart, gap, 1), 0)
    change = skew / 2 + (turn - turn.T) / 2
    x = x + x @ change
    order = np.argsort(values)
    cuts = np.flatnonzero(np.diff(values[order]) > near) + 1
    for cluster in np.split(order, cuts):
        if len(cluster) > 1:
            x[:, cluster] = _separate(a, x[:, cluster])
    values = ((x * (a @ x)).sum(axis=0)) / (x * x).sum(axis=0)
    return x, values, float(np.abs(change).max()) if n else 0.0


def _separate(a: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """Turn vectors that span an invariant space into eigenvectors within it.

    The mean eigenvalue is taken off first, so that the small differences keep all their digits.
    """
    part = basis.T @ (a @ basis)
    mean = np.trace(part) / len(part)
    part = part - mean * (basis.T @ basis)
    scale = np.abs(part).max()
    if scale == 0:
        return basis
    return basis @ np.linalg.eigh((part / scale).astype(np.float64))[1].astype(a.dtype)


@dataclass
class Whitening:
    """Centre, component directions over the root of their variance, and variances of a fit list."""

    n: int
    sums: list[int]
    directions: np.ndarray
    variances: np.ndarray
    explained: np.ndarray

    def apply(self, rows: DataFrame) -> DataFrame:
        """Add ``whitened`` (a double per component) and ``deviation`` to rows with an integer vector ``x``.

        ``deviation`` is the exact sum over dimensions of ``(n * x - sums) ** 2``, null beyond 64 bits.
        """
        ship_package(rows.sparkSession)
        kept = [c for c in rows.columns if c not in ("x", "whitened", "deviation")]
        schema = rows.select(*[f"`{c}`" for c in kept]).schema
        schema = schema.add("whitened", ArrayType(DoubleType())).add("deviation", "long")
        shared = rows.sparkSession.sparkContext.broadcast(self)

        def whiten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            fit = shared.value
            width = len(fit.sums)
            sums, centre = np.array(fit.sums, dtype=object), np.array([s / fit.n for s in fit.sums])
            for batch in batches:
                x = matrix(batch.column("x"), width, np.int64)
                values = (x - centre) @ fit.directions
                reach = fit.n * int(np.abs(x).max(initial=0)) + max(map(abs, fit.sums))
                if width * reach**2 < 2**63:
                    deviation = ((fit.n * x - sums.astype(np.int64)) ** 2).sum(axis=1).tolist()
                else:
                    deviation = ((fit.n * x.astype(object) - sums) ** 2).sum(axis=1).tolist()
                columns = {c: batch.column(c) for c in kept}
                ends = np.arange(len(x) + 1, dtype=np.int32) * values.shape[1]
                columns["whitened"] = pa.ListArray.from_arrays(ends, values.ravel())
                columns["deviation"] = pa.array([d if d < 2**63 else None for d in deviation], pa.int64())
                yield pa.RecordBatch.from_pydict(columns)

        return rows.select(*[f"`{c}`" for c in kept], "x").mapInArrow(whiten, schema)


def to_integers(vector: Column, scale: int = 256) -> Column:
    """Vector components as integers: the floor of ``scale`` times each."""
    return F.transform(vector, lambda c: F.floor(F.lit(float(scale)) * c.cast("double")))


def fit(vectors: DataFrame, components: int = 4) -> Whitening | None:
    """Learn centre and components from the distinct vectors ``x`` (arrays of longs).

    Shorter vectors are read as if filled up with zeros.  Returns None where there are no numbers.
    """
    ship_package(vectors.sparkSession)
    size = vectors.agg(F.count("*"), F.max(F.size("x"))).first()
    n, width = size[0], size[1] or 0
    if not n or not width:
        return None
    # One sum per dimension, and below one per pair of dimensions, come to the driver.
    totals = vectors.select(F.posexplode("x")).groupBy("pos").agg(F.sum(F.col("col").cast("decimal(20,0)")))
    sums = [0] * width
    for at, total in totals.collect():
        sums[at] = int(total)
    centre = np.array([s / n for s in sums])

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros((width, width))
        for batch in batches:
            x = matrix(batch.column("x"), width, np.int64) - centre
            found += x.T @ x
        ends = np.arange(width + 1, dtype=np.int32) * width
        yield pa.RecordBatch.from_pydict({
            "row": pa.array(np.arange(width, dtype=np.int32)), "sums": pa.ListArray.from_arrays(ends, found.ravel()),
        })

    partial = vectors.select("x").mapInArrow(products, "row int, sums array<double>")
    entries = partial.select("row", F.posexplode("sums")).where("pos >= row").groupBy("row", "pos").agg(F.sum("col"))
    covariance = np.zeros((width, width))
    for row, at, total in entries.collect():
        covariance[row, at] = covariance[at, row] = total / n
    trace = float(np.trace(covariance))
    values, directions = refined_eigenvectors(covariance)
    used = [i for i in range(min(components, width)) if values[i] > LEAST_SHARE * trace]
    return Whitening(n, sums, directions[:, used] / np.sqrt(values[used]), values[used], values[used] / (trace or 1.0))


def identity_error(whitened: DataFrame, components: int) -> float:
    """Largest difference between the covariance of the arrays ``whitened`` and the identity matrix."""
    pairs = [(i, j) for i in range(components) for j in range(i, components)]
    if not pairs:
        return 0.0
    w = F.col("whitened")
    found = whitened.agg(*[F.covar_pop(w[i], w[j]) for i, j in pairs]).first()
    return max(abs(c - (i == j)) for c, (i, j) in zip(found, pairs))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The four strongest whitened components of every vector of ``embeddings``, one row each.

    Vectors that are null or hold null or non-finite numbers are left out.
    Components without variance have no rows.
    """
    work_root(spark)
    fine = read_table(spark, folder, "embeddings").where(is_finite(F.col("embedding")))
    rows = fine.select("vec_id", to_integers(F.col("embedding")).alias("x"))
    distinct = rows.select("x").distinct().checkpoint()
    model = fit(distinct)
    if model is None:
        model = Whitening(0, [], np.zeros((0, 0)), np.zeros(0), np.zeros(0))
        error = 0.0
    else:
        error = identity_error(model.apply(distinct), len(model.variances))
    shares = F.array(*map(F.lit, map(float, model.explained))).cast("array<double>")
    return (
        model.apply(rows)
        .select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
        .select(
            "vec_id", (F.col("at") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation", "whitened",
            F.get(shares, F.col("at")).alias("explained"), F.lit(float(error)).alias("identity_error"),
        )
    )
