"""Whitening of embeddings with exact statistics.

Entries are scaled to integers, so sums and cross-products can be exact
whatever the number of rows and the order in which they are added.  Each
batch of vectors is cut into bit planes: one bit of one dimension for all rows,
packed into 64-bit words.  The bits that two planes share, counted and
weighted by their places, add up to the cross-product of two dimensions.
Tasks add up their batches, Spark adds up the tasks, and one matrix of
dimensions by dimensions reaches the driver, whatever the number of vectors.
It is centred as integers before its eigenvectors are taken.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.workspace import new_folder

SCALE, SHIFT = 1024, 100_000
#: Entries of this size or more are taken for damaged ones.
TOO_LARGE = 2.0**40
#: Components whose share of the largest variance is below this have no spread but rounding.
NO_SPREAD = 1e-13
TOTALS = pa.schema([("a", pa.int32()), ("b", pa.int32()), ("total", pa.decimal128(38, 0))])


@dataclass(frozen=True)
class Whitening:
    """The vectors a fit has seen and, by falling variance, the components it found."""

    n: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    explained: np.ndarray


def whole_vectors(vectors: DataFrame, scale: int = SCALE, shift: int = SHIFT) -> DataFrame:
    """vec_id and ``x``, each entry c turned into floor(scale * c) + shift.

    Vectors that are null or hold a null, infinite, undefined or too large
    entry are left out; shorter ones are filled up with zeros.
    """
    sound = F.forall("embedding", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < TOO_LARGE))
    good = vectors.where(F.col("embedding").isNotNull() & sound).select("vec_id", "embedding")
    width = good.agg(F.coalesce(F.max(F.size("embedding")), F.lit(0))).first()[0]
    missing = F.array_repeat(F.lit(0.0), F.lit(width) - F.size("embedding"))
    entries = F.concat(F.col("embedding").cast("array<double>"), missing)
    return good.select("vec_id", F.transform(entries, lambda c: F.floor(c * scale).cast("long") + shift).alias("x"))


def _rows(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def cross_products(x: np.ndarray) -> np.ndarray:
    """The exact products of all pairs of columns of an integer matrix, as Python integers."""
    n, width = x.shape
    low = x.min(axis=0)
    rest = x - low
    bits = max(1, int(rest.max()).bit_length())
    rest = np.concatenate((rest, np.zeros((-n % 64, width), dtype=x.dtype)))
    planes = np.concatenate([np.packbits((rest >> k & 1).astype(bool).T, axis=1) for k in range(bits)])
    planes = np.ascontiguousarray(planes).view(np.uint64)
    shared = np.zeros((len(planes), len(planes)), dtype=np.int64)
    for k, plane in enumerate(planes):
        shared[k, k:] = shared[k:, k] = np.bitwise_count(planes[k:] & plane).sum(axis=1, dtype=np.int64)
    places = np.arange(bits, dtype=object)
    by_place = shared.reshape(bits, width, bits, width).transpose(0, 2, 1, 3).astype(object)
    found = (by_place << (places[:, None] + places)[:, :, None, None]).sum(axis=(0, 1))
    low, sums = low.astype(object), rest.sum(axis=0).astype(object)
    return found + np.outer(low, sums) + np.outer(sums, low) + n * np.outer(low, low)


def fit(whole: DataFrame) -> Whitening | None:
    """The components of the vectors ``x``, or None if there are none."""

    def scatter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            if batch.num_rows:
                x = _rows(batch.column(0))
                # A column of ones yields the sums and the number of rows as well.
                total = total + cross_products(np.concatenate((x, np.ones((len(x), 1), dtype=x.dtype)), axis=1))
        if not isinstance(total, int):
            a, b = np.triu_indices(len(total))
            values = [a.astype(np.int32), b.astype(np.int32), [Decimal(t) for t in total[a, b]]]
            yield pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(values, TOTALS.types)], TOTALS.names)

    parts = whole.select("x").mapInArrow(scatter, "a int, b int, total decimal(38,0)")
    totals = {(r.a, r.b): int(r.total) for r in parts.groupBy("a", "b").agg(F.sum("total").alias("total")).collect()}
    if not totals:
        return None
    width = max(a for a, _ in totals)
    n, sums = totals[width, width], [totals[d, width] for d in range(width)]
    covariance = np.zeros((width, width))
    for (a, b), total in totals.items():
        if b < width:
            covariance[a, b] = covariance[b, a] = (n * total - sums[a] * sums[b]) / n**2
    variances, components = np.linalg.eigh(covariance)
    variances, components = np.maximum(variances[::-1], 0), components[:, ::-1]
    return Whitening(n, np.array(sums, dtype=np.int64), components, variances, variances / (np.trace(covariance) or 1))


def whiten(whole: DataFrame, fitted: Whitening, components: int = 8) -> DataFrame:
    """vec_id, deviation and ``whitened``, the vector's place along the first components in standard deviations.

    deviation is the sum of (n * x - sum)² over all dimensions, exact.
    Components without spread have place 0.
    """
    spread = fitted.variances[:components] > NO_SPREAD * fitted.variances.max(initial=0)
    scales = np.divide(1, np.sqrt(fitted.variances[:components]), where=spread, out=np.zeros(len(spread)))
    axes = fitted.components[:, :components] * scales / fitted.n

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            centred = fitted.n * _rows(batch.column(1)) - fitted.sums if batch.num_rows else np.zeros((0, len(axes)), dtype=int)
            deviation = [Decimal(d) for d in (centred.astype(object) ** 2).sum(axis=1)]
            places = pa.array((centred.astype(float) @ axes).ravel())
            offsets = pa.array(np.arange(len(centred) + 1, dtype=np.int32) * axes.shape[1])
            columns = [batch.column(0), pa.array(deviation, pa.decimal128(38, 0)), pa.ListArray.from_arrays(offsets, places)]
            yield pa.RecordBatch.from_arrays(columns, ["vec_id", "deviation", "whitened"])

    key = whole.schema["vec_id"].dataType.simpleString()
    return whole.select("vec_id", "x").mapInArrow(project, f"vec_id {key}, deviation decimal(38,0), whitened array<double>")


def identity_error(whitened: DataFrame, fitted: Whitening, components: int = 8) -> float:
    """How far the covariance of the whitened vectors is from the identity, at most; components without spread aside."""
    found = [k for k, v in enumerate(fitted.variances[:components]) if v > NO_SPREAD * fitted.variances[0]]
    pairs = [(a, b) for a in found for b in found if a <= b]
    w = [F.get("whitened", k) for k in range(components)]
    covariances = whitened.agg(*[F.covar_pop(w[a], w[b]) for a, b in pairs]).first() if pairs else []
    return max((abs(c - (a == b)) for c, (a, b) in zip(covariances, pairs)), default=0.0)


def whitened_components(vectors: DataFrame, components: int = 8) -> DataFrame:
    """One row per sound vector and component: vec_id, component, n, deviation, whitened, explained and identity_error.

    Without a sound vector there are no rows.
    """
    spark = vectors.sparkSession
    whole = whole_vectors(vectors)
    fitted = fit(whole)
    folder = new_folder(spark, "whitened")
    columns = ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]
    if fitted is None:
        key = vectors.schema["vec_id"].dataType.simpleString()
        return spark.createDataFrame([], f"vec_id {key}, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double")
    whiten(whole, fitted, components).write.parquet(folder)
    stored = spark.read.parquet(folder)
    error = identity_error(stored, fitted, components)
    explained = F.array(*[F.lit(float(e)) for e in fitted.explained[:components]])
    return stored.select("vec_id", "deviation", F.posexplode("whitened").alias("k", "whitened")).select(
        "vec_id",
        (F.col("k") + 1).alias("component"),
        F.lit(fitted.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(explained, F.col("k")).alias("explained"),
        F.lit(error).alias("identity_error"),
    ).select(*columns)
