"""Whitened embeddings: uncorrelated components of unit variance.

Entries are rounded down to steps of 1/64, so sums and products over any
number of vectors are exact whole numbers.  Spark adds them up in two scans,
first the sums, then the products of entries less the rounded mean.  The
covariance matrix has the size of one vector squared; its leading eigenpairs
come from :mod:`postwatch.llm.spectrum`, and a third scan projects all
vectors on them.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postwatch.llm.spectrum import leading
from postwatch.llm.storage import table

STEPS = 64  # per unit
SHIFT = 1_000_000  # keeps rounded entries positive
LARGEST = 2.0**40  # entries from here on count as not finite

_SUMS = "at int, total decimal(38,0)"
_WHITE = "struct<deviation:bigint,whitened:array<double>>"


class Whitening(NamedTuple):
    """Number and sums of the fitted vectors (in steps), eigenvalues and
    eigenvectors, each value's share of the total variance, and the largest
    difference between the whitened vectors' covariance and the identity."""

    n: int
    sums: list[int]
    values: np.ndarray
    vectors: np.ndarray
    explained: np.ndarray
    identity_error: float


def usable(vector: str) -> Column:
    """Whether a vector has entries and all are finite."""
    value = F.col(vector)
    return F.coalesce((F.size(value) > 0) & F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < LARGEST)), F.lit(False))


def _steps(column: pa.Array) -> np.ndarray:
    entries = pc.list_flatten(column).to_numpy(zero_copy_only=False).astype(np.float64)
    return np.floor(STEPS * entries).astype(np.int64).reshape(len(column), -1) + SHIFT


def _totals(rows: DataFrame, center: list[int] | None) -> list[int]:
    """Sums over all vectors of x - center and of its products, or of x alone."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            if batch.num_rows:
                x = _steps(batch["vector"])
                if center is None:
                    total = total + x.sum(axis=0).astype(object)
                    continue
                x = x - np.array(center)
                fits = float(np.abs(x).max()) ** 2 * len(x) < 2**53
                products = (x.T.astype(float) @ x).astype(np.int64) if fits else x.T.astype(object) @ x.astype(object)
                total = total + np.concatenate((x.sum(axis=0).astype(object), products.ravel().astype(object)))
        if isinstance(total, np.ndarray):
            yield pa.record_batch([pa.array(np.arange(len(total), dtype=np.int32)), pa.array(total.tolist(), pa.decimal128(38, 0))], names=["at", "total"])

    sums = rows.mapInArrow(add, _SUMS).groupBy("at").agg(F.sum("total").cast("string").alias("total"))
    return [int(r["total"]) for r in sorted(sums.collect(), key=lambda r: r["at"])]


def fit(rows: DataFrame, n: int, components: int) -> Whitening:
    """Whitening of the ``n`` vectors in ``rows`` (a column ``vector``, one length)."""
    sums = _totals(rows, None)
    center, size = [round(Fraction(s, n)) for s in sums], len(sums)
    moments = _totals(rows, center)
    first, second = moments[:size], moments[size:]
    exact = [[(n * second[i * size + k] - first[i] * first[k]) / (n * n) for k in range(size)] for i in range(size)]
    covariance = np.array(exact, float)
    values, vectors = leading(covariance, components)
    scaled = vectors / np.sqrt(values)
    error = np.abs(scaled.T @ covariance @ scaled - np.eye(len(values))).max(initial=0.0)
    return Whitening(n, sums, values, vectors, values / max(np.trace(covariance), np.finfo(float).tiny), float(error))


def _projected(model: Whitening):
    n, sums, scaled = model.n, model.sums, model.vectors / np.sqrt(model.values)
    center = np.array([s // n for s in sums], np.int64)
    rest = np.array([s % n for s in sums], np.int64)  # sums = n * center + rest

    def project(column: pa.Array) -> pa.Array:
        steps = _steps(column) - center
        white = (steps - rest / n) @ scaled
        far = (np.abs(steps).max(initial=0) + 1.0) * n
        if far * far * len(sums) < 2**63:
            deviation = ((n * steps - rest) ** 2).sum(axis=1).tolist()
        else:
            exact = ((n * steps.astype(object) - rest) ** 2).sum(axis=1)
            deviation = [int(x) if x < 2**63 else None for x in exact]
        lists = pa.ListArray.from_arrays(np.arange(len(white) + 1, dtype=np.int32) * white.shape[1], pa.array(white.ravel()))
        return pa.StructArray.from_arrays([pa.array(deviation, pa.int64()), lists], ["deviation", "whitened"])

    return F.arrow_udf(project, _WHITE)


def whiten(rows: DataFrame, key: str = "vec_id", vector: str = "embedding", components: int = 32) -> tuple[DataFrame, Whitening | None]:
    """(key, deviation, whitened) for every usable vector, and the fitted model.

    ``whitened`` holds up to ``components`` numbers by falling eigenvalue,
    fewer where the vectors span fewer dimensions.  ``deviation`` is the sum
    over dimensions of (n x - sums)², null beyond 64 bits.  Vectors that are
    null, empty or hold a null or non-finite entry are left out, and so are
    vectors of another length than most (ties: the longer).  Repeated rows
    count as often as they occur.  Without vectors the model is None.
    """
    kept = rows.where(usable(vector)).select(key, F.col(vector).cast("array<double>").alias("vector"))
    lengths = kept.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    if lengths is None:
        return kept.select(key, F.lit(None).cast("bigint").alias("deviation"), F.lit(None).cast("array<double>").alias("whitened")), None
    kept = kept.where(F.size("vector") == lengths["length"])
    model = fit(kept.select("vector"), lengths["count"], components)
    return kept.select(key, _projected(model)("vector").alias("out")).select(key, "out.*"), model


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding's first 32 whitened components, one row each."""
    rows, model = whiten(table(spark, folder, "embeddings"))
    n, explained, error = (model.n, model.explained.tolist(), model.identity_error) if model else (0, [], 0.0)
    share = F.element_at(F.array(*map(F.lit, explained)).cast("array<double>"), F.col("component"))
    return (rows.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
            .withColumn("component", F.col("at") + 1)
            .select("vec_id", "component", F.lit(n).cast("long").alias("n"), "deviation", "whitened",
                    share.alias("explained"), F.lit(error).alias("identity_error")))
