"""A maximum-margin sentiment classifier with a radial kernel, fitted by Spark.

The kernel of two texts is exp(-g * squared distance of their token counts).
Exact kernel machines compare every text with many others; here each text is
compared with a bounded number of training texts, the centres, which span a
space close to the kernel's own (Nystrom's method).  Linear support vector
machines in that space, fitted with distributed gradients, act as kernel
machines.  Tokens are hashed to a fixed number of cells, so neither the model
nor a task's memory grows with the vocabulary or the corpus.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postwatch.functions.text import clean_tokens
from postwatch.operators.sentiment import SENTIMENTS, label_name, label_value

CELLS = 1 << 14  # that tokens are hashed to
CENTRES = 1024  # training texts that others are compared with; all of them, if there are fewer
COST = 1.0  # of a text on the wrong side of the margin
ALWAYS = 1e30  # score of the only class there is
PASSES = 30  # over the training texts, at most


class KernelModel(NamedTuple):
    """``centres`` holds (centre, cell, n): how often a centre's text has the
    tokens of a cell.  A text's score for a sentiment is the sum of its
    kernels with all centres times ``weights`` (one row each), plus the
    sentiment's entry of ``intercepts``."""

    gamma: float
    centres: np.ndarray
    weights: np.ndarray
    intercepts: np.ndarray


def kernel_width(texts: DataFrame, text: str) -> float:
    """1 / (number of features x variance of all feature values) of token counts."""
    counts = HashingTF(inputCol="_tokens", outputCol="_counts").transform(texts.select(clean_tokens(text).alias("_tokens")))
    found = counts.select(Summarizer.metrics("count", "sum", "normL2", "numNonZeros").summary(F.col("_counts")).alias("s")).first().s
    rows, used = found["count"], max(1, np.count_nonzero(found.numNonZeros.toArray()))
    spread = (found.normL2.toArray() ** 2).sum() / rows - (found["sum"].toArray().sum() / rows) ** 2 / used
    return float(1 / spread) if spread > 0 else 1.0


def _cells(text: str) -> Column:
    """The cell of each token of a text; null counts as empty."""
    return F.transform(clean_tokens(F.coalesce(F.col(text), F.lit(""))), lambda t: F.pmod(F.xxhash64(t), F.lit(CELLS)).cast("int"))


def choose_centres(texts: DataFrame, text: str) -> np.ndarray:
    """(centre, cell, n) of up to ``CENTRES`` different texts, drawn by their hash."""
    drawn = texts.select(F.xxhash64(text).alias("centre"), _cells(text).alias("cells")).dropDuplicates(["centre"])
    counts = (drawn.orderBy("centre").limit(CENTRES).select("centre", F.explode("cells").alias("cell"))
              .groupBy("centre", "cell").agg(F.count(F.lit(1)).alias("n")).orderBy("centre", "cell").toPandas())
    counts["centre"] = counts["centre"].rank(method="dense").astype(int) - 1
    return counts.to_numpy(np.int64).reshape(-1, 3)


def _compare(gamma: float, centres: np.ndarray, weights: np.ndarray, intercepts: np.ndarray | None = None, packed: bool = False):
    """A column function from cells to kernels with all centres times
    ``weights``, ``packed`` as bytes of the weights' kind if asked; with ``intercepts``, to
    the number of the greatest entry."""
    cells = CELLS

    def compare(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        used, slot = np.unique(centres[:, 1], return_inverse=True)
        table = np.zeros((len(used) + 1, len(weights)), np.float32)  # the last row is for cells of no centre
        table[slot, centres[:, 0]] = centres[:, 2]
        slots = np.full(cells, len(used))
        slots[used] = np.arange(len(used))
        norms = (table.astype(float) ** 2).sum(axis=0)
        for batch in batches:
            out = []
            for at in range(0, len(batch), 1024):
                texts = batch.iloc[at : at + 1024]
                text = np.repeat(np.arange(len(texts)), texts.map(len).to_numpy(int))
                flat = np.concatenate([np.zeros(0, int), *texts]).astype(int)
                pair, n = np.unique(text * cells + flat, return_counts=True)
                text, cell = pair // cells, slots[pair % cells]
                shared = np.zeros((len(texts), len(weights)))
                for k in range(0, len(pair), 256):  # few enough for the processor's cache
                    some = text[k : k + 256]
                    first = np.flatnonzero(np.diff(some, prepend=-1))
                    shared[some[first]] += np.add.reduceat(table[cell[k : k + 256]] * n[k : k + 256, None].astype(np.float32), first)
                own = np.bincount(text, n.astype(float) ** 2, len(texts))
                found = np.exp(-gamma * (own[:, None] + norms - 2 * shared)).astype(weights.dtype) @ weights
                if intercepts is not None:
                    out += (found + intercepts).argmax(axis=1).tolist()
                else:
                    out += [x.tobytes() for x in found] if packed else list(found)
            yield pd.Series(out, dtype=object if intercepts is None else np.int32)

    return F.pandas_udf(compare, "int" if intercepts is not None else "binary" if packed else "array<double>")


def _span(gamma: float, centres: np.ndarray) -> np.ndarray:
    """Weights that turn kernels with the centres into coordinates whose inner
    products are the kernels again."""
    counts = np.zeros((centres[:, 0].max(initial=0) + 1, CELLS), np.float32)
    counts[centres[:, 0], centres[:, 1]] = centres[:, 2]
    norms = (counts.astype(float) ** 2).sum(axis=1)
    values, vectors = np.linalg.eigh(np.exp(-gamma * (norms[:, None] + norms - 2.0 * (counts @ counts.T))))
    kept = values > 1e-6 * values[-1]
    return vectors[:, kept] / np.sqrt(values[kept])


def _slopes(data: DataFrame, planes: np.ndarray) -> np.ndarray:
    """The summed hinge loss of all texts under ``planes`` (a column for each
    sentiment, its last entry the intercept), after its slope in each entry."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, total = planes[:-1].astype(np.float32), np.zeros(planes.size + 1)
        for batch in filter(len, batches):
            packed, classes = batch.column(0), batch.column(1).to_numpy()
            places = np.frombuffer(packed.buffers()[2], np.float32, len(batch) * len(weights), 4 * len(weights) * packed.offset).reshape(len(batch), -1)
            for at in range(0, len(batch), 1024):
                place = places[at : at + 1024]
                side = np.where(classes[at : at + 1024, None] == np.arange(planes.shape[1]), 1.0, -1.0)
                short = 1 - side * (place @ weights + planes[-1])
                pull = np.where(short > 0, -side, 0)
                total[:-1] += np.vstack([place.T @ pull.astype(np.float32), pull.sum(axis=0)]).ravel()
                total[-1] += short[short > 0].sum()
        yield pa.RecordBatch.from_pydict({"sums": pa.array([total], pa.list_(pa.float64()))})

    return data.mapInArrow(add, "sums array<double>").select(Summarizer.sum(array_to_vector("sums"))).first()[0].toArray()


def _descend(look: Callable[[np.ndarray], tuple[float, np.ndarray]], at: np.ndarray, passes: int = PASSES) -> np.ndarray:
    """Where a convex function is least, by limited-memory BFGS; ``look`` gives
    its value and slope at a point and is called ``passes`` times at most."""
    value, slope = look(at)
    moves, step = [], 1 / max(1e-9, np.linalg.norm(slope))
    for _ in range(passes - 1):
        way, shares = slope.copy(), []
        for move, bend in reversed(moves):
            shares.append(move @ way / (move @ bend))
            way -= shares[-1] * bend
        if moves:
            way *= moves[-1][0] @ moves[-1][1] / (moves[-1][1] @ moves[-1][1])
        for (move, bend), share in zip(moves, reversed(shares)):
            way += move * (share - bend @ way / (move @ bend))
        new = at - step * way
        lower, turned = look(new)
        if lower > value - 1e-4 * step * (slope @ way):
            step /= 4
            if step < 1e-4:
                break
            continue
        if (new - at) @ (turned - slope) > 0:
            moves = [*moves[-9:], (new - at, turned - slope)]
        done = value - lower <= 1e-4 * abs(value)
        at, value, slope, step = new, lower, turned, 1.0
        if done:
            break
    return at


def fit_kernel(rows: DataFrame, text: str = "clean_text", label: str = "sentiment", cost: float = COST) -> KernelModel:
    """Fit on every given row: each sentiment against the other two.

    Labels count as for the linear classifier.  A sentiment without rows is
    never predicted; without any rows, every text is negative.  Each text's
    place in the kernel's space is worked out once and kept, 4 KB at most, and
    every pass over them serves all sentiments.
    """
    classes = (label_value(label) + 1).cast("int").alias("class")
    sizes = {r["class"]: r["count"] for r in rows.groupBy(classes).count().collect()}
    gamma, centres, n = kernel_width(rows, text) if sizes else 1.0, choose_centres(rows, text), sum(sizes.values())
    span = _span(gamma, centres)
    planes = np.zeros((span.shape[1] + 1, len(SENTIMENTS)))
    if len(sizes) > 1:
        data = rows.select(_compare(gamma, centres, span.astype(np.float32), packed=True)(_cells(text)).alias("place"), classes).persist()

        # texts spread unequally along the directions of the space; in units of
        # that spread, far fewer passes are needed
        units = np.append(np.linalg.norm(span, axis=0) * np.sqrt(len(span)), 1.0)[:, None]

        def look(flat: np.ndarray) -> tuple[float, np.ndarray]:
            inner = flat.reshape(planes.shape) * units
            found = _slopes(data, inner) / n
            inner[-1] = 0  # intercepts are free
            slope = found[:-1].reshape(inner.shape) + inner / (cost * n)
            return found[-1] + (inner**2).sum() / (2 * cost * n), (slope * units).ravel()

        try:
            planes = _descend(look, planes.ravel()).reshape(planes.shape) * units
        finally:
            data.unpersist()
    for k in range(len(SENTIMENTS)):
        if not 0 < sizes.get(k, 0) < n:
            planes[:, k] = 0
            planes[-1, k] = ALWAYS if sizes.get(k) else -ALWAYS
    return KernelModel(gamma, centres, span @ planes[:-1], planes[-1])


def predict_kernel(model: KernelModel, df: DataFrame, text: str = "text", out: str = "sentiment") -> DataFrame:
    """``df`` with ``out``: the predicted sentiment of ``text`` (null as '')."""
    return df.withColumn(out, label_name(_compare(*model)(_cells(text))))


def save_kernel(model: KernelModel, spark: SparkSession, path: str) -> None:
    """Store the model as one row of a new table at ``path``."""
    row = (model.gamma, *(x.tolist() for x in model[1:]))
    spark.createDataFrame([row], "gamma double, centres array<array<bigint>>, weights array<array<double>>, intercepts array<double>").write.parquet(path)


def load_kernel(spark: SparkSession, path: str) -> KernelModel:
    row = spark.read.parquet(path).first()
    return KernelModel(row.gamma, np.array(row.centres, np.int64).reshape(-1, 3), np.array(row.weights), np.array(row.intercepts))
