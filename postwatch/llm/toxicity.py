"""Toxicity of documents by a chain of linear classifiers.

The categories are judged one after another.  Each classifier reads the
words of a text and the probabilities of the categories before it.  While
training, these probabilities come from models that have not seen the text
(out-of-fold), so later models learn how far to trust earlier ones.

Features are whether a word, or a word's beginning, occurs anywhere in the
text; beginnings let the model know inflected forms that it has not seen.
Words that are not clearly more frequent on one side have no weight, which
keeps long harmless texts from adding up to a verdict.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postwatch.llm.storage import table
from postwatch.llm.text_batches import BY_PUNCTUATION, fingerprints, slices, words

TRAINING_ROWS = 8000  # labelled documents that the models are fitted on
FOLDS = 3
BUCKET_BITS = 18
BEGINNINGS = (5, 7)  # bytes of a word's beginning
CLEAR = 2.0  # least standard deviations between a feature's two rates
RIDGE = 1e-4

# Judged in this order: (name, label column, value that means yes).
CATEGORIES = (("poor", "quality", 0), ("toxic", "toxic", 1))


def features(column: pa.Array, known: np.ndarray | None = None) -> list[np.ndarray]:
    """The distinct features of each text, or those that ``known`` marks."""
    w = words(column, BY_PUNCTUATION)
    data = np.frombuffer(w.data.translate(BY_PUNCTUATION), np.uint8)
    marks = [w.mark, *(fingerprints(data, w.start, np.minimum(w.end, w.start + n)) + np.uint64(n) for n in BEGINNINGS)]
    number = (np.stack(marks, 1) >> np.uint64(64 - BUCKET_BITS)).astype(np.int32)
    if known is None:
        return [np.unique(number[a:b]) for a, b in zip(w.first[:-1], w.first[1:])]
    row, col = np.nonzero(known[number])
    text = np.searchsorted(w.first, row, side="right") - 1
    pair = np.unique(text * (1 << BUCKET_BITS) + number[row, col])
    edges = np.searchsorted(pair, np.arange(len(column) + 1) << BUCKET_BITS)
    return [pair[a:b] & ((1 << BUCKET_BITS) - 1) for a, b in zip(edges[:-1], edges[1:])]


class Link(NamedTuple):
    """One classifier: weights by feature and by earlier category, and the
    probability from which the answer is yes."""

    name: str
    weight: np.ndarray
    earlier: np.ndarray
    bias: float
    border: float


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _scores(rows: list[np.ndarray], weight: np.ndarray) -> np.ndarray:
    total = np.concatenate(([0.0], np.cumsum(weight[np.concatenate([*rows, np.zeros(0, np.int32)]).astype(np.int64)])))
    edge = np.cumsum([0, *map(len, rows)])
    return total[edge[1:]] - total[edge[:-1]]


def _fit(rows: list[np.ndarray], before: np.ndarray, yes: np.ndarray, steps: int = 200) -> tuple[np.ndarray, np.ndarray, float]:
    """Logistic regression on features scaled by their log-odds."""
    size, n = 1 << BUCKET_BITS, len(rows)
    col = np.concatenate(rows).astype(np.int64)
    row = np.repeat(np.arange(n), [len(x) for x in rows])
    there = np.bincount(col, yes[row], size) + 0.5
    absent = np.bincount(col, 1 - yes[row], size) + 0.5
    odds = np.log(there / (yes.sum() + 1)) - np.log(absent / ((1 - yes).sum() + 1))
    scale = np.where((np.abs(odds) * np.sqrt(there * absent / (there + absent)) > CLEAR) & (there + absent >= 4), odds, 0)
    row, col = row[scale[col] != 0], col[scale[col] != 0]
    used, col = np.unique(col, return_inverse=True)
    value = scale[used][col]
    dense = np.concatenate((before, np.ones((n, 1))), 1)
    w, mean = np.zeros(len(used)), np.full(len(used), 1e-12)
    d, rate = np.zeros(dense.shape[1]), yes.mean()
    d[-1] = np.log((rate + 1e-6) / (1 - rate + 1e-6))
    for step in range(steps):
        error = _sigmoid(np.bincount(row, value * w[col], n) + dense @ d) - yes
        slope = np.bincount(col, value * error[row], len(used)) / n + RIDGE * w
        mean = 0.9 * mean + 0.1 * slope**2
        w -= (0.05 if step < steps * 2 // 3 else 0.01) * slope / np.sqrt(mean + 1e-12)
        d -= 0.3 * (dense.T @ error / n + RIDGE * d * (np.arange(len(d)) < len(d) - 1))
    weight = np.zeros(size, np.float32)
    weight[used] = w * scale[used]
    return weight, d[:-1], float(d[-1])


def _border(p: np.ndarray, yes: np.ndarray) -> float:
    """The probability that separates best: highest F1 on unseen rows."""
    order = np.argsort(-p)
    hit = np.cumsum(yes[order])
    at = int(np.argmax(2 * hit / (np.arange(1, len(p) + 1) + yes.sum())))
    return float((p[order[at]] + p[order[min(at + 1, len(p) - 1)]]) / 2)


def train_chain(docs: DataFrame, labels: DataFrame, categories=CATEGORIES, most: int = TRAINING_ROWS) -> list[Link]:
    """Fit one classifier per category on at most ``most`` labelled texts.

    ``labels`` holds doc_id and the label columns.  The rows used are those
    with the least hash of their id, so reruns agree; they are few enough to
    be sent to the documents, which stay where they are.  A row counts
    for the categories whose label is not null; a category with fewer than
    ``FOLDS`` examples on either side is never answered with yes.
    """
    found = F.arrow_udf(_training_features, "array<int>")("text")
    chosen = (labels.select("doc_id", *(c for _, c, _ in categories)).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most))
    sample = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
              .select("doc_id", found.alias("f"), *(F.col(c) for _, c, _ in categories)).toArrow().sort_by("doc_id"))
    rows = [np.asarray(x.values) for x in sample["f"]]
    before = np.zeros((len(rows), 0))
    chain = []
    for name, label, positive in categories:
        given = np.array([x is not None for x in sample[label].to_pylist()], bool)
        yes = np.array([x == positive for x in sample[label].to_pylist()], float)
        if min(yes[given].sum(), (1 - yes[given]).sum()) < FOLDS:
            chain.append(Link(name, np.zeros(1 << BUCKET_BITS, np.float32), np.zeros(before.shape[1]), -30.0, 1.0))
            before = np.concatenate((before, np.zeros((len(rows), 1))), 1)
            continue
        fold, unseen = np.arange(len(rows)) % FOLDS, np.zeros(len(rows))
        for k in range(FOLDS):
            train, rest = np.flatnonzero(given & (fold != k)), np.flatnonzero(fold == k)
            weight, earlier, bias = _fit([rows[i] for i in train], before[train], yes[train])
            unseen[rest] = _sigmoid(_scores([rows[i] for i in rest], weight) + before[rest] @ earlier + bias)
        weight, earlier, bias = _fit([rows[i] for i in np.flatnonzero(given)], before[given], yes[given])
        chain.append(Link(name, weight, earlier, bias, _border(unseen[given], yes[given])))
        before = np.concatenate((before, unseen[:, None]), 1)
    return chain


def _training_features(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for column in columns:
        yield pa.array([x for part in slices(column) for x in features(part)], pa.list_(pa.int32()))


def toxicity(chain: list[Link], text: str = "text"):
    """Column struct<category: struct<p, yes>, ...> for each text.

    Null and empty texts have no features and get each category's base rate.
    """
    known = np.zeros(1 << BUCKET_BITS, bool)
    for link in chain:
        known |= link.weight != 0
    kind = ",".join(f"{link.name}:struct<p:double,yes:boolean>" for link in chain)

    def judge(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            rows = [x for part in slices(column) for x in features(part, known)]
            before, out = np.zeros((len(rows), 0)), []
            for link in chain:
                p = _sigmoid(_scores(rows, link.weight) + before @ link.earlier + link.bias)
                before = np.concatenate((before, p[:, None]), 1)
                out.append(pa.StructArray.from_arrays([pa.array(p), pa.array(p >= link.border)], ["p", "yes"]))
            yield pa.StructArray.from_arrays(out, [link.name for link in chain])

    return F.arrow_udf(judge, f"struct<{kind}>").asNondeterministic()(text)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's probability of each category, and whether it is toxic."""
    docs = table(spark, folder, "documents")
    chain = train_chain(docs, table(spark, folder, "labels"))
    return (docs.select("doc_id", toxicity(chain).alias("t"))
            .select("doc_id", F.col("t.poor.p").alias("poor"), F.col("t.toxic.p").alias("toxicity"), F.col("t.toxic.yes").alias("toxic")))
