"""Nearest neighbours by cosine along several space-filling curves.

Each curve takes a few random directions of the vectors, shifts them by a
random offset and orders the rows by their place on a Hilbert curve through
that space; rows near each other in space tend to be near on some curve.
Every curve is cut into slices of equal size by a distributed sort.  A query
is compared with its own slice and the next one on either side, and the best
of all curves are merged.  All scores are exact cosines of the original
vectors; only which rows are compared is a matter of the curves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postwatch.llm.storage import kept, stored, table
from postwatch.operators.common import ordered_index

CURVES = 16
DIRECTIONS = 4  # dimensions of the space that a curve fills
CURVE_BITS = 15  # cells along each of them, as a power of two
SLICES = 32  # parts of a curve; three of them are searched
SLICE_ROWS = 64  # least rows of a slice
PART_ROWS = 1 << 16  # rows of a slice that one task compares with its queries
DECIMALS = 12  # of a score; equal vectors tie although products differ in the last bits


def hilbert(cells: np.ndarray, bits: int) -> np.ndarray:
    """Place on the Hilbert curve of each row of cell numbers."""
    x = cells.astype(np.int64).T.copy()
    for bit in range(bits - 1, 0, -1):  # undo the turns of each level, coarse to fine
        low = (1 << bit) - 1
        for i in range(len(x)):
            upper = (x[i] >> bit & 1).astype(bool)
            swap = np.where(upper, 0, (x[0] ^ x[i]) & low)
            x[0] ^= np.where(upper, low, swap)
            x[i] ^= swap
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    flip = np.zeros(x.shape[1], np.int64)
    for bit in range(bits - 1, 0, -1):
        flip ^= np.where(x[-1] >> bit & 1, (1 << bit) - 1, 0)
    x ^= flip
    place = np.zeros(x.shape[1], np.int64)
    for bit in range(bits - 1, -1, -1):
        for row in x:
            place = place << 1 | row >> bit & 1
    return place


def curve_places(vectors: np.ndarray, seed: int = 7) -> np.ndarray:
    """Each unit vector's place on every curve."""
    random, width = np.random.default_rng(seed), vectors.shape[1]
    directions = [np.linalg.qr(random.normal(size=(width, width)))[0] for _ in range(-(-CURVES * DIRECTIONS // width))]
    directions = np.concatenate(directions, 1)[:, : CURVES * DIRECTIONS]
    along = vectors @ directions * np.sqrt(width) / 3.5  # nearly all lie between -1 and 1
    shift = random.random(along.shape[1]) * 0.2
    cells = np.clip(((along + 1) * 0.4 + shift) * (1 << CURVE_BITS), 0, (1 << CURVE_BITS) - 1)
    return np.stack([hilbert(cells[:, k : k + DIRECTIONS], CURVE_BITS) for k in range(0, cells.shape[1], DIRECTIONS)], 1)


def usable(vectors: DataFrame) -> DataFrame:
    """(vec_id, embedding) of rows that have a direction: no null, zero or
    non-finite component lists, and as many components as most rows have."""
    rows = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding")).where(
        "embedding is not null and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
        " and exists(embedding, x -> x <> 0)")
    common = rows.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").limit(1).select("n")
    return rows.join(F.broadcast(common), F.size("embedding") == F.col("n"), "left_semi")


def _unit(embedding: pd.Series) -> np.ndarray:
    x = np.stack(embedding.to_numpy())
    x = x / np.abs(x).max(axis=1, keepdims=True)  # no overflow in the squares
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _place(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for batch in batches:
        yield pd.Series(list(curve_places(_unit(batch)))) if len(batch) else pd.Series([], dtype=object)


def _slices(places: DataFrame, n: int, n_slices: int) -> DataFrame:
    """Add ``slice``: the part of its curve that each of ``n`` rows lies in.

    All curves are sorted at once, range by range; rows in one place follow
    each other in an order that differs from curve to curve.
    """
    order = [F.col("curve"), F.col("place"), F.xxhash64("vec_id", "curve"), F.col("vec_id")]
    return (ordered_index(places, order, "at", 0, "long")
            .withColumn("slice", F.floor(F.col("at") % n * n_slices / n).cast("int")).drop("at", "place"))


def _first_copies(rows: DataFrame, most: int) -> DataFrame:
    """(vec_id, stands): the ``most`` smallest ids of each distinct vector.

    Copies tie, and ties go to smaller ids, so no other copy can be among
    the nearest; however many there are, they fill no slice.
    """
    same = Window.partitionBy("one", "two").orderBy("vec_id")
    marks = rows.select("vec_id", F.xxhash64("embedding").alias("one"), F.xxhash64(F.lit(1), "embedding").alias("two"))
    return (marks.withColumn("nth", F.row_number().over(same)).where(F.col("nth") <= most)
            .select("vec_id", F.lit(True).alias("stands")))


def nearest(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` nearest found of each query.

    Queries are the rows for which ``is_query`` holds, candidates all rows
    but the query's own id.  Ties go to the smaller id.  Vectors that are
    null or zero, or hold null or non-finite components, take no part;
    repeated ids count once; fewer candidates than ``k`` are all returned.
    """
    rows = stored(usable(vectors).dropDuplicates(["vec_id"]), "vectors")
    place = F.pandas_udf(_place, "array<bigint>")("embedding")
    placed = stored(rows.select("vec_id", F.coalesce(is_query, F.lit(False)).alias("asks"), place.alias("places"))
                    .join(_first_copies(rows, k + 1), "vec_id", "left").where("asks or stands"), "places")
    n = placed.count()
    n_slices = int(max(1, min(SLICES, n // SLICE_ROWS)))
    parts = -(-n // (n_slices * PART_ROWS)) or 1
    sliced = kept(_slices(placed.select("vec_id", "asks", "stands", F.posexplode("places").alias("curve", "place")), max(n, 1), n_slices))
    part = F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(parts)).cast("int")
    stands = sliced.where("stands").select("vec_id", "curve", "slice", part.alias("part"), F.lit(False).alias("asks"))
    around = F.sequence(F.greatest(F.col("slice") - 1, F.lit(0)), F.least(F.col("slice") + 1, F.lit(n_slices - 1)))
    asks = (sliced.where("asks").select("vec_id", "curve", F.explode(around).alias("slice"))
            .select("*", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"), F.lit(True).alias("asks")))

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        asking = group["asks"].to_numpy()
        ids, unit = group["vec_id"].to_numpy(), _unit(group["embedding"])
        query, found = np.flatnonzero(asking), np.flatnonzero(~asking)
        found = found[np.argsort(ids[found])]
        out = []
        for at in range(0, len(query) if len(found) else 0, 256):
            some = query[at : at + 256]
            score = np.round(unit[some] @ unit[found].T, DECIMALS)
            score[ids[some][:, None] == ids[found][None, :]] = -np.inf
            best = np.argsort(-score, axis=1, kind="stable")[:, :k]
            out.append(pd.DataFrame({"query_id": np.repeat(ids[some], best.shape[1]), "vec_id": ids[found][best].ravel(),
                                     "score": np.take_along_axis(score, best, 1).ravel()}))
        none = pd.DataFrame({"query_id": np.zeros(0, np.int64), "vec_id": np.zeros(0, np.int64), "score": np.zeros(0)})
        found = pd.concat([none, *out])
        return found[found["score"] > -np.inf]

    hits = (stands.union(asks).join(rows, "vec_id").groupBy("curve", "slice", "part")
            .applyInPandas(compare, "query_id bigint, vec_id bigint, score double"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (hits.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one."""
    return nearest(table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)
