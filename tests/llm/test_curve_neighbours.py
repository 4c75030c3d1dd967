"""Neighbours found along curves against a full comparison."""

import numpy as np
from pyspark.sql import functions as F

from postwatch.llm.curve_neighbours import hilbert, nearest

SCHEMA = "vec_id long, embedding array<float>, score string"


def full(rows, ids, k=5):
    vectors = np.array([rows[i] for i in ids], np.float64)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    out = {}
    for q, i in enumerate(ids):
        if i % 50 == 0:
            near = sorted((-float(s), j) for s, j in zip(vectors @ vectors[q], ids) if j != i)
            out[i] = [j for _, j in near[:k]]
    return out


def test_curve_visits_neighbouring_cells():
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3), -1).reshape(-1, 3)
    place = hilbert(cells, 3)
    assert sorted(place) == list(range(512))
    assert (np.abs(np.diff(cells[np.argsort(place)], axis=0)).sum(axis=1) == 1).all()


def test_recall(spark):
    random = np.random.default_rng(3)
    rows = {i: x for i, x in enumerate(random.normal(size=(4000, 32)).astype(np.float32).tolist())}
    rows |= {5000 + i: (np.ones(32) + 1e-3 * random.normal(size=32)).astype(np.float32).tolist() for i in range(1500)}  # one dense group
    table = spark.createDataFrame([(i, x, None) for i, x in rows.items()], SCHEMA)
    got = nearest(table, F.col("vec_id") % 50 == 0).collect()
    want = full(rows, sorted(rows))
    hits = sum(r.vec_id in want[r.query_id] for r in got)
    assert len(got) == 5 * len(want) and hits >= 0.9 * len(got)


def test_odd_vectors_take_no_part(spark):
    inf, nan = float("inf"), float("nan")
    rows = [(0, [1.0, 0.0], None), (1, [2.0, 0.0], None), (2, [1.0, 0.0], None), (3, [0.0, 1.0], None), (4, [0.0, 0.0], None), (5, None, None),
            (6, [1.0, None], None), (7, [inf, 1.0], None), (8, [nan, 1.0], None), (50, [0.0, 0.0], None), (1, [2.0, 0.0], None), (9, [1e-30, 1e-30], None)]
    got = nearest(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 50 == 0).orderBy("rank").collect()
    assert [(r.query_id, r["rank"], r.vec_id) for r in got] == [(0, 1, 1), (0, 2, 2), (0, 3, 9), (0, 4, 3)]
    assert [round(r.score, 9) for r in got] == [1, 1, round(0.5**0.5, 9), 0]
    assert nearest(spark.createDataFrame([], SCHEMA), F.col("vec_id") % 50 == 0).collect() == []


def test_ties_of_many_copies_go_to_smaller_ids(spark):
    random = np.random.default_rng(5)
    common = random.normal(size=32).astype(np.float32).tolist()
    rows = [(i, common if i % 2 == 0 else random.normal(size=32).astype(np.float32).tolist(), None) for i in range(6000)]
    got = nearest(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 50 == 0).orderBy("query_id", "rank").collect()
    for query in range(0, 6000, 50):
        near = [r.vec_id for r in got if r.query_id == query]
        assert near == [i for i in range(0, 14, 2) if i != query][:5]
