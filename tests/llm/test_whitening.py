"""Whitened vectors against exact numbers and numpy's decomposition."""

import numpy as np

from postwatch.llm.whitening import whiten

SCHEMA = "vec_id bigint, embedding array<float>, at int"


def test_whole_table_is_white_and_odd_vectors_stay_out(spark):
    random = np.random.default_rng(4)
    vectors = (random.standard_normal((90, 5)) * [9, 4, 2, 1, 0.5] + 3).astype(np.float32)
    vectors[10:20] = vectors[10]
    rows = [(i, v.tolist(), i) for i, v in enumerate(vectors)]
    odd = [(90, None, 0), (91, [1.0, None, 0.0, 0.0, 0.0], 0), (92, [float("nan")] * 5, 0), (93, [], 0),
           (94, [float("inf"), 0.0, 0.0, 0.0, 0.0], 0), (95, [1.0, 2.0], 0)]
    found, model = whiten(spark.createDataFrame(rows + odd, SCHEMA).repartition(3), components=4)
    found = {r["vec_id"]: r for r in found.collect()}
    assert sorted(found) == list(range(90)) and model.n == 90

    x = np.floor(64 * vectors.astype(float)).astype(int) + 1_000_000
    assert all(found[i]["deviation"] == ((90 * x[i] - x.sum(axis=0)) ** 2).sum() for i in found)
    white = np.array([found[i]["whitened"] for i in range(90)])
    assert np.abs(np.cov(white.T, bias=True) - np.eye(4)).max() < 1e-9 and model.identity_error < 1e-9
    values = np.linalg.eigvalsh(np.cov((x - 1_000_000).T, bias=True))[::-1]
    assert np.allclose(model.explained, values[:4] / values.sum())


def test_constant_dimensions_give_no_component(spark):
    found, model = whiten(spark.createDataFrame([(i, [float(i), 1.0, 1.0], 0) for i in range(5)], SCHEMA))
    assert all(len(r["whitened"]) == 1 for r in found.collect()) and len(model.values) == 1


def test_no_vectors(spark):
    found, model = whiten(spark.createDataFrame([(1, None, 0)], SCHEMA))
    assert found.collect() == [] and model is None
    one, model = whiten(spark.createDataFrame([(1, [2.0, 3.0], 0)], SCHEMA))
    assert one.collect()[0]["whitened"] == [] and model.identity_error == 0
