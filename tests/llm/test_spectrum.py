"""Leading eigenpairs against a full decomposition, close and equal values included."""

import numpy as np
import pytest

from postwatch.llm.spectrum import count_above, leading


def symmetric(values, seed):
    q, _ = np.linalg.qr(np.random.default_rng(seed).standard_normal((len(values), len(values))))
    matrix = (q * values) @ q.T
    return (matrix + matrix.T) / 2


@pytest.mark.parametrize("values", [
    [5.0], [3.0, 2.0, 1.0], np.geomspace(1e6, 1e-3, 40), [7.0] * 22 + [1.0] * 22, [4.0, 4.0 - 1e-9, 1.0, 0.0, 0.0],
])
def test_pairs_are_numbered_and_orthogonal(values):
    values = np.array(values)
    matrix = symmetric(values, len(values))
    found, vectors = leading(matrix, 32)
    assert len(found) == min(32, (values > 0).sum())
    assert np.allclose(found, values[: len(found)], atol=1e-12 * values[0])
    assert np.abs(vectors.T @ vectors - np.eye(len(found))).max() < 1e-12
    assert np.abs(matrix @ vectors - vectors * found).max() < 1e-12 * values[0]


def test_counts_need_no_diagonal():
    assert count_above(np.array([[0.0, 1.0], [1.0, 0.0]]), 0.0) == 1
    assert count_above(np.zeros((3, 3)), 1.0) == 0


def test_nothing_varies():
    assert len(leading(np.zeros((4, 4)), 3)[0]) == 0
