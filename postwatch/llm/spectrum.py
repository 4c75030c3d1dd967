"""Leading eigenpairs of a symmetric matrix by spectrum slicing.

The pivots of an LDLᵀ factorisation of ``matrix - shift`` have the signs of
its eigenvalues, so one factorisation counts the eigenvalues above a shift.
Bisection on these counts isolates each leading eigenvalue, Rayleigh quotient
iteration then converges cubically inside its interval, and two more counts
certify that the pair found carries the right number.
"""

from __future__ import annotations

import numpy as np


_PIVOT_SHARE = (1 + 17**0.5) / 8  # bounds the growth of entries left


def count_above(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues lie above ``shift``.

    Where no diagonal entry is large enough, two rows go together; such a
    block always has one positive and one negative eigenvalue.
    """
    rest, above = matrix - shift * np.eye(len(matrix)), 0
    while len(rest):
        size, diagonal = np.abs(rest), np.abs(np.diag(rest))
        i, k = np.unravel_index(np.argmax(size), size.shape)
        if not size[i, k]:
            break
        if diagonal.max() >= _PIVOT_SHARE * size[i, k]:
            out = [int(np.argmax(diagonal))]
            above += rest[out[0], out[0]] > 0
        else:
            out = [i, k]
            above += 1
        columns = rest[:, out]
        rest = rest - columns @ np.linalg.solve(rest[np.ix_(out, out)], columns.T)
        rest = np.delete(np.delete(rest, out, 0), out, 1)
    return int(above)


def _apart(vector: np.ndarray, found: np.ndarray) -> np.ndarray:
    """The unit vector along the part of ``vector`` that ``found`` doesn't span."""
    for _ in range(2):
        vector = vector - found @ (found.T @ vector)
    return vector / np.linalg.norm(vector)


def _iterated(matrix: np.ndarray, vector: np.ndarray, low: float, high: float, found: np.ndarray, fine: float) -> tuple[float, np.ndarray] | None:
    """An eigenpair with its value in [low, high], or None if iteration leaves it."""
    value, one, best = (low + high) / 2, np.eye(len(matrix)), (16 * fine, None)
    for _ in range(12):
        try:
            vector = np.linalg.solve(matrix - value * one, vector)
        except np.linalg.LinAlgError:
            vector = np.linalg.solve(matrix - (value + fine) * one, vector)
        vector = _apart(vector, found)
        value = float(vector @ matrix @ vector)
        if not low - fine <= value <= high + fine:
            return None
        error = np.linalg.norm(matrix @ vector - value * vector)
        best = min(best, (error, (value, vector)), key=lambda x: x[0])
        if error <= fine:
            break
    return best[1]


def leading(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest positive eigenvalues, falling, and their unit
    vectors as columns; fewer if fewer are positive beyond rounding."""
    size = len(matrix)
    reach = float(np.abs(matrix).sum(axis=1).max()) if size else 0.0
    fine = 16 * np.finfo(float).eps * reach
    values, found, start = [], np.zeros((size, 0)), np.random.default_rng(7).standard_normal(size)
    counts = {0.0: size, reach * 1.01: 0}
    floor = size * fine

    def above(shift: float) -> int:
        return counts.setdefault(shift, count_above(matrix, shift))

    for number in range(1, min(count, above(floor) if reach else 0) + 1):
        while True:
            low = max(s for s, n in counts.items() if n >= number)
            high = min(s for s, n in counts.items() if n < number)
            if counts[low] == number == counts[high] + 1 or high - low <= 4 * fine:
                pair = _iterated(matrix, _apart(start, found), low, high, found, fine)
                if pair or high - low <= fine:
                    break
            above((low + high) / 2)
        if not pair or not above(pair[0] + 4 * fine) < number <= above(pair[0] - 4 * fine):
            raise ArithmeticError(f"eigenvalue {number} could not be certified")
        values.append(pair[0])
        found = np.column_stack((found, pair[1]))
    return np.array(values), found
