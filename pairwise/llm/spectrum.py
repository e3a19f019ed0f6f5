"""Leading eigenvalues of a symmetric matrix by spectrum slicing.

By Sylvester's law the LDLt factors of a shifted matrix have as many positive
pivots as the matrix has eigenvalues above the shift. Bisection on that count
isolates each eigenvalue between two shifts, and Rayleigh quotient iteration
then converges cubically to it. A result is taken only if it lies between its
two shifts, so the counts certify its number.
"""

from __future__ import annotations

import numpy as np

#: Shifts closer together than this share of the largest eigenvalue are not told apart.
_CLOSEST = 1e-11
#: A diagonal element of at least this share of the largest element serves as pivot.
_DIAGONAL_SHARE = 0.64
#: Components below this share of the largest eigenvalue are rounding noise.
_NOISE = 1e-10


def count_above(matrix: np.ndarray, shift: float) -> int:
    """Number of eigenvalues above ``shift``: the positive pivots of LDLt.

    The largest diagonal element is taken as pivot, or a block of two rows where
    an element beside the diagonal is much larger; such a block has one positive
    and one negative eigenvalue. That keeps the factors from growing.
    """
    rest = matrix - shift * np.eye(len(matrix))
    positive = 0
    while len(rest):
        diagonal = np.abs(rest.diagonal())
        k = int(diagonal.argmax())
        place = int(np.abs(rest).argmax())
        pair = divmod(place, len(rest))
        largest = abs(rest[pair])
        if largest == 0:
            break
        if diagonal[k] >= _DIAGONAL_SHARE * largest:
            rows = [k]
            positive += int(rest[k, k] > 0)
        else:
            rows = sorted(pair)
            positive += 1
        others = np.delete(np.arange(len(rest)), rows)
        beside = rest[np.ix_(others, rows)]
        rest = rest[np.ix_(others, others)] - beside @ np.linalg.solve(rest[np.ix_(rows, rows)], beside.T)
    return positive


def _refine(matrix: np.ndarray, low: float, high: float, found: np.ndarray, start: np.ndarray):
    """The eigenpair between two shifts, orthogonal to those found before; None if another one was met."""

    def improve(x: np.ndarray, shift: float) -> np.ndarray:
        try:
            x = np.linalg.solve(matrix - shift * np.eye(len(matrix)), x)
        except np.linalg.LinAlgError:  # the shift is an eigenvalue to the last bit
            x = np.linalg.solve(matrix - (shift + 1e-15 * np.abs(matrix).max()) * np.eye(len(matrix)), x)
        for _ in range(2):
            x = x - found.T @ (found @ x)
            x /= np.linalg.norm(x)
        return x

    x, value = start, (low + high) / 2
    for _ in range(3):
        x = improve(x, value)
    slack = max(high - low, _CLOSEST * abs(high))
    for _ in range(12):
        value = x @ matrix @ x
        if not low - slack <= value <= high + slack:
            return None
        if np.linalg.norm(matrix @ x - value * x) <= 1e-14 * len(matrix) * np.abs(matrix).max():
            break
        x = improve(x, value)
    return (value, x) if low - 1e-12 * abs(low) - _CLOSEST * abs(high) <= value <= high + _CLOSEST * abs(high) else None


def leading_eigenpairs(matrix: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Up to ``most`` positive eigenvalues, largest first, and their unit eigenvectors as rows."""
    size = len(matrix)
    top = np.abs(matrix).sum(axis=1).max() if size else 0.0
    if not top > 0:
        return np.zeros(0), np.zeros((0, size))
    top *= 1 + 1e-9
    counts = {top: 0}

    def count(shift: float) -> int:
        if shift not in counts:
            counts[shift] = count_above(matrix, shift)
        return counts[shift]

    floor = _NOISE * top
    values, vectors = [], np.zeros((0, size))
    random = np.random.default_rng(0)
    for number in range(1, min(most, count(floor)) + 1):
        found = None
        start = random.standard_normal(size)
        while found is None:
            low = max(s for s, c in counts.items() if c >= number)
            high = min(s for s, c in counts.items() if c < number)
            alone = counts[low] == number and counts[high] == number - 1
            narrow = high - low <= _CLOSEST * top
            if alone or narrow:
                found = _refine(matrix, low, high, vectors, start)
                if found is None and narrow:
                    raise ArithmeticError(f"no eigenvector found between {low} and {high}")
            if found is None:
                count((low + high) / 2)
        values.append(found[0])
        vectors = np.vstack([vectors, found[1]])
    return np.array(values), vectors
