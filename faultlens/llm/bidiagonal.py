"""Singular values and right singular vectors of a small square matrix.

The matrix is reduced to an upper bidiagonal B by Householder reflections. The
dqds algorithm (Fernando and Parlett, 1994) finds the squares of B's singular
values, each to high relative accuracy. A vector of B'B for a known square comes
from a twisted factorisation: the matrix less the square is factored from both
ends, and the ends meet where the remaining pivot is smallest.
"""

from __future__ import annotations

import numpy as np

_EPS = np.finfo(float).eps
_CLOSE = 1e-6  # relative distance below which neighbouring squares share one orthogonal basis


def _reflector(x: np.ndarray) -> np.ndarray:
    """The unit vector v for which x - 2 v (v.x) has zeros behind its first entry; zero if x has them already."""
    v = x.astype(float)
    if not np.any(v[1:]):
        return np.zeros_like(v)
    v /= np.abs(v).max()
    v[0] += np.copysign(np.linalg.norm(v), v[0])
    return v / np.linalg.norm(v)


def bidiagonalise(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Diagonal, superdiagonal and the reflections applied from the right, the k-th to columns k + 1 on."""
    a = np.array(matrix, float)
    n = len(a)
    rights = []
    for k in range(n):
        v = _reflector(a[k:, k])
        a[k:, k:] -= 2 * np.outer(v, v @ a[k:, k:])
        if k < n - 2:
            w = _reflector(a[k, k + 1 :])
            a[k:, k + 1 :] -= 2 * np.outer(a[k:, k + 1 :] @ w, w)
            rights.append(w)
    return np.diag(a).copy(), np.diag(a, 1).copy(), rights


def _transform(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float], float, float]:
    """One dqds step: the new q and e, the smallest pivot, and the sum of the pivots' reciprocals."""
    new_q, new_e = [], []
    d = q[0] - shift
    least, reciprocals = d, 0.0
    for i, off in enumerate(e):
        reciprocals += 1 / d if d > 0 else np.inf
        total = d + off
        ratio = q[i + 1] / total if total else 0.0
        new_q.append(total)
        new_e.append(off * ratio)
        d = d * ratio - shift
        least = min(least, d)
    reciprocals += 1 / d if d > 0 else np.inf
    return new_q + [d], new_e, least, reciprocals


def squared_singular_values(diagonal: np.ndarray, superdiagonal: np.ndarray) -> np.ndarray:
    """The squares of a bidiagonal matrix's singular values, falling, by dqds.

    A step without a shift yields the trace of the inverse, whose reciprocal is
    a shift that never passes the smallest value.
    """
    values = []
    parts = [([float(x) ** 2 for x in diagonal], [float(x) ** 2 for x in superdiagonal], 0.0)]
    while parts:
        q, e, moved = parts.pop()
        while q:
            cut = next((i for i, off in enumerate(e) if off <= (_EPS * _EPS) * (moved + q[i] + q[i + 1])), None)
            if cut is not None:
                parts.append((q[: cut + 1], e[:cut], moved))
                q, e = q[cut + 1 :], e[cut + 1 :]
                continue
            if len(q) == 1:
                values.append(moved + q[0])
                break
            q, e, _, reciprocals = _transform(q, e, 0.0)
            shift = 1 / reciprocals * (1 - 4 * _EPS * len(q))
            while shift > 0:
                shifted = _transform(q, e, shift)
                if shifted[2] >= 0:
                    q, e, moved = shifted[0], shifted[1], moved + shift
                    break
                shift = shift / 2 if shift > _EPS * moved else 0.0
    return np.sort(np.array(values))[::-1]


def _twisted_solve(main: np.ndarray, off: np.ndarray, value: float, tiny: float, right: np.ndarray | None) -> np.ndarray:
    """Solve (T - value) x = right for a symmetric tridiagonal T; without ``right``, the unit vector at the twist."""
    n = len(main)
    down, up = np.empty(n), np.empty(n)
    down[0], up[-1] = main[0] - value, main[-1] - value

    def pivot(x: float) -> float:
        return x if abs(x) > tiny else -tiny

    for i in range(1, n):
        down[i] = main[i] - value - off[i - 1] ** 2 / pivot(down[i - 1])
        up[n - 1 - i] = main[n - 1 - i] - value - off[n - 1 - i] ** 2 / pivot(up[n - i])
    twist = down + up - (main - value)
    k = int(np.argmin(np.abs(twist)))
    x = np.zeros(n) if right is None else right.copy()
    if right is None:
        x[k] = 1.0
    else:
        for i in range(k):
            x[i + 1] -= off[i] * x[i] / pivot(down[i])
        for i in range(n - 1, k, -1):
            x[i - 1] -= off[i - 1] * x[i] / pivot(up[i])
        x[k] /= pivot(twist[k])
    for i in range(k - 1, -1, -1):
        x[i] = ((x[i] if right is not None else 0.0) - off[i] * x[i + 1]) / pivot(down[i])
    for i in range(k + 1, n):
        x[i] = ((x[i] if right is not None else 0.0) - off[i - 1] * x[i - 1]) / pivot(up[i])
    return x / np.linalg.norm(x)


def _tridiagonal_vectors(main: np.ndarray, off: np.ndarray, values: np.ndarray, scale: float) -> np.ndarray:
    """Unit eigenvectors, as columns, of a tridiagonal matrix whose off-diagonal has no zeros."""
    rng = np.random.default_rng(0)
    tiny = _EPS * _EPS * scale
    vectors = np.empty((len(main), len(values)))
    first = 0
    for j, value in enumerate(values):
        if j and values[j - 1] - value > _CLOSE * scale:
            first = j
        x = _twisted_solve(main, off, value, tiny, None)
        close = vectors[:, first:j]
        if close.shape[1]:
            x = rng.standard_normal(len(main))
            for _ in range(4):
                x -= close @ (close.T @ x)
                x = _twisted_solve(main, off, value, tiny, x / np.linalg.norm(x))
            for _ in range(2):
                x -= close @ (close.T @ x)
                x /= np.linalg.norm(x)
        else:
            x = _twisted_solve(main, off, value, tiny, x)
        vectors[:, j] = x
    return vectors


def right_singular(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Squared singular values, falling, and the right singular vectors as columns."""
    n = len(matrix)
    scale = float(np.abs(matrix).max(initial=0))
    if not scale:
        return np.zeros(n), np.eye(n)
    diagonal, superdiagonal, rights = bidiagonalise(matrix / scale)
    largest = float(max(np.abs(diagonal).max(), np.abs(superdiagonal).max(initial=0)))
    # Values too small to tell from rounding: a zero above the diagonal cuts B in two, one on it would not.
    superdiagonal[np.abs(superdiagonal) <= _EPS * _EPS * largest] = 0
    small = np.abs(diagonal) < _EPS * largest
    diagonal[small] = _EPS * largest
    main = diagonal**2 + np.r_[0, superdiagonal**2]
    off = diagonal[:-1] * superdiagonal
    cuts = [0, *(np.flatnonzero(superdiagonal == 0) + 1), n]
    squares, vectors = np.empty(n), np.zeros((n, n))
    for a, b in zip(cuts, cuts[1:]):
        squares[a:b] = squared_singular_values(diagonal[a:b], superdiagonal[a : b - 1])
        vectors[a:b, a:b] = _tridiagonal_vectors(main[a:b], off[a : b - 1], squares[a:b], largest**2)
    order = np.argsort(-squares, kind="stable")
    squares, vectors = squares[order], vectors[:, order]
    for k in reversed(range(len(rights))):
        w = rights[k]
        vectors[k + 1 :] -= 2 * np.outer(w, w @ vectors[k + 1 :])
    return squares * scale**2, vectors
