"""Singular values and right singular vectors of a triangular matrix.

Householder reflections make the matrix bidiagonal. The differential quotient
difference algorithm with shifts then finds the squared singular values by sums,
products and quotients of positive numbers only, so small ones are as accurate
as large ones. A twisted factorisation per value gives its vector.
"""

from __future__ import annotations

import numpy as np

_EPS = np.finfo(float).eps
_TINY = 1e-290
#: Squared singular values closer than this, relative to their size, get their vectors by inverse iteration.
_CLOSE = 1e-3


def bidiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal, superdiagonal and ``v`` with ``matrix = u @ bidiagonal @ v.T``, for a square matrix."""
    m = matrix.astype(float)
    size = len(m)
    v = np.eye(size)
    for i in range(size):
        reflect = _reflector(m[i:, i])
        m[i:, i:] -= np.outer(2 * reflect, reflect @ m[i:, i:])
        if i < size - 2:
            reflect = _reflector(m[i, i + 1:])
            m[i:, i + 1:] -= np.outer(m[i:, i + 1:] @ reflect, 2 * reflect)
            v[:, i + 1:] -= np.outer(v[:, i + 1:] @ reflect, 2 * reflect)
    return np.diag(m).copy(), np.diag(m, 1).copy(), v


def _reflector(x: np.ndarray) -> np.ndarray:
    """Unit vector whose reflection turns ``x`` onto the first axis; zeros if ``x`` is zero."""
    size = np.linalg.norm(x)
    if not size:
        return np.zeros(len(x))
    u = x / size
    u[0] += np.copysign(1.0, u[0])
    return u / np.linalg.norm(u)


def _sweep(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float], list[float]] | None:
    """One transform: the arrays of the matrix less ``shift``, and its pivots; None if the shift was too large."""
    new_q, new_e, pivots = [], [], []
    d = q[0] - shift
    for k, off in enumerate(e):
        if d < 0:
            return None
        pivots.append(d)
        new_q.append(max(d + off, _TINY))
        ratio = q[k + 1] / new_q[-1]
        new_e.append(off * ratio)
        d = d * ratio - shift
    if d < 0:
        return None
    return [*new_q, d], new_e, [*pivots, d]


def squared_singular_values(diagonal: np.ndarray, above: np.ndarray) -> np.ndarray:
    """Squared singular values of an upper bidiagonal matrix, largest first.

    The reciprocals of the pivots without shift sum to the trace of the inverse,
    so their sum's reciprocal is a shift below the least value left.
    """
    found, blocks = [], [([float(x) ** 2 for x in diagonal], [float(x) ** 2 for x in above], 0.0)] if len(diagonal) else []
    while blocks:
        q, e, taken = blocks.pop()
        if q[0] < q[-1]:
            q, e = q[::-1], e[::-1]
        while len(q) > 1:
            small = next((k for k in range(len(e) - 1, -1, -1) if e[k] <= (_EPS / 4) ** 2 * (taken + min(q[k], q[k + 1]))), None)
            if small is not None and small < len(e) - 1:
                blocks.append((q[:small + 1], e[:small], taken))
                q, e = q[small + 1:], e[small + 1:]
            elif small is not None:
                found.append(taken + q.pop())
                e.pop()
            else:
                q, e, pivots = _sweep(q, e, 0.0)
                shift = (1 - 8 * len(q) * _EPS) / sum(1 / max(p, _TINY) for p in pivots)
                after = _sweep(q, e, shift) if shift > _EPS / 8 * taken else None
                if after:
                    q, e, taken = after[0], after[1], taken + shift
        found.append(taken + q[0])
    return np.sort(found)[::-1]


class _Twisted:
    """Factors of ``b.T @ b - value`` from both ends, meeting where the pivot is least; one column per value."""

    def __init__(self, diagonal: np.ndarray, above: np.ndarray, values: np.ndarray) -> None:
        size, k = len(diagonal), len(values)
        d = np.maximum(np.abs(diagonal), 1e-150) ** 2
        low = above / np.where(np.abs(diagonal[:-1]) < 1e-150, 1e-150, diagonal[:-1])
        floor = _EPS * _EPS * max(d.max(), _TINY)
        s, p = np.empty((size, k)), np.empty((size, k))
        self.down, self.up = np.empty((size - 1, k)), np.empty((size - 1, k))
        pivots_down, pivots_up = np.empty((size, k)), np.empty((size, k))
        s[0] = -values
        for i in range(size - 1):
            pivots_down[i] = _away(s[i] + d[i], floor)
            self.down[i] = d[i] * low[i] / pivots_down[i]
            s[i + 1] = self.down[i] * low[i] * s[i] - values
        p[-1] = _away(d[-1] - values, floor)
        for i in range(size - 2, -1, -1):
            pivots_up[i + 1] = _away(d[i] * low[i] ** 2 + p[i + 1], floor)
            self.up[i] = low[i] * d[i] / pivots_up[i + 1]
            p[i] = _away(p[i + 1] * d[i] / pivots_up[i + 1] - values, floor)
        meeting = s + p + values
        self.at = np.abs(meeting).argmin(axis=0)
        rows = np.arange(size)[:, None]
        self.pivots = np.where(rows < self.at, pivots_down, np.where(rows > self.at, pivots_up, _away(meeting, floor)))

    def back(self, x: np.ndarray, j: int) -> np.ndarray:
        """Solve with the transposed outer factor of column ``j``, in place."""
        for i in range(self.at[j] - 1, -1, -1):
            x[i] -= self.down[i, j] * x[i + 1]
        for i in range(self.at[j], len(x) - 1):
            x[i + 1] -= self.up[i, j] * x[i]
        return x

    def solve(self, y: np.ndarray, j: int) -> np.ndarray:
        x, at = y.copy(), self.at[j]
        for i in range(at):
            x[i + 1] -= self.down[i, j] * x[i]
        for i in range(len(x) - 1, at, -1):
            x[i - 1] -= self.up[i - 1, j] * x[i]
        return self.back(x / self.pivots[:, j], j)


def _away(x: np.ndarray, floor: float) -> np.ndarray:
    """``x`` kept off zero."""
    return np.where(np.abs(x) < floor, np.copysign(floor, x), x)


def right_vectors(diagonal: np.ndarray, above: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Unit right singular vectors, as columns, of an upper bidiagonal matrix for its squared singular values, largest first."""
    size = len(diagonal)
    if size == 1:
        return np.ones((1, len(values)))
    factors, vectors, first = _Twisted(diagonal, above, values), np.zeros((size, len(values))), 0
    # Beside an exact value, rounding errors along the vectors already found would outgrow the next one.
    beside = _Twisted(diagonal, above, values * (1 + 64 * _EPS))
    for j, value in enumerate(values):
        if j and values[j - 1] - value > _CLOSE * values[j - 1]:
            first = j
        alone = first == j and (j + 1 == len(values) or value - values[j + 1] > _CLOSE * value)
        if alone:
            x = np.zeros(size)
            x[factors.at[j]] = 1
            x = factors.back(x, j)
        else:
            others = vectors[:, first:j]
            x = np.random.default_rng(j).normal(size=size)
            for _ in range(5):
                x = beside.solve(x - others @ (others.T @ x), j)
                x /= np.linalg.norm(x)
            for _ in range(2):
                x -= others @ (others.T @ x)
        vectors[:, j] = x / np.linalg.norm(x)
    return vectors
