"""Singular values and right singular vectors of a small square matrix.

The matrix is first brought to two diagonals by Householder reflections. The
differential qd algorithm with shifts (dqds) then finds the squared singular
values with high relative accuracy, and a twisted factorisation of the
tridiagonal matrix B'B gives the vector that belongs to each.
"""

from __future__ import annotations

import numpy as np

EPS = np.finfo(float).eps
TINY = np.finfo(float).tiny


def _reflector(x: np.ndarray) -> tuple[np.ndarray, float]:
    """Unit v and length so that x - 2 v (v'x) is (length, 0, 0, ...)."""
    length = -np.copysign(np.linalg.norm(x), x[0])
    v = x.copy()
    v[0] -= length
    norm = np.linalg.norm(v)
    return (v / norm if norm else v), float(length)


def bidiagonalise(a: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(diagonal, superdiagonal, V): U'aV has only these two diagonals, U and V orthogonal."""
    a, n = a.astype(float).copy(), len(a)
    v = np.eye(n)
    for k in range(n - 1):
        h, _ = _reflector(a[k:, k])
        a[k:, k:] -= 2 * np.outer(h, h @ a[k:, k:])
        if k < n - 2:
            h, _ = _reflector(a[k, k + 1:])
            a[k:, k + 1:] -= 2 * np.outer(a[k:, k + 1:] @ h, h)
            v[:, k + 1:] -= 2 * np.outer(v[:, k + 1:] @ h, h)
    return np.diag(a).copy(), np.diag(a, 1).copy(), v


def _dqds_step(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float]] | None:
    """One transform of the qd array, its values lowered by ``shift``; None if it was too large."""
    d, new_q, new_e = q[0] - shift, [], []
    for i in range(len(e)):
        if d < 0:
            return None
        top = d + e[i]
        ratio = q[i + 1] / top if top > TINY else 0.0
        new_q.append(top)
        new_e.append(e[i] * ratio)
        d = d * ratio - shift if top > TINY else q[i + 1] - shift
    return None if d < 0 else (new_q + [d], new_e)


def squared_singular_values(diagonal: np.ndarray, above: np.ndarray) -> np.ndarray:
    """Squared singular values of a bidiagonal matrix, in falling order."""
    found: list[float] = []
    blocks = [((diagonal ** 2).tolist(), (above ** 2).tolist(), 0.0)]
    while blocks:
        q, e, shifted = blocks.pop()
        while q:
            n = len(q)
            # A negligible link splits the array; a split at its end is a value found.
            cut = next((i for i in range(n - 2, -1, -1)
                        if e[i] <= EPS ** 2 * (shifted + q[i]) or e[i] <= EPS ** 2 * (shifted + q[i + 1])
                        or e[i] < TINY), -1)
            if cut == n - 2:
                found.append(shifted + q.pop())
                if e:
                    e.pop()
                continue
            if cut >= 0:
                blocks.append((q[:cut + 1], e[:cut], shifted))
                q, e = q[cut + 1:], e[cut + 1:]
                continue
            # The smaller value of the last two rows estimates the smallest of all.
            mean = (q[-2] + e[-1] + q[-1]) / 2
            product = q[-2] * q[-1]
            shift = product / (mean + np.sqrt(max(mean * mean - product, 0.0))) if mean > 0 else 0.0
            for trial in (shift, shift * (1 - 1e-3), shift / 2, shift / 16, 0.0):
                step = _dqds_step(q, e, trial)
                if step:
                    q, e = step
                    shifted += trial
                    break
    return np.sort(np.array(found))[::-1]


def _twisted(diagonal: np.ndarray, above: np.ndarray, value: float) -> tuple[np.ndarray, ...]:
    """Both triangular factorisations of B'B - value and the twist where they meet.

    Returns the entries beside the diagonal of B'B, the pivots from the top and from
    the bottom, what is left at each possible twist, and the twist that leaves least.
    """
    n = len(diagonal)
    main = diagonal ** 2 + np.concatenate([[0.0], above ** 2]) - value
    side = diagonal[:-1] * above
    top, bottom = np.empty(n), np.empty(n)
    tiny = EPS ** 2 * float(np.abs(main).max() + value)
    top[0], bottom[-1] = main[0], main[-1]
    for i in range(n - 1):
        if abs(top[i]) < tiny:
            top[i] = -tiny
        top[i + 1] = main[i + 1] - side[i] ** 2 / top[i]
    for i in range(n - 1, 0, -1):
        if abs(bottom[i]) < tiny:
            bottom[i] = -tiny
        bottom[i - 1] = main[i - 1] - side[i - 1] ** 2 / bottom[i]
    left = top + bottom - main
    k = int(np.abs(left).argmin())
    left[k] = np.copysign(max(abs(left[k]), tiny), left[k])
    return side, top, bottom, left, k


def _solve(factors: tuple[np.ndarray, ...], right: np.ndarray | None) -> np.ndarray:
    """Solve (B'B - value) z = right by the twisted factors; without ``right``, the
    vector whose image is zero but for the twist."""
    side, top, bottom, left, k = factors
    n = len(top)
    z = np.zeros(n)
    if right is None:
        y, z[k] = np.zeros(n), 1.0
    else:
        y = right.astype(float).copy()
        for i in range(k):
            y[i + 1] -= side[i] / top[i] * y[i] if i + 1 < k else 0.0
        for i in range(n - 1, k, -1):
            y[i - 1] -= side[i - 1] / bottom[i] * y[i] if i - 1 > k else 0.0
        if k > 0:
            y[k] -= side[k - 1] / top[k - 1] * y[k - 1]
        if k < n - 1:
            y[k] -= side[k] / bottom[k + 1] * y[k + 1]
        z[k] = y[k] / left[k]
    for i in range(k - 1, -1, -1):
        z[i] = (y[i] - side[i] * z[i + 1]) / top[i]
    for i in range(k + 1, n):
        z[i] = (y[i] - side[i - 1] * z[i - 1]) / bottom[i]
    return z / np.linalg.norm(z)


def right_singular(a: np.ndarray, most: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """(squared singular values, their unit vectors as columns), largest first.

    At most ``most`` are returned, and none that is zero to working precision.
    Vectors of equal or nearly equal values are kept at right angles.
    """
    n = len(a)
    scale = float(np.abs(a).max()) if a.size else 0.0
    if not scale:
        return np.zeros(0), np.zeros((n, 0))
    diagonal, above, v = bidiagonalise(a / scale)
    values = squared_singular_values(diagonal, above)
    values = values[values > EPS * n * values[0]][:most]
    chaos = np.random.default_rng(1)
    found = np.zeros((n, len(values)))
    for j, value in enumerate(values):
        near = [i for i in range(j) if values[i] - value <= 1e-3 * value + 1e-6 * values[0]]
        factors = _twisted(diagonal, above, value)

        def upright(z: np.ndarray) -> np.ndarray:
            for _ in range(2):
                z = z - found[:, near] @ (found[:, near].T @ z)
            return z

        z = upright(_solve(factors, None))
        for _ in range(4 if near else 1):
            if np.linalg.norm(z) < 0.1:  # the vector was found before: look beside it
                z = upright(chaos.standard_normal(n))
            z = upright(_solve(factors, z / np.linalg.norm(z)))
        found[:, j] = z / np.linalg.norm(z)
    return values * scale ** 2, v @ found
