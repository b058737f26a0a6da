"""Largest eigenpairs of a symmetric matrix by contour integration, counted by inertia.

The matrix has one row for each dimension of a vector, so its size doesn't
grow with the number of vectors.
"""

from __future__ import annotations

import numpy as np

_NODES = 8
#: Eigenvalues closer than this share of the largest row sum are extracted together.
_CLOSE = 1e-6


class Inertia:
    """Counts the eigenvalues above any shift from the signs of pivots (Sylvester's law)."""

    def __init__(self, matrix: np.ndarray):
        a = np.array(matrix, dtype=float)
        for i in range(len(a) - 2):  # Householder reflections bring the matrix to three diagonals
            v = a[i + 1 :, i].copy()
            v[0] += np.copysign(np.linalg.norm(v), v[0])
            if (size := v @ v) > 0:
                a[i + 1 :, i:] -= np.outer(v, v @ a[i + 1 :, i:]) * (2 / size)
                a[i:, i + 1 :] -= np.outer(a[i:, i + 1 :] @ v, v) * (2 / size)
        self.diagonal, self.squares = np.diag(a).tolist(), [0.0, *(np.diag(a, -1) ** 2).tolist()]
        self.bound = float(np.abs(matrix).sum(axis=1).max(initial=0))

    def above(self, shift: float) -> int:
        pivot, found = 1.0, 0
        for d, s in zip(self.diagonal, self.squares):
            pivot = d - shift - s / pivot
            if pivot == 0:
                pivot = -1e-16 * (self.bound or 1)
            found += pivot > 0
        return found

    def place(self, k: int) -> float:
        """Where the ``k``-th largest eigenvalue lies, by halving."""
        low, high = -self.bound * 1.01, self.bound * 1.01
        for _ in range(45):
            middle = (low + high) / 2
            low, high = (middle, high) if self.above(middle) >= k else (low, middle)
        return low


def between(matrix: np.ndarray, low: float, high: float, count: int, tolerance: float) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` eigenpairs between two shifts.

    Solves with complex shifts on a circle through both add up to a projection
    onto their eigenvectors; Rayleigh-Ritz extracts the pairs from it.
    """
    d = len(matrix)
    at, weight = np.polynomial.legendre.leggauss(_NODES)
    turn = np.exp(0.5j * np.pi * (at + 1))
    centre, radius = (low + high) / 2, (high - low) / 2
    shifted = (centre + radius * turn)[:, None, None] * np.eye(d) - matrix
    basis = np.random.default_rng(0).normal(size=(d, min(d, 2 * count + 10)))
    for _ in range(100):
        solved = np.linalg.solve(shifted, np.broadcast_to(basis.astype(complex), (_NODES, *basis.shape)))
        projected = np.einsum("j,jdm->dm", weight * radius * turn / 2, solved).real
        q, _ = np.linalg.qr(projected)
        values, turned = np.linalg.eigh(q.T @ matrix @ q)
        basis = q @ turned
        errors = np.linalg.norm(matrix @ basis - basis * values, axis=0)
        found = (values > low) & (values < high) & (errors <= tolerance)
        if found.sum() == count:
            return values[found], basis[:, found]
    raise ArithmeticError(f"{count} eigenvalues lie between {low} and {high}, {found.sum()} were found")


def largest(matrix: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` largest eigenvalues above zero, falling, and their unit eigenvectors as columns.

    Eigenvalues under 1e-12 of the trace count as zero.
    """
    inertia, d = Inertia(matrix), len(matrix)
    k = min(k, inertia.above(1e-12 * float(np.trace(matrix)))) if np.trace(matrix) > 0 else 0
    done, last, values, vectors = 0, 2 * inertia.bound, [np.empty(0)], [np.empty((d, 0))]
    while done < k:
        # One circle for each eigenvalue, or group of very close ones, reaching halfway to its neighbours.
        upto, first = done + 1, inertia.place(done + 1)
        end = first
        while upto < d and end - (following := inertia.place(upto + 1)) <= _CLOSE * inertia.bound:
            upto, end = upto + 1, following
        room = min(last - first, end - following if upto < d else inertia.bound) / 2
        low, high = end - room, first + room
        value, vector = between(matrix, low, high, inertia.above(low) - inertia.above(high), 1e-13 * inertia.bound)
        values.append(value[::-1])
        vectors.append(vector[:, ::-1])
        done, last = upto, end
    return np.concatenate(values)[:k], np.concatenate(vectors, axis=1)[:, :k]
