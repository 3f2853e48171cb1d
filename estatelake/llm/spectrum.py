"""Eigenvalues and eigenvectors of a scatter matrix that grows by one vector at a time."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

EPS = np.finfo(float).eps
MOST_STEPS = 60


@dataclass
class Spectrum:
    """Of ``n`` vectors: their mean, and the ascending eigenvalues and the eigenvectors (columns) of their scatter."""

    n: int
    mean: np.ndarray
    values: np.ndarray
    vectors: np.ndarray

    @classmethod
    def empty(cls, size: int) -> Spectrum:
        return cls(0, np.zeros(size), np.zeros(size), np.eye(size))

    def add(self, x: np.ndarray) -> None:
        """Take in one vector, as a rank-one update by its distance from the mean so far."""
        apart = x - self.mean
        self._update(apart * np.sqrt(self.n / (self.n + 1)))
        self.n += 1
        self.mean = self.mean + apart / self.n

    def merge(self, other: Spectrum) -> None:
        """Take in the vectors of another spectrum: a rank-one update by each of its axes, and one by the distance of the means."""
        for value, axis in zip(other.values, other.vectors.T):
            if value > 0:
                self._update(np.sqrt(value) * axis)
        total, apart = self.n + other.n, other.mean - self.mean
        self._update(apart * np.sqrt(self.n * other.n / max(total, 1)))
        self.mean = self.mean + apart * (other.n / max(total, 1))
        self.n = total

    def _update(self, x: np.ndarray) -> None:
        """Eigenpairs after ``x x^T`` is added."""
        z = self.vectors.T @ x
        size = max(self.values[-1], z @ z)
        if size == 0:
            return
        self._gather(z, 8 * EPS * size)
        # An axis on which x has no part keeps its eigenpair.
        moved = np.flatnonzero(np.abs(z) * np.linalg.norm(z) > EPS * size)
        if len(moved):
            values, turn = _updated_diagonal(self.values[moved], z[moved])
            self.values[moved] = values
            self.vectors[:, moved] = self.vectors[:, moved] @ turn
        order = np.argsort(self.values, kind="stable")
        self.values, self.vectors = self.values[order], self.vectors[:, order]

    def _gather(self, z: np.ndarray, close: float) -> None:
        """Turn the axes of (nearly) equal eigenvalues so that only one of them has a part of ``z``."""
        apart = np.diff(self.values) > close
        if apart.all():
            return
        borders = (np.flatnonzero(apart) + 1).tolist()
        for first, end in zip([0, *borders], [*borders, len(z)]):
            mirror = z[first:end].copy()
            if np.count_nonzero(mirror) > 1:
                length = np.copysign(np.linalg.norm(mirror), mirror[-1])
                mirror[-1] += length
                mirror /= np.linalg.norm(mirror)
                axes = self.vectors[:, first:end]
                self.vectors[:, first:end] = axes - 2 * np.outer(axes @ mirror, mirror)
                z[first:end] = 0
                z[end - 1] = -length


def _updated_diagonal(d: np.ndarray, z: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues and eigenvectors of ``diag(d) + z z^T`` for ascending, different ``d`` and ``z`` without zeros.

    Each eigenvalue is the root of the secular equation between two entries of
    ``d``. It is kept as its distance from the nearer one, so that close roots stay exact.
    """
    squares, size = z * z, len(d)
    gaps = np.append(np.diff(d), squares.sum())
    rows = np.arange(size)
    apart = d[None, :] - d[:, None]
    middle = 1 + (squares / (apart - gaps[:, None] / 2)).sum(1)
    nearer = np.where((middle < 0) & (rows < size - 1), rows + 1, rows)
    poles = d[None, :] - d[nearer][:, None]
    low, high = np.where(nearer > rows, -gaps / 2, 0), np.where(nearer > rows, 0, gaps)
    inside = (nearer == rows) & (rows < size - 1)
    high = np.where(inside, gaps / 2, high)
    left, right = poles[rows, rows], np.where(rows < size - 1, poles[rows, np.minimum(rows + 1, size - 1)], gaps)
    below = rows[None, :] <= rows[:, None]
    at = (low + high) / 2
    for _ in range(MOST_STEPS):
        parts = squares / (poles - at[:, None])
        value = 1 + parts.sum(1)
        found = np.abs(value) <= 16 * EPS * (1 + np.abs(parts).sum(1))
        if found.all():
            break
        slopes = parts / (poles - at[:, None])
        slope = slopes.sum(1)
        low, high = np.where(value < 0, at, low), np.where(value < 0, high, at)
        # One hyperbola stands for the poles on either side; its root is the next guess.
        to_left, to_right = left - at, right - at
        lower = (slopes * below).sum(1)
        a = (to_left + to_right) * value - to_left * to_right * slope
        b = to_left * to_right * value
        c = value - to_left * lower - to_right * (slope - lower)
        root = np.sqrt(np.maximum(a * a - 4 * b * c, 0))
        with np.errstate(divide="ignore", invalid="ignore"):
            step = np.where(a <= 0, (a - root) / (2 * c), 2 * b / (a + root))
        guess = at + step
        at = np.where(found, at, np.where((guess > low) & (guess < high), guess, (low + high) / 2))
    distances = poles - at[:, None]
    # The z that has exactly these roots gives eigenvectors at right angles.
    others = apart.T.copy()
    np.fill_diagonal(others, 1)
    exact = np.copysign(np.sqrt(np.abs((distances / others).prod(0))), z)
    turn = (exact / distances).T
    return d[nearer] + at, turn / np.linalg.norm(turn, axis=0)
