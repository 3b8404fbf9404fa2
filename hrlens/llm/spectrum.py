"""Eigenvalues and eigenvectors that are kept up to date while vectors arrive.

Adding the product of a vector with itself to a symmetric matrix moves its eigenvalues to the
roots of a secular equation, one between each two old ones. Directions that the vector doesn't
touch are left out beforehand (deflation), and so are all but one of those with equal eigenvalues.
"""

from __future__ import annotations

import numpy as np

EPS = np.finfo(float).eps
MOST_STEPS = 60


def secular_roots(poles: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The roots x of 1 + sum(weights / (poles - x)), each as the number of its nearest pole and
    its distance from there. Poles rise strictly and weights are positive.

    Each step puts the root of a curve with the same two neighbouring poles, value and slopes, and
    halves the interval where that would leave it.
    """
    place, total = np.arange(len(poles)), weights.sum()
    width = np.append(np.diff(poles), total)
    between = poles[:, None] - poles[None, :]
    far = 1 + (weights[:, None] / (between - width / 2)).sum(axis=0) < 0  # the root lies in the farther half
    nearest = place + far
    nearest[-1] = place[-1]
    low = np.where(far, width / 2, 0) - (poles[nearest] - poles)
    low = np.where(far & (nearest > place), -width / 2, low)
    high = low + width / 2
    between, left = poles[:, None] - poles[nearest][None, :], place[:, None] <= place[None, :]
    at = (low + high) / 2
    for _ in range(MOST_STEPS):
        gaps = between - at
        terms = weights[:, None] / gaps
        value, slopes = 1 + terms.sum(axis=0), terms / gaps
        found = np.abs(value) <= 8 * EPS * (1 + np.abs(terms).sum(axis=0))
        if found.all():
            break
        slope, before = slopes.sum(axis=0), (slopes * left).sum(axis=0)
        a1 = gaps[place, place]
        a2 = a1 + width
        low, high = np.where(value < 0, at, low), np.where(value < 0, high, at)
        a, b, c = (a1 + a2) * value - a1 * a2 * slope, a1 * a2 * value, value - a1 * before - a2 * (slope - before)
        root = np.sqrt(np.maximum(a * a - 4 * b * c, 0))
        with np.errstate(all="ignore"):
            moved = at + np.where(a <= 0, (a - root) / (2 * c), 2 * b / (a + root))
        at = np.where(found, at, np.where((moved > low) & (moved < high), moved, (low + high) / 2))
    return nearest, at


class Spectrum:
    """How many vectors there are, their mean, and the eigenvalues (rising) and eigenvectors
    (columns of `axes`) of their scatter: the sum of products of centred vectors."""

    def __init__(self, count: int, mean: np.ndarray, values: np.ndarray, axes: np.ndarray):
        self.count, self.mean, self.values, self.axes = count, mean, values, axes

    @classmethod
    def empty(cls, dimensions: int) -> Spectrum:
        return cls(0, np.zeros(dimensions), np.zeros(dimensions), np.eye(dimensions))

    def add(self, vectors: np.ndarray) -> None:
        """Take in the rows of a table. If it has more rows than columns, its triangular factor,
        which has the same scatter, stands for them."""
        mean = vectors.mean(axis=0)
        centred = vectors - mean
        self._take(len(vectors), mean, np.linalg.qr(centred, mode="r") if len(vectors) > len(mean) else centred)

    def merge(self, other: Spectrum) -> None:
        """Take in the vectors of another spectrum, one of its directions after the other."""
        self._take(other.count, other.mean, (np.sqrt(np.maximum(other.values, 0)) * other.axes).T)

    def _take(self, count: int, mean: np.ndarray, steps: np.ndarray) -> None:
        """Take in `count` vectors with this mean whose scatter is steps.T @ steps."""
        for step in steps:
            self._update(step)
        apart, total = mean - self.mean, self.count + count
        self._update(apart * np.sqrt(self.count * count / total))
        self.mean, self.count = self.mean + apart * (count / total), total

    def _update(self, step: np.ndarray) -> None:
        """Add the product of `step` with itself to the scatter."""
        z = step @ self.axes
        length = np.sqrt(z @ z)
        limit = 8 * EPS * max(self.values[-1:].max(initial=0), length**2)
        if not limit:
            return
        for i in np.flatnonzero(np.diff(self.values) <= limit):  # turned until only the last has a share
            if z[i]:
                turned = np.hypot(z[i], z[i + 1])
                cos, sin = z[i + 1] / turned, z[i] / turned
                self.axes[:, i : i + 2] = self.axes[:, i : i + 2] @ np.array([[cos, sin], [-sin, cos]])
                z[i], z[i + 1] = 0, turned
        live = np.flatnonzero(np.abs(z) * length > limit)
        if not len(live):
            return
        poles = self.values[live]
        nearest, at = secular_roots(poles, z[live] ** 2)
        gaps = (poles[:, None] - poles[nearest][None, :]) - at
        # These shares have exactly the computed roots, which keeps the new directions orthogonal.
        apart = poles[None, :] - poles[:, None] + np.eye(len(live))
        shares = np.copysign(np.sqrt(np.abs((gaps / apart).prod(axis=1))), z[live])
        turns = shares[:, None] / gaps
        self.axes[:, live] = self.axes[:, live] @ (turns / np.sqrt((turns**2).sum(axis=0)))
        self.values[live] = poles[nearest] + at
        order = np.argsort(self.values, kind="stable")
        self.values, self.axes = self.values[order], self.axes[:, order]
