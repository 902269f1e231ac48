"""Smooth paths through series with gaps, for many series at once.

The path minimises the squared distance to the observed periods plus ``stiffness``
times its squared second differences (Whittaker 1923).  The normal equations have two
bands beside the diagonal, so a series of n periods is solved in a number of steps
proportional to n.  Each step handles all series of a batch together.
"""

from __future__ import annotations

import numpy as np


def smooth_paths(seen: np.ndarray, y: np.ndarray, stiffness: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Paths, diagonals of the inverse normal matrices, and minimal sums of squares.

    ``seen`` (1 where observed) and ``y`` (0 elsewhere) have a row per series.  Only the
    periods from a series' first to its last observed one belong to it; results outside
    mean nothing.
    """
    rows, n = seen.shape
    inside = np.minimum(np.maximum.accumulate(seen, axis=1), np.maximum.accumulate(seen[:, ::-1], axis=1)[:, ::-1])
    # A second difference counts if all three periods lie inside.
    bend = np.zeros((rows, n + 2))
    bend[:, 2:n] = stiffness * inside[:, 2:] * inside[:, 1:-1] * inside[:, :-2]
    own = bend[:, :n] + 4 * bend[:, 1:n + 1] + bend[:, 2:] + seen + (1 - inside)
    one, two = -2 * (bend[:, 1:n + 1] + bend[:, 2:]), bend[:, 2:]

    # L D L' with unit lower bands a (next period) and b (the one after).
    d, a, b, z = np.zeros((rows, n)), np.zeros((rows, n + 2)), np.zeros((rows, n + 2)), np.zeros((rows, n))
    for t in range(n):
        d[:, t] = own[:, t]
        a[:, t], z[:, t] = one[:, t], y[:, t]
        if t >= 1:
            d[:, t] -= a[:, t - 1] ** 2 * d[:, t - 1]
            a[:, t] -= a[:, t - 1] * b[:, t - 1] * d[:, t - 1]
            z[:, t] -= a[:, t - 1] * z[:, t - 1]
        if t >= 2:
            d[:, t] -= b[:, t - 2] ** 2 * d[:, t - 2]
            z[:, t] -= b[:, t - 2] * z[:, t - 2]
        a[:, t] /= d[:, t]
        b[:, t] = two[:, t] / d[:, t]
    # Backwards: the path, and the bands of the inverse (0, 1 and 2 beside its diagonal).
    x, c0, c1, c2 = (np.zeros((rows, n + 2)) for _ in range(4))
    for t in range(n - 1, -1, -1):
        x[:, t] = z[:, t] / d[:, t] - a[:, t] * x[:, t + 1] - b[:, t] * x[:, t + 2]
        c1[:, t] = -a[:, t] * c0[:, t + 1] - b[:, t] * c1[:, t + 1]
        c2[:, t] = -a[:, t] * c1[:, t + 1] - b[:, t] * c0[:, t + 2]
        c0[:, t] = 1 / d[:, t] - a[:, t] * c1[:, t] - b[:, t] * c2[:, t]
    path = x[:, :n]
    bends = path[:, 2:] - 2 * path[:, 1:-1] + path[:, :-2]
    least = (seen * (y - path) ** 2).sum(axis=1) + (bend[:, 2:n] * bends ** 2).sum(axis=1)
    return path, c0[:, :n], least
