"""K-means over weighted points, and summaries that let many points be clustered as few.

A summary replaces nearby points by their mean, their number and their squared distance from it.  The distance of all of
them from any centre follows exactly from these three, and summaries of parts add up to one of the whole.
"""

from __future__ import annotations

import numpy as np


def _apart(x: np.ndarray, centers: np.ndarray) -> np.ndarray:
    """Squared distance of each point from each centre."""
    return np.maximum((x ** 2).sum(axis=1)[:, None] - 2 * (x @ centers.T) + (centers ** 2).sum(axis=1), 0)


def _totals(member: np.ndarray, values: np.ndarray, count: int) -> np.ndarray:
    return np.column_stack([np.bincount(member, v, count) for v in values.T])


def summarize(x: np.ndarray, most: int, rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(means, sizes, spreads) of at most `most` groups of nearby points; no group holds different points if few differ.

    Groups form around points drawn in four rounds, each with a chance in proportion to the squared distance from those
    drawn before, so that outlying points get a group of their own.
    """
    points, size = np.unique(x, axis=0, return_counts=True)
    if len(points) <= most:
        return points, size.astype(np.float64), np.zeros(len(points))
    far, chosen = np.ones(len(points)), np.zeros(0, np.int64)
    nearest = np.zeros(len(points), np.int64)
    for _ in range(4):
        chance = size * far
        drawn = rng.choice(len(points), min(most // 4, np.count_nonzero(chance)), replace=False, p=chance / chance.sum())
        apart = _apart(points, points[drawn])
        at, low = apart.argmin(axis=1), apart.min(axis=1)
        closer = low < far if len(chosen) else np.ones(len(points), bool)
        nearest[closer], far[closer] = len(chosen) + at[closer], low[closer]
        chosen = np.append(chosen, drawn)
        far[chosen] = 0
        if not far.any():
            break
    _, member = np.unique(nearest, return_inverse=True)
    weight = np.bincount(member, size)
    means = _totals(member, points * size[:, None], len(weight)) / weight[:, None]
    return means, weight, np.bincount(member, size * ((points - means[member]) ** 2).sum(axis=1))


def spread_centers(x: np.ndarray, weight: np.ndarray, k: int, rng: np.random.Generator) -> np.ndarray:
    """Up to k of the points, each drawn with a chance in proportion to its weight and squared distance from those before."""
    chosen = [x[rng.choice(len(x), p=weight / weight.sum())]]
    far = ((x - chosen[0]) ** 2).sum(axis=1)
    while len(chosen) < k and far.any():
        chosen.append(x[rng.choice(len(x), p=far * weight / (far * weight).sum())])
        far = np.minimum(far, ((x - chosen[-1]) ** 2).sum(axis=1))
    return np.array(chosen)


def lloyd(x: np.ndarray, weight: np.ndarray, spread: np.ndarray, centers: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Centres with their weight and squared distances, once no further step lowers the total distance.

    An empty cluster keeps its centre.
    """
    lowest = np.inf
    while True:
        apart = _apart(x, centers)
        nearest = apart.argmin(axis=1)
        apart = weight * apart[np.arange(len(x)), nearest] + spread
        if not apart.sum() < lowest:
            return settled
        lowest = apart.sum()
        size = np.bincount(nearest, weight, len(centers))
        settled = centers, size, np.bincount(nearest, apart, len(centers))
        centers = np.where(size[:, None] > 0, _totals(nearest, x * weight[:, None], len(centers)) / np.maximum(size, 1e-300)[:, None], centers)
