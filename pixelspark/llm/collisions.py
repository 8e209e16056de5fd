"""Collision-counting LSH within one shard of a nearest-neighbour index (Gan et al., 2012; Huang et al., 2015).

A shard has one sorted array per random projection of its unit vectors. A vector collides with a query in an array
if it lies in a window around the query's projection. Candidates with enough collisions are verified exactly. Instead
of rehashing with wider buckets, the windows expand (virtual rehashing) until they cover the k-th nearest distance.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from statistics import NormalDist

import numpy as np

from pixelspark.functions.matrices import chunks

# Added to distances so that floating-point error never excludes a vector's duplicates.
DISTANCE_TOLERANCE = 1e-6
# Rows per collision-counting batch, sized so that their ranks fit in the CPU cache.
COLLISION_COUNT_ROWS = 8192
# Number of shard rows used as sample queries to estimate the initial search radius.
PROBES = 3


@dataclass(frozen=True)
class CollisionCountingConfig:
    """LSH parameters. At search radius r, windows have half-width ``window * r``, in projection standard deviations.

    The collision threshold accepts, with probability at least ``success``, a vector at distance r or at the current
    k-th nearest distance, whichever is smaller. The radius starts at ``first_radius`` or more and grows by a factor of
    ``growth``. A task holds up to about ``rows_per_task`` vectors at a time.
    """

    projections: int = 64
    window: float = 1.5
    success: float = 0.9
    first_radius: float = 0.05
    growth: float = 1.5
    rows_per_task: int = 8192
    seed: int = 42

    def __post_init__(self):
        if self.growth <= 1 or min(self.first_radius, self.window) <= 0:
            raise ValueError("windows must start with a positive width and grow")

    def threshold(self, radius: float = 1.0, distance: float = 1.0) -> int:
        """Return the minimum collision count for a vector at ``distance``, which must not exceed ``radius``."""
        p_collision = math.erf(self.window * radius / distance / math.sqrt(2))
        stddev = math.sqrt(self.projections * p_collision * (1 - p_collision))
        min_collisions = math.ceil(
            self.projections * p_collision
            - NormalDist().inv_cdf(self.success) * stddev
            - 0.5
        )
        return min(max(min_collisions, 1), self.projections)

    def directions(self, dim: int) -> np.ndarray:
        """Draw random directions giving unit vectors variance 1. Orthogonality reduces collision count variance."""
        rng = np.random.default_rng(self.seed)
        frame_size = min(self.projections, dim)
        frames = [
            np.linalg.qr(rng.normal(size=(dim, frame_size)))[0].T
            for _ in range(self._frames(dim))
        ]
        return math.sqrt(dim) * np.vstack(frames)[: self.projections]

    def reaches(
        self,
        centres: np.ndarray,
        radius: float,
        low: np.ndarray,
        high: np.ndarray,
        dim: int,
    ) -> np.ndarray:
        """Return a mask of the shards that may match a query, given their projection bounds ``low`` and ``high``.

        A shard is pruned if too few of its arrays overlap their windows or its distance lower bound exceeds ``radius``.
        """
        gaps = np.maximum(np.maximum(low - centres, centres - high), 0)
        overlaps = np.count_nonzero(gaps <= self.window * radius, axis=1)
        min_distance = np.sqrt(
            np.einsum("sp,sp->s", gaps, gaps) / (dim * self._frames(dim))
        )
        return (overlaps >= self.threshold()) & (min_distance <= radius)

    def _frames(self, dim: int) -> int:
        return math.ceil(self.projections / dim)


class SortedProjections:
    """Sorted projection arrays for one shard. Pass ``order``, the argsort of each projection, to skip sorting.

    Across searches, ``counted`` tracks the rows checked for collisions and ``verified`` the exact cosines computed.
    """

    def __init__(
        self,
        ids: np.ndarray,
        points: np.ndarray,
        settings: CollisionCountingConfig,
        order: np.ndarray | None = None,
    ):
        self.ids = ids
        self.points = points
        self.settings = settings
        self.counted = 0
        self.verified = 0
        self.norms = np.linalg.norm(points, axis=1)
        self._usual_radius = {}
        self.directions = settings.directions(points.shape[1])
        projected = project(points, self.directions)
        order = np.argsort(projected, axis=1) if order is None else order
        self.order = order.astype(np.min_scalar_type(len(ids)))
        self.ranks = np.empty_like(self.order)
        np.put_along_axis(
            self.ranks, order, np.arange(len(ids), dtype=self.order.dtype), axis=1
        )
        # Offset the sorted arrays into disjoint ranges and concatenate them, so one binary search covers them all.
        self.extent = math.sqrt(points.shape[1]) + 1
        self.lift, self.starts = (
            step * np.arange(settings.projections)
            for step in (2 * self.extent, len(ids))
        )
        self.keys = (
            np.take_along_axis(projected, order, axis=1) + self.lift[:, None]
        ).ravel()

    def search(
        self, query: np.ndarray, query_id: int, k: int, min_score: float = -math.inf
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and cosine similarities of the top ``k`` vectors found that score at least ``min_score``.

        Setting ``min_score`` fixes the radius. Otherwise, the initial radius is estimated from a few sample rows.
        """
        if min_score > -math.inf:
            return self._widen(
                query, query_id, k, min_score, cosine_to_distance(min_score)
            )
        if k not in self._usual_radius:
            probes = np.linspace(0, len(self.ids) - 1, PROBES).astype(int)
            min_radius = self.settings.first_radius
            probe_scores = [
                self._widen(self.points[row], self.ids[row], k, min_score, min_radius)[
                    1
                ]
                for row in probes
            ]
            self._usual_radius[k] = max(
                min_radius,
                np.median(
                    [
                        cosine_to_distance(scores.min(initial=1))
                        for scores in probe_scores
                    ]
                ),
            )
        return self._widen(query, query_id, k, min_score, self._usual_radius[k])

    def _widen(
        self, query: np.ndarray, query_id: int, k: int, min_score: float, radius: float
    ) -> tuple[np.ndarray, ...]:
        settings = self.settings
        norm = np.linalg.norm(query)
        centres = np.einsum("pd,d->p", self.directions, query / norm)
        ids = np.empty(0, np.int64)
        scores = np.empty(0)
        previous_rows = np.empty(0, np.intp)
        kth_distance = cosine_to_distance(min_score)
        while True:
            rows, collisions = self.colliding(centres, radius)
            collisions[self.ids[rows] == query_id] = 0
            # Windows only grow, so the previously verified rows are a subset of the current rows.
            collisions[np.searchsorted(rows, previous_rows)] = 0
            for n_collisions in np.flatnonzero(np.bincount(collisions))[::-1].tolist():
                if n_collisions < settings.threshold(radius, min(radius, kth_distance)):
                    break
                candidates = rows[collisions == n_collisions]
                self.verified += len(candidates)
                cosines = np.einsum(
                    "nd,d->n", self.points.take(candidates, axis=0), query
                ) / (self.norms[candidates] * norm)
                if (is_match := cosines >= min_score).any():
                    ids, scores = _best(
                        np.append(ids, self.ids[candidates[is_match]]),
                        np.append(scores, cosines[is_match]),
                        k,
                    )
                    if len(ids) == k:
                        min_score = scores[-1]
                        kth_distance = cosine_to_distance(scores[-1])
            if kth_distance <= radius or len(rows) == len(self.ids):
                return ids, scores
            radius = min(radius * settings.growth, kth_distance)
            previous_rows = rows

    def colliding(
        self, centres: np.ndarray, radius: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted indices and collision counts of the rows that meet the threshold at this radius.

        A row that misses at most m windows must be in one of any m + 1, so only rows in the smallest need counting.
        """
        min_collisions = self.settings.threshold()
        half_width = self.settings.window * radius
        low, high = (self._places(centres + sign * half_width) for sign in (-1, 1))
        sizes = high - low
        smallest_windows = np.argsort(sizes)[: len(sizes) - min_collisions + 1]
        if sizes[smallest_windows].sum() * 8 < len(self.ids):
            rows = np.unique(
                np.concatenate(
                    [self.order[i, low[i] : high[i]] for i in smallest_windows]
                )
            )
            ranks = self.ranks.take(rows, axis=1)
        else:
            rows, ranks = np.arange(len(self.ids)), self.ranks
        self.counted += len(rows)
        collisions = np.empty(len(rows), np.min_scalar_type(len(sizes)))
        for chunk in chunks(len(rows), COLLISION_COUNT_ROWS):
            # Ranks are unsigned, so those below the window start wrap around and fail the size check.
            in_window = ranks[:, chunk] - low[:, None] < sizes[:, None]
            collisions[chunk] = in_window.view(np.uint8).sum(
                axis=0, dtype=collisions.dtype
            )
        candidate_indices = np.flatnonzero(collisions >= min_collisions)
        return rows[candidate_indices], collisions[candidate_indices]

    def _places(self, values: np.ndarray) -> np.ndarray:
        search_keys = (
            np.minimum(np.maximum(values, -self.extent), self.extent) + self.lift
        )
        return (np.searchsorted(self.keys, search_keys) - self.starts).astype(
            self.order.dtype
        )


def cosine_to_distance(cosine: float) -> float:
    """Return an upper bound on the Euclidean distance between unit vectors with this cosine similarity."""
    return math.sqrt(max(2 - 2 * cosine, 0)) + DISTANCE_TOLERANCE


def rescale_rows(points: np.ndarray) -> np.ndarray:
    """Cast to float64 and scale each row by a power of two, which preserves cosines and avoids overflow in squares."""
    points = points.astype(float)
    _, exponents = np.frexp(np.abs(points).max(axis=1))
    return np.ldexp(points, -exponents[:, None])


def project(points: np.ndarray, directions: np.ndarray) -> np.ndarray:
    """Project the L2-normalised points onto ``directions``, returning one row per direction."""
    return np.einsum(
        "pd,nd->pn", directions, points / np.linalg.norm(points, axis=1, keepdims=True)
    )


def _best(ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    if len(ids) > k:
        top_k_mask = scores >= np.partition(scores, -k)[-k]
        ids, scores = ids[top_k_mask], scores[top_k_mask]
    order = np.lexsort((ids, -scores))[:k]
    return ids[order], scores[order]
