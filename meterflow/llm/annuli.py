"""Top-k inner product search within one shard of a pivot's cell, sorted by pivot distance."""

from __future__ import annotations

import numpy as np

NO_SCORE = np.iinfo(np.int64).min


def squared_norms(vectors: np.ndarray) -> np.ndarray:
    """Return the squared L2 norm of each row as float64."""
    return np.square(vectors, dtype=float).sum(axis=1)


def pairwise_distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Return the Euclidean distance from each vector to each pivot."""
    sq_dists = (
        squared_norms(vectors)[:, None]
        + squared_norms(pivots)
        - 2 * (vectors @ pivots.T)
    )
    return np.sqrt(np.maximum(sq_dists, 0))


def score_upper_bounds(
    queries: np.ndarray,
    pivot_dists: np.ndarray,
    inner_radii: np.ndarray,
    outer_radii: np.ndarray,
    max_sq_norms: np.ndarray,
) -> np.ndarray:
    """Return an upper bound on each query's score in each annulus.

    By the triangle inequality, the distance from a query q to a vector x in the annulus is at least
    the gap between the query's pivot distance and the annulus. The bound follows from
    2 dot(q, x) = |q|^2 + |x|^2 - |q - x|^2, where ``max_sq_norms`` bounds |x|^2. The added
    tolerance is well above any floating-point error.
    """
    gap = np.maximum(
        np.maximum(inner_radii - pivot_dists, pivot_dists - outer_radii), 0
    )
    sq_norm_sums = squared_norms(queries)[:, None] + max_sq_norms
    return (sq_norm_sums - gap**2) / 2 + 1e-6 * (
        sq_norm_sums + pivot_dists**2 + outer_radii**2
    )


class Shard:
    """Integer vectors sorted by ``radii`` and partitioned into annuli of ``annulus_rows`` rows."""

    def __init__(
        self, ids: np.ndarray, vectors: np.ndarray, radii: np.ndarray, annulus_rows: int
    ):
        starts = np.arange(0, len(ids), annulus_rows)
        self._ids, self._vectors = ids, vectors
        self._annuli = [slice(start, start + annulus_rows) for start in starts]
        self._inner = radii[starts]
        self._outer = np.maximum.reduceat(radii, starts)
        self._longest = np.maximum.reduceat(squared_norms(vectors), starts)
        self.scored = 0

    def search(
        self,
        ids: np.ndarray,
        queries: np.ndarray,
        pivot_dists: np.ndarray,
        thresholds: np.ndarray,
        k: int,
    ) -> np.ndarray:
        """Return the top ``k`` matches per query as (query index, vector id, score) rows.

        Scores below a query's threshold and vectors with the query's own id are excluded. Each
        query starts in the annulus at its pivot distance and scans outwards, then inwards. Its
        threshold rises as matches are found, and annuli whose upper bound is below it are pruned.
        """
        bounds = score_upper_bounds(
            queries, pivot_dists[:, None], self._inner, self._outer, self._longest
        )
        start_annuli = np.searchsorted(self._outer, pivot_dists)
        thresholds = thresholds.copy()
        top_k = np.zeros((0, 3), np.int64)
        annulus_indices = range(len(self._annuli))
        scan_order = [(n, True) for n in annulus_indices] + [
            (n, False) for n in reversed(annulus_indices)
        ]
        for annulus, outwards in scan_order:
            active = np.flatnonzero(
                ((start_annuli <= annulus) == outwards)
                & (bounds[:, annulus] >= thresholds)
            )
            if len(active):
                hits = self._hits(
                    annulus, ids[active], queries[active], thresholds[active], k
                )
                hits[:, 0] = active[hits[:, 0]]
                top_k = np.concatenate([top_k, hits])
                top_k = top_k[np.lexsort((top_k[:, 1], -top_k[:, 2], top_k[:, 0]))]
                rank = (
                    1
                    + np.arange(len(top_k))
                    - np.searchsorted(top_k[:, 0], top_k[:, 0])
                )
                thresholds[top_k[rank == k, 0]] = top_k[rank == k, 2]
                top_k = top_k[rank <= k]
        return top_k

    def _hits(
        self,
        annulus: int,
        ids: np.ndarray,
        queries: np.ndarray,
        thresholds: np.ndarray,
        k: int,
    ):
        vector_ids = self._ids[self._annuli[annulus]]
        vectors = self._vectors[self._annuli[annulus]]
        # float64 multiplication is fastest, and is exact as long as no sum can exceed 2^53.
        max_dot_product = np.sqrt(squared_norms(queries).max() * self._longest[annulus])
        dtype = float if max_dot_product < 2.0**52 else np.int64
        scores = (queries.astype(dtype) @ vectors.astype(dtype).T).astype(np.int64)
        self.scored += scores.size
        scores[ids[:, None] == vector_ids] = NO_SCORE
        no_threshold = np.flatnonzero(thresholds == NO_SCORE)
        if len(vector_ids) > k:
            thresholds[no_threshold] = np.partition(scores[no_threshold], -k, axis=1)[
                :, -k
            ]
        rows, columns = np.nonzero(
            scores >= np.maximum(thresholds, NO_SCORE + 1)[:, None]
        )
        return np.column_stack([rows, vector_ids[columns], scores[rows, columns]])
