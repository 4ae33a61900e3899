"""A per-shard vantage-point tree for maximum inner product search.

Vectors are scaled into the unit ball and mapped onto the unit sphere with an extra coordinate, so that a larger inner
product with a query means a smaller distance to it (Bachrach et al., 2014). The tree is implicit in the row order: each
range holds its vantage point, followed by the nearer half of the remaining rows and then the farther half.
"""

import numpy as np

LEAF_SIZE = 128

# Floating-point tolerance for distances, which are square roots of rounded products.
_DISTANCE_TOLERANCE = 1e-6
# A matrix product may differ from the exact score by this much, relative to the two vector norms.
_SCORE_TOLERANCE = 1e-9


def build_tree(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the row order that forms the tree, and the split radius at each position (0 in leaves)."""
    points, _ = _project_to_unit_sphere(vectors)
    order = np.arange(len(points))
    radii = np.zeros(len(points))
    stack = [(0, len(points))]
    while stack:
        low, high = stack.pop()
        if high - low > LEAF_SIZE:
            # The last row is the farthest from the parent's vantage point, and peripheral points give the best splits.
            vantage = order[high - 1]
            others = order[low : high - 1]
            distances = _distances_to_vantage(points[others], points[vantage])
            ranking = np.argsort(distances, kind="stable")
            middle = _split_index(low, high)
            order[low:high] = [vantage, *others[ranking]]
            radii[low] = distances[ranking[middle - low - 1]]
            stack += [(low + 1, middle), (middle, high)]
    return order, radii


class TopKSearch:
    """Batched search over one tree-ordered shard that keeps the top ``k`` rows for each query."""

    def __init__(
        self,
        ids: np.ndarray,
        vectors: np.ndarray,
        radii: np.ndarray,
        k: int,
        relaxation: float,
    ) -> None:
        self.ids = ids
        self.vectors = vectors
        self.radii = radii
        self.k = k
        self.relaxation = relaxation
        self.points, self.longest = _project_to_unit_sphere(vectors)

    def run(
        self, query_ids: np.ndarray, queries: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each match's query id, row id and inner product. Sets ``compared`` to the number of pairs compared."""
        norms = _l2_norms(queries)
        self.query_ids, self.queries, self.scales = (
            query_ids,
            queries,
            norms * self.longest,
        )
        self.directions = np.pad(queries / norms[:, np.newaxis], ((0, 0), (0, 1)))
        self.best_scores = np.full((len(queries), self.k), -np.inf)
        self.best_ids = np.zeros((len(queries), self.k), np.int64)
        self.homes, self.compared = np.zeros(len(queries), np.int64), 0

        query_indices = np.arange(len(queries))
        self._go_home(0, len(self.ids), query_indices)
        self._visit(0, len(self.ids), query_indices)
        is_match = self.best_scores > -np.inf
        return (
            np.repeat(query_ids, is_match.sum(axis=1)),
            self.best_ids[is_match],
            self.best_scores[is_match],
        )

    def _go_home(self, low: int, high: int, query_indices: np.ndarray) -> None:
        """Descend to the leaf containing each query and scan it first, so that pruning starts from a tight bound."""
        if high - low <= LEAF_SIZE:
            self.homes[query_indices] = low
            self._offer(low, high, query_indices)
        elif len(query_indices):
            is_inside = self._beyond_radius(low, query_indices) < 0
            middle = _split_index(low, high)
            self._go_home(low + 1, middle, query_indices[is_inside])
            self._go_home(middle, high, query_indices[~is_inside])

    def _visit(self, low: int, high: int, query_indices: np.ndarray) -> None:
        if high - low <= LEAF_SIZE:
            self._offer(low, high, query_indices[self.homes[query_indices] != low])
        elif len(query_indices):
            self._offer(low, low + 1, query_indices)
            signed_distances = self._beyond_radius(low, query_indices)
            middle = _split_index(low, high)
            # By the triangle inequality, no point across the split boundary is nearer than the boundary itself.
            self._visit(
                low + 1,
                middle,
                query_indices[signed_distances <= self._reach(query_indices)],
            )
            self._visit(
                middle,
                high,
                query_indices[-signed_distances <= self._reach(query_indices)],
            )

    def _beyond_radius(self, vantage: int, query_indices: np.ndarray) -> np.ndarray:
        return (
            _distances_to_vantage(self.directions[query_indices], self.points[vantage])
            - self.radii[vantage]
        )

    def _worst_cosines(self, query_indices: np.ndarray) -> np.ndarray:
        return self.best_scores[query_indices, -1] / self.scales[query_indices]

    def _reach(self, query_indices: np.ndarray) -> np.ndarray:
        return (
            _cosine_to_euclidean(self._worst_cosines(query_indices)) / self.relaxation
            + _DISTANCE_TOLERANCE
        )

    def _offer(self, low: int, high: int, query_indices: np.ndarray) -> None:
        """Prefilter a range of rows with a matrix product, then merge the candidates into the top k by exact score."""
        cosines = self.directions[query_indices] @ self.points[low:high].T
        self.compared += cosines.size
        is_candidate = (
            cosines
            >= (self._worst_cosines(query_indices) - _SCORE_TOLERANCE)[:, np.newaxis]
        )
        is_candidate &= self.query_ids[query_indices, np.newaxis] != self.ids[low:high]
        has_candidates = is_candidate.any(axis=1)
        columns = np.flatnonzero(is_candidate.any(axis=0))
        query_indices = query_indices[has_candidates]
        is_candidate = is_candidate[has_candidates][:, columns]
        if not len(query_indices):
            return
        # Unlike a matrix product, einsum rounds a pair the same way at any position, so equal vectors tie exactly.
        scores = np.where(
            is_candidate,
            np.einsum(
                "qd,nd->qn", self.queries[query_indices], self.vectors[low + columns]
            ),
            -np.inf,
        )
        candidate_indices = np.argsort(~is_candidate, axis=1, kind="stable")[
            :, : is_candidate.sum(axis=1).max()
        ]
        scores = np.hstack(
            [
                self.best_scores[query_indices],
                np.take_along_axis(scores, candidate_indices, axis=1),
            ]
        )
        ids = np.hstack(
            [self.best_ids[query_indices], self.ids[low + columns][candidate_indices]]
        )
        top_indices = np.lexsort((ids, -scores))[:, : self.k]
        self.best_scores[query_indices] = np.take_along_axis(
            scores, top_indices, axis=1
        )
        self.best_ids[query_indices] = np.take_along_axis(ids, top_indices, axis=1)


def _split_index(low: int, high: int) -> int:
    return (low + 1 + high) // 2


def _l2_norms(vectors: np.ndarray) -> np.ndarray:
    """Return the L2 norms of non-zero vectors, scaling first to avoid overflow or underflow when squaring."""
    max_abs = np.abs(vectors).max(axis=1)
    return max_abs * np.linalg.norm(vectors / max_abs[:, np.newaxis], axis=1)


def _project_to_unit_sphere(vectors: np.ndarray) -> tuple[np.ndarray, float]:
    norms = _l2_norms(vectors)
    max_norm = norms.max()
    return (
        np.column_stack([vectors / max_norm, np.sqrt(1 - (norms / max_norm) ** 2)]),
        max_norm,
    )


def _cosine_to_euclidean(cosines: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * cosines, 0))


def _distances_to_vantage(points: np.ndarray, vantage: np.ndarray) -> np.ndarray:
    return _cosine_to_euclidean(points @ vantage)
