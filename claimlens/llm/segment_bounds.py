"""Top-k integer inner product search within score ranges, using segment statistics to prune most pairs.

Over a segment of ``n`` components, ``x . y = n * mean(x) * mean(y) + r``, and by the Cauchy-Schwarz inequality
``|r| <= n * std(x) * std(y)``. Summing over the segments gives lower and upper bounds on a score. Shorter segments
give tighter bounds, so pairs are pruned level by level from coarse to fine, and only the remainder are scored.
"""

from collections.abc import Iterator, Sequence

import numpy as np

# Summaries are stored in single precision, so bounds are widened by this fraction of the product of the two norms.
_BOUND_TOLERANCE = 1e-6

_ANCHOR_BATCH_SIZE = 64
_FIRST_ROWS, _ROWS_AT_ONCE = 128, 2048


def summarize_segments(
    codes: np.ndarray, segment_lengths: Sequence[int]
) -> tuple[np.ndarray, np.ndarray]:
    """Return each vector's segment means and standard deviations, concatenated across levels."""
    values = codes.astype(np.float64)
    means = []
    stds = []
    for sizes in _segment_sizes(codes.shape[1], segment_lengths):
        starts = np.cumsum(sizes) - sizes
        means.append(np.add.reduceat(values, starts, axis=1) / sizes)
        squared_deviations = np.square(values - np.repeat(means[-1], sizes, axis=1))
        stds.append(
            np.sqrt(np.add.reduceat(squared_deviations, starts, axis=1) / sizes)
        )
    return np.hstack(means).astype(np.float32), np.hstack(stds).astype(np.float32)


class Vectors:
    """Integer vectors of equal dimension, with their summaries weighted so that bounds reduce to matrix products."""

    def __init__(
        self,
        ids: np.ndarray,
        labels: np.ndarray,
        codes: np.ndarray,
        summaries: tuple[np.ndarray, np.ndarray],
        segment_lengths: Sequence[int],
    ) -> None:
        self.ids = ids
        self.labels = labels
        self.codes = codes
        sizes = _segment_sizes(codes.shape[1], segment_lengths)
        weights = np.sqrt(np.concatenate(sizes))
        level_ends = np.cumsum([len(level) for level in sizes])[:-1]
        self.centres, spreads = (
            np.split(summary * weights, level_ends, axis=1) for summary in summaries
        )
        slack = np.sqrt(_BOUND_TOLERANCE) * np.linalg.norm(
            codes.astype(np.float64), axis=1
        )
        self.spreads = [np.column_stack([spread, slack]) for spread in spreads]


class RangeSearch:
    """Finds the top ``k`` candidates by score within each range of each anchor.

    ``lows`` and ``highs`` hold the inclusive range bounds, one row per anchor. An anchor's eligible candidates must be
    sorted by id, because a later candidate needs a strictly higher score to replace an earlier one.
    """

    def __init__(
        self,
        anchors: Vectors,
        lows: np.ndarray,
        highs: np.ndarray,
        k: int,
        same_label: bool,
    ) -> None:
        self.anchors = anchors
        self.lows = lows.copy()
        self.highs = highs
        self.k = k
        self.same_label = same_label
        self.eligible = self.scored = 0

    def run(
        self, candidates: Vectors
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return each match's anchor id, range index, candidate id and score, counting ``eligible`` and ``scored`` pairs."""
        results = [np.zeros((3, 0), np.int64)]
        for start in range(0, len(self.anchors.ids), _ANCHOR_BATCH_SIZE):
            anchor_indices = np.arange(
                start, min(start + _ANCHOR_BATCH_SIZE, len(self.anchors.ids))
            )
            top_k = results[0]
            for candidate_indices in _growing_batches(len(candidates.ids)):
                top_k = self._merged(
                    top_k,
                    self._matches(
                        candidates,
                        *self._survivors(candidates, anchor_indices, candidate_indices)
                    ),
                )
            results.append(top_k)
        flat_range_indices, ids, scores = np.hstack(results)
        anchor_indices, range_indices = np.divmod(
            flat_range_indices, self.lows.shape[1]
        )
        return self.anchors.ids[anchor_indices], range_indices, ids, scores

    def _survivors(
        self,
        candidates: Vectors,
        anchor_indices: np.ndarray,
        candidate_indices: np.ndarray,
    ) -> tuple[np.ndarray, ...]:
        """Prune pairs by their score bounds at each level. Return the remaining anchor and candidate indices and pair mask."""
        anchors = self.anchors
        pair_mask = (
            anchors.labels[anchor_indices, np.newaxis]
            == candidates.labels[candidate_indices]
        ) == self.same_label
        pair_mask &= (
            anchors.ids[anchor_indices, np.newaxis] != candidates.ids[candidate_indices]
        )
        self.eligible += int(pair_mask.sum())
        for level in range(len(candidates.centres)):
            anchor_mask = pair_mask.any(axis=1)
            candidate_mask = pair_mask.any(axis=0)
            anchor_indices = anchor_indices[anchor_mask]
            candidate_indices = candidate_indices[candidate_mask]
            pair_mask = pair_mask[anchor_mask].compress(candidate_mask, axis=1)
            centre = (
                anchors.centres[level][anchor_indices]
                @ candidates.centres[level][candidate_indices].T
            )
            spread = (
                anchors.spreads[level][anchor_indices]
                @ candidates.spreads[level][candidate_indices].T
            )
            is_nonempty = self.lows[anchor_indices] <= self.highs[anchor_indices]
            pair_mask &= centre + spread >= np.where(
                is_nonempty, self.lows[anchor_indices], np.inf
            ).min(axis=1, keepdims=True)
            pair_mask &= centre - spread <= np.where(
                is_nonempty, self.highs[anchor_indices], -np.inf
            ).max(axis=1, keepdims=True)
        self.scored += int(pair_mask.sum())
        return anchor_indices, candidate_indices, pair_mask

    def _matches(
        self,
        candidates: Vectors,
        anchor_indices: np.ndarray,
        candidate_indices: np.ndarray,
        pair_mask: np.ndarray,
    ) -> Iterator[np.ndarray]:
        """Score the unpruned pairs exactly, and yield the flat range index, candidate id and score of those in range."""
        for anchor_index, candidate_mask in zip(anchor_indices, pair_mask):
            selected_indices = candidate_indices[candidate_mask]
            scores = (
                candidates.codes.take(selected_indices, axis=0)
                @ self.anchors.codes[anchor_index]
            )
            in_range = (self.lows[anchor_index, :, np.newaxis] <= scores) & (
                scores <= self.highs[anchor_index, :, np.newaxis]
            )
            range_indices, match_indices = in_range.nonzero()
            if len(match_indices):
                yield np.array(
                    [
                        anchor_index * len(in_range) + range_indices,
                        candidates.ids[selected_indices[match_indices]],
                        scores[match_indices],
                    ]
                )

    def _merged(
        self, top_k: np.ndarray, new_matches: Iterator[np.ndarray]
    ) -> np.ndarray:
        """Merge new matches into each range's top ``k``, and raise each full range's lower bound above its k-th score."""
        matches = np.hstack([top_k, *new_matches])
        matches = matches[:, np.lexsort((matches[1], -matches[2], matches[0]))]
        ranks = np.arange(matches.shape[1]) - np.searchsorted(matches[0], matches[0])
        full_ranges, _, kth_scores = matches[:, ranks == self.k - 1]
        self.lows.flat[full_ranges] = kth_scores + 1
        return matches[:, ranks < self.k]


def _segment_sizes(dimensions: int, segment_lengths: Sequence[int]) -> list[np.ndarray]:
    """Return the segment sizes for each level. The last segment may be shorter."""
    return [
        np.diff([*range(0, dimensions, length), dimensions])
        for length in segment_lengths
    ]


def _growing_batches(num_rows: int) -> Iterator[np.ndarray]:
    """Yield batches of row indices, starting small so that the ranges narrow before most rows are scanned."""
    start, batch_size = 0, _FIRST_ROWS
    while start < num_rows:
        yield np.arange(start, min(start + batch_size, num_rows))
        start = start + batch_size
        batch_size = min(2 * batch_size, _ROWS_AT_ONCE)
