"""Plan which piece lengths to pack into each sequence, using only the length histogram.

Based on Krell et al., "Efficient Sequence Packing without Cross-contamination" (2021). Lengths are rounded up to a
grid. All combinations that fill the window are enumerated up to a maximum depth, and non-negative least squares (NNLS)
finds the repeat counts that best fit the histogram. The counts are rounded down, and the remainder is packed greedily.
The cost depends on the window size, not the corpus size.
"""

import math
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np

DEPTH, GRID_STEPS = 4, 256
MAX_PADDING = 0.02

_TOLERANCE = 1e-9
_PIVOTS_PER_STEP = 20


class Pattern(NamedTuple):
    """A layout shared by ``repeats`` sequences. ``pieces`` maps each piece length to its count per sequence."""

    pieces: Mapping[int, int]
    repeats: int

    def tokens(self) -> int:
        """Return the number of tokens in one sequence, excluding padding."""
        return sum(length * count for length, count in self.pieces.items())


def plan(
    histogram: Mapping[int, int],
    window: int,
    max_depth: int = DEPTH,
    grid_steps: int = GRID_STEPS,
) -> list[Pattern]:
    """Return packing patterns that cover the histogram exactly. No piece may be longer than the window."""
    steps = min(grid_steps, window)
    target_counts = np.zeros(steps + 1)
    for length, count in histogram.items():
        target_counts[math.ceil(length * steps / window)] += count
    candidates = _combinations(np.flatnonzero(target_counts).tolist(), steps, max_depth)
    combinations = np.array(
        [(*sizes, *[0] * (max_depth - len(sizes))) for sizes in candidates], np.intp
    ).reshape(-1, max_depth)

    pool, patterns = _PiecePool(histogram, window), []
    for index, repeats in sorted(solve_repeats(combinations, target_counts).items()):
        sizes, remaining_repeats = [
            size for size in combinations[index].tolist() if size
        ], math.floor(round(repeats, 6))
        slots = [
            ((size - 1) * window // steps, size * window // steps) for size in sizes
        ]
        while remaining_repeats and (pieces := pool.pick(slots)):
            patterns.append(pool.take(pool.fill_up(pieces), remaining_repeats))
            remaining_repeats -= patterns[-1].repeats
    while pieces := pool.fill_up(Counter()):
        patterns.append(pool.take(pieces, math.inf))
    return patterns


def plan_with_splits(
    histogram: Mapping[int, int],
    window: int,
    max_depth: int = DEPTH,
    max_padding: float = MAX_PADDING,
) -> tuple[dict[int, list[int]], list[Pattern]]:
    """Return the splits for lengths that pack poorly, and a :func:`plan` for the resulting pieces.

    No combination helps if most pieces fill just over half a window. While padding exceeds ``max_padding`` (excluding
    one sequence), lengths in underfilled patterns are therefore split at 1/2, 1/4, 1/8, etc. of the window.
    """
    if not 0 <= max_padding <= 1:
        raise ValueError("max_padding must be from 0 to 1")
    splits, min_tokens = {length: [length] for length in histogram}, math.ceil(
        (1 - max_padding) * window
    )
    total_tokens = sum(length * count for length, count in histogram.items())
    while True:
        counts = Counter()
        for length, parts in splits.items():
            for part in parts:
                counts[part] += histogram[length]
        patterns = plan(counts, window, max_depth)
        if (
            sum(pattern.repeats for pattern in patterns) - 1
        ) * min_tokens <= total_tokens:
            return {
                length: parts for length, parts in splits.items() if len(parts) > 1
            }, patterns
        lengths_to_split = {
            length
            for pattern in patterns
            if pattern.tokens() < min_tokens
            for length in pattern.pieces
        }
        new_splits = {
            length: _split_length(length, window) for length in lengths_to_split - {1}
        }
        splits = {
            length: [
                subpart for part in parts for subpart in new_splits.get(part, [part])
            ]
            for length, parts in splits.items()
        }


def solve_repeats(
    combinations: np.ndarray, target_counts: np.ndarray
) -> dict[int, float]:
    """Return the positive repeat counts, keyed by row of ``combinations``, that best fit each size's target count.

    Uses the Lawson-Hanson active-set method. It selects no more combinations than there are sizes, so rounding loses
    little. Errors are weighted by size, since short pieces are easy to place afterwards.
    """
    weights = np.sqrt(np.arange(len(target_counts)))
    target = weights * target_counts
    slots = np.ascontiguousarray(combinations.T)
    active = np.zeros(0, np.intp)
    repeats = np.zeros(0)
    columns = np.zeros((0, len(target_counts)))
    for _ in range(_PIVOTS_PER_STEP * len(target_counts) if len(combinations) else 0):
        gains = (weights * (target - repeats @ columns))[slots].sum(axis=0)
        gains[active] = 0
        best = gains.argmax()
        if gains[best] <= _TOLERANCE * (weights * target).max():
            break
        active = np.append(active, best)
        repeats = np.append(repeats, 0)
        columns = np.vstack(
            [
                columns,
                weights * np.bincount(combinations[best], minlength=len(target_counts)),
            ]
        )
        while ((unconstrained := _least_squares(columns, target)) <= 0).any():
            # Step towards the unconstrained solution until the first count reaches 0, then drop it from the active set.
            step_sizes = np.where(
                unconstrained <= 0,
                repeats / np.maximum(repeats - unconstrained, _TOLERANCE),
                np.inf,
            )
            keep_mask = np.arange(len(active)) != step_sizes.argmin()
            active = active[keep_mask]
            repeats = (repeats + step_sizes.min() * (unconstrained - repeats))[
                keep_mask
            ]
            columns = columns[keep_mask]
        repeats = unconstrained
    return dict(zip(active.tolist(), repeats.tolist()))


def _split_length(length: int, window: int) -> tuple[int, int]:
    split_point = window
    while split_point >= length:
        split_point //= 2
    return split_point, length - split_point


def _least_squares(columns: np.ndarray, target: np.ndarray) -> np.ndarray:
    return np.linalg.solve(
        columns @ columns.T + _TOLERANCE * np.eye(len(columns)), columns @ target
    )


def _combinations(
    sizes: Sequence[int], total: int, max_depth: int
) -> Iterator[tuple[int, ...]]:
    """Yield combinations of up to ``max_depth`` sizes that sum to ``total``, largest first. ``sizes`` must ascend."""
    for index in reversed(range(bisect_right(sizes, total))):
        size = sizes[index]
        if size * max_depth < total:
            return
        if size == total:
            yield (size,)
        else:
            yield from (
                (size, *rest)
                for rest in _combinations(
                    sizes[: index + 1], total - size, max_depth - 1
                )
            )


class _PiecePool:
    """Counts of pieces not yet assigned to a sequence, keyed by exact length."""

    def __init__(self, histogram: Mapping[int, int], window: int) -> None:
        self.left = dict(histogram)
        self.lengths = sorted(histogram)
        self.window = window

    def pick(self, slots: Sequence[tuple[int, int]]) -> Counter | None:
        """Select the longest available piece in each slot's (lower, upper] range, or return None if a slot has none."""
        pieces = Counter()
        for lower, upper in slots:
            length = self._longest(upper, pieces)
            if length <= lower:
                return None
            pieces[length] += 1
        return pieces

    def fill_up(self, pieces: Counter) -> Counter:
        """Greedily add the longest available pieces that still fit in the window."""
        remaining_capacity = self.window - sum(
            length * count for length, count in pieces.items()
        )
        while length := self._longest(remaining_capacity, pieces):
            num_added = min(
                remaining_capacity // length, self.left[length] - pieces[length]
            )
            pieces[length] += num_added
            remaining_capacity -= num_added * length
        return pieces

    def take(self, pieces: Counter, max_repeats: float) -> Pattern:
        """Remove up to ``max_repeats`` copies of ``pieces`` from the pool and return them as a pattern."""
        repeats = min(
            max_repeats,
            *(self.left[length] // count for length, count in pieces.items()),
        )
        for length, count in pieces.items():
            self.left[length] -= repeats * count
            if not self.left[length]:
                del self.lengths[bisect_right(self.lengths, length) - 1]
        return Pattern(dict(pieces), repeats)

    def _longest(self, max_length: int, reserved: Counter) -> int:
        candidates = (
            self.lengths[index]
            for index in reversed(range(bisect_right(self.lengths, max_length)))
        )
        return next(
            (length for length in candidates if self.left[length] > reserved[length]), 0
        )
