"""Context mixing model for bitwise byte prediction (Mahoney, "Adaptive Weighing of Context Models").

Each n-gram packs a target byte and the five preceding bytes into one integer, with the target in the lowest byte.
Each context of order 0 to 5 predicts the next bit from its own zero and one counts. A logistic mixer takes a weighted
sum of their log-odds, using weights selected by a gate that reflects how many observations the contexts have.
An adaptive probability map (APM) then refines the result.
"""

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np

GRAM_BYTES = 6

# The gate encodes how many contexts meet each count threshold, and whether the longest context is deterministic.
_COUNT_THRESHOLDS = (1, 6, 48)
_NUM_GATES = 2 * (GRAM_BYTES + 1) ** len(_COUNT_THRESHOLDS)
_SHIFTS = np.arange(7, -1, -1)[:, np.newaxis]
_PRIOR_COUNT = np.float32(0.3)

# For each partial byte, the APM has an interpolation knot at every integer log-odds value within this range.
_MAX_LOG_ODDS = 12
_KNOT_ODDS = np.tile(
    1 / (1 + np.exp(-np.arange(-_MAX_LOG_ODDS, _MAX_LOG_ODDS + 2))), 256
)
_KNOT_PRIOR = 16.0
_LEARNING_RATE, _GRAMS_PER_STEP = 0.1, 256
_GRAM_BATCH_SIZE = 1 << 11

# Per context order: counts indexed by (distinct suffix, bit value, bit position), and each n-gram's suffix index.
_BitCounts = list[tuple[np.ndarray, np.ndarray]]


class MixerState(NamedTuple):
    """Learned mixer state. States from multiple mixers are merged by element-wise addition."""

    weight_sums: np.ndarray
    gate_uses: np.ndarray
    knot_ones: np.ndarray
    knot_uses: np.ndarray


def count_contexts(
    ngrams: np.ndarray, frequencies: np.ndarray, orders: Iterable[int]
) -> np.ndarray:
    """Return a two-row array of sorted (context, next byte) keys and their counts.

    Keys encode the full context, so they never collide. Tables concatenated by increasing context order stay sorted.
    """
    tables = []
    for order in orders:
        keys, inverse = np.unique(_context_keys(ngrams, order), return_inverse=True)
        tables.append([keys, np.bincount(inverse, frequencies).astype(np.int64)])
    return np.hstack(tables)


class Mixer:
    """Gated logistic mixer and adaptive probability map over a count table from :func:`count_contexts`."""

    def __init__(
        self, counts: np.ndarray, experience: MixerState | None = None
    ) -> None:
        self.keys = counts[0]
        self.times_before = np.concatenate([[0], np.cumsum(counts[1])])
        self.weights = np.full((GRAM_BYTES, _NUM_GATES), 1 / GRAM_BYTES, np.float32)
        self.gate_uses = np.zeros(_NUM_GATES)
        self.knot_ones, self.knot_uses = np.zeros((2, len(_KNOT_ODDS)))
        if experience is not None:
            weight_sums, self.gate_uses, self.knot_ones, self.knot_uses = experience
            used_mask = self.gate_uses > 0
            self.weights[:, used_mask] = (
                weight_sums.reshape(self.weights.shape)[:, used_mask]
                / self.gate_uses[used_mask]
            )

    def costs(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the code length, in bits, of each n-gram's last byte."""
        knot_probs = (
            (self.knot_ones + _KNOT_PRIOR * _KNOT_ODDS) / (self.knot_uses + _KNOT_PRIOR)
        ).astype(np.float32)
        counts = self._bit_counts(ngrams)
        costs = np.empty(len(ngrams))
        for batch in _batch_slices(len(ngrams), _GRAM_BATCH_SIZE):
            prefixes, bits = _bit_path(ngrams[batch] & 0xFF)
            logits = self._mix(*self._opinions(counts, batch, prefixes))
            knots, fraction = _locate_knots(logits, prefixes)
            apm_prob = (
                knot_probs[knots] * (1 - fraction) + knot_probs[1:][knots] * fraction
            )
            prob_one = (_sigmoid(logits) + apm_prob) / 2
            costs[batch] = -np.log2(np.where(bits, prob_one, 1 - prob_one)).sum(
                axis=0, dtype=np.float64
            )
        return costs

    def learn(self, ngrams: np.ndarray, frequencies: np.ndarray) -> MixerState:
        """Train the mixer weights (with AdaGrad) and the APM online in mini-batches, and return the learned state.

        The n-grams are already in the count table, so each bit is predicted from leave-one-out counts. Otherwise target
        leakage would make the longest context always appear correct.
        """
        counts = self._bit_counts(ngrams)
        grad_sq_sums = np.zeros(self.weights.shape)
        for batch in _batch_slices(len(ngrams), _GRAMS_PER_STEP):
            (prefixes, bits), sample_weight = _bit_path(ngrams[batch] & 0xFF), np.tile(
                frequencies[batch], 8
            )
            log_odds, gates = self._opinions(
                counts, batch, prefixes, withheld=bits.astype(np.float32)
            )
            logits = self._mix(log_odds, gates)

            errors = sample_weight * (bits - _sigmoid(logits)).ravel()
            gradients = np.array(
                [
                    np.bincount(gates.ravel(), errors * x.ravel(), _NUM_GATES)
                    for x in log_odds
                ]
            )
            grad_sq_sums += np.square(gradients)
            self.weights += _LEARNING_RATE * gradients / np.sqrt(grad_sq_sums + 1)
            self.gate_uses += np.bincount(gates.ravel(), sample_weight, _NUM_GATES)

            knots, fraction = _locate_knots(logits, prefixes)
            for knot, knot_weight in ((knots, 1 - fraction), (knots + 1, fraction)):
                np.add.at(
                    self.knot_uses, knot.ravel(), sample_weight * knot_weight.ravel()
                )
                np.add.at(
                    self.knot_ones,
                    knot.ravel(),
                    sample_weight * (knot_weight * bits).ravel(),
                )
        return MixerState(
            (self.weights * self.gate_uses).ravel(),
            self.gate_uses,
            self.knot_ones,
            self.knot_uses,
        )

    def _bit_counts(self, ngrams: np.ndarray) -> _BitCounts:
        """Look up the zero and one counts for each context order and bit position.

        Bytes that share a bit prefix are contiguous in the sorted table, so each count is a single range sum.
        """
        counts_by_order = []
        for order in range(GRAM_BYTES):
            keys, inverse = np.unique(_context_keys(ngrams, order), return_inverse=True)
            counts = np.empty((len(keys), 2, 8), np.float32)
            for batch in _batch_slices(len(keys), _GRAM_BATCH_SIZE):
                batch_keys = keys[batch]
                bounds = np.vstack(
                    [
                        batch_keys & ~0xFF,
                        (batch_keys | 0xFF) + 1,
                        (batch_keys >> _SHIFTS | 1) << _SHIFTS,
                    ]
                )
                start, end = self.keys.searchsorted([bounds[0, 0], bounds[1, -1]])
                low, high, *splits = self.times_before[
                    start + self.keys[start:end].searchsorted(bounds)
                ]
                for bit_pos, (split, bit) in enumerate(
                    zip(splits, batch_keys >> _SHIFTS & 1)
                ):
                    counts[batch, 0, bit_pos], counts[batch, 1, bit_pos] = (
                        split - low,
                        high - split,
                    )
                    low = np.where(bit, split, low)
                    high = np.where(bit, high, split)
            counts_by_order.append((counts, inverse))
        return counts_by_order

    def _opinions(
        self,
        bit_counts: _BitCounts,
        batch: slice,
        prefixes: np.ndarray,
        withheld: np.ndarray | None = None,
    ) -> tuple[list[np.ndarray], np.ndarray]:
        """Return each context's log-odds of a 1 bit and the gate indices, all indexed by (bit position, n-gram)."""
        log_odds = []
        levels = np.zeros((len(_COUNT_THRESHOLDS), *prefixes.shape), np.uint8)
        for counts, inverse in bit_counts:
            zeros, ones = counts.take(inverse[batch], axis=0).transpose(1, 2, 0).copy()
            if withheld is not None:
                zeros = np.maximum(zeros + withheld - 1, 0)
                ones = np.maximum(ones - withheld, 0)
            log_odds.append(np.log((ones + _PRIOR_COUNT) / (zeros + _PRIOR_COUNT)))
            total = zeros + ones
            for level, threshold in zip(levels, _COUNT_THRESHOLDS):
                level += (total >= threshold).view(np.uint8)
        gates = (zeros * ones == 0).astype(np.intp)
        for level in levels:
            gates = gates * (GRAM_BYTES + 1) + level
        return log_odds, gates

    def _mix(self, log_odds: list[np.ndarray], gates: np.ndarray) -> np.ndarray:
        logits = sum(weights[gates] * x for weights, x in zip(self.weights, log_odds))
        return logits.clip(-_MAX_LOG_ODDS, _MAX_LOG_ODDS)


def _context_keys(ngrams: np.ndarray, order: int) -> np.ndarray:
    """Pack each n-gram's last ``order + 1`` bytes into a key, with the context order in the high bits."""
    return order << 8 * GRAM_BYTES | ngrams & (256 ** (order + 1) - 1)


def _batch_slices(count: int, batch_size: int) -> list[slice]:
    return [slice(start, start + batch_size) for start in range(0, count, batch_size)]


def _bit_path(target_bytes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the prefix (with a leading sentinel 1) and value of each bit in each byte, most significant bit first."""
    partial_bytes = (target_bytes + 256) >> _SHIFTS
    return partial_bytes >> 1, partial_bytes & 1


def _locate_knots(
    log_odds: np.ndarray, prefixes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    lower = np.floor(log_odds)
    return (
        prefixes * (2 * _MAX_LOG_ODDS + 2) + lower.astype(np.intp) + _MAX_LOG_ODDS,
        log_odds - lower,
    )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-log_odds))
