"""Heuristic text-quality labellers, and the word-shape features they share with the learned scorer.

Each labeller computes one ratio per text and votes good past one threshold, junk past the other, and abstains in
between. Labellers overlap by design, and none needs to be very accurate, since the label model estimates how reliable
each one is. They assume space-delimited languages and need no word lists.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from claimlens.llm.texts import get_bytes_and_offsets, split_words

GOOD, ABSTAIN, JUNK = 1, 0, -1

# A word's shape is a bitmask of these flags.
(
    LETTER,
    DIGIT,
    PUNCTUATION,
    SYMBOL,
    SHOUTED,
    MARK_RUN,
    SENTENCE_END,
    SHORT,
    STUTTER,
    ECHO,
) = (1 << n for n in range(10))

_PUNCTUATION = b".,;:!?'\"()-"
_SENTENCE_ENDS = b".!?"
_SHORT_BYTES, _RECENT_WORDS = 3, 4


def _byte_flag(byte: int) -> int:
    if byte >= 0x80 or chr(byte).isalpha():
        return LETTER
    return (
        DIGIT
        if chr(byte).isdigit()
        else PUNCTUATION if byte in _PUNCTUATION else SYMBOL
    )


_BYTE_FLAGS = np.array([_byte_flag(byte) for byte in range(256)], np.uint8)


class TextBatch:
    """A batch of non-null texts, with shape flags for every word."""

    def __init__(self, texts: pa.Array) -> None:
        self.words = split_words(texts)
        self.owners = self.words.owners()
        data, offsets = get_bytes_and_offsets(self.words.distinct)
        flags = _BYTE_FLAGS[data]
        self.sizes = np.diff(offsets, append=len(data))
        self.letters = np.add.reduceat(flags == LETTER, offsets, dtype=np.int64)

        last_idx = offsets + self.sizes - 1
        has_mark_run = (self.sizes > 1) & (
            np.minimum(flags[last_idx], flags[last_idx - 1]) >= PUNCTUATION
        )
        vocab_shapes = (
            np.bitwise_or.reduceat(flags, offsets)
            + SHOUTED
            * (
                pc.utf8_is_upper(self.words.distinct).to_numpy(zero_copy_only=False)
                & (self.letters > 2)
            )
            + MARK_RUN * has_mark_run
            + SENTENCE_END
            * (np.isin(data[last_idx], list(_SENTENCE_ENDS)) & ~has_mark_run)
            + SHORT * (self.sizes <= _SHORT_BYTES)
        )
        # Identical words within a text share a term id. ECHO flags the second word of a bigram seen earlier in the text.
        self.terms = (
            pa.array(self.owners << 32 | self.words.index)
            .dictionary_encode()
            .indices.to_numpy()
        )
        prev_terms = self.preceding(self.terms)
        bigrams = (
            pa.array(prev_terms << 32 | self.terms)
            .dictionary_encode()
            .indices.to_numpy()
        )
        self.shapes = (
            vocab_shapes[self.words.index]
            + STUTTER * (self.terms == prev_terms)
            + ECHO * _is_repeat(bigrams)
        )

    def preceding(self, values: np.ndarray) -> np.ndarray:
        """Return the previous word's value for each word, or -1 at the start of a text."""
        return np.where(
            np.diff(self.owners, prepend=-1) == 0, np.roll(values, 1), -1
        ).astype(np.int64)

    def mean(self, values: np.ndarray) -> np.ndarray:
        """Average per-word values over each text, returning 0 for texts with no words."""
        return self.words.sums(values) / np.maximum(self.words.counts(), 1)

    def share(self, required: int = 0, excluded: int = 0) -> np.ndarray:
        """Return the fraction of each text's words that have all ``required`` flags and no ``excluded`` flags."""
        return self.mean(self.shapes & (required | excluded) == required)

    def letter_share(self) -> np.ndarray:
        """Return the fraction of each text's word bytes that are letters."""
        return self.mean(self.letters[self.words.index]) / np.maximum(
            self.mean(self.sizes[self.words.index]), 1
        )

    def fresh_share(self) -> np.ndarray:
        """Return the fraction of each text's words that do not occur in the preceding ``_RECENT_WORDS`` words."""
        is_recent_repeat = np.zeros(len(self.terms), bool)
        for lag in range(1, _RECENT_WORDS + 1):
            is_recent_repeat[lag:] |= self.terms[lag:] == self.terms[:-lag]
        return self.mean(~is_recent_repeat)


class Labeller(NamedTuple):
    """A labelling function with inclusive ``good`` and ``junk`` thresholds.

    Abstains between the thresholds and on texts with fewer than ``min_words`` words.
    """

    measure: Callable[[TextBatch], np.ndarray]
    good: float
    junk: float
    min_words: int = 1

    def vote(self, batch: TextBatch) -> np.ndarray:
        """Return one vote per text."""
        junk_score = (self.measure(batch) - self.good) / (self.junk - self.good)
        too_short = batch.words.counts() < self.min_words
        return np.select(
            [too_short, junk_score <= 0, junk_score >= 1],
            [ABSTAIN, GOOD, JUNK],
            ABSTAIN,
        )


_IRREGULAR_FLAGS = DIGIT | SYMBOL | SHOUTED | MARK_RUN | STUTTER

LABELLERS = {
    "ordinary_words": Labeller(
        lambda batch: batch.share(LETTER, _IRREGULAR_FLAGS), good=0.85, junk=0.6
    ),
    "letters": Labeller(TextBatch.letter_share, good=0.92, junk=0.88, min_words=20),
    "symbols": Labeller(lambda batch: batch.share(SYMBOL), good=0.05, junk=0.25),
    "mark_runs": Labeller(lambda batch: batch.share(MARK_RUN), good=0.05, junk=0.3),
    "shouting": Labeller(lambda batch: batch.share(SHOUTED), good=0.05, junk=0.35),
    "function_words": Labeller(
        lambda batch: batch.share(LETTER | SHORT, _IRREGULAR_FLAGS),
        good=0.2,
        junk=0.12,
        min_words=20,
    ),
    "sentences": Labeller(
        lambda batch: batch.share(SENTENCE_END, _IRREGULAR_FLAGS),
        good=0.04,
        junk=0.02,
        min_words=40,
    ),
    "stutter": Labeller(lambda batch: batch.share(STUTTER), good=0.05, junk=0.3),
    "variety": Labeller(TextBatch.fresh_share, good=0.85, junk=0.65, min_words=8),
    "echoes": Labeller(
        lambda batch: batch.share(ECHO), good=0.25, junk=0.55, min_words=20
    ),
}


def apply_labellers(batch: TextBatch) -> np.ndarray:
    """Return the vote matrix, with one row per text and one column per labeller."""
    return np.column_stack(
        [labeller.vote(batch) for labeller in LABELLERS.values()]
    ).astype(np.int8)


def _is_repeat(codes: np.ndarray) -> np.ndarray:
    """Return whether each code occurred earlier. Codes must be numbered in order of first occurrence."""
    return np.diff(np.maximum.accumulate(codes), prepend=-1) == 0
