"""Word shingle sets for a block of texts, and the MinHash keys and sketches computed from them within a task.

Each shingle is represented by a 64-bit hash. For two texts of a million words each, a hash collision occurs about once
in ten million comparisons and changes their intersection size by one.
"""

import math
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from claimlens.llm.texts import split_words

_WORD_BITS = 64

# Apply all hash functions to this many shingles at a time, so that the batch stays in the CPU cache.
_SHINGLE_BATCH_SIZE = 1 << 15
_SKETCH_BATCH_BYTES = 1 << 20


class ShingleSets(NamedTuple):
    """The sorted, distinct shingles of text ``i`` are ``hashes[bounds[i] : bounds[i + 1]]``."""

    hashes: np.ndarray
    bounds: np.ndarray

    def sizes(self) -> np.ndarray:
        """Return the number of shingles in each set."""
        return np.diff(self.bounds)

    def each(self) -> Iterator[np.ndarray]:
        """Iterate over the shingle sets."""
        return (self.hashes[start:end] for start, end in pairwise(self.bounds.tolist()))

    def digests(self) -> list[bytes]:
        """Return a 128-bit digest of each set. Equal sets have equal digests."""
        return [xxh3_128_digest(shingles) for shingles in self.each()]


def build_shingle_sets(texts: pa.Array, shingle_words: int) -> ShingleSets:
    """Build the shingle set of each non-null text after ASCII lowercasing.

    A text with fewer than ``shingle_words`` words yields one shingle, and a text with no words yields an empty set.
    """
    words = split_words(pc.ascii_lower(texts))
    distinct_words = words.distinct.cast(pa.large_binary()).to_pylist()
    counts = words.counts()
    padding = shingle_words - 1

    # Zero padding after each text stops shingles from spanning two texts and completes the shingle of a short text.
    padded = np.zeros(len(words.index) + padding * len(counts), np.uint64)
    word_hashes = np.fromiter(
        map(xxh3_64_intdigest, distinct_words), np.uint64, len(distinct_words)
    )
    padded[np.arange(len(words.index)) + padding * words.owners()] = word_hashes[
        words.index
    ]
    window_hashes = np.zeros(max(len(padded) - padding, 0), np.uint64)
    for offset in range(shingle_words):
        window_hashes = _splitmix64_finalize(
            window_hashes + padded[offset : offset + len(window_hashes)]
        )

    starts = words.bounds[:-1] + padding * np.arange(len(counts))
    sizes = np.maximum(counts - padding, counts > 0)
    runs = [
        np.sort(window_hashes[start : start + size])
        for start, size in zip(starts.tolist(), sizes.tolist())
    ]
    hashes = np.concatenate([window_hashes[:0], *runs])
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    is_first = np.ones(len(hashes), bool)
    is_first[1:] = hashes[1:] != hashes[:-1]
    is_first[bounds[:-1][sizes > 0]] = True
    return ShingleSets(
        hashes[is_first], np.concatenate([[0], np.cumsum(is_first)])[bounds]
    )


def compute_half_keys(
    sets: ShingleSets, num_keys: int, minhashes_per_key: int
) -> np.ndarray:
    """Compute ``num_keys`` LSH keys per set, each from its own MinHashes. Keys at different positions never match."""
    # 32-bit values let the CPU multiply and compare several shingles at once (SIMD).
    multipliers = _splitmix64_finalize(
        np.arange(1, num_keys * minhashes_per_key + 1, dtype=np.uint64)
    ).astype(np.uint32) | np.uint32(1)
    non_empty = np.flatnonzero(sets.sizes())
    starts = sets.bounds[non_empty]
    minhashes = np.full(
        (len(multipliers), len(non_empty)), np.iinfo(np.uint32).max, np.uint32
    )
    for offset in range(0, len(sets.hashes), _SHINGLE_BATCH_SIZE):
        batch = sets.hashes[offset : offset + _SHINGLE_BATCH_SIZE].astype(np.uint32)
        batch_sets = slice(
            np.searchsorted(starts, offset, "right") - 1,
            np.searchsorted(starts, offset + len(batch)),
        )
        local_starts = np.maximum(starts[batch_sets] - offset, 0)
        batch_minhashes = [
            np.minimum.reduceat(batch * multiplier, local_starts)
            for multiplier in multipliers
        ]
        minhashes[:, batch_sets] = np.minimum(minhashes[:, batch_sets], batch_minhashes)

    keys = np.zeros((len(sets.bounds) - 1, num_keys), np.uint64)
    keys[non_empty] = np.arange(num_keys) << 32
    for part in minhashes.reshape(minhashes_per_key, num_keys, len(non_empty)):
        keys[non_empty] = _splitmix64_finalize(keys[non_empty] + part.T)
    return keys.view(np.int64)


def parity_sketch(shingles: np.ndarray) -> bytes:
    """Build an XOR bitmap of two to four bits per shingle, where each shingle flips one bit (Sandes et al., 2020).

    Shared shingles cancel out, so the Hamming distance of two sketches never exceeds the size of the sets' symmetric
    difference.
    """
    num_bits = _WORD_BITS * _sketch_words(len(shingles))
    flips = np.bincount(
        (shingles % np.uint64(num_bits)).view(np.int64), minlength=num_bits
    )
    return np.packbits(flips & 1).tobytes()


def find_candidate_pairs(
    members: pa.StructArray, threshold_pct: int, top_k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pair query members (``asks``) with targets (``answers``) in other components, pruning by set size and sketch.

    Returns query indices, target indices and sketch Hamming distances for the ``top_k`` nearest targets of each query.
    """
    nodes, components, sizes = (
        members.field(name).to_numpy() for name in ("node", "component", "size")
    )
    is_query, is_target = (
        members.field(name).to_numpy(zero_copy_only=False)
        for name in ("asks", "answers")
    )
    queries, targets = np.nonzero(
        is_query[:, np.newaxis] & is_target & (components[:, np.newaxis] != components)
    )
    size_mask = 100 * np.minimum(
        sizes[queries], sizes[targets]
    ) >= threshold_pct * np.maximum(sizes[queries], sizes[targets])
    queries = queries[size_mask]
    targets = targets[size_mask]

    distances = _hamming_distances(
        members.field("sketch").to_pylist(), queries, targets
    )
    pairs = np.flatnonzero(
        (100 + threshold_pct) * distances
        <= (100 - threshold_pct) * (sizes[queries] + sizes[targets])
    )
    pairs = pairs[np.lexsort((nodes[targets[pairs]], distances[pairs], queries[pairs]))]
    nearest = pairs[
        np.arange(len(pairs)) - np.searchsorted(queries[pairs], queries[pairs]) < top_k
    ]
    return queries[nearest], targets[nearest], distances[nearest]


def _hamming_distances(
    sketches: list[bytes], left_indices: np.ndarray, right_indices: np.ndarray
) -> np.ndarray:
    """Return the Hamming distance of each pair of sketches, after folding the longer to the length of the shorter."""
    lengths = np.fromiter(map(len, sketches), np.int64)
    distances = np.zeros(len(left_indices), np.int64)
    min_lengths = np.minimum(lengths[left_indices], lengths[right_indices])
    for length in np.unique(min_lengths).tolist():
        folded = np.frombuffer(
            b"".join(_fold_sketch(sketch, length) for sketch in sketches), np.uint64
        )
        folded = folded.reshape(len(sketches), -1)
        pairs = np.flatnonzero(min_lengths == length)
        for batch in np.array_split(
            pairs, math.ceil(len(pairs) * length / _SKETCH_BATCH_BYTES)
        ):
            distances[batch] = np.bitwise_count(
                folded[left_indices[batch]] ^ folded[right_indices[batch]]
            ).sum(axis=1)
    return distances


def _sketch_words(num_shingles: int) -> int:
    """Return the sketch size in 64-bit words: the smallest power of two that provides two bits per shingle."""
    return 1 << (max(2 * num_shingles - 1, 0) // _WORD_BITS).bit_length()


def _fold_sketch(sketch: bytes, length: int) -> bytes:
    """XOR-fold a sketch into the same set's sketch of ``length`` bytes. A shorter sketch is only padded."""
    if len(sketch) <= length:
        return sketch.ljust(length)
    return np.bitwise_xor.reduce(
        np.frombuffer(sketch, np.uint8).reshape(-1, length)
    ).tobytes()


def _splitmix64_finalize(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection in which every output bit depends on all input bits."""
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values = (values ^ (values >> np.uint64(shift))) * np.uint64(multiplier)
    return values ^ (values >> np.uint64(31))
