"""Golomb-Rice coding of sorted integers (Golomb coding with a power-of-two divisor).

Deltas between uniformly distributed values are geometrically distributed, so this code is optimal, at about
``log2(span / count) + 1.5`` bits per value. All remainders are stored before all quotients so that decoding can be
vectorized.
"""

import numpy as np


def encode(values: np.ndarray, span: int) -> bytes:
    """Encode a non-empty array of ascending values from 0 up to ``span``. Duplicates are allowed."""
    bit_width = _remainder_bits(len(values), span)
    deltas = np.diff(values, prepend=0)
    remainders = (deltas[:, np.newaxis] >> np.arange(bit_width) & 1).astype(np.uint8)
    stop_positions = np.cumsum((deltas >> bit_width) + 1) - 1
    quotients = np.zeros(stop_positions[-1] + 1, np.uint8)
    quotients[stop_positions] = 1
    return np.packbits(np.concatenate([remainders.ravel(), quotients])).tobytes()


def decode(encoded: bytes, count: int, span: int) -> np.ndarray:
    """Decode the original ``count`` values from the output of :func:`encode`."""
    bit_width = _remainder_bits(count, span)
    bits = np.unpackbits(np.frombuffer(encoded, np.uint8))
    remainders = bits[: count * bit_width].reshape(count, bit_width) @ (
        1 << np.arange(bit_width)
    )
    quotients = np.diff(np.flatnonzero(bits[count * bit_width :]), prepend=-1) - 1
    return np.cumsum((quotients << bit_width) + remainders)


def _remainder_bits(count: int, span: int) -> int:
    return max((span // count).bit_length() - 1, 0)
