"""Golomb coding of sorted integers with a power-of-two divisor (Rice, 1979).

The encoding stores the fixed-width remainders of all deltas, followed by their quotients in unary. Storing the two
separately takes no extra space and allows vectorized decoding. ``n`` values distributed over a range of size ``span``
take about ``log2(span / n) + 1.5`` bits each.
"""

import math

import numpy as np


def encode(values: np.ndarray, span: int) -> bytes:
    """Encode ascending values from 0 up to ``span``. Duplicates are allowed."""
    width = _remainder_width(len(values), span)
    deltas = np.diff(values, prepend=0).astype("<i8", copy=False)
    remainders = np.unpackbits(
        deltas.view(np.uint8).reshape(-1, 8), axis=1, count=width, bitorder="little"
    )
    unary_ends = np.cumsum((deltas >> width) + 1)
    quotients = np.zeros(unary_ends[-1] if len(unary_ends) else 0, np.uint8)
    quotients[unary_ends - 1] = 1
    return np.packbits(
        np.concatenate([remainders.ravel(), quotients]), bitorder="little"
    ).tobytes()


def decode(encoded: bytes, count: int, span: int) -> np.ndarray:
    """Decode the output of `encode` into the original ``count`` values."""
    width = _remainder_width(count, span)
    blocks = np.ndarray(len(encoded) + 1, "<i8", encoded + bytes(8), strides=(1,))
    bit_offsets = np.arange(count) * width
    remainders = (blocks[bit_offsets >> 3] >> (bit_offsets & 7)) & ((1 << width) - 1)
    byte, bit = divmod(count * width, 8)
    stop_positions = np.flatnonzero(
        np.unpackbits(np.frombuffer(encoded, np.uint8)[byte:], bitorder="little")[
            bit:
        ].view(bool)
    )
    return ((stop_positions - np.arange(count)) << width) + np.cumsum(remainders)


def _remainder_width(count: int, span: int) -> int:
    """Return a near-optimal bit width for geometric deltas, capped to fit in an 8-byte read at any bit offset."""
    return min(56, max(0, round(math.log2(math.log(2) * span / max(count, 1)))))
