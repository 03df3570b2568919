"""Golomb coding of sorted integers with a power-of-two divisor (Rice coding)."""

import math

import numpy as np


def encode_sorted(values: np.ndarray) -> bytes:
    """Delta-encode ascending non-negative integers in about log2(mean delta) + 1.5 bits each.

    The first byte holds the remainder bit width. It is followed by all remainders, then all
    quotients in unary, so that decoding can be vectorized.
    """
    deltas = np.diff(values, prepend=0)
    width = (
        max(0, round(math.log2(math.log(2) * max(deltas.mean(), 1))))
        if len(deltas)
        else 0
    )
    remainders = ((deltas[:, None] >> np.arange(width)) & 1).astype(np.uint8)
    unary_ends = np.cumsum((deltas >> width) + 1)
    unary = np.zeros(unary_ends.max(initial=0), np.uint8)
    unary[unary_ends - 1] = 1
    return (
        bytes([width])
        + np.packbits(np.concatenate([remainders.ravel(), unary])).tobytes()
    )


def decode_sorted(code: bytes, count: int) -> np.ndarray:
    """Decode the ``count`` integers encoded by `encode_sorted`."""
    width = code[0]
    bits = np.unpackbits(np.frombuffer(code, np.uint8)[1:])
    remainders = bits[: count * width].reshape(count, width) @ (1 << np.arange(width))
    quotients = np.diff(np.flatnonzero(bits[count * width :]), prepend=-1) - 1
    return np.cumsum((quotients << width) + remainders)
