"""XXH64 hashing of many slices of one buffer, vectorized with NumPy for short slices."""

import numpy as np
import xxhash

from stemwood.llm.arrays import sliding_uint64_view

# The five primes of the XXH64 specification.
_P1, _P2, _P3, _P4, _P5 = np.array(
    [
        0x9E3779B185EBCA87,
        0xC2B2AE3D27D4EB4F,
        0x165667B19E3779F9,
        0x85EBCA77C2B2AE63,
        0x27D4EB2F165667C5,
    ],
    np.uint64,
)
# At this length and above, XXH64 runs a loop that cannot be vectorized across slices.
_STRIPE_BYTES = 32


def hash_slices(
    data: bytes, starts: np.ndarray, lengths: np.ndarray, seed: int
) -> np.ndarray:
    """Hash each slice. ``data`` must have at least 8 bytes of padding after the last slice."""
    words = sliding_uint64_view(np.frombuffer(data, np.uint8))
    hashes = lengths.astype(np.uint64) + _P5 + np.uint64(seed)
    for min_length in range(8, _STRIPE_BYTES, 8):
        rows = np.flatnonzero(lengths >= min_length)
        lane = _rotate_left(words[starts[rows] + min_length - 8] * _P2, 31) * _P1
        hashes[rows] = _rotate_left(hashes[rows] ^ lane, 27) * _P1 + _P4
    tails = words[starts + (lengths & ~7)]
    rows = np.flatnonzero(lengths & 4 > 0)
    hashes[rows] = (
        _rotate_left(hashes[rows] ^ ((tails[rows] & 0xFFFFFFFF) * _P1), 23) * _P2 + _P3
    )
    tails[rows] >>= 32
    for byte in range(3):
        rows = np.flatnonzero(lengths & 3 > byte)
        hashes[rows] = (
            _rotate_left(hashes[rows] ^ (((tails[rows] >> 8 * byte) & 0xFF) * _P5), 11)
            * _P1
        )
    for shift, factor in ((33, _P2), (29, _P3)):
        hashes = (hashes ^ (hashes >> shift)) * factor
    hashes ^= hashes >> 32

    rows = np.flatnonzero(lengths >= _STRIPE_BYTES)
    spans = zip(starts[rows].tolist(), (starts + lengths)[rows].tolist(), strict=True)
    hashes[rows] = [
        xxhash.xxh64_intdigest(data[start:end], seed) for start, end in spans
    ]
    return hashes


def _rotate_left(values: np.ndarray, n_bits: int) -> np.ndarray:
    return (values << n_bits) | (values >> (64 - n_bits))
