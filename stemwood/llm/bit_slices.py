"""Bit-sliced Hamming distance search over 64-bit fingerprints, comparing 64 at a time.

A *block* is 64 consecutive fingerprints. Its bit *plane* ``p`` is one word holding bit ``p`` of
each, with one *lane* per fingerprint. A single XOR compares a query bit with a whole plane.
Mismatches accumulate in bitwise counters, and a block is pruned once all lanes exceed the radius.
"""

from collections.abc import Iterator

import numpy as np

from stemwood.llm.arrays import bounded_slices, concat_ranges

LANES = 64

_ALL_LANES = ~np.uint64(0)
_LOWER_LANE_MASKS = np.array([(1 << n) - 1 for n in range(LANES + 1)], np.uint64)
_PLANES_BETWEEN_CHECKS = 8
_COMPARISONS_PER_STEP = 16_384


def to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose fingerprints so that ``planes[p, b]`` holds bit ``p`` of each in block ``b``."""
    padded = np.zeros(-(-len(fingerprints) // LANES) * LANES, "<u8")
    padded[: len(fingerprints)] = fingerprints
    return np.packbits(_unpack_bits(padded).T.copy(), axis=1, bitorder="little").view(
        "<u8"
    )


def find_pairs_within_radius(
    fingerprints: np.ndarray, ends: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of index pairs ``i < j < ends[i]`` with Hamming distance at most ``radius``."""
    planes = to_bit_planes(fingerprints)
    queries = np.flatnonzero(ends > np.arange(len(ends)) + 1)
    first_blocks = (queries + 1) // LANES
    n_blocks = (ends[queries] - 1) // LANES - first_blocks + 1
    for chunk in bounded_slices(n_blocks, _COMPARISONS_PER_STEP):
        query = np.repeat(queries[chunk], n_blocks[chunk])
        block = concat_ranges(first_blocks[chunk], n_blocks[chunk])
        lanes = _mask_lanes_before(ends[query], block) & ~_mask_lanes_before(
            query + 1, block
        )
        query, block, lanes = _find_lanes_within_radius(
            planes, fingerprints, query, block, lanes, radius
        )
        row, lane = np.nonzero(_unpack_bits(lanes))
        yield query[row], block[row] * LANES + lane


def _unpack_bits(words: np.ndarray) -> np.ndarray:
    return np.unpackbits(words.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")


def _mask_lanes_before(position: np.ndarray, block: np.ndarray) -> np.ndarray:
    return _LOWER_LANE_MASKS[np.clip(position - block * LANES, 0, LANES)]


def _find_lanes_within_radius(
    planes: np.ndarray,
    fingerprints: np.ndarray,
    query: np.ndarray,
    block: np.ndarray,
    lanes: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Filter ``(query, block, lanes)`` comparisons down to the lanes within the radius.

    ``counter_bits[k]`` holds bit ``k`` of every lane's mismatch counter. The counters are
    initialized to overflow after ``radius + 1`` mismatches, which clears the lane from the mask.
    """
    n_bits = max(radius.bit_length(), 1)
    bias = 2**n_bits - 1 - radius
    counter_bits = [
        np.full(len(query), _ALL_LANES * (bias >> k & 1)) for k in range(n_bits)
    ]
    for first_plane in range(0, len(planes), _PLANES_BETWEEN_CHECKS):
        query_bits = fingerprints[query]
        for plane in range(first_plane, first_plane + _PLANES_BETWEEN_CHECKS, 2):
            plane_pair = plane, plane + 1
            mismatches = (
                planes[p][block] ^ (_ALL_LANES * ((query_bits >> p) & 1))
                for p in plane_pair
            )
            counter_bits[0], carry = _carry_save_add(counter_bits[0], *mismatches)
            for k in range(1, n_bits):
                counter_bits[k], carry = (
                    counter_bits[k] ^ carry,
                    counter_bits[k] & carry,
                )
            lanes = lanes & ~carry
        active = np.flatnonzero(lanes)
        query, block, lanes, *counter_bits = (
            array[active] for array in (query, block, lanes, *counter_bits)
        )
        if not len(active):
            break
    return query, block, lanes


def _carry_save_add(
    a: np.ndarray, b: np.ndarray, c: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sum and carry bits of ``a + b + c`` for every lane."""
    partial_sum = a ^ b
    return partial_sum ^ c, (a & b) | (partial_sum & c)
