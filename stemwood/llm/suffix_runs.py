"""Sort suffixes into runs, front-encode the runs, and merge them with loser trees.

A run stores the longest common prefix (LCP) length of each key with the previous key. Front coding
omits those bytes, and merging uses the LCPs to skip comparisons, as in Bingmann, Eberle and Sanders,
"Engineering parallel string sorting" (2017).
"""

from collections.abc import Sequence
from dataclasses import dataclass, fields, replace
from typing import Self

import numpy as np
import pyarrow as pa

from stemwood.llm.arrays import sliding_uint64_view, group_offsets, counts_to_offsets

# Sentinel LCP for an exhausted run, which sorts after every key.
_EXHAUSTED = -1
_MAX_TREES = 2_048
_SAMPLES_PER_TREE = 8


@dataclass(frozen=True)
class Suffixes:
    """A columnar batch of suffixes.

    ``keys`` has one row per suffix: ``lengths`` significant bytes followed by zero padding. The
    last significant byte is never zero. ``doc_ids`` and ``starts`` give each suffix's document and
    offset. In a sorted run, ``lcps`` holds the LCP of each padded row with the previous row.
    """

    keys: np.ndarray
    lengths: np.ndarray
    doc_ids: np.ndarray
    starts: np.ndarray
    lcps: np.ndarray

    def __len__(self) -> int:
        return len(self.keys)

    def __getitem__(self, rows: np.ndarray | slice) -> Self:
        columns = (getattr(self, field.name) for field in fields(self))
        if isinstance(rows, slice):
            return type(self)(*(column[rows] for column in columns))
        return type(self)(*(column.take(rows, axis=0) for column in columns))

    @classmethod
    def concatenate(cls, parts: Sequence[Self]) -> Self:
        """Concatenate ``parts`` in order."""
        names = (field.name for field in fields(cls))
        return cls(
            *(np.concatenate([getattr(part, name) for part in parts]) for name in names)
        )

    @property
    def width(self) -> int:
        """The padded key width in bytes, a multiple of eight. This is also the LCP of equal keys."""
        return self.keys.shape[1]

    @property
    def strings(self) -> np.ndarray:
        """The keys as NumPy byte strings."""
        return self.keys.view(f"S{self.width}")[:, 0]


def sliding_byte_view(data: np.ndarray, width: int) -> np.ndarray:
    """Return a view whose element ``i`` is the ``width`` bytes at offset ``i``, for bulk copying."""
    return np.ndarray((data.size - width + 1,), f"V{width}", data, strides=(1,))


def common_prefix_lengths(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the row-wise LCPs of two byte arrays, comparing eight bytes at a time."""
    lhs, rhs = np.broadcast_arrays(left.view("<u8"), right.view("<u8"))
    differs = lhs != rhs
    differs[:, -1] = True
    rows = np.arange(len(differs))
    blocks = differs.argmax(axis=1)
    return 8 * blocks + _count_common_prefix_bytes(lhs[rows, blocks], rhs[rows, blocks])


def _count_common_prefix_bytes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Count the leading bytes shared by each pair of little-endian blocks."""
    difference = left ^ right
    return np.bitwise_count((difference - np.uint64(1)) & ~difference) >> 3


def sort_suffixes(suffixes: Suffixes) -> Suffixes:
    """Sort suffixes into a run by their leading bytes, reading further only to break ties."""
    digits = suffixes.keys.view(">u4")
    order = np.arange(len(suffixes))
    tied = np.arange(len(suffixes))
    ranks = digits[:, 0].astype(np.uint64)
    for column in range(1, digits.shape[1]):
        values = ranks << np.uint64(32) | digits[order[tied], column]
        by_value = np.argsort(values)
        order[tied] = order[tied[by_value]]
        sizes = np.diff(group_offsets(values[by_value]))
        tied = tied[np.repeat(sizes > 1, sizes)]
        sizes = sizes[sizes > 1]
        ranks = np.repeat(np.arange(len(sizes), dtype=np.uint64), sizes)
    run = suffixes[order]
    run.lcps[:1], run.lcps[1:] = 0, common_prefix_lengths(run.keys[1:], run.keys[:-1])
    return run


def front_encode(run: Suffixes) -> bytes:
    """Serialize and compress a run, omitting the prefix each key shares with the previous key."""
    lcps = run.lcps.copy()
    lcps[:1] = 0
    planes = [
        run.keys[_unshared_bytes_mask(lcps, run.lengths, run.width)],
        lcps,
        run.lengths,
        *run.doc_ids.view(np.uint8).reshape(-1, 8).T,
        *run.starts.view(np.uint8).reshape(-1, 4).T,
    ]
    codec = pa.Codec("zstd", 3)
    header = np.array([len(run), len(planes[0]), run.width], np.int64)
    return b"".join(
        [header.tobytes(), *(codec.compress(plane.tobytes()) for plane in planes)]
    )


def front_decode(code: bytes) -> Suffixes:
    """Decode a run serialized by `front_encode`."""
    n, n_unshared, width = np.frombuffer(code, np.int64, 3).tolist()
    data = np.frombuffer(
        pa.decompress(code[24:], n_unshared + 14 * n, "zstd"), np.uint8
    )
    planes = data[n_unshared:].reshape(14, n)
    lcps, lengths = planes[:2].copy()
    keys = np.zeros((n, width), np.uint8)
    keys[_unshared_bytes_mask(lcps, lengths, width)] = data[:n_unshared]
    # Restore the shared prefixes by forward-filling each column from the last row that stored it.
    fill_rows = np.arange(n)
    for column in range(lcps.max(initial=0)):
        fill_rows = fill_rows[lcps[fill_rows] > column]
        fill_starts = np.maximum.accumulate(fill_rows * (lcps[fill_rows - 1] <= column))
        keys[fill_rows, column] = keys[fill_starts - 1, column]
    doc_ids = planes[2:10].T.copy().view(np.int64)[:, 0]
    return Suffixes(
        keys, lengths, doc_ids, planes[10:].T.copy().view(np.int32)[:, 0], lcps
    )


def _unshared_bytes_mask(
    lcps: np.ndarray, lengths: np.ndarray, width: int
) -> np.ndarray:
    prefix_masks = np.tri(width + 1, width, -1, bool)
    return prefix_masks.take(lengths, axis=0) > prefix_masks.take(lcps, axis=0)


def merge_runs(suffixes: Suffixes, run_sizes: Sequence[int]) -> Suffixes:
    """Merge concatenated sorted runs into a single sorted run.

    The keys are partitioned into many small ranges, each with a loser tree over its slice of every
    run. The trees advance in lockstep, so each comparison is vectorized across all of them.
    """
    if len(run_sizes) <= 1:
        return suffixes
    n_leaves = 1 << (len(run_sizes) - 1).bit_length()
    bounds = _partition_runs_for_trees(suffixes, run_sizes, n_leaves)
    sizes = np.diff(bounds, axis=0).sum(axis=1)
    by_size = np.argsort(-sizes)[: np.count_nonzero(sizes)]
    out_offsets = counts_to_offsets(sizes)[by_size]
    sizes = sizes[by_size]

    next_lcps = np.append(suffixes.lcps[1:], 0).astype(np.int16)
    next_lcps[bounds - 1] = _EXHAUSTED
    leaves = np.repeat(np.arange(len(run_sizes)), run_sizes)
    trees = _LoserTrees(suffixes.keys, bounds[by_size], bounds[by_size + 1])
    order = np.empty(len(suffixes), np.int64)
    lcps = np.empty(len(suffixes), np.uint8)
    for step, n_trees in enumerate(np.searchsorted(-sizes, -np.arange(sizes[0]))):
        winners = order[out_offsets[:n_trees] + step] = trees.winners[:n_trees]
        lcps[out_offsets[:n_trees] + step] = trees.winner_lcps[:n_trees]
        trees.replay(leaves[winners], winners + 1, next_lcps[winners])

    merged = replace(suffixes[order], lcps=lcps)
    boundaries = out_offsets[out_offsets > 0]
    lcps[boundaries] = common_prefix_lengths(
        merged.keys[boundaries], merged.keys[boundaries - 1]
    )
    return merged


def _partition_runs_for_trees(
    suffixes: Suffixes, run_sizes: Sequence[int], n_leaves: int
) -> np.ndarray:
    """Return each tree's start index in every run, one row per tree, plus a row of end indices."""
    strings = suffixes.strings
    offsets = counts_to_offsets(run_sizes)
    n_trees = min(_MAX_TREES, len(suffixes) // (2 * n_leaves) + 1)
    sample_idx = np.random.default_rng(0).integers(
        len(strings), size=n_trees * _SAMPLES_PER_TREE
    )
    splitters = np.sort(strings[sample_idx])[_SAMPLES_PER_TREE::_SAMPLES_PER_TREE]
    bounds = np.zeros((n_trees + 1, n_leaves), np.int64)
    for leaf, (start, end) in enumerate(zip(offsets, offsets[1:])):
        bounds[0, leaf], bounds[-1, leaf] = start, end
        bounds[1:-1, leaf] = start + np.searchsorted(strings[start:end], splitters)
    return bounds


class _LoserTrees:
    """Tournament trees whose nodes store the loser of a match and its LCP with the winner."""

    def __init__(self, keys: np.ndarray, heads: np.ndarray, ends: np.ndarray):
        self._keys = keys
        self._blocks = sliding_uint64_view(keys.ravel())
        n_trees, self._n_leaves = heads.shape
        losers = np.zeros_like(heads)
        loser_lcps = np.zeros(heads.shape, np.int16)
        candidates = heads.ravel()
        lcps = np.where(heads < ends, np.int16(0), _EXHAUSTED).ravel()
        while n_matches := len(candidates) // (2 * n_trees):
            candidates, lcps, level_losers, level_loser_lcps = self._play(
                candidates[::2], lcps[::2], candidates[1::2], lcps[1::2]
            )
            losers[:, n_matches : 2 * n_matches] = level_losers.reshape(n_trees, -1)
            loser_lcps[:, n_matches : 2 * n_matches] = level_loser_lcps.reshape(
                n_trees, -1
            )
        self._losers = losers.ravel()
        self._loser_lcps = loser_lcps.ravel()
        self.winners, self.winner_lcps = candidates, lcps

    def replay(
        self, leaves: np.ndarray, candidates: np.ndarray, lcps: np.ndarray
    ) -> None:
        """Replay the first ``len(leaves)`` trees from leaf to root with each winning run's next key."""
        roots = np.arange(len(leaves)) * self._n_leaves
        node = leaves + self._n_leaves
        for _ in range(self._n_leaves.bit_length() - 1):
            node >>= 1
            idx = roots + node
            candidates, lcps, self._losers[idx], self._loser_lcps[idx] = self._play(
                candidates, lcps, self._losers[idx], self._loser_lcps[idx]
            )
        self.winners, self.winner_lcps = candidates, lcps

    def _play(
        self,
        left: np.ndarray,
        left_lcps: np.ndarray,
        right: np.ndarray,
        right_lcps: np.ndarray,
    ) -> tuple[np.ndarray, ...]:
        """Return the winners, their LCPs, the losers, and the losers' LCPs with the winners.

        Both input LCPs are relative to the last key the tree emitted. The longer LCP wins without
        reading the keys; on a tie, the keys are compared starting at that depth.
        """
        right_wins = right_lcps > left_lcps
        loser_lcps = np.minimum(left_lcps, right_lcps)
        tied = np.flatnonzero((left_lcps == right_lcps) & (left_lcps != _EXHAUSTED))
        depths = loser_lcps[tied]
        right_wins[tied], loser_lcps[tied] = self._compare(
            left[tied], right[tied], depths
        )
        winners = np.where(right_wins, right, left)
        return (
            winners,
            np.maximum(left_lcps, right_lcps),
            left + right - winners,
            loser_lcps,
        )

    def _compare(
        self, left: np.ndarray, right: np.ndarray, depths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return whether the right key is smaller, and the LCP, for pairs equal up to ``depths``."""
        width = self._keys.shape[1]
        left = left * width
        right = right * width
        depths = np.minimum(depths, width - 8)
        lhs = self._blocks[left + depths]
        rhs = self._blocks[right + depths]
        # Most keys differ within eight bytes. For the rest, skip to the first differing block.
        tied = np.flatnonzero(lhs == rhs)
        if len(tied):
            offsets = np.minimum(
                depths[tied, None] + np.arange(8, width + 1, 8), width - 8
            )
            left, right = left[tied], right[tied]
            differs = (
                self._blocks[left[:, None] + offsets]
                != self._blocks[right[:, None] + offsets]
            )
            differs[:, -1] = True
            depths[tied] = mismatch = offsets[
                np.arange(len(tied)), differs.argmax(axis=1)
            ]
            lhs[tied], rhs[tied] = (
                self._blocks[left + mismatch],
                self._blocks[right + mismatch],
            )
        return rhs.byteswap() < lhs.byteswap(), depths + _count_common_prefix_bytes(
            lhs, rhs
        )
