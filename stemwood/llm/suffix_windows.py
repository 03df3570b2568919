"""Represent a text's fixed-length windows as suffixes, and find duplicate windows in sorted runs.

A window's anchor is its minimizer: the position whose following bytes have the smallest hash. Equal
windows therefore have their anchor at the same offset. Adjacent windows usually share an anchor, so
one suffix represents all of them. Its key is the text from the anchor to the end of the last window,
then the text from the start of the first window to the anchor, then that prefix's length plus one.

Results are reported as *repeats*: ``n_windows`` consecutive windows from ``start`` in document
``doc_id``. A ``shift`` of 0 means they occur in a document with a smaller id. Otherwise they match
the windows ``shift`` bytes earlier in the same document, and are removed exactly when those are.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from stemwood.llm.arrays import (
    bounded_slices,
    sliding_uint64_view,
    flatten_bytes,
    group_offsets,
    mix64,
    concat_ranges,
    chunk_by_text_bytes,
)
from stemwood.llm.suffix_runs import Suffixes, sliding_byte_view, sort_suffixes

ANCHOR_BYTES = 16
REPEAT_DTYPE = np.dtype(
    [("doc_id", "i8"), ("start", "i4"), ("n_windows", "i4"), ("shift", "i4")]
)

_WINDOWS_PER_BATCH = 60_000
_WINDOWS_PER_SORT = 250_000
# A batch of windows has about 3,000 suffixes, so sampling at this interval takes only a few from each.
_MAX_BATCH_SAMPLING_INTERVAL = 1_000
_POSITION_MASK = np.uint64(0xFFFF)
_HASH_FACTORS = np.array([0x9E3779B97F4A7C15, 0xD1342543DE82EF95], np.uint64)


def anchored_suffixes(
    batches: Iterator[pa.RecordBatch], window: int, one_in: int = 1
) -> Iterator[Suffixes]:
    """Yield suffixes covering every window of each ``text``, without crossing text boundaries.

    When sampling one in ``one_in`` suffixes, only the sampled keys are built. At low sampling
    rates, batches of windows are sampled first and only those are searched for anchors.
    """
    batch_interval = max(one_in // _MAX_BATCH_SAMPLING_INTERVAL, 1)
    for chunk in chunk_by_text_bytes(batches):
        (data, offsets), ids = flatten_bytes(chunk["text"]), chunk["doc_id"].to_numpy()
        batch_starts = np.arange(0, len(data) - window + 1, _WINDOWS_PER_BATCH)
        for base in batch_starts[
            _hash_sample_mask(ids[:1], batch_starts, batch_interval)
        ].tolist():
            segment = data[base : base + _WINDOWS_PER_BATCH + window - 1]
            bounds = offsets - base
            anchors = _find_anchors(segment, window)
            crossing = bounds[(bounds > 0) & (bounds < len(segment)), None] - np.arange(
                1, window
            )
            anchors[crossing[(crossing >= 0) & (crossing < len(anchors))]] = -1
            edges = group_offsets(anchors)
            is_valid = anchors[edges[:-1]] >= 0
            starts = edges[:-1][is_valid]
            sizes = np.diff(edges)[is_valid] + window - 1
            text_idx = np.searchsorted(bounds, starts, "right") - 1
            sampled = _hash_sample_mask(
                ids[text_idx], starts - bounds[text_idx], one_in // batch_interval
            )
            starts = starts[sampled]
            sizes = sizes[sampled]
            text_idx = text_idx[sampled]
            width = _padded_key_width(2 * window - ANCHOR_BYTES)
            keys = _build_rotated_keys(
                segment, starts, sizes, anchors[starts] - starts, width
            )
            yield _build_unsorted_suffixes(
                keys, sizes, ids[text_idx], starts - bounds[text_idx]
            )


def plain_suffixes(
    batches: Iterator[pa.RecordBatch], window: int, one_in: int = 1
) -> Iterator[Suffixes]:
    """Yield one suffix for each ``window`` that `find_duplicate_windows` left unresolved."""
    for batch in filter(len, batches):
        data, offsets = flatten_bytes(batch["window"])
        ids = batch["doc_id"].to_numpy()
        starts = batch["start"].to_numpy()
        sampled = _hash_sample_mask(ids, starts, one_in)
        yield _build_single_window_suffixes(
            data, offsets[:-1][sampled], ids[sampled], starts[sampled], window
        )


def deduplicate_run(run: Suffixes, window: int) -> tuple[Suffixes, np.ndarray]:
    """Keep the earliest occurrence of each key in a run and return the duplicates as repeats."""
    is_duplicate = run.lcps == run.width
    rows = np.flatnonzero(is_duplicate | np.roll(is_duplicate, -1))
    is_first = ~is_duplicate[rows]
    group = np.cumsum(is_first) - 1
    order = rows[np.lexsort((run.starts[rows], run.doc_ids[rows], group))]
    run.doc_ids[rows], run.starts[rows] = ids, starts = (
        run.doc_ids[order],
        run.starts[order],
    )
    shifts = np.diff(starts, prepend=0) * (ids == ids[is_first][group])
    repeats = np.rec.fromarrays(
        [ids, starts, run.lengths[rows] - window, shifts], REPEAT_DTYPE
    )
    distinct = run[np.flatnonzero(~is_duplicate)] if len(rows) else run
    return distinct, _merge_adjacent_repeats(np.asarray(repeats[~is_first]))


def find_duplicate_windows(
    run: Suffixes, low_lcp: int, high_lcp: int, window: int
) -> Iterator[tuple[np.ndarray, Suffixes]]:
    """Find duplicate windows among the distinct suffixes of one sorted range.

    A window can have a duplicate only if its suffix matches a neighbour through the window's end.
    These candidates are sorted as single-window suffixes. Yields the repeats, and the windows left
    unresolved because they may have a duplicate in another range. ``low_lcp`` and ``high_lcp`` are
    the LCPs of the first and last keys with the range's bounds.
    """
    lcps = np.concatenate([[low_lcp], run.lcps[1:], [high_lcp]])
    sizes = run.lengths.astype(np.int64) - 1
    anchor_offsets = run.keys[np.arange(len(run)), sizes].astype(np.int64) - 1
    first_depth = window - anchor_offsets
    counts = (np.maximum(lcps[:-1], lcps[1:]) - first_depth + 1).clip(
        0, sizes - window + 1
    )
    for part in bounded_slices(counts, _WINDOWS_PER_SORT):
        part_lcps = lcps[part.start : part.stop + 1]
        below = np.minimum.accumulate(part_lcps[:-1])
        above = np.minimum.accumulate(part_lcps[:0:-1])[::-1]
        boundary_lcps = np.maximum(below, above)
        rows = part.start + np.flatnonzero(counts[part])
        positions = np.arange(len(rows)) * run.width
        keys = run.keys.take(rows, axis=0).ravel()
        texts = _build_rotated_keys(
            keys, positions, sizes[rows], (sizes - anchor_offsets)[rows], run.width
        ).ravel()
        row = np.repeat(rows, counts[rows])
        offset = concat_ranges(0, counts[rows])
        windows = _build_single_window_suffixes(
            texts,
            concat_ranges(positions, counts[rows]),
            run.doc_ids[row],
            run.starts[row] + offset,
            window,
        )
        is_unresolved = first_depth[row] + offset <= boundary_lcps[row - part.start]
        _, resolved = deduplicate_run(
            sort_suffixes(windows[np.flatnonzero(~is_unresolved)]), window
        )
        unresolved, repeats = deduplicate_run(
            sort_suffixes(windows[np.flatnonzero(is_unresolved)]), window
        )
        yield np.concatenate([resolved, repeats]), unresolved


def _hash_sample_mask(
    ids: np.ndarray, starts: np.ndarray, one_in: int
) -> np.ndarray | slice:
    return (
        mix64(mix64(ids) + starts.astype(np.uint64)) % one_in == 0
        if one_in > 1
        else slice(None)
    )


def _find_anchors(segment: np.ndarray, window: int) -> np.ndarray:
    """Return each window's anchor position, using a sliding minimum that doubles its span per pass."""
    blocks = sliding_uint64_view(segment).copy()
    hashes = blocks[:-8] * _HASH_FACTORS[0]
    hashes ^= hashes >> np.uint64(29)
    hashes += blocks[8:]
    hashes *= _HASH_FACTORS[1]
    minima = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
    span, target_span = 1, window - ANCHOR_BYTES + 1
    while step := min(span, target_span - span):
        minima = np.minimum(minima[:-step], minima[step:])
        span = span + step
    return (minima & _POSITION_MASK).view(np.int64)


def _padded_key_width(n_bytes: int) -> int:
    return n_bytes // 8 * 8 + 8


def _build_rotated_keys(
    data: np.ndarray,
    starts: np.ndarray,
    sizes: np.ndarray,
    rotations: np.ndarray,
    width: int,
) -> np.ndarray:
    """Rotate slices of ``data`` left by ``rotations`` bytes and append the byte ``rotations + 1``."""
    source = sliding_byte_view(np.concatenate([data, np.zeros(width, np.uint8)]), width)
    rows = np.empty((len(starts) + 1, 2 * width), np.uint8)
    target = sliding_byte_view(rows, width)
    row_offsets = np.arange(len(starts)) * 2 * width
    target[row_offsets] = source[starts + rotations]
    target[row_offsets + sizes - rotations] = source[starts]
    target[row_offsets + sizes] = source[-1]
    rows.ravel()[row_offsets + sizes] = rotations + 1
    return rows[:-1, :width].copy()


def _build_single_window_suffixes(
    data: np.ndarray,
    positions: np.ndarray,
    doc_ids: np.ndarray,
    starts: np.ndarray,
    window: int,
) -> Suffixes:
    sizes = np.full(len(positions), window)
    keys = _build_rotated_keys(
        data, positions, sizes, np.zeros_like(sizes), _padded_key_width(window)
    )
    return _build_unsorted_suffixes(keys, sizes, doc_ids, starts)


def _build_unsorted_suffixes(
    keys: np.ndarray, sizes: np.ndarray, doc_ids: np.ndarray, starts: np.ndarray
) -> Suffixes:
    lengths = (sizes + 1).astype(np.uint8)
    return Suffixes(
        keys, lengths, doc_ids, starts.astype(np.int32), np.zeros_like(lengths)
    )


def _merge_adjacent_repeats(repeats: np.ndarray) -> np.ndarray:
    """Merge contiguous repeats that have the same document and shift."""
    repeats = repeats[np.lexsort((repeats["start"], repeats["doc_id"]))]
    previous, current = repeats[:-1], repeats[1:]
    is_group_start = np.ones(len(repeats), bool)
    is_group_start[1:] = (
        (current["doc_id"] != previous["doc_id"])
        | (current["shift"] != previous["shift"])
        | (current["start"] != previous["start"] + previous["n_windows"])
    )
    merged = repeats[is_group_start]
    merged["n_windows"] = np.add.reduceat(
        repeats["n_windows"], np.flatnonzero(is_group_start)
    )
    return merged
