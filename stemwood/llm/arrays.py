"""NumPy and Arrow building blocks for the work inside a task."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 20


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers one to one, with the finalizer of SplitMix64."""
    mixed = values.view(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(multiplier)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Where groups of these sizes begin when laid end to end, followed by where the last ends."""
    offsets = np.zeros(len(counts) + 1, np.int64)
    np.cumsum(counts, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """``start, start + 1, ...`` with ``count`` numbers for each pair, end to end."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def group_offsets(keys: np.ndarray) -> np.ndarray:
    """The offsets of the stretches of equal neighbouring keys."""
    edges = np.ones(len(keys) + 1, bool)
    edges[1:-1] = keys[1:] != keys[:-1]
    return np.flatnonzero(edges)


def sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """A view whose element ``i`` is the little-endian number in the bytes from ``i`` on."""
    return np.ndarray((len(data) - 7,), "<u8", data, strides=(1,))


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Arrow lists that cut ``values`` at the offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of Arrow strings or binaries without nulls, end to end, and their offsets."""
    wide = values.cast(pa.large_binary())
    _, offsets, data = wide.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        wide.offset : wide.offset + len(wide) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Arrow binaries that cut the bytes of ``data`` at the offsets."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int32)),
        pa.py_buffer(data.tobytes()),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def bounded_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Cut rows into slices whose sizes add up to ``limit`` at most; a larger row stands alone."""
    offsets, first = counts_to_offsets(sizes), 0
    while first < len(sizes):
        end = max(
            first + 1,
            int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1,
        )
        yield slice(first, end)
        first = end


def chunk_by_text_bytes(
    batches: Iterable[pa.RecordBatch], max_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """The batches cut up by the bytes in their ``text`` column, which bounds working memory."""
    for batch in batches:
        for rows in bounded_slices(
            pc.binary_length(batch["text"]).to_numpy(), max_bytes
        ):
            yield batch[rows]


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], min_rows: int
) -> Iterator[pa.RecordBatch]:
    """The batches put together, so that each but the last has at least ``min_rows`` rows."""
    held, n_rows = [], 0
    for batch in batches:
        held.append(batch)
        n_rows += len(batch)
        if n_rows >= min_rows:
            yield pa.concat_batches(held)
            held, n_rows = [], 0
    if n_rows:
        yield pa.concat_batches(held)


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Batches that are sorted by an integer key, cut anew so that no key spans two of them."""
    held: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        keys = batch[key].to_numpy()
        last_group = int(np.searchsorted(keys, keys[-1]))
        if last_group or (held and held[0][key][0] != batch[key][0]):
            yield pa.concat_batches([*held, batch[:last_group]])
            held = []
        held.append(batch[last_group:])
    if held:
        yield pa.concat_batches(held)


def merge_components(
    roots: np.ndarray, first: np.ndarray, second: np.ndarray
) -> np.ndarray:
    """Each node's least connected node, given those so far and more links between nodes."""
    roots = roots.copy()
    while (apart := roots[first] != roots[second]).any():
        first = roots[first[apart]]
        second = roots[second[apart]]
        np.minimum.at(roots, np.maximum(first, second), np.minimum(first, second))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
