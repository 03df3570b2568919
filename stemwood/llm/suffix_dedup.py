"""Remove repeated passages with a sparse suffix array, built by a distributed merge sort.

The sort follows Bingmann, Sanders and Schimek, "Communication-efficient string sorting" (2020):

1. Sample the suffixes to choose splitters that divide the key space into evenly sized ranges.
2. Each task sorts its suffixes into runs, partitions them at the splitters, and front-encodes them.
3. The owner of a range merges its runs with LCP-aware loser trees and finds repeats from the LCPs.

When there are more ranges than the fan-out, runs are shuffled in several levels to successively
smaller groups of ranges. Suffixes are deduplicated before every shuffle, so even a passage shared
by a third of the corpus reaches its owner only once per run. See `stemwood.llm.suffix_windows` for
which suffixes are sorted and why no repeat is missed.

Every level keeps a copy of the runs on disk. A multi-level sort therefore stages the runs in the
shared folder and processes them in waves of a few groups, keeping peak disk usage near one level's.
"""

import math
import zlib
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import count, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stemwood.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    to_list_array,
    counts_to_offsets,
    concat_ranges,
    chunk_by_text_bytes,
)
from stemwood.llm.documents import store
from stemwood.llm.selection import (
    select_non_null_texts,
    filter_by_ids,
    exclude_rows_by_ids,
)
from stemwood.llm.suffix_runs import (
    Suffixes,
    common_prefix_lengths,
    front_encode,
    front_decode,
    merge_runs,
    sort_suffixes,
)
from stemwood.llm.suffix_windows import (
    ANCHOR_BYTES,
    REPEAT_DTYPE,
    anchored_suffixes,
    deduplicate_run,
    plain_suffixes,
    find_duplicate_windows,
)
from stemwood.operators.frames import union_all
from stemwood.operators.ordering import assign_ids
from stemwood.workspace import iter_batches

_MAX_WINDOW = 128
_SAMPLES_PER_RANGE = 64
_MAX_PARTITIONS = 100_000
_N_WAVES = 8
# A message holds a run of keys in [``low``, ``high``), plus repeats found in earlier stages.
_MESSAGE_SCHEMA = "owner long, low binary, high binary, run binary, repeats binary"
_MESSAGE_ARROW_SCHEMA = pa.schema(
    [
        ("owner", pa.int64()),
        *((name, pa.binary()) for name in ("low", "high", "run", "repeats")),
    ]
)
_FINDINGS_SCHEMA = "doc_id long, start int, n_windows int, shift int, window binary"
_RESULT_SCHEMA = "doc_id long, n_bytes long, removed array<struct<start long, end long>>, kept binary"


def remove_repeated_passages(
    docs: DataFrame, window: int = 50, run_size: int = 400_000, fan_out: int = 256
) -> DataFrame:
    """Remove every span of ``window`` bytes that also occurs in a document with a smaller id.

    For each document, returns its UTF-8 length ``n_bytes``, the maximal ``removed`` spans (0-based
    ``start``, exclusive ``end``), and the ``kept`` bytes, where a removal may split a character.
    Matching is byte-exact, uses the original input, and never crosses document boundaries. Passages
    repeated only within a single document are kept.

    Null text is treated as empty. A very long text is sorted in several runs but trimmed by one
    task. Rows with a null id are dropped, rows are deduplicated by id, and other columns are
    ignored. A task holds about ``run_size`` suffixes at a time and sends them to at most
    ``fan_out`` other tasks; neither setting affects the result.
    """
    if not ANCHOR_BYTES <= window <= _MAX_WINDOW:
        raise ValueError(f"A window must have {ANCHOR_BYTES} to {_MAX_WINDOW} bytes")
    if fan_out < 2:
        raise ValueError("The fan-out must be 2 or more")
    texts = select_non_null_texts(docs)
    # Fix the row order so that a retried task emits identical messages.
    sorted_texts = texts.sortWithinPartitions("doc_id")
    repeats = _merge_sort(
        sorted_texts, _SortTasks(anchored_suffixes, window, run_size), fan_out
    )
    # Re-sort the few windows that may have a duplicate in another range, keyed by their own bytes.
    unresolved = repeats.filter("window IS NOT NULL")
    if not unresolved.isEmpty():
        second_pass = _merge_sort(
            unresolved, _SortTasks(plain_suffixes, window, run_size), fan_out
        )
        repeats = repeats.union(second_pass)
    # Shuffle only the texts that have spans to remove.
    affected_ids = store(repeats.filter("shift = 0").select("doc_id").distinct())
    repeats_by_doc = (
        filter_by_ids(repeats.filter("window IS NULL"), affected_ids)
        .repartition("doc_id")
        .groupBy("doc_id")
        .agg(F.collect_list(F.struct("start", "n_windows", "shift")).alias("repeats"))
    )
    trimmed = filter_by_ids(texts, affected_ids).join(repeats_by_doc, "doc_id")
    trimmed = trimmed.mapInArrow(
        partial(_remove_repeated_spans, window=window), _RESULT_SCHEMA
    )
    unchanged = exclude_rows_by_ids(texts, affected_ids)
    return trimmed.union(
        unchanged.selectExpr("doc_id", "octet_length(text)", "array()", "binary(text)")
    )


def _merge_sort(df: DataFrame, tasks: "_SortTasks", fan_out: int) -> DataFrame:
    """Sort the suffixes of ``df`` and return a stored table of repeats and unresolved windows.

    Ranges are numbered in key order. At each level, a *group* consists of ``span`` ranges and its
    runs are spread over ``span`` owners. At the last level, each owner handles exactly one range.
    """
    ranked = assign_ids(
        store(df.mapInArrow(tasks.sample, "key binary")), ["key"], "rank"
    )
    splitters = ranked.filter(f"rank % {_SAMPLES_PER_RANGE} = 0").selectExpr(
        f"rank DIV {_SAMPLES_PER_RANGE} AS range", "key"
    )
    n_ranges = splitters.count() + 1
    n_levels = next(n for n in count(1) if fan_out**n >= n_ranges)
    fan = next(n for n in count(1) if n**n_levels >= n_ranges)
    span = fan ** (n_levels - 1)
    top_splitters = sorted(
        row.key for row in splitters.filter(f"range % {span} = 0").collect()
    )
    messages = df.mapInArrow(
        partial(tasks.send, cuts=top_splitters, span=span), _MESSAGE_SCHEMA
    )
    exchange = partial(_shuffle_and_merge_runs, tasks=tasks, span=span, fan=fan)
    if n_levels == 1:
        return exchange(messages, splitters, n_ranges)
    splitters, wave_size = store(splitters), span * math.ceil(
        n_ranges / span / _N_WAVES
    )
    return union_all(
        exchange(
            wave_messages,
            splitters.filter(f"range DIV {wave_size} = {wave}"),
            wave_size,
        )
        for wave, wave_messages in iter_batches(
            messages, F.expr(f"owner DIV {wave_size}")
        )
    )


def _shuffle_and_merge_runs(
    messages: DataFrame,
    splitters: DataFrame,
    n_owners: int,
    tasks: "_SortTasks",
    span: int,
    fan: int,
) -> DataFrame:
    """Shuffle and merge the runs of adjacent groups through every level, and store the results."""

    def shuffle_by_owner(messages: DataFrame) -> DataFrame:
        partitioned = messages.repartitionById(
            min(n_owners, _MAX_PARTITIONS), F.expr("int(owner)")
        )
        return partitioned.sortWithinPartitions("owner")

    while span > 1:
        cuts = (
            splitters.filter(f"range % {span // fan} = 0 AND range % {span} > 0")
            .groupBy(F.expr(f"range - range % {span} AS first"))
            .agg(F.sort_array(F.collect_list("key")).alias("cuts"))
            .selectExpr(
                f"explode(sequence(first, first + {span - 1})) AS owner", "cuts"
            )
        )
        shuffled = shuffle_by_owner(
            messages.unionByName(cuts, allowMissingColumns=True)
        )
        messages = shuffled.mapInArrow(
            partial(tasks.relay, span=span, fan=fan), _MESSAGE_SCHEMA
        )
        span //= fan
    return store(shuffle_by_owner(messages).mapInArrow(tasks.settle, _FINDINGS_SCHEMA))


@dataclass(frozen=True)
class _SortTasks:
    """The ``mapInArrow`` functions for one sort. ``suffixes_of`` extracts suffixes from input rows."""

    suffixes_of: Callable[..., Iterator[Suffixes]]
    window: int
    run_size: int

    def sample(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Sample candidate splitter keys by hashing their positions."""
        one_in = math.ceil(self.run_size / _SAMPLES_PER_RANGE)
        chunks = self.suffixes_of(batches, self.window, one_in)
        keys = [bytes(key) for chunk in chunks for key in chunk.keys]
        yield pa.record_batch({"key": pa.array(keys, pa.binary())})

    def send(
        self, batches: Iterator[pa.RecordBatch], cuts: Sequence[bytes], span: int
    ) -> Iterator[pa.RecordBatch]:
        """Sort the input into deduplicated runs and range-partition them across the groups."""
        chunks = self.suffixes_of(batches, self.window)
        while suffixes := _take_suffixes(chunks, self.run_size):
            suffixes = sort_suffixes(suffixes)
            suffixes, repeats = deduplicate_run(suffixes, self.window)
            yield _partition_run(suffixes, repeats, [None, *cuts, None], 0, span)

    def relay(
        self, batches: Iterator[pa.RecordBatch], span: int, fan: int
    ) -> Iterator[pa.RecordBatch]:
        """Merge each owner's runs and partition the result across ``fan`` subgroups."""
        for owner_rows in _group_messages_by_owner(batches):
            cuts = next((row["cuts"] for row in owner_rows if row["cuts"]), [])
            if messages := [row for row in owner_rows if row["run"]]:
                owner, low, high = itemgetter("owner", "low", "high")(messages[0])
                run, repeats = self._merge(messages)
                yield _partition_run(
                    run, repeats, [low, *cuts, high], owner - owner % span, span // fan
                )

    def settle(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Merge the runs of each range and emit its repeats and unresolved windows."""
        for messages in _group_messages_by_owner(batches):
            run, repeats = self._merge(messages)
            yield _repeats_to_batch(repeats)
            low_lcp = _boundary_lcp(run.keys[:1], messages[0]["low"])
            high_lcp = _boundary_lcp(run.keys[-1:], messages[0]["high"])
            for repeats, unresolved in find_duplicate_windows(
                run, low_lcp, high_lcp, self.window
            ):
                yield _repeats_to_batch(repeats)
                yield _unresolved_windows_to_batch(unresolved, self.window)

    def _merge(self, messages: Sequence[dict]) -> tuple[Suffixes, np.ndarray]:
        runs = [front_decode(message.pop("run")) for message in messages]
        sizes = [len(run) for run in runs if run]
        suffixes = Suffixes.concatenate(runs)
        runs.clear()
        suffixes = merge_runs(suffixes, sizes)
        suffixes, repeats = deduplicate_run(suffixes, self.window)
        upstream_repeats = (
            np.frombuffer(message["repeats"], REPEAT_DTYPE) for message in messages
        )
        return suffixes, np.concatenate([repeats, *upstream_repeats])


def _take_suffixes(chunks: Iterator[Suffixes], n_needed: int) -> Suffixes | None:
    buffered = []
    while n_needed > 0 and (chunk := next(chunks, None)) is not None:
        buffered.append(chunk)
        n_needed -= len(chunk)
    return Suffixes.concatenate(buffered) if buffered else None


def _partition_run(
    run: Suffixes,
    repeats: np.ndarray,
    bounds: Sequence[bytes | None],
    first_range: int,
    span: int,
) -> pa.RecordBatch:
    """Split a run at the inner ``bounds`` into groups of ``span`` ranges, from ``first_range`` on."""
    cuts = np.searchsorted(run.strings, np.array(bounds[1:-1], run.strings.dtype))
    slices = map(slice, [0, *cuts], [*cuts, len(run)])
    repeats = repeats[np.lexsort((repeats["start"], repeats["doc_id"]))]
    messages = []
    for group, (rows, group_repeats) in enumerate(
        zip(slices, np.array_split(repeats, len(cuts) + 1))
    ):
        if run[rows] or len(group_repeats):
            encoded = front_encode(run[rows])
            owner = first_range + group * span + zlib.crc32(encoded) % span
            messages.append(
                (owner, *bounds[group : group + 2], encoded, group_repeats.tobytes())
            )
    return pa.RecordBatch.from_struct_array(
        pa.array(messages, pa.struct(_MESSAGE_ARROW_SCHEMA))
    )


def _group_messages_by_owner(batches: Iterator[pa.RecordBatch]) -> Iterator[list[dict]]:
    rows = (row for batch in batches for row in batch.to_pylist())
    return (list(owner_rows) for _, owner_rows in groupby(rows, itemgetter("owner")))


def _boundary_lcp(keys: np.ndarray, bound: bytes | None) -> int:
    """Return the LCP of a range's first or last key with its bound. No key beyond shares more."""
    return (
        int(common_prefix_lengths(keys, np.frombuffer(bound, np.uint8)).sum())
        if bound
        else 0
    )


def _repeats_to_batch(repeats: np.ndarray) -> pa.RecordBatch:
    columns = {name: repeats[name].copy() for name in REPEAT_DTYPE.names}
    return pa.record_batch(columns | {"window": pa.nulls(len(repeats), pa.binary())})


def _unresolved_windows_to_batch(windows: Suffixes, window: int) -> pa.RecordBatch:
    nulls = pa.nulls(len(windows), pa.int32())
    texts = to_binary_array(
        windows.keys[:, :window], np.arange(len(windows) + 1) * window
    )
    columns = [windows.doc_ids, windows.starts, nulls, nulls, texts]
    return pa.record_batch(columns, names=[*REPEAT_DTYPE.names, "window"])


def _remove_repeated_spans(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    for chunk in chunk_by_text_bytes(batches):
        data, offsets = flatten_bytes(chunk["text"])
        is_repeated = _repeated_window_mask(chunk["repeats"], offsets)
        edges = np.flatnonzero(np.diff(is_repeated, prepend=False))
        starts = edges[::2]
        ends = edges[1::2] + window - 1
        text_idx = np.searchsorted(offsets, starts, "right") - 1
        is_gap = np.ones(len(starts) + 1, bool)
        is_gap[1:-1] = (starts[1:] > ends[:-1]) | (text_idx[1:] != text_idx[:-1])
        starts = starts[is_gap[:-1]]
        ends = ends[is_gap[1:]]
        text_idx = text_idx[is_gap[:-1]]

        span_offsets = np.searchsorted(starts, offsets)
        spans = [starts - offsets[text_idx], ends - offsets[text_idx]]
        removed = to_list_array(
            pa.StructArray.from_arrays(spans, ["start", "end"]), span_offsets
        )
        kept_offsets = offsets - counts_to_offsets(ends - starts)[span_offsets]
        kept = to_binary_array(
            data[~_span_coverage_mask(starts, ends, len(data))], kept_offsets
        )
        columns = [chunk["doc_id"], np.diff(offsets), removed, kept]
        yield pa.record_batch(columns, names=["doc_id", "n_bytes", "removed", "kept"])


def _span_coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of the positions covered by the given spans, which must not overlap."""
    lengths = np.diff(np.sort(np.concatenate([[0, size], starts, ends])))
    return np.repeat(np.arange(len(lengths)) % 2 == 1, lengths)


def _repeated_window_mask(repeats: pa.Array, offsets: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that start a window also found in an earlier document."""
    starts, sizes, shifts = (field.to_numpy() for field in repeats.flatten().flatten())
    text_idx = np.repeat(
        np.arange(len(repeats)), repeats.value_lengths().fill_null(0).to_numpy()
    )
    starts = starts + offsets[text_idx]
    cross_doc = shifts == 0
    mask = _span_coverage_mask(
        starts[cross_doc], (starts + sizes)[cross_doc], offsets[-1]
    )
    within_doc = ~cross_doc & np.isin(text_idx, text_idx[cross_doc])
    positions = concat_ranges(starts[within_doc], sizes[within_doc])
    lookback = np.zeros(len(mask), np.int32)
    lookback[positions] = np.repeat(shifts[within_doc], sizes[within_doc])
    while (next_hop := lookback[positions - lookback[positions]]).any():
        lookback[positions] += next_hop
    mask[positions] = mask[positions - lookback[positions]]
    return mask
