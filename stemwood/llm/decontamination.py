"""Benchmark decontamination using a prefix-filtered set join.

Each window of a benchmark item is a set of word shingles, ordered by ascending corpus frequency.
A document span that is missing at most ``m`` of them must contain one of the first ``m + 1``, so
only that prefix is joined to the document shingles. Length and position filters then prune
impossible alignments, and the remaining candidates are verified word for word.

Full document texts are never shuffled. Size-capped Bloom filters drop non-matching shingles during
the scan, and the join runs in Spark, so the benchmark can be of any size.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stemwood.llm.arrays import (
    coalesce_batches,
    to_list_array,
    counts_to_offsets,
    concat_ranges,
    chunk_by_text_bytes,
)
from stemwood.llm.documents import map_batches, store, text_of
from stemwood.llm.selection import select_non_null_texts, exclude_documents_by_ids
from stemwood.llm.words import Words, word_array
from stemwood.operators.frames import exprs, join_on

# Bloom filter cells are 64 bits each, so this caps a filter at 16 MB.
_MAX_FILTER_CELLS = 1 << 21
_PROBES_PER_BATCH = 10_000
_TOKENS_PER_COUNT = 2_000_000
_PROBE_SCHEMA = """doc_id long, n_words long, token long, position long, context_start long,
    context array<string>"""


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    shingle_words: int = 5,
    max_missing: int = 0,
    words_per_hit: int = 20,
) -> DataFrame:
    """Find windows of the ``benchmark`` items (``item_id``, ``text``) in each document.

    A window is ``window`` consecutive words of an item, or the whole item if it is shorter. It
    matches a document span of the same length if at most ``max_missing`` aligned shingles differ
    and at least one is equal. The default requires an exact word-for-word match.

    Returns one row per document with ``n_words``, the matched word ``spans`` (``start`` is 0-based,
    ``end`` is exclusive), their total length ``n_hit``, the sorted ``item_ids`` that matched, and
    ``contaminated``, which is true if at least one word in ``words_per_hit`` is matched.

    Null texts have no words. Items with a null id can match but are not listed, and duplicate items
    count once. Documents with a null id are dropped, rows with the same id count once, and other
    columns are ignored. Very long texts are searched in full, with one task merging all matches
    for a document.
    """
    texts = select_non_null_texts(docs)
    windows = store(_build_item_windows(benchmark, window))
    build_shingles = partial(_shingle_windows, shingle_words=shingle_words)
    schema = "text string, length long, width long, offset long, token long"
    shingles = store(
        map_batches(windows.select("text").distinct(), build_shingles, schema)
    )
    widths = sorted(row.width for row in shingles.select("width").distinct().collect())
    prefixes = store(
        _select_rarest_shingles(
            shingles, _count_token_frequencies(texts, shingles, widths), max_missing + 1
        )
    )

    build_probes = partial(
        _generate_probes,
        tokens=_TokenBloomFilter.of(prefixes),
        widths=widths,
        window=window,
    )
    probes = store(map_batches(texts, build_probes, _PROBE_SCHEMA))
    matches = store(
        _verify_candidates(probes.filter("token IS NOT NULL"), prefixes, max_missing)
    )
    matched_items = (
        join_on(matches.select("doc_id", "text").distinct(), windows, ["text"])
        .groupBy("doc_id")
        .agg(F.expr("sort_array(collect_set(item_id)) AS item_ids"))
    )
    return (
        probes.filter("token IS NULL")
        .join(_merge_spans(matches), "doc_id", "left")
        .join(matched_items, "doc_id", "left")
        .selectExpr(
            "doc_id",
            "n_words",
            "coalesce(spans, array()) AS spans",
            "coalesce(n_hit, 0) AS n_hit",
            "coalesce(item_ids, array()) AS item_ids",
            f"coalesce({words_per_hit} * n_hit >= n_words, false) AS contaminated",
        )
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Drop the documents flagged by `find_contamination`, leaving all columns unchanged."""
    return exclude_documents_by_ids(
        docs, find_contamination(docs, benchmark).filter("contaminated")
    )


@dataclass(frozen=True)
class _TokenBloomFilter:
    """A blocked Bloom filter in which each token sets three bits of one cell."""

    cells: np.ndarray
    SHIFTS = (40, 46, 52)

    @classmethod
    def of(cls, materialized_df: DataFrame) -> Self:
        n_cells = min(_MAX_FILTER_CELLS, 8 << materialized_df.count().bit_length())
        mask = " | ".join(
            f"shiftleft(1L, int(shiftright(token, {n}) & 63))" for n in cls.SHIFTS
        )
        nonzero_cells = (
            materialized_df.groupBy(F.expr(f"token & {n_cells - 1} AS cell"))
            .agg(F.expr(f"bit_or({mask}) AS bits"))
            .toArrow()
        )
        cells = np.zeros(n_cells, np.int64)
        cells[nonzero_cells["cell"].to_numpy()] = nonzero_cells["bits"].to_numpy()
        return cls(cells)

    def shingles_in(self, words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start word indices and tokens of the shingles that may be in the filter."""
        starts, hashes = words.shingles(width)
        tokens = hashes.view(np.int64)
        for shift in self.SHIFTS:
            is_set = (
                self.cells[tokens & (len(self.cells) - 1)] >> (tokens >> shift & 63)
            ) & 1 > 0
            starts, tokens = starts[is_set], tokens[is_set]
        return starts, tokens


def _build_item_windows(benchmark: DataFrame, window: int) -> DataFrame:
    """Return the distinct sliding windows per ``item_id``, as space-joined words in ``text``."""
    starts = f"sequence(1, greatest(size(words) - {window - 1}, 1))"
    texts = (
        f"transform({starts}, start -> array_join(slice(words, start, {window}), ' '))"
    )
    return (
        benchmark.select("item_id", word_array(text_of()).alias("words"))
        .selectExpr("item_id", f"explode({texts}) AS text")
        .filter("text <> ''")
        .distinct()
    )


def _shingle_windows(
    batches: Iterator[pa.RecordBatch], shingle_words: int
) -> Iterator[pa.RecordBatch]:
    for chunk in chunk_by_text_bytes(batches):
        words = Words(chunk["text"])
        widths = np.minimum(words.counts, shingle_words)
        for width in np.unique(widths):
            starts = concat_ranges(
                words.offsets[:-1], (words.counts - width + 1) * (widths == width)
            )
            row_idx = words.text_of[starts]
            yield pa.record_batch(
                {
                    "text": chunk["text"].take(row_idx),
                    "length": words.counts[row_idx],
                    "width": widths[row_idx],
                    "offset": starts - words.offsets[row_idx],
                    "token": words.run_hashes(starts, width).view(np.int64),
                }
            )


def _count_token_frequencies(
    texts: DataFrame, shingles: DataFrame, widths: Sequence[int]
) -> DataFrame:
    """Count corpus occurrences of each benchmark ``token``, omitting tokens that never occur."""
    bloom_filter = _TokenBloomFilter.of(shingles)

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token_batches = (
            pa.record_batch({"token": bloom_filter.shingles_in(words, width)[1]})
            for words in (
                Words(chunk["text"]) for chunk in chunk_by_text_bytes(batches)
            )
            for width in widths
        )
        for batch in coalesce_batches(token_batches, _TOKENS_PER_COUNT):
            tokens, counts = np.unique(batch["token"].to_numpy(), return_counts=True)
            yield pa.record_batch({"token": tokens, "n": counts})

    partial_counts = map_batches(texts, count_tokens, "token long, n long")
    return partial_counts.groupBy("token").agg(F.sum("n").alias("frequency"))


def _select_rarest_shingles(
    shingles: DataFrame, frequencies: DataFrame, prefix_length: int
) -> DataFrame:
    """Take each window's ``prefix_length`` rarest shingles and keep those found in the corpus."""
    rank = "row_number() OVER (PARTITION BY text ORDER BY frequency NULLS FIRST, token, offset)"
    return (
        join_on(shingles, frequencies, ["token"], "left")
        .withColumn("rank", F.expr(rank))
        .filter(f"rank <= {prefix_length} AND frequency > 0")
        .select(*shingles.columns)
    )


def _generate_probes(
    batches: Iterator[pa.RecordBatch],
    tokens: _TokenBloomFilter,
    widths: Sequence[int],
    window: int,
) -> Iterator[pa.RecordBatch]:
    """Yield one null-token row per document, plus one row per candidate prefix token.

    Candidate rows include enough surrounding words to cover any window containing the token.
    """
    for chunk in chunk_by_text_bytes(batches):
        words = Words(chunk["text"])
        doc_columns = {"doc_id": chunk["doc_id"].to_numpy(), "n_words": words.counts}
        nulls = pa.nulls(len(chunk), pa.int64())
        yield pa.record_batch(
            doc_columns
            | dict.fromkeys(["token", "position", "context_start"], nulls)
            | {"context": pa.nulls(len(chunk), pa.list_(pa.string()))}
        )
        for width in widths:
            all_positions, candidates = tokens.shingles_in(words, width)
            for offset in range(0, len(candidates), _PROBES_PER_BATCH):
                positions = all_positions[offset : offset + _PROBES_PER_BATCH]
                row_idx = words.text_of[positions]
                starts = np.maximum(positions + width - window, words.offsets[row_idx])
                counts = (
                    np.minimum(positions + window, words.offsets[row_idx + 1]) - starts
                )
                context = to_list_array(
                    words.spelled(concat_ranges(starts, counts)),
                    counts_to_offsets(counts),
                )
                yield pa.record_batch(
                    {name: values[row_idx] for name, values in doc_columns.items()}
                    | {
                        "token": candidates[offset : offset + _PROBES_PER_BATCH],
                        "position": positions - words.offsets[row_idx],
                        "context_start": starts - words.offsets[row_idx],
                        "context": context,
                    }
                )


def _verify_candidates(
    probes: DataFrame, prefixes: DataFrame, max_missing: int
) -> DataFrame:
    """Return the ``doc_id``, ``start``, ``end`` and window ``text`` of each verified match."""
    in_bounds = "length <= n_words AND position - offset BETWEEN 0 AND n_words - length"
    aligned = join_on(probes, prefixes, ["token"], condition=in_bounds).selectExpr(
        "*",
        "position - offset AS start",
        "slice(context, int(position - offset - context_start) + 1, int(length)) AS found",
        "split(text, ' ') AS wanted",
    )
    n_missing = """size(filter(
        sequence(1, int(length - width) + 1),
        i -> slice(found, i, int(width)) <> slice(wanted, i, int(width))))"""
    is_match = f"{n_missing} <= {max_missing}" if max_missing else "found = wanted"
    return aligned.filter(is_match).selectExpr(
        "doc_id", "start", "start + length AS end", "text"
    )


def _merge_spans(matches: DataFrame) -> DataFrame:
    window_spec = "PARTITION BY doc_id ORDER BY start, end"
    prev_max_end = f"max(end) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    return (
        matches.selectExpr("doc_id", "start", "end", f"start > {prev_max_end} AS opens")
        .selectExpr("*", f"count_if(opens) OVER ({window_spec}) AS span")
        .groupBy("doc_id", "span")
        .agg(*exprs("min(start) AS start", "max(end) AS end"))
        .groupBy("doc_id")
        .agg(
            *exprs(
                "sort_array(collect_list(struct(start, end))) spans",
                "sum(end - start) n_hit",
            )
        )
    )
