"""Cluster near-duplicate documents by the Hamming distance between their SimHash fingerprints.

1. Compute a 64-bit fingerprint for each text and deduplicate identical fingerprints.
2. Partition the bits into ``radius + 2`` blocks. Fingerprints within the radius match on at least
   two blocks, so they share a bucket for some pair of blocks (Manku, Jain and Das Sarma, 2007).
3. Recursively split oversized buckets in the same way on their remaining free bits. No matching
   pair is lost, and the number of rows a task receives per bucket is bounded.
4. Compare fingerprints within each bucket using bit slices (`stemwood.llm.bit_slices`). Each task
   emits a spanning forest rather than all matching pairs, and the clusters are the connected
   components of those forests.
"""

from collections.abc import Iterator
from functools import partial
from itertools import combinations
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stemwood.llm.arrays import (
    flatten_bytes,
    merge_components,
    counts_to_offsets,
    concat_ranges,
    rebatch_by_key,
)
from stemwood.llm.bit_slices import find_pairs_within_radius
from stemwood.llm.documents import map_texts, store
from stemwood.llm.selection import (
    broadcast_if_small,
    select_non_null_texts,
    exclude_documents_by_ids,
)
from stemwood.llm.xxh64 import hash_slices
from stemwood.operators.frames import exprs, join_on, union_all
from stemwood.operators.graphs import connected_components

HASH_SEED = 42
MAX_RADIUS = 7

# Lowercases A-Z and maps all ASCII whitespace to a space.
_NORMALIZATION_TABLE = bytes.maketrans(
    f"{ascii_uppercase}\t\n\v\f\r".encode(), f"{ascii_lowercase}     ".encode()
)
_BYTE_LSB_MASK = np.uint64(0x0101010101010101)
# Largest count that each byte of a uint64 can hold without carrying into the next byte.
_MAX_BYTE_COUNTER = 255
_SHINGLES_PER_BATCH = 1 << 15
_ALL_BITS = -1


def simhash(text: Column | str = "text", shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash fingerprint of the full text, as a long.

    The text is split on ASCII whitespace and A-Z is lowercased. A bit is set if it is set in more
    than half of the shingles' XXH64 hashes, counting duplicates, so a tie gives 0. A text shorter
    than ``shingle_words`` is a single shingle. Null texts and texts without words hash to 0.
    """
    return map_texts(
        partial(map, partial(_compute_fingerprints, width=shingle_words)), "long", text
    )


def find_simhash_duplicates(
    docs: DataFrame,
    radius: int = 2,
    shingle_words: int = 3,
    max_bucket_size: int = 1_024,
) -> DataFrame:
    """Return each document's `simhash` as ``fingerprint`` and its cluster as ``component_id``.

    Fingerprints are linked if they differ in at most ``radius`` bits, and each connected component
    is labelled with its smallest id. The result is exact; ``max_bucket_size`` only bounds the work
    per task.

    Null and empty texts have fingerprint 0, which is matched like any other. Very long texts are
    hashed in full, using about 20 times their size in task memory. Rows with a null id are
    dropped, rows sharing an id are deduplicated, and other columns are ignored.
    """
    fingerprint = simhash("text", shingle_words).alias("fingerprint")
    fingerprints = store(select_non_null_texts(docs).select("doc_id", fingerprint))
    return assign_hamming_components(fingerprints, radius, max_bucket_size)


def drop_simhash_duplicates(docs: DataFrame, radius: int = 2) -> DataFrame:
    """Keep the document with the smallest id in each cluster, preserving all columns."""
    clusters = find_simhash_duplicates(docs, radius)
    return exclude_documents_by_ids(docs, clusters.filter("component_id <> doc_id"))


def assign_hamming_components(
    fingerprints: DataFrame, radius: int, max_bucket_size: int
) -> DataFrame:
    """Add ``component_id`` to a materialised DataFrame of ``doc_id`` and ``fingerprint``."""
    # A bucket with ``radius + 1`` free bits cannot be split further, so it must fit the size limit.
    if not (0 <= radius <= MAX_RADIUS and max_bucket_size >= 2 ** (radius + 1)):
        raise ValueError(
            f"Needs a radius of 0 to {MAX_RADIUS}, and buckets of 2 ** (radius + 1)"
        )
    distinct = store(
        fingerprints.groupBy("fingerprint").agg(
            *exprs("min(doc_id) doc_id", "count(*) n_copies")
        )
    )
    forest_edges = (
        union_all(
            _split_into_bounded_buckets(
                distinct.drop("n_copies"), radius, max_bucket_size
            )
        )
        .repartition("bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(
            partial(_link_within_buckets, radius=radius), "doc_id long, root long"
        )
    )
    component_lookup = store(
        distinct.join(
            connected_components(forest_edges).toDF("doc_id", "root"), "doc_id", "left"
        )
        .filter("n_copies > 1 OR root IS NOT NULL")
        .selectExpr("fingerprint", "coalesce(root, doc_id) AS component_id")
    )
    labelled = join_on(
        fingerprints, broadcast_if_small(component_lookup), ["fingerprint"], "left"
    )
    return labelled.withColumn("component_id", F.coalesce("component_id", "doc_id"))


def _split_into_bounded_buckets(
    fingerprints: DataFrame, radius: int, max_bucket_size: int
) -> Iterator[DataFrame]:
    """Split buckets repeatedly, yielding the rows of those within the size limit after each pass.

    A bucket contains the fingerprints that match on all bits outside its ``free`` mask.
    """
    pending, masks = fingerprints.withColumn("free", F.lit(_ALL_BITS).cast("long")), [
        _ALL_BITS
    ]
    while masks:
        when_clauses = (
            f"WHEN {mask}L THEN array({', '.join(f'{submask}L' for submask in _split_bit_mask(mask, radius))})"
            for mask in masks
        )
        bucketed = pending.withColumn(
            "free", F.explode(F.expr(f"CASE free {' '.join(when_clauses)} END"))
        )
        bucketed = bucketed.withColumn(
            "bucket", F.expr("xxhash64(free, fingerprint | free)")
        )
        oversized = store(
            bucketed.groupBy("bucket", "free")
            .count()
            .filter(f"count > {max_bucket_size}")
        )
        masks = [row.free for row in oversized.select("free").distinct().collect()]
        if masks:
            oversized_keys = broadcast_if_small(oversized.select("bucket"))
            pending = store(
                join_on(bucketed, oversized_keys, ["bucket"], "left_semi").drop(
                    "bucket"
                )
            )
            bucketed = join_on(bucketed, oversized_keys, ["bucket"], "left_anti")
        yield bucketed.select("bucket", "fingerprint", "doc_id")


def _split_bit_mask(free_mask: int, radius: int) -> list[int]:
    """Return submasks such that any ``radius`` bits of ``free_mask`` fall within one of them.

    Blocks are interleaved so that the first bit planes compared contain bits that can differ.
    """
    bits = [1 << position for position in range(64) if free_mask >> position & 1]
    blocks = [sum(bits[offset :: radius + 2]) for offset in range(radius + 2)]
    masks = {sum(free_blocks) for free_blocks in combinations(blocks, radius)}
    return np.array(sorted(masks), np.uint64).view(np.int64).tolist()


def _link_within_buckets(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_key(batches, "bucket"):
        buckets = batch["bucket"].to_numpy()
        fingerprints = batch["fingerprint"].to_numpy()
        ids, node_indices = np.unique(batch["doc_id"].to_numpy(), return_inverse=True)
        roots = np.arange(len(ids))
        bucket_ends = np.searchsorted(buckets, buckets, "right")
        for left, right in find_pairs_within_radius(
            fingerprints.view(np.uint64), bucket_ends, radius
        ):
            roots = merge_components(roots, node_indices[left], node_indices[right])
        non_root_mask = roots != np.arange(len(ids))
        yield pa.record_batch(
            {"doc_id": ids[non_root_mask], "root": ids[roots[non_root_mask]]}
        )


def _compute_fingerprints(texts: pa.Array, width: int) -> pa.Array:
    hashes, counts = _hash_shingles(texts, width)
    n_chunks = -(-counts // _MAX_BYTE_COUNTER)
    chunk_starts = np.repeat(
        counts_to_offsets(counts)[:-1], n_chunks
    ) + _MAX_BYTE_COUNTER * concat_ranges(0, n_chunks)
    bit_counts = np.zeros((len(chunk_starts) + 1, 64), np.int64)
    for bit in range(8):
        packed_counts = np.add.reduceat(hashes >> bit & _BYTE_LSB_MASK, chunk_starts)
        bit_counts[1:, bit::8] = packed_counts.view(np.uint8).reshape(-1, 8)
    bit_counts = np.diff(bit_counts.cumsum(axis=0)[counts_to_offsets(n_chunks)], axis=0)
    majority_bits = np.packbits(
        2 * bit_counts > counts[:, None], axis=1, bitorder="little"
    )
    return pa.array(majority_bits.view("<i8").ravel())


def _hash_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all shingles and the shingle count of each text.

    Whitespace is normalised to one space after each word, so a shingle is a contiguous byte slice.
    """
    data, text_offsets = flatten_bytes(
        pc.binary_join_element_wise(texts.cast(pa.string()), "", " ")
    )
    data = np.frombuffer(data.tobytes().translate(_NORMALIZATION_TABLE), np.uint8)
    keep_mask = data != ord(" ")
    starts, ends = np.flatnonzero(np.diff(keep_mask, prepend=False)).reshape(-1, 2).T
    keep_mask[ends] = True
    word_buffer = data[keep_mask].tobytes() + bytes(8)
    word_offsets = counts_to_offsets(ends - starts + 1)

    first_word_indices = np.searchsorted(starts, text_offsets)
    n_words = np.diff(first_word_indices)
    counts = np.maximum(n_words - width + 1, n_words > 0)
    start_words = concat_ranges(first_word_indices[:-1], counts)
    end_words = start_words + np.repeat(np.minimum(n_words, width), counts)
    starts = word_offsets[start_words]
    lengths = word_offsets[end_words] - word_offsets[start_words] - 1
    hashes = np.empty(len(start_words), np.uint64)
    for batch_start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        batch_slice = slice(batch_start, batch_start + _SHINGLES_PER_BATCH)
        hashes[batch_slice] = hash_slices(
            word_buffer, starts[batch_slice], lengths[batch_slice], HASH_SEED
        )
    return hashes, counts
