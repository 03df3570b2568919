"""Candidate generation for a Jaccard similarity join using the Chosen Path algorithm.

This follows Christiani, Pagh and Sivertsen, "Scalable and robust set similarity join" (2018). Each
set is embedded as a sketch of MinHash tokens. A bucket samples ``1 / threshold`` token positions on
average and splits into one child bucket per token value, so two sets at the threshold share one
child bucket in expectation. Buckets are split recursively until they are small, and their sketches
are then compared by brute force. If a bucket stays large although its sets share many sampled
tokens, they are similar on average and all become candidates. Independent runs increase recall.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stemwood.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    merge_components,
    mix64,
    concat_ranges,
    rebatch_by_key,
)
from stemwood.llm.documents import map_batches, store
from stemwood.llm.selection import broadcast_if_small
from stemwood.operators.frames import join_on, union_all
from stemwood.operators.graphs import connected_components

N_TOKENS = 128

_MULTIPLIERS = mix64(np.arange(N_TOKENS)).astype(np.uint32) | np.uint32(1)
# Each pass over the data descends this many levels before recomputing bucket sizes.
_LEVELS_PER_PASS = 3
# Deeper paths would need increasingly many runs, for buckets that are cheaper to join unsplit.
_MAX_DEPTH = 9
_SKETCHES_PER_STEP = 2_000


@dataclass(frozen=True)
class SearchPlan:
    """Search parameters for finding a pair at the ``threshold`` with probability ``recall``.

    Recall is higher for more similar pairs. Buckets of up to ``small_bucket`` sets are not split.
    """

    threshold: float
    recall: float
    small_bucket: int

    def __post_init__(self):
        if not (0.3 <= self.threshold <= 1 and 0 < self.recall < 1):
            raise ValueError(
                "The threshold must lie in [0.3, 1], and the recall in (0, 1)"
            )

    def _agreement_odds(self) -> np.ndarray:
        """Return the binomial PMF of the number of tokens shared by a pair at the threshold."""
        p, n = self.threshold, N_TOKENS
        return np.array(
            [math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1)]
        )

    @property
    def min_shared_tokens(self) -> int:
        """Minimum number of matching tokens for two sketches to pass the brute-force comparison.

        This cutoff uses up to a tenth of the false negative budget.
        """
        return int(
            np.searchsorted(np.cumsum(self._agreement_odds()), (1 - self.recall) / 10)
        )

    def n_runs(self, depth: int) -> int:
        """Return the number of runs needed to reach the recall for leaf buckets at ``depth``."""
        n_shared = np.arange(N_TOKENS + 1)
        extra_branch_prob, n_branches = math.modf(1 / self.threshold)
        match_prob = (n_shared >= self.min_shared_tokens).astype(float)
        for _ in range(depth):
            branch_prob = match_prob * n_shared / N_TOKENS
            match_prob = 1 - (1 - branch_prob) ** n_branches * (
                1 - extra_branch_prob * branch_prob
            )
        pmf = self._agreement_odds()
        return next(
            runs
            for runs in count(1)
            if pmf @ (1 - match_prob) ** runs <= 1 - self.recall
        )


def compute_sketches(hashes: np.ndarray, starts: np.ndarray) -> pa.Array:
    """Compute a MinHash sketch for each non-empty set of hashes, keeping 16 bits per value."""
    hashes32 = hashes.astype(np.uint32)
    tokens = np.empty((len(starts), N_TOKENS), np.uint16)
    for position, multiplier in enumerate(_MULTIPLIERS):
        tokens[:, position] = np.minimum.reduceat(hashes32 * multiplier, starts)
    return to_binary_array(tokens, np.arange(len(starts) + 1) * 2 * N_TOKENS)


def assign_buckets(sets: DataFrame, plan: SearchPlan) -> DataFrame:
    """Return ``doc_id``, ``bucket`` and bucket ``size`` for leaf buckets with at least two sets.

    ``sets`` is a materialized DataFrame of ``doc_id`` and ``sketch``. The number of runs is chosen
    to reach the target recall even for pairs whose buckets are split to the maximum depth.
    """
    return store(union_all(_split_recursively(sets.select("doc_id", "sketch"), plan)))


def find_candidate_clusters(sets: DataFrame, plan: SearchPlan) -> DataFrame:
    """Return the `connected_components` of the candidate pairs found within buckets.

    Each bucket emits fewer edges than it has members, however many of its pairs are candidates.
    """
    buckets = assign_buckets(sets, plan)
    compare = partial(_compare_bucket_pairs, min_shared=plan.min_shared_tokens)
    edges = (
        buckets.filter(f"size <= {plan.small_bucket}")
        .join(sets, "doc_id")
        .select("bucket", "doc_id", "sketch")
        .repartition("bucket")
        .sortWithinPartitions("bucket")
        .transform(map_batches, compare, "node long, root long")
    )
    large_buckets = buckets.filter(f"size > {plan.small_bucket}")
    if not large_buckets.isEmpty():
        hubs = store(large_buckets.groupBy("bucket").agg(F.min("doc_id").alias("hub")))
        members = join_on(large_buckets, broadcast_if_small(hubs), ["bucket"])
        edges = edges.union(members.select("doc_id", "hub").distinct())
    return connected_components(edges)


def _split_recursively(sets: DataFrame, plan: SearchPlan) -> Iterator[DataFrame]:
    """Yield the members of the leaf buckets from each pass.

    A bucket is split again only if it is at most half the size of its parent.
    """
    assign_children = partial(_assign_child_buckets, threshold=plan.threshold)
    roots = f"sequence(0L, {plan.n_runs(_MAX_DEPTH) - 1}L) AS buckets"
    frontier = sets.selectExpr("*", roots, f"{2**62}L AS size")
    is_splittable = F.expr(f"size > {plan.small_bucket} AND 2 * size <= parent_size")
    for depth in count(_LEVELS_PER_PASS, _LEVELS_PER_PASS):
        should_split = is_splittable & F.lit(depth < _MAX_DEPTH)
        paths = store(
            map_batches(
                frontier, assign_children, "doc_id long, bucket long, parent_size long"
            )
        )
        sizes = paths.groupBy("bucket").agg(
            F.count("*").alias("size"), F.max("parent_size").alias("parent_size")
        )
        shared_buckets = store(
            sizes.filter("size > 1").select(
                "bucket", "size", should_split.alias("goes_on")
            )
        )
        members = paths.join(broadcast_if_small(shared_buckets), "bucket")
        yield members.filter("NOT goes_on").select("doc_id", "bucket", "size")
        if shared_buckets.filter("goes_on").isEmpty():
            return
        frontier = members.filter("goes_on").join(sets, "doc_id")
        frontier = frontier.selectExpr(
            "doc_id", "sketch", "array(bucket) AS buckets", "size"
        )


def _tokens(sketches: pa.Array) -> np.ndarray:
    return flatten_bytes(sketches)[0].view(np.uint16).reshape(-1, N_TOKENS)


def _assign_child_buckets(
    batches: Iterator[pa.RecordBatch], threshold: float
) -> Iterator[pa.RecordBatch]:
    """Assign each set to descendants of its ``buckets``. Bucket ids seed the token sampling."""
    for batch in batches:
        for start in range(0, len(batch), _SKETCHES_PER_STEP):
            chunk = batch[start : start + _SKETCHES_PER_STEP]
            tokens = _tokens(chunk["sketch"])
            bucket = chunk["buckets"].flatten().to_numpy()
            row = np.repeat(
                np.arange(len(chunk)), chunk["buckets"].value_lengths().to_numpy()
            )
            for _ in range(_LEVELS_PER_PASS):
                seed = mix64(bucket)
                n_branches = (1 / threshold + seed / 2.0**64).astype(np.int64)
                branch = mix64(
                    np.repeat(seed, n_branches)
                    + concat_ranges(0, n_branches).view(np.uint64)
                )
                row = np.repeat(row, n_branches)
                bucket = mix64(branch) + tokens[row, branch.view(np.int64) % N_TOKENS]
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"].take(row),
                    "bucket": mix64(bucket).view(np.int64),
                    "parent_size": chunk["size"].take(row),
                }
            )


def _compare_bucket_pairs(
    batches: Iterator[pa.RecordBatch], min_shared: int
) -> Iterator[pa.RecordBatch]:
    """Compare all pairs within each bucket, skipping pairs that are already connected."""
    for batch in rebatch_by_key(batches, "bucket"):
        bucket = batch["bucket"].to_numpy()
        ids, node = np.unique(batch["doc_id"].to_numpy(), return_inverse=True)
        tokens = _tokens(batch["sketch"])
        roots = np.arange(len(ids))
        rows = np.arange(len(batch))
        n_following = np.searchsorted(bucket, bucket, "right") - rows - 1
        for offset in range(1, n_following.max() + 1):
            rows = rows[n_following[rows] >= offset]
            left = rows[roots[node[rows]] != roots[node[rows + offset]]]
            n_shared = (tokens[left] == tokens[left + offset]).sum(
                axis=1, dtype=np.uint8
            )
            left = left[n_shared >= min_shared]
            roots = merge_components(roots, node[left], node[left + offset])
        is_non_root = roots != np.arange(len(ids))
        yield pa.record_batch(
            {"doc_id": ids[is_non_root], "root": ids[roots[is_non_root]]}
        )
