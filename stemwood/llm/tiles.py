"""Exact pairwise set comparison within groups of any size, split into bounded-size tasks.

Each group is hash-partitioned into *blocks*, and a *tile* compares one block with itself or with
another. A tile emits each member's link count and a spanning forest, never the individual pairs.
"""

from collections.abc import Iterator, Sequence
from fractions import Fraction
from itertools import pairwise
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stemwood.llm.arrays import (
    bounded_slices,
    group_offsets,
    merge_components,
    concat_ranges,
    rebatch_by_key,
)
from stemwood.operators.frames import exprs, join_on

LINKS_SCHEMA = "doc_id long, root long, n_links long"

_CELLS_PER_STRIP = 1 << 20
# Tokens in more than this fraction of a block's sets are counted by matrix product, not by lookup.
_FREQUENT_SHARE = 1 / 32
_MIN_FREQUENT_USES = 8


class JaccardThreshold(NamedTuple):
    """A Jaccard threshold in integer form, for sets encoded as differences from a *core* set.

    Two sets are linked if ``weight`` times the size of their symmetric difference is at most
    ``allowance`` times the sum of their sizes. Equivalently, ``2 * weight`` times the number of
    shared differences is at least their combined `excess`. With an empty core, a set's differences
    are just its elements.
    """

    weight: int
    allowance: int

    @classmethod
    def of(cls, threshold: float) -> Self:
        """Build the rule for a Jaccard similarity of at least ``threshold``."""
        intersection, union = Fraction(threshold).limit_denominator().as_integer_ratio()
        return cls(union + intersection, union - intersection)

    def excess(self, n_differences: np.ndarray, size: np.ndarray) -> np.ndarray:
        """Return each set's weighted distance from the core minus the allowance for its size."""
        return self.weight * n_differences - self.allowance * size


def assign_blocks(
    members: DataFrame, group_cols: Sequence[str], load: Column, capacity: int
) -> DataFrame:
    """Hash each member to a ``block``, deriving ``n_blocks`` from its group's total load."""
    block_counts = members.groupBy(*group_cols).agg(
        F.ceil(F.sum(load) / capacity).alias("n_blocks")
    )
    return join_on(members, block_counts, group_cols).selectExpr(
        "*", "pmod(xxhash64(doc_id), n_blocks) block"
    )


def with_partner_blocks(members: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each row's ``partners``: blocks sharing its keys, unless both blocks are negative."""
    blocks_by_key = members.groupBy(*keys).agg(
        *exprs(
            "collect_set(block) AS blocks",
            "collect_set(IF(block < 0, NULL, block)) AS others",
        )
    )
    partners = "IF(block < 0, others, blocks) AS partners"
    return join_on(members, blocks_by_key.filter("size(others) > 0"), keys).selectExpr(
        "doc_id", partners
    )


def in_tiles(members: DataFrame, group_col: str, *payload_cols: str) -> DataFrame:
    """Replicate each member to one ``tile`` per partner block, and partition by tile.

    Two members of a tile should be compared if their ``side`` values sum to 0.
    """
    tiled = members.withColumn("partner", F.explode("partners")).selectExpr(
        f"xxhash64({group_col}, least(block, partner), greatest(block, partner)) AS tile",
        "tinyint(sign(block - partner)) AS side",
        "doc_id",
        *payload_cols,
    )
    # Tiles cost far more than their byte size suggests, so partitions must not be coalesced.
    n_partitions = int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return tiled.repartition(n_partitions, "tile").sortWithinPartitions("tile")


def link_tiles(
    batches: Iterator[pa.RecordBatch], rule: JaccardThreshold
) -> Iterator[pa.RecordBatch]:
    """Yield the link count and connected component root of each linked member of a tile.

    Input rows have ``tokens``, ``excess`` and ``n_copies``. Pairs that would be linked even without
    a shared token are skipped, since the caller can count them without comparing.
    """
    for batch in rebatch_by_key(batches, "tile"):
        ids, side, n_copies, excess = (
            batch[name].to_numpy() for name in ("doc_id", "side", "n_copies", "excess")
        )
        roots = np.arange(len(batch))
        n_links = np.zeros(len(batch), np.int64)
        for start, end in pairwise(group_offsets(batch["tile"].to_numpy())):
            left, right = (
                start + np.flatnonzero(sign * side[start:end] >= 0) for sign in (-1, 1)
            )
            forest = np.arange(end - start)
            for row_slice, n_shared in _count_shared_tokens(
                batch["tokens"].take(left), batch["tokens"].take(right)
            ):
                rows = left[row_slice]
                pair_excess = excess[rows, None] + excess[right]
                linked = (pair_excess > 0) & (2 * rule.weight * n_shared >= pair_excess)
                linked &= rows[:, None] != right
                n_links[rows] += linked @ n_copies[right]
                if side[start]:
                    n_links[right] += n_copies[rows] @ linked
                left_roots = forest[rows - start]
                right_roots = forest[right - start]
                row, column = np.nonzero(linked & (left_roots[:, None] != right_roots))
                forest = merge_components(forest, left_roots[row], right_roots[column])
            roots[start:end] = start + forest
        links = pa.record_batch({"doc_id": ids, "root": ids[roots], "n_links": n_links})
        yield links.filter(n_links > 0)


def _count_shared_tokens(
    left: pa.Array, right: pa.Array
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield the left-by-right matrix of intersection sizes in bounded-size row slices."""
    tokens, set_idx = _flatten_sets(right)
    order = np.argsort(tokens)
    starts = group_offsets(tokens[order])
    vocab = tokens[order[starts[:-1]]]
    freqs = np.diff(starts)
    set_idx = set_idx[order]
    freq_cutoff = max(int(_FREQUENT_SHARE * len(right)), _MIN_FREQUENT_USES)
    is_frequent = freqs > freq_cutoff
    column = np.cumsum(is_frequent) - 1
    in_product = np.repeat(is_frequent, freqs)
    right_incidence = np.zeros((is_frequent.sum(), len(right)), np.float32)
    right_incidence[np.repeat(column, freqs)[in_product], set_idx[in_product]] = 1

    cells_per_row = len(right) + freq_cutoff * left.value_lengths().to_numpy()
    for row_slice in bounded_slices(cells_per_row, _CELLS_PER_STRIP):
        tokens, row = _flatten_sets(left[row_slice])
        token_idx = np.searchsorted(vocab, tokens, "right") - 1
        in_vocab = vocab[token_idx] == tokens
        frequent_mask = in_vocab & is_frequent[token_idx]
        rare_mask = in_vocab & ~is_frequent[token_idx]
        left_incidence = np.zeros(
            (row_slice.stop - row_slice.start, len(right_incidence)), np.float32
        )
        left_incidence[row[frequent_mask], column[token_idx[frequent_mask]]] = 1
        n_shared = (left_incidence @ right_incidence).astype(np.int64)
        n_matches = freqs[token_idx[rare_mask]]
        row_offsets = np.repeat(row[rare_mask] * len(right), n_matches)
        np.add.at(
            n_shared.ravel(),
            row_offsets
            + set_idx[concat_ranges(starts[token_idx[rare_mask]], n_matches)],
            1,
        )
        yield row_slice, n_shared


def _flatten_sets(sets: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    set_idx = np.repeat(np.arange(len(sets)), sets.value_lengths().to_numpy())
    return sets.flatten().to_numpy(), set_idx
