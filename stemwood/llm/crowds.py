"""Exact Jaccard similarity links within candidate clusters that are too large for one task.

A large cluster consists of near-duplicates or pages from the same template, so each member can be
represented compactly by its symmetric difference from a core set of common shingles. Each text is
shuffled once to compute that difference. The choice of core affects performance, never the result.

1. Two members whose excesses (see `JaccardThreshold`) sum to 0 or less are always linked. A running
   sum over the excesses counts these links without pairwise comparisons.
2. All other links require shared difference tokens. Tokens unique to one member are dropped, which
   eliminates most templated pages. Members with the same remaining tokens and excess are
   deduplicated into one weighted representative.
3. Representatives are compared in tiles, and only if they share one of their rarest tokens.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stemwood.llm.arrays import (
    group_offsets,
    to_list_array,
    counts_to_offsets,
    rebatch_by_key,
)
from stemwood.llm.documents import map_batches, store
from stemwood.llm.selection import broadcast_if_small
from stemwood.llm.tiles import (
    LINKS_SCHEMA,
    JaccardThreshold,
    assign_blocks,
    in_tiles,
    link_tiles,
    with_partner_blocks,
)
from stemwood.llm.words import build_shingle_sets
from stemwood.operators.frames import exprs, join_on

_MEMBER_COLUMNS = ["doc_id", "n_copies", "cluster", "n_shingles"]
_DIFFERENCES_SCHEMA = (
    f"{' long, '.join(_MEMBER_COLUMNS)} long, excess long, tokens array<long>"
)
_DEDUP_KEY = ["cluster", "excess", "digest"]
# Each representative counts as at least this many tokens, which bounds the rows per block.
_MIN_DUPLICATE_LOAD = 32


def link_large_clusters(
    members: DataFrame,
    rule: JaccardThreshold,
    width: int,
    block_size: int,
    count_links: bool,
) -> DataFrame:
    """Return rows of ``doc_id``, a connected ``root`` and a partial link count ``n_links``.

    ``members`` must be materialized, with each set's ``text`` assigned to a ``block`` of about
    ``block_size`` shingles. If ``count_links`` is false, connectivity is complete but the link
    counts may not be.
    """
    differences = store(_compute_core_differences(members, rule, width))
    hub_aggs = exprs(
        "min(excess) AS least_excess", "min(struct(excess, doc_id)).doc_id AS hub"
    )
    hubs = broadcast_if_small(store(differences.groupBy("cluster").agg(*hub_aggs)))
    differences = join_on(differences, hubs, ["cluster"])
    guaranteed_links = store(_find_guaranteed_links(differences))
    # Pairs of settled members are covered by the guaranteed links and need no comparison.
    is_settled = F.expr("excess <= 0" if count_links else "excess + least_excess <= 0")
    differences = differences.withColumn("is_settled", is_settled)
    if differences.filter("NOT is_settled").isEmpty():
        return guaranteed_links
    candidates = store(_find_overlap_candidates(differences, rule))
    if candidates.filter("NOT is_settled").isEmpty():
        return guaranteed_links
    return guaranteed_links.union(
        store(_find_links_by_overlap(candidates, rule, block_size))
    )


def _compute_core_differences(
    members: DataFrame, rule: JaccardThreshold, width: int
) -> DataFrame:
    """Compute each member's symmetric difference from its cluster's core.

    The core is the set of shingles found in most members of the first block. It is replicated to
    every block of the cluster.
    """
    blocks = store(members.select("cluster", "block").distinct())
    first_blocks = store(blocks.groupBy("cluster").agg(F.min("block").alias("block")))
    sample = join_on(
        members, broadcast_if_small(first_blocks), first_blocks.columns, "left_semi"
    )
    cores = map_batches(
        _by_block(sample),
        partial(_compute_cores, width=width),
        "cluster long, core binary",
    )
    with_cores = members.unionByName(
        join_on(blocks, cores, ["cluster"]), allowMissingColumns=True
    )
    subtract_cores = partial(_subtract_cores, rule=rule, width=width)
    return map_batches(_by_block(with_cores), subtract_cores, _DIFFERENCES_SCHEMA)


def _by_block(rows: DataFrame) -> DataFrame:
    keyed = rows.withColumn("key", F.xxhash64("cluster", "block"))
    return keyed.repartition("key").sortWithinPartitions(
        "key", F.asc_nulls_first("doc_id")
    )


def _iter_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_key(batches, "key"):
        for start, end in pairwise(group_offsets(batch["key"].to_numpy())):
            yield batch[start:end]


def _compute_cores(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    for block in _iter_blocks(batches):
        shingles, counts = np.unique(
            build_shingle_sets(block["text"], width)[0], return_counts=True
        )
        core = shingles[2 * counts > len(block)]
        yield pa.record_batch(
            {"cluster": block["cluster"][:1], "core": [core.tobytes()]}
        )


def _subtract_cores(
    batches: Iterator[pa.RecordBatch], rule: JaccardThreshold, width: int
) -> Iterator[pa.RecordBatch]:
    for block in _iter_blocks(batches):
        core, members = np.frombuffer(block["core"][0].as_py(), np.uint64), block[1:]
        hashes, offsets = build_shingle_sets(members["text"], width)
        diffs = [
            np.setxor1d(shingles, core, True)
            for shingles in np.split(hashes, offsets[1:-1])
        ]
        counts = np.array([len(tokens) for tokens in diffs])
        yield (
            members.select(_MEMBER_COLUMNS)
            .append_column("excess", pa.array(rule.excess(counts, np.diff(offsets))))
            .append_column(
                "tokens",
                to_list_array(
                    np.concatenate(diffs).view("i8"), counts_to_offsets(counts)
                ),
            )
        )


def _find_guaranteed_links(differences: DataFrame) -> DataFrame:
    """Find and count the links between members whose excesses sum to 0 or less.

    Each window partition holds a cluster's distinct excesses, so text length bounds its size.
    """
    near_hub = differences.filter("excess + least_excess <= 0")
    running_sum = "sum(copies) OVER (PARTITION BY cluster ORDER BY bound)"
    neighbor_counts = store(
        near_hub.groupBy("cluster", "excess")
        .agg(F.sum("n_copies").alias("n"))
        .selectExpr("cluster", "stack(2, excess, n, -excess, 0L) AS (bound, copies)")
        .selectExpr("cluster", "-bound AS excess", "copies", f"{running_sum} AS n_near")
        .filter("copies = 0")
    )
    return join_on(
        near_hub, broadcast_if_small(neighbor_counts), ["cluster", "excess"]
    ).selectExpr(
        "doc_id", "hub AS root", "n_near - IF(excess <= 0, n_copies, 0) AS n_links"
    )


def _find_overlap_candidates(
    differences: DataFrame, rule: JaccardThreshold
) -> DataFrame:
    """Return members with enough shared difference tokens for a link, listing the rarest first.

    ``needed`` is a lower bound on the overlap a link requires. It is derived from the cluster's
    minimum excess and from the number of unmatched tokens the largest possible partner allows.
    """
    doc_tokens = differences.selectExpr("cluster", "doc_id", "explode(tokens) AS token")
    token_counts = store(
        doc_tokens.groupBy("cluster", "token").count().filter("count > 1")
    )
    shared_tokens = (
        join_on(doc_tokens, broadcast_if_small(token_counts), ["cluster", "token"])
        .groupBy("doc_id")
        .agg(F.expr("sort_array(collect_list(struct(count, token))).token AS tokens"))
    )
    weight, allowance = rule
    min_overlap = f"""greatest(
        1,
        (excess + least_excess + {2 * weight - 1}) DIV {2 * weight},
        size(tokens) - n_shingles * {2 * allowance} DIV {weight - allowance}
    ) AS needed"""
    return (
        differences.selectExpr("* EXCEPT (tokens)", min_overlap)
        .join(shared_tokens, "doc_id")
        .filter("size(tokens) >= needed")
        .selectExpr("*", "unhex(sha2(string(tokens), 256)) AS digest")
    )


def _find_links_by_overlap(
    candidates: DataFrame, rule: JaccardThreshold, block_size: int
) -> DataFrame:
    representatives = store(
        candidates.groupBy(*_DEDUP_KEY, "is_settled", "tokens").agg(
            *exprs(
                "min(doc_id) AS doc_id",
                "sum(n_copies) AS n_copies",
                "max(needed) AS needed",
            )
        )
    )
    load = F.greatest(F.size("tokens"), F.lit(_MIN_DUPLICATE_LOAD))
    with_blocks = assign_blocks(
        representatives, ["cluster", "is_settled"], load, block_size
    )
    with_blocks = with_blocks.withColumn(
        "block", F.expr("IF(is_settled, -1 - block, block)")
    )
    prefix_tokens = "explode(slice(tokens, 1, int(size(tokens) - needed + 1))) AS token"
    partners = (
        with_partner_blocks(
            with_blocks.selectExpr("doc_id", "cluster", "block", prefix_tokens),
            ["cluster", "token"],
        )
        .groupBy("doc_id")
        .agg(F.expr("array_distinct(flatten(collect_set(partners))) AS partners"))
    )
    tiles = in_tiles(
        with_blocks.join(partners, "doc_id"), "cluster", "n_copies", "excess", "tokens"
    )
    links = store(map_batches(tiles, partial(link_tiles, rule=rule), LINKS_SCHEMA))

    link_counts = links.groupBy("doc_id").agg(F.sum("n_links").alias("n_others"))
    representative_links = representatives.join(
        link_counts, "doc_id", "left"
    ).selectExpr(
        *_DEDUP_KEY,
        "doc_id AS root",
        "coalesce(n_others, 0) AS n_others",
        f"IF(excess BETWEEN 1 AND {rule.weight}L * size(tokens), n_copies, NULL) AS n_twins",
    )
    member_links = join_on(candidates, representative_links, _DEDUP_KEY).selectExpr(
        "doc_id", "root", "n_others + coalesce(n_twins - n_copies, 0) AS n_links"
    )
    return member_links.filter("n_links > 0").union(
        links.withColumn("n_links", F.lit(0))
    )
