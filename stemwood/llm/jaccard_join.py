"""Self-join documents on the Jaccard similarity of their word shingles.

1. Deduplicate identical shingle sets, weighting each set by its document count.
2. Cluster candidate sets with a chosen-path search (`stemwood.llm.chosen_path`).
3. Compute exact similarities from the texts, shuffling each text once. A small cluster is compared
   by brute force in a single task; large clusters are handled by `stemwood.llm.crowds`.
4. Assign classes from the connected components of the verified links.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stemwood.llm.arrays import mix64, chunk_by_text_bytes
from stemwood.llm.chosen_path import (
    SearchPlan,
    find_candidate_clusters,
    compute_sketches,
)
from stemwood.llm.crowds import link_large_clusters
from stemwood.llm.documents import map_batches, store
from stemwood.llm.selection import (
    broadcast_if_small,
    select_non_null_texts,
    filter_by_ids,
    exclude_documents_by_ids,
)
from stemwood.llm.tiles import LINKS_SCHEMA, JaccardThreshold, assign_blocks, link_tiles
from stemwood.llm.words import build_shingle_sets
from stemwood.operators.frames import exprs, join_on
from stemwood.operators.graphs import connected_components

# A shingle set is fingerprinted by two sums over its hashes.
_SET_KEY = ["set_high", "set_low"]
_SKETCH_SCHEMA = (
    "doc_id long, n_shingles long, set_high long, set_low long, sketch binary"
)
# Minimum load per set, in shingles. This bounds the number of rows per block.
_MIN_LOAD = 512


def jaccard_join(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    recall: float = 0.9999,
    small_bucket: int = 512,
    count_links: bool = True,
) -> DataFrame:
    """Link documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Each document gets ``class_id``, the smallest id in its connected component, and ``n_links``,
    the number of other documents linked to it, including exact duplicates. There are no false
    positives. A pair exactly at the threshold is found with probability ``recall``, and more
    similar pairs with higher probability. If ``count_links`` is false, ``n_links`` is omitted and
    large clusters need fewer comparisons.

    A text with fewer than ``shingle_words`` words forms a single shingle. Null texts and texts
    without words are never linked. Long texts are not truncated, and a task needs about 20 times
    the text size in memory. Rows with a null id are dropped, rows with the same id count once, and
    other columns are ignored.
    """
    plan = SearchPlan(threshold, recall, small_bucket)
    rule = JaccardThreshold.of(threshold)
    texts = select_non_null_texts(docs)
    block_capacity = small_bucket * _MIN_LOAD
    sketches = store(
        map_batches(
            texts, partial(_sketch_documents, width=shingle_words), _SKETCH_SCHEMA
        )
    )
    distinct_sets = store(
        sketches.filter("n_shingles > 0")
        .groupBy(*_SET_KEY, "n_shingles", "sketch")
        .agg(*exprs("min(doc_id) AS doc_id", "count(*) AS n_copies"))
    )
    candidates = store(
        find_candidate_clusters(distinct_sets, plan)
        .selectExpr("explode(array(node, root)) AS doc_id", "root AS cluster")
        .distinct()
        .join(distinct_sets.select("doc_id", "n_shingles", "n_copies"), "doc_id")
    )
    load = F.greatest("n_shingles", F.lit(_MIN_LOAD))
    members = store(assign_blocks(candidates, ["cluster"], load, block_capacity))

    def join_texts(assignments: DataFrame) -> DataFrame:
        return filter_by_ids(texts, assignments).join(
            broadcast_if_small(assignments), "doc_id"
        )

    links = store(
        join_texts(members.filter("n_blocks = 1"))
        .selectExpr("cluster AS tile", "0Y AS side", "doc_id", "n_copies", "text")
        .repartition("tile")
        .sortWithinPartitions("tile")
        .transform(
            map_batches,
            lambda batches: link_tiles(
                _shingle_documents(batches, rule, shingle_words), rule
            ),
            LINKS_SCHEMA,
        )
    )
    if not (large_cluster_members := members.filter("n_blocks > 1")).isEmpty():
        large_cluster_docs = store(join_texts(large_cluster_members))
        links = links.union(
            link_large_clusters(
                large_cluster_docs, rule, shingle_words, block_capacity, count_links
            )
        )

    components = connected_components(links.select("doc_id", "root")).toDF(
        "doc_id", "root"
    )
    linked_sets = (
        distinct_sets.join(
            links.groupBy("doc_id").agg(F.sum("n_links").alias("n_links")),
            "doc_id",
            "left",
        )
        .join(components, "doc_id", "left")
        .selectExpr(
            *_SET_KEY,
            "coalesce(root, doc_id) AS class_id",
            "n_copies - 1 + coalesce(n_links, 0) AS n_links",
        )
        .filter("n_links > 0")
    )
    result = join_on(
        sketches.select("doc_id", *_SET_KEY), linked_sets, _SET_KEY, "left"
    ).selectExpr(
        "doc_id",
        "coalesce(class_id, doc_id) AS class_id",
        "coalesce(n_links, 0) AS n_links",
    )
    return result if count_links else result.drop("n_links")


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """Keep the document with the smallest id in each `jaccard_join` class, with all its columns."""
    return exclude_documents_by_ids(
        docs, jaccard_join(docs, count_links=False).filter("class_id <> doc_id")
    )


def _sketch_documents(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    for chunk in chunk_by_text_bytes(batches):
        hashes, offsets = build_shingle_sets(chunk["text"], width)
        sizes = np.diff(offsets)
        starts = offsets[:-1][sizes > 0]
        signatures = {
            "set_high": pa.array(np.add.reduceat(hashes, starts).view(np.int64)),
            "set_low": pa.array(np.add.reduceat(mix64(hashes), starts).view(np.int64)),
            "sketch": compute_sketches(hashes, starts),
        }
        row_indices = pa.array(np.cumsum(sizes > 0) - 1, mask=sizes == 0)
        columns = {
            name: values.take(row_indices) for name, values in signatures.items()
        }
        yield pa.record_batch(
            {"doc_id": chunk["doc_id"], "n_shingles": sizes, **columns}
        )


def _shingle_documents(
    batches: Iterator[pa.RecordBatch], rule: JaccardThreshold, width: int
) -> Iterator[pa.RecordBatch]:
    for chunk in chunk_by_text_bytes(batches):
        hashes, offsets = build_shingle_sets(chunk["text"], width)
        sizes = np.diff(offsets)
        yield (
            chunk.drop_columns("text")
            .append_column("excess", pa.array(rule.excess(sizes, sizes)))
            .append_column("tokens", pa.LargeListArray.from_arrays(offsets, hashes))
        )
