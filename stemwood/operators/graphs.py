"""Compute connected components by alternating large-star and small-star steps.

Based on Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The algorithm needs
few iterations even for long chains, and never collects all of a node's neighbours in one task.
"""

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stemwood.operators.frames import exprs, join_on
from stemwood.workspace import materialize

# Number of edges one task contracts in memory, using about 200 MB.
EDGES_PER_TASK = 1_000_000


def connected_components(
    edge_list: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each ``node`` in a two-column edge list to the smallest in its component (``root``).

    A node that is its own root gets no row.
    """
    edges = (
        edge_list.toDF("a", "b")
        .where("a <> b")
        .selectExpr("greatest(a, b) AS node", "least(a, b) AS root")
    )
    while True:
        edges = materialize(edges)
        n_partitions = math.ceil(edges.count() / edges_per_task)
        if n_partitions <= 1:
            return materialize(edges.coalesce(1).mapInPandas(_contract, edges.schema))
        edges_with_id = edges.withColumn("copy", F.monotonically_increasing_id())
        partitioned = edges_with_id.repartitionByRange(
            n_partitions, "root", "node", "copy"
        ).drop("copy")
        edges = materialize(partitioned.mapInPandas(_contract, edges.schema))
        if _is_star_forest(edges):
            return edges
        edges = _small_star(_large_star(edges))


def _min_root_per_node(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.expr("min(root) AS lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its smallest neighbour."""
    min_roots = _min_root_per_node(edges).withColumnRenamed("node", "root")
    return join_on(edges, min_roots, ["root"], "left").selectExpr(
        "node", "least(root, lowest) root"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    return (
        join_on(edges, _min_root_per_node(edges), ["node"])
        .selectExpr("IF(root = lowest, node, root) AS node", "lowest AS root")
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a root appears in exactly one edge."""
    return (
        edges.selectExpr("stack(2, node, true, root, false) AS (vertex, has_root)")
        .groupBy("vertex")
        .agg(*exprs("count(*) AS n_links", "bool_or(has_root) AS has_root"))
        .where("has_root AND n_links > 1")
        .isEmpty()
    )


def _contract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Contract the edges within one partition into stars to reduce the number of iterations."""
    pdfs = list(batches)
    if not pdfs:
        return
    codes, node_ids = pd.factorize(pd.concat(pdfs).to_numpy().ravel(), sort=True)
    endpoints = codes.reshape(-1, 2)
    root = np.arange(len(node_ids))
    while (endpoints[:, 0] != endpoints[:, 1]).any():
        np.minimum.at(root, endpoints.max(axis=1), endpoints.min(axis=1))
        while (root[root] != root).any():
            root = root[root]
        endpoints = root[endpoints]
    is_non_root = root != np.arange(len(node_ids))
    yield pd.DataFrame(
        {"node": node_ids[is_non_root], "root": node_ids[root[is_non_root]]}
    )
