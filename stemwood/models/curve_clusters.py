"""Cluster formulas with similar volume curves using k-means on their log volumes."""

import math
from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame

from stemwood.operators.curves import PROBE_VOLUMES, volume_curves
from stemwood.operators.frames import exprs
from stemwood.workspace import checkpoint

# Clustering has converged once at most this fraction of the points would be reassigned.
MAX_REASSIGNED_FRACTION = 0.005

Centroids = Sequence[Sequence[float]]


def _centroid_distances_sql(centroids: Centroids) -> str:
    """Build SQL for the array of distances from ``point`` to each centroid."""

    def distance_sql(centroid: Sequence[float]) -> str:
        deltas = (f"(point[{i}] - ({float(x)!r}D))" for i, x in enumerate(centroid))
        return f"sqrt({' + '.join(f'{delta} * {delta}' for delta in deltas)})"

    return f"array({', '.join(map(distance_sql, centroids))})"


def _assign_clusters(points: DataFrame, centroids: Centroids) -> DataFrame:
    return points.selectExpr(
        "*", f"{_centroid_distances_sql(centroids)} AS to_centres"
    ).selectExpr(
        "*",
        "array_min(to_centres) AS to_centre",
        "int(array_position(to_centres, to_centre)) - 1 AS cluster",
    )


def cluster_curves(applications: DataFrame, k: int = 8, seed: int = 0) -> DataFrame:
    """Return each comparable formula's ``cluster_id`` and ``distance`` from the cluster mean.

    MLlib fits the initial centroids. It may stop early or drop a cluster, so further iterations
    reseed empty clusters with the farthest point and update the centroids until convergence.
    """
    spark = applications.sparkSession
    log_volumes_sql = ", ".join(f"ln({volume})" for volume in PROBE_VOLUMES)
    points = checkpoint(
        volume_curves(applications)
        .selectExpr("formula_id", f"array({log_volumes_sql}) AS point")
        .repartition(spark.sparkContext.defaultParallelism, "formula_id")
        .sortWithinPartitions("formula_id")
    )
    centroids = sorted(
        row.point for row in points.select("point").distinct().take(k + 1)
    )
    if not centroids:
        return points.selectExpr(
            "formula_id", "formula_id AS cluster_id", "0D AS distance"
        )
    target_k = min(k, len(centroids))
    if len(centroids) > k:
        kmeans = KMeans(featuresCol="point", k=k, seed=seed, maxIter=50, tol=2e-3)
        centroids = kmeans.fit(
            points.withColumn("point", array_to_vector("point"))
        ).clusterCenters()

    mean_sql = ", ".join(f"avg(point[{i}])" for i in range(len(PROBE_VOLUMES)))
    aggregates = exprs(
        "count(*) AS n",
        "min(formula_id) AS cluster_id",
        f"array({mean_sql}) AS mean",
        "max(struct(to_centre, point)) AS farthest",
        "sum(to_centre * to_centre) AS spread",
    )
    inertia = math.inf
    while True:
        assigned = _assign_clusters(points, centroids)
        clusters = sorted(assigned.groupBy("cluster").agg(*aggregates).collect())
        # Reseeding a cluster and updating the centroids both reduce inertia, so the loop terminates.
        previous_inertia = inertia
        inertia = sum(cluster.spread for cluster in clusters)
        if not inertia < previous_inertia:
            raise ArithmeticError(
                f"The clusters have stopped improving at a spread of {inertia}"
            )
        if len(clusters) < target_k:
            farthest = max(cluster.farthest for cluster in clusters).point
            centroids = [
                *(centroids[cluster.cluster] for cluster in clusters),
                farthest,
            ]
            continue
        centroids = [cluster.mean for cluster in clusters]
        distances = assigned.selectExpr(
            "*", f"{_centroid_distances_sql(centroids)} AS to_means"
        )
        n_reassigned = distances.filter(
            "array_min(to_means) < to_means[cluster] - 1e-12"
        ).count()
        if n_reassigned <= MAX_REASSIGNED_FRACTION * sum(
            cluster.n for cluster in clusters
        ):
            ids = ", ".join(f"{cluster.cluster_id}L" for cluster in clusters)
            return distances.selectExpr(
                "formula_id",
                f"array({ids})[cluster] AS cluster_id",
                "to_means[cluster] distance",
            )
