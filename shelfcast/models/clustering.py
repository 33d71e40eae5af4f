"""K-means clustering of series by their weekday sales profiles."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    broadcast,
    col,
    expr,
    get,
    lit,
    sqrt,
    struct,
    transform,
    zip_with,
)

from shelfcast.storage.workspace import checkpoint

WEEKDAYS = range(7)


def compute_weekday_profiles(daily: DataFrame) -> DataFrame:
    """Compute ``shape``, the share of sales per weekday (Monday first), for each series with a non-zero total."""
    shares = ", ".join(
        f"sum(if(weekday(date) = {day}, sales, 0)) / sum(sales)" for day in WEEKDAYS
    )
    profiles = daily.groupBy("id").agg(
        expr(f"if(sum(sales) <> 0, array({shares}), NULL) AS shape")
    )
    return profiles.filter("shape IS NOT NULL")


def cluster_profiles(
    profiles: DataFrame, n_clusters: int = 4, n_starts: int = 3
) -> DataFrame:
    """Cluster profiles with k-means, adding a 1-based ``cluster`` and the ``distance`` to the cluster's mean.

    No cluster is empty. There are fewer than ``n_clusters`` only if there are fewer distinct profiles.
    """
    profiles = checkpoint(profiles)
    centres = [
        row["shape"] for row in profiles.select("shape").distinct().take(n_clusters + 1)
    ]
    if len(centres) > n_clusters:
        centres = _reseed_empty_clusters(
            profiles, _fit_k_means(profiles, n_clusters, n_starts), n_clusters
        )
    assigned = _assign_clusters(profiles, sorted(centres))
    means = assigned.groupBy("cluster").agg(
        array([avg(get("shape", day)) for day in WEEKDAYS]).alias("mean")
    )
    return assigned.join(broadcast(means), "cluster").select(
        "id", "shape", "cluster", _distance_to(col("mean")).alias("distance")
    )


def _fit_k_means(
    profiles: DataFrame, n_clusters: int, n_starts: int
) -> list[list[float]]:
    """Return the centres of the best of ``n_starts`` runs, since a single run can converge to a poor local optimum."""
    vectors = profiles.select(array_to_vector(col("shape")).alias("features"))
    estimators = [
        KMeans(k=n_clusters, seed=seed, maxIter=100, tol=1e-5)
        for seed in range(n_starts)
    ]
    with ThreadPoolExecutor(n_starts) as pool:
        best = min(
            pool.map(lambda est: est.fit(vectors), estimators),
            key=lambda model: model.summary.trainingCost,
        )
    return [centre.tolist() for centre in best.clusterCenters()]


def _reseed_empty_clusters(
    profiles: DataFrame, centres: list[list[float]], n_clusters: int
) -> list[list[float]]:
    """Reseed each cluster that MLlib omitted or left empty with the profile farthest from its nearest centre."""
    while True:
        farthest = (
            _assign_clusters(profiles, centres)
            .groupBy("cluster")
            .agg(F.max(struct("distance", "shape")))
            .collect()
        )
        if len(farthest) == n_clusters:
            return centres
        centres = [centres[cluster - 1] for cluster, _ in farthest] + [
            max(point for _, point in farthest)["shape"]
        ]


def _assign_clusters(profiles: DataFrame, centres: list[list[float]]) -> DataFrame:
    distances = transform(lit(centres).cast("array<array<double>>"), _distance_to)
    return profiles.withColumn("distances", distances).selectExpr(
        "id",
        "shape",
        "array_min(distances) AS distance",
        "int(array_position(distances, distance)) AS cluster",
    )


def _distance_to(centre: Column) -> Column:
    squared_diffs = zip_with("shape", centre, lambda x, y: (x - y) * (x - y))
    return sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))
