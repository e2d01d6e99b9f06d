"""Cluster records by age and clinical readings with k-means. The diagnosis is not used as a feature.

MLlib initialises and fits the centroids on all records. It can leave clusters empty and tests convergence by
centroid movement, so DataFrame aggregations then reseed empty clusters and check that assignments are stable.
"""

import math
from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.columns import any_of
from cohortlens.functions.measures import disease_fraction
from cohortlens.models.scaling import Scaling
from cohortlens.operators.tallies import COUNT_METRICS, build_agg_exprs
from cohortlens.runtime import cached

CLUSTERED_READINGS = ("age", "cholesterol", "resting_bp", "max_heart_rate", "bmi")

Centroid = Sequence[float]

_Z_SCORE_COLUMNS = tuple(f"_z_{reading}" for reading in CLUSTERED_READINGS)
_MAX_PASSES = 100
# Clustering has converged when at most this fraction of records is closer to another cluster's mean.
_CONVERGENCE_THRESHOLD = 0.015


def _squared_distances(centroids: Sequence[Centroid]) -> Column:
    """Return an array column with the squared Euclidean distance to each centroid."""

    def build_distance_sql(centroid: Centroid) -> str:
        diffs = (
            f"({column} - {float(value)!r}D)"
            for column, value in zip(_Z_SCORE_COLUMNS, centroid)
        )
        return " + ".join(f"{diff} * {diff}" for diff in diffs)

    return F.array(*(F.expr(build_distance_sql(centroid)) for centroid in centroids))


def _nearest_centroid(centroids: Sequence[Centroid]) -> Column:
    distances = _squared_distances(centroids)
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")


def _fit(
    df: DataFrame, scaling: Scaling, k: int, seed: int, points_per_task: int
) -> list[Centroid]:
    """Fit MLlib centroids on all rows, repartitioning first if any partition exceeds ``points_per_task``.

    Scans are partitioned by compressed size, which is a poor proxy for memory: MLlib caches over 100 bytes per point.
    """

    def fit_centroids(train_df: DataFrame) -> list[Centroid]:
        features_df = train_df.select(
            array_to_vector(F.array(*scaling.standardised())).alias("features")
        )
        return (
            KMeans(k=k, seed=seed, tol=0.02, maxIter=30)
            .fit(features_df)
            .clusterCenters()
        )

    partition_counts_df = df.groupBy(F.spark_partition_id()).count()
    if partition_counts_df.agg(F.max("count")).first()[0] <= points_per_task:
        return fit_centroids(df)
    # Initial centroids are sampled by row position, so sort to remove any dependence on shuffle order.
    repartitioned_df = df.repartition(
        math.ceil(scaling.count / points_per_task)
    ).sortWithinPartitions(*df.columns)
    with cached(repartitioned_df, keep_partitioning=True):
        return fit_centroids(repartitioned_df)


def _run_kmeans(
    points_df: DataFrame, centroids: list[Centroid], k: int, row_count: int
) -> list[Centroid]:
    """Run Lloyd's algorithm. Each iteration counts reassignments to test the previous centroids for convergence.

    An empty cluster is reseeded with the farthest point, unless every distinct point already has its own cluster.
    """
    is_mixed = any_of(F.min(column) < F.max(column) for column in _Z_SCORE_COLUMNS)
    previous = None
    for _ in range(_MAX_PASSES):
        reassigned = (
            F.count_if(F.col("cluster") != _nearest_centroid(previous))
            if previous
            else F.lit(row_count)
        )
        cluster_stats = (
            points_df.withColumn("cluster", _nearest_centroid(centroids))
            .groupBy("cluster")
            .agg(
                F.array(*map(F.avg, _Z_SCORE_COLUMNS)).alias("mean"),
                reassigned.alias("moved"),
                is_mixed.alias("is_mixed"),
            )
            .collect()
        )
        if (
            sum(row.moved for row in cluster_stats)
            <= _CONVERGENCE_THRESHOLD * row_count
        ):
            return previous
        # Never accept centroids that leave a cluster empty.
        previous = centroids if len(cluster_stats) == len(centroids) else None
        centroids = [row.mean for row in sorted(cluster_stats)]
        if len(centroids) < k and any(row.is_mixed for row in cluster_stats):
            farthest_point = F.max_by(
                F.array(*_Z_SCORE_COLUMNS), F.array_min(_squared_distances(centroids))
            )
            previous = None
            centroids = [*centroids, points_df.agg(farthest_point).first()[0]]
    raise RuntimeError(f"the clusters did not settle in {_MAX_PASSES} passes")


def cluster_records(
    patients: DataFrame, k: int = 5, seed: int = 0, points_per_task: int = 250_000
) -> DataFrame:
    """Cluster the records with complete readings on their standardised values and add a ``cluster`` ID column.

    The model is fitted on all such records, with up to about ``points_per_task`` per task. Initial centroids are
    sampled per partition, so ``seed`` only gives reproducible clusters for identically partitioned input.
    """
    complete_df = patients.filter(F.col("cholesterol") > 0).dropna(
        subset=list(CLUSTERED_READINGS)
    )
    scaling = Scaling.of(complete_df, CLUSTERED_READINGS)
    if scaling.count == 0:
        return complete_df.withColumn("cluster", F.lit(0))
    points_df = complete_df.withColumns(
        dict(zip(_Z_SCORE_COLUMNS, scaling.standardised()))
    )
    centroids = _fit(
        complete_df.select(*CLUSTERED_READINGS), scaling, k, seed, points_per_task
    )
    return points_df.withColumn(
        "cluster",
        _nearest_centroid(_run_kmeans(points_df, centroids, k, scaling.count)),
    ).drop(*_Z_SCORE_COLUMNS)


def cluster_profiles(clustered_df: DataFrame) -> DataFrame:
    """Return the size, mean readings and disease rate of each cluster."""
    means = (
        F.avg(F.col(name).cast("double")).alias(f"avg_{name}")
        for name in CLUSTERED_READINGS
    )
    profiles_df = clustered_df.groupBy("cluster").agg(
        *build_agg_exprs(clustered_df, COUNT_METRICS), *means
    )
    return profiles_df.select("*", disease_fraction())
