"""K-means clustering of employers into workplace profiles, based on their seven ratings.

MLlib's k-means samples initial centroids per partition, so its result depends on the input partitioning, and it may
return fewer than k clusters. This version initializes from the covariance of all points and reseeds empty clusters.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    col,
    count,
    count_if,
    covar_pop,
    expr,
    get,
    lit,
    max_by,
    rint,
    struct,
)

from bankweave.domain import EMPLOYERS_LAYOUT, RATING_COLUMNS
from bankweave.sinks.files import write_table
from bankweave.sources.tables import read_ratings
from bankweave.workspace import materialize, new_scratch_path

DEFAULT_CLUSTER_COUNT = 4
# K-means has converged once at most this fraction of employers would be reassigned to another cluster.
CONVERGENCE_TOLERANCE = 0.008

Centroids = list[list[float]]


def build_rating_vectors(ratings: DataFrame) -> DataFrame:
    """Compute each employer's ``line_count`` and mean ratings, using only rows that have all seven ratings."""
    complete_df = ratings.select(
        "employer_name", *map(EMPLOYERS_LAYOUT.typed, RATING_COLUMNS)
    ).dropna()
    mean_ratings = (avg(name).alias(name) for name in RATING_COLUMNS)
    return complete_df.groupBy("employer_name").agg(
        count("*").alias("line_count"), *mean_ratings
    )


def cluster_employers(
    ratings: DataFrame, profiles_path: str, cluster_count: int = DEFAULT_CLUSTER_COUNT
) -> DataFrame:
    """Return each employer's cluster and squared distance to the cluster mean.

    Also writes cluster sizes and mean ratings to ``profiles_path``.
    """
    points = materialize(build_rating_vectors(ratings))
    centroids, means = _run_kmeans(points, cluster_count)
    assigned_df = points.withColumn("cluster_id", _nearest_centroid(centroids))
    mean_ratings = (avg(name).alias(name) for name in RATING_COLUMNS)
    write_table(
        assigned_df.groupBy("cluster_id").agg(
            count("*").alias("employers"), *mean_ratings
        ),
        profiles_path,
    )
    distance = get(_squared_distances(means), "cluster_id").alias("squared_distance")
    return assigned_df.select("employer_name", "line_count", "cluster_id", distance)


def _run_kmeans(points: DataFrame, k: int) -> tuple[Centroids, Centroids]:
    """Run Lloyd's algorithm. Return the centroids that define the final clusters, and the means of those clusters."""
    previous = []
    centroids = _add_farthest_centroids(
        points, _init_centroids_by_bisection(points, k), k
    )
    while centroids:
        is_reassigned = (
            _nearest_centroid(previous) != col("cluster_id") if previous else lit(True)
        )
        cluster_stats = sorted(
            points.withColumn("cluster_id", _nearest_centroid(centroids))
            .groupBy("cluster_id")
            .agg(count("*"), count_if(is_reassigned), array(*map(avg, RATING_COLUMNS)))
            .collect()
        )
        _, sizes, reassigned_counts, means = zip(*cluster_stats)
        if sum(reassigned_counts) <= CONVERGENCE_TOLERANCE * sum(sizes):
            break
        if len(means) < len(centroids):
            previous = []
            centroids = _add_farthest_centroids(points, list(means), k)
        else:
            previous, centroids = centroids, list(means)
    return previous, centroids


def _init_centroids_by_bisection(points: DataFrame, k: int) -> Centroids:
    """Initialize centroids by PCA partitioning (Su and Dy, 2007).

    Each iteration scans all points and bisects the cluster with the largest scatter along its principal axis.
    """
    centroids, dimensions = [], len(RATING_COLUMNS)
    covariance_col = array(
        *(covar_pop(x, y) for x in RATING_COLUMNS for y in RATING_COLUMNS)
    )
    for _ in range(max(k - 1, 1)):
        grouped = points.withColumn("cluster_id", _nearest_centroid(centroids)).groupBy(
            "cluster_id"
        )
        cluster_stats = sorted(
            grouped.agg(
                count("*"), array(*map(avg, RATING_COLUMNS)), covariance_col
            ).collect()
        )
        if not cluster_stats:
            break
        _, sizes, means, covariances = (
            np.round(values, 9) for values in zip(*cluster_stats)
        )
        variances, axes = np.linalg.eigh(
            covariances.reshape(-1, dimensions, dimensions)
        )
        split_index = np.argmax(sizes * variances[:, -1])
        centroids = means.tolist()
        if len(centroids) == k or variances[split_index, -1] <= 0:
            break
        offset = np.sqrt(variances[split_index, -1]) * axes[split_index, :, -1]
        centroids[split_index : split_index + 1] = (
            means[split_index] + [-offset, offset]
        ).tolist()
    return centroids


def _add_farthest_centroids(
    points: DataFrame, centroids: Centroids, k: int
) -> Centroids:
    """Add centroids by farthest-first traversal until there are ``k`` or every point coincides with a centroid."""
    while 0 < len(centroids) < k:
        distance = _round_distance(array_min(_squared_distances(centroids)))
        farthest_point = max_by(
            array(*RATING_COLUMNS), struct(distance, "employer_name")
        )
        (new_centroid,) = points.filter(distance > 0).agg(farthest_point).first()
        if new_centroid is None:
            break
        centroids = [*centroids, new_centroid]
    return centroids


def _squared_distances(centroids: Centroids) -> Column:
    sql_exprs = (
        " + ".join(
            f"pow({name} - {value!r}D, 2)" for name, value in zip(RATING_COLUMNS, c)
        )
        for c in centroids
    )
    return expr(f"array({', '.join(sql_exprs)})").cast("array<double>")


def _round_distance(distance: Column) -> Column:
    """Scale and round a distance to remove floating-point noise from the summation order of the means."""
    return rint(distance * 1e13)


def _nearest_centroid(centroids: Centroids) -> Column:
    distances = _squared_distances(centroids)
    candidates = (
        struct(_round_distance(distances[i]).alias("distance"), lit(i).alias("id"))
        for i in range(len(centroids))
    )
    return array_min(array(*candidates))["id"] if centroids else lit(0)


def employer_rating_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the employers into four workplace profiles by their seven ratings."""
    return cluster_employers(
        read_ratings(spark, data_dir), new_scratch_path(spark, "workplace-profiles")
    )
