"""Cluster locations by the shape of their case curves, independent of case volume."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date

from pyspark import inheritable_thread_target
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallybrook.operators.cases import clean_reports, in_days_until
from tallybrook.session import materialize

PROFILE_WEEKS = 13


def weekly_profiles(
    reports: DataFrame, end_date: date, n_weeks: int = PROFILE_WEEKS
) -> DataFrame:
    """Compute each location's ``profile``: the fraction of its cases in each week, oldest first.

    Weekly totals made negative by corrections are clipped to zero. Locations with no cases
    cannot be normalized and are dropped.
    """
    recent_reports = clean_reports(
        in_days_until(reports, end_date, 7 * n_weeks)
    ).withColumn("weeks_ago", F.floor(F.datediff(F.lit(end_date), "report_date") / 7))
    sum_exprs = [
        f"greatest(sum(IF(weeks_ago = {lag}, confirmed, 0)), 0)"
        for lag in range(n_weeks)
    ]
    return (
        recent_reports.groupBy("location_key")
        .agg(F.expr(f"array({', '.join(reversed(sum_exprs))})").alias("sums"))
        .withColumn(
            "total", F.expr("aggregate(sums, 0L, (total, cases) -> total + cases)")
        )
        .filter("total > 0")
        .selectExpr(
            "location_key", "transform(sums, cases -> cases / total) AS profile"
        )
    )


def cluster_profiles(profiles: DataFrame, k: int = 4, n_init: int = 6) -> DataFrame:
    """Return ``(location_key, cluster_id, distance)``, with distance measured to the centroid.

    K-means can converge to a poor local optimum, so ``n_init`` fits run in parallel and the one
    with the lowest cost is kept. No cluster is empty if there are at least ``k`` distinct profiles.
    """
    points = materialize(profiles.withColumn("features", array_to_vector("profile")))
    if points.isEmpty():
        return points.selectExpr("location_key", "0 AS cluster_id", "0D AS distance")

    def fit(seed: int) -> KMeansModel:
        return KMeans(k=k, seed=seed, tol=1e-3, predictionCol="cluster_id").fit(points)

    with ThreadPoolExecutor(n_init) as pool:
        spark = profiles.sparkSession
        futures = [
            pool.submit(inheritable_thread_target(spark)(fit), seed)
            for seed in range(n_init)
        ]
        best_model = min(
            (f.result() for f in futures), key=lambda model: model.summary.trainingCost
        )

    dimensions = len(best_model.clusterCenters()[0])
    assignments = best_model.transform(points).select(
        "location_key", "profile", "cluster_id"
    )
    while True:
        centroids = _compute_centroids(assignments, dimensions)
        distances = _with_centroid_distance(assignments, centroids)
        empty_clusters = [cluster for cluster in range(k) if cluster not in centroids]
        outlier = _find_separable_outlier(distances) if empty_clusters else None
        if outlier is None:
            return distances.select("location_key", "cluster_id", "distance")
        new_id = F.when(
            F.col("profile") == F.lit(outlier), empty_clusters[0]
        ).otherwise(F.col("cluster_id"))
        assignments = assignments.withColumn("cluster_id", new_id)


def _compute_centroids(
    assignments: DataFrame, dimensions: int
) -> dict[int, list[float]]:
    """Collect each cluster's mean profile to the driver (at most ``k`` short lists)."""
    means = ", ".join(f"avg(profile[{week}])" for week in range(dimensions))
    return dict(
        assignments.groupBy("cluster_id").agg(F.expr(f"array({means})")).collect()
    )


def _with_centroid_distance(
    assignments: DataFrame, centroids: dict[int, list[float]]
) -> DataFrame:
    centroid_map = F.create_map(
        *(F.lit(part) for entry in centroids.items() for part in entry)
    )
    sq_diffs = "zip_with(profile, centre, (a, b) -> (a - b) * (a - b))"
    return assignments.withColumn(
        "centre", centroid_map[F.col("cluster_id")]
    ).withColumn(
        "distance",
        F.expr(f"sqrt(aggregate({sq_diffs}, 0D, (total, square) -> total + square))"),
    )


def _find_separable_outlier(distances: DataFrame) -> list[float] | None:
    """Find the profile farthest from its centroid among clusters with several distinct profiles."""
    clusters = distances.groupBy("cluster_id").agg(
        F.max(F.struct("distance", "profile")).alias("farthest"),
        (F.min("profile") != F.max("profile")).alias("is_mixed"),
    )
    return clusters.filter("is_mixed").agg(F.max("farthest")["profile"]).first()[0]
