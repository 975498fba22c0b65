"""Cluster buildings by their daily electricity load shape."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterspark.concurrency import run_concurrently
from meterspark.functions.calendar import shifted_hour
from meterspark.functions.numbers import is_finite
from meterspark.operators.lookup import join_lookup, with_site
from meterspark.rules import ELECTRICITY
from meterspark.sources.literals import create_literal_df
from meterspark.sources.scratch import materialize

HOURS_PER_DAY = 24
# Shapes that agree to this many decimals differ only by rounding error and are treated as identical.
SHAPE_DECIMALS = 10


def compute_load_shapes(
    readings: DataFrame, buildings: DataFrame, sites: DataFrame
) -> DataFrame:
    """Return each building's mean electricity use per shifted hour, normalised to an average of 1.

    Buildings are excluded unless they have non-negative readings in all 24 hours and a positive mean.
    """
    hourly_means = (
        readings.filter((F.col("meter") == ELECTRICITY) & (F.col("meter_reading") >= 0))
        .groupBy("building_id", F.hour("ts").alias("hour"))
        .agg(F.avg("meter_reading").alias("mean"))
    )
    mean_load = F.col("level")
    return (
        join_lookup(
            with_site(hourly_means, buildings),
            sites.select("site_id", "hour_offset"),
            ["site_id"],
        )
        .withColumn("hour", shifted_hour(F.col("hour"), "hour_offset"))
        .groupBy("building_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("hour", "mean"))).alias("day"),
            F.avg("mean").alias("level"),
        )
        .filter(
            (F.size("day") == HOURS_PER_DAY) & (mean_load > 0) & is_finite(mean_load)
        )
        .select(
            "building_id",
            F.transform("day", lambda hour: hour["mean"] / mean_load).alias("shape"),
        )
    )


def cluster_load_shapes(
    shapes: DataFrame, clusters: int = 5, restarts: int = 3
) -> DataFrame:
    """Add each building's ``cluster_id`` and its ``distance`` to the cluster centroid.

    Uses the best of ``restarts`` k-means runs. Clusters are numbered from 0 in order of their smallest
    building id. There are fewer than ``clusters`` only if there are fewer distinct shapes.
    """
    rounded_shape = F.transform("shape", lambda value: F.round(value, SHAPE_DECIMALS))
    shapes = materialize(shapes.withColumn("_form", rounded_shape))
    distinct_shapes = materialize(
        shapes.groupBy("_form").agg(F.count("*").alias("weight"))
    )
    sample_shapes = [
        row["_form"] for row in distinct_shapes.limit(clusters + 1).collect()
    ]
    if len(sample_shapes) <= clusters:
        shape_index = F.array_position(
            F.lit(sample_shapes).cast("array<array<double>>"), F.col("_form")
        )
        return _add_cluster_ids_and_distances(
            shapes.withColumn("_cluster", shape_index)
        ).drop("_form")
    model = _fit_best_kmeans(distinct_shapes, clusters, restarts)
    clustered = _add_cluster_ids_and_distances(
        model.transform(shapes.withColumn("features", array_to_vector("_form")))
    )
    for new_id in range(clustered.select("cluster_id").distinct().count(), clusters):
        # K-means left a cluster empty. Fill it with the shape that is farthest from its centroid.
        farthest_shape = clustered.agg(F.max_by("_form", "distance")).first()[0]
        reassigned_id = F.when(
            F.col("_form") == F.lit(farthest_shape), new_id
        ).otherwise(F.col("cluster_id"))
        clustered = _add_cluster_ids_and_distances(
            clustered.withColumn("_cluster", reassigned_id).drop("cluster_id")
        )
    return clustered.drop("_form")


def _fit_best_kmeans(
    distinct_shapes: DataFrame, clusters: int, restarts: int
) -> KMeansModel:
    vectors = distinct_shapes.select(
        array_to_vector("_form").alias("features"), "weight"
    )
    estimators = [
        KMeans(
            k=clusters,
            weightCol="weight",
            predictionCol="_cluster",
            maxIter=100,
            seed=seed,
        )
        for seed in range(restarts)
    ]
    models = run_concurrently(
        distinct_shapes.sparkSession,
        [partial(estimator.fit, vectors) for estimator in estimators],
    )
    return min(models, key=lambda model: model.summary.trainingCost)


def _add_cluster_ids_and_distances(assignments: DataFrame) -> DataFrame:
    """Map the labels in ``_cluster`` to cluster ids and add each shape's Euclidean distance to its centroid."""
    mean_shape = F.array(
        *(F.avg(F.col("shape")[hour]) for hour in range(HOURS_PER_DAY))
    )
    cluster_stats = assignments.groupBy("_cluster").agg(
        mean_shape.alias("centre"), F.min("building_id").alias("first")
    )
    sorted_clusters = sorted(cluster_stats.collect(), key=lambda row: row["first"])
    centroids = create_literal_df(
        assignments.sparkSession,
        [
            (row["_cluster"], cluster_id, row["centre"])
            for cluster_id, row in enumerate(sorted_clusters)
        ],
        "_cluster long, cluster_id int, centre array<double>",
    )
    squared_diffs = F.zip_with(
        "shape", "centre", lambda value, centre: (value - centre) * (value - centre)
    )
    distance = F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))
    return join_lookup(assignments, centroids, ["_cluster"]).select(
        "building_id", "shape", "cluster_id", distance.alias("distance"), "_form"
    )
