"""Test chart tables on handcrafted inputs, and the error bounds of approximate results."""

import numpy as np
import pytest
from pyspark.ml.clustering import KMeans
from pyspark.sql import functions as F

from meterspark.models import load_shapes
from meterspark.models.load_shapes import cluster_load_shapes
from meterspark.queries import exploration
from meterspark.sources.literals import create_literal_df
from tests.support import (
    parse_timestamp,
    configured,
    get_executed_plan,
    collect_sorted_rows,
    table,
)

SHAPES_SCHEMA = "building_id long, shape array<double>"


def assert_rank_is_close(values, estimate, quantile, relative_error):
    assert values.min() <= estimate <= values.max()
    assert (values < estimate).sum() <= (quantile + relative_error) * len(values) + 1
    assert (values <= estimate).sum() >= (quantile - relative_error) * len(values) - 1


def test_series_slice_uses_predicate_pushdown(spark, sample_dir):
    with configured(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        pushed_filters = get_executed_plan(
            exploration.series_slice(spark, sample_dir)
        ).split("PushedFilters")[1]
    assert all(
        predicate in pushed_filters
        for predicate in (
            "EqualTo(building_id,1232)",
            "EqualTo(meter,0)",
            "LessThan(ts",
        )
    )


def test_distinct_shapes_get_separate_clusters_when_fewer_than_k(spark):
    flat, peaked = [1.0] * 24, [24.0] + [0.0] * 23
    shapes_df = create_literal_df(
        spark, [(i, peaked if i % 2 else flat) for i in range(1, 9)], SHAPES_SCHEMA
    )
    clustered_df = cluster_load_shapes(shapes_df)
    assert collect_sorted_rows(clustered_df, "building_id", "cluster_id") == [
        (i, 1 - i % 2) for i in range(1, 9)
    ]
    assert clustered_df.agg(F.max("distance")).first()[0] == 0
    assert cluster_load_shapes(create_literal_df(spark, [], SHAPES_SCHEMA)).isEmpty()


def test_empty_kmeans_clusters_are_reseeded_with_farthest_shapes(spark, monkeypatch):
    monkeypatch.setattr(
        load_shapes, "KMeans", lambda **kwargs: KMeans(**kwargs | {"k": 3})
    )
    peaked_shapes = [[24.0 * (hour == i % 7) for hour in range(24)] for i in range(14)]
    clustered_df = cluster_load_shapes(
        create_literal_df(spark, enumerate(peaked_shapes), SHAPES_SCHEMA)
    )
    cluster_ids = [
        cluster_id
        for _, cluster_id in collect_sorted_rows(
            clustered_df, "building_id", "cluster_id"
        )
    ]
    assert list(dict.fromkeys(cluster_ids)) == [0, 1, 2, 3, 4]
    assert cluster_ids[:7] == cluster_ids[7:]
