"""Check correlations, peer groups and similar sites against brute-force pairwise results."""

import random
from datetime import timedelta

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from meterspark.operators.peer_groups import connected_components
from meterspark.operators.similar_sites import NeighbourSearchConfig, most_similar_sites
from meterspark.queries import weather_sql
from meterspark.sources.inputs import Inputs
from meterspark.sources.literals import create_literal_df
from tests.support import parse_timestamp, collect_sorted_rows, run_sql, write_tables

NUM_HOURS = 240
STUCK = 900
SHORT = 901
STUCK_WHEN_SHARED = 902
LONELY_PAIR = (903, 904)


@pytest.fixture(scope="module")
def climates_dir(tmp_path_factory):
    """Write 120 sites in 30 climate clusters of varying size, plus edge cases with constant, short or isolated series."""
    rng = np.random.default_rng(3)
    seasonal_trend = np.sin(np.linspace(0, np.pi, NUM_HOURS)) * 12
    climates = seasonal_trend + rng.normal(0, 2, (30, NUM_HOURS))
    series = {
        site: climates[rng.integers(30)] + rng.normal(0, 0.8, NUM_HOURS)
        for site in range(120)
    }
    nan_padding = np.full(NUM_HOURS, np.nan)
    series[STUCK], series[SHORT] = np.full(NUM_HOURS, 0.1), seasonal_trend[:99]
    series[STUCK_WHEN_SHARED] = np.concatenate(
        [np.full(NUM_HOURS, 0.1), nan_padding, [5.0]]
    )
    series |= {
        site: np.concatenate([nan_padding, rng.normal(size=NUM_HOURS)])
        for site in LONELY_PAIR
    }
    weather_rows = [
        {
            "site_id": site,
            "ts": parse_timestamp("01-01") + timedelta(hours=15 * hour),
            "air_temperature": float(value),
        }
        for site, values in series.items()
        for hour, value in enumerate(values)
        if site >= STUCK or rng.random() < 0.95
    ]
    site_rows = [(site, site % 2, 0, 0, True, 0) for site in series if site != 7]
    return write_tables(
        tmp_path_factory.mktemp("climates"),
        weather_train=weather_rows + weather_rows[:500],
        sites=site_rows,
    )


def test_similarity_search_returns_expected_neighbour_count_within_tolerance(
    spark, climates_dir
):
    search_config = NeighbourSearchConfig(panel_sites=16)
    actual = most_similar_sites(
        Inputs(spark, climates_dir)["weather_train"], search=search_config
    ).toPandas()
    expected = run_sql(climates_dir, weather_sql.MOST_SIMILAR_SITES).to_pandas()
    pair_correlations = run_sql(climates_dir, weather_sql.PAIR_CORRELATIONS).to_pandas()

    joined_on_rank = actual.merge(
        expected, on=["site_id", "similarity_rank"], validate="1:1"
    )
    assert (
        len(joined_on_rank)
        == len(actual)
        == len(expected)
        == 3 * 120 + len(LONELY_PAIR)
    )
    assert (
        joined_on_rank.correlation_x
        >= joined_on_rank.correlation_y - search_config.tolerance
    ).mean() >= 0.95
    joined_on_pair = actual.merge(
        pair_correlations,
        left_on=["site_id", "other_site_id"],
        right_on=["site_a", "site_b"],
        validate="1:1",
    )
    assert list(joined_on_pair.shared_count_x) == list(joined_on_pair.shared_count_y)
    np.testing.assert_allclose(
        joined_on_pair.correlation_x, joined_on_pair.correlation_y, atol=1e-12
    )


def test_connected_components_labels_chains_and_stars_with_min_node(spark):
    shuffled_nodes = random.Random(0).sample(range(100, 140), 40)
    edges = [
        *zip(range(30), range(1, 31)),
        *zip(shuffled_nodes, shuffled_nodes[1:]),
        *((299, leaf) for leaf in range(200, 230)),
    ]
    edges_df = create_literal_df(
        spark, [(max(edge), min(edge)) for edge in edges], "node long, parent long"
    )
    nodes = sorted({node for edge in edges for node in edge})
    assert collect_sorted_rows(connected_components(edges_df)) == [
        (node, node // 100 * 100) for node in nodes if node % 100
    ]
