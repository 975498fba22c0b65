"""Test building metadata imputation against hand-computed results."""

import pytest

from meterspark.plans.cleaning import CleaningStage
from meterspark.sources.inputs import Inputs
from meterspark.sources.store import Store
from tests.support import parse_timestamp, collect_sorted_rows, write_tables

BUILDINGS = [
    (1, 0, "Office", 1000, 1950.0, 1.0),
    (2, 0, "Education", 1000, 2000.0, 4.0),
    (3, 0, "Office", 1000, None, None),
    (4, 0, None, None, None, None),
    (5, 0, "", 10, None, None),
]
METERS = {1: [0, 0, 0], 2: [0], 3: [0], 4: [10, 0, 3, 0], 99: [1]}


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory):
    readings = [
        (building_id, meter, parse_timestamp("01-01"), None)
        for building_id in METERS
        for meter in METERS[building_id]
    ]
    input_dir = write_tables(
        tmp_path_factory.mktemp("buildings"), buildings=BUILDINGS, readings=readings
    )
    store = Store.temporary(spark)
    CleaningStage(Inputs(spark, input_dir), store).clean_buildings()
    return store


def test_meters_are_listed_in_numeric_order(stored):
    assert collect_sorted_rows(stored.read("meter_combinations"))[3:] == [
        (4, "group_[0, 3, 10]", 3),
        (99, "group_[1]", 1),
    ]


def test_median_year_is_weighted_by_reading_count(stored):
    assert collect_sorted_rows(stored.read("median_year_by_group")) == [
        ("group_[0]", 1950, 2, 4)
    ]


def test_primary_uses_are_encoded_in_order_of_first_building(stored):
    assert collect_sorted_rows(stored.read("use_dictionary")) == [
        (0, "Office"),
        (1, "Education"),
        (2, ""),
    ]


def test_imputes_missing_values_where_possible(stored):
    assert collect_sorted_rows(stored.read("clean_buildings").drop("site_id")) == [
        (1, 0, 1000, 1950, 1, 1000),
        (2, 1, 1000, 2000, 4, 4000),
        (3, 0, 1000, 1950, 2.5, 2500),
        (4, -1, None, None, 2.5, None),
        (5, 2, 10, None, 2.5, 25),
    ]
