"""Test settings files and the command-line interface."""

import json
from dataclasses import asdict
from pathlib import Path

import pyarrow.csv
import pytest
from meterspark.rules import ExcludedPeriod
from meterspark.settings import Settings, SettingsError, load_settings, parse_settings

FOLDER_SETTINGS = {"input_folder": "in", "output_folder": "out"}
EXAMPLE_SETTINGS_PATH = Path(__file__).parent.parent / "examples" / "settings.json"


def write_settings_file(folder, **settings):
    path = folder / "settings.json"
    path.write_text(
        json.dumps(
            {
                "input_folder": str(folder),
                "output_folder": str(folder / "out"),
                **settings,
            }
        )
    )
    return str(path)


def test_defaults_round_trip_through_json():
    defaults = Settings(**FOLDER_SETTINGS)
    assert (
        parse_settings(FOLDER_SETTINGS)
        == parse_settings(json.loads(json.dumps(asdict(defaults))))
        == defaults
    )


def test_partial_section_keeps_defaults_for_omitted_fields():
    rules = {
        "excluded_periods": [{"first_month": 1, "last_month": 2, "building_ids": [7]}],
        "airco_ratio": 2,
    }
    cleaning = parse_settings(
        FOLDER_SETTINGS
        | {"cleaning": {"weather_tree": {"max_depth": 4}, "rules": rules}}
    ).cleaning
    assert (cleaning.weather_tree.max_depth, cleaning.weather_tree.min_leaf_rows) == (
        4,
        1,
    )
    assert cleaning.rules.excluded_periods == (ExcludedPeriod(1, 2, building_ids=(7,)),)
    assert cleaning.rules.airco_ratio == 2.0


@pytest.mark.parametrize(
    "given, message",
    [
        ({"input_folder": "in"}, "output_folder"),
        (FOLDER_SETTINGS | {"traning": {}}, "has no .'traning'."),
        (
            FOLDER_SETTINGS | {"training": {"enabled": "no"}},
            "training.enabled must be of type bool",
        ),
        (FOLDER_SETTINGS | {"training": {"hold_out": {"share": 1}}}, "held-out share"),
        (
            FOLDER_SETTINGS | {"training": {"model": {"inputs": ["meter_reading"]}}},
            "model inputs",
        ),
        (
            FOLDER_SETTINGS | {"training": {"model": {"estimator": "forest"}}},
            "estimator",
        ),
        (FOLDER_SETTINGS | {"exploration": {"end": "2016-13-01"}}, "no date or time"),
        (
            FOLDER_SETTINGS | {"exploration": {"measure": "wind_direction"}},
            "measure must be one of",
        ),
        (FOLDER_SETTINGS | {"streaming": {"period": "week"}}, "period must be one of"),
    ],
)
def test_invalid_settings_raise_descriptive_errors(given, message):
    with pytest.raises(SettingsError, match=message):
        parse_settings(given)


def test_loads_example_settings_file(spark):
    assert (
        load_settings(
            spark, str(EXAMPLE_SETTINGS_PATH), output_folder="elsewhere"
        ).output_folder
        == "elsewhere"
    )
