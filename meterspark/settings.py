"""Pipeline settings, loaded from a JSON file whose keys match the dataclass field names."""

from __future__ import annotations

import json
import types
from dataclasses import MISSING, dataclass, field, fields, is_dataclass, replace
from datetime import datetime
from typing import Any, get_args, get_origin, get_type_hints

from pyspark.sql import SparkSession

from meterspark.models.meter_models import ModelSettings
from meterspark.models.split import HoldOut
from meterspark.models.trees import TreeSettings
from meterspark.models.weather_model import UNPRUNED_TREE_SETTINGS
from meterspark.rules import DEFAULT_RULES, ELECTRICITY, CleaningRules
from meterspark.sources.files import MissingInputError, SharedPath
from meterspark.sources.inputs import MULTI_LINE_TABLES
from meterspark.sources.schemas import FILLED_MEASURES


class SettingsError(ValueError):
    """Raised when a setting is unknown, missing or invalid."""


def _validate_timestamp(value: str) -> None:
    try:
        datetime.fromisoformat(value)
    except ValueError as error:
        raise SettingsError(
            f"{value!r} is no date or time like 2016-10-01 or 2016-10-01 12:00:00"
        ) from error


def _validate_choice(name: str, value: str, choices: list[str]) -> None:
    if value not in choices:
        raise SettingsError(f"the {name} must be one of {choices}, not {value!r}")


@dataclass(frozen=True)
class CleaningSettings:
    """Settings for the cleaning stage.

    Attributes:
        reuse_supporting: Reuse the stored supporting tables and weather model instead of
            recomputing them; only the three cleaned tables and the weather gaps are rebuilt.
        history_end: Use only readings before this cutoff timestamp, e.g. for a backtest.
        site_medians: Also write the median reading per site and meter type. A pipeline run enables
            this automatically if the models use ``site_median`` as a feature.
    """

    enabled: bool = True
    reuse_supporting: bool = False
    history_end: str | None = None
    site_medians: bool = False
    rules: CleaningRules = DEFAULT_RULES
    weather_tree: TreeSettings = UNPRUNED_TREE_SETTINGS

    def __post_init__(self) -> None:
        if self.history_end is not None:
            _validate_timestamp(self.history_end)

    def feeding(self, model_settings: ModelSettings) -> CleaningSettings:
        """Return a copy that enables any optional table required by the model's features."""
        return replace(
            self,
            site_medians=self.site_medians or "site_median" in model_settings.inputs,
        )


@dataclass(frozen=True)
class Charts:
    """Flags that enable or disable each chart table."""

    reading_box_stats: bool = True
    site_density: bool = True
    site_correlation: bool = True
    hourly_temperature: bool = True
    series_slice: bool = True
    first_buildings_per_panel: bool = True
    raw_vs_cleaned: bool = True
    primary_use_by_site: bool = True


@dataclass(frozen=True)
class ExplorationSettings:
    """Settings for the exploration stage.

    Attributes:
        measure: The weather column used for the density and correlation tables.
        building_id: Together with ``meter``, identifies the series to inspect from ``start`` up to ``end``.
    """

    enabled: bool = True
    charts: Charts = Charts()
    measure: str = "air_temperature"
    building_id: int = 1232
    meter: int = ELECTRICITY
    start: str = "2016-01-01"
    end: str = "2016-12-31"

    def __post_init__(self) -> None:
        _validate_timestamp(self.start)
        _validate_timestamp(self.end)
        _validate_choice("measure", self.measure, [*FILLED_MEASURES, "rh"])


@dataclass(frozen=True)
class TrainingSettings:
    """Settings for the training stage. Diagnostics and forecasts use the models saved as ``model_name``."""

    enabled: bool = True
    model_name: str = "energy"
    hold_out: HoldOut = HoldOut()
    model: ModelSettings = ModelSettings()


@dataclass(frozen=True)
class DiagnosticsSettings:
    """Settings for the diagnostic reports on the trained models."""

    enabled: bool = True
    feature_importances: bool = True
    learning_curve: bool = True
    learning_curve_meter: int = ELECTRICITY


@dataclass(frozen=True)
class ForecastSettings:
    """Settings for the forecast stage.

    Attributes:
        clean_weather: Clean the forecast weather instead of reusing the stored table.
        fall_back: Fall back to typical historical readings for requests the models cannot score.
    """

    enabled: bool = True
    clean_weather: bool = True
    fall_back: bool = False


@dataclass(frozen=True)
class StreamSettings:
    """Settings for streaming queries and for partitioning the tables updated by streams and corrections.

    Attributes:
        interval: The trigger interval, e.g. ``"5 minutes"``. If unset, a stream processes
            all available files and then stops.
        max_files_per_batch: Limits the micro-batch size when a stream has a backlog.
        max_file_age_days: Files this many days older than the newest file are ignored, which limits
            the number of file names a stream has to track.
        period: Granularity of time-partitioned tables, ``"month"`` or ``"day"``. Use ``"day"`` for
            large tables. It cannot be changed once a table exists.
    """

    interval: str | None = None
    max_files_per_batch: int = 1000
    max_file_age_days: int = 366
    period: str = "month"

    def __post_init__(self) -> None:
        _validate_choice("period", self.period, ["month", "day"])


@dataclass(frozen=True)
class Settings:
    """Top-level settings for a pipeline run.

    Attributes:
        input_folder: Directory containing the raw tables.
        output_folder: Directory where the stages write their outputs and read them back.
        input_files: File name overrides for inputs that aren't named after their table.
        default_sites: Use the built-in metadata for sites 0-15 instead of a ``sites`` table.
        multi_line_inputs: CSV inputs whose fields may contain line breaks. Their files are not splittable.
        stored_readings: Run the stages on the ingested and corrected readings in the output
            folder instead of the raw readings.
    """

    input_folder: str
    output_folder: str
    input_files: dict[str, str] = field(default_factory=dict)
    default_sites: bool = False
    multi_line_inputs: tuple[str, ...] = MULTI_LINE_TABLES
    stored_readings: bool = False
    cleaning: CleaningSettings = CleaningSettings()
    exploration: ExplorationSettings = ExplorationSettings()
    training: TrainingSettings = TrainingSettings()
    diagnostics: DiagnosticsSettings = DiagnosticsSettings()
    forecast: ForecastSettings = ForecastSettings()
    streaming: StreamSettings = StreamSettings()


def load_settings(spark: SparkSession, path: str, **overrides: Any) -> Settings:
    """Load a JSON settings file. Omitted keys use their defaults; ``overrides`` take precedence."""
    file = SharedPath(spark, path)
    if not file.exists():
        raise MissingInputError(f"there is no settings file at {path}")
    try:
        config = json.loads(file.read_text())
    except json.JSONDecodeError as error:
        raise SettingsError(f"{path} is not valid JSON: {error}") from error
    return parse_settings({**_validate_type(config, dict, "settings"), **overrides})


def parse_settings(config: dict[str, Any]) -> Settings:
    """Parse settings from a dict. Unknown keys and type mismatches raise ``SettingsError``."""
    return _parse_value(config, Settings, "settings")


def _parse_value(
    value: Any, expected_type: Any, key_path: str, default: Any = MISSING
) -> Any:
    if is_dataclass(expected_type):
        return _parse_section(
            _validate_type(value, dict, key_path), expected_type, key_path, default
        )
    origin = get_origin(expected_type)
    type_args = get_args(expected_type)
    if origin is types.UnionType:
        return None if value is None else _parse_value(value, type_args[0], key_path)
    if origin is tuple:
        return tuple(
            _parse_value(item, type_args[0], key_path)
            for item in _validate_type(value, list, key_path)
        )
    if origin is dict:
        return {
            key: _parse_value(item, type_args[1], key_path)
            for key, item in _validate_type(value, dict, key_path).items()
        }
    return (
        float(value)
        if expected_type is float and type(value) is int
        else _validate_type(value, expected_type, key_path)
    )


def _parse_section(
    config: dict[str, Any], section_type: type, key_path: str, default: Any
) -> Any:
    field_types = get_type_hints(section_type)
    unknown_keys = sorted(set(config) - set(field_types))
    if unknown_keys:
        raise SettingsError(
            f"{key_path} has no {unknown_keys}; it takes {list(field_types)}"
        )
    required_keys = [
        f.name
        for f in fields(section_type)
        if f.default is MISSING and f.default_factory is MISSING
    ]
    if not set(required_keys) <= set(config):
        raise SettingsError(f"{key_path} must give {required_keys}")
    values = {
        f.name: _parse_value(
            config[f.name], field_types[f.name], f"{key_path}.{f.name}", f.default
        )
        for f in fields(section_type)
        if f.name in config
    }
    try:
        return (
            section_type(**values) if default is MISSING else replace(default, **values)
        )
    except (TypeError, ValueError) as error:
        raise SettingsError(f"{key_path}: {error}") from error


def _validate_type(value: Any, expected_type: type, key_path: str) -> Any:
    if type(value) is not expected_type:
        raise SettingsError(
            f"{key_path} must be of type {expected_type.__name__}, not {value!r}"
        )
    return value
