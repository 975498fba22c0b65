"""The cleaning stage, which builds the supporting tables, cleaned tables and weather model from the raw tables."""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterspark.concurrency import OnceCache, run_concurrently
from meterspark.functions.calendar import parse_timestamp_ntz
from meterspark.models import weather_model
from meterspark.models.weather_model import WeatherModel
from meterspark.operators import buildings, features, profiles, readings, weather
from meterspark.operators.packing import pack_readings
from meterspark.plans.reporting import log, summarise_tables
from meterspark.settings import CleaningSettings
from meterspark.sources.inputs import Inputs
from meterspark.sources.scratch import materialize, scratch_scope
from meterspark.sources.store import Store

RAW_TABLES = ("readings", "buildings", "weather_train", "sites")

# Maps each stored table to the column that is summed for its control total.
SUPPORTING_TABLES = {
    "meter_combinations": "meter_count",
    "median_year_by_group": "year_built",
    "series_statistics": profiles.SERIES_MEAN,
    "monthly_median_iqr": "iqr",
    "meter_usage": "meter_usage",
    "weather_gaps": "reading_count",
    "airco_flag": "airco",
}
CLEANED_TABLES = {
    "clean_buildings": "volume",
    "clean_weather": "rh",
    "clean_readings": "meter_reading",
}
# The gaps determine which rows the cleaned weather needs, so both must be built from the same inputs.
ALWAYS_REBUILT_TABLES = (*CLEANED_TABLES, "use_dictionary", "weather_gaps")


def clean(
    inputs: Inputs, store: Store, settings: CleaningSettings = CleaningSettings()
) -> DataFrame:
    """Run the whole stage, and return a summary of the ten stored tables.

    Outputs of an earlier run with the same input files and settings are reused, so an interrupted run
    resumes where it stopped. All inputs are validated before any work starts.
    """
    inputs.check(RAW_TABLES)
    run_key_parts = [inputs.fingerprint(RAW_TABLES), settings]
    if settings.reuse_supporting:
        reused = [
            name
            for name in [*SUPPORTING_TABLES, weather_model.STORAGE_NAME]
            if name not in ALWAYS_REBUILT_TABLES
        ]
        run_key_parts += [store.require(name).number for name in reused]
    CleaningStage(
        inputs,
        store,
        settings,
        hashlib.sha256(repr(run_key_parts).encode()).hexdigest(),
    ).everything()
    return summarise_tables(store, SUPPORTING_TABLES | CLEANED_TABLES)


class CleaningStage:
    """The steps of the cleaning stage. Each builds its dependencies, then stores and returns its table.

    Level and spread statistics use the readings outside bad periods, outliers included.
    Usage, meter combinations and air conditioning use the raw readings. The weather model uses
    the cleaned readings.

    Tables already stored under the same ``run_key`` are not rebuilt.
    """

    def __init__(
        self,
        inputs: Inputs,
        store: Store,
        settings: CleaningSettings = CleaningSettings(),
        run_key: str | None = None,
    ):
        self.inputs = inputs
        self.store = store
        self.settings = settings
        self.rules = settings.rules
        self.run_key = run_key
        self._once = OnceCache()

    def everything(self) -> None:
        """Run all steps. The weather model is fitted concurrently with the steps it doesn't depend on."""
        self._complete(self.weather_model)

    def tables(self) -> None:
        """Run all steps except the weather model."""
        self._complete(self.clean_readings, self.clean_weather, self.series_statistics)

    def together(self, *steps: Callable[[], object]) -> list:
        return run_concurrently(self.store.spark, steps)

    def meter_usage(self) -> DataFrame:
        return self._table(
            "meter_usage", lambda: self._by_series().select(profiles.USAGE_COLUMNS)
        )

    def airco_flag(self) -> DataFrame:
        return self._table(
            "airco_flag",
            lambda: profiles.airco_flag(self._packs(), self.meter_usage(), self.rules),
        )

    def series_statistics(self) -> DataFrame:
        def build() -> DataFrame:
            moments = self._by_series().filter(F.col("reading_count") > 0)
            return profiles.series_statistics(
                moments, self._outside_bad_periods(self._packs()), self.rules
            )

        return self._table("series_statistics", build)

    def monthly_median_iqr(self) -> DataFrame:
        def build() -> DataFrame:
            return readings.monthly_median_iqr(self._outside_bad_periods(self._packs()))

        return self._table("monthly_median_iqr", build)

    def site_median(self) -> DataFrame:
        return self._table(
            "site_median",
            lambda: profiles.site_median(self._readings(), self.inputs["buildings"]),
        )

    def clean_readings(self) -> DataFrame:
        sources = (
            self._readings(),
            self.inputs["buildings"],
            self.monthly_median_iqr(),
        )

        def build() -> DataFrame:
            # Reused statistics may have been computed from different readings than the packed ones.
            packed_readings = None if self.settings.reuse_supporting else self._packs()
            return readings.clean_readings(*sources, self.rules, packed_readings)

        return self._table("clean_readings", build)

    def clean_buildings(self) -> DataFrame:
        raw_buildings = self.inputs["buildings"]

        def build_year_lookups() -> tuple[DataFrame, DataFrame]:
            usage = self.meter_usage()
            groups = self._table(
                "meter_combinations", lambda: buildings.meter_combinations(usage)
            )
            median_years = self._table(
                "median_year_by_group",
                lambda: buildings.median_year_by_group(usage, groups, raw_buildings),
            )
            return groups, median_years

        year_lookups, use_dictionary = self.together(
            build_year_lookups,
            lambda: self._table(
                "use_dictionary", lambda: buildings.use_dictionary(raw_buildings)
            ),
        )
        return self._table(
            "clean_buildings",
            lambda: buildings.clean_buildings(
                raw_buildings, *year_lookups, use_dictionary
            ),
        )

    def clean_weather(self) -> DataFrame:
        """Impute the weather for all readings, including those past ``history_end``."""
        inputs = self.inputs
        raw_weather = self.inputs["weather_train"]
        gaps = self._table(
            "weather_gaps",
            lambda: weather.weather_gaps(
                inputs["readings"], inputs["buildings"], raw_weather
            ),
        )
        return self._table(
            "clean_weather",
            lambda: weather.clean_weather(raw_weather, gaps, inputs["sites"]),
        )

    def daily_weather_profile(self) -> DataFrame:
        cleaned_readings, statistics, hourly_weather = self.together(
            self.clean_readings, self.series_statistics, self.clean_weather
        )
        sources = (
            cleaned_readings,
            self.inputs["buildings"],
            statistics,
            hourly_weather,
        )
        return self._table(
            "daily_weather_profile", lambda: features.daily_weather_profile(*sources)
        )

    def weather_model(self) -> None:
        profile = self.daily_weather_profile()
        if not self._is_ready(weather_model.STORAGE_NAME):
            WeatherModel.fit(profile, self.settings.weather_tree).save(
                self.store, run_key=self.run_key
            )
            log.info("stored the weather model")

    def _complete(self, *steps: Callable[[], object]) -> None:
        optional_steps = [self.site_median] if self.settings.site_medians else []
        with scratch_scope(self.store.spark):
            self.together(
                *steps, self.clean_buildings, self.airco_flag, *optional_steps
            )

    def _by_series(self) -> DataFrame:
        sources = (self._readings(), self.inputs["buildings"], self.rules)
        return self._once(
            "by_series", lambda: materialize(profiles.usage_and_moments(*sources))
        )

    def _readings(self) -> DataFrame:
        df = self.inputs["readings"]
        history_end = self.settings.history_end
        return (
            df
            if history_end is None
            else df.filter(F.col("ts") < parse_timestamp_ntz(history_end))
        )

    def _packs(self) -> DataFrame:
        return self._once(
            "packs",
            lambda: pack_readings(self._readings(), self._by_series(), timed=True),
        )

    def _outside_bad_periods(self, df: DataFrame) -> DataFrame:
        return readings.exclude_periods(df, self.inputs["buildings"], self.rules)

    def _table(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        def read_or_write() -> DataFrame:
            if self._is_ready(name):
                log.info("reusing %s", name)
                return self.store.read(name)
            stored = self.store.write(name, build(), run_key=self.run_key)
            log.info("stored %s", name)
            return stored

        return self._once(name, read_or_write)

    def _is_ready(self, name: str) -> bool:
        if self.settings.reuse_supporting and name not in ALWAYS_REBUILT_TABLES:
            return True
        version = self.store.current(name) if self.run_key else None
        return version is not None and version.notes.get("run_key") == self.run_key
