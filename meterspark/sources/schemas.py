"""Declared schemas of the input tables, and the column groups shared across jobs."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

SERIES_KEY = ["building_id", "meter"]
SERIES_MONTH_KEY = [*SERIES_KEY, "month"]
READING_KEY = [*SERIES_KEY, "ts"]
READING_COLUMNS = [*READING_KEY, "meter_reading"]
WEATHER_KEY = ["site_id", "ts"]

ALL_MEASURES = [
    "air_temperature",
    "cloud_coverage",
    "dew_temperature",
    "precip_depth_1_hr",
    "sea_level_pressure",
    "wind_direction",
    "wind_speed",
]
# Measures imputed during cleaning. Wind direction is excluded because no model uses it.
FILLED_MEASURES = [name for name in ALL_MEASURES if name != "wind_direction"]


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


READINGS = _build_schema(
    building_id=LongType(),
    meter=IntegerType(),
    ts=TimestampNTZType(),
    meter_reading=DoubleType(),
)
REQUESTS = _build_schema(
    row_id=LongType(),
    building_id=LongType(),
    meter=IntegerType(),
    ts=TimestampNTZType(),
)
BUILDINGS = _build_schema(
    building_id=LongType(),
    site_id=LongType(),
    primary_use=StringType(),
    square_feet=LongType(),
    year_built=DoubleType(),
    floor_count=DoubleType(),
)
SITES = _build_schema(
    site_id=LongType(),
    portfolio_id=LongType(),
    site_no=IntegerType(),
    peer_group=LongType(),
    is_donor=BooleanType(),
    hour_offset=IntegerType(),
)
WEATHER = _build_schema(
    site_id=LongType(),
    ts=TimestampNTZType(),
    **dict.fromkeys(ALL_MEASURES, DoubleType()),
)
CLEAN_WEATHER = _build_schema(
    **{name: WEATHER[name].dataType for name in [*WEATHER_KEY, *FILLED_MEASURES]},
    **dict.fromkeys(["hour", "month", "work"], IntegerType()),
    rh=DoubleType(),
)
CORRECTIONS = _build_schema(
    correction_id=LongType(),
    building_id=LongType(),
    meter=IntegerType(),
    ts=TimestampNTZType(),
    meter_reading=DoubleType(),
    received_at=TimestampNTZType(),
)
READING_LINES = _build_schema(
    line_id=LongType(), file_name=StringType(), raw_line=StringType()
)

INPUT_SCHEMAS = {
    "readings": READINGS,
    "requests": REQUESTS,
    "buildings": BUILDINGS,
    "sites": SITES,
    "weather_train": WEATHER,
    "weather_test": WEATHER,
    "corrections": CORRECTIONS,
    "reading_lines": READING_LINES,
}
