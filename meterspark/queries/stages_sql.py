"""DuckDB reference SQL for the stage summaries, run against views named after the raw tables."""

from meterspark.queries import buildings_sql, exploration_sql, readings_sql, weather_sql


def _summary_sql(**tables: tuple[str, str]) -> str:
    return " UNION ALL ".join(
        f"SELECT '{name}' AS table_name, count(*) AS row_count, "
        f"sum({column})::DOUBLE AS control_total FROM ({query})"
        for name, (query, column) in tables.items()
    )


CLEAN_FROM_SCRATCH = _summary_sql(
    meter_combinations=(buildings_sql.METER_COMBINATIONS, "meter_count"),
    median_year_by_group=(buildings_sql.MEDIAN_YEAR_BY_GROUP, "year_built"),
    series_statistics=(readings_sql.SERIES_STATISTICS, "mean_meter_reading_building"),
    monthly_median_iqr=(readings_sql.MONTHLY_MEDIAN_IQR, "iqr"),
    meter_usage=(readings_sql.METER_USAGE, "meter_usage"),
    weather_gaps=(weather_sql.WEATHER_GAPS, "reading_count"),
    airco_flag=(readings_sql.AIRCO_FLAG, "airco"),
    clean_buildings=(buildings_sql.CLEAN_BUILDINGS, "volume"),
    clean_weather=(weather_sql.CLEAN_WEATHER, "rh"),
    clean_readings=(readings_sql.CLEAN_READINGS, "meter_reading"),
)

_CHARTS_OF_CLEANED_DATA = _summary_sql(
    reading_box_stats=(exploration_sql.READING_BOX_STATS, "median"),
    site_density=(exploration_sql.SITE_DENSITY, "density"),
    site_correlation=(weather_sql.SITE_CORRELATION, "correlation"),
    hourly_temperature=(exploration_sql.HOURLY_TEMPERATURE, "mean_air_temperature"),
    series_slice=(exploration_sql.SERIES_SLICE, "meter_reading"),
    first_buildings_per_panel=(
        exploration_sql.FIRST_BUILDINGS_PER_PANEL,
        "mean_reading",
    ),
)
_CHARTS_OF_RAW_DATA = _summary_sql(
    raw_vs_cleaned=(readings_sql.RAW_VS_CLEANED, "cleaned_reading"),
    primary_use_by_site=(exploration_sql.PRIMARY_USE_BY_SITE, "stack_offset"),
)

EXPLORATION_REPORT = f"""
WITH clean_readings AS MATERIALIZED ({readings_sql.CLEAN_READINGS}),
     clean_weather AS MATERIALIZED ({weather_sql.CLEAN_WEATHER})
SELECT * FROM (
  WITH readings AS (SELECT * FROM clean_readings),
       weather_train AS (SELECT *, NULL::DOUBLE AS wind_direction FROM clean_weather)
  {_CHARTS_OF_CLEANED_DATA}
)
UNION ALL {_CHARTS_OF_RAW_DATA}
"""
