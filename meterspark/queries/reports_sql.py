"""DuckDB reference SQL for the report queries, run against views named after the raw tables."""

from meterspark.queries.readings_sql import (
    CLEAN_READINGS,
    CLASSIFIED_READINGS,
    READINGS,
    RELATIVE_READING,
    SERIES_STATISTICS,
)
from meterspark.queries.weather_sql import TEMPERATURES, render_for_columns

_MISSING_VALUES = """
SELECT '@' AS table_name, column_name, (SELECT count(*) FROM @) AS row_count, missing_count
FROM (
  SELECT count(CASE WHEN COLUMNS(*) IS NULL
                    OR (typeof(COLUMNS(*)) = 'DOUBLE' AND COLUMNS(*)::TEXT LIKE '%nan') THEN 1 END)
  FROM @
) UNPIVOT (missing_count FOR column_name IN (COLUMNS(*)))
"""
_RAW_TABLES = ["readings", "buildings", "weather_train", "weather_test", "requests"]

MISSING_VALUE_REPORT = f"""
SELECT *, missing_count / nullif(row_count, 0) AS missing_share
FROM ({render_for_columns(_MISSING_VALUES, _RAW_TABLES, " UNION ALL ")})
"""

KEY_INTEGRITY_REPORT = f"""
WITH r AS ({READINGS}), once AS (SELECT DISTINCT * FROM r)
SELECT 'repeated_readings' AS check_name, count(*) - (SELECT count(*) FROM once) AS violations
FROM r
UNION ALL SELECT 'conflicting_reading_keys', count(*)
FROM (SELECT 1 FROM once GROUP BY building_id, meter, ts HAVING count(*) > 1)
UNION ALL SELECT 'negative_readings', count(*) FROM r WHERE meter_reading < 0
UNION ALL SELECT 'unknown_meters', count(*) FROM r WHERE meter NOT BETWEEN 0 AND 3
UNION ALL SELECT 'readings_without_building', count(*)
FROM r ANTI JOIN buildings USING (building_id)
UNION ALL SELECT 'requests_without_building', count(*)
FROM requests ANTI JOIN buildings USING (building_id)
UNION ALL SELECT 'buildings_without_readings', count(*)
FROM buildings ANTI JOIN r USING (building_id)
UNION ALL SELECT 'buildings_without_site', count(*) FROM buildings ANTI JOIN sites USING (site_id)
UNION ALL SELECT 'repeated_weather', count(*) - count(DISTINCT (site_id, ts)) FROM weather_train
"""

_REASONS = ["missing", "excluded", "low", "high", "kept"]

CLEANING_LOSS_REPORT = f"""
SELECT site_id, meter, count(*) AS raw_count,
       {render_for_columns("count(*) FILTER (reason = '@') AS @_count", _REASONS)},
       coalesce(sum(meter_reading), 0) AS raw_total,
       coalesce(sum(meter_reading) FILTER (reason = 'kept'), 0) AS kept_total
FROM ({CLASSIFIED_READINGS}) GROUP BY ALL
"""

REQUEST_COVERAGE = f"""
SELECT meter, CASE
         WHEN meter NOT BETWEEN 0 AND 3 THEN 'unknown_meter'
         WHEN site_id IS NULL THEN 'unknown_building'
         WHEN reading_count IS NULL THEN 'no_history'
         WHEN reading_count = 1 THEN 'short_history'
         WHEN copies IS NULL THEN 'no_weather_row' ELSE 'ready' END AS status,
       count(*) AS request_count, count(DISTINCT building_id) AS building_count
FROM requests LEFT JOIN buildings USING (building_id)
LEFT JOIN ({SERIES_STATISTICS}) USING (building_id, meter)
LEFT JOIN (SELECT site_id, ts, count(*) AS copies FROM weather_test GROUP BY ALL)
  USING (site_id, ts)
GROUP BY ALL
"""

DORMANT_SITE_MONTHS = f"""
WITH active AS (
  SELECT DISTINCT building_id, meter, month(ts)::INT AS month, true AS is_active
  FROM ({READINGS}) WHERE meter_reading > 1
)
SELECT site_id, meter, month, count(*) AS series_count, count(*) - count(is_active) AS silent_count
FROM (SELECT DISTINCT building_id, meter FROM readings) JOIN buildings USING (building_id)
CROSS JOIN (SELECT DISTINCT month(ts)::INT AS month FROM readings)
LEFT JOIN active USING (building_id, meter, month)
GROUP BY ALL HAVING 2 * silent_count > series_count
"""

ESTIMATE_HOUR_OFFSETS = f"""
WITH swings AS (
  SELECT site_id, ts, air_temperature - avg(air_temperature) OVER whole_day AS swing,
         count(*) OVER whole_day AS n, hour(ts) * pi() / 12 AS angle
  FROM ({TEMPERATURES}) WINDOW whole_day AS (PARTITION BY site_id, ts::DATE)
  QUALIFY count(DISTINCT hour(ts)) OVER whole_day >= 20
      AND count(DISTINCT air_temperature) OVER whole_day > 1
)
SELECT site_id, count(DISTINCT ts::DATE) AS day_count,
       (atan2(sum(swing * sin(angle) / n), sum(swing * cos(angle) / n)) * 12 / pi() + 24) % 24
         AS peak_hour,
       (round(15 - peak_hour)::INT + 36) % 24 - 12 AS estimated_offset, hour_offset
FROM swings LEFT JOIN sites USING (site_id) GROUP BY site_id, hour_offset
"""

SITE_MONTHLY_ENERGY = f"""
SELECT site_id, meter, month, count(*) AS reading_count, sum(meter_reading) AS total_reading,
       avg(meter_reading) AS mean_reading
FROM ({CLASSIFIED_READINGS}) WHERE reason = 'kept' GROUP BY ALL
"""

ENERGY_INTENSITY_RANKING = f"""
SELECT site_id, meter,
       row_number() OVER (PARTITION BY site_id, meter ORDER BY intensity DESC, building_id)::INT
         AS intensity_rank,
       building_id, intensity,
       median(intensity) OVER (PARTITION BY site_id, meter) AS site_median_intensity
FROM (SELECT site_id, meter, building_id, avg(meter_reading) / min(square_feet) AS intensity
      FROM ({CLEAN_READINGS}) JOIN buildings USING (building_id) WHERE square_feet > 0 GROUP BY ALL)
QUALIFY intensity_rank <= 10
"""

SERIES_TEMPERATURE_RESPONSE = f"""
SELECT building_id, meter, count(*) AS pair_count,
       if(count(DISTINCT x) > 1, regr_slope(y, x), NULL) AS slope,
       if(count(DISTINCT x) > 1, regr_intercept(y, x), NULL) AS intercept,
       if(count(DISTINCT x) > 1 AND count(DISTINCT y) > 1, corr(y, x), NULL) AS correlation
FROM (SELECT building_id, meter, air_temperature AS x, meter_reading AS y
      FROM ({READINGS}) JOIN buildings USING (building_id)
      JOIN ({TEMPERATURES}) USING (site_id, ts))
WHERE y IS NOT NULL GROUP BY ALL
"""

WORKDAY_USAGE_RATIO = f"""
SELECT primary_use, meter, avg(relative_reading) FILTER (isodow(ts) > 5) AS free_mean,
       avg(relative_reading) FILTER (isodow(ts) <= 5) AS work_mean,
       free_mean / nullif(work_mean, 0) AS usage_work_ratio
FROM ({RELATIVE_READING}) JOIN buildings USING (building_id)
WHERE primary_use IS NOT NULL AND relative_reading IS NOT NULL GROUP BY primary_use, meter
"""

LOAD_PROFILE_BY_USE = f"""
SELECT primary_use, meter, (isodow(ts) <= 5)::INT AS work,
       ((hour(ts) + coalesce(hour_offset, 0) % 24 + 24) % 24)::INT AS hour,
       count(*) AS reading_count, count(DISTINCT building_id) AS building_count,
       avg(meter_reading / mean_meter_reading_building) AS mean_relative_reading
FROM ({CLEAN_READINGS}) JOIN buildings USING (building_id) LEFT JOIN sites USING (site_id)
JOIN ({SERIES_STATISTICS}) USING (building_id, meter)
WHERE primary_use IS NOT NULL AND mean_meter_reading_building <> 0 GROUP BY ALL
"""

LOAD_SHAPES = f"""
WITH hourly AS (
  SELECT building_id, (hour(ts) + coalesce(hour_offset, 0) % 24 + 24) % 24 AS hour,
         avg(meter_reading) AS mean
  FROM ({CLEAN_READINGS}) LEFT JOIN buildings USING (building_id) LEFT JOIN sites USING (site_id)
  WHERE meter = 0 AND meter_reading >= 0 GROUP BY ALL
)
SELECT building_id, list(mean / level ORDER BY hour) AS shape
FROM (SELECT *, avg(mean) OVER (PARTITION BY building_id) AS level FROM hourly)
WHERE level > 0 GROUP BY building_id HAVING count(*) = 24
"""
