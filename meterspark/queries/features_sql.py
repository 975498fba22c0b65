"""DuckDB reference SQL for the feature queries, run against views named after the raw tables."""

from meterspark.operators.features import TABLE_FEATURES, WEATHER_FEATURES
from meterspark.queries.buildings_sql import BUILDINGS, CLEAN_BUILDINGS
from meterspark.queries.readings_sql import (
    AIRCO_FLAG,
    CLEAN_READINGS,
    DELIVERED_AND_CORRECTED_READINGS,
    METER_USAGE,
    READINGS,
    SEASON,
    SERIES_STATISTICS,
)
from meterspark.queries.weather_sql import (
    CLEAN_FORECAST_WEATHER,
    CLEAN_WEATHER,
    WEATHER,
    render_for_columns,
)

_TABLE_FEATURES = ", ".join(TABLE_FEATURES)
_WEATHER_FEATURES = ", ".join(WEATHER_FEATURES)
_HISTORY_JOINS = f"""
LEFT JOIN ({SERIES_STATISTICS}) USING (building_id, meter)
LEFT JOIN ({METER_USAGE}) USING (building_id, meter)
LEFT JOIN ({AIRCO_FLAG}) USING (building_id)
"""

JOIN_CONTEXT = f"""
SELECT r.*, b.* EXCLUDE (building_id), w.ts IS NOT NULL AS has_weather, w.* EXCLUDE (site_id, ts)
FROM ({READINGS}) r LEFT JOIN ({BUILDINGS}) b ON b.building_id = r.building_id
LEFT JOIN ({WEATHER}) w ON w.site_id = b.site_id AND w.ts = r.ts
"""

DROP_INCOMPLETE = f"""
SELECT * FROM ({JOIN_CONTEXT}) WHERE COLUMNS(*) IS NOT NULL
"""

CALENDAR_PARTS = f"""
SELECT requests.*, ((hour(ts) + coalesce(hour_offset, 0) % 24 + 24) % 24)::INT AS hour,
       month(ts)::INT AS month, dayofyear(ts)::INT AS day_of_year, (isodow(ts) <= 5)::INT AS work,
       {SEASON} AS summer
FROM requests LEFT JOIN buildings USING (building_id) LEFT JOIN sites USING (site_id)
"""

LOG_TARGET = f"""
SELECT *, ln(1 + meter_reading) AS label, meter_reading AS restored_reading
FROM ({READINGS}) WHERE meter_reading >= 0
"""

TRAINING_FEATURES = f"""
SELECT building_id, meter, ts, meter_reading, site_id, {_TABLE_FEATURES}, {_WEATHER_FEATURES}
FROM ({CLEAN_READINGS})
JOIN (SELECT * FROM ({CLEAN_BUILDINGS}) WHERE COLUMNS(*) IS NOT NULL) USING (building_id)
JOIN (SELECT * FROM ({CLEAN_WEATHER}) WHERE COLUMNS(*) IS NOT NULL) USING (site_id, ts)
{_HISTORY_JOINS}
"""

SELECT_FEATURES = f"""
SELECT building_id, meter, ts, meter_reading, {_TABLE_FEATURES}
FROM (SELECT * FROM ({TRAINING_FEATURES}) WHERE COLUMNS(*) IS NOT NULL)
WHERE meter BETWEEN 0 AND 3 AND meter_reading >= 0
"""

REQUEST_FEATURES = f"""
SELECT row_id, meter, site_id, {_TABLE_FEATURES}, {_WEATHER_FEATURES}
FROM requests LEFT JOIN buildings USING (building_id)
LEFT JOIN ({CLEAN_FORECAST_WEATHER}) USING (site_id, ts)
{_HISTORY_JOINS}
"""

DAILY_WEATHER_PROFILE = f"""
SELECT site_id, meter, dayofyear(ts)::INT AS day_of_year, count(*) AS reading_count,
       avg(meter_reading / nullif(mean_meter_reading_building, 0)) AS relative_reading,
       {render_for_columns("avg(@) AS @", WEATHER_FEATURES)}
FROM ({CLEAN_READINGS}) JOIN buildings USING (building_id)
JOIN ({CLEAN_WEATHER}) USING (site_id, ts) JOIN ({SERIES_STATISTICS}) USING (building_id, meter)
GROUP BY ALL
"""

SITE_MEDIAN = f"""
SELECT site_id, meter, median(meter_reading) AS site_median
FROM ({READINGS}) JOIN buildings USING (building_id) WHERE meter_reading IS NOT NULL GROUP BY ALL
"""

SITE_MEDIAN_FEATURE = f"""
SELECT row_id, site_id, meter, site_median
FROM requests LEFT JOIN buildings USING (building_id)
LEFT JOIN ({SITE_MEDIAN}) USING (site_id, meter)
"""

_SCALE_TEMPLATE = """(r.@ - (SELECT avg(@) FROM training))
             / (SELECT if(min(@) < max(@), stddev_pop(@), 1) FROM training) AS @"""

STANDARD_SCALE = f"""
WITH training AS MATERIALIZED ({TRAINING_FEATURES})
SELECT row_id, {render_for_columns(_SCALE_TEMPLATE, TABLE_FEATURES)} FROM ({REQUEST_FEATURES}) r
"""

_DRIFT_FEATURES = [*TABLE_FEATURES, *WEATHER_FEATURES]

INPUT_DRIFT_REPORT = f"""
WITH both_sides AS (
  SELECT meter, false AS asked, {render_for_columns("@::DOUBLE AS @", _DRIFT_FEATURES)} FROM ({TRAINING_FEATURES})
  UNION ALL SELECT meter, true, {", ".join(_DRIFT_FEATURES)} FROM ({REQUEST_FEATURES})
), long AS MATERIALIZED (
  SELECT * FROM both_sides UNPIVOT INCLUDE NULLS (x FOR feature IN ({", ".join(_DRIFT_FEATURES)}))
  WHERE meter BETWEEN 0 AND 3
), placed AS (
  SELECT *, min(x) FILTER (NOT asked) OVER whole AS lowest, max(x) FILTER (NOT asked) OVER whole AS highest,
         count(x) FILTER (NOT asked) OVER below / nullif(count(x) FILTER (NOT asked) OVER whole, 0)
         - count(x) FILTER (asked) OVER below / nullif(count(x) FILTER (asked) OVER whole, 0) AS difference
  FROM long WINDOW whole AS (PARTITION BY meter, feature), below AS (PARTITION BY meter, feature ORDER BY round(x, 6))
)
SELECT meter, feature, count(x) FILTER (NOT asked) AS train_count, count(x) FILTER (asked) AS request_count,
       max(abs(difference)) AS distance,
       if(distance IS NULL, NULL, count(*) FILTER (asked AND (x < lowest - 1e-6 OR x > highest + 1e-6)))
         AS outside_count
FROM placed GROUP BY meter, feature
"""

HISTORY_AFTER_DELIVERIES = f"""
WITH history AS MATERIALIZED ({DELIVERED_AND_CORRECTED_READINGS})
SELECT * FROM (
  WITH readings AS (SELECT * FROM history)
  SELECT row_id, coalesce(n, 0) AS clean_count, coalesce(total, 0) AS clean_total,
         mean_meter_reading_building, std_meter_reading_building, meter_usage, airco
  FROM requests {_HISTORY_JOINS}
  LEFT JOIN (SELECT building_id, meter, count(*) AS n, sum(meter_reading) AS total FROM ({CLEAN_READINGS}) GROUP BY ALL)
    USING (building_id, meter)
)
"""
