"""DuckDB reference SQL for the final streaming outputs, run against views of each complete feed."""

from meterspark.queries.readings_sql import (
    METER_USAGE,
    OUTLIER_BOUNDS,
    READINGS,
    SERIES_STATISTICS,
)
from meterspark.queries.weather_sql import WEATHER, render_for_columns

INGESTED_READINGS = f"""
SELECT DISTINCT r.*, site_id FROM ({READINGS}) r JOIN buildings USING (building_id)
WHERE meter_reading >= 0 AND meter BETWEEN 0 AND 3
"""

DAILY_SITE_ENERGY = f"""
SELECT site_id, meter, ts::DATE AS reading_date, count(*) AS reading_count,
       sum(meter_reading) AS total_reading, max(meter_reading) AS peak_reading
FROM ({READINGS}) JOIN buildings USING (building_id) WHERE meter_reading IS NOT NULL GROUP BY ALL
"""

LIVE_SERIES_STATISTICS = f"""
SELECT building_id, meter, row_count, last_ts, meter_usage, mean_meter_reading_building,
       std_meter_reading_building
FROM (SELECT building_id, meter, max(ts) AS last_ts FROM readings GROUP BY ALL)
JOIN ({METER_USAGE}) USING (building_id, meter)
LEFT JOIN ({SERIES_STATISTICS}) USING (building_id, meter)
"""

REPORTING_SPELLS = f"""
WITH times AS (
  SELECT building_id, meter, ts, count(*) AS copies,
         ts > lag(ts) OVER (PARTITION BY building_id, meter ORDER BY ts) + INTERVAL 48 HOURS AS gap
  FROM ({READINGS}) WHERE meter_reading IS NOT NULL GROUP BY building_id, meter, ts
)
SELECT building_id, meter, min(ts) AS start_ts, max(ts) AS end_ts,
       sum(copies)::BIGINT AS reading_count
FROM (SELECT *, count(*) FILTER (gap) OVER (PARTITION BY building_id, meter ORDER BY ts) AS spell
      FROM times)
GROUP BY building_id, meter, spell
"""

OUTLIER_ALERTS = f"""
SELECT DISTINCT correction_id, building_id, meter, ts, meter_reading, lower_bound, upper_bound,
       if(meter_reading < lower_bound, 'low', 'high') AS side
FROM (SELECT *, month(ts) AS month FROM corrections WHERE NOT isnan(meter_reading))
JOIN ({OUTLIER_BOUNDS}) USING (building_id, meter, month)
WHERE meter_reading NOT BETWEEN lower_bound AND upper_bound
"""

READINGS_WITH_WEATHER = f"""
SELECT r.*, w.* EXCLUDE (ts)
FROM ({READINGS}) r JOIN buildings b USING (building_id)
JOIN ({WEATHER}) w ON w.site_id = b.site_id AND w.ts = r.ts
"""

LATEST_WEATHER = f"""
SELECT site_id, measure, arg_max(x, ts) FILTER (NOT isnan(x)) AS latest_value,
       max(ts) FILTER (NOT isnan(x)) AS observed_ts, max(ts) AS site_last_ts
FROM weather_test UNPIVOT INCLUDE NULLS (x FOR measure IN ({render_for_columns("@")})) GROUP BY ALL
"""
