"""DuckDB reference SQL for the chart queries, run against views named after the raw tables."""

from meterspark.queries.buildings_sql import BUILDINGS, USE_DICTIONARY
from meterspark.queries.readings_sql import READINGS
from meterspark.queries.weather_sql import TEMPERATURES, WEATHER, render_for_columns

SERIES_SLICE = f"""
SELECT * FROM ({READINGS})
WHERE building_id = 1232 AND meter = 0 AND ts >= '2016-01-01' AND ts < '2016-12-31'
"""

READING_BOX_STATS = f"""
WITH known AS (SELECT meter, meter_reading AS x FROM ({READINGS}) WHERE x IS NOT NULL), boxes AS (
  SELECT meter, count(*) AS reading_count, quantile_cont(x, 0.25) AS q1, median(x) AS median,
         quantile_cont(x, 0.75) AS q3
  FROM known GROUP BY meter
)
SELECT boxes.*, min(x) FILTER (x >= q1 - 1.5 * (q3 - q1)) AS whisker_low,
       max(x) FILTER (x <= q3 + 1.5 * (q3 - q1)) AS whisker_high,
       count(*) FILTER (x < q1 - 1.5 * (q3 - q1) OR x > q3 + 1.5 * (q3 - q1)) AS outlier_count
FROM known JOIN boxes USING (meter) GROUP BY ALL
"""

# Gaussian kernel density estimate per site. The enclosing query must define the CTE known(site_id, x).
_DENSITY_CURVES = """
WITH spread AS (
  SELECT site_id, count(*) AS value_count, min(x) AS lowest, max(x) AS highest,
         if(lowest < highest, stddev_samp(x) * pow(count(*), -0.2), 0) AS h,
         quantile_cont(x, 0.25) AS q1, median(x) AS median, quantile_cont(x, 0.75) AS q3
  FROM known GROUP BY site_id
), grid AS (
  SELECT *, lowest - 2 * h + (highest - lowest + 4 * h) * point_no / 99 AS axis
  FROM (SELECT *, unnest(range(100))::INT AS point_no FROM spread)
)
SELECT site_id, point_no, axis,
       avg(exp(-pow((axis - x) / nullif(h, 0), 2) / 2) / (h * sqrt(2 * pi()))) AS density,
       value_count, q1, median, q3
FROM grid JOIN known USING (site_id) GROUP BY ALL
"""

SITE_DENSITY = f"""
WITH known AS (SELECT site_id, air_temperature AS x FROM ({TEMPERATURES}))
SELECT * RENAME (axis AS temperature) FROM ({_DENSITY_CURVES})
"""

BUILDING_AGE_DENSITY = f"""
WITH known AS (SELECT site_id, year_built AS x FROM ({BUILDINGS}) WHERE x IS NOT NULL)
SELECT * RENAME (axis AS year_built) FROM ({_DENSITY_CURVES})
"""

_SITE_NUMBERS = [str(site_no) for site_no in range(16)]

SITE_PIVOT = f"""
SELECT portfolio_id, ts,
       {render_for_columns("max(air_temperature) FILTER (site_no = @) AS site_@", _SITE_NUMBERS)}
FROM ({WEATHER}) JOIN sites USING (site_id) WHERE site_no BETWEEN 0 AND 15 GROUP BY ALL
"""

HOURLY_TEMPERATURE = f"""
SELECT site_id, ((hour(ts) + coalesce(hour_offset, 0) % 24 + 24) % 24)::INT AS hour,
       count(*) AS value_count, avg(air_temperature) AS mean_air_temperature
FROM ({TEMPERATURES}) LEFT JOIN sites USING (site_id) GROUP BY ALL
"""

MONTHLY_BUILDING_PROFILE = f"""
SELECT site_id, meter, building_id, month(ts)::INT AS month, count(*) AS reading_count,
       avg(meter_reading) AS mean_reading
FROM ({READINGS}) JOIN buildings USING (building_id)
WHERE meter_reading NOT BETWEEN -0.5 AND 0.5 GROUP BY ALL
"""

FIRST_BUILDINGS_PER_PANEL = f"""
SELECT site_id, meter, building_id,
       dense_rank() OVER (PARTITION BY site_id, meter ORDER BY first_month, building_id)::INT
         AS panel_rank,
       month, mean_reading
FROM (SELECT *, min(month) OVER (PARTITION BY building_id, meter) AS first_month
      FROM ({MONTHLY_BUILDING_PROFILE}))
QUALIFY panel_rank <= 11
"""

PRIMARY_USE_BY_SITE = f"""
WITH codes AS ({USE_DICTIONARY}), coded AS (
  SELECT site_id, use_code AS own_code, unnest((SELECT list(use_code) FROM codes)) AS code
  FROM buildings LEFT JOIN codes USING (primary_use)
)
SELECT site_id, code AS use_code, count(*) FILTER (own_code = code) AS building_count,
       count(*) FILTER (own_code < code) AS stack_offset
FROM coded GROUP BY site_id, code
"""
