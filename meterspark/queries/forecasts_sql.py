"""DuckDB reference SQL for the baseline queries, run against views named after the raw tables."""

from meterspark.queries.readings_sql import CLEAN_READINGS, READINGS

BASELINE_FORECAST = f"""
WITH history AS MATERIALIZED (
  SELECT building_id, meter, month(ts) AS month, isodow(ts) > 5 AS weekend,
         ln(1 + meter_reading) AS label
  FROM ({CLEAN_READINGS}) WHERE meter_reading >= 0
)
SELECT row_id, exp(coalesce(of_day_type, of_series, of_meter)) - 1 AS meter_reading,
       CASE WHEN of_day_type IS NOT NULL THEN 'series_month_day_type'
            WHEN of_series IS NOT NULL THEN 'series'
            WHEN of_meter IS NOT NULL THEN 'meter' ELSE 'none' END AS basis
FROM (SELECT *, month(ts) AS month, isodow(ts) > 5 AS weekend FROM requests)
LEFT JOIN (SELECT building_id, meter, month, weekend, avg(label) AS of_day_type
           FROM history GROUP BY ALL) USING (building_id, meter, month, weekend)
LEFT JOIN (SELECT building_id, meter, avg(label) AS of_series FROM history GROUP BY ALL)
  USING (building_id, meter)
LEFT JOIN (SELECT meter, avg(label) AS of_meter FROM history GROUP BY ALL) USING (meter)
"""

BASELINE_RMSLE = f"""
WITH usable AS MATERIALIZED (SELECT * FROM ({READINGS}) WHERE meter_reading >= 0), past AS (
  SELECT building_id, meter, avg(meter_reading) AS prediction
  FROM usable WHERE ts < '2016-10-01' GROUP BY ALL
)
SELECT meter, count(prediction) AS scored_count,
       count(*) FILTER (prediction IS NULL) AS unscored_count,
       sqrt(avg(pow(ln(1 + prediction) - ln(1 + meter_reading), 2))) AS rmsle
FROM usable LEFT JOIN past USING (building_id, meter) WHERE ts >= '2016-10-01' GROUP BY meter
"""
