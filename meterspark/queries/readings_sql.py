"""DuckDB reference SQL for the reading queries, run against views named after the raw tables."""

READINGS = """
SELECT building_id, meter, ts, if(isnan(meter_reading), NULL, meter_reading) AS meter_reading
FROM readings
"""

READINGS_WITH_EXCLUSION_FLAG = f"""
SELECT r.*, site_id, month(ts)::INT AS month,
       (site_id IS NOT DISTINCT FROM 0 AND meter = 0 AND month(ts) <= 5)
       OR (building_id IN (799, 802, 803) AND month(ts) <= 9)
       OR (building_id = 1232 AND meter = 1 AND month(ts) BETWEEN 6 AND 8) AS excluded
FROM ({READINGS}) r LEFT JOIN buildings USING (building_id)
"""

INGEST_READINGS_CSV = r"""
WITH data_lines AS (
  SELECT line_id, file_name, regexp_replace(raw_line, '\r\z', '') AS line FROM reading_lines
), split AS (
  SELECT *, regexp_full_match(line, '(("[^"]*"|[^",]*),){3}("[^"]*"|[^",]*)') AS well_formed,
         list_transform(regexp_extract_all(line || ',', '("[^"]*"|[^",]*),', 1),
                        lambda field: trim(trim(field, '"'), ' ')) AS fields
  FROM data_lines WHERE line NOT IN ('', 'building_id,meter,timestamp,meter_reading')
), typed AS (
  SELECT *, try_cast(fields[1] AS BIGINT) AS b, try_cast(fields[2] AS INT) AS m,
         try_strptime(fields[3], '%Y-%m-%d %H:%M:%S') AS t, try_cast(fields[4] AS DOUBLE) AS x
  FROM split
), judged AS (
  SELECT *, CASE
    WHEN NOT well_formed THEN 'bad_format'
    WHEN b IS NULL OR m IS NULL
      OR NOT regexp_full_match(fields[1] || fields[2], '[0-9]+') THEN 'bad_id'
    WHEN t IS NULL OR year(t) < 1 OR NOT isfinite(t)
      OR strftime(t, '%Y-%m-%d %H:%M:%S') <> fields[3] THEN 'bad_timestamp'
    WHEN fields[4] IN ('', 'NaN') THEN 'ok'
    WHEN regexp_full_match(fields[4], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
      AND isfinite(x) THEN 'ok'
    ELSE 'bad_reading' END AS status
  FROM typed
)
SELECT line_id, file_name, status,
       if(status = 'ok', b, NULL) AS building_id, if(status = 'ok', m, NULL) AS meter,
       if(status = 'ok', t, NULL) AS ts, if(status = 'ok' AND isfinite(x), x, NULL) AS meter_reading
FROM judged
"""

CSV_EXPORT_RELOAD = f"""
SELECT r.*, site_id, nullif(primary_use, '') AS primary_use
FROM ({READINGS}) r LEFT JOIN buildings USING (building_id)
"""

EXCLUDE_PERIODS = f"""
SELECT building_id, meter, ts, meter_reading FROM ({READINGS_WITH_EXCLUSION_FLAG}) WHERE NOT excluded
"""

MONTHLY_MEDIAN_IQR = f"""
SELECT building_id, meter, month(ts)::INT AS month, count(*) AS reading_count,
       median(meter_reading) AS median,
       quantile_cont(meter_reading, 0.75) - quantile_cont(meter_reading, 0.25) AS iqr
FROM ({EXCLUDE_PERIODS}) WHERE meter_reading IS NOT NULL GROUP BY ALL
"""

OUTLIER_BOUNDS = f"""
SELECT building_id, meter, month, trunc(median - below::DOUBLE * iqr) AS lower_bound,
       trunc(median + above::DOUBLE * iqr) AS upper_bound
FROM ({MONTHLY_MEDIAN_IQR})
JOIN (VALUES (0, 1.7, 0.6), (1, 2.5, 0.8), (2, 3.0, 1.0)) f(meter, above, below) USING (meter)
"""

CLASSIFIED_READINGS = f"""
SELECT *, CASE WHEN meter_reading IS NULL THEN 'missing' WHEN excluded THEN 'excluded'
               WHEN meter_reading < lower_bound THEN 'low'
               WHEN meter_reading > upper_bound THEN 'high' ELSE 'kept' END AS reason
FROM ({READINGS_WITH_EXCLUSION_FLAG}) LEFT JOIN ({OUTLIER_BOUNDS}) USING (building_id, meter, month)
"""

REMOVE_OUTLIERS = f"""
SELECT building_id, meter, ts, meter_reading FROM ({CLASSIFIED_READINGS})
WHERE (meter_reading BETWEEN lower_bound AND upper_bound) IS NOT FALSE
"""

CLEAN_READINGS = f"""
SELECT building_id, meter, ts, meter_reading FROM ({CLASSIFIED_READINGS}) WHERE reason = 'kept'
"""

RAW_VS_CLEANED = f"""
SELECT building_id, meter, ts, meter_reading AS raw_reading,
       if(reason = 'kept', meter_reading, NULL) AS cleaned_reading,
       reason <> 'kept' AS removed, reason
FROM ({CLASSIFIED_READINGS})
"""

SERIES_STATISTICS = f"""
SELECT building_id, meter, count(*) AS reading_count,
       avg(meter_reading) AS mean_meter_reading_building,
       stddev_samp(meter_reading) AS std_meter_reading_building,
       coalesce(median(meter_reading) FILTER (meter_reading > 1), 0) AS median_non_zero
FROM ({EXCLUDE_PERIODS}) WHERE meter_reading IS NOT NULL GROUP BY ALL
"""

RELATIVE_READING = f"""
SELECT r.*, meter_reading / nullif(mean_meter_reading_building, 0) AS relative_reading
FROM ({READINGS}) r LEFT JOIN ({SERIES_STATISTICS}) USING (building_id, meter)
"""

METER_USAGE = f"""
SELECT building_id, meter, count(*) AS row_count,
       count(*) FILTER (meter_reading > 1) AS active_count,
       100 * active_count / row_count AS meter_usage
FROM ({READINGS}) GROUP BY building_id, meter
"""

SEASON = "CASE WHEN month(ts) IN (6, 7, 8) THEN 1 WHEN month(ts) IN (4, 5, 9, 10) THEN 0 ELSE -1 END"

SEASONAL_MEDIAN = f"""
SELECT building_id, meter, {SEASON} AS summer, count(*) AS reading_count,
       median(meter_reading) AS median_reading
FROM ({READINGS}) WHERE meter_reading IS NOT NULL GROUP BY ALL
"""

AIRCO_FLAG = f"""
SELECT building_id,
       median(meter_reading) FILTER (meter = 0 AND {SEASON} = 1) AS summer_median,
       median(meter_reading) FILTER (meter = 0 AND {SEASON} = -1) AS winter_median,
       if(summer_median > 1.5 * winter_median, 1, 0) AS airco
FROM ({READINGS}) GROUP BY building_id
"""

FLATLINE_PERIODS = f"""
WITH points AS (
  SELECT building_id, meter, ts, max(meter_reading) AS stuck_value
  FROM ({READINGS}) WHERE meter_reading IS NOT NULL GROUP BY ALL
), islands AS (
  SELECT *, row_number() OVER (PARTITION BY building_id, meter ORDER BY ts)
          - row_number() OVER (PARTITION BY building_id, meter, stuck_value ORDER BY ts) AS island
  FROM points
)
SELECT building_id, meter, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS point_count,
       stuck_value
FROM islands GROUP BY building_id, meter, stuck_value, island HAVING count(*) >= 24
"""

MERGE_READING_CORRECTIONS = f"""
WITH winners AS (
  SELECT building_id, meter, ts, meter_reading, correction_id FROM corrections
  QUALIFY row_number() OVER (
    PARTITION BY building_id, meter, ts ORDER BY received_at DESC, correction_id DESC) = 1
)
SELECT * FROM winners WHERE NOT isnan(meter_reading)
UNION ALL
SELECT *, NULL FROM ({READINGS}) ANTI JOIN winners USING (building_id, meter, ts)
"""

REFRESH_MONTHLY_STATISTICS = f"""
WITH merged AS ({MERGE_READING_CORRECTIONS})
SELECT s.*, EXISTS (
  SELECT 1 FROM corrections c
  WHERE c.building_id = s.building_id AND c.meter = s.meter AND month(c.ts) = s.month) AS refreshed
FROM (WITH readings AS (SELECT * FROM merged) {MONTHLY_MEDIAN_IQR}) s
"""

REGULAR_HOURLY_READINGS = f"""
WITH hours AS (
  SELECT building_id, meter, date_trunc('hour', ts) AS start, avg(meter_reading) AS mean, count(*) AS n
  FROM ({CLEAN_READINGS}) WHERE meter_reading >= 0 GROUP BY ALL
), borders AS (
  SELECT *, lead(mean) OVER along AS next_mean, date_diff('hour', start, lead(start) OVER along) AS apart
  FROM hours WINDOW along AS (PARTITION BY building_id, meter ORDER BY start)
)
SELECT building_id, meter, start AS ts, mean AS meter_reading, n AS reading_count, false AS estimated FROM hours
UNION ALL
SELECT building_id, meter, start + to_hours(step), (mean * (apart - step) + next_mean * step) / apart, 0, true
FROM borders JOIN range(1, 7) steps(step) ON step < apart WHERE apart <= 7
"""

DELIVERED_AND_CORRECTED_READINGS = f"""
WITH delivered AS (
  {READINGS} UNION ALL
  SELECT building_id, meter, ts, meter_reading FROM ({INGEST_READINGS_CSV}) WHERE status = 'ok'
)
SELECT building_id, meter, ts, meter_reading
FROM (WITH readings AS (SELECT * FROM delivered) SELECT * FROM ({MERGE_READING_CORRECTIONS}))
"""
