"""DuckDB reference SQL for the building queries, run against views named after the raw tables."""

BUILDINGS = """
SELECT * REPLACE (if(isnan(year_built), NULL, year_built) AS year_built,
                  if(isnan(floor_count), NULL, floor_count) AS floor_count)
FROM buildings
"""

METER_COMBINATIONS = """
SELECT building_id, 'group_[' || string_agg(meter, ', ' ORDER BY meter) || ']' AS meter_group,
       count(*)::INT AS meter_count
FROM (SELECT DISTINCT building_id, meter FROM readings) GROUP BY building_id
"""

MEDIAN_YEAR_BY_GROUP = f"""
SELECT meter_group, median(b.year_built) AS year_built,
       count(DISTINCT building_id) AS building_count, count(*) AS reading_count
FROM readings JOIN ({BUILDINGS}) b USING (building_id)
JOIN ({METER_COMBINATIONS}) USING (building_id)
WHERE b.year_built IS NOT NULL GROUP BY meter_group
"""

IMPUTE_YEAR_BUILT = f"""
SELECT b.* REPLACE (coalesce(b.year_built, g.year_built) AS year_built)
FROM ({BUILDINGS}) b LEFT JOIN ({METER_COMBINATIONS}) USING (building_id)
LEFT JOIN ({MEDIAN_YEAR_BY_GROUP}) g USING (meter_group)
"""

BUILDING_VOLUME = f"""
SELECT *, square_feet * floor_count AS volume FROM (
  SELECT * REPLACE (coalesce(floor_count, median(floor_count) OVER ()) AS floor_count)
  FROM ({BUILDINGS}))
"""

USE_DICTIONARY = """
SELECT (row_number() OVER (ORDER BY min(building_id)) - 1)::INT AS use_code, primary_use
FROM buildings WHERE primary_use IS NOT NULL GROUP BY primary_use
"""

ENCODE_PRIMARY_USE = f"""
SELECT b.*, coalesce(use_code, -1) AS use_code
FROM ({BUILDINGS}) b LEFT JOIN ({USE_DICTIONARY}) USING (primary_use)
"""

CLEAN_BUILDINGS = f"""
SELECT building_id, v.site_id, use_code, v.square_feet, y.year_built, v.floor_count, volume
FROM ({BUILDING_VOLUME}) v JOIN ({IMPUTE_YEAR_BUILT}) y USING (building_id)
JOIN ({ENCODE_PRIMARY_USE}) USING (building_id)
"""
