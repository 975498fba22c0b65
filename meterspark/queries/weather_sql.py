"""DuckDB reference SQL for the weather queries, run against views named after the raw tables."""

from collections.abc import Sequence

from meterspark.sources.schemas import ALL_MEASURES, FILLED_MEASURES


def render_for_columns(
    template: str, columns: Sequence[str] = tuple(FILLED_MEASURES), joint: str = ", "
) -> str:
    """Render a SQL template once per column, replacing ``@`` with its name, and join with ``joint``."""
    return joint.join(template.replace("@", column) for column in columns)


WEATHER = f"""
SELECT DISTINCT ON (site_id, ts) site_id, ts,
       {render_for_columns("if(isnan(@), NULL, @) AS @", ALL_MEASURES)}
FROM weather_train
"""

TEMPERATURES = f"""
SELECT site_id, ts, air_temperature FROM ({WEATHER}) WHERE air_temperature IS NOT NULL
"""

WEATHER_GAPS = """
SELECT site_id, ts, count(*) AS reading_count
FROM readings JOIN buildings USING (building_id) ANTI JOIN weather_train USING (site_id, ts)
GROUP BY ALL
"""

IMPUTE_WEATHER_FROM_PEERS = f"""
WITH observed AS ({WEATHER}), donors AS (
  SELECT peer_group, ts, {render_for_columns("avg(@) AS @", ALL_MEASURES)}
  FROM observed JOIN sites USING (site_id) WHERE is_donor GROUP BY ALL
), all_rows AS (
  SELECT *, false AS is_gap FROM observed
  UNION ALL BY NAME SELECT site_id, ts, true AS is_gap FROM ({WEATHER_GAPS})
)
SELECT site_id, ts, is_gap, {render_for_columns("coalesce(w.@, d.@) AS @")},
       if(is_gap, d.wind_direction, w.wind_direction) AS wind_direction
FROM all_rows w LEFT JOIN sites USING (site_id) LEFT JOIN donors d USING (peer_group, ts)
"""

_FORWARD_FILL_TEMPLATE = "last(@ IGNORE NULLS) OVER (PARTITION BY site_id ORDER BY ts)"
_BACKWARD_FILL_TEMPLATE = (
    "last(@ IGNORE NULLS) OVER (PARTITION BY site_id ORDER BY ts DESC)"
)
_HUMIDITY = """100 * exp(17.625 * dew_temperature / nullif(243.04 + dew_temperature, 0))
               / nullif(exp(17.625 * air_temperature / nullif(243.04 + air_temperature, 0)), 0)"""

FORWARD_FILL = f"""
SELECT site_id, ts, {render_for_columns(_FORWARD_FILL_TEMPLATE + " AS @")} FROM ({WEATHER})
"""

FILL_WEATHER_IN_TIME = f"""
SELECT site_id, ts, {render_for_columns(f"coalesce({_FORWARD_FILL_TEMPLATE}, {_BACKWARD_FILL_TEMPLATE}) AS @")} FROM ({WEATHER})
"""

RELATIVE_HUMIDITY = f"""
SELECT site_id, ts, air_temperature, dew_temperature, {_HUMIDITY} AS rh FROM ({WEATHER})
"""

CLEAN_WEATHER = f"""
WITH measured AS ({WEATHER}), filled AS (
  SELECT site_id, ts,
         {render_for_columns(f"coalesce({_FORWARD_FILL_TEMPLATE}, {_BACKWARD_FILL_TEMPLATE}, (SELECT median(@) FROM measured)) AS @")}
  FROM ({IMPUTE_WEATHER_FROM_PEERS})
)
SELECT filled.*, ((hour(ts) + coalesce(hour_offset, 0) % 24 + 24) % 24)::INT AS hour,
       month(ts)::INT AS month, (isodow(ts) <= 5)::INT AS work, {_HUMIDITY} AS rh
FROM filled LEFT JOIN sites USING (site_id)
"""

CLEAN_FORECAST_WEATHER = f"""
WITH weather_train AS (SELECT * FROM weather_test), readings AS (SELECT * FROM requests)
SELECT * FROM ({CLEAN_WEATHER})
"""

_FILL_SOURCE_TEMPLATE = f"""
SELECT site_id, '@' AS measure, CASE
  WHEN own_@ IS NOT NULL THEN 'observed' WHEN @ IS NOT NULL THEN 'peer'
  WHEN {_FORWARD_FILL_TEMPLATE} IS NOT NULL THEN 'forward' WHEN {_BACKWARD_FILL_TEMPLATE} IS NOT NULL THEN 'backward'
  ELSE 'fallback' END AS source
FROM compared
"""
_FILL_SOURCES = ["observed", "peer", "forward", "backward", "fallback"]

WEATHER_FILL_SOURCES = f"""
WITH compared AS (
  SELECT p.*, {render_for_columns("w.@ AS own_@")}
  FROM ({IMPUTE_WEATHER_FROM_PEERS}) p LEFT JOIN ({WEATHER}) w USING (site_id, ts)
)
SELECT site_id, measure, {render_for_columns("count(*) FILTER (source = '@') AS @_count", _FILL_SOURCES)}
FROM ({render_for_columns(_FILL_SOURCE_TEMPLATE, joint=" UNION ALL ")}) GROUP BY ALL
"""

PEER_IMPUTATION_ERROR = f"""
WITH measured AS (
  SELECT * FROM ({WEATHER}) UNPIVOT (x FOR measure IN ({render_for_columns("@")})) JOIN sites USING (site_id)
), errors AS (
  SELECT own.site_id, measure, ts, avg(other.x) - own.x AS miss
  FROM measured own JOIN measured other USING (peer_group, ts, measure)
  WHERE other.is_donor AND other.site_id <> own.site_id GROUP BY own.site_id, measure, ts, own.x
)
SELECT site_id, measure, count(*) AS compared_count, avg(abs(miss)) AS mae,
       sqrt(avg(miss * miss)) AS rmse
FROM errors GROUP BY ALL
"""

PAIR_CORRELATIONS = f"""
WITH known AS (SELECT site_id, ts, air_temperature AS x FROM ({TEMPERATURES}))
SELECT a.site_id AS site_a, b.site_id AS site_b, count(*) AS shared_count,
       if(min(a.x) < max(a.x) AND min(b.x) < max(b.x), corr(a.x, b.x), NULL) AS correlation
FROM known a JOIN known b USING (ts) WHERE a.site_id <> b.site_id GROUP BY ALL
"""

SITE_CORRELATION = f"""
SELECT pairs.* FROM ({PAIR_CORRELATIONS}) pairs
JOIN sites a ON a.site_id = site_a JOIN sites b ON b.site_id = site_b
WHERE site_a < site_b AND a.portfolio_id = b.portfolio_id
"""

DISCOVER_PEER_GROUPS = f"""
WITH RECURSIVE strong AS (SELECT * FROM ({SITE_CORRELATION}) WHERE correlation >= 0.95),
links AS (
  SELECT site_a AS site_id, site_b AS other FROM strong UNION ALL SELECT site_b, site_a FROM strong
), reach(site_id, reached) AS (
  SELECT site_id, site_id FROM weather_train
  UNION SELECT reach.site_id, other FROM reach JOIN links ON links.site_id = reached
), grouped AS (
  SELECT site_id, min(reached) AS group_id, count(*) AS group_size FROM reach GROUP BY site_id
)
SELECT *, (SELECT count(*) FROM links WHERE links.site_id = grouped.site_id) AS link_count
FROM grouped
"""

MOST_SIMILAR_SITES = f"""
SELECT site_a AS site_id,
       row_number() OVER (PARTITION BY site_a ORDER BY correlation DESC, site_b)::INT
         AS similarity_rank,
       site_b AS other_site_id, shared_count, correlation
FROM ({PAIR_CORRELATIONS}) WHERE shared_count >= 100 AND correlation IS NOT NULL
QUALIFY similarity_rank <= 3
"""
