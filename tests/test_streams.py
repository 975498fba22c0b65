"""Streaming results match batch results regardless of arrival order, micro-batch boundaries and restarts."""

import random
from datetime import timedelta

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from meterspark.queries import readings_sql, streams_sql
from meterspark.sources.literals import create_literal_df
from meterspark.streaming.spells import merge_spells
from tests.support import parse_timestamp, collect_sorted_rows

# Stream name -> (input feeds, SQL for the expected output, tables before whose writes the stream is interrupted).
STREAM_CASES = {
    "ingest_readings": (
        ["readings"],
        streams_sql.INGESTED_READINGS,
        ["quarantined_readings"],
    ),
    "daily_site_energy": (
        ["readings"],
        streams_sql.DAILY_SITE_ENERGY,
        ["daily_site_energy"],
    ),
    "series_statistics": (
        ["readings"],
        streams_sql.LIVE_SERIES_STATISTICS,
        ["live_series_statistics"],
    ),
    "reporting_spells": (
        ["readings"],
        streams_sql.REPORTING_SPELLS,
        ["reporting_spells"],
    ),
    "outlier_alerts": (["corrections"], streams_sql.OUTLIER_ALERTS, ["outlier_alerts"]),
    "latest_weather": (
        ["weather_test"],
        streams_sql.LATEST_WEATHER,
        ["latest_weather"],
    ),
    "join_weather": (
        ["readings", "weather_train"],
        streams_sql.READINGS_WITH_WEATHER,
        ["readings_with_weather", "readings_before_weather", "weather_seen"],
    ),
}

QUARANTINED_READINGS_SQL = f"""
SELECT r.*, CASE WHEN meter_reading IS NULL THEN 'missing' WHEN meter_reading < 0 THEN 'negative'
                 WHEN meter NOT BETWEEN 0 AND 3 THEN 'unknown_meter'
                 WHEN site_id IS NULL THEN 'unknown_building' END AS reason
FROM ({readings_sql.READINGS}) r LEFT JOIN buildings USING (building_id) WHERE reason IS NOT NULL
"""


def delete_last_commit(checkpoint_dir):
    """Delete the latest checkpoint commit to simulate a crash right after the last micro-batch was written."""
    (commits_dir,) = checkpoint_dir.glob("*/commits")
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    for filename in (f"{last_batch_id}", f".{last_batch_id}.crc"):
        (commits_dir / filename).unlink(missing_ok=True)


@pytest.mark.parametrize("hours", [1, 48])
def test_merge_spells_max_gap_is_inclusive(spark, hours):
    start = parse_timestamp("03-13 01:30")
    max_gap = timedelta(hours=hours)
    timestamps = [
        start,
        start + max_gap,
        start + 2 * max_gap + timedelta(microseconds=1),
    ]
    schema = "building_id long, meter int, start_ts timestamp_ntz, end_ts timestamp_ntz, reading_count long"
    merged_df = merge_spells(
        create_literal_df(spark, [(1, 0, ts, ts, 1) for ts in timestamps], schema),
        hours,
    )
    assert collect_sorted_rows(merged_df) == [
        (1, 0, timestamps[0], timestamps[1], 2),
        (1, 0, timestamps[2], timestamps[2], 1),
    ]
