"""Join the meter stream with the weather stream, regardless of which side arrives first.

Spark's built-in stream-stream join would have to keep every reading in state indefinitely, since rows
can be arbitrarily late. However, there is only one weather row per site and timestamp, so only readings
that arrive before their weather need buffering. These readings and the weather seen so far are stored
in two append-only tables, from which each micro-batch reads only the time ranges it covers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from meterspark.operators.lookup import join_lookup, with_site
from meterspark.operators.weather import deduplicate_weather
from meterspark.settings import StreamSettings
from meterspark.sources.partitioned import PeriodPartitioning, PartitionedTable
from meterspark.sources.schemas import ALL_MEASURES, READINGS, WEATHER, WEATHER_KEY
from meterspark.sources.scratch import materialize
from meterspark.sources.store import Store
from meterspark.streaming.feeds import RunningStream, start_batches


def join_weather(
    reading_stream_df: DataFrame,
    weather_stream_df: DataFrame,
    buildings_df: DataFrame,
    store: Store,
    settings: StreamSettings = StreamSettings(),
) -> RunningStream:
    """Store each reading of a known building with its weather, as soon as both have arrived."""
    layout = PeriodPartitioning("ts", settings.period)
    buffer_schema = StructType([*READINGS, WEATHER["site_id"]])
    joined_schema = StructType(
        [*buffer_schema, *(WEATHER[name] for name in ALL_MEASURES)]
    )
    joined_table = PartitionedTable(
        store, "readings_with_weather", joined_schema, layout
    )
    buffer_table = PartitionedTable(
        store, "readings_before_weather", buffer_schema, layout
    )
    weather_table = PartitionedTable(store, "weather_seen", WEATHER, layout)

    def write_batch(batch_df: DataFrame, batch_id: str) -> None:
        # The weather table is committed last, so a retried batch finds the same new weather rows as the first attempt.
        if weather_table.has_applied(batch_id):
            return
        existing_weather_df = weather_table.read_around(batch_df)
        incoming_weather_df = deduplicate_weather(
            batch_df.filter("is_weather").select(WEATHER.names)
        )
        new_weather_df = materialize(
            incoming_weather_df.join(existing_weather_df, WEATHER_KEY, "left_anti")
        )
        weather_df = existing_weather_df.unionByName(new_weather_df)
        readings_df = with_site(
            batch_df.filter(~F.col("is_weather")).select(READINGS.names),
            buildings_df,
            "inner",
        )
        buffered_matches_df = join_lookup(
            buffer_table.read_around(new_weather_df),
            new_weather_df,
            WEATHER_KEY,
            "inner",
        )
        joined_table.append(
            join_lookup(readings_df, weather_df, WEATHER_KEY, "inner").unionByName(
                buffered_matches_df
            ),
            batch_id,
        )
        buffer_table.append(
            join_lookup(
                readings_df, weather_df.select(WEATHER_KEY), WEATHER_KEY, "left_anti"
            ),
            batch_id,
        )
        weather_table.append(new_weather_df, batch_id)

    combined_stream_df = reading_stream_df.withColumn(
        "is_weather", F.lit(False)
    ).unionByName(
        weather_stream_df.withColumn("is_weather", F.lit(True)),
        allowMissingColumns=True,
    )
    return start_batches(
        combined_stream_df, lambda df: df, write_batch, joined_table, settings
    )
