"""Streaming aggregations: daily energy, series features and the latest weather."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterspark.operators.lookup import join_lookup, with_site
from meterspark.operators.profiles import SERIES_MEAN, SERIES_STD, is_active
from meterspark.operators.readings import is_excluded
from meterspark.operators.weather_quality import (
    aggregate_measures_per_site,
    row_per_measure,
)
from meterspark.rules import DEFAULT_RULES, CleaningRules
from meterspark.settings import StreamSettings
from meterspark.sources.partitioned import (
    PeriodPartitioning,
    PartitionedTable,
    SinglePartitioning,
)
from meterspark.sources.schemas import SERIES_KEY
from meterspark.sources.store import Store
from meterspark.streaming.feeds import RunningStream, start_batches

SITE_DAY_KEY = ["site_id", "meter", "reading_date"]


def daily_site_energy(
    stream_df: DataFrame,
    buildings_df: DataFrame,
    store: Store,
    settings: StreamSettings = StreamSettings(),
) -> RunningStream:
    """Maintain the count, total and peak of the readings per site, meter type and date.

    Each micro-batch is merged into the stored daily aggregates, so arbitrarily late rows are
    included without keeping any streaming state.
    """

    def merge_aggregates(daily_df: DataFrame) -> DataFrame:
        return daily_df.groupBy(SITE_DAY_KEY).agg(
            F.sum("reading_count").alias("reading_count"),
            F.sum("total_reading").alias("total_reading"),
            F.max("peak_reading").alias("peak_reading"),
        )

    def aggregate_daily(readings_df: DataFrame) -> DataFrame:
        reading = F.col("meter_reading")
        initial_aggregates = {
            "reading_count": F.lit(1),
            "total_reading": reading,
            "peak_reading": reading,
        }
        matched_df = with_site(
            readings_df.dropna(subset="meter_reading"), buildings_df, "inner"
        )
        return merge_aggregates(
            matched_df.withColumns(
                {"reading_date": F.to_date("ts"), **initial_aggregates}
            )
        )

    def write_batch(daily_df: DataFrame, batch_id: str) -> None:
        existing_df = join_lookup(
            table.read_around(daily_df),
            daily_df.select(SITE_DAY_KEY),
            SITE_DAY_KEY,
            "left_semi",
        )
        table.append(merge_aggregates(existing_df.unionByName(daily_df)), batch_id)

    layout = PeriodPartitioning("reading_date", settings.period)
    table = PartitionedTable(
        store,
        "daily_site_energy",
        aggregate_daily(stream_df).schema,
        layout,
        SITE_DAY_KEY,
    )
    return start_batches(stream_df, aggregate_daily, write_batch, table, settings)


def series_statistics(
    stream_df: DataFrame,
    buildings_df: DataFrame,
    store: Store,
    settings: StreamSettings = StreamSettings(),
    rules: CleaningRules = DEFAULT_RULES,
) -> RunningStream:
    """Maintain each series' usage, and its mean and standard deviation outside excluded periods.

    The state is a few values per series, and history is never rescanned. Spark cannot split skewed
    join keys in a stateful stream, so buildings are joined after aggregating by series. As the site is
    unknown until then, statistics are computed for each site with excluded periods, plus a default.
    """

    def build_site_stats(site_id: int | None) -> Column:
        excluded = is_excluded(F.lit(site_id).cast("long"), F.month("ts"), rules)
        valid_reading = F.when(~excluded, F.col("meter_reading"))
        return F.struct(
            F.avg(valid_reading).alias(SERIES_MEAN),
            F.stddev_samp(valid_reading).alias(SERIES_STD),
        )

    series_stats_df = stream_df.groupBy(SERIES_KEY).agg(
        F.count("*").alias("row_count"),
        F.max("ts").alias("last_ts"),
        (100.0 * F.count_if(is_active(rules)) / F.count("*")).alias("meter_usage"),
        build_site_stats(None).alias("elsewhere"),
        *(
            build_site_stats(site_id).alias(f"at_{site_id}")
            for site_id in rules.named_sites
        ),
    )

    def select_site_stats(series_df: DataFrame) -> DataFrame:
        site_cases = [
            F.when(F.col("site_id") == site_id, F.col(f"at_{site_id}"))
            for site_id in rules.named_sites
        ]
        with_site_df = with_site(series_df, buildings_df).withColumn(
            "figures", F.coalesce(*site_cases, "elsewhere")
        )
        return with_site_df.select(
            *SERIES_KEY, "row_count", "last_ts", "meter_usage", "figures.*"
        )

    schema = select_site_stats(series_stats_df).schema
    table = PartitionedTable(
        store,
        "live_series_statistics",
        schema,
        SinglePartitioning("building_id"),
        SERIES_KEY,
    )
    return start_batches(
        series_stats_df, select_site_stats, table.append, table, settings
    )


def latest_weather(
    stream_df: DataFrame, store: Store, settings: StreamSettings = StreamSettings()
) -> RunningStream:
    """Maintain the latest non-null value of each measure per site. A late row never overwrites a newer one."""

    def build_latest_aggregates(measure: str) -> list[Column]:
        observed_ts = F.when(F.col(measure).isNotNull(), F.col("ts"))
        return [
            F.max_by(measure, observed_ts).alias("latest_value"),
            F.max(observed_ts).alias("observed_ts"),
            F.max("ts").alias("site_last_ts"),
        ]

    latest_by_site_df = aggregate_measures_per_site(stream_df, build_latest_aggregates)
    schema = row_per_measure(latest_by_site_df).schema
    table = PartitionedTable(
        store,
        "latest_weather",
        schema,
        SinglePartitioning("site_id"),
        ["site_id", "measure"],
    )
    return start_batches(
        latest_by_site_df, row_per_measure, table.append, table, settings
    )
