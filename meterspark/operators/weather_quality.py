"""Data quality reports on how much of the cleaned weather is imputed, and how accurate the imputation is."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterspark.operators.lookup import join_lookup, materialize_lookup
from meterspark.operators.weather import (
    peer_window,
    append_gap_rows,
    deduplicate_weather,
    donor_value,
    impute_from_peers,
    with_peer_group,
)
from meterspark.sources.schemas import FILLED_MEASURES, WEATHER_KEY
from meterspark.sources.scratch import materialize


def weather_fill_sources(
    weather: DataFrame, gaps: DataFrame, sites: DataFrame
) -> DataFrame:
    """Count the cleaned rows by the source of their value, per site and measure.

    This does not need to run the forward and backward fills: a null left after peer imputation is
    forward-filled if it follows the site's first non-null value, and backward-filled if it precedes it.
    """
    observed_flags = {
        f"_observed_{name}": F.col(name).isNotNull() for name in FILLED_MEASURES
    }
    peer_imputed = impute_from_peers(
        append_gap_rows(weather, gaps).withColumns(observed_flags), sites
    )
    non_null_flags = [F.col(name).isNotNull().alias(name) for name in FILLED_MEASURES]
    flags = materialize(
        peer_imputed.select(*WEATHER_KEY, *observed_flags, *non_null_flags)
    )
    first_ts_by_site = flags.groupBy("site_id").agg(
        *(
            F.min(F.when(F.col(name), F.col("ts"))).alias(f"_since_{name}")
            for name in FILLED_MEASURES
        )
    )

    def count_by_source(name: str) -> list[Column]:
        is_observed = F.col(f"_observed_{name}")
        has_value = F.col(name)
        first_ts = F.col(f"_since_{name}")
        return [
            F.count_if(is_observed).alias("observed_count"),
            F.count_if(has_value & ~is_observed).alias("peer_count"),
            F.count_if(~has_value & (F.col("ts") > first_ts)).alias("forward_count"),
            F.count_if(F.col("ts") < first_ts).alias("backward_count"),
            F.count_if(first_ts.isNull()).alias("fallback_count"),
        ]

    return row_per_measure(
        aggregate_measures_per_site(
            join_lookup(flags, materialize_lookup(first_ts_by_site), ["site_id"]),
            count_by_source,
        )
    )


def peer_imputation_error(weather: DataFrame, sites: DataFrame) -> DataFrame:
    """Compute the leave-one-out error of peer imputation against observed values, per site and measure."""

    def leave_one_out_error(name: str) -> Column:
        own_value = donor_value(name)
        peer_sum = F.sum(own_value).over(peer_window()) - F.coalesce(
            own_value, F.lit(0.0)
        )
        peer_count = F.count(own_value).over(
            peer_window()
        ) - own_value.isNotNull().cast("int")
        return (F.try_divide(peer_sum, peer_count) - F.col(name)).alias(name)

    def error_metrics(name: str) -> list[Column]:
        return [
            F.count(name).alias("compared_count"),
            F.avg(F.abs(name)).alias("mae"),
            F.sqrt(F.avg(F.col(name) * F.col(name))).alias("rmse"),
        ]

    errors = with_peer_group(deduplicate_weather(weather), sites).select(
        "site_id", *map(leave_one_out_error, FILLED_MEASURES)
    )
    return row_per_measure(aggregate_measures_per_site(errors, error_metrics)).filter(
        F.col("compared_count") > 0
    )


def aggregate_measures_per_site(
    df: DataFrame, build_aggregates: Callable[[str], list[Column]]
) -> DataFrame:
    """Return one row per site, with a ``measures`` array that holds a struct of aggregates for each measure."""
    measures = [
        F.struct(F.lit(name).alias("measure"), *build_aggregates(name))
        for name in FILLED_MEASURES
    ]
    return df.groupBy("site_id").agg(F.array(*measures).alias("measures"))


def row_per_measure(by_site: DataFrame) -> DataFrame:
    """Explode the output of :func:`aggregate_measures_per_site` into one row per site and measure."""
    return by_site.select("site_id", F.inline("measures"))
