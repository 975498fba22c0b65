"""Change point detection: segment each series into constant-level periods to reveal retrofits and faulty meters."""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterspark.functions.labels import to_log_label
from meterspark.functions.numbers import is_finite
from meterspark.operators.quantiles import MEDIAN, exact_quantiles, value_counts
from meterspark.sources.schemas import SERIES_KEY

# Pickle this module's functions by value so that executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PENALTY = 5.0

_PERIODS_TYPE = pa.list_(
    pa.struct(
        [("first", pa.int32()), ("day_count", pa.int32()), ("level", pa.float64())]
    )
)


def level_shift_periods(readings: DataFrame, penalty: float = PENALTY) -> DataFrame:
    """Segment each series into periods, returning their start date, end date, day count and typical reading.

    A day's level is ``ln(1 + median)`` of its non-negative readings; days without any are ignored. The
    segmentation minimizes the squared error of the levels around their period's mean, plus ``penalty`` per
    period. Series are aggregated by day first, so their length is bounded by the date range, not the row count.
    """
    reading = F.col("meter_reading")
    valid_readings = readings.filter((reading >= 0) & is_finite(reading)).withColumn(
        "date", F.to_date("ts")
    )
    day_keys = [*SERIES_KEY, "date"]
    medians = exact_quantiles(
        value_counts(valid_readings, day_keys, "meter_reading"), day_keys, MEDIAN
    )
    daily_levels = F.sort_array(
        F.collect_list(F.struct("date", to_log_label("median").alias("level")))
    )

    @F.arrow_udf("array<struct<first: int, day_count: int, level: double>>")
    def find_periods(series: pa.Array) -> pa.Array:
        return pa.array(
            [
                find_optimal_segments(levels, penalty)
                for levels in series.to_numpy(False)
            ],
            _PERIODS_TYPE,
        )

    return (
        medians.groupBy(SERIES_KEY)
        .agg(daily_levels.alias("days"))
        .select(*SERIES_KEY, "days", F.inline(find_periods("days.level")))
        .select(
            *SERIES_KEY,
            F.get("days", "first")["date"].alias("start_date"),
            F.get("days", F.col("first") + F.col("day_count") - 1)["date"].alias(
                "end_date"
            ),
            F.col("day_count").cast("long"),
            F.expm1("level").alias("typical_reading"),
        )
    )


def find_optimal_segments(
    levels: np.ndarray, penalty: float
) -> list[tuple[int, int, float]]:
    """Find the minimum-cost segmentation by dynamic programming. Return (start index, length, mean) per segment."""
    prefix_sums = np.append(0, np.cumsum(levels - levels.mean()))
    # The sum of squared levels is the same for every segmentation, so it is omitted from the costs.
    costs = np.zeros(len(prefix_sums))
    last_starts = np.zeros(len(prefix_sums), int)
    lengths = np.arange(len(levels), 0, -1)
    for end in range(1, len(prefix_sums)):
        candidate_costs = (
            costs[:end] - (prefix_sums[end] - prefix_sums[:end]) ** 2 / lengths[-end:]
        )
        last_starts[end] = candidate_costs.argmin()
        costs[end] = candidate_costs[last_starts[end]] + penalty

    segments, end = [], len(levels)
    while end:
        start = last_starts[end]
        segments.append((start, end - start, levels[start:end].mean()))
        end = start
    return segments[::-1]
