"""Pack readings by series and month so that all median computations share one shuffle.

Every exact median or quartile of a series (monthly, seasonal or overall) is computed over whole
calendar months, and excluded periods are also whole months. The packed rows, or *packs*, can
therefore be reused for all of them, at a fraction of the original row count.

A *regular* series has one pack per ``month``, with its sorted readings in ``values``. A
*skewed* series has too many readings for that. It has one pack per month and distinct ``value``,
with the frequency in ``times``, so its packs are distributed across the cluster like any other rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from meterspark.operators.lookup import join_lookup, materialize_lookup
from meterspark.operators.quantiles import (
    MAX_GROUP_VALUES,
    exact_quantiles,
    interpolate_quantiles,
)
from meterspark.sources.schemas import SERIES_KEY, SERIES_MONTH_KEY
from meterspark.sources.scratch import materialize

# Number of readings a task buffers before flushing to the shuffle, and the approximate number it packs at once.
_SHUFFLE_BATCH_SIZE = 2**20
_PACK_BATCH_SIZE = 2**19
# Minimum number of readings that justifies the overhead of a separate task.
_SMALL_INPUT_READINGS = 2**16


def pack_readings(
    readings: DataFrame,
    series_sizes: DataFrame | None = None,
    max_series_rows: int = MAX_GROUP_VALUES,
    timed: bool = False,
) -> DataFrame:
    """Pack the non-null readings and materialize the result as a scratch table.

    ``series_sizes`` provides the ``row_count`` of each series, e.g. the meter usage table. If omitted,
    the readings are counted first. If ``timed`` is set, regular packs include their timestamps in ``taken_at``.
    """
    if series_sizes is None:
        series_sizes = materialize(
            readings.groupBy(SERIES_KEY).agg(F.count("*").alias("row_count"))
        )
    total_rows, largest_size = (
        count or 0
        for count in series_sizes.agg(F.sum("row_count"), F.max("row_count")).first()
    )
    non_null = readings.dropna(subset="meter_reading").withColumn(
        "month", F.month("ts")
    )
    if largest_size <= max_series_rows:
        # A literal null ``value`` lets the optimizer prune the skewed-series branch from every downstream plan.
        return materialize(
            _build_regular_packs(non_null, total_rows, timed)
        ).withColumn("value", F.lit(None).cast("double"))
    skewed_keys = materialize_lookup(
        series_sizes.filter(F.col("row_count") > max_series_rows).select(SERIES_KEY)
    )
    regular_packs = _build_regular_packs(
        join_lookup(non_null, skewed_keys, SERIES_KEY, "left_anti"), total_rows, timed
    )
    skewed_packs = (
        join_lookup(non_null, skewed_keys, SERIES_KEY, "left_semi")
        .groupBy(*SERIES_MONTH_KEY, F.col("meter_reading").alias("value"))
        .agg(
            F.count("*").alias("times"), F.array().cast("array<double>").alias("values")
        )
    )
    return materialize(
        regular_packs.unionByName(skewed_packs, allowMissingColumns=True)
    )


def filter_regular_packs(packs: DataFrame) -> DataFrame:
    return packs.filter(F.col("value").isNull())


def filter_skewed_packs(packs: DataFrame) -> DataFrame:
    return packs.filter(F.col("value").isNotNull())


def filter_packs_above(packs: DataFrame, threshold: float) -> DataFrame:
    """Keep only the packed readings that are strictly greater than ``threshold``."""
    packs = packs.filter(F.col("value").isNull() | (F.col("value") > threshold))
    return packs.withColumn(
        "values", F.filter("values", lambda value: value > threshold)
    )


def unpack_readings(packs: DataFrame) -> DataFrame:
    """Explode packs into one row per packed ``meter_reading``, with its frequency in ``times``."""
    passthrough_cols = [
        name for name in packs.columns if name not in ("value", "times", "values")
    ]
    return packs.withColumn("_listed", F.explode_outer("values")).select(
        *passthrough_cols,
        F.coalesce("value", "_listed").alias("meter_reading"),
        F.when(F.col("value").isNull(), 1).otherwise(F.col("times")).alias("times"),
    )


def with_quantiles(packs: DataFrame, quantiles: Mapping[str, float]) -> DataFrame:
    """Add ``value_count`` and the quantiles of each row's sorted ``values``, dropping rows with no values."""
    non_empty = packs.withColumn("value_count", F.size("values").cast("long")).filter(
        F.col("value_count") > 0
    )
    return non_empty.select(
        "*",
        *interpolate_quantiles(
            quantiles, lambda position: F.get("values", position.cast("int"))
        ),
    )


def packed_quantiles(
    packs: DataFrame, group_cols: Sequence[str], quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute ``value_count`` and exact quantiles, grouped by series and ``group_cols``."""
    keys = [*SERIES_KEY, *group_cols]
    groups = filter_regular_packs(packs)
    if "month" not in group_cols:
        groups = groups.groupBy(keys).agg(
            F.sort_array(F.flatten(F.collect_list("values"))).alias("values")
        )
    regular_quantiles = with_quantiles(groups, quantiles).select(
        *keys, "value_count", *quantiles
    )
    skewed_counts = filter_skewed_packs(packs).select(*keys, "value", "times")
    return (
        regular_quantiles
        if skewed_counts.isEmpty()
        else regular_quantiles.unionByName(
            exact_quantiles(skewed_counts, keys, quantiles)
        )
    )


def _build_regular_packs(readings: DataFrame, row_count: int, timed: bool) -> DataFrame:
    """Build regular packs from an input of at most ``row_count`` readings.

    ``collect_list`` would sort all rows in a task and spill to disk. Instead, series are hashed into buckets (the
    ``lot`` column) of bounded size, and the readings are shuffled to their bucket as compressed Arrow batches.
    """
    keys = list(SERIES_MONTH_KEY)
    array_cols = {"values": "meter_reading"} | ({"taken_at": "ts"} if timed else {})
    parallelism = min(
        2 * readings.sparkSession.sparkContext.defaultParallelism,
        row_count // _SMALL_INPUT_READINGS,
    )
    num_buckets = max(1, parallelism, math.ceil(row_count / _PACK_BATCH_SIZE))

    def serialize_by_bucket(buffered: list[pa.RecordBatch]) -> pa.RecordBatch:
        combined = pa.concat_batches(buffered)
        key_arrays = {
            name: pc.list_element(combined["labels"], index)
            for index, name in enumerate(["lot", *keys])
        }
        table = pa.record_batch(
            key_arrays | {name: combined[name] for name in array_cols}
        ).sort_by("lot")
        (bucket_ids, counts), table = table[
            "lot"
        ].value_counts().flatten(), table.drop_columns("lot")
        payloads = []
        options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
        for count in counts.to_pylist():
            with pa.ipc.new_stream(
                sink := pa.BufferOutputStream(), table.schema, options=options
            ) as writer:
                writer.write(table[:count])
            payloads.append(sink.getvalue().to_pybytes())
            table = table[count:]
        return pa.record_batch({"lot": bucket_ids, "parcel": payloads})

    def serialize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffered = []
        for batch in filter(len, batches):
            buffered.append(batch)
            if sum(map(len, buffered)) >= _SHUFFLE_BATCH_SIZE:
                yield serialize_by_bucket(buffered)
                buffered = []
        if buffered:
            yield serialize_by_bucket(buffered)

    def pack_bucket(bucket: pa.Table) -> pa.Table:
        options = pa.ipc.IpcReadOptions(use_threads=False)
        batches = [
            pa.ipc.open_stream(payload.as_buffer(), options=options).read_next_batch()
            for payload in bucket["parcel"]
        ]
        # Disable threading so that each aggregated list preserves row order.
        groups = pa.table(pa.concat_batches(batches).sort_by("values")).group_by(
            keys, use_threads=False
        )
        packs = groups.aggregate([(name, "list") for name in array_cols]).sort_by(
            [(key, "ascending") for key in keys]
        )
        return packs.rename_columns({f"{name}_list": name for name in array_cols})

    # Spark transfers a single array column to Arrow much faster than separate numeric columns.
    bucket_and_keys = F.array(
        F.pmod(F.hash(*SERIES_KEY), F.lit(num_buckets)).cast("long"), *keys
    ).alias("labels")
    bucketed = readings.select(
        bucket_and_keys,
        *(F.col(source).alias(name) for name, source in array_cols.items()),
    )
    fields = [StructField(key, LongType()) for key in keys]
    fields += [
        StructField(name, ArrayType(bucketed.schema[name].dataType))
        for name in array_cols
    ]
    packs = (
        bucketed.mapInArrow(serialize_partition, "lot long, parcel binary")
        .groupBy("lot")
        .applyInArrow(pack_bucket, StructType(fields))
    )
    return packs.select(
        *(F.col(key).cast(readings.schema[key].dataType) for key in keys),
        F.lit(None).cast("double").alias("value"),
        F.size("values").cast("long").alias("times"),
        *array_cols,
    )
