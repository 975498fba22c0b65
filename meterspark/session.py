"""SparkSession creation and default configuration for the library's jobs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Static configs that must be set before the session starts. They reduce planning time without changing plans.
STARTUP_SETTINGS = {
    # A run has several hundred distinct stages, many of which recur; the codegen cache defaults to 100 entries.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site of every column expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Defaults applied unless already set by the cluster or the caller.
TUNING_DEFAULTS = {
    # Use a shuffled hash join when the lookup side is small per partition, to avoid sorting the fact table.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # A million rows of meter data fit in 4 MB, Spark's default minimum input split size.
    "spark.sql.files.openCostInBytes": "1m",
}


def start_session(options: Mapping[str, str] | None = None) -> SparkSession:
    """Return a session with the given Spark ``options``, tuned for the library's jobs.

    Any other session also works, provided adaptive query execution stays enabled for large datasets.
    """
    spark = (
        SparkSession.builder.appName("meterspark")
        .config(map={**STARTUP_SETTINGS, **(options or {})})
        .getOrCreate()
    )
    existing_conf = spark.conf.getAll
    for key, value in TUNING_DEFAULTS.items():
        if key not in existing_conf:
            spark.conf.set(key, value)
    return spark
