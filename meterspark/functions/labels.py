"""Log transform of energy use for model training and evaluation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_log_label(reading: Column | str) -> Column:
    """Return ``ln(1 + reading)``, so that small and large buildings carry similar weight."""
    return F.log1p(reading)


def from_log_label(label: Column | str) -> Column:
    """Invert :func:`to_log_label`, clipping negative results to 0. Nulls are preserved."""
    reading = F.expm1(label)
    return F.when(reading < 0, 0.0).otherwise(reading)


def rmsle(prediction: Column | str, actual: Column | str) -> Column:
    """Aggregate function: return the root mean squared logarithmic error over rows where both values are non-null."""
    return F.sqrt(F.avg(F.pow(to_log_label(prediction) - to_log_label(actual), 2)))
