"""Column expressions on doubles that handle NaN and infinity and are safe in ANSI mode."""

from __future__ import annotations

import math
import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def nan_to_null(value: Column) -> Column:
    """Replace NaN with null, since Spark treats NaN as larger than any other number."""
    return F.nanvl(value, F.lit(None).cast("double"))


def is_finite(value: Column) -> Column:
    """Return true if the value is not null, NaN or infinite. The result is never null."""
    return F.coalesce(F.abs(value) < math.inf, F.lit(False))


def all_finite(columns: Iterable[str]) -> Column:
    """Return true if all the given numeric columns are finite."""
    checks = (is_finite(F.col(name).cast("double")) for name in columns)
    return reduce(operator.and_, checks, F.lit(True))


def truncate(value: Column) -> Column:
    """Truncate toward zero. Unlike an integer cast, this cannot overflow."""
    return F.nanvl(value - value % 1, value)


def weighted_mean(value: Column, weight: Column) -> Column:
    """Aggregate function: return the weighted mean of the non-null values."""
    return F.try_divide(F.sum(value * weight), F.sum(F.when(value.isNotNull(), weight)))


def weighted_sum(columns: Iterable[str], weights: Iterable[float]) -> Column:
    """Return the dot product of the given columns and constant weights."""
    terms = (
        F.col(name) * float(weight)
        for name, weight in zip(columns, weights, strict=True)
    )
    return reduce(operator.add, terms, F.lit(0.0))
