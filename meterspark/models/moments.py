"""Column means and covariances: the sufficient statistics for scaling, PCA and linear regression."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Moments:
    """The row count, column means and population covariance matrix."""

    count: int
    means: np.ndarray
    covariance: np.ndarray


def compute_moments(df: DataFrame, columns: Sequence[Column]) -> Moments:
    """Compute the row count, means and covariance of the columns in a single pass.

    The columns must not contain nulls and should be scaled to roughly unit magnitude: raw sums of
    products lose precision when a column's mean is much larger than its standard deviation.
    """
    names = [f"x{i}" for i in range(len(columns))]
    row_idx, col_idx = np.triu_indices(len(names))
    product_exprs = [
        F.sum(F.col(names[i]) * F.col(names[j])) for i, j in zip(row_idx, col_idx)
    ]
    count, sums, product_sums = (
        df.select(*(column.alias(name) for column, name in zip(columns, names)))
        .agg(F.count("*"), F.array(*map(F.sum, names)), F.array(*product_exprs))
        .first()
    )
    means = np.zeros(len(names))
    mean_products = np.zeros((len(names), len(names)))
    if count:
        means = np.array(sums) / count
        mean_products[row_idx, col_idx] = mean_products[col_idx, row_idx] = (
            np.array(product_sums) / count
        )
    return Moments(count, means, mean_products - np.outer(means, means))
