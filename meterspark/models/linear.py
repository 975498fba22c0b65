"""Ridge regression, solved in closed form from a single pass over the examples."""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterspark.functions.numbers import weighted_sum
from meterspark.models.moments import compute_moments
from meterspark.sources.files import SharedPath


@dataclass(frozen=True)
class LinearModel:
    """A fitted intercept and weights, with their objective value on the training set."""

    intercept: float
    weights: list[float]
    example_count: int
    objective: float

    @classmethod
    def fit(
        cls, examples: DataFrame, inputs: Sequence[str], label: Column, penalty: float
    ) -> LinearModel:
        """Minimise ``mean(error ** 2) / 2 + penalty * sum(weights ** 2) / 2`` on scaled inputs."""
        moments = compute_moments(examples, [*map(F.col, inputs), label])
        cov_xx = moments.covariance[:-1, :-1]
        cov_xy = moments.covariance[:-1, -1]
        weights = np.linalg.lstsq(cov_xx + penalty * np.eye(len(inputs)), cov_xy)[0]
        intercept = moments.means[-1] - weights @ moments.means[:-1]
        objective = max(0.0, moments.covariance[-1, -1] - weights @ cov_xy) / 2
        return cls(float(intercept), weights.tolist(), moments.count, float(objective))

    def with_output(
        self,
        df: DataFrame,
        inputs: Sequence[str],
        output_col: str,
        condition: Column | bool = True,
    ) -> DataFrame:
        return df.withColumn(
            output_col,
            F.when(
                F.lit(condition), self.intercept + weighted_sum(inputs, self.weights)
            ),
        )

    def save(self, spark: SparkSession, path: str) -> None:
        SharedPath(spark, f"{path}/coefficients.json").create_text(
            json.dumps(asdict(self))
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LinearModel:
        return cls(
            **json.loads(SharedPath(spark, f"{path}/coefficients.json").read_text())
        )
