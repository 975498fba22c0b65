"""Feature standardisation and dimensionality reduction with PCA."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace
from typing import Any

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterspark.functions.numbers import weighted_sum
from meterspark.models.moments import compute_moments
from meterspark.sources.store import Store

EXPLAINED_VARIANCE_RATIO = 0.98

# Loadings whose magnitudes are within this tolerance count as tied when choosing a component's sign.
_TIE_TOLERANCE = 1e-9


@dataclass(frozen=True)
class Scaler:
    """Standardises features using their mean and population standard deviation in the training data.

    A constant feature gets a standard deviation of 1. A feature with no training values has a mean of ``None``.
    """

    means: dict[str, float | None]
    deviations: dict[str, float]

    @classmethod
    def fit(cls, df: DataFrame, input_cols: Sequence[str]) -> Scaler:
        agg_exprs = []
        for name in input_cols:
            value = F.col(name).cast("double")
            has_variance = F.min(value) < F.max(value)
            stats = F.array(F.avg(value), F.stddev_pop(value))
            agg_exprs.append(
                F.when(has_variance, stats).otherwise(F.array(F.min(value), F.lit(1.0)))
            )
        means, stddevs = zip(*df.agg(*agg_exprs).first())
        return cls(dict(zip(input_cols, means)), dict(zip(input_cols, stddevs)))

    def scaled(self, name: str) -> Column:
        return (F.col(name) - F.lit(self.means[name]).cast("double")) / self.deviations[
            name
        ]

    def transform(self, df: DataFrame) -> DataFrame:
        """Replace the input columns with their standardised values, preserving nulls."""
        return df.withColumns({name: self.scaled(name) for name in self.means})


@dataclass(frozen=True)
class PcaProjection:
    """Unit-length principal axes in descending order of variance, and their total explained variance ratio."""

    axes: list[list[float]]
    explained_share: float | None

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        columns: Sequence[Column],
        threshold: float = EXPLAINED_VARIANCE_RATIO,
    ) -> PcaProjection:
        """Keep the fewest components whose explained variance ratio exceeds ``threshold``.

        No components are kept if all columns are constant. Each axis is oriented so that its
        largest-magnitude loading is positive, which keeps signs consistent across fits.
        """
        variances, eigenvectors = np.linalg.eigh(
            compute_moments(df, columns).covariance
        )
        variances = variances[::-1].clip(min=0)
        axes = eigenvectors.T[::-1]
        if not variances.any():
            return cls([], None)
        cum_ratios = variances.cumsum() / variances.sum()
        k = min(int((cum_ratios <= threshold).sum()) + 1, len(cum_ratios))
        signs = [
            np.sign(axis[np.abs(axis) > np.abs(axis).max() - _TIE_TOLERANCE][0])
            for axis in axes
        ]
        return cls(
            [(sign * axis).tolist() for sign, axis in zip(signs, axes[:k])],
            float(cum_ratios[k - 1]),
        )


@dataclass(frozen=True)
class Preprocessing:
    """Converts input columns to model features, with optional scaling and PCA."""

    inputs: tuple[str, ...]
    scaler: Scaler | None = None
    projection: PcaProjection | None = None

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        input_cols: Sequence[str],
        scale: bool = True,
        pca_share: float | None = None,
    ) -> Preprocessing:
        """Fit on the training data. If ``pca_share`` is set, the inputs are scaled and then reduced with PCA."""
        if not scale and pca_share is None:
            return cls(tuple(input_cols))
        scaler = Scaler.fit(df, input_cols)
        if pca_share is None:
            return cls(tuple(input_cols), scaler)
        return cls(
            tuple(input_cols),
            scaler,
            PcaProjection.fit(df, list(map(scaler.scaled, input_cols)), pca_share),
        )

    def with_an_output(self) -> Preprocessing:
        """Keep one component even if all inputs were constant, because a model needs at least one feature."""
        if self.projection is None or self.projection.axes:
            return self
        return replace(
            self, projection=PcaProjection(np.eye(1, len(self.inputs)).tolist(), None)
        )

    @property
    def names(self) -> list[str]:
        """The output feature names used in reports."""
        if self.projection is None:
            return list(self.inputs)
        return [f"component_{i}" for i in range(len(self.projection.axes))]

    @property
    def outputs(self) -> list[str]:
        """The columns that :meth:`transform` adds."""
        return [f"_{name}" for name in self.names]

    def transform(self, df: DataFrame) -> DataFrame:
        """Add the :attr:`outputs` columns, leaving the other columns unchanged."""
        features = {
            f"_{name}": (
                self.scaler.scaled(name) if self.scaler else F.col(name).cast("double")
            )
            for name in self.inputs
        }
        df = df.withColumns(features)
        if self.projection is None:
            return df
        components = [weighted_sum(features, axis) for axis in self.projection.axes]
        return df.select(
            "*", *(column.alias(name) for column, name in zip(components, self.outputs))
        ).drop(*features)

    def to_notes(self) -> dict[str, Any]:
        return asdict(self)

    @classmethod
    def from_notes(cls, metadata: dict[str, Any]) -> Preprocessing:
        scaler = metadata["scaler"]
        projection = metadata["projection"]
        return cls(
            tuple(metadata["inputs"]),
            scaler and Scaler(**scaler),
            projection and PcaProjection(**projection),
        )

    def save(self, store: Store, name: str) -> None:
        store.write_notes(name, **self.to_notes())

    @classmethod
    def load(cls, store: Store, name: str) -> Preprocessing:
        return cls.from_notes(store.require(name).notes)
