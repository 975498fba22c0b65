"""The weather model, which reduces six weather measurements to a single feature.

It is trained on daily means to predict how far weather shifts a meter from its usual level, and is then
applied to hourly weather.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterspark.functions.numbers import all_finite
from meterspark.models.trees import (
    Tree,
    TreeSettings,
    prepare_tree_inputs,
    predict_over_input_values,
)
from meterspark.operators.features import WEATHER_FEATURES
from meterspark.rules import METER_TYPES
from meterspark.sources.store import Store

STORAGE_NAME = "weather_model"
INPUTS = ("site_id", "meter", *WEATHER_FEATURES)
OUTPUT = "reading_weather_based"
# Use enough bins to separate adjacent ``site_id`` values even with thousands of sites.
UNPRUNED_TREE_SETTINGS = TreeSettings(min_leaf_rows=1, max_bins=2**14)

_HOURLY_OUTPUTS = "_hourly_outputs"


def weather_examples(daily_profile: DataFrame) -> DataFrame:
    """Return the rows of a daily weather profile whose label and features are all finite."""
    return daily_profile.filter(all_finite(["relative_reading", *INPUTS]))


@dataclass(frozen=True)
class WeatherModel:
    """A tree fitted on :data:`INPUTS` and its label range. Both are ``None`` if there was no training data."""

    tree: Tree | None
    label_range: tuple[float, float] | None

    @classmethod
    def fit(
        cls, daily_profile: DataFrame, settings: TreeSettings = UNPRUNED_TREE_SETTINGS
    ) -> WeatherModel:
        examples = weather_examples(daily_profile)
        label = F.col("relative_reading")
        count, min_label, max_label = examples.agg(
            F.count("*"), F.min(label), F.max(label)
        ).first()
        if not count:
            return cls(None, None)
        return cls(
            Tree.fit(examples, INPUTS, label, count, settings), (min_label, max_label)
        )

    def hourly_outputs(self, weather: DataFrame) -> dict[str, Column]:
        """Return prediction columns for ``weather``, so all readings of a site and timestamp share one tree call."""
        if self.tree is None:
            return {}
        features = [
            F.lit(0.0) if name == "meter" else prepare_tree_inputs(weather, [name])[0]
            for name in INPUTS
        ]
        predictions = predict_over_input_values(
            self.tree.routers, features, INPUTS.index("meter"), METER_TYPES
        )
        return {
            _HOURLY_OUTPUTS: F.when(
                all_finite(["site_id", *WEATHER_FEATURES]), predictions
            )
        }

    def score(self, df: DataFrame, untrained: float | None = None) -> DataFrame:
        """Add ``reading_weather_based``, which is null if any feature is null.

        A model without training data predicts ``untrained``. Rows already joined to :meth:`hourly_outputs`
        reuse those precomputed predictions, and get null for an unknown meter type.
        """
        if self.tree is None:
            return df.withColumn(
                OUTPUT, F.when(all_finite(INPUTS), F.lit(untrained).cast("double"))
            )
        # Clip predictions, since rounding error could push a leaf mean outside the label range.
        min_label, max_label = map(F.lit, self.label_range)
        clipped = F.least(F.greatest(OUTPUT, min_label), max_label)
        if _HOURLY_OUTPUTS in df.columns:
            cases = (
                F.when(F.col("meter") == meter, F.col(_HOURLY_OUTPUTS)[i])
                for i, meter in enumerate(METER_TYPES)
            )
            scored = df.withColumn(OUTPUT, F.coalesce(*cases)).drop(_HOURLY_OUTPUTS)
            return scored.withColumn(OUTPUT, F.when(F.col(OUTPUT).isNotNull(), clipped))
        scored = self.tree.with_output(df, INPUTS, OUTPUT)
        return scored.withColumn(OUTPUT, F.when(all_finite(INPUTS), clipped))

    @property
    def importances(self) -> dict[str, float]:
        return dict(zip(INPUTS, self.tree.importances)) if self.tree else {}

    def save(self, store: Store, **metadata: Any) -> None:
        with store.publishing(
            STORAGE_NAME, inputs=INPUTS, label_range=self.label_range, **metadata
        ) as version:
            if self.tree:
                self.tree.save(store.spark, version.path)

    @classmethod
    def load(cls, store: Store) -> WeatherModel:
        version = store.require(STORAGE_NAME)
        if version.notes["label_range"] is None:
            return cls(None, None)
        return cls(
            Tree.load(store.spark, version.path), tuple(version.notes["label_range"])
        )
