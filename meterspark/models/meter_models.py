"""Energy models: one regressor per meter type, trained on ``ln(1 + reading)``."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterspark.concurrency import run_concurrently
from meterspark.functions.labels import to_log_label, from_log_label
from meterspark.functions.numbers import all_finite
from meterspark.models import weather_model
from meterspark.models.boosting import BoostedTrees, BoostingSettings
from meterspark.models.linear import LinearModel
from meterspark.models.preprocessing import EXPLAINED_VARIANCE_RATIO, Preprocessing
from meterspark.models.trees import (
    Tree,
    TreeSettings,
    predict_by_key,
    prepare_tree_inputs,
)
from meterspark.models.weather_model import WeatherModel
from meterspark.operators.features import (
    CALENDAR_FEATURES,
    FEATURE_COLUMNS,
    OPTIONAL_FEATURES,
    SERIES_FEATURES,
)
from meterspark.rules import METER_TYPES
from meterspark.sources.store import Store

DEFAULT_INPUTS = (*SERIES_FEATURES, weather_model.OUTPUT, *CALENDAR_FEATURES, "airco")
KNOWN_INPUTS = (
    *FEATURE_COLUMNS,
    *OPTIONAL_FEATURES,
    "building_id",
    weather_model.OUTPUT,
)
ESTIMATORS = {"tree": Tree, "boosted_trees": BoostedTrees, "linear": LinearModel}
Regressor = Tree | BoostedTrees | LinearModel

# The relative reading of a meter that is unaffected by weather.
_DEFAULT_LABEL_LEVEL = 1.0


@dataclass(frozen=True)
class ModelSettings:
    """Input features and hyperparameters for the energy models.

    Attributes:
        inputs: An ordered subset of :data:`KNOWN_INPUTS`.
        estimator: ``"tree"``, ``"boosted_trees"`` or ``"linear"``.
        tree: Hyperparameters for single trees.
        boosting: Hyperparameters for boosted trees.
        l2_penalty: L2 regularisation strength for linear models.
        scale: Standardise the inputs. Always applied with linear models or ``pca``.
        pca: Replace the inputs with the fewest principal components that explain more than
            ``pca_share`` of their variance.
    """

    inputs: tuple[str, ...] = DEFAULT_INPUTS
    estimator: str = "tree"
    tree: TreeSettings = TreeSettings()
    boosting: BoostingSettings = BoostingSettings()
    l2_penalty: float = 0.0001
    scale: bool = False
    pca: bool = False
    pca_share: float = EXPLAINED_VARIANCE_RATIO

    def __post_init__(self) -> None:
        if self.estimator not in ESTIMATORS:
            raise ValueError(
                f"the estimator must be one of {list(ESTIMATORS)}, not {self.estimator!r}"
            )
        if unknown := [name for name in self.inputs if name not in KNOWN_INPUTS]:
            raise ValueError(
                f"the model inputs {unknown} are unknown; choose from {list(KNOWN_INPUTS)}"
            )
        if not self.inputs or len(set(self.inputs)) < len(self.inputs):
            raise ValueError(
                f"the model inputs must be one or more different names, not {list(self.inputs)}"
            )


def model_storage_name(model_name: str) -> str:
    return f"models/{model_name}"


def with_weather_input(features: DataFrame, weather: WeatherModel) -> DataFrame:
    """Add the weather model's output, falling back to a neutral value if the model had no training data."""
    return weather.score(features, untrained=_DEFAULT_LABEL_LEVEL)


def filter_valid_examples(features: DataFrame) -> DataFrame:
    """Return the rows with a known meter type, finite features and a finite, non-negative reading."""
    is_complete = all_finite(["meter_reading", *FEATURE_COLUMNS])
    return features.filter(
        F.col("meter").isin(*METER_TYPES) & (F.col("meter_reading") >= 0) & is_complete
    )


@dataclass(frozen=True)
class MeterModels:
    """The fitted regressor and maximum training reading for each meter type that had examples."""

    estimator: str
    preprocessing: Preprocessing
    regressors: dict[int, Regressor]
    ceilings: dict[int, float]

    @classmethod
    def fit(
        cls, examples: DataFrame, settings: ModelSettings = ModelSettings()
    ) -> MeterModels:
        """Fit on all ``examples``. Scaling and PCA are shared across meter types."""

        def fit_regressor(
            df: DataFrame, inputs: Sequence[str], label: Column, row_count: int
        ) -> list[Regressor]:
            if settings.estimator == "linear":
                return [LinearModel.fit(df, inputs, label, settings.l2_penalty)]
            estimator_settings = (
                settings.tree if settings.estimator == "tree" else settings.boosting
            )
            return [
                ESTIMATORS[settings.estimator].fit(
                    df, inputs, label, row_count, estimator_settings
                )
            ]

        return cls._fit_variants(examples, settings, fit_regressor, 1)[0]

    @classmethod
    def fit_each(
        cls, examples: DataFrame, settings: ModelSettings, leaf_sizes: Sequence[int]
    ) -> list[MeterModels]:
        """Fit the same single-tree models as :meth:`fit` for each ``min_leaf_rows``, doing shared work only once."""
        fit_trees = partial(
            Tree.fit_each, settings=settings.tree, leaf_sizes=leaf_sizes
        )
        settings = replace(settings, estimator="tree")
        return (
            cls._fit_variants(examples, settings, fit_trees, len(leaf_sizes))
            if leaf_sizes
            else []
        )

    @classmethod
    def _fit_variants(
        cls,
        examples: DataFrame,
        settings: ModelSettings,
        fit_fn: Callable[..., Sequence[Regressor]],
        num_variants: int,
    ) -> list[MeterModels]:
        scale = settings.scale or settings.estimator == "linear"
        pca_share = settings.pca_share if settings.pca else None
        preprocessing = Preprocessing.fit(
            examples, settings.inputs, scale, pca_share
        ).with_an_output()
        preprocessed = preprocessing.transform(examples)
        label = to_log_label("meter_reading")
        known_meters_df = examples.filter(F.col("meter").isin(*METER_TYPES))
        meter_stats = sorted(
            known_meters_df.groupBy("meter")
            .agg(F.count("*"), F.max("meter_reading"))
            .collect()
        )

        def fit_meter(meter: int, row_count: int) -> Sequence[Regressor]:
            return fit_fn(
                preprocessed.filter(F.col("meter") == meter),
                preprocessing.outputs,
                label,
                row_count,
            )

        fitted = run_concurrently(
            examples.sparkSession,
            [partial(fit_meter, meter, count) for meter, count, _ in meter_stats],
        )
        ceilings = {meter: max_reading for meter, _, max_reading in meter_stats}
        regressors_by_variant = [
            {meter: variants[index] for meter, variants in zip(ceilings, fitted)}
            for index in range(num_variants)
        ]
        return [
            cls(settings.estimator, preprocessing, regressors, ceilings)
            for regressors in regressors_by_variant
        ]

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``prediction``, clipped between 0 and the meter's maximum training reading.

        The prediction is null if any input is null or the meter type has no model. The data is scanned
        once, and each row is scored only by the model for its meter type.
        """
        return predict_variants({"prediction": self}, df)

    def save(self, store: Store, name: str) -> None:
        """Overwrite the models stored under ``name``, publishing all meter types at once."""
        metadata = {
            "estimator": self.estimator,
            "preprocessing": self.preprocessing.to_notes(),
            "ceilings": list(self.ceilings.items()),
        }
        with store.publishing(model_storage_name(name), **metadata) as version:
            save_tasks = [
                partial(regressor.save, store.spark, f"{version.path}/meter_{meter}")
                for meter, regressor in self.regressors.items()
            ]
            run_concurrently(store.spark, save_tasks)

    @classmethod
    def load(cls, store: Store, name: str) -> MeterModels:
        version = store.require(model_storage_name(name))
        estimator = version.notes["estimator"]
        ceilings = dict(version.notes["ceilings"])
        load_regressor = ESTIMATORS[estimator].load
        load_tasks = [
            partial(load_regressor, store.spark, f"{version.path}/meter_{meter}")
            for meter in ceilings
        ]
        regressors = dict(zip(ceilings, run_concurrently(store.spark, load_tasks)))
        return cls(
            estimator,
            Preprocessing.from_notes(version.notes["preprocessing"]),
            regressors,
            ceilings,
        )


def predict_variants(variants: Mapping[str, MeterModels], df: DataFrame) -> DataFrame:
    """Add a prediction column named after each variant, in a single pass. The variants must come from the same fit."""
    if not variants:
        return df
    first_variant = next(iter(variants.values()))
    scored = first_variant.preprocessing.transform(df)
    inputs = first_variant.preprocessing.outputs
    ceiling = F.when(
        ~all_finite(first_variant.preprocessing.inputs), F.lit(None).cast("double")
    )
    label_exprs = {f"_{name}_label": ceiling for name in variants}
    for meter, max_reading in first_variant.ceilings.items():
        ceiling = ceiling.when(F.col("meter") == meter, max_reading)
    for label_col, models in zip(label_exprs, variants.values()):
        if models.estimator == "linear":
            for meter, regressor in models.regressors.items():
                matches_meter = F.col("meter") == meter
                scored = regressor.with_output(
                    scored, inputs, f"{label_col}_{meter}", matches_meter
                )
                label_exprs[label_col] = label_exprs[label_col].when(
                    matches_meter, F.col(f"{label_col}_{meter}")
                )
        elif routers := {
            meter: regressor.routers for meter, regressor in models.regressors.items()
        }:
            output = predict_by_key(
                routers, F.col("meter"), prepare_tree_inputs(scored, inputs)
            )
            label_exprs[label_col] = label_exprs[label_col].when(
                F.col("meter").isin(*routers), output
            )

    def to_clipped_reading(label_col: str) -> Column:
        reading = from_log_label(label_col)
        return F.when(reading > F.col("_ceiling"), F.col("_ceiling")).otherwise(reading)

    log_predictions = scored.withColumns({**label_exprs, "_ceiling": ceiling})
    return log_predictions.select(
        *df.columns,
        *(
            to_clipped_reading(label_col).alias(name)
            for name, label_col in zip(variants, label_exprs)
        ),
    )
