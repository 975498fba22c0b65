"""Test that a boosted ensemble matches brute-force trees fitted sequentially to the residuals."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from meterspark.models.boosting import BoostedTrees, BoostingSettings
from tests.test_trees import (
    FEATURE_COLUMNS,
    create_examples_df,
    compute_brute_force_predictions,
    generate_random_examples,
)


def test_boosting_matches_brute_force_residual_fitting(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("meterspark.models.boosting.TREES_PER_REWRITE", 2)
    features, labels = generate_random_examples(400)
    train_df = create_examples_df(spark, features, labels)
    settings = BoostingSettings(min_leaf_rows=20, max_depth=3, trees=4)
    BoostedTrees.fit(
        train_df, FEATURE_COLUMNS, F.col("label"), len(labels), settings
    ).save(spark, str(tmp_path / "model"))
    model = BoostedTrees.load(spark, str(tmp_path / "model"))

    expected = np.zeros(len(labels))
    label_scale = 2.0**30
    for learning_rate in (1, 0.5, 0.5, 0.5):
        expected += (
            learning_rate
            * compute_brute_force_predictions(
                features, (labels - expected) * label_scale, 20, 3
            )
            / label_scale
        )
    actual = (
        model.with_output(train_df, FEATURE_COLUMNS, "output")
        .toArrow()
        .sort_by("number")["output"]
    )
    np.testing.assert_allclose(actual, expected, atol=1e-9)
    assert [tree.depth for tree in model.trees] == [3] * 4
    assert sum(model.importances) == pytest.approx(1)
