"""Test that each row passes through a Python UDF only once, regardless of how many meter types have a tree."""

import pytest

from meterspark.models.meter_models import MeterModels, ModelSettings
from meterspark.sources.literals import create_literal_df
from tests.support import get_executed_plan


def test_all_meter_types_are_scored_in_single_udf_call(spark):
    train_df = spark.range(30).selectExpr(
        "int(id % 3) meter", "1 hour", "double(id % 3 + 5) meter_reading"
    )
    models = MeterModels.fit(train_df, ModelSettings(("hour",)))
    input_rows = [(0, 1), (1, 1), (2, 1), (3, 1), (None, 1), (0, None)]
    scored_df = models.predict(
        create_literal_df(spark, input_rows, "meter int, hour int")
    )
    assert get_executed_plan(scored_df).count("output(") == 1
    predictions = {
        (meter, hour): prediction for meter, hour, prediction in scored_df.collect()
    }
    assert [predictions[row] for row in input_rows] == pytest.approx(
        [5, 6, 7, None, None, None]
    )
