"""Test that medians of large groups stay exact when only values near the median are counted individually."""

import math
import statistics

import numpy as np

from meterspark.operators.quantiles import MEDIAN, counts_around_median, exact_quantiles
from meterspark.sources.literals import create_literal_df
from tests.support import collect_sorted_rows


def test_compact_counts_give_exact_median_for_high_cardinality_values(spark):
    rng = np.random.default_rng(0)
    groups = {
        None: [1.0, 1.01, 1.02],
        0: rng.lognormal(4, 2, 3000).tolist(),
        1: rng.normal(-5, 30, 3001).tolist(),
        2: [-math.inf, 2.0, 2.01, 1000.0, 1000.5, math.inf],
        3: [-0.01, -0.0, 0.0, 0.01, 0.02, 7.0],
        4: [5.0],
    }
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    counts_df = counts_around_median(
        create_literal_df(spark, rows, "key int, x double"), ["key"], "x"
    )
    assert counts_df.count() < len(rows) / 10
    expected = [
        (key, len(values), statistics.median(values)) for key, values in groups.items()
    ]
    assert collect_sorted_rows(exact_quantiles(counts_df, ["key"], MEDIAN)) == expected
