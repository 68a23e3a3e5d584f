import os

import pytest

from tidemark.config import HISTORY_FEATURES, TARGET
from tidemark.functions.columns import drop_target, numeric_columns, split_target
from tidemark.plans import inputs


def test_numeric_columns_are_the_history_features(spark, data_root):
    bars = inputs.history(spark, os.path.join(data_root, "sf0.001"))
    assert tuple(numeric_columns(bars)) == HISTORY_FEATURES
    assert TARGET not in drop_target(bars).columns


def test_split_target_drops_or_fails(spark):
    # Made-up rows for the test: one finite, one NaN and one null label.
    df = spark.createDataFrame([(1, 0.5), (2, float("nan")), (3, None)], f"line_no long, {TARGET} double")
    kept = split_target(df).collect()
    assert [r["line_no"] for r in kept] == [1] and kept[0]["label"] == 0.5
    with pytest.raises(Exception):
        split_target(df, on_missing="fail").collect()
