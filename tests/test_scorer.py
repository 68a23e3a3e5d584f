import os
import tempfile

import pytest
from tidemark.streaming.scorer import pin_model


@pytest.fixture(scope="module")
def data_dir(data_root):
    return os.path.join(data_root, "sf0.01")


def test_pinned_model_is_kept_and_never_picked_from_several(spark):
    from tidemark.config import fresh_dir

    path = fresh_dir(spark, "pinned")
    with pytest.raises(ValueError, match="several"):
        pin_model(spark, spark.range(2), path)
    assert [r["id"] for r in pin_model(spark, spark.range(7, 8), path).collect()] == [7]
    assert [r["id"] for r in pin_model(spark, spark.range(9, 10), path).collect()] == [7]
