import dataclasses
import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F
from tidemark.plans.training import bootstrap_state, publish_bootstrap
from tidemark.sources.registry import read_commits, read_registry
from tidemark.sources.topics import read_capture


@pytest.fixture(scope="module")
def data_dir(data_root):
    return os.path.join(data_root, "sf0.01")


def _capture_halves(spark, data_dir):
    cap = read_capture(spark, os.path.join(data_dir, "label_messages.parquet"))
    mid = cap.agg(F.percentile_approx("msg_offset", 0.5)).first()[0]
    return cap.where(F.col("msg_offset") <= mid), cap.where(F.col("msg_offset") > mid)


def _labelled(spark, offsets, label=0.5):
    """Labelled records made up for the test."""
    payload = '{"timestamp": %d, "product_id": "A", "open": %d, "target_price_change_5_minutes": %r}'
    rows = [(k, payload % (k, k % 7, label)) for k in offsets]
    return spark.createDataFrame(rows, "msg_offset long, msg_value string").withColumn(
        "msg_timestamp", F.lit("2024-06-15").cast("timestamp")
    )


def test_per_product_bootstraps_stay_out_of_the_global_family(spark, small_dir):
    root = tempfile.mkdtemp(prefix="bootstrap-")
    state = bootstrap_state(spark, small_dir, keys=("product_id",))
    publish_bootstrap(state, f"{root}/registry", f"{root}/commits", product_col="product_id")
    rows = read_registry(spark, f"{root}/registry")
    assert rows.count() == state.count() > 1
    assert rows.where("model_name = 'pc5m-product' and product_id is not null").count() == rows.count()
    assert [r["model_name"] for r in read_commits(spark, f"{root}/commits").collect()] == ["pc5m-product"]
