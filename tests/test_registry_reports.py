import os

import pytest

from tests.oracle import assert_same
from tidemark.plans import registry_reports as rr

CASES = [
    (rr.latest_model_per_family, rr.LATEST_MODEL_PER_FAMILY_SQL),
    (rr.last_good_model, rr.LAST_GOOD_MODEL_SQL),
    (rr.export_model_metadata, rr.EXPORT_MODEL_METADATA_SQL),
    (rr.serving_intervals, rr.SERVING_INTERVALS_SQL),
    (rr.registry_audit, rr.REGISTRY_AUDIT_SQL),
    (rr.model_weight_history, rr.MODEL_WEIGHT_HISTORY_SQL),
    (rr.version_weight_changes, rr.VERSION_WEIGHT_CHANGES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, job, sql, folder):
    data_dir = os.path.join(data_root, folder)
    assert_same(job(spark, data_dir), data_dir, sql)


def test_never_serves_uncommitted(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    from tidemark.plans import inputs
    from pyspark.sql import functions as F

    good = rr.last_good_model(spark, data_dir)
    marks = inputs.commits(spark, data_dir).select("model_name", "batch_id").distinct()
    assert good.join(marks, ["model_name", "batch_id"], "left_anti").count() == 0
    assert good.where(F.isnan("intercept")).count() == 0
