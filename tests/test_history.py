import os

import pytest

from tests.oracle import assert_same
from tidemark.plans import history, labels

CASES = [
    (history.order_history_into_chunks, history.ORDER_HISTORY_INTO_CHUNKS_SQL, 6),
    (history.format_epoch_ms, history.FORMAT_EPOCH_MS_SQL, 6),
    (history.history_model_stamp, history.HISTORY_MODEL_STAMP_SQL, 6),
    (history.validate_history_file, history.VALIDATE_HISTORY_FILE_SQL, 6),
    (history.feature_moments_history, history.FEATURE_MOMENTS_HISTORY_SQL, 8),
    (history.feature_moments_per_product, history.FEATURE_MOMENTS_PER_PRODUCT_SQL, 8),
    (history.feature_drift_by_day, history.FEATURE_DRIFT_BY_DAY_SQL, 8),
    (history.running_standardize_history, history.RUNNING_STANDARDIZE_HISTORY_SQL, 5),
    (labels.delay_labels, labels.DELAY_LABELS_SQL, 6),
    (labels.delay_labels_per_product, labels.DELAY_LABELS_PER_PRODUCT_SQL, 6),
]


@pytest.mark.parametrize("job,sql,digits", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, job, sql, digits, folder):
    data_dir = os.path.join(data_root, folder)
    assert_same(job(spark, data_dir), data_dir, sql, digits)


def test_chunks_do_not_depend_on_bucket_size(spark, data_root):
    from pyspark.sql import functions as F

    from tidemark.operators.ordering import assign_seq
    from tidemark.plans import inputs

    bars = inputs.history(spark, os.path.join(data_root, "odd"))
    a = assign_seq(bars, "line_no").select("line_no", "seq")
    b = assign_seq(bars.repartition(7), "line_no", bucket_rows=37).select("line_no", F.col("seq").alias("seq2"))
    assert a.join(b, "line_no").where(F.col("seq") != F.col("seq2")).count() == 0


def test_quantiles_within_rank_tolerance(spark, data_root):
    import pyarrow.parquet as pq
    import math

    data_dir = os.path.join(data_root, "sf0.01")
    got = history.feature_quantiles_approx(spark, data_dir).collect()
    table = pq.read_table(os.path.join(data_dir, "history_bars.parquet")).to_pydict()
    for r in got:
        vals = sorted(float(v) for v in table[r["feature"]] if v is not None and math.isfinite(float(v)))
        n = len(vals)
        assert r["n"] == n
        lo = next(i for i, v in enumerate(vals) if v == r["value"])
        hi = max(i for i, v in enumerate(vals) if v == r["value"])
        target = r["q"] * n
        assert lo - 0.001 * n - 1 <= target <= hi + 0.001 * n + 1, (r["feature"], r["q"])


def test_delay_below_one_is_an_error(spark, data_root):
    with pytest.raises(ValueError):
        labels.delay_labels(spark, os.path.join(data_root, "sf0.001"), delay_target=0)
