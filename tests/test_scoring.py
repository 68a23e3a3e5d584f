import os

import pytest

from tests.oracle import assert_same
from tidemark.plans import scoring

CASES = [
    (scoring.standardize_live_with_served_model, scoring.STANDARDIZE_LIVE_WITH_SERVED_MODEL_SQL),
    (scoring.score_live_bars_with_served_model, scoring.SCORE_LIVE_BARS_WITH_SERVED_MODEL_SQL),
    (scoring.score_history_with_served_model, scoring.SCORE_HISTORY_WITH_SERVED_MODEL_SQL),
    (scoring.shadow_score_previous_version, scoring.SHADOW_SCORE_PREVIOUS_VERSION_SQL),
    (scoring.score_live_bars_per_product, scoring.SCORE_LIVE_BARS_PER_PRODUCT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, job, sql, folder):
    data_dir = os.path.join(data_root, folder)
    assert_same(job(spark, data_dir), data_dir, sql, 6)


def test_version_as_of_each_record_matches_a_plain_loop(spark):
    import random
    from datetime import datetime, timedelta

    from tidemark.plans.scoring import with_version_as_of

    rnd = random.Random(4)
    start = datetime(2024, 6, 15)

    def when():
        return start + timedelta(microseconds=rnd.randrange(60))  # many equal times

    # Versions are committed out of order, and some records come before all.
    commits = [(v, when() + timedelta(microseconds=5)) for v in range(25)]
    records = [(k, when()) for k in range(300)] + [(300, None)]
    got = with_version_as_of(
        spark.createDataFrame(records, "msg_offset long, msg_timestamp timestamp"),
        spark.createDataFrame(commits, "version long, committed_at timestamp"),
        bucket_rows=20,
    )
    want = {k: max((v for v, c in commits if t is not None and c <= t), default=None) for k, t in records}
    assert {r["msg_offset"]: r["version"] for r in got.collect()} == want
    assert None in want.values()


def test_records_are_computed_once_to_find_their_versions(spark):
    from tidemark.plans.scoring import with_version_as_of

    computed = spark.sparkContext.accumulator(0)

    def count(frames):
        for frame in frames:
            computed.add(len(frame))
            yield frame

    schema = "msg_offset long, msg_timestamp timestamp"
    records = spark.range(100).selectExpr("id as msg_offset", "timestamp_seconds(id) as msg_timestamp")
    versions = spark.sql("select 7L as version, timestamp_seconds(50) as committed_at")
    got = with_version_as_of(records.mapInPandas(count, schema), versions, bucket_rows=20)
    assert got.where("version = 7").count() == 50
    assert computed.value == 100


def test_predictions_build_the_map_of_values_once(spark):
    from pyspark.sql import functions as F

    from tidemark.operators.scoring import bar_values, predict_expr

    feature = "array(named_struct('feature', 'open', 'n', 4L, 'mean', 2D, 'm2', 16D, 'weight', 3D))"
    row = spark.range(1).selectExpr("cast(6 as double) as open", f"{feature} as features", "1D as intercept")
    scored = row.select(predict_expr(bar_values(("open",)), F.col("features"), F.col("intercept")).alias("prediction"))
    # (6 - 2) / sqrt(16 / 4) = 2 deviations, with weight 3.
    assert scored.first()["prediction"] == 7.0
    assert scored._jdf.queryExecution().analyzed().expressions().toString().count("map(") == 1
