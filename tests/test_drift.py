import bisect
import datetime as dt
import math
import os
import random

import pytest
from pyspark.sql import functions as F

from tidemark.operators.distance import sample_distances
from tidemark.plans import drift, inputs, scoring
from tidemark.plans.monitoring import DRIFT_FEATURES
from tidemark.plans.topic_training import usable_features


@pytest.fixture(scope="module")
def data_dir(data_root):
    return os.path.join(data_root, "sf0.01")


def distance(a, b):
    """The greatest difference of shares, at every value of both samples."""
    a, b = sorted(a), sorted(b)
    share = lambda s, x: bisect.bisect_right(s, x) / len(s)
    return max(abs(share(a, x) - share(b, x)) for x in {*a, *b})


def alert(a, b):
    a, b = ([x for x in s if x is not None and math.isfinite(x)] for s in (a, b))
    if not a or not b:
        return None
    far, limit = distance(a, b), 1.63 * math.sqrt((len(a) + len(b)) / (len(a) * len(b)))
    return (len(a), far, limit) if far > limit else None


def test_distances_equal_brute_force(spark):
    """Invented samples with ties, some with several or no parts as reference."""
    rng = random.Random(4)
    known = {p: [rng.choice((1.0, 2.5, rng.gauss(p, 2))) for _ in range(200)] for p in range(4)}
    asked = {0: [0], 1: [0, 2], 2: [1, 2, 3], 3: [], 4: [3], None: [1]}
    samples = {g: [rng.choice((2.5, rng.gauss(1, 1), -9.0)) for _ in range(rng.choice((1, 60)))] for g in asked}
    samples[4] = [float("nan"), None, float("inf")]
    rows = [(g, p, v) for g, p in asked.items() for v in samples[g]]
    refs = [(p, v) for p, vs in known.items() for v in [*vs, None, float("nan")]]
    got = sample_distances(
        spark.createDataFrame(rows, "g int, parts array<int>, value double"), spark.createDataFrame(refs, "part int, value double"), ["g"], bucket_rows=20
    )
    got = {r["g"]: (r["sample_values"], r["reference_values"], r["distance"]) for r in got.collect()}
    assert set(got) == {0, 1, 2, None}
    for g, (m, n, d) in got.items():
        ref = [v for p in asked[g] for v in known[p]]
        assert (m, n) == (len(samples[g]), len(ref)) and d == pytest.approx(distance(samples[g], ref))


def test_a_worse_day_alerts_and_a_like_one_does_not(spark):
    """Invented errors of 20 days: the 12th is worse, the 15th better than the rest."""
    rng = random.Random(6)
    day = lambda k: dt.date(2024, 1, 1) + dt.timedelta(k)
    scale = {11: 3.0, 14: 0.2}
    rows = [(day(k), rng.gauss(0, scale.get(k, 1.0))) for k in range(20) for _ in range(150)]
    table = spark.createDataFrame(rows, "day date, error double")
    found = {r["day"]: r for r in drift.error_alerts(table, []).collect()}
    want = {}
    for k in range(1, 20):
        own, before = ([abs(e) for d, e in rows if f(d)] for f in (lambda d: d == day(k), lambda d: d < day(k)))
        if (a := alert(own, before)) and sum(own) / len(own) > sum(before) / len(before):
            want[day(k)] = a
    assert day(11) in want and day(14) not in want and day(5) not in want
    assert {d: (r["sample_values"], pytest.approx(r["distance"]), pytest.approx(r["threshold"])) for d, r in found.items()} == want


@pytest.fixture(scope="module")
def alerts(spark, data_dir):
    return {(r["day"], r["signal"]): r for r in drift.drift_alerts_thresholds(spark, data_dir).collect()}


def test_alerts_equal_brute_force(spark, data_dir, alerts):
    history = [r.asDict() for r in inputs.history(spark, data_dir).select(*DRIFT_FEATURES).collect()]
    records = usable_features(spark, data_dir).select(F.to_date("msg_timestamp").alias("day"), "features").collect()
    want = {}
    for day in {r["day"] for r in records}:
        for f in DRIFT_FEATURES:
            if a := alert([r["features"].get(f) for r in records if r["day"] == day], [r[f] for r in history]):
                want[day, f] = a
    got = {k: (r["day_values"], r["distance"], r["threshold"]) for k, r in alerts.items() if k[1] in DRIFT_FEATURES}
    assert want and set(got) == set(want)
    for k in want:
        assert got[k] == pytest.approx(want[k])


def test_recommendation(spark, data_dir, alerts):
    rows = {(r["model_name"], r["product_id"]): r for r in drift.retrain_recommendation(spark, data_dir).collect()}
    last = next(iter(rows.values()))["last_day"]
    whole = rows["pc5m", None]
    assert whole["drifted_features"] == sorted(s for d, s in alerts if d == last and s in DRIFT_FEATURES)
    assert whole["error_alert"] == ((last, drift.ERROR_SIGNAL) in alerts)
    history = [r.asDict() for r in inputs.history(spark, data_dir).collect()]
    records = usable_features(spark, data_dir).where(F.to_date("msg_timestamp") == F.lit(last)).collect()
    assert len(rows) > 10
    for (_, product), r in rows.items():
        if product is not None:
            of = lambda rs: [x for x in rs if x["product_id"] == product]
            want = [f for f in DRIFT_FEATURES if alert([x["features"].get(f) for x in of(records)], [x[f] for x in of(history)])]
            assert r["drifted_features"] == sorted(want)
        assert r["retrain"] == (r["error_alert"] or bool(r["drifted_features"]))


def test_errors_by_model(spark, data_dir):
    """The global model's errors are those of the report by version."""
    rows = scoring.errors_by_model(spark, data_dir).where("model_name = 'pc5m' and product_id is null")
    n, mae = rows.agg(F.count(F.lit(1)), F.avg(F.abs("error"))).first()
    report = scoring.error_by_served_version(spark, data_dir).collect()
    assert n == sum(r["n"] for r in report)
    assert mae == pytest.approx(sum(r["n"] * r["mae"] for r in report) / n)


def test_samples_are_computed_once(spark):
    computed = spark.sparkContext.accumulator(0)

    def value(x):
        computed.add(1)
        return float(x)

    values = F.udf(value, "double").asNondeterministic()
    samples = spark.range(40).select((F.col("id") % 2).alias("g"), F.array(F.lit(0)).alias("parts"), values("id").alias("value"))
    reference = spark.range(9).selectExpr("0 as part", "double(id) as value")
    assert sample_distances(samples, reference, ["g"], bucket_rows=10).count() == 2
    assert computed.value == 40
