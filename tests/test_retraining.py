import datetime as dt
import math
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.sequential_model import SequentialModel
from tests.test_topic_training import TARGET, _finite, history_model, learnable
from tidemark.config import HISTORY_FEATURES
from tidemark.operators import prefix_models
from tidemark.operators.ordering import assign_seq
from tidemark.operators.training import fit_minibatch
from tidemark.plans import backtest, inputs, topic_training, unlearning


@pytest.fixture(scope="module")
def data_dir(data_root):
    return os.path.join(data_root, "sf0.01")


def fitted(rows):
    """A model fitted on the rows in chunks of 1024, and how many it learned."""
    model, n = SequentialModel(), 0
    for start in range(0, len(rows), 1024):
        chunk = [({f: r[f] for f in HISTORY_FEATURES}, r[TARGET]) for r in rows[start : start + 1024] if _finite(r[TARGET])]
        model.learn_many(chunk)
        n += len(chunk)
    return model, n


def test_daily_retrain_equals_separate_fits(spark, data_dir):
    read = lambda name: sorted(pq.read_table(os.path.join(data_dir, f"{name}.parquet")).to_pylist(), key=lambda r: r["line_no"])
    history, live = read("history_bars"), read("live_bars")
    day = lambda r: None if r["timestamp"] is None else r["timestamp"] // 86_400_000
    starts, latest = [], None
    for s, r in enumerate(live):
        if s == 0 or (day(r) is not None and (latest is None or day(r) > latest)):
            starts.append(s)
        latest = max((d for d in (latest, day(r)) if d is not None), default=None)
    got = {r["first_seq"]: r for r in backtest.daily_retrain_backtest(spark, data_dir).collect()}
    assert sorted(got) == starts and len(starts) > 10
    for s, end in zip(starts, [*starts[1:], len(live)]):
        model, learned = fitted(history + live[: max(0, s - 4)])
        errors = [model.predict({f: r[f] for f in HISTORY_FEATURES}) - r[TARGET] for r in live[s:end] if _finite(r[TARGET])]
        g = got[s]
        assert (g["learned_rows"], g["n"]) == (learned, len(errors))
        assert (g["day"] - dt.date(1970, 1, 1)).days == day(live[s])
        assert g["mae"] == pytest.approx(sum(map(abs, errors)) / len(errors), rel=1e-6)
        assert g["rmse"] == pytest.approx(math.sqrt(sum(e * e for e in errors) / len(errors)), rel=1e-6)


def test_prefixes_of_every_length(spark, data_dir):
    """Lengths at, before and behind the ends of chunks, and none at all."""
    bars = assign_seq(inputs.history(spark, data_dir), "line_no").where("seq < 300")
    lengths = [0, 1, 49, 50, 51, 100, 299, 300]
    ends = spark.createDataFrame([(i, n) for i, n in enumerate(lengths)], "model long, length long")
    got = {r["model"]: r for r in prefix_models.fit_prefixes(bars, ends, "model", size=50, bucket_rows=5).collect()}
    assert 0 not in got
    for i, n in list(enumerate(lengths))[1:]:
        want = fit_minibatch(bars.where(F.col("seq") < n), 50).first()
        assert got[i]["intercept"] == pytest.approx(want["intercept"], rel=1e-9)
        weights = {f["feature"]: f["weight"] for f in got[i]["features"]}
        assert weights.pop(prefix_models.ROWS) == 0
        assert weights == pytest.approx({f["feature"]: f["weight"] for f in want["features"]}, rel=1e-7, abs=1e-12)


def same_state(a, b):
    a, b = a.first(), b.first()
    assert a["intercept"] == pytest.approx(b["intercept"], rel=1e-7)
    assert a["ts"] == b["ts"]
    by_name = lambda r: {f["feature"]: (f["n"], f["mean"], f["m2"], f["weight"]) for f in r["features"]}
    a, b = by_name(a), by_name(b)
    assert set(a) == set(b)
    for f in a:
        assert a[f] == pytest.approx(b[f], rel=1e-6, abs=1e-9)


def test_withdrawn_day(spark, data_dir):
    sent = dict(map(tuple, topic_training.learnable_labels(spark, data_dir).select("msg_offset", F.to_date("msg_timestamp")).collect()))
    model = history_model(data_dir)
    for offset, x, y in learnable(data_dir):
        if sent[offset] != unlearning.WITHDRAWN_DAY:
            model.learn_one(x, y)
    rows = unlearning.unlearn_withdrawn_labels(spark, data_dir).collect()
    assert {r["feature"] for r in rows} >= set(HISTORY_FEATURES)
    for r in rows:
        assert r["n"] == model.n[r["feature"]]
        assert r["weight"] == pytest.approx(model.w[r["feature"]], rel=1e-5, abs=1e-10)
        assert r["intercept"] == pytest.approx(model.b, rel=1e-6) and r["damaged_intercept"] != r["intercept"]
