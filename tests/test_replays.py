"""Bar-file training and replays against a plain row-by-row model."""

import datetime
import math
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.sequential_model import SequentialModel
from tidemark.config import HISTORY_FEATURES, LIVE_FEATURES
from tidemark.plans import training

TARGET = "target_price_change_5_minutes"


def _finite(v):
    return v is not None and math.isfinite(float(v))


def _rows(data_dir, table):
    return sorted(pq.read_table(os.path.join(data_dir, f"{table}.parquet")).to_pylist(), key=lambda r: r["line_no"])


def _bootstrap(rows, chunk=1024):
    model = SequentialModel()
    last_ts = None
    for start in range(0, len(rows), chunk):
        batch = [r for r in rows[start : start + chunk] if _finite(r[TARGET])]
        model.learn_many([({f: r[f] for f in HISTORY_FEATURES}, r[TARGET]) for r in batch])
        for r in batch:
            if r["timestamp"] is not None:
                last_ts = r["timestamp"]
    return model, last_ts


def _stamp(ms):
    return datetime.datetime.fromtimestamp(ms / 1000, tz=datetime.timezone.utc).strftime("%Y-%m-%d %H:%M:%S.%f")


def _replay(model, last_ts, live, delay=5):
    """Scores per line_no: (seq, version, prediction, trained_through)."""
    lag = delay - 1
    out = {}
    version = 0
    n = len(live)
    for s, bar in enumerate(live):
        x = {f: bar[f] for f in LIVE_FEATURES}
        out[bar["line_no"]] = (s, version, model.predict(x), _stamp(last_ts) if last_ts is not None else None)
        i = s - lag
        if i >= 0 and _finite(live[i][TARGET]):
            old = live[i]
            model.learn_one({f: old[f] for f in LIVE_FEATURES}, old[TARGET])
            version += 1
            if old["timestamp"] is not None:
                last_ts = old["timestamp"]
    return out


@pytest.fixture(scope="module")
def data_dir(data_root):
    return os.path.join(data_root, "sf0.01")


def test_chunk_size_sweep_laws(spark, data_dir):
    sweep = training.chunk_size_sweep(spark, data_dir)
    base = {r["feature"]: r for r in training.train_initial_model(spark, data_dir).collect()}
    at_1024 = {r["feature"]: r for r in sweep.where(F.col("batch_size") == 1024).collect()}
    assert set(at_1024) == set(base)
    for f, r in base.items():
        assert at_1024[f]["weight"] == pytest.approx(r["weight"], rel=1e-9, abs=1e-12)
        assert at_1024[f]["intercept"] == pytest.approx(r["intercept"], rel=1e-9)
    rows = [r for r in _rows(data_dir, "history_bars") if _finite(r[TARGET])]
    model = SequentialModel()
    for r in rows:
        model.learn_one({f: r[f] for f in HISTORY_FEATURES}, r[TARGET])
    at_1 = {r["feature"]: r for r in sweep.where(F.col("batch_size") == 1).collect()}
    for f in HISTORY_FEATURES:
        assert at_1[f]["weight"] == pytest.approx(model.w[f], rel=1e-6, abs=1e-9)
    assert next(iter(at_1.values()))["intercept"] == pytest.approx(model.b, rel=1e-6)


def test_last_version_equals_online_fit(spark, data_dir):
    versions = training.model_versions_per_row(spark, data_dir)
    last = versions.orderBy(F.col("version").desc()).first()
    final = {r["feature"]: r for r in training.train_online_on_live_bars(spark, data_dir).collect()}
    assert set(last["weights"]) == set(final)
    for f, r in final.items():
        assert last["weights"][f] == pytest.approx(r["weight"], rel=1e-9, abs=1e-12)
        assert last["trained_through"] == r["trained_through"]
