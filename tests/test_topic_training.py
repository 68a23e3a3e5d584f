import math
import os

import pyarrow.parquet as pq
import pytest

from tests.sequential_model import SequentialModel
from tests.test_topics import distinct, is_number, parse
from tidemark.config import HISTORY_FEATURES
from tidemark.plans import topic_training, training

TARGET = "target_price_change_5_minutes"


def _finite(v):
    return v is not None and math.isfinite(float(v))


def history_model(data_dir):
    rows = sorted(pq.read_table(os.path.join(data_dir, "history_bars.parquet")).to_pylist(), key=lambda r: r["line_no"])
    model = SequentialModel()
    for start in range(0, len(rows), 1024):
        chunk = [
            ({f: r[f] for f in HISTORY_FEATURES}, r[TARGET])
            for r in rows[start : start + 1024]
            if _finite(r[TARGET])
        ]
        model.learn_many(chunk)
    return model


def learnable(data_dir):
    out = []
    for off, r in sorted(distinct(data_dir, "label_messages").items()):
        obj, _ = parse(r["msg_value"])
        if obj is None or not is_number(obj.get("timestamp")):
            continue
        y = obj.get(TARGET)
        if not is_number(y) or not math.isfinite(float(y)):
            continue
        x = {k: float(v) for k, v in obj.items() if k != TARGET and (is_number(v) or isinstance(v, bool))}
        out.append((off, x, float(y)))
    return out


@pytest.fixture(scope="module")
def data_dir(data_root):
    return os.path.join(data_root, "sf0.01")


def test_bootstrap_matches_sequential(spark, data_dir):
    model = history_model(data_dir)
    got = {r["feature"]: r for r in training.train_initial_model(spark, data_dir).collect()}
    assert set(got) == set(HISTORY_FEATURES)
    for f in HISTORY_FEATURES:
        assert got[f]["n"] == model.n[f]
        assert got[f]["weight"] == pytest.approx(model.w[f], rel=1e-6, abs=1e-12)
    assert next(iter(got.values()))["intercept"] == pytest.approx(model.b, rel=1e-9)


def test_label_log_versions_match_sequential(spark, data_dir):
    model = history_model(data_dir)
    recs = learnable(data_dir)
    got = {r["version"]: r for r in topic_training.replay_label_log_versions(spark, data_dir).collect()}
    assert len(got) == len(recs) + 1
    for k, (off, x, y) in enumerate(recs, start=1):
        model.learn_one(x, y)
        if k % 97 == 0 or k == len(recs):
            g = got[k]
            assert g["msg_offset"] == off and g["release_seq"] == off + 4
            assert g["intercept"] == pytest.approx(model.b, rel=1e-6, abs=1e-12)
            seen = {f for f in model.w if model.n.get(f, 0) > 0 or f in HISTORY_FEATURES}
            assert set(g["weights"]) == seen
            for f in seen:
                assert g["weights"][f] == pytest.approx(model.w[f], rel=1e-6, abs=1e-12)


def test_point_in_time_scores_match_sequential(spark, data_dir):
    model = history_model(data_dir)
    labels = learnable(data_dir)
    feats = []
    for off, r in sorted(distinct(data_dir, "feature_messages").items()):
        obj, _ = parse(r["msg_value"])
        if obj is not None:
            feats.append((off, {k: float(v) for k, v in obj.items() if is_number(v) or isinstance(v, bool)}))
    events = [(off, 0, x, None) for off, x in feats] + [(off + 4, 1, x, y) for off, x, y in labels]
    events.sort(key=lambda e: (e[0], e[1]))
    want = {}
    version = 0
    for step, kind, x, y in events:
        if kind == 0:
            want[step] = (version, model.predict(x))
        else:
            model.learn_one(x, y)
            version += 1
    got = {r["msg_offset"]: r for r in topic_training.point_in_time_scores_from_topics(spark, data_dir).collect()}
    assert set(got) == set(want)
    for off, (v, p) in want.items():
        assert got[off]["model_version"] == v
        assert got[off]["prediction"] == pytest.approx(p, rel=1e-6, abs=1e-9)
