import math
import random
import tracemalloc

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.sequential_model import SequentialModel
from tidemark.operators import fold
from tidemark.operators.fold import LEARN, SCORE, FoldSpec, make_events, run_fold, state_from_versions


def _events(spark, rows, spec):
    """rows: (key, step, kind, id, ts, y, {feature: value})"""
    data = []
    for key, step, kind, rid, ts, y, x in rows:
        data.append((key, step, kind, rid, ts, y, *[x.get(f) for f in spec.features]))
    cols = ["k", "step", "kind", "id", "ts", "y", *spec.features]
    types = ["string", "long", "int", "long", "double", "double", *["double"] * spec.p]
    df = spark.createDataFrame(data, ", ".join(f"`{c}` {t}" for c, t in zip(cols, types)))
    return make_events(
        df,
        spec,
        F.col("step"),
        F.col("kind"),
        F.col("id"),
        F.col("ts"),
        F.col("y"),
        {f: F.col(f) for f in spec.features},
    )


def _state(df_row):
    return {f["feature"]: f for f in df_row["features"]}


def test_worked_example(spark):
    spec_h = FoldSpec(features=("x",), rows_per_step=1024, listed=("x",))
    hist = [(None, 0, LEARN, 0, 1719013920000.0, 2.0, {"x": 1.0}), (None, 0, LEARN, 1, 1719013980000.0, 6.0, {"x": 3.0})]
    ev = _events(spark, hist, spec_h).drop("k")
    final = run_fold(ev, spec_h).final.collect()[0]
    st = _state(final)
    assert st["x"]["n"] == 2 and st["x"]["mean"] == pytest.approx(2) and st["x"]["m2"] == pytest.approx(2)
    assert st["x"]["weight"] == pytest.approx(0.04) and final["intercept"] == pytest.approx(0.08)

    init = run_fold(ev, spec_h).final.withColumn("version", F.lit(0).cast("long"))
    live_x = [5, 7, 4, 2, 6, 8, 3]
    ts0 = 1719014040000.0
    rows = []
    for s, x in enumerate(live_x):
        rows.append((None, s, SCORE, s, ts0 + 60000 * s, None, {"x": float(x)}))
        if s + 4 < len(live_x):
            rows.append((None, s + 4, LEARN, s, ts0 + 60000 * s, 2.0 * x, {"x": float(x)}))
    spec = FoldSpec(features=("x",))
    res = run_fold(_events(spark, rows, spec).drop("k"), spec, init=init, want_scores=True, want_versions=True)
    scores = {r["id"]: r for r in res.scores.collect()}
    expect = [0.20, 0.28, 0.16, 0.08, 0.24, 1.140220457, 0.258156319]
    versions = [0, 0, 0, 0, 0, 1, 2]
    for s in range(7):
        assert scores[s]["prediction"] == pytest.approx(expect[s], abs=1e-8)
        assert scores[s]["version"] == versions[s]
    vers = {r["version"]: r for r in state_from_versions(res.versions, spec).collect()}
    assert vers[3]["intercept"] == pytest.approx(0.693424385, abs=1e-8)
    assert _state(vers[3])["x"]["weight"] == pytest.approx(0.639860420, abs=1e-8)
    fin = res.final.collect()[0]
    assert fin["version"] == 3
    assert fin["intercept"] == pytest.approx(0.693424385, abs=1e-8)


def _random_rows(seed, n, keys, features, chunk):
    rnd = random.Random(seed)
    rows = []
    per_key = {k: 0 for k in keys}
    for i in range(n):
        k = rnd.choice(keys)
        pos = per_key[k]
        per_key[k] += 1
        x = {}
        for j, f in enumerate(features):
            r = rnd.random()
            if r < 0.1:
                continue  # missing
            if r < 0.12:
                x[f] = float("nan")
            else:
                x[f] = 1000.0 * j + rnd.gauss(0, 1 + j) + (1.7e12 if f == "t" else 0.0) + (pos * 60000.0 if f == "t" else 0.0)
        y = rnd.gauss(0, 1)
        ts = None if rnd.random() < 0.05 else 1.0 * i
        rows.append((k, pos // chunk, LEARN, i, ts, y, x))
    return rows


@pytest.mark.parametrize(
    "chunk,block_rows,fanout,cache", [(1, 16, 3, True), (5, 20, 2, True), (1, 10_000, 512, True), (3, 24, 4, False)]
)
def test_random_matches_sequential(spark, chunk, block_rows, fanout, cache):
    features = ("t", "a", "b")
    keys = ["p", "q"]
    rows = _random_rows(7 + chunk, 300, keys, features, chunk)
    spec = FoldSpec(
        features=features,
        keys=("k",),
        rows_per_step=chunk,
        block_rows=block_rows,
        fanout=fanout,
        listed=features,
        cache_events=cache,
    )
    res = run_fold(_events(spark, rows, spec), spec)
    got = {r["k"]: r for r in res.final.collect()}
    for key in keys:
        model = SequentialModel()
        steps = {}
        for k, step, kind, rid, ts, y, x in rows:
            if k == key:
                steps.setdefault(step, []).append(({f: v for f, v in x.items() if not (isinstance(v, float) and math.isnan(v))}, y))
        for step in sorted(steps):
            model.learn_many(steps[step])
        st = _state(got[key])
        assert got[key]["intercept"] == pytest.approx(model.b, rel=1e-7, abs=1e-9)
        for f in features:
            assert st[f]["n"] == model.n[f]
            assert st[f]["mean"] == pytest.approx(model.mean[f], rel=1e-9)
            assert st[f]["m2"] == pytest.approx(model.m2[f], rel=1e-6)
            assert st[f]["weight"] == pytest.approx(model.w[f], rel=1e-6, abs=1e-9)
        assert got[key]["version"] == len(steps)


def test_a_full_block_takes_little_memory():
    """Every Python worker of an executor holds a block at a time."""
    rows, p = fold.BLOCK_ROWS, 11
    values = {fold.xcol(i): np.arange(rows, dtype=float) for i in range(p)}
    events = pd.DataFrame({"_step": np.arange(rows), "_kind": fold.LEARN, "_id": np.arange(rows), "_ts": 0.0, "_y": 0.0, **values})
    tracemalloc.start()
    fold._Block(events, p, np.zeros(p), np.zeros(p), np.zeros(p))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 120e6
