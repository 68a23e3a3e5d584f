import os
import random

import pytest

from tidemark.config import fresh_dir
from tidemark.streaming.alarms import AlarmConfig, alarm_batch, read_alarms


def plain(rows, allowance, limit):
    """The test record by record: rows are (offset, miss)."""
    out, fresh = [], (0, 0, 0.0, 0.0, None)
    n, s, u, low, good = fresh
    for offset, miss in sorted(rows):
        n, s = n + 1, s + miss
        u += miss - s / n - allowance
        if u <= low:
            low, good = u, offset
        if u - low > limit:
            out.append((offset, n, pytest.approx(s / n), good))
            n, s, u, low, good = fresh
    return out


def test_any_arrival_gives_the_same_alarms(spark):
    """Made-up labels: the model always says 1, which is worse than nothing for labels below 0.5.

    Product a turns bad half-way, b stays as it is; some records come late, and a batch is repeated.
    """
    rng = random.Random(3)
    rows = [(i, "ab"[i % 2], {"x": 0.0}, 1.0 if rng.random() > (0.9 if i % 2 == 0 and i > 600 else 0.05) else 0.1) for i in range(1200)]
    models = spark.createDataFrame([("all", None, [], 1.0), ("own", "a", [], 1.0), ("own", "b", [], 1.0)], "model_name string, product_id string, m_features array<struct<feature: string, n: long, mean: double, m2: double, weight: double>>, m_intercept double")
    want = {
        (m, p): plain([(i, y < 0.5) for i, q, _, y in rows if p in (None, q)], 0.05, 8.0) for m, p in (("all", None), ("own", "a"), ("own", "b"))
    }
    assert want["own", "a"] and not want["own", "b"]
    arrival = sorted(rows, key=lambda r: r[0] + (300 if rng.random() < 0.02 else 0))
    for order in (rows, arrival):
        cfg = AlarmConfig(fresh_dir(spark, "alarm-test"), limit=8.0)
        for batch_id, at in enumerate(range(0, 1200, 400)):
            part = spark.createDataFrame(order[at : at + 400], "msg_offset long, product_id string, features map<string, double>, label double")
            for _ in range(1 + batch_id % 2):
                alarm_batch(part, batch_id, cfg, models)
        got = {k: [] for k in want}
        for r in read_alarms(spark, cfg).orderBy("msg_offset").collect():
            got[r["model_name"], r["product_id"]].append(tuple(r)[2:])
        assert got == want
