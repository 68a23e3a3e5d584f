import math
import os
import random

import pytest

from tests.oracle import norm
from tidemark.plans import inputs, training_files
from tidemark.plans.training_files import HOUR, MINUTE, label_and_describe
from tidemark.sources.bars import BAR_SCHEMA


def brute(history, live):
    """Every bar against all bars of its product."""
    lines = []
    for live_file, rows in enumerate((history, live)):
        seen = set()
        for r in sorted(rows, key=lambda r: r["line_no"]):
            content = tuple(norm(v, 17) for k, v in sorted(r.items()) if k != "line_no")
            if content not in seen and r["timestamp"] is not None and math.isfinite(r["close"]) and r["close"] > 0:
                lines.append({**r, "live": live_file})
            seen.add(content)
    by_product = {}
    for r in lines:
        by_product.setdefault(r["product_id"], []).append(r)
    out = {}
    for rows in by_product.values():
        rows.sort(key=lambda r: (r["timestamp"], r["live"], r["line_no"]))

        def price(t):
            return next((r["close"] for r in reversed(rows) if r["timestamp"] <= t), None)

        for r in rows:
            t, close = r["timestamp"], r["close"]
            hour = [x for x in rows if t - HOUR < x["timestamp"] <= t]
            volumes = [x["volume"] for x in hour if x["volume"] is not None and math.isfinite(x["volume"])]
            change = lambda p: None if p is None else 100 * (close / p - 1)
            closes = [x["close"] for x in hour]
            out[("history_bars", "live_bars")[r["live"]], r["line_no"]] = (
                change(price(t - 5 * MINUTE)),
                change(price(t - HOUR)),
                100 * (max(closes) - min(closes)) / close,
                sum(volumes) if volumes else None,
                100 * (price(t + 5 * MINUTE) / close - 1) if rows[-1]["timestamp"] >= t + 5 * MINUTE else None,
            )
    return out


def check(rows, want):
    got = {(r["source"], r["line_no"]): tuple(r)[5:] for r in rows}
    assert set(got) == set(want)
    for k, values in want.items():
        for g, w in zip(got[k], values):
            assert (g is None) == (w is None) and (w is None or g == pytest.approx(w, rel=1e-9, abs=1e-9)), k


def test_equals_brute_force(spark):
    """Invented bars around midnight, with ties, gaps, repeated lines and useless prices."""
    rng = random.Random(8)
    nothing = dict.fromkeys(BAR_SCHEMA.names)

    def bars(n):
        rows = []
        for i in range(n):
            t = rng.choice((None, 0, 0, 20 * HOUR)) if rng.random() < 0.1 else 23 * HOUR + MINUTE * rng.randint(0, 150)
            close = rng.choice((-1.0, 0.0, float("nan"))) if rng.random() < 0.05 else rng.uniform(1, 2)
            volume = rng.choice((None, float("nan"), 1.0, 2.5))
            rows.append({**nothing, "product_id": rng.choice("aaab "), "timestamp": t, "close": close, "volume": volume, "buy_dominant": True})
        rows += rng.sample(rows, 20)
        return [{**r, "line_no": 3 * i} for i, r in enumerate(rows)]

    files = bars(150), bars(80)
    frames = [spark.createDataFrame([tuple(r[c] for c in BAR_SCHEMA.names) for r in f], BAR_SCHEMA) for f in files]
    check(label_and_describe(*frames, bucket_rows=40).collect(), brute(*files))


def test_exports(spark, data_root, monkeypatch, tmp_path):
    data_dir = os.path.join(data_root, "sf0.001")
    monkeypatch.setattr(training_files, "fresh_dir", lambda *_: str(tmp_path / "files"))
    rows = training_files.build_training_files(spark, data_dir).collect()
    read = lambda table: [r.asDict() for r in table(spark, data_dir).collect()]
    check(rows, brute(read(inputs.history), read(inputs.live)))
    for source in ("history_bars", "live_bars"):
        times = [int(r["timestamp"]) for r in spark.read.option("header", True).csv(str(tmp_path / "files" / source)).collect()]
        assert len(times) == sum(r["source"] == source for r in rows) and times == sorted(times)
