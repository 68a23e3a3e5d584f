import csv
import random

import pytest

from tests.sequential_model import SequentialModel
from tidemark.plans.exports import replay_exports
from tidemark.sources.csv_export import read_export


def write(path, rows, end="\n"):
    with open(path, "w", newline="", encoding="utf-8") as out:
        csv.writer(out, lineterminator=end).writerows(rows)


@pytest.mark.parametrize("split", [100, 1000, 1 << 27])
def test_cells_do_not_depend_on_splits(spark, tmp_path, split):
    """Made-up text full of quotes, commas and line breaks."""
    rng = random.Random(split)
    text = lambda: "".join(rng.choice(['"', ",", "\n", "\r\n", "é", "a", " ", "\\"]) for _ in range(rng.randint(1, 30))) + "."
    rows = [[str(i), text(), "" if i % 3 else text(), str(i * 0.5)] for i in range(300)]
    header = ["id", 'a "note"\nof two lines', "b.c", "x"]
    (tmp_path / "parts").mkdir()
    for k, (lo, hi) in enumerate([(0, 120), (120, 120), (120, 300)]):
        write(tmp_path / "parts" / f"{k}.csv", [header, *rows[lo:hi]], "\r\n" if k else "\n")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", str(split))
    try:
        export = read_export(spark, str(tmp_path / "parts"))
        got = export.rows.orderBy("place").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert list(export.columns) == header
    assert [r["place"] for r in got] == list(range(300))
    assert [[c or "" for c in r[1:]] for r in got] == rows


def test_column_kinds(spark, tmp_path):
    write(tmp_path / "a.csv", [["n", "mixed", "nan", "flag", "empty", "exp"], ["1", "1", "NaN", "true", "", "1e-3"], ["-2.5", "x", "inf", "False", "", ""], ["Infinity", "", "", "", "", ".5"]])
    export = read_export(spark, str(tmp_path / "a.csv"))
    assert list(export.features("exp", flags=False)) == ["n"]
    assert list(export.features("n", flags=True)) == ["flag", "exp"]


def bars(n, seed):
    """Invented bars: (timestamp, two features, a flag, a note, the target)."""
    rng = random.Random(seed)
    return [(1000 * i, rng.gauss(5, 2), None if i % 7 == 0 else rng.random(), rng.random() < 0.5, 'so "what",\n?', rng.gauss(0, 1)) for i in range(n)]


def test_replay_equals_sequential_model(spark, tmp_path):
    past, live = bars(1500, 1), bars(60, 2)
    cell = lambda v: "" if v is None else v
    write(tmp_path / "h.csv", [["timestamp", "a", "b", "up", "note", "y"], *[[cell(v) for v in r] for r in past]])
    write(tmp_path / "l.csv", [["note", "y", "b", "a", "timestamp", "up"], *[[cell(r[k]) for k in (4, 5, 2, 1, 0, 3)] for r in live]])
    features = lambda r, up: {"timestamp": r[0], "a": r[1], "b": r[2], **({"up": float(r[3])} if up else {})}
    model = SequentialModel()
    for k in range(0, len(past), 1024):
        model.learn_many([(features(r, False), r[5]) for r in past[k : k + 1024]])
    got = replay_exports(spark, str(tmp_path / "h.csv"), str(tmp_path / "l.csv"), "y").orderBy("seq").collect()
    assert len(got) == len(live)
    for s, (r, g) in enumerate(zip(live, got)):
        assert (g["seq"], g["model_version"]) == (s, max(0, s - 4))
        assert g["prediction"] == pytest.approx(model.predict(features(r, True)), rel=1e-7, abs=1e-10)
        if s >= 4:
            model.learn_one(features(live[s - 4], True), live[s - 4][5])
    for name in ("target", "timestamp"):
        write(tmp_path / "bad.csv", [["timestamp" if name == "target" else "t", "y2"], [1, 2]])
        with pytest.raises(ValueError, match="has no column"):
            replay_exports(spark, str(tmp_path / "bad.csv"), str(tmp_path / "l.csv"), "y" if name == "target" else "y2")
