import random

from tidemark.llm import hard_negatives
from tidemark.llm.hard_negatives import mine_negatives


def brute(rows, every, positives=5, negatives=3):
    """Invented vectors, every anchor compared with every row."""
    known = {}
    for i, label, v in sorted((r for r in rows if None not in r and None not in r[2]), key=lambda r: (r[0], r[1], r[2])):
        known.setdefault(i, (label, v))
    out = []
    for a, (label, v) in known.items():
        if a % every:
            continue
        scored = sorted((-sum(x * y for x, y in zip(v, w)), i, other) for i, (other, w) in known.items() if i != a)
        for s, p, _ in [r for r in scored if r[2] == label][:positives]:
            hard = [(i, -t) for t, i, other in scored if other != label and -50 * s <= -100 * t <= -95 * s][:negatives]
            out += [(a, p, k, i, -s, t) for k, (i, t) in enumerate(hard, 1)]
    return sorted(out)


def frame(spark, rows):
    return spark.createDataFrame([(*r, 0, 1) for r in rows], "id long, label int, vector array<int>, block int, score int")


def test_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "BLOCK", 150)
    monkeypatch.setattr(hard_negatives, "ANCHORS", 20)
    rng = random.Random(3)
    for width, size in ((3, 4), (12, 40)):
        rows = [(i, rng.randrange(4), [rng.randint(-size, size) for _ in range(width)]) for i in range(400)]
        rows += [(1000 + i, 1, rows[0][2]) for i in range(60)] + [(2000 + i, 2, rows[0][2][:-1] + [0]) for i in range(60)]
        rows += [(None, 1, [1] * width), (5000, None, [1] * width), (5010, 1, None), (5020, 1, [None] * width), (5030, 1, [0] * width), (5040, 3, [])]
        rows += rows[:40] + [(10, 3, [size] * width)]
        got = sorted(map(tuple, mine_negatives(frame(spark, rows), "id % 10 = 0").collect()))
        assert got == brute(rows, 10)


def test_large_components_and_empty_table(spark):
    rows = [(i, i % 2, [2**28 + i, 3 * i]) for i in range(30)]
    got = sorted(map(tuple, mine_negatives(frame(spark, rows), "id = 0", most=100).collect()))
    assert got and all(n < p for *_, p, n in got)
    assert all(n == 2**28 * (2**28 + i) for _, _, _, i, _, n in got)
    assert mine_negatives(frame(spark, []), "true").count() == 0
