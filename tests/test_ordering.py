import random

from tidemark.operators.ordering import assign_seq, prefix_max, with_buckets


def _rows(seed=3, n=400):
    rnd = random.Random(seed)
    rows, line = [], 0
    for _ in range(n):
        line += rnd.choice([1, 1, 2, 7])  # gaps in the order column
        key = rnd.choice(["hot", "hot", "hot", "a", "b", None])
        value = None if rnd.random() < 0.1 else rnd.randint(0, 1000)
        rows.append((line, key, value))
    return rows


def test_assign_seq_with_keys_and_small_buckets(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "line_no long, k string, v long").repartition(5)
    got = {r["line_no"]: r["seq"] for r in assign_seq(df, "line_no", keys=("k",), bucket_rows=17).collect()}
    want, counts = {}, {}
    for line, key, _ in sorted(rows):
        want[line] = counts.get(key, 0)
        counts[key] = counts.get(key, 0) + 1
    assert got == want


def test_prefix_max_ignores_nulls(spark):
    rows = _rows(seed=5)
    df = spark.createDataFrame(rows, "line_no long, k string, v long").repartition(3)
    got = {r["line_no"]: r["m"] for r in prefix_max(df, "line_no", "v", "m", keys=("k",), bucket_rows=23).collect()}
    want, best = {}, {}
    for line, key, value in sorted(rows):
        want[line] = best.get(key)
        if value is not None:
            best[key] = value if best.get(key) is None else max(best[key], value)
    assert got == want


def test_one_large_gap_leaves_the_buckets_bounded(spark):
    lines = list(range(500)) + [10**12 + k for k in range(500)]
    df = spark.createDataFrame([(n,) for n in lines] + [(None,)], "line_no long").repartition(4)
    buckets = with_buckets(df, "line_no", 1001, 50).where("line_no is not null").groupBy("_bucket").count().collect()
    assert len(buckets) >= 20 and max(r["count"] for r in buckets) <= 100
    got = {r["line_no"]: r["seq"] for r in assign_seq(df.where("line_no is not null"), "line_no", bucket_rows=50).collect()}
    assert got == {line: k for k, line in enumerate(lines)}
