import math

import numpy as np

from tidemark.llm.embedding_dedup import near_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, first string, unit int"


def brute(rows, cosine):
    def unit(v):
        if not v or None in v or not all(map(math.isfinite, v)) or not any(v):
            return None
        v = np.array(v, "f4").astype("f8")
        return v / np.linalg.norm(v)

    units = {i: unit(v) for i, v, _ in rows}
    labels = {i: x for i, _, x in rows}
    links = {
        i: [
            j for j in units
            if i != j and labels[i] is not None and labels[i] == labels[j] and units[i] is not None
            and units[j] is not None and len(units[i]) == len(units[j]) and units[i] @ units[j] >= cosine
        ]
        for i in units
    }
    label = {i: i for i in units}
    for _ in units:
        for i in units:
            label[i] = min([label[i], *(label[j] for j in links[i])])
    return sorted((i, len(links[i]), label[i], label[i] == i) for i in units)


def test_links_and_odd_rows(spark):
    rng = np.random.default_rng(4)
    rows = []
    for size in (1, 1, 1, 3, 10, 40, 60):
        centre = rng.normal(size=8)
        for _ in range(size):
            rows.append(((centre + rng.normal(size=8) * rng.choice([0.02, 0.15, 0.3])).tolist(), int(rng.integers(0, 2))))
    rows += [(rows[5][0], rows[5][1])] * 30
    odd = [None, [], [0.0] * 8, [1.0, None], [math.nan] * 8, [math.inf] + [1.0] * 7, [1.0, 2.0], [2.0, 4.0]]
    rows += [(v, 1) for v in odd] + [(rows[9][0], None)] * 2
    ids = rng.permutation(1000)[: len(rows)].tolist()
    rows = [(i, v, x) for i, (v, x) in zip(ids, rows)]
    table = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA)
    want = brute(rows, 0.98)
    for block in (20, 1000):
        assert sorted(map(tuple, near_vectors(table, block=block).collect())) == want


def test_empty_table(spark):
    assert near_vectors(spark.createDataFrame([], SCHEMA)).count() == 0
