import os

import numpy as np
import pyarrow as pa
import pytest

from tidemark.llm import quality


def test_learns_without_bad_labels():
    rng = np.random.default_rng(1)
    good, bad = rng.normal(1, 0.5, (3000, 4)), rng.normal(-1, 0.5, (3000, 4))
    mixed = np.concatenate([good[1000:], bad[:1000]]).astype("f4")
    model = quality.fit(good[:1000].astype("f4"), mixed, prior=2 / 3, steps=300)
    assert (model.score(rng.normal(1, 0.5, (500, 4))) >= 0.5).mean() > 0.95
    assert (model.score(rng.normal(-1, 0.5, (500, 4))) < 0.5).mean() > 0.95


def test_odd_rows(spark, documents, odd_texts):
    rows = quality.features(pa.array(odd_texts))
    assert rows.shape[0] == len(odd_texts) and np.isfinite(rows).all()
    labels = spark.createDataFrame([(0, None), (None, 1), (3, 1)], "doc_id long, quality int")
    model = quality.train(documents(odd_texts), labels)
    assert model is None
    got = quality.score(documents(odd_texts), model).collect()
    assert len(got) == len(odd_texts) and {r["score"] for r in got} == {0.5}
    assert quality.score(documents([]), None).count() == 0


def test_held_out_accuracy(spark):
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.skip("TEST_DATA_DIR is not set")
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "quality")
    rows = quality.document_quality(spark, folder).where("held_out").join(labels, "doc_id").collect()
    score, good = np.array([r["score"] for r in rows]), np.array([r["quality"] == 1 for r in rows])
    order = np.argsort(np.argsort(score))
    area = (order[good].mean() - (good.sum() - 1) / 2) / (~good).sum()
    right = np.mean([(r["predicted"] == 1) == (r["quality"] == 1) for r in rows])
    print("AUC", area, "accuracy", right, "share good", good.mean(), len(rows), "bad caught", (score[~good] < 0.3).mean(), "good lost", (score[good] < 0.3).mean())
    assert area > 0.9 and right > 0.9
