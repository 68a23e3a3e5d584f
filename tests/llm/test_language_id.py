import math
import os
from collections import Counter

import numpy as np
import pytest

from tidemark.llm import language_id
from tidemark.llm.language_id import LONGEST, Model, document_languages, identify, normalised, train

ENGLISH = ["the cat sat on the mat", "where is the other thing then", "that was the end of it"]
GERMAN = ["der hund und die katze", "wo ist das andere ding dann", "das war das ende über alles"]


def slow_bits(text, training):
    """Code length of ``text`` after ``training``, byte by byte."""
    follows = {}
    for t in training:
        data = normalised(t)
        for i in range(LONGEST - 1, len(data)):
            for k in range(LONGEST):
                follows.setdefault(data[i - k : i], Counter())[data[i]] += 1
    data, bits = normalised(text), 0.0
    for i in range(LONGEST - 1, len(data)):
        for k in range(LONGEST - 1, -1, -1):
            seen = follows.get(data[i - k : i])
            if seen is None:
                continue
            total = sum(seen.values()) + len(seen)
            if data[i] in seen:
                bits -= math.log2(seen[data[i]] / total)
                break
            bits -= math.log2(len(seen) / total)
        else:
            bits += 8
    return bits


def labelled(spark, rows):
    return spark.createDataFrame([(i, t, x, 1) for i, (t, x) in enumerate(rows)], "doc_id long, text string, lang string, score int")


def test_exact_code_lengths(spark):
    model = train(labelled(spark, [(t, "en") for t in ENGLISH] + [(t, "de") for t in GERMAN] + [(None, "en"), ("x", None)]))
    assert model.languages == ["de", "en"]
    texts = ["the dog", "die Katze", "ÜBER zzz qqq", "", "x"] * 7
    want = [[slow_bits(t, GERMAN), slow_bits(t, ENGLISH)] for t in texts]
    assert np.allclose(model.code_lengths(texts), want, rtol=1e-5)


def test_odd_rows(spark, documents, odd_texts):
    model = train(labelled(spark, [(t, "en") for t in ENGLISH] + [(t, "de") for t in GERMAN]))
    got = {r["doc_id"]: r for r in identify(documents(odd_texts + ["12 34 --"]), model).collect()}
    assert len(got) == len(odd_texts) + 1
    for i, text in enumerate(odd_texts + ["12 34 --"]):
        has_letter = any(c.isalpha() for c in text or "")
        assert (got[i]["lang_pred"] != "und") == has_letter and 0 <= got[i]["score"] <= 1
    empty = train(labelled(spark, []))
    assert isinstance(empty, Model) and [r["lang_pred"] for r in identify(documents(["a"]), empty).collect()] == ["und"]


def test_every_language_is_learned(spark):
    # Invented languages: each has two words of its own; the last ones are the rarest.
    words = [f"{a}{b}{a} {b}{a}{b}{b}" for a in "abcdefghijk" for b in "lmnopqrstu"][:103]
    rows = [(w, f"l{i:03}") for i, w in enumerate(words) for _ in range(2 if i < 100 else 1)]
    model = train(labelled(spark, rows))
    assert model.languages == [f"l{i:03}" for i in range(103)]
    asked = [*words[:2], *words[100:], "12"]
    got = {r["doc_id"]: r for r in identify(labelled(spark, [(t, None) for t in asked]), model).collect()}
    assert [got[i]["lang_pred"] for i in range(6)] == ["l000", "l001", "l100", "l101", "l102", "und"]
    bits = model.code_lengths(asked[:5])
    want = 1 / np.exp2(bits.min(1, keepdims=True) - bits).sum(1)
    assert np.allclose([got[i]["score"] for i in range(5)], want, rtol=1e-4) and got[5]["score"] == 0


def test_a_language_without_text_never_wins(spark):
    rows = [("the cat sat on the mat", "en"), (None, "zz"), ("", "zy"), ("12 !", "zx")]
    model = train(labelled(spark, rows))
    assert model.languages == ["en"]
    asked = labelled(spark, [("吾輩は猫である", None), ("Кошка сидит", None), ("the cat", None)])
    assert {r["lang_pred"] for r in identify(asked, model).collect()} == {"en"}


def test_foreign_texts(spark):
    """Invented and real phrases: other scripts and other languages are foreign, short words are not."""
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.skip("TEST_DATA_DIR is not set")
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet"))
    model = train(docs.where("doc_id % 2 = 0"))
    assert identify(docs.where("doc_id % 2 = 1"), model).where("foreign").count() == 0
    asked = ["吾輩は猫である。名前はまだ無い。", "Кошка сидит на окне и смотрит на птиц", "Hello", "ok", "12", "", None]
    got = {r["doc_id"]: r["foreign"] for r in identify(labelled(spark, [(t, None) for t in asked]), model).collect()}
    assert [got[i] for i in range(len(asked))] == [True, True, *[False] * 5]


def test_held_out_accuracy(spark):
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.skip("TEST_DATA_DIR is not set")
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    rows = document_languages(spark, folder).where("held_out").join(
        spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang"), "doc_id"
    ).where("lang is not null").collect()
    right = sum(r["lang"] == r["lang_pred"] for r in rows)
    assert len(rows) > 100 and right / len(rows) > 0.97, [(r["doc_id"], r["lang"], r["lang_pred"]) for r in rows if r["lang"] != r["lang_pred"]]
