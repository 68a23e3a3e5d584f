import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from tidemark.llm import packing
from tidemark.llm.bpe import tokenizer_file

CAPACITY = 64


@pytest.fixture(scope="module")
def path():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "byte_bpe_50k.json")


def test_best_fit_takes_the_tightest_bin():
    sizes = [6, 5, 4, 3, 2]
    assert packing.best_fit(sizes, 10) == [(0, 0), (1, 0), (0, 6), (1, 5), (1, 8)]
    assert packing.best_fit([], 10) == []


def packed(docs, path):
    return [r.asDict() for r in packing.pack_documents(docs, tokenizer_file(path), capacity=CAPACITY).collect()]


def check(rows, texts, path):
    """Every piece once, right ids, no gaps; returns the number of sequences."""
    theirs, by_doc, by_sequence = Tokenizer.from_file(path), {}, {}
    for r in rows:
        by_doc.setdefault(r["doc_id"], []).append(r)
        by_sequence.setdefault(r["sequence_id"], []).append(r)
    assert sorted(by_doc) == list(range(len(texts)))
    for i, text in enumerate(texts):
        ids = np.array(theirs.encode(text or "", add_special_tokens=False).ids + [0], "<u4")
        at, pieces = 0, sorted(by_doc[i], key=lambda r: r["piece"])
        assert [p["piece"] for p in pieces] == list(range(len(pieces)))
        for p in pieces:
            assert p["start"] == at and p["ids"] == ids[at : at + p["length"]].tolist()
            assert p["piece"] == 0 or p["length"] == CAPACITY
            at += p["length"]
        assert at == len(ids) and (len(pieces) == 1 or len(ids) > CAPACITY)
    for rows in by_sequence.values():
        at = 0
        for r in sorted(rows, key=lambda r: r["offset"]):
            assert r["offset"] == at
            at += r["length"]
        assert at <= CAPACITY
    return len(by_sequence)


def test_few_sequences_over_many_tasks(documents, path):
    rng = random.Random(3)
    texts = [" word" * rng.choice([1, 3, 9, 20, 31, 40, 63, 64, 130]) for _ in range(300)]
    rows = packed(documents(texts).repartition(20), path)
    total = sum(r["length"] for r in rows)
    assert check(rows, texts, path) <= total / CAPACITY * 1.1 + 1


def test_odd_rows(documents, odd_texts, path):
    texts = odd_texts + ["<|endoftext|> x"]
    check(packed(documents(texts), path), texts, path)
    assert packed(documents([]), path) == []


def test_tokens_held_in_several_parts(documents, path, monkeypatch):
    monkeypatch.setattr(packing, "HELD_TOKENS", 200)
    monkeypatch.setattr(packing, "BATCH_TOKENS", 70)
    texts = [" word" * n for n in [1, 40, 63, 64, 130, 500, 20, 31] * 5]
    check(packed(documents(texts).repartition(2), path), texts, path)


def test_job_gives_digests_of_the_tokens(spark, documents, path, tmp_path, monkeypatch):
    monkeypatch.setenv("TOKENIZER_DIR", os.path.dirname(path))
    documents(["a b", None, " word" * 5000]).write.parquet(f"{tmp_path}/documents.parquet")
    whole = packing.pack_documents(spark.read.parquet(f"{tmp_path}/documents.parquet"), tokenizer_file(path))
    want = {(r["doc_id"], r["piece"]): zlib.crc32(np.array(r["ids"], "<u4").tobytes()) for r in whole.collect()}
    got = {(r["doc_id"], r["piece"]): r["ids_crc32"] for r in packing.packed_sequences(spark, str(tmp_path)).collect()}
    assert got == want and len(got) == 5


def test_all_half_empty_bins_meet(spark, path, monkeypatch):
    """Every text is packed alone at first, so each of the many bins is nearly empty."""
    monkeypatch.setattr(packing, "HELD_TOKENS", 1)
    docs = spark.range(20_400, numPartitions=3).selectExpr("id as doc_id", "string(null) as text")
    rows = packing.pack_documents(docs, tokenizer_file(path), capacity=4)
    assert rows.count() == 20_400 and rows.select("sequence_id").distinct().count() == 5_100


def test_small_gaps_are_filled(documents, path):
    docs = documents([" word" * 2041, " word" * 4]).coalesce(1).repartition(2)
    rows = packing.pack_documents(docs, tokenizer_file(path)).collect()
    assert len(rows) == 2 and len({r["sequence_id"] for r in rows}) == 1
