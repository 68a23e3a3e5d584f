import math
import random
import re

import pytest

from tidemark.llm import lexical_search
from tidemark.llm.lexical_search import search_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def split(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def brute(items, docs, k):
    """Every item against every document."""
    words = [split(t) for _, t in docs]
    n, total = sum(map(bool, words)), sum(map(len, words))
    asked = {}
    for i, t in items:
        asked.setdefault(i, set()).update(split(t))
    weight = {t: math.floor(1000 * math.log((2 * n + 2) / (2 * sum(t in w for w in words) + 1))) for t in set().union(*asked.values())}
    out = []
    for i, ts in asked.items():
        scored = []
        for (d, _), w in zip(docs, words):
            m = 50 + (50 * len(w) * n) // total if total else 0
            score = sum(weight[t] * (10**9 * w.count(t) // (1000 * w.count(t) + 20 * m)) for t in ts)
            if score > 0 and d is not None:
                scored.append((-score, d))
        out += [(i, r, d, -s) for r, (s, d) in enumerate(sorted(scored)[:k], 1)]
    return sorted(out, key=str)


@pytest.mark.parametrize("cells, query_bytes", [(1 << 20, 1 << 20), (1, 400)])
def test_equals_brute_force(spark, documents, odd_texts, monkeypatch, cells, query_bytes):
    """Invented words, common ones first, so that many documents tie."""
    monkeypatch.setattr(lexical_search, "CELLS", cells)
    monkeypatch.setattr(lexical_search, "QUERY_BYTES", query_bytes)
    monkeypatch.setattr(lexical_search, "PIECE", 50)
    rng = random.Random(5)
    vocabulary = [f"{a}{b}" for a in ("the", "Été", "x9", "İI", "字") for b in ("", *"abcdefghijklmnopqrstuvwxyz")]
    make = lambda n: rng.choice((" ", "-", "\n", "\x7f")).join(vocabulary[int(rng.random() ** 3 * len(vocabulary))] for _ in range(n))
    texts = [make(rng.randint(1, 60)) for _ in range(400)] + odd_texts
    texts += texts[:30]
    ids = rng.sample(range(10_000), len(texts))
    ids[3], ids[5] = None, ids[4]
    items = [(i, make(rng.choice((1, 3, 20, 130)))) for i in range(25)] + [(3, "x9a x9b"), (70, None), (71, "?!"), (None, "the"), (72, "nowhere")]
    table = spark.createDataFrame([(*i, 1) for i in items], "item_id int, text string, score int")
    got = sorted(map(tuple, search_documents(table, documents(texts, ids), k=10).collect()), key=str)
    assert got == brute(items, list(zip(ids, texts)), 10)


def test_empty_tables(spark, documents):
    items = spark.createDataFrame([(1, "a")], "item_id int, text string")
    assert search_documents(items, documents([])).count() == 0
    assert search_documents(items.limit(0), documents(["a"])).count() == 0
