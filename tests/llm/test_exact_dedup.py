import hashlib
import uuid

from tidemark.llm.common import Scratch
from tidemark.llm.exact_dedup import deduplicate

FOLD = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def run(docs, name=None, location=None):
    name = name or f"digests_{uuid.uuid4().hex}"
    location = location or Scratch(docs.sparkSession, "t").path("index")
    return sorted(map(tuple, deduplicate(docs, name, location, buckets=3).collect()), key=str)


def brute(rows):
    groups = {}
    for i, t in rows:
        groups.setdefault((t or "").translate(FOLD), []).append(i)
    out = []
    for i, t in rows:
        key = (t or "").translate(FOLD)
        keep = max((x for x in groups[key] if x is not None), default=None)
        digest = hashlib.sha256(key.encode()).hexdigest()
        out.append((i, keep, len(groups[key]), i is not None and i == keep, digest))
    return sorted(out, key=str)


def test_odd_rows(documents, odd_texts):
    ids = [5, 3, 9, None, 4, 1, 0, 2, 8, 7, 6]
    assert run(documents(odd_texts, ids)) == brute(list(zip(ids, odd_texts)))


def test_empty_table(documents):
    assert run(documents([])) == []


def test_later_batches_meet_the_index(spark, documents):
    name, location = f"digests_{uuid.uuid4().hex}", Scratch(spark, "t").path("index")
    first = run(documents(["a", "b", "A"], [1, 2, 3]), name, location)
    assert [r[:4] for r in first] == [(1, 3, 2, False), (2, 2, 1, True), (3, 3, 2, True)]
    later = documents(["a", "c", "c"], [10, 11, 12])
    want = [(10, 3, 1, False), (11, 12, 2, False), (12, 12, 2, True)]
    assert [r[:4] for r in run(later, name, location)] == want
    assert [r[:4] for r in run(later, name, location)] == want
    assert spark.table(name).count() == 3
