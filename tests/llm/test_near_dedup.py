import random
import re

from tidemark.llm.common import Scratch
from tidemark.llm.components import connected
from tidemark.llm.near_dedup import near_duplicates

FOLD = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def components(ids, links):
    label = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


def brute(rows, size):
    sets = {}
    for i, t in rows:
        ws = re.findall(r"[^\x20\x09-\x0D]+", (t or "").translate(FOLD))
        sets[i] = {tuple(ws[k : k + size]) for k in range(max(1, len(ws) - size + 1))} if ws else set()
    links = [
        (a, b) for a in sets for b in sets
        if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])
    ]
    label = components(sets, links)
    return sorted((i, len(sets[i]), label[i], label[i] == i) for i in sets)


def test_components(spark):
    rng = random.Random(1)
    links = [(i, i + 1) for i in range(40)] + [(rng.randrange(100, 300), rng.randrange(100, 300)) for _ in range(120)]
    got = connected(spark.createDataFrame(links, "a long, b long"), Scratch(spark, "t"), "c")
    want = components({x for p in links for x in p if p[0] != p[1]}, [p for p in links if p[0] != p[1]])
    assert dict(map(tuple, got.collect())) == want
    assert connected(spark.createDataFrame([], "a long, b long"), Scratch(spark, "t"), "c").count() == 0


def test_groups_of_near_copies(documents, odd_texts):
    rng = random.Random(2)
    words = [f"w{i}" for i in range(3000)]
    texts = []
    for size in (1, 1, 2, 5, 20, 90):
        base = [rng.choice(words) for _ in range(80)]
        for _ in range(size):
            text = list(base)
            for _ in range(rng.randint(0, 9)):
                text[rng.randrange(len(text))] = rng.choice(words)
            texts.append(" ".join(text))
    texts += [texts[9].upper(), texts[9]] + odd_texts
    ids = rng.sample(range(1000), len(texts))
    for size in (2, 5):
        got = near_duplicates(documents(texts, ids), shingle=size)
        assert sorted(map(tuple, got.collect())) == brute(list(zip(ids, texts)), size)


def test_repeated_rows_and_missing_ids(documents):
    got = near_duplicates(documents(["a b c", "a b c", "A b c", "a b c", None], [4, 4, 6, None, None]), shingle=2)
    assert sorted(map(tuple, got.collect()), key=str) == [
        (4, 2, 4, True), (4, 2, 4, True), (6, 2, 4, False), (None, 0, None, False), (None, 2, None, False)
    ]
    assert near_duplicates(documents([])).count() == 0
