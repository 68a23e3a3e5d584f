import random
import re

import pyarrow as pa

from tidemark.llm import rolling
from tidemark.llm.substring_dedup import remove_repeats


def brute(rows, window):
    split = [(i, re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t in rows]
    first = {}
    for i, ws in split:
        if i is not None:
            for k in range(len(ws) - window + 1):
                key = tuple(ws[k : k + window])
                first[key] = min(i, first.get(key, i))
    out = []
    for i, ws in split:
        gone = set()
        for k in range(len(ws) - window + 1):
            if i is not None and first[tuple(ws[k : k + window])] < i:
                gone.update(range(k, k + window))
        out.append((i, " ".join(w for k, w in enumerate(ws) if k not in gone), len(ws), len(gone)))
    return sorted(out, key=str)


def run(docs, **kw):
    return sorted((tuple(r)[:4] for r in remove_repeats(docs, **kw).collect()), key=str)


def test_words_and_runs():
    texts = ["One two", None, "", " two\x0bone\n", "one", "é two"]
    hashes, start, end, begins = rolling.words(pa.array(texts))
    assert begins.tolist() == [0, 2, 2, 2, 4, 5, 7]
    one, two, two2, one2, one3, accent, two3 = hashes.tolist()
    assert two == two2 == two3 and one2 == one3 and len({one, two, one2, accent}) == 4
    folded = rolling.words(pa.array(texts), fold=True)[0].tolist()
    assert folded[0] == folded[3]


def test_long_words_of_two_letters_differ():
    """Words built like this one cancel in any polynomial modulo a power of two."""
    turns = [bin(k).count("1") % 2 for k in range(4096)]
    for size in (64, 1024, 4096):
        pair = ["".join("ab"[t ^ flip] for t in turns[:size]) for flip in (0, 1)]
        hashes = rolling.words(pa.array([*pair, f"x {pair[0]} y"]))[0].tolist()
        assert hashes[0] != hashes[1] and hashes[0] == hashes[3]


def test_planted_passages(documents, odd_texts):
    rng = random.Random(5)
    words = [f"w{i}" for i in range(400)]
    passages = [[rng.choice(words) for _ in range(rng.choice([7, 8, 9, 15, 40]))] for _ in range(12)]
    texts = []
    for _ in range(120):
        parts = []
        for _ in range(rng.randint(1, 5)):
            own = [rng.choice(words) for _ in range(rng.randint(0, 12))]
            text = list(rng.choice(passages))
            if rng.random() < 0.4:
                text[rng.randrange(len(text))] = "edited"
            parts += own + text[rng.randint(0, 3) :]
        texts.append(" ".join(parts))
    texts += [texts[0], texts[0] + " more", "same " * 30, "same " * 45, "a b " * 20] + odd_texts
    ids = list(range(len(texts)))
    rng.shuffle(ids)
    ids[3] = None
    rows = list(zip(ids, texts))
    assert run(documents(texts, ids), window=8, anchor=3) == brute(rows, 8)


def test_one_huge_group(documents):
    shared = " ".join(f"s{i}" for i in range(60))
    texts = [f"a{i} {shared} b{i % 7}" for i in range(300)]
    assert run(documents(texts)) == brute(list(enumerate(texts)), 50)


def test_layout_stays(documents):
    shared = "\n".join(f"s{i}" for i in range(50))
    texts = [f"a\n {shared}", f"b \tc\n{shared}  d\n\ne ", " x  y\n"]
    got = {r[0]: r[1] for r in run(documents(texts), layout=True)}
    assert got == {0: texts[0], 1: "b \tc d\n\ne", 2: "x  y"}


def test_empty_table(documents):
    assert run(documents([])) == []
