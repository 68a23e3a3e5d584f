import random
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tidemark.llm import suffix_dedup
from tidemark.llm.suffix_dedup import common, front_code, merge_runs, remove_copies


def brute(rows, length):
    data = [(i, (t or "").encode()) for i, t in rows]
    seen = Counter(d[k : k + length] for i, d in data if i is not None for k in range(len(d) - length + 1))
    out = []
    for i, d in data:
        gone = [False] * len(d)
        for k in range(len(d) - length + 1):
            if i is not None and seen[d[k : k + length]] > 1:
                gone[k : k + length] = [True] * length
        spans = sum(g and not before for g, before in zip(gone, [False, *gone]))
        out.append((i, bytes(b for b, g in zip(d, gone) if not g), len(d), sum(gone), spans))
    return sorted(out, key=str)


@settings(deadline=None)
@given(st.lists(st.lists(st.text("ab\0", max_size=40).map(str.encode)), max_size=9))
def test_merge_of_front_coded_runs(runs):
    got = list(merge_runs([front_code(sorted(r)) for r in runs]))
    keys = [k for k, _, _ in got]
    assert keys == sorted(k for r in runs for k in r)
    assert [s for _, _, s in got] == [common(a, b) for a, b in zip([b"", *keys], keys)]
    assert Counter((k, r) for k, r, _ in got) == Counter((k, i) for i, r in enumerate(runs) for k in r)


@pytest.mark.parametrize("common", [0, 10_000])
def test_planted_strings(documents, odd_texts, monkeypatch, common):
    monkeypatch.setattr(suffix_dedup, "SUFFIXES", 200)
    monkeypatch.setattr(suffix_dedup, "COMMON", common)
    rng = random.Random(8)
    letters = "abcdé \n"
    make = lambda n: "".join(rng.choice(letters) for _ in range(n))
    passages = [make(rng.choice([15, 19, 20, 22, 30, 70])) for _ in range(12)]
    texts = []
    for _ in range(150):
        text = "".join(make(rng.randint(0, 30)) + rng.choice(passages)[rng.randint(0, 2) :] for _ in range(rng.randint(1, 4)))
        texts.append(text)
    texts += ["x" * 19, "x" * 20, "ab" * 30, texts[0], texts[0]] + odd_texts
    ids = rng.sample(range(1000), len(texts))
    ids[2] = None
    got = remove_copies(documents(texts, ids), length=20, anchor=5)
    assert sorted(((r[0], bytes(r[1]), *r[2:]) for r in got.collect()), key=str) == brute(list(zip(ids, texts)), 20)


def test_empty_table(documents):
    assert remove_copies(documents([])).count() == 0


def test_common_phrase_in_many_surroundings(documents):
    """A phrase of 60 bytes stands in 5000 made-up texts, some of which agree on more."""
    rng = random.Random(1)
    make = lambda n: "".join(rng.choice("abcdefghij") for _ in range(n))
    phrase = make(60)
    ends = [make(90) for _ in range(20)]
    texts = [make(150) + phrase + make(150) for _ in range(4960)]
    texts += [make(100) + e[rng.randint(0, 15) :] + phrase + f[: rng.randint(40, 90)] + make(100) for e, f in zip(ends, ends[::-1]) for _ in (0, 1)]
    got = remove_copies(documents(texts))
    assert sorted(((r[0], bytes(r[1]), *r[2:]) for r in got.collect()), key=str) == brute(list(enumerate(texts)), 200)


@given(*[st.integers(0, 160)] * 2, st.integers(40, 200), st.binary(max_size=40))
def test_matching_suffixes_share_a_group(left, more, right, rest):
    """Made-up suffixes that agree on ``left`` and ``right`` bytes, 200 in all."""
    right = max(right, 200 - left)
    a = b"r" * right, (b"l" * left)[:160]
    b = (a[0] + rest)[:200], (a[1] + b"x" * more)[:160]
    keys = [set(suffix_dedup.shares_of(7, *s, 200, 40)) for s in (a, b)]
    assert keys[0] & keys[1]
