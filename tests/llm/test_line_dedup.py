from collections import defaultdict

from tidemark.llm.common import Scratch
from tidemark.llm.line_dedup import LineRuns, deduplicate_lines

FOLD = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def brute(batches, min_chars=20, min_docs=3):
    """Judge each batch against all rows up to and including it."""
    holders, out = defaultdict(list), []
    for rows in batches:
        split = [(i, (t or "").split("\n")) for i, t in rows]
        key = lambda x: x.strip(" \t\n\v\f\r").translate(FOLD)
        for i, lines in split:
            for k in {key(x) for x in lines}:
                holders[k].append(i)
        for i, lines in split:
            left = [
                x for x in lines
                if i is None or len(key(x)) < min_chars or len(holders[key(x)]) < min_docs
                or i == max(h for h in holders[key(x)] if h is not None)
            ]
            out.append((i, "\n".join(left), len(lines), len(lines) - len(left)))
    return sorted(out, key=str)


LONG = "This line is boilerplate."
TEXTS = [
    f"{LONG}\nown words of this text\n  {LONG.upper()}\t",
    f"{LONG}\r\nshort\nshort",
    f"x\n{LONG}\n{LONG}",
    "É" * 20 + "\n" + "ß" * 19,
    "É" * 20 + "\n" + "ß" * 19,
    "É" * 20 + "\n" + "ß" * 19 + "\n",
    "twice only, twice only",
    "twice only, twice only",
]


def runs(spark, **kw):
    return LineRuns(spark, Scratch(spark, "t").root, **kw)


def test_repeated_and_odd_lines(spark, documents, odd_texts):
    rows = list(enumerate(TEXTS + odd_texts)) + [(None, LONG)]
    ids, texts = zip(*rows)
    got = deduplicate_lines(documents(texts, ids), runs(spark))
    assert sorted(map(tuple, got.collect()), key=str) == brute([rows])


def test_batches_and_compaction(spark, documents):
    index = runs(spark, fan_in=2)
    batches = [[(10 * b + i, t) for i, t in enumerate(TEXTS[b:] + [f"line of batch number {b}"])] for b in range(5)]
    got = []
    for rows in batches:
        index = LineRuns(spark, index.root, fan_in=2)
        ids, texts = zip(*rows)
        got += map(tuple, deduplicate_lines(documents(texts, ids), index).collect())
    assert sorted(got, key=str) == brute(batches)
    assert sorted(level for level, _ in index.runs) == [0, 2]


def test_empty_table(spark, documents):
    assert deduplicate_lines(documents([]), runs(spark)).collect() == []
