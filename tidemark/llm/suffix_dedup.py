"""Removal of every long string that occurs more than once, by suffix sorting.

Two equal strings of ``length`` bytes have the same anchor inside: a short gram
whose hash is least nearby.  Only suffixes that start at an anchor found more
than once can take part, so only these are sorted, each bounded to what a match
around it can reach.

The sort is a merge sort that knows common prefixes.  Tasks sort their own
suffixes and send them front-coded: how much each shares with the one before,
and the rest.  The receiving task combines the runs with a loser tree that
compares two suffixes only behind the prefix both are known to share with the
last winner.  What neighbours share in the merged order gives the longest match
to the right of each anchor; the bytes before the anchors give the left.

An anchor can be a common phrase in thousands of different texts.  Then its
suffixes are dealt out by more of what a match must have in common: two equal
strings of ``length`` bytes agree either on much that follows the anchor, or on
less of that and something before it, and so on in steps.
"""

from __future__ import annotations

import hashlib
import struct

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.common import Scratch, prepare, read_table

# Bytes of a string that may occur only once.
LENGTH = 200
# Bytes of an anchor.
ANCHOR = 40
# Distinct suffixes that a merging task receives, on average.
SUFFIXES = 20_000
# Distinct suffixes from which on an anchor is dealt out to several tasks.
COMMON = 2_000


class Parsed:
    """The bytes, anchors and blocks around them of a batch of texts."""

    def __init__(self, texts, length: int, anchor: int):
        import numpy as np

        from tidemark.llm import rolling

        self.data, self.begins = rolling.text_bytes(texts)
        runs = rolling.Runs(rolling.letters(self.data))
        n = max(0, len(self.data) - length + 1)
        ends = np.repeat(self.begins[1:], np.diff(self.begins))
        reach = length - anchor
        self.at = rolling.anchors(runs.every(anchor), np.arange(n) + length <= ends[:n], reach + 1)
        self.doc = np.searchsorted(self.begins, self.at, "right") - 1
        self.lo = np.maximum(self.at - reach, self.begins[self.doc])
        self.hi = np.minimum(self.at + length, self.begins[self.doc + 1])
        self.anchor = runs(self.at, self.at + anchor).view("i8")
        # The anchor's place in the block tells apart blocks cut by a text's end.
        self.block = rolling.joint(runs(self.lo, self.hi).view("i8"), self.at - self.lo).view("i8")


def common(a: bytes, b: bytes, known: int = 0) -> int:
    """Length of the common prefix, of which ``known`` bytes are sure."""
    end, step = min(len(a), len(b)), 16
    while known < end and a[known : known + step] == b[known : known + step]:
        known += step
    known = min(known, end)
    while known < end and a[known] == b[known]:
        known += 1
    return known


def front_code(keys: list[bytes]) -> bytes:
    """Sorted keys as (shared prefix, length of the rest, the rest)."""
    out, before = [], b""
    for key in keys:
        shared = common(before, key)
        out.append(struct.pack("<HH", shared, len(key) - shared) + key[shared:])
        before = key
    return b"".join(out)


def read_run(run: bytes):
    """Yields (key, prefix shared with the key before)."""
    at, key = 0, b""
    while at < len(run):
        shared, rest = struct.unpack_from("<HH", run, at)
        key = key[:shared] + run[at + 4 : at + 4 + rest]
        at += 4 + rest
        yield key, shared


def merge_runs(runs: list[bytes]):
    """Yields (key, run number, prefix shared with the last key yielded).

    A loser tree: each inner node keeps the loser of its match.  Every waiting
    key carries what it shares with the last winner it lost to, so the key with
    more in common is the smaller one, and only ties look at further bytes.
    """
    size = 1 << max(0, len(runs) - 1).bit_length()
    readers = [read_run(r) for r in runs]
    heads = [next(r, None) for r in readers] + [None] * (size - len(runs))
    keys = [h and h[0] for h in heads]
    shares = [0] * size

    def loses(a: int, b: int) -> bool:
        """Whether a is behind b; the loser's share is then with the winner."""
        if keys[a] is None or keys[b] is None:
            return keys[a] is None
        if shares[a] != shares[b]:
            return shares[a] < shares[b]
        both = common(keys[a], keys[b], shares[a])
        behind = keys[a][both:] > keys[b][both:]
        shares[a if behind else b] = both
        return behind

    losers, winners = [0] * size, [0] * size + list(range(size))
    for node in range(size - 1, 0, -1):
        a, b = winners[2 * node], winners[2 * node + 1]
        winners[node], losers[node] = (b, a) if loses(a, b) else (a, b)
    top = winners[1]
    while keys[top] is not None:
        yield keys[top], top, shares[top]
        head = next(readers[top], None)
        keys[top], shares[top] = head or (None, 0)
        node = (size + top) // 2
        while node:
            if loses(top, losers[node]):
                top, losers[node] = losers[node], top
            node //= 2


def _reach(own, order, shares, other, most_other, length: int) -> list[int]:
    """For each string of ``own``, the longest match with one whose ``other``
    side brings the whole match to ``length``; 0 if there is none.

    ``order`` sorts ``own``, and ``shares`` tells what each has in common with
    the one before.  So partners are met by falling match length: the first
    that is good enough decides, and the walk ends where none can be.
    """
    out = [0] * len(own)
    for place, i in enumerate(order):
        up, down, best = place, place + 1, 0
        above = shares[up] if up else -1
        below = shares[down] if down < len(order) else -1
        while (share := min(max(above, below), len(own[i]))) > best and share + most_other[i] >= length:
            if above >= below:
                up -= 1
                j, above = order[up], min(above, shares[up]) if up else -1
            else:
                j, down = order[down], down + 1
                below = min(below, shares[down]) if down < len(order) else -1
            matched = min(share, len(own[j]))
            if matched > best and matched + common(other[i], other[j]) >= length:
                best = matched
        out[i] = best
    return out


def reaches(members: list[tuple[bytes, bytes, int]], shares: list[int], length: int) -> list[tuple[int, int]]:
    """How far each suffix of one anchor is matched to the left and right.

    ``members`` are (right side, reversed left side, copies) in sorted order,
    ``shares`` what each key shares with the one before.  Only matches of at
    least ``length`` bytes in all count; (0, 0) is none.
    """
    right, left, copies = zip(*members)
    by_left = sorted(range(len(left)), key=left.__getitem__)
    left_shares = [0, *(common(left[i], left[j]) for i, j in zip(by_left, by_left[1:]))]
    most_left, most_right = [0] * len(left), [min(max(x), len(r)) for x, r in zip(zip(shares, [*shares[1:], 0]), right)]
    most_right[0] = min(shares[1], len(right[0])) if len(right) > 1 else 0
    for k, i in enumerate(by_left):
        most_left[i] = max(left_shares[k], left_shares[k + 1] if k + 1 < len(left) else 0)
    after = _reach(right, range(len(right)), shares, left, most_left, length)
    before = _reach(left, by_left, left_shares, right, most_right, length)
    return [(len(x), len(r)) if n > 1 else (b, a) for x, r, n, b, a in zip(left, right, copies, before, after)]


def shares_of(anchor: int, right: bytes, left: bytes, length: int, step: int) -> list[int]:
    """Group keys for a suffix of a common anchor.

    Any two suffixes whose matches to the left and right come to ``length`` bytes
    have a key in common: one for each multiple of ``step`` that the left match can
    reach, with the least that is then missing on the right.
    """
    keys = []
    for before in range(0, len(left) + 1, step):
        after = max(0, length - before - step + 1)
        if after <= len(right):
            name = struct.pack("<qH", anchor, before) + left[:before] + right[:after]
            keys.append(int.from_bytes(hashlib.blake2b(name, digest_size=8).digest(), "little", signed=True))
    return keys


def remove_copies(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = LENGTH, anchor: int = ANCHOR
) -> DataFrame:
    """Remove each byte covered by ``length`` bytes that also start elsewhere,
    in any document, the same one included; overlapping copies count.

    Matches never cross documents and are judged on the input.  Returns one row
    per input row: ``doc_id``, ``left`` (the remaining bytes, joined),
    ``n_bytes``, ``n_removed``, ``n_spans`` (removed runs).  A null text is
    empty.  A row without an id is left whole and judges no other; of rows that
    repeat an id, each is a document of its own.
    """
    spark = prepare(docs.sparkSession)
    scratch = Scratch(spark, "suffix-dedup", lean=True)
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    whole = texts.where("doc_id is not null")

    def blocks(batches):
        import numpy as np
        import pyarrow as pa

        from tidemark.llm.rolling import joint

        for batch in batches:
            p = Parsed(batch.column(1), length, anchor)
            _, rows, n = np.unique(joint(p.anchor, p.block, p.doc), return_index=True, return_counts=True)
            columns = (p.anchor[rows], p.block[rows], batch.column(0).to_numpy()[p.doc[rows]], n)
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["anchor", "block", "doc_id", "n"])

    found = scratch.keep(whole.mapInArrow(blocks, "anchor long, block long, doc_id long, n long"), "blocks")
    index = found.groupBy("anchor", "block").agg(F.sum("n").alias("n"), F.min("doc_id").alias("doc_id"))
    index = scratch.keep(index, "index")
    shared = index.groupBy("anchor").agg(F.sum("n").alias("total"), (F.count(F.lit(1)) > COMMON).cast("long").alias("common"))
    shared = shared.where("total > 1").drop("total")
    # One document sends each distinct suffix, with the number of its copies.
    sent = scratch.keep(index.join(shared, "anchor"), "sent")
    scratch.drop("index")
    parts = max(1, -(-sent.count() // SUFFIXES))
    senders = sent.groupBy("doc_id").agg(F.flatten(F.collect_list(F.array("anchor", "block", "n", "common"))).alias("sends"))

    def sort_runs(batches):
        import pyarrow as pa

        def runs():
            for part, entries in held.items():
                entries.sort()
                yield part, front_code([k for k, _ in entries]), b"".join(v for _, v in entries)

        def packed():
            columns = list(zip(*runs())) or [[]] * 3
            kinds = (pa.int64(), pa.binary(), pa.binary())
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["part", "run", "about"])

        held, size = {}, 0
        for batch in batches:
            p = Parsed(batch.column(1), length, anchor)
            data = p.data.tobytes()
            wanted = {}
            for doc, sends in enumerate(batch.column(2)):
                flat = sends.values.to_pylist()
                wanted.update({(doc, a, b): more for a, b, *more in zip(*(flat[k::4] for k in range(4)))})
            rows = zip(*(c.tolist() for c in (p.doc, p.anchor, p.block, p.at, p.lo, p.hi)))
            for doc, a, b, at, lo, hi in rows:
                copies, split = wanted.pop((doc, a, b), (0, 0))
                if copies:
                    right, left = data[at:hi], data[lo:at][::-1]
                    about = struct.pack("<qqqHH", a, b, copies, len(right), len(left))
                    for group in shares_of(a, right, left, length, anchor) if split else [a]:
                        held.setdefault(group % parts, []).append((struct.pack(">q", group) + right + left, about))
                        size += len(right) + len(left) + len(about)
            if size > 64 << 20:
                yield packed()
                held, size = {}, 0
        yield packed()

    def match(key, table):
        import pyarrow as pa

        about = [struct.iter_unpack("<qqqHH", a) for a in table["about"].to_pylist()]
        out, members, names, shares, before = [], [], [], [], None

        def close():
            if not members:
                return
            for name, (left, right) in zip(names, reaches(members, shares, length)):
                if left + right:
                    out.append((*name, left, right))

        for suffix, run, share in merge_runs(table["run"].to_pylist()):
            a, block, copies, right, left = next(about[run])
            if suffix[:8] != before:
                close()
                members, names, shares, before = [], [], [], suffix[:8]
            members.append((suffix[8 : 8 + right], suffix[8 + right :], copies))
            names.append((a, block))
            shares.append(share - 8)
        close()
        columns = list(zip(*out)) or [[]] * 4
        return pa.table({n: pa.array(c, pa.int64()) for n, c in zip(("anchor", "block", "before", "after"), columns)})

    runs = whole.join(senders, "doc_id").mapInArrow(sort_runs, "part long, run binary, about binary")
    matches = scratch.keep(
        runs.groupBy("part").applyInArrow(match, "anchor long, block long, before long, after long"), "matches"
    )
    scratch.drop("sent")
    # A suffix of a common anchor has a match to each side from every group it is in.
    matches = matches.groupBy("anchor", "block").agg(F.max("before").alias("before"), F.max("after").alias("after"))
    covered = (
        found.join(matches, ["anchor", "block"])
        .groupBy("doc_id")
        .agg(F.flatten(F.collect_list(F.array("anchor", "block", "before", "after"))).alias("covered"))
    )

    def cut(batches):
        import numpy as np
        import pyarrow as pa

        from tidemark.llm.rolling import joint

        for batch in batches:
            p = Parsed(batch.column(1), length, anchor)
            lists = [x.values.to_numpy() if x.is_valid else np.empty(0, "i8") for x in batch.column(2)]
            known = np.concatenate([np.empty(0, "i8"), *lists]).reshape(-1, 4)
            owner = np.repeat(np.arange(len(lists)), [len(x) // 4 for x in lists])
            names, rows = np.unique(joint(owner, known[:, 0], known[:, 1]), return_index=True)
            own = joint(p.doc, p.anchor, p.block)
            place = np.minimum(np.searchsorted(names, own), max(0, len(names) - 1))
            hit = np.flatnonzero(names[place] == own) if len(names) else np.empty(0, "i8")
            reach = known[rows[place[hit]]] if len(names) else np.empty((0, 4), "i8")
            n = len(p.data)
            depth = np.bincount(p.at[hit] - reach[:, 2], minlength=n + 1) - np.bincount(p.at[hit] + reach[:, 3], minlength=n + 1)
            gone = np.cumsum(depth[:n]) > 0
            out = []
            for lo, hi in zip(p.begins[:-1], p.begins[1:]):
                own = gone[lo:hi]
                spans = int(own[:1].sum()) + int((own[1:] & ~own[:-1]).sum())
                out.append((p.data[lo:hi][~own].tobytes(), hi - lo, int(own.sum()), spans))
            columns = list(zip(*out)) or [[]] * 4
            kinds = (pa.binary(), *[pa.int64()] * 3)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, k) for c, k in zip(columns, kinds))],
                ["doc_id", "left", "n_bytes", "n_removed", "n_spans"],
            )

    return (
        texts.join(covered, "doc_id", "left")
        .select("doc_id", "text", "covered")
        .mapInArrow(cut, "doc_id long, left binary, n_bytes long, n_removed long, n_spans long")
    )


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``documents`` table without repeated strings, as digests."""
    docs = read_table(spark, data_dir, "documents", "doc_id", "text")
    return remove_copies(docs).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("left", 256).alias("kept_sha256")
    )
