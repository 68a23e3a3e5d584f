"""Removal of passages that an earlier document holds, by anchor fingerprints.

Documents are compared with blocks taken from the whole corpus.  A
block is the passage around an anchor: a short run of words whose hash is least
nearby, so equal passages have their anchors at the same places.  The index
knows, for each anchor, its blocks and the first document of each block.

A document's block that an earlier document holds is repeated whole, and
neighbouring ones join to one passage.  A passage can end inside a block: the
anchor is known, the block around it is not.  Only there are the
single windows looked up, so that spans are exact to the word.  Texts are never
compared pairwise, and no step sees all documents that share a passage at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.common import Scratch, prepare, read_table

# Words of a passage that counts as repeated.
WINDOW = 50
# Words of an anchor.
ANCHOR = 10


class Parsed:
    """The words, anchors and blocks of a batch of texts."""

    def __init__(self, texts, window: int, anchor: int):
        import numpy as np

        from tidemark.llm import rolling

        self.window = window
        words, self.start, self.end, self.begins = rolling.words(texts)
        self.runs = rolling.Runs(words)
        grams = self.runs.every(anchor)
        ends = np.repeat(self.begins[1:], np.diff(self.begins))
        n = max(0, len(words) - window + 1)
        self.allowed = np.arange(n) + window <= ends[:n]
        reach = window - anchor
        at = rolling.anchors(grams, self.allowed, reach + 1)
        self.doc = np.searchsorted(self.begins, at, "right") - 1
        self.lo = np.maximum(at - reach, self.begins[self.doc])
        self.hi = np.minimum(at + window, self.begins[self.doc + 1])
        self.anchor = grams[at].view("i8")
        self.block = self.runs(self.lo, self.hi).view("i8")

    def windows(self, chosen):
        """(anchor, window hash, text, start) of the windows in chosen blocks."""
        import numpy as np

        each = self.hi[chosen] - self.lo[chosen] - self.window + 1
        row = np.repeat(chosen, each)
        start = np.arange(len(row)) - np.repeat(np.cumsum(each) - each, each) + self.lo[row]
        return self.anchor[row], self.runs(start, start + self.window).view("i8"), self.doc[row], start


def _listed(doc, rows, lists):
    """Which of (doc, a, b) rows are in the documents' lists of [a, b] pairs."""
    import numpy as np

    from tidemark.llm.rolling import joint

    parts = [x if x is not None else np.empty(0, "i8") for x in lists]
    known = np.concatenate([np.empty(0, "i8"), *parts])
    owner = np.repeat(np.arange(len(parts)), [len(p) // 2 for p in parts])
    return np.isin(joint(doc, *rows), joint(owner, known[::2], known[1::2]))


def _distinct(names, *columns):
    """The distinct rows of integer columns as an Arrow batch."""
    import numpy as np
    import pyarrow as pa

    from tidemark.llm.rolling import joint

    rows = np.unique(joint(*columns), return_index=True)[1]
    return pa.RecordBatch.from_arrays([pa.array(c[rows]) for c in columns], names)


def _pairs(column):
    """An Arrow list column of flat [a, b, a, b, ...] values as arrays."""
    return [x.values.to_numpy() if x.is_valid else None for x in column]


def remove_repeats(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    window: int = WINDOW,
    anchor: int = ANCHOR,
    layout: bool = False,
) -> DataFrame:
    """Remove each word covered by ``window`` words that also stand in a
    document with a smaller id.

    Words are what ASCII white space separates, taken unchanged.  Windows are
    judged on the input, not on what is left.  Returns one row per input row:
    ``doc_id``, ``text`` (kept words joined by single spaces; with ``layout``,
    kept passages with their own white space), ``n_words``, ``n_removed`` and
    ``spans`` (removed runs of words, as [first, end]).
    Null and empty texts have no words.  A row without an id is not judged and
    judges no other.  Rows repeated with the same id are one document.
    """
    import numpy as np
    import pyarrow as pa

    spark = prepare(docs.sparkSession)
    scratch = Scratch(spark, "substring-dedup")
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    whole = texts.where("doc_id is not null")

    def blocks(batches):
        for batch in batches:
            parsed = Parsed(batch.column(1), window, anchor)
            ids = batch.column(0).to_numpy()[parsed.doc]
            yield _distinct(["anchor", "block", "doc_id"], parsed.anchor, parsed.block, ids)

    found = scratch.keep(whole.mapInArrow(blocks, "anchor long, block long, doc_id long"), "blocks")
    index = scratch.keep(
        found.groupBy("anchor", "block").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")), "index"
    )
    copied = (
        found.join(index.where("first < last"), ["anchor", "block"])
        .where("doc_id > first")
        .select("doc_id", F.array("anchor", "block").alias("pair"))
        .groupBy("doc_id")
        .agg(F.flatten(F.collect_list("pair")).alias("copied"))
    )

    # Passage borders: an anchor with several blocks, in more than one document.
    # The first document of each block stands for the others.
    borders = index.groupBy("anchor").agg(F.min("first").alias("a"), F.max("first").alias("z")).where("a < z")
    borders = (
        index.join(borders, "anchor")
        .select(F.col("first").alias("doc_id"), F.array("anchor", "block").alias("pair"))
        .groupBy("doc_id")
        .agg(F.flatten(F.collect_list("pair")).alias("checked"))
    )

    def windows(batches):
        for batch in batches:
            parsed = Parsed(batch.column(1), window, anchor)
            chosen = np.flatnonzero(_listed(parsed.doc, (parsed.anchor, parsed.block), _pairs(batch.column(2))))
            anchors, hashes, doc, _ = parsed.windows(chosen)
            ids = batch.column(0).to_numpy()[doc]
            yield _distinct(["anchor", "hash", "doc_id"], anchors, hashes, ids)

    looked_up = scratch.keep(
        whole.join(borders, "doc_id").mapInArrow(windows, "anchor long, hash long, doc_id long"), "windows"
    )
    earlier = (
        looked_up.groupBy("anchor", "hash")
        .agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
        .where("first < last")
    )
    matched = (
        looked_up.join(earlier, ["anchor", "hash"])
        .where("doc_id > first")
        .select("doc_id", F.array("anchor", "hash").alias("pair"))
        .groupBy("doc_id")
        .agg(F.flatten(F.collect_list("pair")).alias("matched"))
    )
    repeats = scratch.keep(copied.join(matched, "doc_id", "full"), "repeats")
    scratch.drop("blocks", "index", "windows")

    def cut(batches):
        from tidemark.llm.rolling import text_bytes

        for batch in batches:
            parsed = Parsed(batch.column(1), window, anchor)
            copies, matches = _pairs(batch.column(2)), _pairs(batch.column(3))
            whole = _listed(parsed.doc, (parsed.anchor, parsed.block), copies)
            near = np.array([m is not None for m in matches], bool)
            anchors, hashes, doc, start = parsed.windows(np.flatnonzero(near[parsed.doc] & ~whole))
            start = start[_listed(doc, (anchors, hashes), matches)]
            n = len(parsed.start)
            depth = np.zeros(n + 1, "i8")
            for at, sign in ((parsed.lo[whole], 1), (parsed.hi[whole], -1), (start, 1), (start + window, -1)):
                depth += sign * np.bincount(at, minlength=n + 1)
            gone = np.cumsum(depth[:n]) > 0
            data, _ = text_bytes(batch.column(1))
            data, out = data.tobytes(), []
            for lo, hi in zip(parsed.begins[:-1], parsed.begins[1:]):
                edges = np.flatnonzero(np.diff(np.concatenate([[False], gone[lo:hi], [False]])))
                n_gone = int((edges[1::2] - edges[::2]).sum())
                if layout:
                    borders = np.concatenate([[0], edges, [hi - lo]]).reshape(-1, 2) + lo
                    borders = borders[borders[:, 0] < borders[:, 1]]
                    first, last = parsed.start[borders[:, 0]], parsed.end[borders[:, 1] - 1]
                else:
                    left = np.flatnonzero(~gone[lo:hi]) + lo
                    first, last = parsed.start[left], parsed.end[left]
                kept = b" ".join([data[a:b] for a, b in zip(first.tolist(), last.tolist())])
                out.append((kept.decode(), hi - lo, n_gone, edges.reshape(-1, 2).tolist()))
            columns = list(zip(*out)) or [[]] * 4
            kinds = (pa.string(), pa.int64(), pa.int64(), pa.list_(pa.list_(pa.int32())))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, k) for c, k in zip(columns, kinds))],
                ["doc_id", "text", "n_words", "n_removed", "spans"],
            )

    return (
        texts.join(repeats, "doc_id", "left")
        .select("doc_id", "text", "copied", "matched")
        .mapInArrow(cut, "doc_id long, text string, n_words long, n_removed long, spans array<array<int>>")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``documents`` table without passages of earlier documents, as digests."""
    docs = read_table(spark, data_dir, "documents", "doc_id", "text")
    return remove_repeats(docs).select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
