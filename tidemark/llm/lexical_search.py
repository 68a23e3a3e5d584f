"""Ranked lexical search: the documents that match each query text best.

A match counts for more the rarer the term is, the more often the document has
it, and the shorter the document is.  All weights and scores are integers, so
ranks and ties are exact.

The documents are first cut down to the terms that any query asks for.  Then
they are searched in blocks.  For one query, the bitmaps of its terms give every
document of a block the mask of those that it has, and documents with equal
masks form a group.  A mask bounds the score: no document has a term with more
weight than the best of the block.  The groups are scored from the highest bound
down, until the bound falls below the worst score that is still in the list.
"""

from __future__ import annotations

import math
from collections import Counter

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.common import Scratch, prepare, read_table

# Documents returned for a query.
RESULTS = 50
# Percent of a term's damping that follows the length of the document.
BY_LENGTH = 50
# Bytes of query texts searched for in one pass over the documents.
QUERY_BYTES = 4 << 20
# Terms times documents of a block.
CELLS = 16 << 20
# Bytes of a text that are split into words at once.
PIECE = 4 << 20
# Parts that a query's results are ranked in before they meet.
PARTS = 64

# Upper case becomes lower, and every other ASCII sign but digits a space.
_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or chr(b).isalnum() else 32 for b in range(256))


def terms(text: bytes):
    """Yields the terms of a UTF-8 text in lists: runs of ASCII letters and
    digits and of any signs beyond ASCII, with only A-Z lower-cased."""
    text, at = text.translate(_FOLD), 0
    while at < len(text):
        end = text.find(b" ", at + PIECE)
        end = len(text) if end < 0 else end
        yield text[at:end].split()
        at = end


class Block:
    """What each asked term (row) adds to each document (column), unweighted."""

    def __init__(self, ids, lengths, found, times, mean: tuple[int, int], vocabulary: int):
        import numpy as np

        documents, words = mean
        self.ids = np.asarray(ids, "i8")
        damping = [20 * (100 - BY_LENGTH + BY_LENGTH * n * documents // words) for n in lengths]
        at = np.repeat(np.arange(len(found)), [len(f) for f in found])
        tf = np.concatenate([*times, np.empty(0, "i8")]).astype("i8")
        self.gain = np.zeros((vocabulary, len(found)), "i4")
        self.gain[np.concatenate([*found, np.empty(0, "i8")]).astype("i8"), at] = 10**9 * tf // (1000 * tf + np.asarray(damping, "i8")[at])
        self.most = self.gain.max(axis=1, initial=0).astype("i8")

    def search(self, asked, weights, best, k: int):
        """``best`` (scores, ids), with the documents of this block that belong there."""
        import numpy as np

        gain = self.gain[asked]
        bits = np.packbits(gain > 0, axis=0)
        bits = np.vstack([bits, np.zeros((-len(bits) % 8, bits.shape[1]), "u1")])
        mask = np.zeros(bits.shape[1], "i8")
        for word in np.ascontiguousarray(bits.T).view("u8").T:
            # Numbers the distinct masks, 64 terms at a time.
            mask = np.unique(mask * len(mask) + np.unique(word, return_inverse=True)[1], return_index=True, return_inverse=True)
            first, mask = mask[1], mask[2]
        bound = (weights * self.most[asked]) @ (gain[:, first] > 0)
        groups = np.argsort(-bound, kind="stable")
        members = np.argsort(mask, kind="stable")
        ends = np.cumsum(np.bincount(mask, minlength=len(first)))
        done, step = 0, 32
        while done < len(groups):
            least = best[0][-1] if len(best[0]) == k else 1
            batch = groups[done : done + step]
            batch = batch[bound[batch] >= least]
            if not len(batch):
                break
            rows = np.concatenate([members[ends[g - 1] if g else 0 : ends[g]] for g in batch])
            scores = weights @ gain[:, rows]
            rows, scores = rows[scores >= least], scores[scores >= least]
            scores, ids = np.append(best[0], scores), np.append(best[1], self.ids[rows])
            order = np.lexsort((ids, -scores))[:k]
            best = scores[order], ids[order]
            done, step = done + step, 2 * step
        return best


def _postings(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """Per document its number of terms, and which asked ones it has how often."""

    def count(batches):
        import pyarrow as pa

        for batch in batches:
            columns = [], [], []
            for text in batch.column(1).to_pylist():
                seen, n = Counter(), 0
                for words in terms(text or b""):
                    n += len(words)
                    seen.update(map(vocabulary.get, words))
                seen.pop(None, None)
                for column, value in zip(columns, (n, list(seen), list(seen.values()))):
                    column.append(value)
            kinds = pa.int64(), pa.list_(pa.int32()), pa.list_(pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, k) for c, k in zip(columns, kinds))], ["doc_id", "n", "found", "times"]
            )

    return docs.select("doc_id", F.col("text").cast("binary")).mapInArrow(
        count, "doc_id long, n long, found array<int>, times array<int>"
    )


def _rank(postings: DataFrame, queries: list, weights: list[int], mean: tuple[int, int], k: int) -> DataFrame:
    """Each query's best documents of every task: ``item, doc_id, score``."""
    size = max(64, CELLS // max(1, len(weights)))

    def search(batches):
        import numpy as np
        import pyarrow as pa

        best = [(np.empty(0, "i8"), np.empty(0, "i8"))] * len(queries)
        weight = np.asarray(weights, "i8")
        for batch in batches:
            for at in range(0, len(batch), size):
                ids, lengths, found, times = (c.to_pylist() for c in batch.slice(at, size).columns)
                block = Block(ids, lengths, found, times, mean, len(weight))
                best = [block.search(asked, weight[asked], b, k) for asked, b in zip(queries, best)]
        item = np.repeat(np.arange(len(best)), [len(b[0]) for b in best])
        scores, ids = (np.concatenate([*c, np.empty(0, "i8")]).astype("i8") for c in (zip(*best) if best else ((), ())))
        yield pa.RecordBatch.from_arrays([pa.array(item), pa.array(ids), pa.array(scores)], ["item", "doc_id", "score"])

    return postings.mapInArrow(search, "item long, doc_id long, score long")


def search_documents(items: DataFrame, docs: DataFrame, k: int = RESULTS) -> DataFrame:
    """The ``k`` best documents of every item: ``item_id, rank, doc_id, score``.

    ``items`` has ``item_id`` and ``text``, ``docs`` has ``doc_id`` and ``text``.
    An item asks for each of its terms once; items that repeat an id are one, with
    the terms of all.  Only scores above 0 count, equal ones go by rising
    ``doc_id``; rows that repeat a ``doc_id`` are documents of their own.  Rows
    without one count in the statistics but are never returned.  Null texts have
    no terms, and items without terms no rows.

    The items are dealt into groups of bounded size, each one pass over the
    documents.
    """
    spark = prepare(docs.sparkSession)
    scratch = Scratch(spark, "lexical-search")
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    items = items.select("item_id", F.col("text").cast("binary").alias("text")).where("text is not null")
    kind = items.schema["item_id"].dataType.simpleString()
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    groups = total // QUERY_BYTES + 1
    results = spark.createDataFrame([], f"item_id {kind}, doc_id long, score long")
    for g in range(groups):
        asked: dict = {}
        for row in items.where(F.pmod(F.xxhash64("item_id"), F.lit(groups)) == g).toLocalIterator():
            asked.setdefault(row["item_id"], set()).update(t for words in terms(bytes(row["text"])) for t in words)
        vocabulary = {t: i for i, t in enumerate(sorted(set().union(*asked.values())))}
        postings = scratch.keep(_postings(docs, vocabulary), f"postings-{g}")
        documents, words = postings.where("n > 0").agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()
        if not documents or not vocabulary:
            continue
        holders = dict(postings.select(F.explode("found").alias("term")).groupBy("term").count().toLocalIterator())
        weights = [math.floor(1000 * math.log((2 * documents + 2) / (2 * holders.get(i, 0) + 1))) for i in range(len(vocabulary))]
        queries = [sorted(vocabulary[t] for t in ts) for ts in asked.values() if ts]
        names = spark.createDataFrame([(i, name) for i, name in enumerate(n for n, ts in asked.items() if ts)], f"item long, item_id {kind}")
        best = _rank(postings.where("doc_id is not null and size(found) > 0"), queries, weights, (documents, words), k)
        # As many names as queries of this pass, which are bounded.
        found = scratch.keep(best.join(F.broadcast(names), "item").select("item_id", "doc_id", "score"), f"best-{g}")
        scratch.drop(f"postings-{g}")
        results = results.unionByName(found)
    order = [F.desc("score"), F.col("doc_id")]
    # Every task sends its own list: first each part of an item's lists is cut, then the rest.
    part = Window.partitionBy("item_id", F.pmod("doc_id", F.lit(PARTS))).orderBy(*order)
    few = results.withColumn("rank", F.row_number().over(part)).where(F.col("rank") <= k)
    ranked = few.withColumn("rank", F.row_number().over(Window.partitionBy("item_id").orderBy(*order)))
    return ranked.where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 documents of the ``documents`` table that match each ``benchmark`` item best."""
    docs = read_table(spark, data_dir, "documents", "doc_id", "text")
    return search_documents(read_table(spark, data_dir, "benchmark", "item_id", "text"), docs)
