"""Hard negatives: the vectors most like an anchor that have another label.

A training triple needs an anchor, a positive of the same label, and negatives
that are close to the anchor but not as close as the positive.  Similarity is
the inner product of integer vectors, so ranks and ties are exact.

The best matches come from Fagin's threshold algorithm.  The rows are dealt into
blocks, and a block sorts its rows by every component.  An anchor walks down
all of these lists at once, from the top where its own component is positive
and from the bottom where it is negative.  Rows met for the first time are
scored in full.  What the lists show at the current depth bounds the score of
every row not met yet, and once this bound is below the worst score kept in
each of the anchor's windows, nothing better can follow.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.common import Scratch, prepare, read_table

# Rows of a block.
BLOCK = 1 << 15
# Anchors that meet a block in one task.
ANCHORS = 256
# What a row met through a sorted list costs, in rows scored in their order.
LISTED = 8


class Block:
    """Integer vectors with their ids and labels, sorted by every component."""

    def __init__(self, ids, labels, vectors):
        import numpy as np

        order = np.lexsort((*vectors.T[::-1], labels, ids))
        order = order[np.append(True, np.diff(ids[order]) != 0)[: len(order)]]
        self.ids, self.labels, self.vectors = ids[order], labels[order], vectors[order]
        self.ranks = np.argsort(-self.vectors, axis=0, kind="stable")

    def best(self, anchor, windows):
        """The best rows of each window, by falling score and rising id.

        A window is (number of rows wanted, lowest score, highest score, which
        rows may count).  Returns one list of (id, score) per window.
        """
        import numpy as np

        n, used = len(self.ids), np.flatnonzero(anchor)
        weights, scores, seen = anchor[used], np.zeros(n, self.vectors.dtype), np.zeros(n, bool)
        down = weights > 0
        depth, step, bound = 0, 16, float("inf")
        while bound is not None:
            end = depth + step
            if 0 < LISTED * step * len(used) < n - np.count_nonzero(seen):
                places = np.arange(depth, end)[:, None]
                shown = np.zeros(n, bool)
                shown[self.ranks[np.where(down, places, n - 1 - places), used]] = True
                met = np.flatnonzero(shown & ~seen)
                seen |= shown
                scores[met] = self.vectors[met] @ anchor
                bound = self.vectors[self.ranks[np.where(down, end - 1, n - end), used], used] @ weights
                if any(bound >= min(high, scores.max()) and bound >= low for _, low, high, _ in windows):
                    depth, step = end, 2 * step
                    continue
            else:  # it costs less to score all rows that are left in their order
                scores, bound, seen[:] = self.vectors @ anchor, None, True
            found = []
            for k, low, high, allowed in windows:
                rows = np.flatnonzero(seen & allowed & (scores >= low) & (scores <= high))
                if len(rows) > k:
                    rows = rows[scores[rows] >= np.partition(scores[rows], -k)[-k]]
                rows = rows[np.lexsort((self.ids[rows], -scores[rows]))][:k]
                found.append(rows)
                if bound is not None and bound >= (scores[rows[-1]] if len(rows) == k else low):
                    break
            else:
                break
            depth, step = end, 2 * step
        return [[(int(self.ids[r]), int(scores[r])) for r in rows] for rows in found]


def _matrix(*columns):
    """Arrow columns of integer vectors as one matrix, short ones filled up with zeros.

    Floating point multiplies faster and is exact while every sum fits its bits.
    """
    import numpy as np
    import pyarrow.compute as pc

    lengths = np.concatenate([pc.list_value_length(c).to_numpy() for c in columns])
    values = np.concatenate([pc.list_flatten(c).to_numpy() for c in columns])
    out = np.zeros((len(lengths), lengths.max(initial=0)), "i8")
    out[np.arange(out.shape[1]) < lengths[:, None]] = values
    most = out.shape[1] * float(np.abs(out).max(initial=0)) ** 2
    return out.astype("f4" if most < 2**24 else "f8" if most < 2**53 else "i8")


def _meet(rows: DataFrame, anchors: DataFrame, windows_of, k: int, scratch: Scratch, name: str) -> DataFrame:
    """Bring every anchor together with every block of rows, and keep the best.

    ``windows_of(anchor, block)`` lists (window number, window).  Returns the
    best ``k`` rows of each window over all blocks: ``anchor_id, window, id,
    score, rank``.
    """
    import math

    blocks = max(1, math.ceil(rows.count() / BLOCK))
    groups = max(1, math.ceil(anchors.count() / ANCHORS))
    # Equal ids fall in one block, where one of them stays.
    left = rows.select(F.pmod(F.xxhash64("id"), F.lit(blocks)).alias("block"), F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("part"), "id", "label", "vector")
    right = anchors.select(
        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))).alias("block"),
        F.pmod(F.xxhash64("id", F.lit(1)), F.lit(groups)).cast("int").alias("part"),
        *anchors.columns,
    )

    def search(table, queries):
        import pyarrow as pa

        found = []
        if len(table) and len(queries):
            both = _matrix(table["vector"], queries["vector"])
            block = Block(table["id"].to_numpy(), table["label"].to_numpy(), both[: len(table)])
            for query, vector in zip(queries.drop(["vector"]).to_pylist(), both[len(table) :]):
                numbers, windows = zip(*windows_of(query, block))
                for number, best in zip(numbers, block.best(vector, windows)):
                    found += [(query["id"], number, *b) for b in best]
        columns = list(zip(*found)) or [[]] * 4
        return pa.table({n: pa.array(c, pa.int64()) for n, c in zip(("anchor_id", "window", "id", "score"), columns)})

    # The work follows the pairs, not the bytes: as many tasks as there are groups.
    left, right = (side.repartition(blocks * groups, "block", "part").groupBy("block", "part") for side in (left, right))
    best = left.cogroup(right).applyInArrow(search, "anchor_id long, window long, id long, score long")
    order = Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "id")
    return scratch.keep(best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k), name)


def mine_negatives(
    vectors: DataFrame, is_anchor, positives: int = 5, negatives: int = 3, least: int = 50, most: int = 95
) -> DataFrame:
    """The hardest negatives of every anchor and positive.

    ``vectors`` has ``id``, ``label`` and ``vector`` (integers); ``is_anchor`` is a
    condition on them.  An anchor's positives are the ``positives`` rows of its
    label with the highest scores; the negatives of such a pair are the
    ``negatives`` best rows of other labels that score between ``least`` and
    ``most`` percent of the positive.  Equal scores go by rising id.

    Returns ``anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score``; pairs without a negative have no row.  Rows without id,
    label or vector, or with a null component, take no part.  Of rows that repeat
    an id, the one with the least label and vector counts.  Short vectors count
    as filled up with zeros.
    """
    spark = prepare(vectors.sparkSession)
    scratch = Scratch(spark, "hard-negatives")
    rows = vectors.select(F.col("id").cast("long"), F.col("label").cast("long"), F.col("vector").cast("array<long>"))
    rows = rows.where("id is not null and label is not null and vector is not null and not exists(vector, x -> x is null)")
    rows = scratch.keep(rows, "rows")
    anchors = rows.where(is_anchor).groupBy("id").agg(F.min(F.struct("label", "vector")).alias("a")).select("id", "a.*")
    anchors = scratch.keep(anchors, "anchors")

    def same_label(query, block):
        low = float("-inf")
        return [(0, (positives, low, -low, (block.labels == query["label"]) & (block.ids != query["id"])))]

    close = _meet(rows, anchors, same_label, positives, scratch, "positives")
    pairs = close.groupBy("anchor_id").agg(F.collect_list(F.struct("id", "score")).alias("pairs"))

    def just_below(query, block):
        other = block.labels != query["label"]
        # Rounded inwards to whole scores: exact, where a share of a score is not.
        return [(p["id"], (negatives, -(-least * p["score"] // 100), most * p["score"] // 100, other)) for p in query["pairs"]]

    asked = scratch.keep(anchors.join(pairs.withColumnRenamed("anchor_id", "id"), "id"), "asked")
    hard = _meet(rows, asked, just_below, negatives, scratch, "negatives")
    scores = close.select("anchor_id", F.col("id").alias("window"), F.col("score").alias("positive_score"))
    return hard.join(scores, ["anchor_id", "window"]).select(
        "anchor_id",
        F.col("window").alias("positive_id"),
        "rank",
        F.col("id").alias("negative_id"),
        "positive_score",
        F.col("score").alias("negative_score"),
    )


def hard_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard negatives of every 50th vector of the ``embeddings`` table.

    Components are taken as whole 256ths.  Every seventh vector gets the next
    label, which stands for the mislabelled rows of a real set.
    """
    table = read_table(spark, data_dir, "embeddings", "vec_id", "embedding", "label")
    whole = F.transform("embedding", lambda x: F.floor(F.lit(256) * x.cast("double")))
    usable = "not exists(embedding, x -> x is null or isnan(x) or abs(x) = double('infinity'))"
    rows = table.where(usable).select(
        F.col("vec_id").alias("id"),
        F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label")).alias("label"),
        whole.alias("vector"),
    )
    return mine_negatives(rows, "id % 50 = 0")
