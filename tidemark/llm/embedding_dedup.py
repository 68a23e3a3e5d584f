"""Near-duplicate embeddings by dual traversal of cover trees.

Vectors of one label are dealt into blocks of bounded size, and each pair of
blocks is one small task.  A block's vectors form a cover tree: nested levels
of centres whose radii halve.  Two trees are descended together; a pair of
nodes is left as soon as its centres are further apart than both covering radii
and the threshold allow.  What remains are exactly the pairs above it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.common import Scratch, prepare, read_table
from tidemark.llm.components import connected

# Least cosine of a link.
COSINE = 0.98
# Vectors of a block, on average.
BLOCK = 1500


class CoverTree:
    """Nested levels of centres over unit vectors.

    ``levels`` holds, from coarse to fine, the centres (row numbers), each
    one's parent in the level above, and how far its farthest vector is.  The
    last level is the vectors themselves.
    """

    def __init__(self, vectors, finest: float):
        import numpy as np

        self.vectors = vectors
        n = len(vectors)
        apart = np.sqrt(np.maximum(0, 2 - 2 * vectors @ vectors.T))
        owner, reach, self.levels = np.zeros(n, "i8"), 1.0, []
        while True:
            last = reach < finest
            centres, parents, inside = [], [], np.full(n, -1)
            for row in range(n):
                if inside[row] < 0:
                    near = [row] if last else (inside < 0) & (owner == owner[row]) & (apart[row] <= reach)
                    inside[near] = len(centres)
                    centres.append(row)
                    parents.append(owner[row])
            radius = np.zeros(len(centres))
            np.maximum.at(radius, inside, apart[np.array(centres, "i8")[inside], np.arange(n)])
            self.levels.append((np.array(centres, "i8"), np.array(parents, "i8"), radius))
            if last:
                break
            owner, reach = inside, reach / 2

    def children(self, level: int):
        """Order and bounds of the nodes below each node of ``level``."""
        import numpy as np

        parents = self.levels[level + 1][1]
        order = np.argsort(parents, kind="stable")
        return order, np.searchsorted(parents[order], np.arange(len(self.levels[level][0]) + 1))


def close_pairs(one: CoverTree, two: CoverTree, cosine: float):
    """All (row of one, row of two) with at least this cosine."""
    import numpy as np

    limit = np.sqrt(2 - 2 * cosine) + 1e-6  # rounding; the last level is exact
    (a, _, radius_a), (b, _, radius_b) = one.levels[0], two.levels[0]
    gap = np.sqrt(np.maximum(0, 2 - 2 * one.vectors[a] @ two.vectors[b].T))
    left, right = np.nonzero(gap <= radius_a[:, None] + radius_b[None] + limit)
    for level in range(len(one.levels) - 1):
        (order_a, at_a), (order_b, at_b) = one.children(level), two.children(level)
        found = []
        for part in range(0, len(left), 2000):
            x, y = left[part : part + 2000], right[part : part + 2000]
            wide = at_b[y + 1] - at_b[y]
            each = (at_a[x + 1] - at_a[x]) * wide
            pair = np.repeat(np.arange(len(x)), each)
            k = np.arange(len(pair)) - np.repeat(np.cumsum(each) - each, each)
            i, j = order_a[at_a[x[pair]] + k // wide[pair]], order_b[at_b[y[pair]] + k % wide[pair]]
            (a, _, radius_a), (b, _, radius_b) = one.levels[level + 1], two.levels[level + 1]
            for cut in range(0, len(i), 50_000):
                p, q = i[cut : cut + 50_000], j[cut : cut + 50_000]
                dot = np.einsum("ij,ij->i", one.vectors[a[p]], two.vectors[b[q]])
                if level == len(one.levels) - 2:
                    keep = dot >= cosine
                else:
                    keep = np.sqrt(np.maximum(0, 2 - 2 * dot)) <= radius_a[p] + radius_b[q] + limit
                found.append((p[keep], q[keep]))
        left, right = (np.concatenate([np.empty(0, "i8"), *(f[k] for f in found)]) for k in (0, 1))
    return one.levels[-1][0][left], two.levels[-1][0][right]


def _usable(batches):
    """Unit vectors in double precision, of those that can link at all."""
    import numpy as np
    import pyarrow as pa

    for batch in batches:
        rows = []
        for vec_id, label, values in zip(*(c.to_pylist() for c in batch.columns)):
            if vec_id is None or label is None or not values or None in values:
                continue
            vector = np.array(values, "f8")
            if np.isfinite(vector).all() and (largest := np.abs(vector).max()) > 0:
                vector /= largest
                rows.append((vec_id, str(label), (vector / np.sqrt(vector @ vector)).tobytes()))
        columns = list(zip(*rows)) or [[]] * 3
        kinds = (pa.int64(), pa.string(), pa.binary())
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["vec_id", "label", "unit"])


def near_vectors(
    table: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
    cosine: float = COSINE,
    block: int = BLOCK,
) -> DataFrame:
    """Link vectors of equal label whose cosine is at least ``cosine``.

    Returns one row per input row: ``vec_id``, ``n_links`` (other vectors
    linked directly), ``component_id`` (the least id reachable) and ``kept``.
    Vectors that are null, empty, zero or hold a null or non-finite component,
    and rows without label or id, link with nothing; so do vectors of different
    lengths.  Equal vectors are compared once and counted each.  Ids are taken
    to be unique; rows that repeat one are links of each other.
    """
    spark = prepare(table.sparkSession)
    scratch = Scratch(spark, "embedding-dedup")
    ids = table.select(F.col(id_col).cast("long").alias("vec_id"))
    units = scratch.keep(
        table.select(F.col(id_col).cast("long"), F.col(label_col).cast("string"), vector_col).mapInArrow(
            _usable, "vec_id long, label string, unit binary"
        ),
        "units",
    )
    alike = ["label", "unit"]
    distinct = units.groupBy(*alike).agg(F.min("vec_id").alias("first"), F.count(F.lit(1)).alias("copies"))
    distinct = scratch.keep(distinct, "distinct")
    sizes = distinct.groupBy("label", F.length("unit").alias("bytes")).agg(
        F.ceil(F.count(F.lit(1)) / block).alias("blocks")
    )
    dealt = (
        distinct.withColumn("bytes", F.length("unit"))
        .join(sizes, ["label", "bytes"])
        .withColumn("own", F.pmod(F.xxhash64("first"), "blocks"))
    )
    # Every pair of blocks of a label is a task; a vector goes to those of its block.
    tasks = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "label", "bytes", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"),
        "own", "first", "copies", "unit",
    )
    finest = (2 - 2 * cosine) ** 0.5 / 2

    def compare(key, rows):
        import numpy as np
        import pandas as pd

        sides = [rows[rows["own"] == own] for own in sorted({key[2], key[3]})]
        trees = [CoverTree(np.stack([np.frombuffer(u) for u in s["unit"]]), finest) for s in sides if len(s)]
        if len(trees) < len(sides):
            return pd.DataFrame({"first": [], "n_links": [], "low": []})
        one, two = sides[0].reset_index(drop=True), sides[-1].reset_index(drop=True)
        a, b = close_pairs(trees[0], trees[-1], cosine)
        x, y = one["first"].to_numpy()[a], two["first"].to_numpy()[b]
        more = two["copies"].to_numpy()[b]
        if len(sides) == 2:
            x, y, more = np.r_[x, y], np.r_[y, x], np.r_[more, one["copies"].to_numpy()[a]]
        x, y, more = x[x != y], y[x != y], more[x != y]
        names, at = np.unique(np.r_[x, y], return_inverse=True)
        left, right, low = at[: len(x)], at[len(x) :], np.arange(len(names))
        while len(x):  # the least vector reachable within the task
            before = low.copy()
            np.minimum.at(low, left, low[right])
            low = low[low]
            if (low == before).all():
                break
        n = np.bincount(left, weights=more, minlength=len(names)).astype("i8")
        return pd.DataFrame({"first": names, "n_links": n, "low": names[low]})

    found = scratch.keep(
        tasks.groupBy("label", "bytes", "i", "j").applyInPandas(compare, "first long, n_links long, low long"), "found"
    )
    groups = connected(found.select("first", "low"), scratch, "groups").toDF("first", "component")
    links = found.groupBy("first").agg(F.sum("n_links").alias("n_links"))
    verdicts = distinct.join(links, "first", "left").join(groups, "first", "left")
    verdicts = scratch.keep(verdicts.select(*alike, "first", "copies", "n_links", "component"), "verdicts")
    judged = units.join(verdicts, alike).select(
        "vec_id",
        (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "first").alias("component_id"),
    ).dropDuplicates(["vec_id"])
    return ids.join(judged, "vec_id", "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
        F.coalesce(F.coalesce("component_id", "vec_id") == F.col("vec_id"), F.lit(False)).alias("kept"),
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near duplicates among all vectors of the ``embeddings`` table."""
    return near_vectors(read_table(spark, data_dir, "embeddings", "vec_id", "embedding", "label"))
