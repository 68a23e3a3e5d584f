"""Near-duplicate documents by an inverted join of MinHash signatures.

Documents with equal shingle sets form a class, and one of them stands for it.
Each is posted under its signature's (coordinate, value) pairs.  Two documents
as similar as asked share at least ``MATCHES`` of ``COORDINATES`` pairs, so at
least one of the ``COORDINATES - MATCHES + 1`` rarest pairs of either: only this
prefix is posted, which skips the pairs that many documents share.  Collisions
are then counted on whole signatures, and links confirmed on whole sets.

Long posting lists come from large groups of near copies.  Their members meet
a few leaders first.  What this leaves apart is joined once more by the rarest
shingles, so no link between groups is lost, while pairs inside a group are
skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.common import Scratch, prepare, read_table
from tidemark.llm.components import connected

# Least similarity of a link, in percent.
PERCENT = 80
# Words of a shingle.
SHINGLE = 5
# Signature length, and collisions that a candidate needs.  A pair at 80 %
# collides 51 times on average, and fewer than 36 times in about 1 of 10**6.
COORDINATES, MATCHES = 64, 36
# Lists up to this length are compared in full at once.
SHORT = 32
# Leaders of a longer list.
LEADERS = 2


def shingles(texts, size: int):
    """The distinct shingles of each text, as (text number, 64-bit hash) sorted
    by both.  A text with fewer words than ``size`` has one shingle."""
    import numpy as np

    from tidemark.llm import rolling

    words, _, _, begins = rolling.words(texts, fold=True)
    n = np.diff(begins)
    each = np.where(n >= size, n - size + 1, np.minimum(n, 1))
    doc = np.repeat(np.arange(len(n)), each)
    lo = np.arange(len(doc)) - np.repeat(np.cumsum(each) - each, each) + begins[doc]
    hashes = rolling.Runs(words)(lo, np.minimum(lo + size, begins[doc + 1]))
    order = np.lexsort((hashes, doc))
    doc, hashes = doc[order], hashes[order]
    new = np.ones(len(doc), bool)
    new[1:] = (doc[1:] != doc[:-1]) | (hashes[1:] != hashes[:-1])
    return doc[new], hashes[new]


def _sketch(size: int):
    def run(batches):
        import numpy as np
        import pyarrow as pa

        from tidemark.llm.rolling import mix

        seeds = np.random.default_rng(11).integers(1, 1 << 63, COORDINATES, dtype="u8")
        for batch in batches:
            doc, hashes = shingles(batch.column(1), size)
            n = np.bincount(doc, minlength=batch.num_rows)
            begins = np.flatnonzero(np.diff(doc, prepend=-1))
            least = np.zeros((batch.num_rows, COORDINATES), "i4")
            keys = np.zeros((2, batch.num_rows), "i8")
            if len(doc):
                for k, seed in enumerate(seeds):
                    lows = np.minimum.reduceat(mix(hashes ^ seed), begins)
                    least[n > 0, k] = (lows >> np.uint64(32)).astype("u4").view("i4")
                for key, seed in zip(keys, seeds):
                    key[n > 0] = np.add.reduceat(mix(hashes + seed), begins).view("i8")
            signature = pa.FixedSizeListArray.from_arrays(pa.array(least.ravel()), COORDINATES)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(n), pa.array(keys[0]), pa.array(keys[1]), signature.cast(pa.list_(pa.int32()))],
                ["doc_id", "n_shingles", "key_a", "key_b", "signature"],
            )

    return run


def _list(size: int):
    def run(batches):
        import numpy as np
        import pyarrow as pa

        for batch in batches:
            doc, hashes = shingles(batch.column(2), size)
            n = np.bincount(doc, minlength=batch.num_rows)
            ids, groups = (batch.column(k).to_numpy()[doc] for k in (0, 1))
            columns = (ids, groups, n[doc], hashes.view("i8"))
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["doc_id", "g", "n", "shingle"])

    return run


def _confirm(size: int, percent: int):
    def run(batches):
        import numpy as np
        import pyarrow as pa

        from tidemark.llm.rolling import joint

        for batch in batches:
            (doc, left), (other, right) = (shingles(batch.column(k), size) for k in (2, 3))
            common = np.bincount(doc[np.isin(joint(doc, left), joint(other, right))], minlength=batch.num_rows)
            union = np.bincount(doc, minlength=batch.num_rows) + np.bincount(other, minlength=batch.num_rows) - common
            links = pa.array(100 * common >= percent * union)
            yield pa.RecordBatch.from_arrays([batch.column(0).filter(links), batch.column(1).filter(links)], ["a", "b"])

    return run


def near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle: int = SHINGLE,
    percent: int = PERCENT,
) -> DataFrame:
    """Group documents linked by the Jaccard similarity of their shingle sets.

    Texts are lower-cased in A-Z and cut at ASCII white space; a shorter text
    is one shingle.  ``percent`` of 80 or more is what the signature's settings
    are made for.  Returns one row per input row: ``doc_id``, ``n_shingles``,
    ``component_id`` (the least id reachable over links) and ``kept``.  A text
    without words, or null, is linked with nothing.  A row without an id is
    never kept and stands alone.  Rows repeated with one id are one document.
    """
    spark = prepare(docs.sparkSession)
    scratch = Scratch(spark, "near-dedup")
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    sketches = scratch.keep(
        texts.mapInArrow(
            _sketch(shingle), "doc_id long, n_shingles long, key_a long, key_b long, signature array<int>"
        ),
        "sketches",
    )
    sets = sketches.where("doc_id is not null and n_shingles > 0")
    classes = scratch.keep(
        sets.groupBy("key_a", "key_b", "n_shingles").agg(
            F.min("doc_id").alias("doc_id"), F.any_value("signature").alias("signature")
        ),
        "classes",
    )

    # The prefix: pairs that no other document has are the rarest of all and
    # need no posting, so most documents post little or nothing.
    posted = classes.select("doc_id", F.posexplode("signature").alias("k", "value"))
    shared = posted.groupBy("k", "value").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    prefix = COORDINATES - MATCHES + 1
    lists = (
        posted.join(shared, ["k", "value"])
        .groupBy("doc_id")
        .agg(F.sort_array(F.collect_list(F.struct("n", "k", "value"))).alias("pairs"), F.sum("n").alias("met"))
        .where(F.size("pairs") > COORDINATES - prefix)
        .select("doc_id", "met", F.explode(F.slice("pairs", 1, F.size("pairs") - COORDINATES + prefix)).alias("p"))
        .select("doc_id", "met", "p.k", "p.value")
    )
    lists = scratch.keep(lists, "lists")
    lengths = scratch.keep(lists.groupBy("k", "value").agg(F.count(F.lit(1)).alias("n")).where("n > 1"), "lengths")
    short = lists.join(lengths.where(F.col("n") <= SHORT).drop("n"), ["k", "value"])
    long = scratch.keep(lists.join(lengths.where(F.col("n") > SHORT).drop("n"), ["k", "value"]), "long")
    # Those that collide most lead: they are the middle of a group, linked with
    # most of it, and lead its other lists too.
    leaders = long.groupBy("k", "value", F.pmod(F.xxhash64("doc_id"), F.lit(LEADERS)).alias("salt")).agg(
        F.max_by("doc_id", F.struct("met", "doc_id")).alias("b")
    )
    pairs = (
        short.select("k", "value", F.col("doc_id").alias("a"))
        .join(short.select("k", "value", F.col("doc_id").alias("b")), ["k", "value"])
        .where("a < b")
        .select("a", "b")
        .union(
            long.join(leaders, ["k", "value"])
            .where("doc_id <> b")
            .select(F.least("doc_id", "b"), F.greatest("doc_id", "b"))
        )
    )

    one = classes.select(F.col("doc_id").alias("a"), F.col("n_shingles").alias("n_a"), F.col("signature").alias("s_a"))
    two = one.toDF("b", "n_b", "s_b")
    enough = F.expr(
        f"100 * least(n_a, n_b) >= {percent} * greatest(n_a, n_b)"
    )
    matches = F.expr("aggregate(zip_with(s_a, s_b, (x, y) -> int(x = y)), 0, (n, x) -> n + x)")

    def colliding(pairs, name):
        found = pairs.distinct().join(one, "a").join(two, "b").where(enough).withColumn("matches", matches)
        return scratch.keep(found.where(F.col("matches") >= MATCHES).select("a", "b", "matches"), name)

    def confirmed(pairs, name):
        whole = texts.where("doc_id is not null").dropDuplicates(["doc_id"]) if repeated else texts
        first, second = whole.toDF("a", "text_a"), whole.toDF("b", "text_b")
        found = pairs.select("a", "b").join(first, "a").join(second, "b").select("a", "b", "text_a", "text_b")
        return scratch.keep(found.mapInArrow(_confirm(shingle, percent), "a long, b long"), name)

    def apart(pairs, groups):
        """Pairs that the links found so far do not join."""
        left, right = groups.toDF("a", "g_a"), groups.toDF("b", "g_b")
        joined = pairs.join(left, "a", "left").join(right, "b", "left")
        return joined.where("coalesce(g_a, a) <> coalesce(g_b, b)").drop("g_a", "g_b")

    repeated = sketches.groupBy("doc_id").count().where("count > 1").limit(1).count() > 0
    candidates = colliding(pairs, "candidates")

    # The closest partner of each document first: these links join most groups.
    ends = candidates.select("a", "b", "matches", F.col("a").alias("x")).union(
        candidates.select("a", "b", "matches", F.col("b").alias("x"))
    )
    best = ends.groupBy("x").agg(F.max_by(F.struct("a", "b"), F.struct("matches", F.xxhash64("a", "b"))).alias("p"))
    links = confirmed(best.select("p.a", "p.b").distinct(), "links-1")
    groups = scratch.keep(connected(links, scratch, "groups-1"), "groups-1")
    links = confirmed(apart(candidates, groups), "links-2")
    groups = scratch.keep(connected(links, scratch, "groups-2", groups), "groups-2")

    # Long lists that still hold several groups: their documents are posted
    # under the rarest of their shingles instead, as many as a linked pair
    # cannot do without.  Whoever is outside a posting's main group meets the
    # members of other groups there.
    member = long.join(groups.toDF("doc_id", "g"), "doc_id", "left").withColumn("g", F.coalesce("g", "doc_id"))
    mixed = member.groupBy("k", "value").agg(F.min("g").alias("a"), F.max("g").alias("z")).where("a < z")
    open_docs = scratch.keep(member.join(mixed, ["k", "value"]).select("doc_id", "g").distinct(), "open")
    listed = texts.join(open_docs, "doc_id").dropDuplicates(["doc_id"]).select("doc_id", "g", "text")
    listed = scratch.keep(listed.mapInArrow(_list(shingle), "doc_id long, g long, n long, shingle long"), "shingles")
    common = listed.groupBy("shingle").agg(F.count(F.lit(1)).alias("docs")).where("docs > 1")
    ranked = (
        listed.join(common, "shingle")
        .groupBy("doc_id", "g", "n")
        .agg(F.sort_array(F.collect_list(F.struct("docs", "shingle"))).alias("rare"))
        .select("doc_id", "g", "n", F.posexplode("rare").alias("at", "r"), (F.col("n") - F.size("rare")).alias("own"))
        .select("doc_id", "g", "n", "r.shingle", (F.col("own") + F.col("at")).alias("at"))
    )
    posted = scratch.keep(ranked.where(f"at <= n - ceil({percent} * n / 100)"), "posted")
    counted = posted.groupBy("shingle", "g").agg(F.count(F.lit(1)).alias("docs"))
    main = counted.groupBy("shingle").agg(F.max_by("g", F.struct("docs", "g")).alias("main"))
    outside = posted.join(main, "shingle").where("g <> main").drop("main")
    x, y = outside.alias("x"), posted.alias("y")
    # A linked pair shares this many shingles, so the first one that it shares
    # leaves at least as many from there on in both sets.
    least = f"ceil({percent} * (x.n + y.n) / {100 + percent})"
    enough_left = F.expr(f"x.n - x.at >= {least} and y.n - y.at >= {least}")
    rest = x.join(y, (F.col("x.shingle") == F.col("y.shingle")) & (F.col("x.g") != F.col("y.g")) & enough_left)
    rest = rest.select(F.least("x.doc_id", "y.doc_id").alias("a"), F.greatest("x.doc_id", "y.doc_id").alias("b"))
    rest = colliding(rest, "rest").join(candidates, ["a", "b"], "left_anti")
    links = confirmed(rest, "links-3")
    groups = connected(links, scratch, "groups-3", groups).toDF("first", "component")

    members = sketches.select("doc_id", "n_shingles", "key_a", "key_b")
    first = classes.select("key_a", "key_b", "n_shingles", F.col("doc_id").alias("first"))
    named = scratch.keep(
        first.join(groups, "first", "left").withColumn("component", F.coalesce("component", "first")), "named"
    )
    component = F.when(F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0), F.col("component"))
    return members.join(named.drop("first"), ["key_a", "key_b", "n_shingles"], "left").select(
        "doc_id",
        "n_shingles",
        F.coalesce(component, "doc_id").alias("component_id"),
        (F.col("doc_id").isNotNull() & (F.coalesce(component, "doc_id") == F.col("doc_id"))).alias("kept"),
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near duplicates of the ``documents`` table, on shingles of two words."""
    return near_duplicates(read_table(spark, data_dir, "documents", "doc_id", "text"), shingle=2)
