"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import Scratch


def connected(links: DataFrame, scratch: Scratch, name: str, groups: DataFrame | None = None) -> DataFrame:
    """``id`` and ``component`` (the least id reachable) of every linked id.

    ``links`` is a written table of two columns, each link in one direction or
    both.  ``groups``, an earlier result, is extended by them: only links
    between its components are followed, so later calls have little to do.

    Rounds of large-star and small-star steps: every id hands its neighbours to
    its least neighbour, so a component becomes a star in about log(size)
    rounds.  Only minima are gathered per id, never a list of neighbours.
    """
    a, b = links.columns
    if groups is not None:
        left, right = groups.toDF(a, "g_a"), groups.toDF(b, "g_b")
        between = links.join(left, a, "left").join(right, b, "left")
        between = between.select(F.coalesce("g_a", a).alias("a"), F.coalesce("g_b", b).alias("b"))
        merged = connected(scratch.keep(between.where("a <> b").distinct(), f"{name}-between"), scratch, name)
        moved = groups.join(merged.toDF("component", "next"), "component", "left")
        return moved.select("id", F.coalesce("next", "component").alias("component")).union(merged).distinct()

    edges = links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where("u > v")
    state, round_ = None, 0
    while True:
        round_ += 1
        both = edges.union(edges.select("v", "u"))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = scratch.keep(
            small.union(least.select("u", "m")).where("u > v").distinct(), f"{name}-{round_}"
        )
        scratch.drop(f"{name}-{round_ - 1}")
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state or now[0] == 0:
            break
        state = now
    stars = edges.select(F.col("u").alias("id"), F.col("v").alias("component"))
    return stars.union(edges.select("v", "v").distinct())
