"""How differently two samples are distributed, for many pairs at once.

The distance is the greatest difference between the two samples' shares of
values up to any point (Kolmogorov-Smirnov).  It is exact, and no sample is ever
collected or compared value by value: each value needs only its rank in the other
sample, and one sorted pass gives all ranks.

A reference sample can be made of parts.  So a sample for each day can be held
against all earlier days, although these overlap: every value stands in a few
dyadic spans of days, and all days before a given one are a few such spans.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.config import materialize
from tidemark.operators.ordering import BUCKET_ROWS, running_totals
from tidemark.sources.bars import finite

# Times sqrt((n + m) / (n m)): the distance that two samples of one distribution
# exceed in 1 of 100 cases.
ONE_PERCENT = 1.63


def sample_distances(
    samples: DataFrame, reference: DataFrame, groups: list[str], bucket_rows: int = BUCKET_ROWS
) -> DataFrame:
    """The distance of each group's sample from its reference.

    ``samples`` has ``groups``, ``value`` and ``parts``: the parts of the reference
    that the group is held against, the same in all of its rows.  ``reference`` has
    ``part`` (never null) and ``value``.  Only finite values count.  Returns
    ``groups, sample_values, reference_values, distance``, without groups that have
    no value on either side.
    """
    # Ranking reads its rows three times: what the samples take to compute is done once.
    own = samples.where(finite("value")).groupBy(*groups, "parts", "value").agg(F.count(F.lit(1)).alias("_own"))
    own = running_totals(materialize(own, "sample-values"), "value", "_own", [*groups], bucket_rows)
    own = own.select(*groups, "parts", "value", F.col("up_to").alias("_up_to"), F.col("below").alias("_below"))
    own = materialize(own, "sample-ranks")
    known = reference.where(finite("value")).groupBy("part", "value").agg(F.count(F.lit(1)).alias("_weight"))

    asked = own.select(*groups, "value", "_up_to", "_below", F.explode("parts").alias("part"), F.lit(0).cast("long").alias("_weight"))
    both = asked.unionByName(known, allowMissingColumns=True)
    ranked = running_totals(both, "value", "_weight", ["part"], bucket_rows).where("_up_to is not null")
    ranks = ranked.groupBy(*groups, "value", "_up_to", "_below").agg(F.sum("up_to").alias("up_to"), F.sum("below").alias("below"))

    sizes = reference.where(finite("value")).groupBy("part").agg(F.count(F.lit(1)).alias("_size"))
    parts = own.select(*groups, "parts").distinct().select(*groups, F.explode("parts").alias("part"))
    totals = parts.join(sizes, "part").groupBy(*groups).agg(F.sum("_size").alias("reference_values"))
    totals = totals.alias("t").join(own.groupBy(*groups).agg(F.max("_up_to").alias("sample_values")).alias("o"), _same("t", "o", groups))
    totals = totals.select(*[f"t.{g}" for g in groups], "sample_values", "reference_values")

    m, n = F.col("sample_values"), F.col("reference_values")
    # Between two values of the sample the difference is greatest at an end.
    gap = F.greatest(F.abs(F.col("_up_to") / m - F.col("up_to") / n), F.abs(F.col("_below") / m - F.col("below") / n))
    pairs = ranks.alias("r").join(totals.alias("t"), _same("r", "t", groups))
    keys = [F.col(f"t.{g}").alias(g) for g in groups]
    return pairs.groupBy(*keys, "sample_values", "reference_values").agg(F.max(gap).alias("distance"))


def _same(left: str, right: str, columns: list[str]) -> Column:
    return F.expr(" and ".join(f"{left}.`{c}` <=> {right}.`{c}`" for c in columns))


def threshold() -> Column:
    """The distance that differing samples of these sizes exceed, at the 1 % level."""
    m, n = F.col("sample_values").cast("double"), F.col("reference_values").cast("double")
    return F.lit(ONE_PERCENT) * F.sqrt((n + m) / (n * m))


def spans_of(index: Column, levels: int) -> Column:
    """The dyadic spans with an even number that hold ``index``: those that
    ``spans_before`` can name."""
    spans = [F.struct(F.lit(k).alias("level"), F.shiftright(index, k).alias("span")) for k in range(levels)]
    return F.filter(F.array(*spans), lambda s: s["span"] % 2 == 0)


def spans_before(index: Column, levels: int) -> Column:
    """The dyadic spans that together hold every index from 0 to below ``index``."""
    spans = [F.struct(F.lit(k).alias("level"), (F.shiftright(index, k) - 1).alias("span")) for k in range(levels)]
    return F.filter(F.array(*spans), lambda s: s["span"] % 2 == 0)
