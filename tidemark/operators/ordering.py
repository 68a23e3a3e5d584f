"""Dense row positions in file order, computed without a global window.

A window over all rows without ``partitionBy`` runs in one task.  Instead the
order column is cut at its quantiles into contiguous ranges (buckets), each is
counted, a prefix sum over the small table of counts gives every bucket's
first position, and a row number inside each bucket finishes the job.  The
buckets are global value ranges, so a key holding a third of all rows is still
spread over many buckets and tasks.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Target number of rows per ordering bucket.
BUCKET_ROWS = 1 << 20


def _null_safe_join(left: DataFrame, right: DataFrame, cols: list[str]) -> DataFrame:
    """Inner join on ``cols`` where nulls match nulls."""
    renamed = right.select(*[F.col(c).alias(f"_r_{c}") if c in cols else F.col(c) for c in right.columns])
    cond = None
    for c in cols:
        term = F.col(c).eqNullSafe(F.col(f"_r_{c}"))
        cond = term if cond is None else cond & term
    return left.join(renamed, cond, "inner").drop(*[f"_r_{c}" for c in cols])


def with_buckets(df: DataFrame, order_col: str, rows: int, bucket_rows: int) -> DataFrame:
    """Adds ``_bucket``: contiguous ranges of ``order_col``, about
    ``bucket_rows`` of the ``rows`` in each.

    The ranges end at quantiles, so gaps and clusters of values leave them even;
    only rows of one value always stay together.  Nulls have a null bucket.
    """
    parts = math.ceil(rows / bucket_rows)
    ends = df.approxQuantile(order_col, [k / parts for k in range(1, parts)], 0.25 / parts) if parts > 1 else []
    if not ends:
        return df.withColumn("_bucket", F.when(F.col(order_col).isNotNull(), F.lit(0).cast("long")))
    splits = [-math.inf, *sorted(set(ends)), math.inf]
    cut = Bucketizer(splits=splits, inputCol=order_col, outputCol="_bucket", handleInvalid="keep").transform(df)
    return cut.withColumn("_bucket", F.when(F.col(order_col).isNotNull(), F.col("_bucket").cast("long")))


def assign_seq(
    df: DataFrame,
    order_col: str,
    keys: tuple[str, ...] | list[str] = (),
    seq_col: str = "seq",
    tiebreak: tuple[str, ...] = (),
    bucket_rows: int = BUCKET_ROWS,
) -> DataFrame:
    """Adds ``seq_col``: the 0-based dense position by ``order_col`` within ``keys``.

    ``order_col`` must be an integer column; ties are broken by ``tiebreak``.
    Gaps in the order column do not matter.  The result does not depend on
    how the input is split.
    """
    keys = list(keys)
    stats = df.agg(F.count(order_col).alias("valued"), F.count(F.lit(1)).alias("n")).first()
    if stats["valued"] == 0:
        return df.withColumn(seq_col, F.lit(None).cast("long")).limit(0)
    with_b = with_buckets(df, order_col, stats["n"], bucket_rows)
    counts = with_b.groupBy(*keys, "_bucket").agg(F.count(F.lit(1)).alias("_cnt"))
    w = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_cnt").over(w), F.lit(0))).drop("_cnt")
    joined = _null_safe_join(with_b, offsets, keys + ["_bucket"])
    within = Window.partitionBy(*keys, "_bucket").orderBy(order_col, *tiebreak)
    return joined.withColumn(seq_col, (F.col("_offset") + F.row_number().over(within) - 1).cast("long")).drop(
        "_bucket", "_offset"
    )


def assign_chunks(df: DataFrame, size: int, seq_col: str = "seq", chunk_col: str = "chunk") -> DataFrame:
    """Adds ``chunk_col`` = floor(seq / size): consecutive runs of ``size`` rows."""
    if size < 1:
        raise ValueError("chunk size must be at least 1")
    return df.withColumn(chunk_col, F.floor(F.col(seq_col) / F.lit(int(size))).cast("long"))


def prefix_max(
    df: DataFrame,
    order_col: str,
    value_col: str,
    out_col: str,
    keys: tuple[str, ...] | list[str] = (),
    bucket_rows: int = BUCKET_ROWS,
) -> DataFrame:
    """Adds ``out_col``: the greatest ``value_col`` over rows strictly before each row.

    Rows are ordered by the integer ``order_col`` within ``keys``.  Built like
    ``assign_seq``: per-bucket maxima, an exclusive running maximum over the
    small bucket table, then a running maximum inside each bucket.
    """
    keys = list(keys)
    with_b = with_buckets(df, order_col, df.count(), bucket_rows)
    maxima = with_b.groupBy(*keys, "_bucket").agg(F.max(value_col).alias("_bmax"))
    w = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carry = maxima.withColumn("_carry", F.max("_bmax").over(w)).drop("_bmax")
    joined = _null_safe_join(with_b, carry, keys + ["_bucket"])
    within = Window.partitionBy(*keys, "_bucket").orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    running = F.max(value_col).over(within)
    return joined.withColumn(out_col, F.greatest(F.col("_carry"), running)).drop("_bucket", "_carry")


def running_totals(
    df: DataFrame,
    order_col: str,
    weight_col: str,
    keys: tuple[str, ...] | list[str] = (),
    bucket_rows: int = BUCKET_ROWS,
) -> DataFrame:
    """Adds ``up_to`` and ``below``: the sums of ``weight_col`` over the rows of the
    same ``keys`` with an ``order_col`` of at most, and of less than, the row's own.

    Built like ``assign_seq``.  ``order_col`` is a number and never null.
    """
    keys = list(keys)
    with_b = with_buckets(df, order_col, df.count(), bucket_rows)
    sums = with_b.groupBy(*keys, "_bucket").agg(F.sum(weight_col).alias("_sum"))
    earlier = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carry = sums.withColumn("_carry", F.coalesce(F.sum("_sum").over(earlier), F.lit(0))).drop("_sum")
    joined = _null_safe_join(with_b, carry, keys + ["_bucket"])
    within = Window.partitionBy(*keys, "_bucket").orderBy(order_col)
    inside = F.sum(weight_col).over(within.rangeBetween(Window.unboundedPreceding, Window.currentRow))
    equal = F.sum(weight_col).over(within.rangeBetween(Window.currentRow, Window.currentRow))
    return (
        joined.withColumn("up_to", F.col("_carry") + inside)
        .withColumn("below", F.col("up_to") - equal)
        .drop("_bucket", "_carry")
    )
