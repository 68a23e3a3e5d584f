"""Delayed labels: the labelled stream the live replay would produce.

Bar ``i`` is released with its label at step ``i + delay_target - 1``; bars
whose release step lies past the last bar are never released.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.config import DEFAULT_DELAY_TARGET, TARGET
from tidemark.operators.ordering import assign_seq
from tidemark.operators.training import check_delay
from tidemark.plans import inputs


def delay_labels_frame(bars: DataFrame, delay_target: int = DEFAULT_DELAY_TARGET, keys: tuple[str, ...] = ()) -> DataFrame:
    """Released bars with ``seq`` (dense per key) and ``release_seq``.

    With dense positions the delay is an addition and a bound check against
    the last position of each key, so no window has to look across rows.
    """
    check_delay(delay_target)
    lag = delay_target - 1
    numbered = assign_seq(bars, "line_no", keys=keys)
    if keys:
        last = numbered.groupBy(*keys).agg(F.max("seq").alias("_last"))
        numbered = numbered.join(last, list(keys))
    else:
        numbered = numbered.withColumn("_last", F.lit(numbered.count() - 1).cast("long"))
    release = F.col("seq") + F.lit(lag)
    return numbered.where(release <= F.col("_last")).withColumn("release_seq", release).drop("_last")


def delay_labels(spark: SparkSession, data_dir: str, delay_target: int = DEFAULT_DELAY_TARGET) -> DataFrame:
    """Each live bar released four bars after it occurs; the last four withheld."""
    out = delay_labels_frame(inputs.live(spark, data_dir), delay_target)
    return out.select("seq", "line_no", "release_seq", TARGET)


DELAY_LABELS_SQL = """
SELECT seq, line_no, seq + 4 AS release_seq, target_price_change_5_minutes
FROM (SELECT *, row_number() OVER (ORDER BY line_no) - 1 AS seq, count(*) OVER () AS n FROM live_bars)
WHERE seq + 4 <= n - 1
"""


def delay_labels_per_product(spark: SparkSession, data_dir: str, delay_target: int = DEFAULT_DELAY_TARGET) -> DataFrame:
    """Each live bar's label released four bars later within its own product."""
    out = delay_labels_frame(inputs.live(spark, data_dir), delay_target, keys=("product_id",))
    return out.select("product_id", "seq", "line_no", "release_seq", TARGET)


DELAY_LABELS_PER_PRODUCT_SQL = """
SELECT product_id, seq, line_no, seq + 4 AS release_seq, target_price_change_5_minutes
FROM (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY line_no) - 1 AS seq,
             count(*) OVER (PARTITION BY product_id) AS n FROM live_bars)
WHERE seq + 4 <= n - 1
"""
