"""Drift monitoring: when should the live model be retrained or replaced?

Three daily signals, each with a threshold:

* ``mean_shift``: per feature, how far the day's live mean moved from the
  history mean, in history standard deviations;
* ``variance_ratio``: per feature, the day's live variance over the history
  variance (alert when outside ``[1 / ratio, ratio]``);
* ``error_ratio``: the day's mean absolute error of the predictions actually
  served (point-in-time, matched to their labels) over the served model's
  error on the history bars.

All three are aggregations joined on small per-day or per-feature tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.plans import inputs
from tidemark.plans.scoring import _scored_records, labelled_values, score_history_with_served_model
from tidemark.sources.bars import feature_value

DRIFT_FEATURES = ("open", "high", "low", "close", "volume", "trade_count", "vwap", "spread_bps", "rsi_14")
MEAN_SHIFT_LIMIT = 0.5
VARIANCE_RATIO_LIMIT = 4.0
ERROR_RATIO_LIMIT = 1.5


def _feature_stats(bars: DataFrame, by_day: bool) -> DataFrame:
    keys = [F.to_date(F.timestamp_millis("timestamp")).alias("day")] if by_day else []
    rows = bars.where(F.col("timestamp").isNotNull()) if by_day else bars
    aggs = [
        F.struct(
            F.lit(f).alias("feature"),
            F.count(feature_value(f)).alias("n"),
            F.avg(feature_value(f)).alias("mean"),
            F.var_pop(feature_value(f)).alias("var"),
        ).alias(f)
        for f in DRIFT_FEATURES
    ]
    wide = rows.groupBy(*keys).agg(*aggs)
    cols = ["day"] if by_day else []
    return wide.select(*cols, F.explode(F.array(*[F.col(f) for f in DRIFT_FEATURES])).alias("s")).select(
        *cols, "s.feature", "s.n", "s.mean", "s.var"
    )


def drift_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily drift signals of the live data and of the served model's error."""
    ref = _feature_stats(inputs.history(spark, data_dir), by_day=False).select(
        "feature", F.col("mean").alias("ref_mean"), F.col("var").alias("ref_var")
    )
    daily = _feature_stats(inputs.live(spark, data_dir), by_day=True).where(F.col("n") > 0)
    # One reference row per feature: nine rows, broadcast.
    both = daily.join(F.broadcast(ref), "feature")
    shift = F.abs(F.col("mean") - F.col("ref_mean")) / F.sqrt(F.col("ref_var"))
    ratio = F.try_divide(F.col("var"), F.col("ref_var"))
    mean_rows = both.select(
        "day",
        F.lit("mean_shift").alias("signal"),
        "feature",
        shift.alias("value"),
        F.lit(MEAN_SHIFT_LIMIT).alias("threshold"),
        (shift > F.lit(MEAN_SHIFT_LIMIT)).alias("alert"),
    )
    var_rows = both.select(
        "day",
        F.lit("variance_ratio").alias("signal"),
        "feature",
        ratio.alias("value"),
        F.lit(VARIANCE_RATIO_LIMIT).alias("threshold"),
        ((ratio > F.lit(VARIANCE_RATIO_LIMIT)) | (ratio < F.lit(1.0 / VARIANCE_RATIO_LIMIT))).alias("alert"),
    )
    # The average skips nulls.  A filter on the error would score every bar again.
    known_error = F.nanvl("error", F.lit(None).cast("double"))
    baseline = score_history_with_served_model(spark, data_dir).agg(F.avg(F.abs(known_error)).alias("base_mae"))
    served = _scored_records(spark, data_dir).where(F.col("model_version").isNotNull())
    errs = served.join(labelled_values(spark, data_dir), "msg_offset").select(
        F.to_date("msg_timestamp").alias("day"), F.abs(F.col("prediction") - F.col("label")).alias("abs_err")
    )
    day_mae = errs.groupBy("day").agg(F.avg("abs_err").alias("mae"))
    err_ratio = F.try_divide(F.col("mae"), F.col("base_mae"))
    err_rows = day_mae.crossJoin(F.broadcast(baseline)).select(
        "day",
        F.lit("error_ratio").alias("signal"),
        F.lit(None).cast("string").alias("feature"),
        err_ratio.alias("value"),
        F.lit(ERROR_RATIO_LIMIT).alias("threshold"),
        (err_ratio > F.lit(ERROR_RATIO_LIMIT)).alias("alert"),
    )
    return mean_rows.unionByName(var_rows).unionByName(err_rows)

