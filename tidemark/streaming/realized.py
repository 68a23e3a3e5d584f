"""Realised prediction error: predictions joined with labels as they arrive.

The feature stream is scored with a pinned model (a stream-static join to
one broadcast row); the labelled stream yields labels.  Both are deduplicated
on the offset and joined on it.  The join holds unmatched predictions (and
early labels) as state until the other side arrives, without a time limit.
The file sink writes each matched row exactly once across restarts.

The hourly roll-up is a second query that reads the realised rows as a
stream and keeps per-hour sums in complete mode, so late rows land in their
own hour and the table always covers every row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.config import TARGET
from tidemark.functions.json_codec import finite_double, number_field, numeric_fields, with_parsed
from tidemark.operators.scoring import predict_expr

REALIZED_SCHEMA = (
    "msg_offset bigint, model_version bigint, prediction double, label double, error double, bar_time double"
)


def scored_feature_stream(features: DataFrame, model: DataFrame) -> DataFrame:
    """Usable feature records scored with a one-row model (``m_*`` columns)."""
    recs = (
        with_parsed(
            features.dropDuplicates(["msg_offset"]).select("msg_offset", "msg_timestamp", "msg_value")
        )
        .where(F.col("_o").isNotNull())
        .select("msg_offset", "msg_timestamp", numeric_fields("_o").alias("x"))
    )
    rows = recs.crossJoin(F.broadcast(model.limit(1)))
    return rows.select(
        F.col("msg_offset").alias("p_offset"),
        F.col("msg_timestamp").alias("p_sent"),
        F.col("m_version").alias("model_version"),
        predict_expr(F.col("x"), F.col("m_features"), F.col("m_intercept")).alias("prediction"),
    )


def label_stream(labels: DataFrame) -> DataFrame:
    """Labelled records that are objects with a finite numeric label."""
    recs = with_parsed(
        labels.dropDuplicates(["msg_offset"]).select("msg_offset", "msg_timestamp", "msg_value")
    )
    shaped = recs.select(
        F.col("msg_offset").alias("l_offset"),
        F.col("msg_timestamp").alias("l_sent"),
        number_field("_o", TARGET).alias("label"),
        number_field("_o", "timestamp").alias("bar_time"),
    )
    return shaped.where(finite_double(F.col("label")))


def realized_errors(features: DataFrame, labels: DataFrame, model: DataFrame) -> DataFrame:
    """Stream of ``msg_offset, model_version, prediction, label, error, bar_time``.

    A prediction waits for its label, and a label for its prediction, however
    long it takes: the join has no time limit, so its state grows with the run
    and belongs in a state store on disk (RocksDB).
    """
    preds = scored_feature_stream(features, model)
    joined = preds.join(label_stream(labels), F.expr("p_offset = l_offset"), "inner")
    return joined.select(
        F.col("p_offset").alias("msg_offset"),
        "model_version",
        "prediction",
        "label",
        (F.col("prediction") - F.col("label")).alias("error"),
        "bar_time",
    )


def hourly_errors(realized: DataFrame) -> DataFrame:
    """Per UTC hour of the bar time: counts and sums (complete-mode aggregation)."""
    rows = realized.where(F.col("bar_time").isNotNull())
    hour = F.date_trunc("hour", F.timestamp_micros((F.col("bar_time") * 1000).cast("long")))
    return rows.groupBy(hour.alias("hour_start")).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.abs("error")).alias("abs_sum"),
        F.sum(F.col("error") * F.col("error")).alias("sq_sum"),
        F.sum("error").alias("sum"),
    )


def hourly_report(sums: DataFrame) -> DataFrame:
    return sums.select(
        "hour_start",
        "n",
        (F.col("abs_sum") / F.col("n")).alias("mae"),
        F.sqrt(F.col("sq_sum") / F.col("n")).alias("rmse"),
        (F.col("sum") / F.col("n")).alias("bias"),
    )
