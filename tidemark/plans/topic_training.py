"""Version histories and point-in-time scores rebuilt from the topic captures.

The trainer publishes a new model for every learnable labelled record, and
the scorer serves each feature record with whatever had been published.
These jobs replay both deterministically from the captures, starting from
the history-trained version 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.config import DEFAULT_DELAY_TARGET
from tidemark.functions.timefmt import format_epoch_ms
from tidemark.operators.fold import state_from_versions
from tidemark.operators.topic_training import learn_records, replay_topics
from tidemark.plans import inputs
from tidemark.plans.topics import feature_records, label_records
from tidemark.plans.training import bootstrap_state
from tidemark.sources.topics import distinct_records


def learnable_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return label_records(distinct_records(inputs.label_capture(spark, data_dir)))


def usable_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return feature_records(distinct_records(inputs.feature_capture(spark, data_dir)))


def _weights(col: str = "features"):
    return F.map_from_entries(F.transform(F.col(col), lambda f: F.struct(f["feature"], f["weight"])))


def replay_label_log_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Version 0 from history, then one version per learnable labelled record."""
    v0 = bootstrap_state(spark, data_dir)
    res, spec = learn_records(learnable_labels(spark, data_dir), v0, want_versions=True)
    versions = state_from_versions(res.versions, spec)
    lag = DEFAULT_DELAY_TARGET - 1
    first = v0.select(
        F.lit(0).cast("long").alias("version"),
        F.lit(None).cast("long").alias("msg_offset"),
        F.lit(-1).cast("long").alias("release_seq"),
        "intercept",
        _weights().alias("weights"),
        format_epoch_ms(F.col("ts")).alias("trained_through"),
    )
    rest = versions.select(
        "version",
        F.col("id").alias("msg_offset"),
        (F.col("id") + F.lit(lag)).alias("release_seq"),
        "intercept",
        _weights().alias("weights"),
        format_epoch_ms(F.col("ts")).alias("trained_through"),
    )
    return first.unionByName(rest)


def point_in_time_scores_from_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each feature record scored with the newest version whose label had been sent before it."""
    v0 = bootstrap_state(spark, data_dir)
    scores = replay_topics(
        usable_features(spark, data_dir), learnable_labels(spark, data_dir), v0, DEFAULT_DELAY_TARGET
    )
    return scores.select("msg_offset", "model_version", "prediction")


def bootstrap_then_train_on_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The batch form of the bootstrap-then-stream trainer: its final state."""
    v0 = bootstrap_state(spark, data_dir)
    res, _ = learn_records(learnable_labels(spark, data_dir), v0)
    return res.final
