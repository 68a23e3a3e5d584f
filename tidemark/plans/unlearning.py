"""Repairing a model that has learned wrong labels.

A feed that sends wrong labels for a day moves the live model, and every later
update builds on what it learned then.  When the labels are withdrawn, the model
is brought to the state that it would have had without them, and published as
the newest version, which the scorers then serve.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.config import DEFAULT_DELAY_TARGET, DESC_INCREMENTAL, GLOBAL_FAMILY, fresh_dir
from tidemark.operators.topic_training import learn_and_unlearn
from tidemark.plans.topic_training import learnable_labels
from tidemark.plans.training import bootstrap_state, publish_bootstrap
from tidemark.sources.registry import publish, read_commits, read_registry, registry_rows, served_global_model

WITHDRAWN_DAY = dt.date(2024, 6, 20)


def unlearn_withdrawn_labels(spark: SparkSession, data_dir: str, day: dt.date = WITHDRAWN_DAY) -> DataFrame:
    """The live model without the labels sent on ``day`` (UTC), beside the one that learned them.

    One row per feature of the model that learned all labels; what only withdrawn
    records had is null in the repaired one.
    """
    labels = learnable_labels(spark, data_dir)
    start = bootstrap_state(spark, data_dir)
    damaged, repaired = learn_and_unlearn(labels, F.to_date("msg_timestamp") == F.lit(day), start)

    root = fresh_dir(spark, "unlearning")
    registry, commits = f"{root}/model_registry", f"{root}/model_commits"
    publish_bootstrap(start, registry, commits)
    reached = (labels.agg(F.max("msg_offset")).first()[0] or 0) + DEFAULT_DELAY_TARGET - 1
    for batch, state in enumerate((damaged, repaired)):
        rows = registry_rows(state.withColumn("version", F.lit(batch + 1)), GLOBAL_FAMILY, batch, reached, DESC_INCREMENTAL)
        publish(rows, registry, commits, GLOBAL_FAMILY, batch)

    served = served_global_model(read_registry(spark, registry), read_commits(spark, commits), GLOBAL_FAMILY)
    now = served.select(F.explode("features").alias("f")).select("f.*")
    # One model row: its intercept and stamp go to every feature.
    model = served.select("intercept", "trained_through")
    before = damaged.select(F.explode("features").alias("f"), F.col("intercept").alias("damaged_intercept")).select(
        "f.feature", F.col("f.weight").alias("damaged_weight"), "damaged_intercept"
    )
    return before.join(now, "feature", "left").crossJoin(F.broadcast(model)).select(
        "feature", "n", "mean", "m2", "weight", "damaged_weight", "intercept", "damaged_intercept", "trained_through"
    )
