"""Streaming scorers of the feature topic.

Predictions are written by ``foreachBatch`` into a table partitioned by
``batch_id``.  A batch overwrites its own partition, so a replayed batch
replaces its output instead of appending it, and it skips offsets that
earlier batches had, so a redelivered record is scored once.  What a batch needs
to know of the past is what the one before it left, so its cost does not grow
with the age of the stream.

* fixed: the newest servable model when the stream first starts, pinned in
  the run folder so a restart keeps it;
* refreshing: the newest servable model reloaded before every micro-batch,
  never going back to a lower version, not even after a restart (a failed or
  empty refresh keeps the previous model);
* per product: every product's newest servable model when the stream first
  starts, kept in the run folder.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.sources.topics import distinct_records

from tidemark.config import TOPIC_FEATURES
from tidemark.operators.scoring import predict_expr
from tidemark.plans.topics import feature_records, rejects
from tidemark.sources.registry import path_exists
from tidemark.streaming.offsets import first_seen, keep_ranges

log = logging.getLogger(__name__)


@dataclass
class ScorerConfig:
    """Folders of a scorer: its output, the offsets it has ``seen``, and the model
    that ``served`` each batch of a refreshing one."""

    predictions: str
    rejects: str
    seen: str
    served: str


def _write_scored(batch: DataFrame, batch_id: int, cfg: ScorerConfig, score) -> None:
    """Write what ``score`` makes of the batch's new usable records, and the rejects."""
    recs = first_seen(distinct_records(batch), batch_id, cfg.seen).persist()
    rejects(recs, TOPIC_FEATURES).write.mode("overwrite").parquet(f"{cfg.rejects}/batch_id={batch_id}")
    score(feature_records(recs)).write.mode("overwrite").parquet(f"{cfg.predictions}/batch_id={batch_id}")
    keep_ranges(recs, batch_id, cfg.seen)
    recs.unpersist()


def score_with_model(records: DataFrame, model: DataFrame) -> DataFrame:
    """Score records (``features`` map) with a one-row model (broadcast)."""
    rows = records.crossJoin(F.broadcast(model.limit(1)))
    return rows.select(
        "msg_offset",
        predict_expr(F.col("features"), F.col("m_features"), F.col("m_intercept")).alias("prediction"),
        F.col("m_version").alias("model_version"),
        F.col("m_trained_through").alias("trained_through"),
    )


def model_columns(model: DataFrame) -> DataFrame:
    return model.select(
        F.col("features").alias("m_features"),
        F.col("intercept").alias("m_intercept"),
        F.col("version").alias("m_version"),
        F.col("trained_through").alias("m_trained_through"),
    )


def keep_first(models: DataFrame, path: str) -> DataFrame:
    """``models`` as they were when first written to ``path``."""
    spark = models.sparkSession
    if not path_exists(spark, f"{path}/_SUCCESS"):
        models.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def pin_model(spark: SparkSession, model: DataFrame, path: str) -> DataFrame:
    """Keep the model chosen at the first start; later starts reuse it.

    Fails if ``model`` has several rows: which one serves is not ours to pick.
    """
    if not path_exists(spark, f"{path}/_SUCCESS") and model.limit(2).count() > 1:
        raise ValueError("a fixed-model scorer takes one model, but several were given")
    return keep_first(model, path)


def fixed_batch(batch: DataFrame, batch_id: int, cfg: ScorerConfig, model: DataFrame) -> None:
    _write_scored(batch, batch_id, cfg, lambda records: score_with_model(records, model))


def refreshing_batch(batch: DataFrame, batch_id: int, cfg: ScorerConfig, load_model) -> None:
    """Score with the newest servable model, never a lower version than before."""
    spark = batch.sparkSession
    model = None
    if batch_id > 0:
        model = spark.read.parquet(f"{cfg.served}/batch_id={batch_id - 1}")
    row = model.first() if model is not None else None
    try:
        fresh = load_model()
        newest = model_columns(fresh).first() if fresh is not None else None
        if newest is not None and (row is None or newest["m_version"] >= row["m_version"]):
            # The values as they are now: later registry changes cannot alter them.
            row, model = newest, spark.createDataFrame([newest], model_columns(fresh).schema)
    except Exception as exc:  # a failed refresh keeps serving the previous model
        log.warning("model refresh failed, keeping version %s: %s", row and row["m_version"], exc)
    if row is None:
        raise LookupError("no servable model to score with")
    model.write.mode("overwrite").parquet(f"{cfg.served}/batch_id={batch_id}")
    _write_scored(batch, batch_id, cfg, lambda records: score_with_model(records, model))


def per_product_batch(batch: DataFrame, batch_id: int, cfg: ScorerConfig, models: DataFrame) -> None:
    pred = predict_expr(F.col("features"), F.col("_features"), F.col("_intercept"))

    def score(records):
        return records.join(models, records["product_id"] == models["_pid"], "left").select(
            "msg_offset",
            "product_id",
            "model_name",
            "model_version",
            F.when(F.col("model_version").isNotNull(), pred).alias("prediction"),
        )

    _write_scored(batch, batch_id, cfg, score)


def start(stream: DataFrame, handler, checkpoint: str, available_now: bool = True):
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_predictions(spark: SparkSession, cfg: ScorerConfig) -> DataFrame:
    return spark.read.parquet(cfg.predictions).drop("batch_id")
