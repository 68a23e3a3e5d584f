"""Learning from a topic with several partitions as if it were one ordered log.

Each partition keeps its own order, but is read at its own pace, so records come
out of order.  The sender numbers them without gaps (``seq``).  A micro-batch
learns the records up to the first number that has not arrived; those beyond wait
in a table until it does, however far a partition lags.

After each micro-batch the buffer holds the next number to learn and the records
that wait.  A batch reads only what the one before it left, so its cost follows
the backlog and not the age of the stream, and a repeated batch finds what it
found the first time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.ordering import assign_seq
from tidemark.sources.topics import distinct_records
from tidemark.streaming.trainer import TrainerConfig, run_trainer, train_batch

WAITING_SCHEMA = "msg_offset long, msg_value string, msg_timestamp timestamp"


def in_order(batch: DataFrame, batch_id: int, buffer: str) -> DataFrame:
    """The records whose turn it is: those of ``batch`` and of the ``buffer`` that
    follow the last ones released without a gap.  The others go to the buffer.

    ``batch`` has ``msg_offset`` (the sender's number from 0), ``msg_value`` and
    ``msg_timestamp``.  Records that were released before are copies and dropped.
    """
    spark = batch.sparkSession
    due, known = 0, batch.select("msg_offset", "msg_value", "msg_timestamp")
    if batch_id > 0:
        due = spark.read.schema("due long").parquet(f"{buffer}/due/batch_id={batch_id - 1}").first()["due"]
        known = known.unionByName(spark.read.schema(WAITING_SCHEMA).parquet(f"{buffer}/waiting/batch_id={batch_id - 1}"))
    known = distinct_records(known.where(F.col("msg_offset") >= due))
    placed = assign_seq(known, "msg_offset", seq_col="_place").persist()
    turn = F.col("msg_offset") == F.col("_place") + F.lit(due)
    placed.where(~turn).drop("_place").write.mode("overwrite").parquet(f"{buffer}/waiting/batch_id={batch_id}")
    placed.where(turn).drop("_place").write.mode("overwrite").parquet(f"{buffer}/ready/batch_id={batch_id}")
    placed.unpersist()
    ready = spark.read.schema(WAITING_SCHEMA).parquet(f"{buffer}/ready/batch_id={batch_id}")
    after = spark.range(1).select(F.lit(due + ready.count()).cast("long").alias("due"))
    after.write.mode("overwrite").parquet(f"{buffer}/due/batch_id={batch_id}")
    return ready


def run_ordered_trainer(stream: DataFrame, cfg: TrainerConfig, buffer: str, checkpoint: str, available_now: bool = True):
    """Start a trainer that learns every record once, in the sender's order.

    ``stream`` has the sender's number as ``seq``, beside ``msg_value`` and
    ``msg_timestamp``.  ``buffer`` belongs to ``checkpoint``: a restart needs both.
    """

    def step(batch, batch_id, config):
        ready = in_order(batch.withColumnRenamed("seq", "msg_offset"), batch_id, buffer)
        train_batch(ready, batch_id, config)

    return run_trainer(stream, cfg, checkpoint, available_now, step=step)
