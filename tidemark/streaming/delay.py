"""Delaying labels on a stream, and fanning bars out to two topics.

Bar ``i`` (within its key, if any) is released when bar ``i + delay - 1``
arrives; the newest ``delay - 1`` bars are held.  Each micro-batch
(``foreachBatch``) numbers its bars by line order, continuing from counters
kept in a state table, adds the bars held from earlier batches, releases
those whose partner bar has now arrived and writes the rest back as the new
held state.  Outputs and state are written under the batch id (overwriting),
and a batch's state counts only once its counters are written, so a replayed
or interrupted batch recomputes the same result.  Positions come from the
distributed ordinal operator; the held state is at most ``delay - 1`` bars per
key.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.config import DEFAULT_DELAY_TARGET
from tidemark.operators.ordering import assign_seq
from tidemark.operators.training import check_delay


@dataclass
class DelayConfig:
    state: str
    delay_target: int = DEFAULT_DELAY_TARGET
    keys: tuple[str, ...] = ()


@dataclass
class DelayStep:
    """One micro-batch's result: ``numbered`` new bars (``seq``, ``pseq``),
    ``released`` bars (``release_seq`` within the key, ``release_step``
    global), and the ``counters`` to commit."""

    numbered: DataFrame
    released: DataFrame
    counters: DataFrame


def _previous_state(spark: SparkSession, cfg: DelayConfig, batch_id: int):
    """The held bars and counters that the batch before this one left."""
    if batch_id == 0:
        return None, None
    held, counters = (spark.read.parquet(f"{cfg.state}/{part}/batch_id={batch_id - 1}") for part in ("held", "counters"))
    return held, counters


def _join_partner(released: DataFrame, pool: DataFrame, keys: list[str], lag: int) -> DataFrame:
    """Attach the global step of the bar ``lag`` positions later in the key."""
    partner = pool.select(
        *[F.col(k).alias(f"_p_{k}") for k in keys], F.col("pseq").alias("_ppseq"), F.col("seq").alias("release_step")
    )
    cond = [released[k].eqNullSafe(partner[f"_p_{k}"]) for k in keys]
    cond.append((released["pseq"] + F.lit(lag)) == partner["_ppseq"])
    out = released.join(partner, cond, "inner")
    return out.drop(*[f"_p_{k}" for k in keys], "_ppseq")


def delay_batch(batch: DataFrame, batch_id: int, cfg: DelayConfig) -> DelayStep:
    """Number one micro-batch of bars and release the delayed ones.

    Writes the new held bars; the caller writes its outputs and then
    ``commit_state``.
    """
    check_delay(cfg.delay_target)
    spark = batch.sparkSession
    lag = cfg.delay_target - 1
    keys = list(cfg.keys)
    numbered = assign_seq(batch, "line_no", seq_col="_bseq")
    if keys:
        numbered = assign_seq(numbered, "line_no", keys=keys, seq_col="_bpseq")
    held, counters = _previous_state(spark, cfg, batch_id)
    next_seq = 0
    key_next = None
    if counters is not None:
        next_seq = int(counters.where(F.col("_kind") == "global").first()["next"])
        if keys:
            key_next = counters.where(F.col("_kind") == "key").select(*keys, F.col("next").alias("_knext"))
    numbered = numbered.withColumn("seq", F.col("_bseq") + F.lit(next_seq))
    if keys:
        if key_next is not None:
            numbered = numbered.join(key_next, keys, "left")
        else:
            numbered = numbered.withColumn("_knext", F.lit(None).cast("long"))
        numbered = numbered.withColumn("pseq", F.col("_bpseq") + F.coalesce(F.col("_knext"), F.lit(0))).drop(
            "_knext", "_bpseq"
        )
    else:
        numbered = numbered.withColumn("pseq", F.col("seq"))
    numbered = numbered.drop("_bseq").persist()
    new_rows = numbered.count()
    pool = numbered.unionByName(held) if held is not None else numbered
    if keys:
        last = pool.groupBy(*keys).agg(F.max("pseq").alias("_last"))
        pool = pool.join(last, keys)
    else:
        pool = pool.withColumn("_last", F.lit(next_seq + new_rows - 1))
    released = _join_partner(pool.where(F.col("pseq") + F.lit(lag) <= F.col("_last")), pool, keys, lag)
    released = released.withColumn("release_seq", F.col("pseq") + F.lit(lag)).drop("_last")
    new_held = pool.where(F.col("pseq") + F.lit(lag) > F.col("_last")).drop("_last")
    new_held.write.mode("overwrite").parquet(f"{cfg.state}/held/batch_id={batch_id}")
    glob = spark.createDataFrame([(next_seq + new_rows, "global")], "next long, _kind string")
    if keys:
        kc = numbered.groupBy(*keys).agg((F.max("pseq") + 1).alias("next"))
        if key_next is not None:
            kc = kc.unionByName(key_next.withColumnRenamed("_knext", "next")).groupBy(*keys).agg(
                F.max("next").alias("next")
            )
        kc = kc.withColumn("_kind", F.lit("key"))
        for k in keys:
            glob = glob.withColumn(k, F.lit(None).cast(dict(kc.dtypes)[k]))
        counts = glob.unionByName(kc)
    else:
        counts = glob
    return DelayStep(numbered, released, counts)


def commit_state(step: DelayStep, cfg: DelayConfig, batch_id: int) -> None:
    """Write the batch's counters last: only then does its state count."""
    step.counters.write.mode("overwrite").parquet(f"{cfg.state}/counters/batch_id={batch_id}")
    step.numbered.unpersist()
