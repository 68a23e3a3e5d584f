"""Alarms on models that have become lastingly worse.

A record is a miss when forecasting no change would have been better than the
model.  The share of misses of a sound model stays where it was, so the sum of
each miss less the mean so far, and less a small allowance, keeps falling
(Page-Hinkley test).  When the sum has risen by ``limit`` above its lowest point,
the model misses more than it used to, and an alarm names the record where that
became certain and the last one at which all was well.

The test goes record by record in topic order, but needs only five numbers per
model, which each micro-batch hands to the next.  A record that arrives behind
later ones makes its model's test start again from the stored misses, so the order
of arrival does not matter.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.json_codec import numeric_fields, string_field, with_parsed
from tidemark.operators.scoring import predict_expr
from tidemark.streaming.realized import label_stream

ALLOWANCE = 0.05
LIMIT = 20.0

MODEL = ["model_name", "product_id"]
MISS_SCHEMA = "model_name string, product_id string, msg_offset long, miss boolean"
# Records and misses since the last alarm, the sum, its least value and where that was.
STATE_SCHEMA = "model_name string, product_id string, upto long, n long, misses long, total double, least double, good_until long"
ALARM_SCHEMA = "model_name string, product_id string, msg_offset long, n long, miss_share double, good_until long"


@dataclass
class AlarmConfig:
    """Where the alarms and what they rest on are kept, and how easily they come."""

    root: str
    allowance: float = ALLOWANCE
    limit: float = LIMIT


def labelled_records(features: DataFrame, labels: DataFrame) -> DataFrame:
    """Each usable feature record with its label, once both have arrived.

    Either side waits for the other without a time limit, as stream state.
    """
    once = with_parsed(features.dropDuplicates(["msg_offset"]).select("msg_offset", "msg_value")).where("_o is not null")
    records = once.select("msg_offset", string_field("_o", "product_id").alias("product_id"), numeric_fields("_o").alias("features"))
    return records.join(label_stream(labels), F.expr("msg_offset = l_offset")).select(*records.columns, "label")


def misses(records: DataFrame, models: DataFrame) -> DataFrame:
    """Whether each model's forecast of a record was worse than none.

    ``models`` has ``model_name, product_id, m_features, m_intercept``; one without
    a product scores all records, the others those of their product.
    """
    own = records.join(models.where("product_id is not null"), "product_id")
    # One global model: its single row goes to every record.
    shared = records.drop("product_id").crossJoin(F.broadcast(models.where("product_id is null")))
    error = predict_expr(F.col("features"), F.col("m_features"), F.col("m_intercept")) - F.col("label")
    return own.unionByName(shared).select(*MODEL, "msg_offset", (F.abs(error) > F.abs("label")).alias("miss"))


class Test:
    """The running test of one model."""

    def __init__(self, allowance: float, limit: float, n=0, misses=0, total=0.0, least=0.0, good_until=None):
        self.allowance, self.limit = allowance, limit
        self.state = n, misses, total, least, good_until

    def add(self, offsets, missed):
        """Take in further records, in order; yields an alarm's offset, records, share and last good offset."""
        import numpy as np

        while len(offsets):
            n, before, total, least, good_until = self.state
            count = n + np.arange(1, len(offsets) + 1)
            seen = before + np.cumsum(missed)
            sums = np.cumsum(np.append(total, missed - seen / count - self.allowance))[1:]
            lows = np.minimum.accumulate(np.append(least, sums))[1:]
            alarms = np.flatnonzero(sums - lows > self.limit)
            end = alarms[0] if len(alarms) else len(offsets) - 1
            at_least = np.flatnonzero(sums[: end + 1] == lows[end])
            if len(at_least):
                good_until = int(offsets[at_least[-1]])
            if len(alarms):
                yield int(offsets[end]), int(count[end]), float(seen[end] / count[end]), good_until
                self.state = 0, 0, 0.0, 0.0, None
            else:
                self.state = int(count[end]), int(seen[end]), float(sums[end]), float(lows[end]), good_until
            offsets, missed = offsets[end + 1 :], missed[end + 1 :]


def run_tests(rows: DataFrame, states: DataFrame, cfg: AlarmConfig) -> DataFrame:
    """Continue each model's test with ``rows``: its alarms, and its state as a row
    with ``upto``.  One task goes through a model's records, holding one batch."""
    same = F.expr("r.model_name = s.model_name and r.product_id <=> s.product_id")
    kept = [F.col(f"s.{c}") for c in ("n", "misses", "total", "least", "good_until")]
    joined = rows.alias("r").join(states.alias("s"), same, "left").select("r.model_name", "r.product_id", "msg_offset", "miss", *kept)
    ordered = joined.repartition(*MODEL).sortWithinPartitions(*MODEL, "msg_offset")
    columns = [*MODEL, "msg_offset", "n", "miss_share", "good_until", "upto", "misses", "total", "least"]

    def test(batches):
        import pandas as pd

        name, running, last = None, None, None
        missing = lambda v: None if pd.isna(v) else v

        def state():
            n, missed, total, least, good_until = running.state
            return (*name, None, n, None, good_until, last, missed, total, least)

        for batch in batches:
            out = []
            for key, part in batch.groupby(MODEL, dropna=False, sort=False):
                key = tuple(map(missing, key))
                if key != name:
                    if running:
                        out.append(state())
                    first = part.iloc[0]
                    start = () if pd.isna(first["n"]) else (int(first["n"]), int(first["misses"]), first["total"], first["least"], missing(first["good_until"]))
                    name, running = key, Test(cfg.allowance, cfg.limit, *start)
                offsets = part["msg_offset"].to_numpy()
                out += [(*name, *alarm, None, None, None, None) for alarm in running.add(offsets, part["miss"].to_numpy("i8"))]
                last = int(offsets[-1])
            yield pd.DataFrame(out, columns=columns, dtype=object)
        if running:
            yield pd.DataFrame([state()], columns=columns, dtype=object)

    schema = "model_name string, product_id string, msg_offset long, n long, miss_share double, good_until long, upto long, misses long, total double, least double"
    return ordered.mapInPandas(test, schema)


def alarm_batch(batch: DataFrame, batch_id: int, cfg: AlarmConfig, models: DataFrame) -> None:
    """One micro-batch: store its misses, go on with the tests, write all alarms so far.

    Each batch reads the states and alarms that the one before it left and writes
    its own, so a repeated batch gives the same tables.
    """
    spark = batch.sparkSession
    table = lambda name, schema, k: spark.read.schema(schema).parquet(f"{cfg.root}/{name}/batch_id={k}")
    empty = lambda schema: spark.createDataFrame([], schema)
    misses(batch, models).write.mode("overwrite").parquet(f"{cfg.root}/misses/batch_id={batch_id}")
    new = table("misses", MISS_SCHEMA, batch_id)
    states = table("states", STATE_SCHEMA, batch_id - 1) if batch_id else empty(STATE_SCHEMA)
    alarms = table("alarms", ALARM_SCHEMA, batch_id - 1) if batch_id else empty(ALARM_SCHEMA)

    def of(df, others, how):
        same = F.expr("a.model_name = b.model_name and a.product_id <=> b.product_id")
        return df.alias("a").join(others.alias("b"), same, how)

    first = new.groupBy(*MODEL).agg(F.min("msg_offset").alias("first"))
    late = of(states, first, "inner").where("first <= upto").select(*[f"a.{c}" for c in MODEL]).persist()
    rows = of(new, late, "left_anti")
    if not late.isEmpty():
        stored = spark.read.schema(f"{MISS_SCHEMA}, batch_id long").parquet(f"{cfg.root}/misses")
        rows = rows.unionByName(of(stored.where(F.col("batch_id") <= batch_id).drop("batch_id"), late, "left_semi"))
        states, alarms = of(states, late, "left_anti"), of(alarms, late, "left_anti")
    tested = run_tests(rows, states, cfg).persist()
    ended = tested.where("upto is not null")
    columns = [c.split()[0] for c in STATE_SCHEMA.split(", ")]
    of(states, ended, "left_anti").select(columns).unionByName(ended.select(columns)).write.mode("overwrite").parquet(
        f"{cfg.root}/states/batch_id={batch_id}"
    )
    found = tested.where("upto is null").select(alarms.columns)
    alarms.unionByName(found).write.mode("overwrite").parquet(f"{cfg.root}/alarms/batch_id={batch_id}")
    tested.unpersist()
    late.unpersist()


def read_alarms(spark, cfg: AlarmConfig) -> DataFrame:
    """The alarms as of the newest complete micro-batch."""
    batches = spark.read.schema(f"{ALARM_SCHEMA}, batch_id long").parquet(f"{cfg.root}/alarms")
    done = spark.read.schema(f"{STATE_SCHEMA}, batch_id long").parquet(f"{cfg.root}/states").agg(F.max("batch_id")).first()[0]
    return batches.where(F.col("batch_id") == F.lit(-1 if done is None else done)).drop("batch_id")
