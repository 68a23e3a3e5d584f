"""Topic records: the feature topic and the delayed labelled topic.

A record has an offset, an optional key, a UTF-8 JSON payload and a send
time.  Records can come from a captured table, from a folder of capture
files read as a stream, or from Kafka.  Redelivered records repeat an
offset with the same content, so every reader deduplicates on the offset.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CAPTURE_SCHEMA = T.StructType(
    [
        T.StructField("msg_offset", T.LongType()),
        T.StructField("msg_key", T.BinaryType()),
        T.StructField("msg_value", T.StringType()),
        T.StructField("msg_timestamp", T.TimestampType()),
    ]
)


def read_capture(spark: SparkSession, path: str) -> DataFrame:
    """Read a captured topic table (Parquet) with the capture schema."""
    return spark.read.schema(CAPTURE_SCHEMA).parquet(path)


def stream_capture(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read capture files as a stream, from the earliest file.

    ``path`` is a folder of capture files, or a single capture file.
    """
    reader = spark.readStream.schema(CAPTURE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    if os.path.isfile(path):
        folder, name = os.path.split(path)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def stream_kafka(spark: SparkSession, servers: str, topic: str, starting: str = "earliest") -> DataFrame:
    """Subscribe to a Kafka topic and shape records like a capture.

    Requires the Kafka connector on the classpath.  ``starting`` is
    ``earliest`` for the trainer and ``latest`` for a scorer that only
    serves new records.  The offset is the partition-local offset, so a
    totally ordered replay needs a one-partition topic or a ``seq`` field in
    the payload.
    """
    raw = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting)
        .load()
    )
    return raw.select(
        F.col("offset").alias("msg_offset"),
        F.col("key").alias("msg_key"),
        F.col("value").cast("string").alias("msg_value"),
        F.col("timestamp").alias("msg_timestamp"),
    )


def distinct_records(captured: DataFrame) -> DataFrame:
    """One row per offset.

    Rows repeating an offset are copies of one record.  Grouping on the
    offset and the payload keeps the aggregation buffer fixed-width (the
    earliest send time), so it runs as a hash aggregate, combined map-side
    before the shuffle.
    """
    return captured.groupBy("msg_offset", "msg_value").agg(F.min("msg_timestamp").alias("msg_timestamp"))


def write_topic(records: DataFrame, path: str, mode: str = "append") -> None:
    """Publish records (a ``value`` string column, optional ``key``) to a folder topic."""
    records.write.mode(mode).parquet(path)


def write_kafka(records: DataFrame, servers: str, topic: str) -> None:
    """Publish records with a ``value`` column to Kafka; the key stays null."""
    (
        records.select(F.col("value").cast("string"))
        .write.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("topic", topic)
        .save()
    )
