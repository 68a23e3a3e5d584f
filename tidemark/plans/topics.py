"""Topic record jobs: decoding, quarantine, schema profiling, delivery lag and
the deduplicated record store.

Both topics carry JSON objects with an open schema: fields can appear
mid-stream, numbers can arrive as strings, and payloads can be broken.  A
record repeated under the same offset is one record.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.config import TARGET, TOPIC_FEATURES, TOPIC_LABELS, fresh_dir
from tidemark.functions.json_codec import (
    DECIMAL_TEXT,
    NUMBER_VARIANT,
    finite_double,
    number_field,
    numeric_fields,
    rejection_reason,
    string_field,
    with_parsed,
)
from tidemark.plans import inputs
from tidemark.sources.registry import path_exists
from tidemark.sources.topics import distinct_records

TOPIC_TABLES = ((TOPIC_FEATURES, "feature_messages"), (TOPIC_LABELS, "label_messages"))


def feature_records(records: DataFrame) -> DataFrame:
    """Usable feature records: ``msg_offset, msg_timestamp, timestamp,
    product_id, features`` (numeric fields, booleans as 0/1)."""
    parsed = with_parsed(records.select("msg_offset", "msg_timestamp", "msg_value"))
    return parsed.where(F.col("_o").isNotNull()).select(
        "msg_offset",
        "msg_timestamp",
        number_field("_o", "timestamp").alias("timestamp"),
        string_field("_o", "product_id").alias("product_id"),
        numeric_fields("_o").alias("features"),
    )


def label_records(records: DataFrame) -> DataFrame:
    """Learnable labelled records: ``msg_offset, msg_timestamp, timestamp,
    product_id, label, features`` (the label excluded from the features)."""
    parsed = with_parsed(records.select("msg_offset", "msg_timestamp", "msg_value")).where(F.col("_o").isNotNull())
    shaped = parsed.select(
        "msg_offset",
        "msg_timestamp",
        number_field("_o", "timestamp").alias("timestamp"),
        string_field("_o", "product_id").alias("product_id"),
        number_field("_o", TARGET).alias("label"),
        numeric_fields("_o", exclude=(TARGET,)).alias("features"),
    )
    return shaped.where(F.col("timestamp").isNotNull() & finite_double(F.col("label")))


def rejects(records: DataFrame, topic: str) -> DataFrame:
    """Records that cannot be used, with the first reason: ``topic,
    msg_offset, reason, value``."""
    reason = rejection_reason("msg_value", labelled=(topic == TOPIC_LABELS))
    return with_parsed(records.select("msg_offset", "msg_value")).select(
        F.lit(topic).alias("topic"), "msg_offset", reason.alias("reason"), F.col("msg_value").alias("value")
    ).where(F.col("reason").isNotNull())


def _decode(spark: SparkSession, data_dir: str, table: str, labelled: bool) -> DataFrame:
    """Decode a capture read as a stream from its earliest record; unusable
    records go to a rejects table beside the output."""
    from tidemark.config import configure_joins, table_path
    from tidemark.sources.topics import stream_capture
    from tidemark.streaming.decoder import run_decoder

    configure_joins(spark)
    root = fresh_dir(spark, f"decode-{table}")
    out = f"{root}/records"
    query = run_decoder(
        stream_capture(spark, table_path(data_dir, table)),
        out,
        f"{root}/rejects",
        f"{root}/seen",
        f"{root}/checkpoint",
        labelled,
    )
    query.awaitTermination()
    return spark.read.parquet(out).drop("batch_id")


def decode_feature_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each usable feature record with its numeric fields as a feature map."""
    return _decode(spark, data_dir, "feature_messages", False).select("msg_offset", "timestamp", "product_id", "features")


def decode_label_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each learnable labelled record with its features, label and time."""
    return _decode(spark, data_dir, "label_messages", True).select(
        "msg_offset", "timestamp", "product_id", "label", "features"
    )


def quarantine_bad_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every unusable record of both topics with the first reason it fails."""
    parts = []
    for topic, table in TOPIC_TABLES:
        recs = distinct_records(inputs.feature_capture(spark, data_dir) if table == "feature_messages" else inputs.label_capture(spark, data_dir))
        parts.append(rejects(recs, topic))
    return parts[0].unionByName(parts[1])


def _category(v: Column) -> Column:
    t = F.schema_of_variant(v)
    return (
        F.when(t.rlike(NUMBER_VARIANT), F.lit("number"))
        .when(t == "BOOLEAN", F.lit("boolean"))
        .when(t == "STRING", F.lit("string"))
        .when(t == "VOID", F.lit("null"))
        .otherwise(F.lit("nested"))
    )


def payload_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every topic and top-level field: how often it arrives as each JSON type.

    Fields are exploded per record and counted with one aggregation; the
    count combines map-side, so a common field does not load one reducer.
    """
    parts = []
    for topic, table in TOPIC_TABLES:
        cap = inputs.feature_capture(spark, data_dir) if table == "feature_messages" else inputs.label_capture(spark, data_dir)
        recs = with_parsed(distinct_records(cap).select("msg_offset", "msg_value"))
        parts.append(
            recs.select(F.lit(topic).alias("topic"), "msg_offset", "_o")
            .where(F.col("_o").isNotNull())
            .select("topic", "msg_offset", F.explode("_o").alias("field", "v"))
        )
    fields = parts[0].unionByName(parts[1])
    cat = _category(F.col("v"))
    text = F.regexp_replace(F.col("v").try_cast("string"), r"^[ \t\n\r\f\u000b]+|[ \t\n\r\f\u000b]+$", "")
    numeric_text = (cat == "string") & text.rlike(DECIMAL_TEXT) & finite_double(text.try_cast("double"))
    return fields.groupBy("topic", "field").agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(cat == "number", 1)).alias("as_number"),
        F.count(F.when(cat == "boolean", 1)).alias("as_boolean"),
        F.count(F.when(cat == "string", 1)).alias("as_string"),
        F.count(F.when(cat == "null", 1)).alias("as_null"),
        F.count(F.when(cat == "nested", 1)).alias("as_nested"),
        F.count(F.when(numeric_text, 1)).alias("numeric_strings"),
        F.min("msg_offset").alias("first_offset"),
    )


def label_delay_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each bar, the time between its feature record and its labelled record."""
    feats = distinct_records(inputs.feature_capture(spark, data_dir)).select(
        "msg_offset", F.col("msg_timestamp").alias("feature_sent")
    )
    labels = distinct_records(inputs.label_capture(spark, data_dir)).select(
        "msg_offset", F.col("msg_timestamp").alias("label_sent")
    )
    both = feats.join(labels, "msg_offset")
    delay = F.unix_micros("label_sent") - F.unix_micros("feature_sent")
    whole_ms = F.when(delay >= 0, F.floor(delay / 1000)).otherwise(F.ceil(delay / 1000)).cast("long")
    return both.select("msg_offset", "feature_sent", "label_sent", whole_ms.alias("delay_ms"))


def feature_skew(served: DataFrame, learned: DataFrame) -> DataFrame:
    """Every field whose value differs between two sets of records of one topic order.

    Both have ``msg_offset`` and a ``features`` map.  A field that only one of them
    has differs; numbers compare as doubles.
    """
    both = served.alias("s").join(learned.alias("l"), "msg_offset")
    names = F.array_union(F.map_keys("s.features"), F.map_keys("l.features"))
    value = lambda side, k: F.try_element_at(F.col(f"{side}.features"), k)
    fields = F.transform(names, lambda k: F.struct(k.alias("field"), value("s", k).alias("served"), value("l", k).alias("learned")))
    return both.select("msg_offset", F.inline(F.filter(fields, lambda f: ~f["served"].eqNullSafe(f["learned"]))))


def training_serving_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the trainer learned differently from what the predictor was given for the same bar."""
    served = feature_records(distinct_records(inputs.feature_capture(spark, data_dir)))
    learned = label_records(distinct_records(inputs.label_capture(spark, data_dir)))
    return feature_skew(served.select("msg_offset", "features"), learned.select("msg_offset", "features"))


LABEL_DELAY_REPORT_SQL = """
WITH f AS (SELECT msg_offset, min(msg_timestamp) AS feature_sent FROM feature_messages GROUP BY ALL),
     l AS (SELECT msg_offset, min(msg_timestamp) AS label_sent FROM label_messages GROUP BY ALL)
SELECT msg_offset, feature_sent, label_sent,
       CAST(trunc((epoch_us(label_sent) - epoch_us(feature_sent)) / 1000) AS BIGINT) AS delay_ms
FROM f JOIN l USING (msg_offset)
"""


# ----------------------------------------------------------------------------
# The record store: one row per (topic, offset), merged incrementally.
# ----------------------------------------------------------------------------

# Offsets per storage partition of the record store.
OFFSET_BLOCK = 1 << 20


def merge_records(spark: SparkSession, table_path: str, records: DataFrame, topic: str | Column) -> int:
    """Insert records whose ``(topic, msg_offset)`` is not yet in the store.

    Rows sharing a key are copies, so an insert-if-absent merge is an upsert.
    The store is partitioned by topic and offset block; a merge reads only
    the partitions its keys fall in, so its cost follows the new data, not
    the store.  Re-merging any slice of earlier input adds nothing.  Returns
    the number of inserted rows.
    """
    topic_col = F.lit(topic) if isinstance(topic, str) else topic
    incoming = (
        records.select(
            topic_col.alias("topic"),
            "msg_offset",
            "msg_value",
            "msg_timestamp",
        )
        .groupBy("topic", "msg_offset", "msg_value")
        .agg(F.min("msg_timestamp").alias("msg_timestamp"))
        .withColumn("offset_block", F.floor(F.col("msg_offset") / F.lit(OFFSET_BLOCK)).cast("long"))
    )
    if path_exists(spark, f"{table_path}/_SUCCESS"):
        touched = incoming.select("topic", "offset_block").distinct()
        stored = spark.read.parquet(table_path)
        # Joining on the partition columns lets dynamic partition pruning skip
        # every stored block the new records do not touch.  It takes a broadcast:
        # one small row per block.
        existing = stored.join(F.broadcast(touched), ["topic", "offset_block"], "left_semi").select("topic", "msg_offset")
        incoming = incoming.join(existing, ["topic", "msg_offset"], "left_anti")
    incoming = incoming.persist()
    inserted = incoming.count()
    if inserted:
        incoming.write.mode("append").partitionBy("topic", "offset_block").parquet(table_path)
    incoming.unpersist()
    return inserted


def run_record_merge(records_stream: DataFrame, table_path: str, topic: str, checkpoint: str, available_now: bool = True):
    """Merge a stream of capture files into the record store as they arrive.

    Each micro-batch is one ``merge_records`` call; since the merge inserts
    only absent keys, a replayed micro-batch changes nothing.
    """
    spark = records_stream.sparkSession
    writer = records_stream.writeStream.foreachBatch(
        lambda df, bid: merge_records(spark, table_path, df, topic)
    ).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_record_store(spark: SparkSession, table_path: str) -> DataFrame:
    return spark.read.parquet(table_path).select("topic", "msg_offset", "msg_value", "msg_timestamp")


def upsert_topic_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge both captures into one record table keyed by topic and offset.

    The first half of each capture is merged as a table; then both captures
    are read as streams of files and merged incrementally, overlapping what
    is already stored; then the feature capture is merged once more.  The
    overlaps leave the table unchanged.
    """
    from tidemark.config import table_path
    from tidemark.sources.topics import stream_capture

    root = fresh_dir(spark, "record-store")
    store = root + "/records"
    feats = inputs.feature_capture(spark, data_dir)
    labels = inputs.label_capture(spark, data_dir)
    mid_f = feats.agg(F.percentile_approx("msg_offset", 0.5)).first()[0] or 0
    mid_l = labels.agg(F.percentile_approx("msg_offset", 0.5)).first()[0] or 0
    merge_records(spark, store, feats.where(F.col("msg_offset") <= mid_f), TOPIC_FEATURES)
    merge_records(spark, store, labels.where(F.col("msg_offset") <= mid_l), TOPIC_LABELS)
    for topic, table in TOPIC_TABLES:
        stream = stream_capture(spark, table_path(data_dir, table))
        query = run_record_merge(stream, store, topic, f"{root}/checkpoint-{topic}")
        query.awaitTermination()
    merge_records(spark, store, feats, TOPIC_FEATURES)
    return read_record_store(spark, store)


UPSERT_TOPIC_CAPTURES_SQL = """
SELECT 'features' AS topic, msg_offset, any_value(msg_value) AS msg_value, min(msg_timestamp) AS msg_timestamp
FROM feature_messages GROUP BY msg_offset
UNION ALL
SELECT 'features_with_target', msg_offset, any_value(msg_value), min(msg_timestamp)
FROM label_messages GROUP BY msg_offset
"""
