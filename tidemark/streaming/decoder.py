"""Decoding a topic stream into records and rejects.

Each micro-batch (``foreachBatch``) deduplicates its records on the offset,
writes the unusable ones with their first reason to the rejects table and
the decoded ones to the records table, both under the batch id (overwriting,
so a replayed batch replaces its output).  Offsets that an earlier batch had
are skipped; which those are is kept as ranges in the ``seen`` folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tidemark.config import TOPIC_FEATURES, TOPIC_LABELS
from tidemark.plans.topics import feature_records, label_records, rejects
from tidemark.sources.topics import distinct_records
from tidemark.streaming.offsets import first_seen, keep_ranges


def decode_batch(batch: DataFrame, batch_id: int, out: str, rejects_path: str, seen: str, labelled: bool) -> None:
    # Both outputs read the deduplicated records: keep them for the batch.
    recs = first_seen(distinct_records(batch), batch_id, seen).persist()
    topic = TOPIC_LABELS if labelled else TOPIC_FEATURES
    rejects(recs, topic).write.mode("overwrite").parquet(f"{rejects_path}/batch_id={batch_id}")
    good = label_records(recs) if labelled else feature_records(recs)
    good.write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")
    keep_ranges(recs, batch_id, seen)
    recs.unpersist()


def run_decoder(
    stream: DataFrame, out: str, rejects_path: str, seen: str, checkpoint: str, labelled: bool, available_now: bool = True
):
    """Start decoding a stream of topic records; returns the query.

    ``seen`` belongs to ``checkpoint``: a restart needs both.
    """
    writer = stream.writeStream.foreachBatch(
        lambda df, bid: decode_batch(df, bid, out, rejects_path, seen, labelled)
    ).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
