import datetime as dt
import json
import random

import pytest
from tidemark.config import fresh_dir
from tidemark.streaming.reorder import in_order

SCHEMA = "seq long, msg_value string, msg_timestamp timestamp"
SENT = dt.datetime(2024, 1, 1)


def test_releases_every_record_once_in_order(spark):
    """Any interleaving, with copies of waiting and of released records, and a repeated batch."""
    rng = random.Random(9)
    order = sorted(range(200), key=lambda i: i + rng.choice((0, 0, 60, 120)))
    buffer, arrived, released = fresh_dir(spark, "reorder-test"), set(), []
    for batch_id, at in enumerate(range(0, 200, 40)):
        part = order[at : at + 40] + rng.sample(order[: at + 40], 5)
        frame = spark.createDataFrame([(i, f"v{i}", SENT) for i in part], "msg_offset long, msg_value string, msg_timestamp timestamp")
        arrived |= set(part)
        want = next(i for i in range(201) if i not in arrived)
        for _ in range(1 + batch_id % 2):
            got = sorted(r["msg_offset"] for r in in_order(frame, batch_id, buffer).collect())
            assert got == list(range(len(released), want))
        released += got
    assert released == list(range(200))
