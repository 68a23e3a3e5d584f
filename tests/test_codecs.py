import pytest
from pyspark.sql import functions as F

from tidemark.config import TARGET
from tidemark.functions.timefmt import format_epoch_ms
from tidemark.plans.topics import feature_records, label_records, rejects

T = TARGET
# Made-up payloads for the test, covering the odd cases a topic can carry.
PAYLOADS = [
    (0, '{"timestamp":1,"a":2.5,"c":true,"%s":1}' % T),
    (1, '{"timestamp":2,"d":"3","e":null,"f":[1],"g":{"x":1},"%s":0}' % T),
    (2, '{"timestamp":3,"a":1}'),
    (3, '{"a":1,"%s":1}' % T),
    (4, "{bad"),
    (5, "[1]"),
    (6, '{"a":NaN}'),
    (7, None),
    (8, '﻿{"timestamp":4,"%s":1}' % T),
    (9, '{"timestamp":5,"a":1,"a":7,"%s":"2"}' % T),
    (10, '{"timestamp":6,"%s":1}x' % T),
    (11, ""),
    (12, '  {"timestamp":7, "%s": -0.5}\n' % T),
]


@pytest.fixture(scope="module")
def records(spark):
    rows = [(o, v, None) for o, v in PAYLOADS]
    return spark.createDataFrame(rows, "msg_offset long, msg_value string, msg_timestamp timestamp")


def test_feature_records(records):
    got = {r["msg_offset"]: r for r in feature_records(records).collect()}
    assert set(got) == {0, 1, 2, 3, 9, 12}
    assert got[0]["features"] == {"timestamp": 1.0, "a": 2.5, "c": 1.0, T: 1.0}
    assert got[1]["features"] == {"timestamp": 2.0, T: 0.0}
    assert got[3]["timestamp"] is None
    assert got[9]["features"]["a"] == 7.0


def test_label_records(records):
    got = {r["msg_offset"]: r for r in label_records(records).collect()}
    assert set(got) == {0, 1, 12}
    assert got[0]["label"] == 1.0 and T not in got[0]["features"]
    assert got[12]["label"] == -0.5


def test_rejects_give_first_reason(records):
    reasons = {r["msg_offset"]: r["reason"] for r in rejects(records, "features_with_target").collect()}
    assert reasons == {
        2: "bad_label",
        3: "missing_timestamp",
        4: "malformed",
        5: "not_object",
        6: "malformed",
        7: "null_payload",
        8: "malformed",
        9: "bad_label",
        10: "malformed",
        11: "malformed",
    }
    feature_reasons = {r["msg_offset"] for r in rejects(records, "features").collect()}
    assert feature_reasons == {4, 5, 6, 7, 8, 10, 11}


@pytest.mark.parametrize(
    "ms,stamp",
    [
        (0.0, "1970-01-01 00:00:00.000000"),
        (-1.0, "1969-12-31 23:59:59.999000"),
        (1719014160000.0, "2024-06-21 23:56:00.000000"),
        (1719014160123.5, "2024-06-21 23:56:00.123500"),
        (1710037800000.0, "2024-03-10 02:30:00.000000"),
    ],
)
def test_format_epoch_ms(spark, ms, stamp):
    row = spark.createDataFrame([(ms,)], "ms double").select(format_epoch_ms(F.col("ms")).alias("s")).first()
    assert row["s"] == stamp
