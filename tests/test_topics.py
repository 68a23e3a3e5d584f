import json
import math
import os

import pyarrow.parquet as pq
import pytest

from tests.oracle import assert_same
from tidemark.plans import topics

TARGET = "target_price_change_5_minutes"


def _reject_constant(name):
    raise ValueError(name)


def strict_json(text):
    """RFC 8259 parse: no NaN/Infinity, no byte-order mark; later duplicate keys win."""
    return json.loads(text, parse_constant=_reject_constant)


def distinct(data_dir, table):
    t = pq.read_table(os.path.join(data_dir, f"{table}.parquet")).to_pylist()
    out = {}
    for r in t:
        out.setdefault(r["msg_offset"], r)
    return out


def parse(text):
    if text is None:
        return None, "null_payload"
    try:
        v = strict_json(text)
    except (ValueError, json.JSONDecodeError):
        return None, "malformed"
    if not isinstance(v, dict):
        return None, "not_object"
    return v, None


def is_number(v):
    return isinstance(v, (int, float)) and not isinstance(v, bool)


def numeric(obj, exclude=()):
    return {k: float(v) for k, v in obj.items() if k not in exclude and (is_number(v) or isinstance(v, bool))}


def close_maps(a, b):
    assert set(a) == set(b)
    for k in a:
        assert a[k] == pytest.approx(b[k], rel=1e-12), k


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def test_decode_feature_records(spark, folder):
    got = {r["msg_offset"]: r for r in topics.decode_feature_records(spark, folder).collect()}
    want = {}
    for off, r in distinct(folder, "feature_messages").items():
        obj, reason = parse(r["msg_value"])
        if obj is not None:
            want[off] = obj
    assert set(got) == set(want)
    for off, obj in want.items():
        g = got[off]
        ts = obj.get("timestamp")
        assert g["timestamp"] == (float(ts) if is_number(ts) else None)
        pid = obj.get("product_id")
        assert g["product_id"] == (pid if isinstance(pid, str) else None)
        close_maps(g["features"], numeric(obj))


def test_decode_label_records(spark, folder):
    got = {r["msg_offset"]: r for r in topics.decode_label_records(spark, folder).collect()}
    want = {}
    for off, r in distinct(folder, "label_messages").items():
        obj, _ = parse(r["msg_value"])
        if obj is None or not is_number(obj.get("timestamp")):
            continue
        y = obj.get(TARGET)
        if not is_number(y) or not math.isfinite(float(y)):
            continue
        want[off] = obj
    assert set(got) == set(want)
    for off, obj in want.items():
        assert got[off]["label"] == pytest.approx(float(obj[TARGET]))
        close_maps(got[off]["features"], numeric(obj, exclude=(TARGET,)))


def test_quarantine(spark, folder):
    got = {(r["topic"], r["msg_offset"]): r for r in topics.quarantine_bad_records(spark, folder).collect()}
    want = {}
    for topic, table in (("features", "feature_messages"), ("features_with_target", "label_messages")):
        for off, r in distinct(folder, table).items():
            obj, reason = parse(r["msg_value"])
            if reason is None and topic == "features_with_target":
                if not is_number(obj.get("timestamp")):
                    reason = "missing_timestamp"
                elif not (is_number(obj.get(TARGET)) and math.isfinite(float(obj[TARGET]))):
                    reason = "bad_label"
            if reason:
                want[(topic, off)] = (reason, r["msg_value"])
    assert set(got) == set(want)
    for k, (reason, value) in want.items():
        assert got[k]["reason"] == reason and got[k]["value"] == value


def test_payload_field_profile(spark, folder):
    got = {(r["topic"], r["field"]): r.asDict() for r in topics.payload_field_profile(spark, folder).collect()}
    want = {}
    for topic, table in (("features", "feature_messages"), ("features_with_target", "label_messages")):
        for off, r in sorted(distinct(folder, table).items()):
            obj, _ = parse(r["msg_value"])
            if obj is None:
                continue
            for k, v in obj.items():
                w = want.setdefault((topic, k), dict(records=0, as_number=0, as_boolean=0, as_string=0, as_null=0, as_nested=0, numeric_strings=0, first_offset=off))
                w["records"] += 1
                if isinstance(v, bool):
                    w["as_boolean"] += 1
                elif is_number(v):
                    w["as_number"] += 1
                elif isinstance(v, str):
                    w["as_string"] += 1
                    try:
                        f = float(v.strip())
                        import re

                        if re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", v.strip()) and math.isfinite(f):
                            w["numeric_strings"] += 1
                    except ValueError:
                        pass
                elif v is None:
                    w["as_null"] += 1
                else:
                    w["as_nested"] += 1
                w["first_offset"] = min(w["first_offset"], off)
    assert set(got) == set(want)
    for k, w in want.items():
        for col, val in w.items():
            assert got[k][col] == val, (k, col)


def test_label_delay_report(spark, folder):
    assert_same(topics.label_delay_report(spark, folder), folder, topics.LABEL_DELAY_REPORT_SQL)


def test_upsert_topic_captures(spark, folder):
    assert_same(topics.upsert_topic_captures(spark, folder), folder, topics.UPSERT_TOPIC_CAPTURES_SQL)


def test_skew(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    served = {i: parse(r["msg_value"])[0] for i, r in distinct(data_dir, "feature_messages").items()}
    learned = {i: parse(r["msg_value"])[0] for i, r in distinct(data_dir, "label_messages").items()}
    want = set()
    for i, b in learned.items():
        a = served.get(i)
        if a is None or b is None or not is_number(b.get("timestamp")) or not is_number(b.get(TARGET)) or not math.isfinite(b[TARGET]):
            continue
        x, y = numeric(a), numeric(b, (TARGET,))
        want |= {(i, k, x.get(k), y.get(k)) for k in {*x, *y} if x.get(k) != y.get(k)}
    got = [tuple(r) for r in topics.training_serving_skew(spark, data_dir).collect()]
    assert want and len(got) == len(set(got)) and set(got) == want


def test_skew_of_equal_numbers(spark):
    """Made-up records: zero has two signs, and a field can be on one side only."""
    table = lambda rows: spark.createDataFrame(rows, "msg_offset long, features map<string, double>")
    served = table([(1, {"a": 0.0, "b": 1.0}), (2, {"a": 1.0}), (4, {"a": 1.0})])
    learned = table([(1, {"a": -0.0, "c": 2.0}), (3, {"a": 5.0}), (4, {})])
    got = {tuple(r) for r in topics.feature_skew(served, learned).collect()}
    assert got == {(1, "b", 1.0, None), (1, "c", None, 2.0), (4, "a", 1.0, None)}


def test_decoder_takes_a_redelivered_record_once(spark):
    import tempfile

    from tidemark.streaming.decoder import decode_batch

    root = tempfile.mkdtemp(prefix="decoder-")
    # Records made up for the test; offset 2 holds no JSON.
    rows = [(k, "{" if k == 2 else '{"timestamp": %d, "product_id": "A", "open": 1}' % k, None) for k in range(6)]
    for batch_id, part in enumerate((rows[:4], rows[2:5], rows)):
        batch = spark.createDataFrame(part, "msg_offset long, msg_value string, msg_timestamp timestamp")
        decode_batch(batch, batch_id, f"{root}/records", f"{root}/rejects", f"{root}/seen", False)
    assert sorted(r["msg_offset"] for r in spark.read.parquet(f"{root}/records").collect()) == [0, 1, 3, 4, 5]
    assert [r["msg_offset"] for r in spark.read.parquet(f"{root}/rejects").collect()] == [2]


def test_parsed_topics_are_not_broadcast_by_their_estimated_size(spark, tmp_path):
    """The estimate for parsed payloads is far too low: only measured sides are broadcast."""
    rows = spark.range(5).selectExpr(
        "id as msg_offset", "binary(null) as msg_key", """'{"open": 1}' as msg_value""", "timestamp_seconds(id) as msg_timestamp"
    )
    for table in ("feature_messages", "label_messages"):
        rows.write.parquet(f"{tmp_path}/{table}.parquet")
    plan = topics.training_serving_skew(spark, str(tmp_path))._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan


def test_payload_is_split_into_fields_once(spark):
    """However many conditions a record has to meet, its fields are taken apart once."""
    columns = "id as msg_offset", "string(id) as msg_value", "timestamp_seconds(id) as msg_timestamp"
    plan = topics.label_records(spark.range(1).selectExpr(*columns))._jdf.queryExecution().optimizedPlan()
    assert plan.toString().count("as map<string,variant>") == 1
