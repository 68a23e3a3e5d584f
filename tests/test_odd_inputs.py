import os

import pytest

from tidemark.config import fresh_dir
from tidemark.functions.json_codec import with_parsed
from tidemark.sources.bars import BAR_SCHEMA, read_bars
from tidemark.sources.registry import has_batches
from tidemark.streaming import realized


def test_text_after_the_value_is_no_json(spark):
    # Payloads made up for this test.
    good = ['{"a":1}', ' {"a":[1,2]} \n', '{"a":"]"}', '{"a":{"b":[]}}']
    bad = ['{"a":1}{"b":2}', '{"a":1}}', '{"a":1} junk"', '{"a":1}],[1', '{"a":1},{"b":2}', '{"a":1', "", None, '{"a":1}]', '{"a":[1]} junk']
    rows = with_parsed(spark.createDataFrame([(x,) for x in good + bad], "msg_value string")).collect()
    assert {r["msg_value"] for r in rows if r["_o"] is not None} == set(good)


def test_csv_columns_by_header(spark):
    path = fresh_dir(spark, "csv")
    row = [(7, "A-USD", 1719014160000, 1.5, "more")]
    bars = spark.createDataFrame(row, "line_no long, product_id string, timestamp long, open double, extra string")
    for field in BAR_SCHEMA:
        if field.name not in bars.columns:
            bars = bars.selectExpr("*", f"cast(null as {field.dataType.simpleString()}) as {field.name}")
    bars.select(sorted(bars.columns)).write.option("header", True).csv(path)
    got = read_bars(spark, path, "csv")
    assert got.columns == BAR_SCHEMA.names
    assert got.select("line_no", "product_id", "timestamp", "open").first()[:] == row[0][:4]
    bars.drop("close").write.option("header", True).csv(f"{path}-short")
    with pytest.raises(ValueError, match="close"):
        read_bars(spark, f"{path}-short", "csv")


def test_a_stop_during_the_first_write_leaves_no_batches(spark):
    path = fresh_dir(spark, "stopped")
    spark.range(1).write.parquet(f"{path}/batch_id=0/_temporary/0")
    assert not has_batches(spark, path)
    spark.range(1).write.parquet(f"{path}/batch_id=1")
    assert has_batches(spark, path)


def test_a_label_a_month_late_is_matched(spark):
    # Records made up for this test; the label's file arrives after the prediction's.
    root = fresh_dir(spark, "late")
    schema = "msg_offset long, msg_value string, msg_timestamp timestamp"
    row = lambda day, extra="": [(1, f'{{"timestamp": 1719014160000, "open": 2.0{extra}}}', day)]
    import datetime

    first, late = datetime.datetime(2024, 6, 1), datetime.datetime(2024, 7, 5)
    spark.createDataFrame(row(first), schema).write.parquet(f"{root}/features")
    spark.createDataFrame([], schema).write.parquet(f"{root}/labels")
    model = spark.sql(
        "select array(named_struct('feature','open','n',2L,'mean',1D,'m2',2D,'weight',1D)) m_features, 0D m_intercept, 1L m_version"
    )

    def run():
        stream = lambda name: spark.readStream.schema(schema).parquet(f"{root}/{name}")
        rows = realized.realized_errors(stream("features"), stream("labels"), model)
        writer = rows.writeStream.option("checkpointLocation", f"{root}/checkpoint").trigger(availableNow=True)
        writer.start(os.path.join(root, "out")).awaitTermination()

    run()
    label = ', "target_price_change_5_minutes": 0.5'
    spark.createDataFrame(row(late, label), schema).write.mode("append").parquet(f"{root}/labels")
    run()
    assert [r["label"] for r in spark.read.schema(realized.REALIZED_SCHEMA).parquet(f"{root}/out").collect()] == [0.5]
