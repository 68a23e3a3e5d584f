"""The history and live files themselves, made from raw price bars.

A bar's features come from what its product did until then, its label from the
price five minutes later.  Prices hold until the next bar, so a price at a time is
that of the latest bar up to it, however long ago.

A busy product can have a third of all bars.  So no step takes a product as a whole:
the latest bar before a time comes from one sorted sequence cut into ranges of
time, and the hourly figures from days that each bring the last hour before them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.config import TARGET, fresh_dir
from tidemark.operators.ordering import BUCKET_ROWS, prefix_max
from tidemark.plans import inputs
from tidemark.sources.bars import finite

MINUTE = 60_000
HOUR = 60 * MINUTE
DAY = 24 * HOUR
# What is asked of the price: how long after (or before) the bar.
AHEAD, SHORT, LONG = 5 * MINUTE, -5 * MINUTE, -HOUR


def usable_bars(bars: DataFrame) -> DataFrame:
    """Bars with a time and a price, without those that repeat an earlier line."""
    content = [c for c in bars.columns if c != "line_no"]
    once = bars.groupBy(*content).agg(F.min("line_no").alias("line_no"))
    return once.where(F.col("timestamp").isNotNull() & finite("close") & (F.col("close") > 0))


def _ticks(bars: DataFrame) -> DataFrame:
    """One row per product and time: the price that holds from then on, and the
    extremes and volume of its bars."""
    volume = F.when(finite("volume"), F.col("volume"))
    return bars.groupBy("product_id", "timestamp").agg(
        F.max_by("close", F.struct(F.col("source") == "live_bars", "line_no")).alias("price"),
        F.min("close").alias("low"),
        F.max("close").alias("high"),
        F.sum(volume).alias("volume"),
    )


def _prices_at(ticks: DataFrame, shifts: tuple[int, ...], bucket_rows: int) -> DataFrame:
    """For each tick, a map from shift to the price that held at its time plus the shift."""
    asks = ticks.select("product_id", "timestamp", F.explode(F.array(*map(F.lit, shifts))).alias("shift"))
    # Times doubled: a tick comes before a question about the same time.
    asks = asks.withColumn("_at", 2 * (F.col("timestamp") + F.col("shift")) + 1)
    known = ticks.select("product_id", (2 * F.col("timestamp")).alias("_at"), F.col("timestamp").alias("_time"))
    both = asks.unionByName(known, allowMissingColumns=True)
    found = prefix_max(both, "_at", "_time", "since", keys=("product_id",), bucket_rows=bucket_rows).where("shift is not null and since is not null")
    prices = found.alias("f").join(ticks.alias("t"), F.expr("f.product_id <=> t.product_id and f.since = t.timestamp"))
    pairs = F.map_from_entries(F.collect_list(F.struct("shift", "price")))
    return prices.groupBy(F.col("f.product_id").alias("product_id"), F.col("f.timestamp").alias("timestamp")).agg(pairs.alias("prices"))


def _last_hour(ticks: DataFrame) -> DataFrame:
    """Adds the extremes and the volume of the hour up to each tick."""
    day = F.floor(F.col("timestamp") / F.lit(DAY))
    # The last hour of a day belongs to the windows of the next day too.
    days = F.array_distinct(F.array(day, F.floor((F.col("timestamp") + F.lit(HOUR)) / F.lit(DAY))))
    hour = Window.partitionBy("product_id", "_day").orderBy("timestamp").rangeBetween(1 - HOUR, 0)
    return (
        ticks.withColumn("_day", F.explode(days))
        .withColumn("lowest", F.min("low").over(hour))
        .withColumn("highest", F.max("high").over(hour))
        .withColumn("volume_60m", F.sum("volume").over(hour))
        .where(F.col("_day") == day)
        .select("product_id", "timestamp", "lowest", "highest", "volume_60m")
    )


def label_and_describe(history: DataFrame, live: DataFrame, bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """Every usable bar of both files with its features and its label.

    The files form one history per product.  Of bars of one time the live ones are
    later than the others, then those with a higher line.  Features are null where
    the past does not reach back, the label where the product has no bar five
    minutes later or after.
    """
    bars = usable_bars(history).withColumn("source", F.lit("history_bars")).unionByName(
        usable_bars(live).withColumn("source", F.lit("live_bars"))
    )
    ticks = _ticks(bars).persist()
    ends = ticks.groupBy("product_id").agg(F.max("timestamp").alias("end"))
    same = lambda b, other: F.expr(f"{b}.product_id <=> {other}.product_id and {b}.timestamp = {other}.timestamp")
    joined = (
        bars.alias("b")
        .join(_last_hour(ticks).alias("h"), same("b", "h"))
        .join(_prices_at(ticks, (AHEAD, SHORT, LONG), bucket_rows).alias("p"), same("b", "p"), "left")
        .join(ends.alias("e"), F.expr("b.product_id <=> e.product_id"))
    )
    close = F.col("b.close")
    at = lambda shift: F.try_element_at("p.prices", F.lit(shift))
    later = F.when(F.col("e.end") >= F.col("b.timestamp") + F.lit(AHEAD), 100 * (at(AHEAD) / close - 1))
    return joined.select(
        "source",
        "b.line_no",
        "b.product_id",
        "b.timestamp",
        "b.close",
        (100 * (close / at(SHORT) - 1)).alias("change_5m"),
        (100 * (close / at(LONG) - 1)).alias("change_60m"),
        (100 * (F.col("h.highest") - F.col("h.lowest")) / close).alias("range_60m"),
        "h.volume_60m",
        later.alias(TARGET),
    )


def build_training_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Make both files from the raw bars, and write each as a headed CSV export in time order."""
    root = fresh_dir(spark, "training-files")
    rows = label_and_describe(inputs.history(spark, data_dir), inputs.live(spark, data_dir))
    rows.write.partitionBy("source").parquet(f"{root}/rows")
    rows = spark.read.schema(rows.schema).parquet(f"{root}/rows").select(rows.columns)
    for source in ("history_bars", "live_bars"):
        export = rows.where(F.col("source") == source).drop("source").orderBy("timestamp", "line_no")
        export.write.option("header", True).option("escape", '"').csv(f"{root}/{source}")
    return rows
