"""Bar file profiling: ordering, stamps, defects, moments, quantiles, drift.

These jobs prepare and check the bar files before and around training:
numbering lines densely in file order, the bootstrap model's stamp, file
defects, the scaler state, outlier quantiles and daily feature drift.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.config import DEFAULT_CHUNK, HISTORY_FEATURES, TARGET
from tidemark.functions.timefmt import format_epoch_ms as stamp_of
from tidemark.operators.fold import LEARN, FoldSpec, make_events, run_fold
from tidemark.operators.ordering import assign_chunks, assign_seq, prefix_max
from tidemark.plans import inputs
from tidemark.sources.bars import BAR_SCHEMA, feature_value, finite

QUANTILES = (0.001, 0.01, 0.5, 0.99, 0.999)
DRIFT_FEATURES = ("open", "high", "low", "close", "volume", "trade_count", "vwap", "spread_bps", "rsi_14", TARGET)
NON_FINITE_CHECKED = ("open", "high", "low", "close", "volume", "vwap", "spread_bps", "rsi_14")


def order_history_into_chunks(spark: SparkSession, data_dir: str, size: int = DEFAULT_CHUNK) -> DataFrame:
    """Number history lines densely in file order and cut them into training chunks."""
    if size < 1:
        raise ValueError("chunk size must be at least 1")
    numbered = assign_chunks(assign_seq(inputs.history(spark, data_dir), "line_no"), size)
    return numbered.select("seq", "line_no", "chunk", "timestamp", TARGET)


ORDER_HISTORY_INTO_CHUNKS_SQL = """
SELECT row_number() OVER (ORDER BY line_no) - 1 AS seq, line_no,
       (row_number() OVER (ORDER BY line_no) - 1) // 1024 AS chunk,
       "timestamp", target_price_change_5_minutes
FROM history_bars
"""


def format_epoch_ms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each history bar's time as the model-stamp string (UTC, microseconds)."""
    return inputs.history(spark, data_dir).select("line_no", stamp_of(F.col("timestamp")).alias("stamp"))


FORMAT_EPOCH_MS_SQL = """
SELECT line_no, strftime(make_timestamp(CAST("timestamp" AS BIGINT) * 1000), '%Y-%m-%d %H:%M:%S.%f') AS stamp
FROM history_bars
"""


def history_model_stamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """The bootstrap model's cut-off: the last learned row by file position,
    next to the latest time among learned rows."""
    learned = inputs.history(spark, data_dir).where(finite(TARGET) & F.col("timestamp").isNotNull())
    row = learned.agg(
        F.max("line_no").alias("line_no"),
        F.max_by("timestamp", "line_no").alias("ts"),
        F.max("timestamp").alias("max_ts"),
    )
    if row.where(F.col("line_no").isNotNull()).limit(1).count() == 0:
        raise ValueError("no learned history row has a timestamp")
    return row.select("line_no", stamp_of(F.col("ts")).alias("stamp"), stamp_of(F.col("max_ts")).alias("max_stamp"))


HISTORY_MODEL_STAMP_SQL = """
SELECT max(line_no) AS line_no,
       strftime(make_timestamp(arg_max("timestamp", line_no) * 1000), '%Y-%m-%d %H:%M:%S.%f') AS stamp,
       strftime(make_timestamp(max("timestamp") * 1000), '%Y-%m-%d %H:%M:%S.%f') AS max_stamp
FROM history_bars
WHERE isfinite(target_price_change_5_minutes) AND "timestamp" IS NOT NULL
"""


def _bar_defects(bars: DataFrame, name: str) -> DataFrame:
    """One row of defect counts for a bar file."""
    late = prefix_max(bars, "line_no", "timestamp", "_prev_max")
    is_late = F.col("timestamp").isNotNull() & F.col("_prev_max").isNotNull() & (F.col("timestamp") < F.col("_prev_max"))
    content = [c.name for c in BAR_SCHEMA.fields if c.name != "line_no"]
    # Lines equal in every column but line_no: each group of copies counts all
    # but its first line.  Grouping treats nulls as equal and NaN as equal.
    groups = bars.groupBy(*content).agg(F.count(F.lit(1)).alias("_copies"))
    repeated = groups.agg(F.coalesce(F.sum(F.col("_copies") - 1), F.lit(0)).alias("repeated_rows"))
    non_finite = None
    for c in NON_FINITE_CHECKED:
        v = F.col(c)
        bad = v.isNotNull() & (F.isnan(v) | (F.abs(v) == F.lit(float("inf"))))
        non_finite = bad if non_finite is None else non_finite | bad
    odd_id = F.col("product_id") != F.upper(F.regexp_replace("product_id", r"^\s+|\s+$", ""))
    label = F.col(TARGET)
    counts = late.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("timestamp").isNull(), 1)).alias("null_timestamp"),
        F.count(F.when(is_late, 1)).alias("late_rows"),
        F.count(F.when(label.isNull(), 1)).alias("null_label"),
        F.count(F.when(label.isNotNull() & (F.isnan(label) | (F.abs(label) == F.lit(float("inf")))), 1)).alias("nan_label"),
        F.count(F.when(non_finite, 1)).alias("non_finite_features"),
        F.count(F.when(odd_id, 1)).alias("odd_product_ids"),
        F.countDistinct("product_id").alias("products"),
    )
    return counts.crossJoin(F.broadcast(repeated)).select(
        F.lit(name).alias("file"),
        "rows",
        "null_timestamp",
        "late_rows",
        "repeated_rows",
        "null_label",
        "nan_label",
        "non_finite_features",
        "odd_product_ids",
        "products",
    )


def validate_history_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Defect profile of each bar file before training."""
    return _bar_defects(inputs.history(spark, data_dir), "history_bars").unionByName(
        _bar_defects(inputs.live(spark, data_dir), "live_bars")
    )


def _validate_sql(table: str) -> str:
    content = "product_id, exchange, \"timestamp\", open, high, low, close, volume, trade_count, vwap, spread_bps, rsi_14, buy_dominant, source_note, target_price_change_5_minutes"
    nf = " OR ".join(f"({c} IS NOT NULL AND NOT isfinite({c}))" for c in NON_FINITE_CHECKED)
    return f"""
SELECT '{table}' AS file, count(*) AS rows,
       count(*) FILTER (WHERE "timestamp" IS NULL) AS null_timestamp,
       count(*) FILTER (WHERE "timestamp" < prev_max) AS late_rows,
       (SELECT count(*) - count(DISTINCT ({content})) FROM {table}) AS repeated_rows,
       count(*) FILTER (WHERE target_price_change_5_minutes IS NULL) AS null_label,
       count(*) FILTER (WHERE NOT isfinite(target_price_change_5_minutes)) AS nan_label,
       count(*) FILTER (WHERE {nf}) AS non_finite_features,
       count(*) FILTER (WHERE product_id <> upper(trim(product_id, ' ' || chr(9) || chr(10) || chr(13)))) AS odd_product_ids,
       count(DISTINCT product_id) AS products
FROM (SELECT *, max("timestamp") OVER (ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_max
      FROM {table})
"""


VALIDATE_HISTORY_FILE_SQL = _validate_sql("history_bars") + " UNION ALL " + _validate_sql("live_bars")


def _moments(bars: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """count / mean / m2 per feature over learnable rows, as one aggregation."""
    learn = bars.where(finite(TARGET))
    aggs = []
    for f in HISTORY_FEATURES:
        v = feature_value(f)
        aggs.append(
            F.struct(
                F.lit(f).alias("feature"),
                F.count(v).alias("n"),
                F.avg(v).alias("mean"),
                (F.var_pop(v) * F.count(v)).alias("m2"),
            ).alias(f)
        )
    wide = learn.groupBy(*keys).agg(*aggs)
    return wide.select(*keys, F.explode(F.array(*[F.col(f) for f in HISTORY_FEATURES])).alias("s")).select(
        *keys, "s.feature", "s.n", "s.mean", "s.m2"
    )


def feature_moments_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The scaler state after history: n, mean and m2 of every feature."""
    return _moments(inputs.history(spark, data_dir), ())


def feature_moments_per_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """The scaler state of every history feature per product."""
    return _moments(inputs.history(spark, data_dir), ("product_id",))


def _moments_sql(keys: str) -> str:
    parts = []
    for f in HISTORY_FEATURES:
        v = f'CASE WHEN isfinite("{f}") THEN "{f}"::DOUBLE END'
        sel = f"{keys + ', ' if keys else ''}'{f}' AS feature, count({v}) AS n, avg({v}) AS mean, var_pop({v}) * count({v}) AS m2"
        group = f" GROUP BY {keys}" if keys else ""
        parts.append(f"SELECT {sel} FROM history_bars WHERE isfinite(target_price_change_5_minutes){group}")
    return " UNION ALL ".join(parts)


FEATURE_MOMENTS_HISTORY_SQL = _moments_sql("")
FEATURE_MOMENTS_PER_PRODUCT_SQL = _moments_sql("product_id")


def feature_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate per-feature quantiles of the history bars.

    One pass: every feature's sketch is built in the same aggregation, and
    the sketches merge across partitions, so no task sorts a column.
    """
    feats = HISTORY_FEATURES + (TARGET,)
    qs = F.array(*[F.lit(q) for q in QUANTILES])
    bars = inputs.history(spark, data_dir)
    aggs = []
    for f in feats:
        v = feature_value(f)
        aggs += [F.percentile_approx(v, qs, 10000).alias(f"q_{f}"), F.count(v).alias(f"n_{f}")]
    wide = bars.agg(*aggs)
    rows = F.array(
        *[F.struct(F.lit(f).alias("feature"), F.col(f"q_{f}").alias("values"), F.col(f"n_{f}").alias("n")) for f in feats]
    )
    long = wide.select(F.explode(rows).alias("r")).select("r.feature", "r.values", "r.n")
    return long.select("feature", F.posexplode("values").alias("i", "value"), "n").select(
        "feature", F.element_at(qs, F.col("i") + 1).alias("q"), "value", "n"
    )


def feature_drift_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily mean and population variance of every feature across both files."""
    hist = inputs.history(spark, data_dir).withColumn("_src", F.lit("history"))
    live = inputs.live(spark, data_dir).withColumn("_src", F.lit("live"))
    bars = hist.unionByName(live).where(F.col("timestamp").isNotNull())
    day = F.to_date(F.timestamp_millis("timestamp")).alias("day")
    aggs = [
        F.min("_src").alias("_smin"),
        F.max("_src").alias("_smax"),
    ]
    for f in DRIFT_FEATURES:
        v = feature_value(f)
        aggs.append(
            F.struct(F.lit(f).alias("feature"), F.count(v).alias("n"), F.avg(v).alias("mean"), F.var_pop(v).alias("variance")).alias(f)
        )
    wide = bars.groupBy(day).agg(*aggs)
    source = F.when(F.col("_smin") == F.col("_smax"), F.col("_smin")).otherwise(F.lit("both"))
    long = wide.select("day", source.alias("source"), F.explode(F.array(*[F.col(f) for f in DRIFT_FEATURES])).alias("s"))
    return long.where(F.col("s.n") > 0).select("day", "s.feature", "s.n", "s.mean", "s.variance", "source")


def _drift_sql() -> str:
    parts = []
    for f in DRIFT_FEATURES:
        v = f'CASE WHEN isfinite("{f}") THEN "{f}"::DOUBLE END'
        parts.append(
            f"""SELECT day, '{f}' AS feature, count({v}) AS n, avg({v}) AS mean, var_pop({v}) AS variance,
       CASE WHEN min(src) = max(src) THEN min(src) ELSE 'both' END AS source
FROM b GROUP BY day HAVING count({v}) > 0"""
        )
    return (
        """WITH b AS (
  SELECT *, CAST(make_timestamp("timestamp" * 1000) AS DATE) AS day, 'history' AS src FROM history_bars WHERE "timestamp" IS NOT NULL
  UNION ALL BY NAME
  SELECT *, CAST(make_timestamp("timestamp" * 1000) AS DATE) AS day, 'live' AS src FROM live_bars WHERE "timestamp" IS NOT NULL)
"""
        + " UNION ALL ".join(parts)
    )


FEATURE_DRIFT_BY_DAY_SQL = _drift_sql()


def running_standardize_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise each learnable history row with the moments of all learnable
    rows up to and including it, as online training sees them.

    This is the scaler half of the ordered fold: the same blocked scan
    supplies each block's starting moments, and each block is finished in
    order.  The parameters are not needed, so the learning rate is zero.
    """
    bars = inputs.history(spark, data_dir)
    numbered = assign_seq(bars.where(finite(TARGET)), "line_no")
    spec = FoldSpec(features=HISTORY_FEATURES, eta=0.0, listed=HISTORY_FEATURES)
    values = {f: F.col(f).cast("double") for f in HISTORY_FEATURES}
    events = make_events(numbered, spec, F.col("seq"), F.lit(LEARN), F.col("line_no"), F.col("timestamp"), F.col(TARGET), values)
    res = run_fold(events, spec, want_final=False, want_standardized=True)
    z = res.standardized
    return z.select(
        F.col("id").alias("line_no"),
        *[F.col("z")[i].alias(f"z_{f}") for i, f in enumerate(HISTORY_FEATURES)],
    )


def _running_sql() -> str:
    cols = []
    inner = []
    for f in HISTORY_FEATURES:
        v = f'CASE WHEN isfinite("{f}"::DOUBLE) THEN "{f}"::DOUBLE END'
        inner.append(f'{v} AS x_{f}, avg({v}) OVER w AS mu_{f}, sqrt(var_pop({v}) OVER w) AS sd_{f}')
        cols.append(
            f"CASE WHEN x_{f} IS NOT NULL AND sd_{f} > 1e-12 * abs(mu_{f}) THEN (x_{f} - mu_{f}) / sd_{f} ELSE 0.0 END AS z_{f}"
        )
    return (
        "SELECT line_no, " + ", ".join(cols) + " FROM (SELECT line_no, " + ", ".join(inner)
        + " FROM history_bars WHERE isfinite(target_price_change_5_minutes)"
        + " WINDOW w AS (ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))"
    )


RUNNING_STANDARDIZE_HISTORY_SQL = _running_sql()
