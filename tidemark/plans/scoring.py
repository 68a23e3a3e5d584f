"""Scoring jobs: bar files and topic records scored with registry models.

A model row's own feature list drives standardisation and the dot product
(``tidemark.operators.scoring``), so a model that lacks a column ignores it
and a model with extra features treats them as missing.  A single served
model is broadcast (it is one row); per-product models are joined on the
product, which the optimizer broadcasts when the model table is small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.config import GLOBAL_FAMILY, LIVE_FEATURES, TARGET, materialize
from tidemark.functions.json_codec import finite_double, number_field, with_parsed
from tidemark.functions.timefmt import parse_stamp
from tidemark.operators.ordering import BUCKET_ROWS, prefix_max
from tidemark.operators.scoring import attach_single_model, bar_values, predict_expr, standardize_expr
from tidemark.plans import inputs
from tidemark.plans.topics import feature_records
from tidemark.sources.registry import servable_versions
from tidemark.sources.topics import distinct_records


def _servable_global(spark: SparkSession, data_dir: str, family: str = GLOBAL_FAMILY) -> DataFrame:
    reg = inputs.registry(spark, data_dir).where((F.col("model_name") == family) & F.col("product_id").isNull())
    return servable_versions(reg, inputs.commits(spark, data_dir).where(F.col("model_name") == family))


def _predict_bars(model_cols=("features", "intercept")) -> F.Column:
    return predict_expr(bar_values(LIVE_FEATURES), F.col(model_cols[0]), F.col(model_cols[1]))


def standardize_live_with_served_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every live bar standardised with the stored moments of the served model."""
    model = inputs.served_model(spark, data_dir).select("features")
    rows = attach_single_model(inputs.live(spark, data_dir), model)
    values = bar_values(LIVE_FEATURES)
    return rows.select(
        "line_no", *[standardize_expr(values, F.col("features"), f).alias(f"z_{f}") for f in LIVE_FEATURES]
    )


def score_live_bars_with_served_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every live bar scored with the newest servable global model."""
    model = inputs.served_model(spark, data_dir).select("features", "intercept", F.col("version").alias("model_version"))
    rows = attach_single_model(inputs.live(spark, data_dir), model)
    return rows.select("line_no", _predict_bars().alias("prediction"), "model_version")


def score_history_with_served_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill predictions for every history bar with the served model."""
    model = inputs.served_model(spark, data_dir).select("features", "intercept", F.col("version").alias("model_version"))
    rows = attach_single_model(inputs.history(spark, data_dir), model)
    pred = _predict_bars()
    return rows.select(
        "line_no",
        pred.alias("prediction"),
        F.col(TARGET).alias("label"),
        (pred - F.col(TARGET)).alias("error"),
        "model_version",
    )


def shadow_score_previous_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every live bar scored with the newest servable global model and the one before."""
    sv = _servable_global(spark, data_dir)
    top2 = sv.orderBy(F.col("version").desc()).limit(2).select("version", "features", "intercept")
    if top2.count() < 2:
        raise LookupError("fewer than two servable global versions")
    # Two model rows at most: the pair is broadcast as one row.
    pair = top2.agg(
        F.max_by(F.struct("version", "features", "intercept"), "version").alias("new"),
        F.min_by(F.struct("version", "features", "intercept"), "version").alias("old"),
    )
    rows = inputs.live(spark, data_dir).crossJoin(F.broadcast(pair))
    values = bar_values(LIVE_FEATURES)
    new = predict_expr(values, F.col("new.features"), F.col("new.intercept"))
    old = predict_expr(values, F.col("old.features"), F.col("old.intercept"))
    return rows.select(
        "line_no",
        F.col("new.version").alias("new_version"),
        F.col("old.version").alias("old_version"),
        new.alias("new_prediction"),
        old.alias("old_prediction"),
        (new - old).alias("difference"),
    )


def product_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model of every product: its highest servable version across
    families, ties going to the later publication.  One row per product."""
    sv = servable_versions(inputs.registry(spark, data_dir), inputs.commits(spark, data_dir)).where(
        F.col("product_id").isNotNull()
    )
    best = sv.groupBy("product_id").agg(
        F.max_by(
            F.struct("model_name", "version", "features", "intercept"), F.struct("version", "published_at")
        ).alias("m")
    )
    return best.select(
        F.col("product_id").alias("_pid"),
        F.col("m.model_name").alias("model_name"),
        F.col("m.version").alias("model_version"),
        F.col("m.features").alias("_features"),
        F.col("m.intercept").alias("_intercept"),
    )


def score_live_bars_per_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every live bar scored with the newest servable model of its own product."""
    models = product_models(spark, data_dir)
    bars = inputs.live(spark, data_dir)
    rows = bars.join(models, bars["product_id"] == models["_pid"], "left")
    pred = predict_expr(bar_values(LIVE_FEATURES), F.col("_features"), F.col("_intercept"))
    return rows.select(
        "line_no",
        "product_id",
        "model_name",
        "model_version",
        F.when(F.col("model_version").isNotNull(), pred).alias("prediction"),
    )


# ----------------------------------------------------------------------------
# Point-in-time scoring of topic records.
# ----------------------------------------------------------------------------


def with_version_as_of(
    records: DataFrame, versions: DataFrame, bucket_rows: int = BUCKET_ROWS, keys: tuple[str, ...] = ()
) -> DataFrame:
    """Adds ``version``: the highest one committed at or before ``msg_timestamp``,
    among those with the same ``keys``.

    Commits and records form one sequence by time, commits first at equal
    times, and each record takes the running maximum of the versions before it.
    The work grows with the number of rows, not of pairs.  The sequence is read
    several times, so ``records`` are computed once and kept: pass only the columns
    that are needed.
    """
    at = 2 * F.unix_micros("msg_timestamp") + 1
    commits = versions.select(*keys, (2 * F.unix_micros("committed_at")).alias("_at"), F.col("version").alias("_version"))
    events = materialize(records.withColumn("_at", at).unionByName(commits, allowMissingColumns=True), "served-times")
    # Times of records are odd, those of commits even.
    served = prefix_max(events, "_at", "_version", "version", keys=keys, bucket_rows=bucket_rows)
    return served.where("_at is null or _at % 2 <> 0").drop("_at", "_version")


def _scored_records(spark: SparkSession, data_dir: str) -> DataFrame:
    capture = inputs.feature_capture(spark, data_dir)
    versions = _servable_global(spark, data_dir)
    served = with_version_as_of(capture.select("msg_timestamp").distinct(), versions)
    models = versions.select("version", F.col("features").alias("features_m"), "intercept", "trained_through")
    recs = feature_records(distinct_records(capture))
    joined = recs.join(served, "msg_timestamp", "left").join(models, "version", "left")
    pred = predict_expr(F.col("features"), F.col("features_m"), F.col("intercept"))
    return joined.select(
        "msg_offset",
        "msg_timestamp",
        F.col("version").alias("model_version"),
        F.when(F.col("version").isNotNull(), pred).alias("prediction"),
        "trained_through",
    )


def errors_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """The realised errors of every model on its own records: ``model_name,
    product_id, msg_offset, msg_timestamp, error``.

    A product's model meets the records of that product, a global one all; each
    record is scored by the model's highest version committed at its send time.
    """
    keys = ("model_name", "product_id")
    versions = servable_versions(inputs.registry(spark, data_dir), inputs.commits(spark, data_dir))
    models = versions.select(*keys).distinct()
    recs = feature_records(distinct_records(inputs.feature_capture(spark, data_dir))).join(
        labelled_values(spark, data_dir), "msg_offset"
    )
    own = recs.join(models.where("product_id is not null"), "product_id")
    # Every global model scores every record: one row for each is the work itself.
    shared = recs.drop("product_id").crossJoin(F.broadcast(models.where("product_id is null")))
    asked = own.unionByName(shared)
    served = with_version_as_of(asked.select(*keys, "msg_timestamp").distinct(), versions, keys=keys).where("version is not null")
    model = served.alias("s").join(
        versions.select(*keys, "version", F.col("features").alias("features_m"), "intercept").alias("v"),
        F.expr("s.model_name = v.model_name and s.product_id <=> v.product_id and s.version = v.version"),
    )
    scorers = model.select("s.model_name", "s.product_id", "s.msg_timestamp", "features_m", "intercept").alias("m")
    scored = asked.alias("a").join(
        scorers, F.expr("a.model_name = m.model_name and a.product_id <=> m.product_id and a.msg_timestamp = m.msg_timestamp")
    )
    error = predict_expr(F.col("features"), F.col("features_m"), F.col("intercept")) - F.col("label")
    return scored.select("a.model_name", "a.product_id", "msg_offset", "a.msg_timestamp", error.alias("error"))


def score_messages_point_in_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which model served each feature record: the newest servable global
    version committed at or before the record's send time."""
    return _scored_records(spark, data_dir).select("msg_offset", "model_version", "prediction")


def model_staleness(spark: SparkSession, data_dir: str) -> DataFrame:
    """How old the serving model's training data was when each record was sent."""
    rows = _scored_records(spark, data_dir).where(F.col("model_version").isNotNull())
    diff = F.unix_micros("msg_timestamp") - F.unix_micros(parse_stamp("trained_through"))
    whole_ms = F.when(diff >= 0, F.floor(diff / 1000)).otherwise(F.ceil(diff / 1000)).cast("long")
    return rows.select("msg_offset", "model_version", whole_ms.alias("staleness_ms"))


def labelled_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct labelled records whose payload is an object with a finite numeric label."""
    recs = with_parsed(distinct_records(inputs.label_capture(spark, data_dir)).select("msg_offset", "msg_value"))
    lab = recs.select("msg_offset", number_field("_o", TARGET).alias("label"))
    return lab.where(finite_double(F.col("label")))


def error_by_served_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Realised error of the feature records each registry version served."""
    scored = _scored_records(spark, data_dir).where(F.col("model_version").isNotNull())
    rows = scored.join(labelled_values(spark, data_dir), "msg_offset")
    err = F.col("prediction") - F.col("label")
    return rows.groupBy("model_version").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.abs(err)).alias("mae"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.min("msg_timestamp").alias("first_sent"),
        F.max("msg_timestamp").alias("last_sent"),
    )


# ----------------------------------------------------------------------------
# Reference SQL (DuckDB) for the bar scoring jobs.
# ----------------------------------------------------------------------------


def _bar_map_sql() -> str:
    names = ", ".join(f"'{f}'" for f in LIVE_FEATURES)
    vals = ", ".join(f'"{f}"::DOUBLE' for f in LIVE_FEATURES)
    return f"map([{names}], [{vals}])"


def _z_sql(x: str, f: str = "f") -> str:
    sd = f"sqrt({f}.m2 / {f}.n)"
    return (
        f"(CASE WHEN isfinite({x}) AND {f}.n > 0 AND {sd} > 1e-12 * abs({f}.mean) "
        f"THEN ({x} - {f}.mean) / {sd} ELSE 0.0 END)"
    )


def _pred_sql(features: str = "features", intercept: str = "intercept", x: str = "x") -> str:
    z = _z_sql(f"{x}[f.feature]")
    return f"({intercept} + coalesce(list_sum(list_transform({features}, lambda f: f.weight * {z})), 0.0))"


SERVED_GLOBAL_CTE = """
WITH dv AS (SELECT DISTINCT ON (model_name, product_id, version) * FROM model_registry),
     cm AS (SELECT model_name, batch_id, min(committed_at) AS committed_at FROM model_commits GROUP BY ALL),
     sv AS (
       SELECT dv.*, cm.committed_at FROM dv JOIN cm USING (model_name, batch_id)
       WHERE isfinite(intercept)
         AND coalesce(list_bool_and(list_transform(features, lambda f: f.weight IS NOT NULL AND isfinite(f.weight))), true)
     ),
     g AS (SELECT * FROM sv WHERE model_name = 'pc5m' AND product_id IS NULL),
     m AS (SELECT * FROM g ORDER BY version DESC LIMIT 1)
"""

STANDARDIZE_LIVE_WITH_SERVED_MODEL_SQL = (
    SERVED_GLOBAL_CTE
    + "SELECT line_no, "
    + ", ".join(
        "coalesce((SELECT " + _z_sql(f'b."{f}"::DOUBLE', "ff") + f" FROM (SELECT unnest(m.features) AS ff) WHERE ff.feature = '{f}'), 0.0) AS z_{f}"
        for f in LIVE_FEATURES
    )
    + " FROM live_bars b, m"
)

SCORE_LIVE_BARS_WITH_SERVED_MODEL_SQL = (
    SERVED_GLOBAL_CTE
    + f"SELECT line_no, {_pred_sql('m.features', 'm.intercept')} AS prediction, m.version AS model_version "
    + f"FROM (SELECT *, {_bar_map_sql()} AS x FROM live_bars) b, m"
)

SCORE_HISTORY_WITH_SERVED_MODEL_SQL = (
    SERVED_GLOBAL_CTE
    + f"SELECT line_no, p AS prediction, target_price_change_5_minutes AS label, "
    + "p - target_price_change_5_minutes AS error, v AS model_version FROM ("
    + f"SELECT b.*, {_pred_sql('m.features', 'm.intercept')} AS p, m.version AS v "
    + f"FROM (SELECT *, {_bar_map_sql()} AS x FROM history_bars) b, m)"
)

SHADOW_SCORE_PREVIOUS_VERSION_SQL = (
    SERVED_GLOBAL_CTE.replace("LIMIT 1", "LIMIT 1),\n     o AS (SELECT * FROM g WHERE version < (SELECT version FROM m) ORDER BY version DESC LIMIT 1")
    + "SELECT line_no, m.version AS new_version, o.version AS old_version, "
    + f"{_pred_sql('m.features', 'm.intercept')} AS new_prediction, {_pred_sql('o.features', 'o.intercept')} AS old_prediction, "
    + f"{_pred_sql('m.features', 'm.intercept')} - {_pred_sql('o.features', 'o.intercept')} AS difference "
    + f"FROM (SELECT *, {_bar_map_sql()} AS x FROM live_bars) b, m, o"
)

SCORE_LIVE_BARS_PER_PRODUCT_SQL = (
    SERVED_GLOBAL_CTE
    + """, pm AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY version DESC, published_at DESC) AS rn
                 FROM sv WHERE product_id IS NOT NULL) WHERE rn = 1
)
"""
    + "SELECT b.line_no, b.product_id, pm.model_name, pm.version AS model_version, "
    + f"CASE WHEN pm.version IS NOT NULL THEN {_pred_sql('pm.features', 'pm.intercept', 'b.x')} END AS prediction "
    + f"FROM (SELECT *, {_bar_map_sql()} AS x FROM live_bars) b LEFT JOIN pm ON b.product_id = pm.product_id"
)
