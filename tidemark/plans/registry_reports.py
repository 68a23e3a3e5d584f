"""Registry reads and health reports.

The registry is an append-only table of model versions with commit markers
(see ``tidemark.sources.registry``).  These jobs answer the questions a
serving system and its operators ask of it: which version is newest, which
may be served, when each version was live, and how the models move.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.timefmt import parse_stamp
from tidemark.plans import inputs
from tidemark.sources.registry import (
    MODEL_KEY,
    REGISTRY_COLUMNS,
    commit_times,
    distinct_versions,
    finite_parameters,
    newest_per_model,
    servable_versions,
)


def _servable(spark: SparkSession, data_dir: str) -> DataFrame:
    return servable_versions(inputs.registry(spark, data_dir), inputs.commits(spark, data_dir))


def latest_model_per_family(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest published version of every model, as written."""
    return newest_per_model(distinct_versions(inputs.registry(spark, data_dir))).select(*REGISTRY_COLUMNS)


LATEST_MODEL_PER_FAMILY_SQL = """
SELECT model_name, product_id, version, batch_id, release_seq, features, intercept,
       description, trained_through, published_at
FROM (
  SELECT *, row_number() OVER (PARTITION BY model_name, product_id ORDER BY version DESC) AS rn
  FROM (SELECT DISTINCT ON (model_name, product_id, version) * FROM model_registry)
)
WHERE rn = 1
"""


def last_good_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest servable version of every model: committed, finite parameters."""
    return newest_per_model(_servable(spark, data_dir)).select(*REGISTRY_COLUMNS)


SERVABLE_CTE = """
WITH dv AS (SELECT DISTINCT ON (model_name, product_id, version) * FROM model_registry),
     cm AS (SELECT model_name, batch_id, min(committed_at) AS committed_at
            FROM model_commits GROUP BY ALL),
     sv AS (
       SELECT dv.*, cm.committed_at
       FROM dv JOIN cm USING (model_name, batch_id)
       WHERE isfinite(intercept)
         AND coalesce(list_bool_and(list_transform(features, lambda f: f.weight IS NOT NULL AND isfinite(f.weight))), true)
     )
"""

LAST_GOOD_MODEL_SQL = (
    SERVABLE_CTE
    + """
SELECT model_name, product_id, version, batch_id, release_seq, features, intercept,
       description, trained_through, published_at
FROM (
  SELECT *, row_number() OVER (PARTITION BY model_name, product_id ORDER BY version DESC) AS rn FROM sv
)
WHERE rn = 1
"""
)


def export_model_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """The metadata document of every model's newest servable version."""
    best = newest_per_model(_servable(spark, data_dir))
    doc = F.to_json(
        F.struct(F.col("description").alias("description"), F.col("trained_through").alias("timestamp"))
    )
    return best.select("model_name", "product_id", "version", doc.alias("metadata"))


EXPORT_MODEL_METADATA_SQL = (
    SERVABLE_CTE
    + """
SELECT model_name, product_id, version,
       json_object('description', description, 'timestamp', trained_through)::VARCHAR AS metadata
FROM (
  SELECT *, row_number() OVER (PARTITION BY model_name, product_id ORDER BY version DESC) AS rn FROM sv
)
WHERE rn = 1
"""
)


def serving_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each version was the one a refreshing scorer would serve.

    At time t the served version is the highest servable version committed at
    or before t.  A version is served from its commit until the first commit
    of any higher version; it never serves if a higher version was already
    available when it arrived.  The window runs per model over that model's
    versions only.
    """
    sv = _servable(spark, data_dir)
    higher = Window.partitionBy(*MODEL_KEY).orderBy(F.col("version").desc()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    out = sv.select(
        *MODEL_KEY,
        "version",
        F.col("committed_at").alias("served_from"),
        F.min("committed_at").over(higher).alias("served_until"),
    )
    return out.where(F.col("served_until").isNull() | (F.col("served_until") > F.col("served_from")))


SERVING_INTERVALS_SQL = (
    SERVABLE_CTE
    + """
SELECT model_name, product_id, version, served_from, served_until FROM (
  SELECT model_name, product_id, version, committed_at AS served_from,
         min(committed_at) OVER (PARTITION BY model_name, product_id ORDER BY version DESC
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS served_until
  FROM sv
)
WHERE served_until IS NULL OR served_until > served_from
"""
)


def registry_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model: versions, replayed writes, uncommitted and non-finite
    versions, stamps that move backwards, newest and newest servable."""
    reg = inputs.registry(spark, data_dir)
    marks = commit_times(inputs.commits(spark, data_dir)).select("model_name", "batch_id", F.lit(True).alias("_c"))
    raw = reg.groupBy(*MODEL_KEY).agg(F.count(F.lit(1)).alias("rows"))
    dv = distinct_versions(reg).join(marks, ["model_name", "batch_id"], "left")
    lower = Window.partitionBy(*MODEL_KEY).orderBy("version")
    dv = dv.select(
        *MODEL_KEY,
        "version",
        F.col("_c").isNotNull().alias("committed"),
        finite_parameters().alias("finite"),
        (parse_stamp("trained_through") < F.lag(parse_stamp("trained_through")).over(lower)).alias("backward"),
    )
    per = dv.groupBy(*MODEL_KEY).agg(
        F.count(F.lit(1)).alias("versions"),
        F.count(F.when(~F.col("committed"), 1)).alias("uncommitted"),
        F.count(F.when(~F.col("finite"), 1)).alias("non_finite"),
        F.count(F.when(F.col("backward"), 1)).alias("backward_stamps"),
        F.max("version").alias("max_version"),
        F.max(F.when(F.col("committed") & F.col("finite"), F.col("version"))).alias("max_servable_version"),
    )
    joined = raw.join(per, [raw["model_name"] == per["model_name"], raw["product_id"].eqNullSafe(per["product_id"])])
    return joined.select(
        raw["model_name"],
        raw["product_id"],
        "rows",
        "versions",
        (F.col("rows") - F.col("versions")).alias("replayed_rows"),
        "uncommitted",
        "non_finite",
        "backward_stamps",
        "max_version",
        "max_servable_version",
    )


REGISTRY_AUDIT_SQL = """
WITH dv AS (SELECT DISTINCT ON (model_name, product_id, version) * FROM model_registry),
     cm AS (SELECT DISTINCT model_name, batch_id FROM model_commits),
     raw AS (SELECT model_name, product_id, count(*) AS rows FROM model_registry GROUP BY ALL),
     flags AS (
       SELECT dv.model_name, dv.product_id, dv.version,
              cm.batch_id IS NOT NULL AS committed,
              isfinite(intercept)
                AND coalesce(list_bool_and(list_transform(features, lambda f: f.weight IS NOT NULL AND isfinite(f.weight))), true)
                AS finite,
              strptime(trained_through, '%Y-%m-%d %H:%M:%S.%f')
                < lag(strptime(trained_through, '%Y-%m-%d %H:%M:%S.%f'))
                  OVER (PARTITION BY dv.model_name, dv.product_id ORDER BY dv.version) AS backward
       FROM dv LEFT JOIN cm ON dv.model_name = cm.model_name AND dv.batch_id = cm.batch_id
     )
SELECT raw.model_name, raw.product_id, raw.rows, count(*) AS versions,
       raw.rows - count(*) AS replayed_rows,
       count(*) FILTER (WHERE NOT committed) AS uncommitted,
       count(*) FILTER (WHERE NOT finite) AS non_finite,
       count(*) FILTER (WHERE backward) AS backward_stamps,
       max(version) AS max_version,
       max(version) FILTER (WHERE committed AND finite) AS max_servable_version
FROM flags JOIN raw ON flags.model_name = raw.model_name
  AND flags.product_id IS NOT DISTINCT FROM raw.product_id
GROUP BY raw.model_name, raw.product_id, raw.rows
"""


def model_weight_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every servable version's per-feature weight and scaler state."""
    sv = _servable(spark, data_dir)
    f = F.col("f")
    return sv.select(*MODEL_KEY, "version", "committed_at", "intercept", F.explode("features").alias("f")).select(
        *MODEL_KEY,
        "version",
        "committed_at",
        f["feature"].alias("feature"),
        f["weight"].alias("weight"),
        f["mean"].alias("mean"),
        F.sqrt(F.try_divide(f["m2"], f["n"].cast("double"))).alias("std"),
        "intercept",
    )


MODEL_WEIGHT_HISTORY_SQL = (
    SERVABLE_CTE
    + """
SELECT model_name, product_id, version, committed_at, f.feature AS feature, f.weight AS weight,
       f.mean AS mean, CASE WHEN f.n > 0 THEN sqrt(f.m2 / f.n) END AS std, intercept
FROM (SELECT *, unnest(features) AS f FROM sv)
"""
)


def version_weight_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each servable version moved from the previous servable one."""
    sv = _servable(spark, data_dir)
    weights = F.map_from_entries(F.transform("features", lambda f: F.struct(f["feature"], f["weight"])))
    w = Window.partitionBy(*MODEL_KEY).orderBy("version")
    cur = sv.select(
        *MODEL_KEY,
        "version",
        "intercept",
        weights.alias("w"),
        F.lag("version").over(w).alias("prev_version"),
        F.lag("intercept").over(w).alias("prev_intercept"),
        F.lag(weights).over(w).alias("pw"),
    ).where(F.col("prev_version").isNotNull())
    keys_now = F.map_keys("w")
    keys_before = F.map_keys("pw")
    union = F.array_union(keys_now, keys_before)

    def sq(acc, k):
        a = F.coalesce(F.try_element_at(F.col("w"), k), F.lit(0.0))
        b = F.coalesce(F.try_element_at(F.col("pw"), k), F.lit(0.0))
        return acc + (a - b) * (a - b)

    return cur.select(
        *MODEL_KEY,
        "version",
        "prev_version",
        F.sqrt(F.aggregate(union, F.lit(0.0), sq)).alias("weight_change"),
        (F.col("intercept") - F.col("prev_intercept")).alias("intercept_change"),
        F.size(F.array_except(keys_now, keys_before)).cast("long").alias("added"),
        F.size(F.array_except(keys_before, keys_now)).cast("long").alias("removed"),
    )


VERSION_WEIGHT_CHANGES_SQL = (
    SERVABLE_CTE
    + """
, ordered AS (
  SELECT model_name, product_id, version, intercept,
         map_from_entries(list_transform(features, lambda f: struct_pack(k := f.feature, v := f.weight))) AS w,
         lag(version) OVER m AS prev_version,
         lag(intercept) OVER m AS prev_intercept,
         lag(map_from_entries(list_transform(features, lambda f: struct_pack(k := f.feature, v := f.weight)))) OVER m AS pw
  FROM sv WINDOW m AS (PARTITION BY model_name, product_id ORDER BY version)
)
SELECT model_name, product_id, version, prev_version,
       sqrt(list_sum(list_transform(list_distinct(list_concat(map_keys(w), map_keys(pw))),
            lambda k: power(coalesce(w[k], 0.0) - coalesce(pw[k], 0.0), 2)))) AS weight_change,
       intercept - prev_intercept AS intercept_change,
       len(list_filter(map_keys(w), lambda k: NOT list_contains(map_keys(pw), k))) AS added,
       len(list_filter(map_keys(pw), lambda k: NOT list_contains(map_keys(w), k))) AS removed
FROM ordered
WHERE prev_version IS NOT NULL
"""
)
