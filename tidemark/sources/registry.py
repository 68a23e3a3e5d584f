"""Model registry: an append-only table of model versions plus commit markers.

Each published version is one immutable row keyed by ``(model_name,
product_id, version)``; a null ``product_id`` is a family's single global
model.  A writer first appends the rows of a training batch and then a
commit marker ``(model_name, batch_id)``.  Readers serve only committed,
finite versions, so a half-written batch is never seen.  A replayed batch
may write identical rows again; readers count them once.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

FEATURE_STRUCT = T.StructType(
    [
        T.StructField("feature", T.StringType()),
        T.StructField("n", T.LongType()),
        T.StructField("mean", T.DoubleType()),
        T.StructField("m2", T.DoubleType()),
        T.StructField("weight", T.DoubleType()),
    ]
)

REGISTRY_SCHEMA = T.StructType(
    [
        T.StructField("model_name", T.StringType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("version", T.LongType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("release_seq", T.LongType()),
        T.StructField("features", T.ArrayType(FEATURE_STRUCT)),
        T.StructField("intercept", T.DoubleType()),
        T.StructField("description", T.StringType()),
        T.StructField("trained_through", T.StringType()),
        T.StructField("published_at", T.TimestampType()),
    ]
)

COMMIT_SCHEMA = T.StructType(
    [
        T.StructField("model_name", T.StringType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("committed_at", T.TimestampType()),
    ]
)

REGISTRY_COLUMNS = [f.name for f in REGISTRY_SCHEMA.fields]
MODEL_KEY = ["model_name", "product_id"]


def read_registry(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(REGISTRY_SCHEMA).parquet(path)


def read_commits(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(COMMIT_SCHEMA).parquet(path)


def distinct_versions(registry: DataFrame) -> DataFrame:
    """Identical replayed rows count once.

    A replayed batch writes the same version again; only its write time can
    differ, so rows are grouped on every other column and keep the earliest
    write.  It runs as a hash aggregate (fixed-width buffer), combined
    map-side, so a heavily replayed version does not load one reducer with
    all its copies.
    """
    content = [c for c in REGISTRY_COLUMNS if c != "published_at"]
    return registry.groupBy(*content).agg(F.min("published_at").alias("published_at")).select(*REGISTRY_COLUMNS)


def finite_parameters() -> F.Column:
    """True when the intercept and every weight are finite."""
    inf = F.lit(float("inf"))

    def ok(c):
        return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != inf)

    return ok(F.col("intercept")) & F.forall(
        F.coalesce(F.col("features"), F.array().cast(T.ArrayType(FEATURE_STRUCT))),
        lambda s: ok(s["weight"]),
    )


def commit_times(commits: DataFrame) -> DataFrame:
    """One marker per (model_name, batch_id): the earliest write."""
    return commits.groupBy("model_name", "batch_id").agg(F.min("committed_at").alias("committed_at"))


def servable_versions(registry: DataFrame, commits: DataFrame) -> DataFrame:
    """Versions that may be served: committed and with finite parameters.

    Adds ``committed_at``, the time the version became available.  The
    commit table has one row per training batch, which is far smaller than
    the registry; the join is left to the optimizer, which broadcasts it
    when its measured size is small.
    """
    marks = commit_times(commits)
    return (
        distinct_versions(registry)
        .where(finite_parameters())
        .join(marks, ["model_name", "batch_id"], "inner")
    )


def newest_per_model(versions: DataFrame) -> DataFrame:
    """The highest version of every model (null product ids group together).

    The highest version number per model is a hash aggregate; a semi join on
    the model key and that version keeps the row itself.  Copies of that one
    version that differ in anything but content (a redone batch) leave one
    row; this last step only sees the newest versions, a handful per model.
    """
    best = (
        versions.groupBy("model_name", "product_id")
        .agg(F.max("version").alias("_top"))
        .withColumnRenamed("model_name", "_m")
        .withColumnRenamed("product_id", "_p")
    )
    cond = (
        (F.col("model_name") == F.col("_m"))
        & F.col("product_id").eqNullSafe(F.col("_p"))
        & (F.col("version") == F.col("_top"))
    )
    return versions.join(best, cond, "left_semi").dropDuplicates(["model_name", "product_id", "version"])


def served_global_model(registry: DataFrame, commits: DataFrame, family: str) -> DataFrame:
    """The newest servable global version of a family (zero or one row)."""
    versions = servable_versions(
        registry.where((F.col("model_name") == family) & F.col("product_id").isNull()),
        commits.where(F.col("model_name") == family),
    )
    return newest_per_model(versions)


def require_one(df: DataFrame, what: str) -> DataFrame:
    """Fail clearly when a required model is absent."""
    if df.limit(1).count() == 0:
        raise LookupError(f"no {what} found")
    return df


def publish(
    models: DataFrame,
    registry_path: str,
    commits_path: str,
    model_name: str,
    batch_id: int,
) -> None:
    """Append version rows, then the batch's commit marker.

    ``models`` carries the registry columns.  The rows are written first; a
    reader ignores them until the marker exists, so a crash in between leaves
    nothing served.  Re-running a batch that already has a marker writes
    nothing.
    """
    spark = models.sparkSession
    if _has_marker(spark, commits_path, model_name, batch_id):
        return
    models.select(*REGISTRY_COLUMNS).write.mode("append").parquet(registry_path)
    marker = spark.createDataFrame(
        [(model_name, int(batch_id), _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None))],
        "model_name string, batch_id bigint, committed_at timestamp",
    )
    marker.write.mode("append").parquet(commits_path)


def _has_marker(spark, commits_path, model_name, batch_id) -> bool:
    if not _exists(spark, commits_path):
        return False
    marks = read_commits(spark, commits_path)
    hit = marks.where((F.col("model_name") == model_name) & (F.col("batch_id") == int(batch_id)))
    return hit.limit(1).count() > 0


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists on the cluster file system."""
    return _exists(spark, path)


def has_batches(spark: SparkSession, path: str) -> bool:
    """Whether a table of ``batch_id=`` folders holds a completely written one.

    A stop during the very first write leaves a folder without any file, whose
    schema cannot be read.
    """
    found = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/batch_id=*/_SUCCESS")
    fs = found.getFileSystem(spark._jsc.hadoopConfiguration())
    return bool(fs.globStatus(found))


def registry_rows(
    state: DataFrame,
    model_name: str,
    batch_id,
    release_seq,
    description: str,
    product_col: str | None = None,
) -> DataFrame:
    """Model states (``features``, ``intercept``, ``version``, ``ts``) as registry rows.

    ``batch_id`` and ``release_seq`` are ints or column names.
    """
    from tidemark.functions.timefmt import format_epoch_ms

    def as_col(v):
        return F.col(v) if isinstance(v, str) else F.lit(int(v))

    product = F.col(product_col).cast("string") if product_col else F.lit(None).cast("string")
    return state.select(
        F.lit(model_name).alias("model_name"),
        product.alias("product_id"),
        F.col("version").cast("long").alias("version"),
        as_col(batch_id).cast("long").alias("batch_id"),
        as_col(release_seq).cast("long").alias("release_seq"),
        F.col("features").cast(T.ArrayType(FEATURE_STRUCT)).alias("features"),
        F.col("intercept").cast("double").alias("intercept"),
        F.lit(description).alias("description"),
        format_epoch_ms(F.col("ts")).alias("trained_through"),
        F.current_timestamp().alias("published_at"),
    )


def state_from_registry(models: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Registry rows back to model states for continued training."""
    from tidemark.functions.timefmt import stamp_millis

    return models.select(
        *keys,
        "features",
        "intercept",
        "version",
        stamp_millis(F.col("trained_through")).alias("ts"),
    )
