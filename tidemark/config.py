"""Shared constants and session settings."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Name of the label column in bar files and labelled topic records.
TARGET = "target_price_change_5_minutes"

# Numeric bar columns the history path learns from (booleans and strings are
# not features there).
HISTORY_FEATURES = (
    "timestamp",
    "open",
    "high",
    "low",
    "close",
    "volume",
    "trade_count",
    "vwap",
    "spread_bps",
    "rsi_14",
)

# The live path also learns booleans as 0/1.
LIVE_FEATURES = HISTORY_FEATURES + ("buy_dominant",)

# Learning rate of the least-mean-squares update.
DEFAULT_ETA = 0.01

# Rows per history chunk: one update per chunk.
DEFAULT_CHUNK = 1024

# A label for bar i is released at step i + delay_target - 1.
DEFAULT_DELAY_TARGET = 5

# A standard deviation at or below this fraction of |mean| counts as zero.
STD_EPS = 1e-12

# Registry descriptions.
DESC_INITIAL = "Initial model trained on historical data"
DESC_INCREMENTAL = "Model trained incrementally on live data"

# The global model family of the registry.
GLOBAL_FAMILY = "pc5m"

# The family of the models that serve one product each.
PER_PRODUCT_FAMILY = "pc5m-product"

# Topic names.
TOPIC_FEATURES = "features"
TOPIC_LABELS = "features_with_target"


def configure_session(spark: SparkSession) -> SparkSession:
    """Apply the settings every job relies on.

    Times are formatted in UTC, JSON objects with repeated keys are valid
    (the last occurrence wins), and adaptive execution re-plans joins and
    skewed partitions at run time.  It may also merge the small partitions of
    cached frames; else every step of a small micro-batch would run as many tasks
    as a large shuffle.
    """
    conf = spark.conf
    conf.set("spark.sql.session.timeZone", "UTC")
    conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    conf.set("spark.sql.adaptive.enabled", "true")
    conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    conf.set("spark.sql.optimizer.canChangeCachedPlanOutputPartitioning", "true")
    conf.set("spark.sql.execution.arrow.pyspark.enabled", "true")
    ship_library(spark)
    return spark


def configure_joins(spark: SparkSession) -> SparkSession:
    """``configure_session``, and joins broadcast a side only by its measured size.

    The size that is estimated before a job runs follows the declared width of the
    columns.  For parsed payloads, it can be a hundredth of the real one, and the
    driver would collect a whole topic to broadcast it.
    """
    configure_session(spark)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "10MB")
    return spark


_SHIPPED: set[str] = set()


def ship_library(spark: SparkSession) -> None:
    """Make this package importable in the Python workers of the session.

    The package is zipped once per application and added with ``addPyFile``,
    as ``spark-submit --py-files`` would; executors fetch it from the driver.
    Skipped when the package already comes from a zip on the worker path.
    """
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    import zipfile

    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    if not os.path.isdir(pkg_dir):
        _SHIPPED.add(app)
        return
    out_dir = tempfile.mkdtemp(prefix="tidemark-lib-")
    zip_path = os.path.join(out_dir, "tidemark.zip")
    base = os.path.dirname(pkg_dir)
    with zipfile.ZipFile(zip_path, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, base))
    sc.addPyFile(zip_path)
    _SHIPPED.add(app)


def work_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints, stream state and intermediate tables.

    Uses the cluster's ``spark.checkpoint.dir``.  Where it is unset, a new
    folder under ``/tmp`` of the session's default file system is set.  On a
    cluster that must be a file system that all executors share.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        default = spark._jvm.org.apache.hadoop.fs.FileSystem.getDefaultUri(spark._jsc.hadoopConfiguration())
        if default.getScheme() == "file" and not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        root = f"/tmp/tidemark-{uuid.uuid4().hex}"
        spark.sparkContext.setCheckpointDir(root)
        spark.conf.set("spark.checkpoint.dir", root)
    elif spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder path under the shared work root."""
    root = work_root(spark)
    return os.path.join(root, f"{label}-{uuid.uuid4().hex}")


def table_path(data_dir: str, name: str) -> str:
    """Path of a named Parquet table inside a data folder."""
    return os.path.join(data_dir, f"{name}.parquet")


def materialize(df, label: str):
    """Cut the lineage of ``df``: a reliable checkpoint in the shared folder.

    The frame is persisted first, so the checkpoint write reads the computed
    partitions instead of computing them a second time.  Afterwards the plan
    the driver analyses is a single leaf, and the data survives the loss of
    any executor.
    """
    from pyspark import StorageLevel

    work_root(df.sparkSession)
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    out = kept.checkpoint(eager=True)
    kept.unpersist()
    return out


def fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """A digest of the size and modification time of the files under ``paths``."""
    import hashlib

    jvm = spark._jvm
    conf = spark._jsc.hadoopConfiguration()
    parts = []
    for p in paths:
        hpath = jvm.org.apache.hadoop.fs.Path(p)
        fs = hpath.getFileSystem(conf)
        files = fs.listFiles(hpath, True)
        while files.hasNext():
            st = files.next()
            parts.append(f"{st.getPath().toString()}|{st.getLen()}|{st.getModificationTime()}")
    return hashlib.sha1("\n".join(sorted(parts)).encode()).hexdigest()[:20]


def code_digest() -> str:
    """A digest of this package's source, so derived tables follow code changes."""
    import hashlib

    digest = hashlib.sha1()
    base = os.path.dirname(os.path.abspath(__file__))
    for folder, _, files in sorted(os.walk(base)):
        for name in sorted(files):
            if name.endswith(".py"):
                with open(os.path.join(folder, name), "rb") as fh:
                    digest.update(fh.read())
    return digest.hexdigest()[:12]


def derived_table(spark: SparkSession, name: str, sources: list[str], build):
    """A table derived from ``sources``, built once per application and kept
    in the shared folder.

    The folder name carries the application id and a fingerprint of the
    sources and of the code, so a changed input or library builds a new table;
    otherwise later jobs of the application read it back.  Writes are atomic
    (the job commit), so a reader never sees a half-written table.
    """
    app = spark.sparkContext.applicationId
    key = f"{app}-{fingerprint(spark, sources)}-{code_digest()}"
    path = os.path.join(work_root(spark), "derived", f"{name}-{key}")
    jvm = spark._jvm
    marker = jvm.org.apache.hadoop.fs.Path(os.path.join(path, "_SUCCESS"))
    if not marker.getFileSystem(spark._jsc.hadoopConfiguration()).exists(marker):
        df = build()
        try:
            df.write.parquet(path)
        except Exception:
            if not marker.getFileSystem(spark._jsc.hadoopConfiguration()).exists(marker):
                raise
    return spark.read.parquet(path)
