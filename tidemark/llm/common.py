"""Session settings, table access and intermediate tables of the corpus jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.config import configure_session, fresh_dir, table_path

# Bytes of a batch handed to a Python worker: long texts make small batches.
BATCH_BYTES = 4 << 20

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the library's settings and bound the batches sent to Python."""
    configure_session(spark)
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
    return spark


def read_table(spark: SparkSession, data_dir: str, name: str, *columns: str) -> DataFrame:
    """The named Parquet table of a data folder, cut to ``columns``."""
    prepare(spark)
    return spark.read.parquet(table_path(data_dir, name)).select(*columns)


def fold_ascii(text):
    """``text`` with A-Z (and no other letters) in lower case.

    ``lower`` has a fast path for pure ASCII text, where it does the same.
    """
    plain = F.length(text) == F.octet_length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, _UPPER, _UPPER.lower()))


class Scratch:
    """Intermediate tables of one run, in a fresh shared folder.

    A written table cuts the lineage: a lost executor costs the tasks it held,
    not the steps before the table.  With ``lean`` the shuffle files behind a
    table go as soon as it is written, which suits steps that are used only once.
    """

    _CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

    def __init__(self, spark: SparkSession, label: str, lean: bool = False):
        self.spark = spark
        self.lean = lean
        self.root = fresh_dir(spark, label)
        self._made: set[str] = set()

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def keep(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` under ``name`` and return it as read back."""
        before = self.spark.conf.get(self._CLEANUP)
        self.spark.conf.set(self._CLEANUP, str(self.lean or before == "true").lower())
        try:
            df.write.parquet(self.path(name))
        finally:
            self.spark.conf.set(self._CLEANUP, before)
        self._made.add(name)
        return self.spark.read.schema(df.schema).parquet(self.path(name))

    def drop(self, *names: str) -> None:
        """Delete tables that this object wrote and nothing reads any more."""
        jvm = self.spark._jvm
        for name in names:
            if name in self._made:
                path = jvm.org.apache.hadoop.fs.Path(self.path(name))
                path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
                self._made.discard(name)
