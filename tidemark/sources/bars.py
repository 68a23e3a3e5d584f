"""Bar files: exported history and live bars, one row per line of the export.

Bars are read with a declared schema rather than inferred types, so every
file (and every split of a file) sees the same column types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.config import TARGET

BAR_SCHEMA = T.StructType(
    [
        T.StructField("line_no", T.LongType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("exchange", T.StringType()),
        T.StructField("timestamp", T.LongType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("volume", T.DoubleType()),
        T.StructField("trade_count", T.LongType()),
        T.StructField("vwap", T.DoubleType()),
        T.StructField("spread_bps", T.DoubleType()),
        T.StructField("rsi_14", T.DoubleType()),
        T.StructField("buy_dominant", T.BooleanType()),
        T.StructField("source_note", T.StringType()),
        T.StructField(TARGET, T.DoubleType()),
    ]
)


def read_bars(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read a bar file (Parquet, or a headed CSV) with the declared bar schema.

    CSV columns are matched by their header, in any order; a missing column is
    an error, and columns the schema does not know are left out.
    """
    reader = spark.read.schema(BAR_SCHEMA)
    if fmt == "csv":
        header = spark.read.option("header", True).csv(path).columns
        if missing := [c for c in BAR_SCHEMA.names if c not in header]:
            raise ValueError(f"{path} has no column {', '.join(missing)}")
        fields = [BAR_SCHEMA[c] if c in BAR_SCHEMA.names else T.StructField(c, T.StringType()) for c in header]
        return spark.read.schema(T.StructType(fields)).option("header", True).csv(path).select(BAR_SCHEMA.names)
    return reader.format(fmt).load(path)


def stream_bars(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read bar files as a stream.  ``path`` is a folder, or one file."""
    return _file_stream(spark, path, BAR_SCHEMA, max_files_per_trigger)


def _file_stream(spark, path, schema, max_files_per_trigger):
    import os

    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    if os.path.isfile(path):
        folder, name = os.path.split(path)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def finite(col) -> F.Column:
    """True when a double is neither null, NaN nor infinite."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def learnable_bars(bars: DataFrame) -> DataFrame:
    """Rows whose label is finite: only these are learned."""
    return bars.where(finite(TARGET))


def feature_value(col_name: str) -> F.Column:
    """A bar column as a double feature value; null, NaN and infinities are missing."""
    c = F.col(col_name).cast("double")
    return F.when(finite(c), c)
