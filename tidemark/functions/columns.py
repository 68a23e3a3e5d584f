"""Column selections of the bar tables: the target, the numeric features."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.config import TARGET


def drop_target(df: DataFrame, target: str = TARGET) -> DataFrame:
    """Every column but the target (non-numeric ones included); no error if absent."""
    return df.drop(target)


def numeric_columns(df: DataFrame, exclude: tuple[str, ...] = ("line_no", TARGET)) -> list[str]:
    """Names of the numeric columns, in schema order; booleans are not numeric here."""
    return [
        f.name
        for f in df.schema.fields
        if isinstance(f.dataType, T.NumericType) and f.name not in exclude
    ]


def split_target(df: DataFrame, target: str = TARGET, on_missing: str = "drop") -> DataFrame:
    """Separate the label into ``label``; keep only rows with a finite one.

    ``on_missing="fail"`` raises on the first missing or non-finite label
    instead of dropping the row.
    """
    y = F.col(target).cast("double")
    ok = y.isNotNull() & ~F.isnan(y) & (F.abs(y) != F.lit(float("inf")))
    with_label = df.withColumn("label", y).drop(target)
    if on_missing == "fail":
        checked: Column = F.when(ok, y).otherwise(F.raise_error(F.lit(f"missing or non-finite {target}")))
        return df.withColumn("label", checked).drop(target)
    return with_label.where(ok)
