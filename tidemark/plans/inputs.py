"""Loading the named input tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.config import GLOBAL_FAMILY, configure_joins, table_path
from tidemark.sources.bars import read_bars
from tidemark.sources.registry import (
    read_commits,
    read_registry,
    require_one,
    served_global_model,
    state_from_registry,
)
from tidemark.sources.topics import read_capture


def history(spark: SparkSession, data_dir: str) -> DataFrame:
    configure_joins(spark)
    return read_bars(spark, table_path(data_dir, "history_bars"))


def live(spark: SparkSession, data_dir: str) -> DataFrame:
    configure_joins(spark)
    return read_bars(spark, table_path(data_dir, "live_bars"))


def feature_capture(spark: SparkSession, data_dir: str) -> DataFrame:
    configure_joins(spark)
    return read_capture(spark, table_path(data_dir, "feature_messages"))


def label_capture(spark: SparkSession, data_dir: str) -> DataFrame:
    configure_joins(spark)
    return read_capture(spark, table_path(data_dir, "label_messages"))


def registry(spark: SparkSession, data_dir: str) -> DataFrame:
    configure_joins(spark)
    return read_registry(spark, table_path(data_dir, "model_registry"))


def commits(spark: SparkSession, data_dir: str) -> DataFrame:
    configure_joins(spark)
    return read_commits(spark, table_path(data_dir, "model_commits"))


def served_model(spark: SparkSession, data_dir: str, family: str = GLOBAL_FAMILY) -> DataFrame:
    """The newest servable global model of a family; an error when there is none."""
    model = served_global_model(registry(spark, data_dir), commits(spark, data_dir), family)
    return require_one(model, f"servable global model of family {family!r}")


def served_state(spark: SparkSession, data_dir: str, family: str = GLOBAL_FAMILY) -> DataFrame:
    """The newest servable global model as a training state."""
    return state_from_registry(served_model(spark, data_dir, family))


def feature_names(state: DataFrame) -> list[str]:
    """Feature names of a (small) set of model states, in first-seen order."""
    rows = state.select(F.posexplode("features").alias("i", "f")).select("i", "f.feature").distinct().collect()
    names: list[str] = []
    for r in sorted(rows, key=lambda r: (r["i"], r["feature"])):
        if r["feature"] not in names:
            names.append(r["feature"])
    return names
