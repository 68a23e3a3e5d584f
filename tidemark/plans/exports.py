"""The whole system on a user's own files: two CSV exports and the target's name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.config import DEFAULT_CHUNK, DEFAULT_DELAY_TARGET, configure_joins
from tidemark.functions.timefmt import format_epoch_ms
from tidemark.operators.training import fit_minibatch, replay_point_in_time
from tidemark.sources.csv_export import Export, read_export


def _bars(export: Export, target: str, features: dict) -> tuple[DataFrame, dict]:
    """The export as bars with a ``label``, and its features as their columns."""
    export.require(target, "timestamp")
    names = {name: f"x{i}" for i, name in enumerate(features)}
    bars = export.rows.select(
        F.col("place").alias("line_no"),
        export.number("timestamp").alias("timestamp"),
        export.number(target).alias("label"),
        *[value.alias(names[name]) for name, value in features.items()],
    )
    return bars, {name: F.col(column) for name, column in names.items()}


def replay_exports(
    spark: SparkSession, history_path: str, live_path: str, target: str, delay_target: int = DEFAULT_DELAY_TARGET
) -> DataFrame:
    """Fit a model on a history file, then replay a live file point in time.

    Both are CSV files with a header that names ``timestamp`` (epoch milliseconds)
    and ``target``; every other numeric column is a feature, in the live file also
    those that hold true and false.  Rows count in file order.  Returns one row per
    live row: ``seq, prediction, model_version, trained_through``.
    """
    configure_joins(spark)
    history, live = read_export(spark, history_path), read_export(spark, live_path)
    for export in (history, live):
        export.require(target, "timestamp")
    past, values = _bars(history, target, history.features(target, flags=False))
    model = fit_minibatch(past, DEFAULT_CHUNK, features=tuple(values), target="label", values=values)
    bars, live_values = _bars(live, target, live.features(target, flags=True))
    names = tuple(dict.fromkeys([*values, *live_values]))
    scores = replay_point_in_time(bars, model, delay_target, features=names, target="label", values=live_values)
    return scores.select("seq", "prediction", "model_version", format_epoch_ms(F.col("ts")).alias("trained_through"))
