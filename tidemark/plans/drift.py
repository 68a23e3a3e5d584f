"""Alerts on changed distributions, and what they mean for each served model.

Two kinds of signal: the values of each feature in the records served on a day
against the history that the models were fitted on, and the realised errors of a
day against those of all earlier days.  A signal alerts when the two samples
differ by more than chance explains at the 1 % level.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.config import materialize
from tidemark.operators.distance import sample_distances, spans_before, spans_of, threshold
from tidemark.plans import inputs
from tidemark.plans.monitoring import DRIFT_FEATURES
from tidemark.plans.scoring import _scored_records, errors_by_model, labelled_values
from tidemark.plans.topic_training import usable_features
from tidemark.sources.registry import newest_per_model, servable_versions

ERROR_SIGNAL = "realised_error"


def _long(rows: DataFrame, columns: list[str], value) -> DataFrame:
    """One row per feature of each row: ``columns, signal, value``."""
    pairs = [F.struct(F.lit(f).alias("signal"), value(f).cast("double").alias("value")) for f in DRIFT_FEATURES]
    return rows.select(*columns, F.inline(F.array(*pairs)))


def feature_alerts(records: DataFrame, history: DataFrame, groups: list[str]) -> DataFrame:
    """The features whose values on a day differ from the history.

    ``records`` has ``day``, a ``features`` map and the columns ``groups``, which
    ``history`` has too: each group is held against its own history.
    """
    part = F.struct("signal", *groups)
    served = _long(records, ["day", *groups, "features"], lambda f: F.try_element_at("features", F.lit(f)))
    served = served.drop("features").withColumn("parts", F.array(part))
    known = _long(history, [*groups, *[F.col(f) for f in DRIFT_FEATURES]], F.col).select(part.alias("part"), "value")
    found = sample_distances(served, known, [*groups, "day", "signal"]).withColumn("threshold", threshold())
    return found.where("distance > threshold")


def error_alerts(errors: DataFrame, groups: list[str], last_day=None) -> DataFrame:
    """The days whose errors are distributed differently from all earlier days,
    and are higher on average.

    ``errors`` has ``day``, ``error`` and ``groups``.  With ``last_day`` only this day
    is judged.
    """
    sizes = materialize(errors.select("day", *groups, F.abs("error").alias("value")), "error-sizes")
    first, last = sizes.agg(F.min("day"), F.max("day")).first()
    levels = max(1, (last - first).days.bit_length()) if first else 1
    index = F.datediff("day", F.lit(first).cast("date"))
    owned = lambda spans: F.transform(spans, lambda s: F.struct(s.alias("span"), *groups))
    asked = sizes if last_day is None else sizes.where(F.col("day") == F.lit(last_day))
    asked = asked.withColumn("parts", owned(spans_before(index, levels)))
    known = sizes.select(F.explode(owned(spans_of(index, levels))).alias("part"), "value")
    found = sample_distances(asked, known, [*groups, "day"]).withColumn("threshold", threshold())

    by_day = sizes.groupBy(*groups, "day").agg(F.sum("value").alias("total"), F.count("value").alias("n"))
    earlier = Window.partitionBy(*groups).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    before = F.sum("total").over(earlier) / F.sum("n").over(earlier)
    worse = by_day.withColumn("_before", before).where(F.col("total") / F.col("n") > F.col("_before"))
    same = F.expr(" and ".join(f"f.{c} <=> w.{c}" for c in [*groups, "day"]))
    return found.alias("f").join(worse.alias("w"), same, "left_semi").where("distance > threshold")


def _by_day(rows: DataFrame) -> DataFrame:
    return rows.withColumn("day", F.to_date("msg_timestamp"))


def drift_alerts_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every day and signal that differs from before: features from the history,
    the served model's errors from all earlier days."""
    records = _by_day(usable_features(spark, data_dir))
    features = feature_alerts(records, inputs.history(spark, data_dir), [])
    scored = _scored_records(spark, data_dir).where("model_version is not null").join(labelled_values(spark, data_dir), "msg_offset")
    errors = error_alerts(_by_day(scored).withColumn("error", F.col("prediction") - F.col("label")), [])
    columns = ["day", "signal", F.col("sample_values").alias("day_values"), "distance", "threshold"]
    return features.select(*columns).unionByName(errors.withColumn("signal", F.lit(ERROR_SIGNAL)).select(*columns))


def _in_scopes(rows: DataFrame, products: DataFrame) -> DataFrame:
    """Every row once for all models without a product, and once for its product's
    if there are any: however many models there are, at most two copies."""
    shared = rows.withColumn("product_id", F.lit(None).cast("string"))
    return shared.unionByName(rows.join(products, "product_id", "left_semi"))


def retrain_recommendation(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every served model, whether the last day's signals call for a fresh bootstrap.

    A product's model is judged by the data and errors of that product, a global
    one by all.
    """
    versions = servable_versions(inputs.registry(spark, data_dir), inputs.commits(spark, data_dir))
    models = newest_per_model(versions).select("model_name", "product_id")
    products = models.select("product_id").distinct()
    records = _by_day(usable_features(spark, data_dir))
    last_day = records.agg(F.max("day")).first()[0]
    today = F.col("day") == F.lit(last_day).cast("date")

    drifted = feature_alerts(
        _in_scopes(records.where(today), products), _in_scopes(inputs.history(spark, data_dir), products), ["product_id"]
    )
    drifted = drifted.groupBy("product_id").agg(F.sort_array(F.collect_list("signal")).alias("drifted"))
    errors = error_alerts(_by_day(errors_by_model(spark, data_dir)), ["model_name", "product_id"], last_day)
    joined = (
        models.alias("m")
        .join(drifted.alias("d"), F.expr("m.product_id <=> d.product_id"), "left")
        .join(errors.alias("e"), F.expr("m.model_name = e.model_name and m.product_id <=> e.product_id"), "left")
    )
    features = F.coalesce("d.drifted", F.array().cast("array<string>"))
    alert = F.col("e.distance").isNotNull()
    return joined.select(
        "m.model_name",
        "m.product_id",
        F.lit(last_day).cast("date").alias("last_day"),
        features.alias("drifted_features"),
        alert.alias("error_alert"),
        (alert | (F.size(features) > 0)).alias("retrain"),
    )
