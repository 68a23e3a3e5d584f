"""Scoring rows with stored models.

A model row carries ``features`` (array of ``feature, n, mean, m2, weight``)
and ``intercept``.  A scored row carries ``x``: MAP<STRING, DOUBLE> of its
feature values.  Standardising and the dot product are higher-order SQL
expressions over the model's own feature list, so models with different
features are scored by the same plan, entirely inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.config import LIVE_FEATURES, STD_EPS


def bar_values(features: tuple[str, ...] = LIVE_FEATURES) -> Column:
    """A bar's feature values as MAP<STRING, DOUBLE> (booleans as 0/1).

    Non-finite values are left as they are; ``z_score`` treats them as missing.
    """
    pairs = []
    for name in features:
        pairs += [F.lit(name), F.col(name).cast("double")]
    return F.create_map(*pairs)


def _finite(c: Column) -> Column:
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def z_score(x: Column, n: Column, mean: Column, m2: Column) -> Column:
    """``(x - mean) / sqrt(m2 / n)``; 0 when x is missing or not finite, the
    feature is unseen, or the deviation is at most ``1e-12 * |mean|``."""
    nd = n.cast("double")
    std = F.sqrt(F.greatest(F.try_divide(m2, nd), F.lit(0.0)))
    ok = _finite(x) & (nd > 0) & std.isNotNull() & (std > F.lit(STD_EPS) * F.abs(mean))
    return F.when(ok, (x - mean) / std).otherwise(F.lit(0.0))


def _feature_z(values: Column):
    def z(f):
        x = F.try_element_at(values, f["feature"])
        return z_score(x, f["n"], f["mean"], f["m2"])

    return z


def predict_expr(values: Column, features: Column, intercept: Column) -> Column:
    """``intercept + sum(weight * z)`` over the model's features."""

    def total(x: Column) -> Column:
        zf = _feature_z(x)
        return F.aggregate(features, F.lit(0.0), lambda acc, f: acc + f["weight"] * zf(f))

    # As a lambda's argument, the map of values is built once per row.  Inside the
    # sum it would be built again at each of its uses, several per feature.
    return intercept + F.transform(F.array(values), total)[0]


def standardize_expr(values: Column, features: Column, name: str) -> Column:
    """z of one named feature with the model's stored moments (0 if absent)."""
    match = F.try_element_at(F.filter(features, lambda f: f["feature"] == F.lit(name)), F.lit(1))
    x = F.try_element_at(values, F.lit(name))
    return F.when(match.isNull(), F.lit(0.0)).otherwise(z_score(x, match["n"], match["mean"], match["m2"]))


def attach_single_model(rows: DataFrame, model: DataFrame) -> DataFrame:
    """Give every row the same model.

    ``model`` must hold at most one row (a newest-version pick), so it is
    broadcast: its size is bounded by one model, not by the data.
    """
    return rows.crossJoin(F.broadcast(model.limit(1)))
