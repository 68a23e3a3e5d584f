"""A scheduled retrain, tested on the past.

The alternative to updating a model with every label is to fit it anew each day
on everything known by then.  This job replays that schedule over the files, so
that its error can be set beside that of the continuously updated model.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.config import DEFAULT_DELAY_TARGET, HISTORY_FEATURES, TARGET
from tidemark.functions.timefmt import format_epoch_ms
from tidemark.operators.ordering import assign_seq, prefix_max
from tidemark.operators.prefix_models import ROWS, fit_prefixes
from tidemark.operators.scoring import bar_values, predict_expr
from tidemark.operators.training import check_delay
from tidemark.plans import inputs
from tidemark.sources.bars import finite

DAY_MS = 86_400_000


def retrain_daily(history: DataFrame, live: DataFrame, delay_target: int = DEFAULT_DELAY_TARGET) -> DataFrame:
    """Score each day's live bars with a model fitted just before the day began.

    A day begins with the first live bar whose UTC date is later than that of
    every bar before it; late bars begin none.  The model has learned the whole
    history and the live bars whose labels had been released by then.  One row per
    retrain: ``first_seq, day, learned_rows, trained_through, n, mae, rmse``.
    """
    check_delay(delay_target)
    known = assign_seq(history, "line_no")
    before_live = known.count()
    bars = assign_seq(live, "line_no").withColumn("_day", F.floor(F.col("timestamp") / F.lit(DAY_MS)).cast("int"))
    dated = prefix_max(bars, "seq", "_day", "_latest")
    begins = (F.col("seq") == 0) | (F.col("_day") > F.coalesce("_latest", F.col("_day") - 1))
    marked = dated.withColumn("_first", F.when(begins, F.col("seq")))
    retrains = marked.where("_first is not null").select(
        F.col("_first").alias("first_seq"),
        F.date_from_unix_date("_day").alias("day"),
        (F.lit(before_live) + F.greatest(F.lit(0), F.col("seq") - F.lit(delay_target - 1))).alias("length"),
    )
    file = known.unionByName(bars.drop("_day").withColumn("seq", F.col("seq") + F.lit(before_live)))
    models = fit_prefixes(file, retrains, "first_seq")

    served = prefix_max(marked, "seq", "_first", "_running").withColumn("first_seq", F.coalesce("_first", "_running"))
    error = predict_expr(bar_values(HISTORY_FEATURES), F.col("features"), F.col("intercept")) - F.col(TARGET)
    scored = served.join(models, "first_seq").select("first_seq", F.when(finite(TARGET), error).alias("error"))
    errors = scored.groupBy("first_seq").agg(
        F.count("error").alias("n"), F.avg(F.abs("error")).alias("mae"), F.sqrt(F.avg(F.col("error") * F.col("error"))).alias("rmse")
    )
    learned = F.filter("features", lambda f: f["feature"] == ROWS)[0]["n"]
    about = models.select("first_seq", learned.alias("learned_rows"), format_epoch_ms(F.col("ts")).alias("trained_through"))
    return (
        retrains.join(about, "first_seq")
        .join(errors, "first_seq")
        .select("first_seq", "day", "learned_rows", "trained_through", "n", "mae", "rmse")
    )


def daily_retrain_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error of a model refitted before each day of the live file, by retrain."""
    history = inputs.history(spark, data_dir)
    if history.where(finite(TARGET)).isEmpty():
        raise ValueError("no learnable history rows: every label is missing or not finite")
    return retrain_daily(history, inputs.live(spark, data_dir))
