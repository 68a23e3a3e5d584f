"""Training and replay jobs over bar tables, built on the ordered fold.

* ``fit_minibatch``: one update per chunk of consecutive lines (the
  bootstrap on history, one pass).
* ``fit_online``: one update per learnable bar in line order.
* ``replay_point_in_time``: the live system made deterministic: every bar is
  scored first, and bar ``i``'s label is learned at step ``i + delay - 1``, so
  bar ``s`` sees exactly the versions whose labels were released before it.

All take ``keys`` for one independent model per key (for example per
product); rows are numbered densely within each key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.config import (
    DEFAULT_CHUNK,
    DEFAULT_DELAY_TARGET,
    DEFAULT_ETA,
    HISTORY_FEATURES,
    LIVE_FEATURES,
    TARGET,
)
from tidemark.functions.timefmt import format_epoch_ms
from tidemark.operators.fold import LEARN, SCORE, FoldResult, FoldSpec, make_events, run_fold
from tidemark.operators.ordering import assign_seq
from tidemark.sources.bars import finite


def bar_feature_values(features: tuple[str, ...]) -> dict:
    return {name: F.col(name).cast("double") for name in features}


def check_delay(delay_target: int) -> None:
    if delay_target < 1:
        raise ValueError("delay_target must be at least 1")


def fit_minibatch(
    bars: DataFrame,
    batch_size: int | str = DEFAULT_CHUNK,
    eta: float | str = DEFAULT_ETA,
    keys: tuple[str, ...] = (),
    features: tuple[str, ...] = HISTORY_FEATURES,
    init: DataFrame | None = None,
    fail_if_empty: bool = True,
    target: str = TARGET,
    values: dict[str, Column] | None = None,
) -> DataFrame:
    """Fit from ``init`` (zero state when None) with one update per chunk.

    Chunks are runs of ``batch_size`` consecutive lines in ``line_no`` order
    (within each key); rows without a finite label are then dropped from
    their chunk.  ``batch_size`` and ``eta`` may name key columns of ``bars``
    (a sweep).  ``target`` names the label column; ``values`` gives features by
    expression where they are not columns of their own name.  Returns a state
    frame; from zero state it is version 0.
    """
    seq_keys = tuple(k for k in keys)
    numbered = assign_seq(bars, "line_no", keys=seq_keys)
    size = F.col(batch_size) if isinstance(batch_size, str) else F.lit(int(batch_size))
    if not isinstance(batch_size, str) and batch_size < 1:
        raise ValueError("batch_size must be at least 1")
    learn = numbered.where(finite(target))
    spec = FoldSpec(
        features=features,
        keys=keys,
        listed=features if init is None else (),
        eta=eta if not isinstance(eta, str) else DEFAULT_ETA,
        eta_col=eta if isinstance(eta, str) else None,
        rows_per_step=batch_size if not isinstance(batch_size, str) else 1,
        rows_per_step_col=batch_size if isinstance(batch_size, str) else None,
    )
    events = make_events(
        learn,
        spec,
        step=F.floor(F.col("seq") / size),
        kind=F.lit(LEARN),
        id=F.col("line_no"),
        ts=F.col("timestamp"),
        y=F.col(target),
        values=values or bar_feature_values(features),
    )
    final = run_fold(events, spec, init=init).final
    if init is None:
        final = final.withColumn("version", F.lit(0).cast("long"))
    if fail_if_empty and final.limit(1).count() == 0:
        raise ValueError("no learnable history rows: every label is missing or not finite")
    return final


def fit_online(
    bars: DataFrame,
    init: DataFrame | None,
    eta: float | str = DEFAULT_ETA,
    keys: tuple[str, ...] = (),
    features: tuple[str, ...] = LIVE_FEATURES,
    want_versions: bool = False,
) -> FoldResult:
    """Continue ``init`` with one update per learnable bar in line order."""
    numbered = assign_seq(bars, "line_no", keys=keys)
    learn = numbered.where(finite(TARGET))
    spec = FoldSpec(
        features=features,
        keys=keys,
        eta=eta if not isinstance(eta, str) else DEFAULT_ETA,
        eta_col=eta if isinstance(eta, str) else None,
    )
    events = make_events(
        learn,
        spec,
        step=F.col("seq"),
        kind=F.lit(LEARN),
        id=F.col("line_no"),
        ts=F.col("timestamp"),
        y=F.col(TARGET),
        values=bar_feature_values(features),
    )
    return run_fold(events, spec, init=init, want_final=True, want_versions=want_versions)


def replay_point_in_time(
    bars: DataFrame,
    init: DataFrame | None,
    delay_target: int = DEFAULT_DELAY_TARGET,
    eta: float | str = DEFAULT_ETA,
    keys: tuple[str, ...] = (),
    features: tuple[str, ...] = LIVE_FEATURES,
    target: str = TARGET,
    values: dict[str, Column] | None = None,
) -> DataFrame:
    """Score every bar with the newest version released before it.

    Bars get ``seq`` in line order (within each key).  Bar ``i``'s label is
    released at step ``i + delay_target - 1`` and learned after that step's
    bar is scored; labels released after the last bar never are.  Returns
    ``keys, seq, line_no, prediction, model_version, ts, label, timestamp``
    (ts: epoch ms of the serving version's last learned row; label and
    timestamp: the bar's own).  ``target`` and ``values`` are as in
    ``fit_minibatch``.
    """
    check_delay(delay_target)
    lag = delay_target - 1
    numbered = assign_seq(bars, "line_no", keys=keys)
    if keys:
        last = numbered.groupBy(*keys).agg(F.max("seq").alias("_last"))
        numbered = numbered.join(last, list(keys))
    else:
        total = numbered.count()
        numbered = numbered.withColumn("_last", F.lit(total - 1).cast("long"))
    spec = FoldSpec(
        features=features,
        keys=keys,
        eta=eta if not isinstance(eta, str) else DEFAULT_ETA,
        eta_col=eta if isinstance(eta, str) else None,
    )
    values = values or bar_feature_values(features)
    scores = make_events(
        numbered, spec, F.col("seq"), F.lit(SCORE), F.col("line_no"), F.col("timestamp"), F.col(target), values
    )
    released = numbered.where(finite(target) & (F.col("seq") + F.lit(lag) <= F.col("_last")))
    learns = make_events(
        released,
        spec,
        F.col("seq") + F.lit(lag),
        F.lit(LEARN),
        F.col("line_no"),
        F.col("timestamp"),
        F.col(target),
        values,
    )
    res = run_fold(scores.unionByName(learns), spec, init=init, want_final=False, want_scores=True)
    return res.scores.select(
        *keys,
        F.col("step").alias("seq"),
        F.col("id").alias("line_no"),
        "prediction",
        F.col("version").alias("model_version"),
        "ts",
        F.col("y").alias("label"),
        F.col("event_ts").alias("timestamp"),
    )


def state_rows(state: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """One row per feature of each state: the model as a feature table."""
    return state.select(*keys, F.explode("features").alias("f"), "intercept", "ts").select(
        *keys,
        F.col("f.feature").alias("feature"),
        F.col("f.n").alias("n"),
        F.col("f.mean").alias("mean"),
        F.col("f.m2").alias("m2"),
        F.col("f.weight").alias("weight"),
        "intercept",
        format_epoch_ms(F.col("ts")).alias("trained_through"),
    )
