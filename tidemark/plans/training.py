"""Model fitting jobs over the bar files.

The bootstrap model is fitted on the history file in chunks of 1024 lines and
published as version 0; live bars then update it one at a time.  Jobs here
expose the fitted states (one row per feature), the full per-step version
history, parameter sweeps, and the same fits per product.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.config import (
    DEFAULT_CHUNK,
    DESC_INITIAL,
    GLOBAL_FAMILY,
    HISTORY_FEATURES,
    LIVE_FEATURES,
    PER_PRODUCT_FAMILY,
    derived_table,
    fresh_dir,
    table_path,
)
from tidemark.functions.timefmt import format_epoch_ms
from tidemark.operators.fold import FoldSpec, state_from_versions
from tidemark.operators.training import fit_minibatch, fit_online, state_rows
from tidemark.plans import inputs
from tidemark.sources.registry import publish, read_registry, registry_rows

CHUNK_SIZES = (1, 64, 256, 1024, 4096)


def bootstrap_state(spark: SparkSession, data_dir: str, keys: tuple[str, ...] = ()) -> DataFrame:
    """Version 0: the history file fitted in 1024-line chunks (per key if given).

    Version 0 depends only on the history file, so within an application it
    is fitted once per version of that file and kept as a derived table for
    every job that starts from it.
    """
    name = "bootstrap" + "".join(f"-{k}" for k in keys)

    def build():
        return fit_minibatch(inputs.history(spark, data_dir), DEFAULT_CHUNK, keys=keys, fail_if_empty=not keys)

    return derived_table(spark, name, [table_path(data_dir, "history_bars")], build)


def publish_bootstrap(state: DataFrame, registry_path: str, commits_path: str, product_col: str | None = None) -> None:
    """Publish version 0 (batch -1, release -1) and then its commit marker."""
    family = PER_PRODUCT_FAMILY if product_col else GLOBAL_FAMILY
    rows = registry_rows(state, family, -1, -1, DESC_INITIAL, product_col=product_col)
    publish(rows, registry_path, commits_path, family, -1)


def train_initial_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the bootstrap model, publish it as version 0, and return it as a
    feature table read back from the registry."""
    state = bootstrap_state(spark, data_dir)
    root = fresh_dir(spark, "bootstrap-registry")
    reg, com = f"{root}/model_registry", f"{root}/model_commits"
    publish_bootstrap(state, reg, com)
    published = read_registry(spark, reg).where(F.col("version") == 0)
    return published.select(F.explode("features").alias("f"), "intercept", "trained_through").select(
        F.col("f.feature").alias("feature"),
        F.col("f.n").alias("n"),
        F.col("f.mean").alias("mean"),
        F.col("f.m2").alias("m2"),
        F.col("f.weight").alias("weight"),
        "intercept",
        "trained_through",
    )


def chunk_size_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """The bootstrap model fitted with several chunk sizes, in one keyed fold."""
    sizes = spark.createDataFrame([(s,) for s in CHUNK_SIZES], "batch_size int")
    # Five literal rows: a broadcast bounded by the parameter list.
    hist = inputs.history(spark, data_dir).crossJoin(F.broadcast(sizes))
    state = fit_minibatch(hist, batch_size="batch_size", keys=("batch_size",))
    return state.select("batch_size", F.explode("features").alias("f"), "intercept").select(
        F.col("batch_size").cast("int").alias("batch_size"),
        F.col("f.feature").alias("feature"),
        F.col("f.weight").alias("weight"),
        "intercept",
    )


def train_online_on_live_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Version 0, then one update per learnable live bar in file order."""
    init = bootstrap_state(spark, data_dir)
    res = fit_online(inputs.live(spark, data_dir), init, features=LIVE_FEATURES)
    return state_rows(res.final)


def model_versions_per_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version an online trainer publishes: version 0 and one per learned live bar."""
    init = bootstrap_state(spark, data_dir)
    res = fit_online(inputs.live(spark, data_dir), init, features=LIVE_FEATURES, want_versions=True)
    spec = FoldSpec(features=LIVE_FEATURES)
    versions = state_from_versions(res.versions, spec)

    def weights(df):
        return F.map_from_entries(F.transform(F.col("features"), lambda f: F.struct(f["feature"], f["weight"])))

    first = init.select(
        F.lit(0).cast("long").alias("version"),
        F.lit(None).cast("long").alias("line_no"),
        "intercept",
        weights(init).alias("weights"),
        format_epoch_ms(F.col("ts")).alias("trained_through"),
    )
    rest = versions.select(
        "version",
        F.col("id").alias("line_no"),
        "intercept",
        weights(versions).alias("weights"),
        format_epoch_ms(F.col("ts")).alias("trained_through"),
    )
    return first.unionByName(rest)


def train_initial_models_per_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """One bootstrap model per product, each fitted on its own history rows.

    Version 0 of every product is published with batch -1 and release -1.
    """
    state = bootstrap_state(spark, data_dir, keys=("product_id",))
    root = fresh_dir(spark, "bootstrap-per-product")
    publish_bootstrap(state, f"{root}/model_registry", f"{root}/model_commits", product_col="product_id")
    return state_rows(state, ("product_id",))


def train_online_per_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each product's history model continued with that product's live bars."""
    keys = ("product_id",)
    init = bootstrap_state(spark, data_dir, keys=keys)
    res = fit_online(inputs.live(spark, data_dir), init, keys=keys, features=LIVE_FEATURES)
    return state_rows(res.final, keys)


def fit_minibatch_from_served_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Continue the newest servable global model over the live file in 1024-line chunks.

    Features of the stored model that the bar columns do not supply keep
    their state; they never have a value, so their weights do not move.
    """
    prior = inputs.served_state(spark, data_dir)
    names = list(HISTORY_FEATURES) + [n for n in inputs.feature_names(prior) if n not in HISTORY_FEATURES]
    state = _fit_with_prior(inputs.live(spark, data_dir), prior, tuple(names))
    return state_rows(state)


def _fit_with_prior(bars: DataFrame, prior: DataFrame, names: tuple[str, ...]) -> DataFrame:
    from tidemark.config import TARGET
    from tidemark.operators.fold import LEARN, make_events, run_fold
    from tidemark.operators.ordering import assign_seq
    from tidemark.sources.bars import finite

    spec = FoldSpec(features=names, rows_per_step=DEFAULT_CHUNK)
    numbered = assign_seq(bars, "line_no").where(finite(TARGET))
    values = {n: F.col(n).cast("double") for n in HISTORY_FEATURES}
    events = make_events(
        numbered,
        spec,
        step=F.floor(F.col("seq") / F.lit(DEFAULT_CHUNK)),
        kind=F.lit(LEARN),
        id=F.col("line_no"),
        ts=F.col("timestamp"),
        y=F.col(TARGET),
        values=values,
    )
    return run_fold(events, spec, init=prior).final
