"""One model for each of many beginnings of a file, from a single fold.

A model fitted on the first ``length`` rows is the state after the last full
chunk among them, followed by one update with the rows that are left.  The fold
yields the state after every chunk anyway, so a further model costs no more than
the rows of one chunk.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.config import DEFAULT_CHUNK, DEFAULT_ETA, HISTORY_FEATURES, TARGET, materialize
from tidemark.operators.fold import LEARN, FoldSpec, make_events, run_fold, state_from_versions
from tidemark.operators.ordering import BUCKET_ROWS, prefix_max
from tidemark.operators.training import bar_feature_values
from tidemark.sources.bars import finite

# A constant that the model learns beside its features.  It never deviates, so it
# never moves a prediction, and its count is the number of rows learned.
ROWS = "learned_rows"


def fit_prefixes(
    rows: DataFrame,
    prefixes: DataFrame,
    key: str,
    size: int = DEFAULT_CHUNK,
    eta: float = DEFAULT_ETA,
    features: tuple[str, ...] = HISTORY_FEATURES,
    bucket_rows: int = BUCKET_ROWS,
) -> DataFrame:
    """Fit one model from zero on each prefix of ``rows``, in chunks of ``size``.

    ``rows`` are bars with ``seq``, their dense place from 0.  ``prefixes`` has
    ``key`` and ``length``, the number of rows before the model's end.  Returns a
    state frame by ``key``, with the feature ``ROWS`` counting learned rows.
    Prefixes without a learnable row have no state.
    """
    names = (*features, ROWS)
    values = {**bar_feature_values(features), ROWS: F.lit(1.0)}
    learn = rows.where(finite(TARGET)).withColumn("_chunk", F.floor(F.col("seq") / F.lit(size)))

    def events(df, spec, step):
        y, ts = F.col(TARGET), F.col("timestamp")
        return make_events(df, spec, step=step, kind=F.lit(LEARN), id=F.col("seq"), ts=ts, y=y, values=values)

    spec = FoldSpec(features=names, listed=features, eta=eta, rows_per_step=size)
    folded = run_fold(events(learn, spec, F.col("_chunk")), spec, want_final=False, want_versions=True)
    chunks = materialize(state_from_versions(folded.versions, spec), "chunk-states")

    ends = prefixes.select(F.col(key), "length", F.floor(F.col("length") / F.lit(size)).alias("_full"))
    # Chunks and prefixes in one sequence: each prefix follows its last full chunk.
    places = ends.select(key, (2 * F.col("_full")).alias("_at")).unionByName(
        chunks.select((2 * F.col("step") + 1).alias("_at"), F.col("step").alias("_step")), allowMissingColumns=True
    )
    last = prefix_max(places, "_at", "_step", "_last", bucket_rows=bucket_rows).where(F.col(key).isNotNull())
    starts = last.select(key, F.col("_last").alias("step")).join(chunks, "step").drop("step", "id")

    # One row per prefix: the optimizer broadcasts them while they are few.
    left = learn.join(ends, (F.col("_chunk") == F.col("_full")) & (F.col("seq") < F.col("length")))
    keyed = FoldSpec(features=names, keys=(key,), listed=features, eta=eta, rows_per_step=size)
    return run_fold(events(left, keyed, F.lit(0)), keyed, init=starts).final
