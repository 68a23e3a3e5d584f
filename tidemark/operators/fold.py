"""Distributed ordered fold of the standardised least-mean-squares model.

The model keeps, per feature ``j``, a count ``n``, a running mean and a sum of
squared deviations ``m2`` (the scaler), a weight ``w``, plus an intercept
``b``.  Training is a sequence of *steps*; a step is one row (online learning)
or a chunk of rows (mini-batch).  For a step of ``m`` rows:

1. merge the step's moments into the scaler (Chan et al.),
2. standardise every row with the updated population statistics:
   ``z = (x - mean) / sqrt(m2 / n)``, 0 when the value is missing, the
   feature is unseen, or the deviation is at most ``1e-12 * |mean|``,
3. take residuals with the old parameters: ``r = w . z + b - y``,
4. one gradient step of mean squared error:
   ``w -= 2 eta avg(r z)``, ``b -= 2 eta avg(r)``.

Scoring standardises with the current scaler and returns ``w . z + b``.

Written with ``u = (z, 1)`` and ``theta = (w, b)``, a step is the affine map
``theta -> (I - 2 eta G) theta + 2 eta h`` with ``G = avg(u u^T)`` and
``h = avg(y u)``.  Moments do not depend on ``theta``, and affine maps compose
associatively, so the fold runs in three parallel passes over blocks of
consecutive steps:

* pass 1 (built-in aggregation): per-block moments; a scan gives each block
  the scaler state before it;
* pass 2 (Pandas, per block): the block's composed affine map; a scan gives
  each block its starting parameters;
* pass 3 (Pandas, per block, only when per-row output is wanted): replay the
  block from its start and emit predictions or per-step model versions.

Blocks hold a bounded number of rows, so a key with a third of all rows is
spread over many tasks.  Events are:

``keys..., step, kind (0 score / 1 learn), id, ts, y, x0..x{p-1}``

At equal step, scoring happens before learning.  ``ts`` is the event time
(epoch ms) used for the trained-through stamp.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.config import DEFAULT_ETA, STD_EPS, materialize
from tidemark.operators.scan import (
    ELEM,
    FANOUT,
    POS,
    affine_width,
    exclusive_scan,
    stats_width,
)

# Target rows per block.  A Python worker holds one block with some thirty arrays of
# its values, and one row object per version when versions are wanted.
BLOCK_ROWS = 1 << 15

# Steps composed at once inside a block; bounds the kernel's memory.
COMPOSE_CHUNK = 4096

SCORE = 0
LEARN = 1

STATE_FEATURE = T.StructType(
    [
        T.StructField("feature", T.StringType()),
        T.StructField("n", T.LongType()),
        T.StructField("mean", T.DoubleType()),
        T.StructField("m2", T.DoubleType()),
        T.StructField("weight", T.DoubleType()),
    ]
)


@dataclass(frozen=True)
class FoldSpec:
    """What is learned and how.

    ``features`` fixes the order of the parameter vector.  ``listed`` names
    features reported in a state even before they have a value (the columns
    of a table are part of the model from its first chunk); any feature with a
    value, or present in the initial state, is reported too.
    ``rows_per_step`` sizes blocks: ``block_rows / rows_per_step`` steps each.
    ``eta_col`` and ``rows_per_step_col`` name key columns that carry a
    per-key learning rate or chunk size, so a parameter sweep runs as one
    keyed fold.  ``cache_events`` keeps the blocked events between passes;
    turn it off when recomputing them is cheaper than holding them.
    """

    features: tuple[str, ...]
    eta: float = DEFAULT_ETA
    keys: tuple[str, ...] = ()
    listed: tuple[str, ...] = ()
    rows_per_step: int = 1
    block_rows: int = BLOCK_ROWS
    fanout: int = FANOUT
    eta_col: str | None = None
    rows_per_step_col: str | None = None
    cache_events: bool = True

    @property
    def p(self) -> int:
        return len(self.features)

    @property
    def q(self) -> int:
        return len(self.features) + 1

    @property
    def block_steps(self) -> int:
        return max(1, self.block_rows // max(1, self.rows_per_step))


def xcol(i: int) -> str:
    return f"_x{i}"


def make_events(
    df: DataFrame,
    spec: FoldSpec,
    step: Column,
    kind: Column,
    id: Column,
    ts: Column,
    y: Column,
    values: dict[str, Column],
) -> DataFrame:
    """Shape rows into fold events.

    ``values`` maps feature names to columns; features without an entry are
    missing.  Non-finite values are missing.
    """
    cols = [F.col(k) for k in spec.keys]
    cols += [
        step.cast("long").alias("_step"),
        kind.cast("int").alias("_kind"),
        id.cast("long").alias("_id"),
        ts.cast("double").alias("_ts"),
        y.cast("double").alias("_y"),
    ]
    for i, name in enumerate(spec.features):
        v = values.get(name)
        if v is None:
            cols.append(F.lit(None).cast("double").alias(xcol(i)))
        else:
            d = v.cast("double")
            ok = d.isNotNull() & ~F.isnan(d) & (F.abs(d) != F.lit(float("inf")))
            cols.append(F.when(ok, d).alias(xcol(i)))
    return df.select(*cols)


# ----------------------------------------------------------------------------
# Model state frames.
# ----------------------------------------------------------------------------


def empty_state(spark, spec: FoldSpec) -> DataFrame:
    """An initial state with no keys (every key starts from zero)."""
    fields = [T.StructField(k, T.StringType()) for k in spec.keys]
    schema = T.StructType(
        fields
        + [
            T.StructField("features", T.ArrayType(STATE_FEATURE)),
            T.StructField("intercept", T.DoubleType()),
            T.StructField("version", T.LongType()),
            T.StructField("ts", T.DoubleType()),
        ]
    )
    return spark.createDataFrame([], schema)


def _named(name: str):
    def match(e):
        return e["feature"] == F.lit(name)

    return match


def _init_arrays(init: DataFrame, spec: FoldSpec) -> DataFrame:
    """Align a state frame's feature list to ``spec.features`` as arrays."""
    cols = [F.col(k) for k in spec.keys]
    n, mean, m2, w, listed = [], [], [], [], []
    for name in spec.features:
        s = F.try_element_at(F.filter(F.col("features"), _named(name)), F.lit(1))
        n.append(F.coalesce(s["n"].cast("double"), F.lit(0.0)))
        mean.append(F.coalesce(s["mean"], F.lit(0.0)))
        m2.append(F.coalesce(s["m2"], F.lit(0.0)))
        w.append(F.coalesce(s["weight"], F.lit(0.0)))
        listed.append(F.when(s.isNotNull(), F.lit(1.0)).otherwise(F.lit(0.0)))
    return init.select(
        *cols,
        F.array(*n).alias("_n0"),
        F.array(*mean).alias("_mean0"),
        F.array(*m2).alias("_m20"),
        F.array(*w).alias("_w0"),
        F.array(*listed).alias("_listed0"),
        F.coalesce(F.col("intercept"), F.lit(0.0)).alias("_b0"),
        F.coalesce(F.col("version"), F.lit(0)).cast("long").alias("_v0"),
        F.col("ts").cast("double").alias("_ts0"),
    )


def _zero_init_columns(p: int) -> list[Column]:
    zeros = F.array(*[F.lit(0.0)] * p) if p else F.array().cast("array<double>")
    return [
        zeros.alias("_n0"),
        zeros.alias("_mean0"),
        zeros.alias("_m20"),
        zeros.alias("_w0"),
        zeros.alias("_listed0"),
        F.lit(0.0).alias("_b0"),
        F.lit(0).cast("long").alias("_v0"),
        F.lit(None).cast("double").alias("_ts0"),
    ]


INIT_COLS = ["_n0", "_mean0", "_m20", "_w0", "_listed0", "_b0", "_v0", "_ts0"]


def _with_init(df: DataFrame, init_arr: DataFrame | None, spec: FoldSpec) -> DataFrame:
    """Attach each key's initial arrays (zero state for keys without one)."""
    keys = list(spec.keys)
    if init_arr is None or not keys:
        if init_arr is None:
            return df.select("*", *_zero_init_columns(spec.p))
        return df.crossJoin(F.broadcast(init_arr.select(*INIT_COLS)))
    joined = df.join(init_arr, keys, "left")
    zero = dict(zip(INIT_COLS, _zero_init_columns(spec.p)))
    return joined.select(
        *[c for c in df.columns],
        *[F.coalesce(F.col(c), zero[c]).alias(c) if c != "_ts0" else F.col(c) for c in INIT_COLS],
    )


# ----------------------------------------------------------------------------
# Block kernels.
# ----------------------------------------------------------------------------


def _merge_moments(n0, mu0, q0, c, mb, qb):
    """Chan et al.: carried moments (n0, mu0, q0) merged with (c, mb, qb)."""
    n = n0 + c
    safe = np.where(n > 0, n, 1.0)
    delta = mb - mu0
    mean = np.where(c > 0, np.where(n0 > 0, mu0 + delta * c / safe, mb), mu0)
    m2 = np.where(c > 0, np.where(n0 > 0, q0 + qb + delta * delta * n0 * c / safe, qb), q0)
    return n, mean, m2


class _Block:
    """Standardised design rows of one block, in event order."""

    def __init__(self, pdf: pd.DataFrame, p: int, n0, mu0, q0):
        pdf = pdf.sort_values(["_step", "_kind", "_id"], kind="stable")
        self.pdf = pdf
        r = len(pdf)
        self.step = pdf["_step"].to_numpy(np.int64)
        self.kind = pdf["_kind"].to_numpy(np.int64)
        self.ids = pdf["_id"].to_numpy(np.int64)
        self.ts = pdf["_ts"].to_numpy(np.float64, na_value=np.nan)
        self.y = pdf["_y"].to_numpy(np.float64, na_value=np.nan)
        X = np.empty((r, p))
        for i in range(p):
            X[:, i] = pdf[xcol(i)].to_numpy(np.float64, na_value=np.nan)
        self.X = X
        L = self.kind == LEARN
        self.L = L
        present = np.isfinite(X)
        M = present & L[:, None]
        # Shift by the carried mean (or the block's first value) for accuracy.
        first = np.zeros(p)
        for i in range(p):
            hits = np.flatnonzero(M[:, i])
            if len(hits):
                first[i] = X[hits[0], i]
        K = np.where(n0 > 0, mu0, first)
        D = np.where(M, X - K, 0.0)
        cnt = np.cumsum(M, axis=0, dtype=np.float64)
        S1 = np.cumsum(D, axis=0)
        S2 = np.cumsum(D * D, axis=0)
        idx = np.arange(r)
        nxt_step = np.append(self.step[1:], np.iinfo(np.int64).max)
        nxt_kind = np.append(self.kind[1:], -1)
        last_of_step = L & ((nxt_step != self.step) | (nxt_kind != LEARN))
        self.last_of_step = last_of_step
        ends = np.where(last_of_step, idx, r)
        end_idx = np.minimum.accumulate(ends[::-1])[::-1] if r else ends
        P = np.where(L, end_idx, idx)
        c = cnt[P]
        s1 = S1[P]
        s2 = S2[P]
        csafe = np.where(c > 0, c, 1.0)
        mb = K + s1 / csafe
        qb = np.maximum(s2 - s1 * s1 / csafe, 0.0)
        # For score rows the moments are those before the row: the cumulative
        # sums at a score row contain only earlier learn rows.
        n, mean, m2 = _merge_moments(n0, mu0, q0, c, mb, qb)
        self.n, self.mean, self.m2 = n, mean, np.maximum(m2, 0.0)
        var = np.where(n > 0, self.m2 / np.where(n > 0, n, 1.0), 0.0)
        std = np.sqrt(var)
        ok = present & (n > 0) & (std > STD_EPS * np.abs(mean))
        Z = np.where(ok, (X - mean) / np.where(ok, std, 1.0), 0.0)
        self.U = np.column_stack([Z, np.ones(r)])
        # Learn steps.
        lrows = np.flatnonzero(L)
        self.lrows = lrows
        lstep = self.step[lrows]
        if len(lrows):
            starts = np.flatnonzero(np.diff(np.concatenate([[np.iinfo(np.int64).min], lstep])) != 0)
        else:
            starts = np.zeros(0, dtype=np.int64)
        self.starts = starts
        self.sizes = np.diff(np.append(starts, len(lrows)))
        # Completed steps before or at each row (inclusive of a step's end row).
        self.done = np.cumsum(last_of_step)
        tsl = np.where(L & np.isfinite(self.ts), self.ts, np.nan)
        self.ts_ffill = pd.Series(tsl).ffill().to_numpy()

    @property
    def n_steps(self) -> int:
        return len(self.starts)

    def step_matrices(self):
        """Per step (G, h) of the mean squared error gradient, for chunked steps."""
        UL = self.U[self.lrows]
        yL = self.y[self.lrows]
        q = self.U.shape[1]
        S = self.n_steps
        G = np.empty((S, q, q))
        h = np.empty((S, q))
        ends = np.append(self.starts[1:], len(UL))
        for k, (a, b) in enumerate(zip(self.starts, ends)):
            u = UL[a:b]
            G[k] = u.T @ u / (b - a)
            h[k] = u.T @ yL[a:b] / (b - a)
        return G, h

    def online(self) -> bool:
        return self.n_steps > 0 and bool(np.all(self.sizes == 1))


def _tree(A: np.ndarray, c: np.ndarray):
    """Compose maps ``theta -> A[k] theta + c[k]`` in order, pairwise."""
    while len(A) > 1:
        if len(A) % 2:
            tailA, tailc = A[-1:], c[-1:]
            A, c = A[:-1], c[:-1]
        else:
            tailA = tailc = None
        first_A, second_A = A[0::2], A[1::2]
        first_c, second_c = c[0::2], c[1::2]
        A = np.matmul(second_A, first_A)
        c = np.einsum("kij,kj->ki", second_A, first_c) + second_c
        if tailA is not None:
            A = np.concatenate([A, tailA])
            c = np.concatenate([c, tailc])
    return A[0], c[0]


def _compose_block(blk: "_Block", eta: float, q: int):
    """The affine map of all the block's steps, built in bounded chunks."""
    total_A, total_c = np.eye(q), np.zeros(q)
    if blk.n_steps == 0:
        return total_A, total_c
    eye = np.eye(q)[None, :, :]
    if blk.online():
        UL = blk.U[blk.lrows]
        yL = blk.y[blk.lrows]
        for a in range(0, len(UL), COMPOSE_CHUNK):
            u = UL[a : a + COMPOSE_CHUNK]
            A = eye - 2.0 * eta * (u[:, :, None] * u[:, None, :])
            c = 2.0 * eta * u * yL[a : a + COMPOSE_CHUNK, None]
            ca, cc = _tree(A, c)
            total_A, total_c = ca @ total_A, ca @ total_c + cc
        return total_A, total_c
    G, h = blk.step_matrices()
    for a in range(0, len(G), COMPOSE_CHUNK):
        ca, cc = _tree(eye - 2.0 * eta * G[a : a + COMPOSE_CHUNK], 2.0 * eta * h[a : a + COMPOSE_CHUNK])
        total_A, total_c = ca @ total_A, ca @ total_c + cc
    return total_A, total_c


def _replay(blk: "_Block", G: np.ndarray, h: np.ndarray, eta: float, theta0: np.ndarray) -> np.ndarray:
    """Parameters after each step: row k is the state after k steps."""
    S = blk.n_steps
    out = np.empty((S + 1, len(theta0)))
    theta = theta0.copy()
    out[0] = theta
    two_eta = 2.0 * eta
    if blk.online():
        # One row per step: the rank-one form costs O(q) per step.
        UL = blk.U[blk.lrows]
        yL = blk.y[blk.lrows]
        for k in range(S):
            u = UL[k]
            theta = theta - (two_eta * (u @ theta - yL[k])) * u
            out[k + 1] = theta
    else:
        for k in range(S):
            theta = theta - two_eta * (G[k] @ theta - h[k])
            out[k + 1] = theta
    return out


# ----------------------------------------------------------------------------
# The fold.
# ----------------------------------------------------------------------------


def _key_schema(events: DataFrame, spec: FoldSpec) -> list[T.StructField]:
    return [events.schema[k] for k in spec.keys]


def _blocked(events: DataFrame, spec: FoldSpec) -> DataFrame:
    if spec.rows_per_step_col:
        per_block = F.greatest(F.lit(1), F.floor(F.lit(spec.block_rows) / F.col(spec.rows_per_step_col)))
    else:
        per_block = F.lit(spec.block_steps)
    return events.withColumn("_blk", F.floor(F.col("_step") / per_block).cast("long"))


def _eta(spec: FoldSpec, row) -> float:
    return float(row[spec.eta_col]) if spec.eta_col else spec.eta


def _block_stats(ev: DataFrame, spec: FoldSpec) -> DataFrame:
    """Pass 1: per-block moments and last timestamp, with built-in aggregates."""
    learn = F.col("_kind") == LEARN
    aggs = []
    for i in range(spec.p):
        x = F.when(learn, F.col(xcol(i)))
        aggs += [
            F.count(x).cast("double").alias(f"_c{i}"),
            F.coalesce(F.avg(x), F.lit(0.0)).alias(f"_a{i}"),
            F.coalesce(F.var_pop(x) * F.count(x), F.lit(0.0)).alias(f"_q{i}"),
        ]
    has_ts = learn & F.col("_ts").isNotNull()
    aggs += [
        F.coalesce(F.max(F.when(has_ts, F.lit(1.0))), F.lit(0.0)).alias("_hts"),
        F.coalesce(F.max_by(F.col("_ts"), F.when(has_ts, F.struct("_step", "_id"))), F.lit(0.0)).alias("_lts"),
    ]
    # The element is built inside the aggregation itself: one plan step.
    counts = [a for i, a in enumerate(aggs[: 3 * spec.p]) if i % 3 == 0]
    means = [a for i, a in enumerate(aggs[: 3 * spec.p]) if i % 3 == 1]
    m2s = [a for i, a in enumerate(aggs[: 3 * spec.p]) if i % 3 == 2]
    elem = F.array(*counts, *means, *m2s, *aggs[3 * spec.p :])
    return ev.groupBy(*spec.keys, F.col("_blk").alias(POS)).agg(elem.alias(ELEM))


def _carry_moments(pref: np.ndarray, n0, mu0, q0, p: int):
    c, mb, qb = pref[:p], pref[p : 2 * p], pref[2 * p : 3 * p]
    return _merge_moments(n0, mu0, q0, c, mb, qb)


@dataclass
class FoldResult:
    """Outputs of a fold.

    ``final``: one row per key with the final state (``features`` list,
    ``intercept``, ``version``, ``ts``).  ``scores``: one row per score event
    (``keys, id, step, prediction, version, ts, y, event_ts``; ``ts`` is the
    serving state's trained-through time, ``y`` and ``event_ts`` the event's
    own label and time).  ``versions``: one row per
    learn step (``keys, id, step, version, w, b, n, mean, m2, ts, listed``).
    ``standardized``: one row per learn event (``keys, id, step, z``) with
    the standardised values it was learned with.  ``borders``: the state before
    each block of steps, like ``final`` with the block's first step as ``step``.
    """

    final: DataFrame | None = None
    borders: DataFrame | None = None
    scores: DataFrame | None = None
    versions: DataFrame | None = None
    standardized: DataFrame | None = None


def run_fold(
    events: DataFrame,
    spec: FoldSpec,
    init: DataFrame | None = None,
    want_final: bool = True,
    want_scores: bool = False,
    want_versions: bool = False,
    want_standardized: bool = False,
    want_borders: bool = False,
) -> FoldResult:
    """Run the ordered fold over ``events`` from ``init`` (a state frame).

    The blocked events are cached once, since every pass reads them; the
    final state is checkpointed, so later jobs start from a small table.
    """
    keys = list(spec.keys)
    p, q = spec.p, spec.q
    init_arr = _init_arrays(init, spec) if init is not None else None
    # Every pass reads the blocked events: keep them (memory, spilling to
    # disk).  The probe below fills the cache; partitions lost with an
    # executor are recomputed from the input, which numbering makes
    # deterministic.
    ev = _blocked(events, spec)
    if spec.cache_events:
        ev = ev.persist(StorageLevel.MEMORY_AND_DISK)
    max_blk = ev.agg(F.max("_blk")).first()[0]
    if max_blk is None:
        max_blk = 0

    # Pass 1: moments per block, then the scaler state before each block.
    stats = _block_stats(ev, spec)
    stats_prefix, stats_total = exclusive_scan(stats, keys, "stats", stats_width(p), spec.fanout, max_blk)

    # Pass 2: the composed update map of each block (not needed when only the
    # standardised rows are wanted).
    carry = _with_init(stats_prefix.withColumnRenamed(ELEM, "_sp").withColumnRenamed(POS, "_blk"), init_arr, spec)
    if not (want_final or want_scores or want_versions or want_borders):
        identity = F.array(*[F.lit(float(v)) for v in _identity_elem(q)])
        map_prefix = stats_prefix.select(*keys, POS, identity.alias(ELEM))
        result = FoldResult()
        _, _, result.standardized = _replay_blocks(
            ev, spec, carry, map_prefix, _key_schema(events, spec), False, False, True
        )
        return result
    learn_ev = ev.where(F.col("_kind") == LEARN)
    key_fields = _key_schema(events, spec)
    map_schema = T.StructType(
        key_fields + [T.StructField(POS, T.LongType()), T.StructField(ELEM, T.ArrayType(T.DoubleType()))]
    )

    def block_map(events_pdf: pd.DataFrame, carry_pdf: pd.DataFrame) -> pd.DataFrame:
        if len(carry_pdf) == 0:
            return pd.DataFrame({c.name: [] for c in map_schema.fields})
        row = carry_pdf.iloc[0]
        eta = _eta(spec, row)
        n0, mu0, q0 = _carry_moments(
            np.asarray(row["_sp"], dtype=np.float64),
            np.asarray(row["_n0"], dtype=np.float64),
            np.asarray(row["_mean0"], dtype=np.float64),
            np.asarray(row["_m20"], dtype=np.float64),
            p,
        )
        elem = np.zeros(affine_width(q))
        if len(events_pdf):
            blk = _Block(events_pdf, p, n0, mu0, q0)
            A, c = _compose_block(blk, eta, q)
            elem[: q * q] = A.ravel()
            elem[q * q : q * q + q] = c
            elem[-1] = blk.n_steps
        else:
            elem[: q * q] = np.eye(q).ravel()
        out = carry_pdf[keys].iloc[:1].copy().reset_index(drop=True)
        out[POS] = int(row["_blk"])
        out[ELEM] = [elem]
        return out

    maps = (
        learn_ev.groupBy(*keys, "_blk")
        .cogroup(carry.groupBy(*keys, "_blk"))
        .applyInPandas(block_map, map_schema)
    )
    map_prefix, map_total = exclusive_scan(maps, keys, "affine", affine_width(q), spec.fanout, max_blk)

    result = FoldResult()
    if want_final:
        result.final = materialize(_final_state(spec, events, stats_total, map_total, init_arr), "fold-state")
    if want_borders:
        result.borders = _border_states(spec, events, stats_prefix, map_prefix, init_arr)
    if want_scores or want_versions or want_standardized:
        result.scores, result.versions, result.standardized = _replay_blocks(
            ev, spec, carry, map_prefix, key_fields, want_scores, want_versions, want_standardized
        )
    elif spec.cache_events:
        ev.unpersist()  # the final state is written, and nothing else reads the events
    return result


def _final_state(spec, events, stats_total, map_total, init_arr) -> DataFrame:
    keys = list(spec.keys)
    p, q = spec.p, spec.q
    st = stats_total.withColumnRenamed(ELEM, "_st")
    mt = map_total.withColumnRenamed(ELEM, "_mt")
    # Totals hold one row per key; without keys, one row each.
    totals = st.join(mt, keys, "inner") if keys else st.crossJoin(F.broadcast(mt))
    if init_arr is not None and keys:
        base = init_arr.join(totals, keys, "full_outer")
        zero = dict(zip(INIT_COLS, _zero_init_columns(p)))
        base = base.select(
            *keys,
            *[F.coalesce(F.col(c), zero[c]).alias(c) if c != "_ts0" else F.col(c) for c in INIT_COLS],
            "_st",
            "_mt",
        )
    else:
        base = _with_init(totals, init_arr, spec)
    return _apply_totals(base, spec, _key_schema(events, spec))


def _border_states(spec, events, stats_prefix, map_prefix, init_arr) -> DataFrame:
    """The state before each block of steps."""
    keys = list(spec.keys)
    before = stats_prefix.withColumnRenamed(ELEM, "_st").join(map_prefix.withColumnRenamed(ELEM, "_mt"), [*keys, POS])
    step = (F.col(POS) * F.lit(spec.block_steps)).cast("long").alias("step")
    base = _with_init(before, init_arr, spec).select("*", step)
    return _apply_totals(base, spec, [*_key_schema(events, spec), T.StructField("step", T.LongType())])


def _apply_totals(base: DataFrame, spec: FoldSpec, named: list[T.StructField]) -> DataFrame:
    """The initial states in ``base`` brought forward by its summaries ``_st`` and ``_mt``.

    ``named`` are the columns that tell the states apart.
    """
    p, q = spec.p, spec.q
    keys = [f.name for f in named]
    schema = T.StructType(
        named
        + [
            T.StructField("features", T.ArrayType(STATE_FEATURE)),
            T.StructField("intercept", T.DoubleType()),
            T.StructField("version", T.LongType()),
            T.StructField("ts", T.DoubleType()),
        ]
    )
    names = list(spec.features)
    listed_always = set(spec.listed)

    def finish(it):
        for pdf in it:
            rows = []
            for _, row in pdf.iterrows():
                n0 = np.asarray(row["_n0"], dtype=np.float64)
                mu0 = np.asarray(row["_mean0"], dtype=np.float64)
                q0 = np.asarray(row["_m20"], dtype=np.float64)
                theta = np.append(np.asarray(row["_w0"], dtype=np.float64), row["_b0"])
                listed0 = np.asarray(row["_listed0"], dtype=np.float64)
                version = int(row["_v0"])
                ts = row["_ts0"]
                st = row["_st"]
                if st is not None and not (isinstance(st, float) and np.isnan(st)):
                    st = np.asarray(st, dtype=np.float64)
                    n, mean, m2 = _carry_moments(st, n0, mu0, q0, p)
                    if st[3 * p] > 0:
                        ts = st[3 * p + 1]
                    mt = np.asarray(row["_mt"], dtype=np.float64)
                    A = mt[: q * q].reshape(q, q)
                    c = mt[q * q : q * q + q]
                    theta = A @ theta + c
                    version += int(round(mt[-1]))
                else:
                    n, mean, m2 = n0, mu0, q0
                feats = []
                for i, name in enumerate(names):
                    if n[i] > 0 or listed0[i] > 0 or name in listed_always:
                        has = n[i] > 0
                        feats.append(
                            {
                                "feature": name,
                                "n": int(round(n[i])),
                                "mean": float(mean[i]) if has else None,
                                "m2": float(m2[i]) if has else None,
                                "weight": float(theta[i]),
                            }
                        )
                rec = {k: row[k] for k in keys}
                rec.update(
                    {
                        "features": feats,
                        "intercept": float(theta[-1]),
                        "version": version,
                        "ts": None if ts is None or (isinstance(ts, float) and np.isnan(ts)) else float(ts),
                    }
                )
                rows.append(rec)
            yield pd.DataFrame(rows, columns=[f.name for f in schema.fields])

    return base.mapInPandas(finish, schema)


def _nulls(n: int) -> pd.Series:
    return pd.Series([None] * n, dtype=object)


def _identity_elem(q: int) -> np.ndarray:
    e = np.zeros(affine_width(q))
    e[: q * q] = np.eye(q).ravel()
    return e


def _replay_blocks(ev, spec, carry, map_prefix, key_fields, want_scores, want_versions, want_standardized=False):
    keys = list(spec.keys)
    p, q = spec.p, spec.q
    carry3 = carry.join(map_prefix.withColumnRenamed(ELEM, "_mp").withColumnRenamed(POS, "_blk"), keys + ["_blk"])
    arr = T.ArrayType(T.DoubleType())
    out_schema = T.StructType(
        key_fields
        + [
            T.StructField("_out", T.IntegerType()),
            T.StructField("id", T.LongType()),
            T.StructField("step", T.LongType()),
            T.StructField("version", T.LongType()),
            T.StructField("prediction", T.DoubleType()),
            T.StructField("ts", T.DoubleType()),
            T.StructField("y", T.DoubleType()),
            T.StructField("event_ts", T.DoubleType()),
            T.StructField("w", arr),
            T.StructField("b", T.DoubleType()),
            T.StructField("n", arr),
            T.StructField("mean", arr),
            T.StructField("m2", arr),
            T.StructField("listed", arr),
            T.StructField("z", arr),
        ]
    )
    cols = [f.name for f in out_schema.fields]

    def replay(events_pdf: pd.DataFrame, carry_pdf: pd.DataFrame) -> pd.DataFrame:
        if len(carry_pdf) == 0 or len(events_pdf) == 0:
            return pd.DataFrame({c: [] for c in cols})
        row = carry_pdf.iloc[0]
        eta = _eta(spec, row)
        sp = np.asarray(row["_sp"], dtype=np.float64)
        n0, mu0, q0 = _carry_moments(
            sp,
            np.asarray(row["_n0"], dtype=np.float64),
            np.asarray(row["_mean0"], dtype=np.float64),
            np.asarray(row["_m20"], dtype=np.float64),
            p,
        )
        ts0 = row["_ts0"]
        ts0 = np.nan if ts0 is None else float(ts0)
        if sp[3 * p] > 0:
            ts0 = sp[3 * p + 1]
        mp = np.asarray(row["_mp"], dtype=np.float64)
        theta0 = np.append(np.asarray(row["_w0"], dtype=np.float64), row["_b0"])
        theta_start = mp[: q * q].reshape(q, q) @ theta0 + mp[q * q : q * q + q]
        v_start = int(row["_v0"]) + int(round(mp[-1]))
        listed0 = np.asarray(row["_listed0"], dtype=np.float64)
        blk = _Block(events_pdf, p, n0, mu0, q0)
        if blk.online() or blk.n_steps == 0:
            G = h = None
        else:
            G, h = blk.step_matrices()
        thetas = _replay(blk, G, h, eta, theta_start)
        ts_f = np.where(np.isnan(blk.ts_ffill), ts0, blk.ts_ffill)
        parts = []
        key_vals = {k: row[k] for k in keys}
        if want_scores:
            sr = np.flatnonzero(blk.kind == SCORE)
            if len(sr):
                k_i = blk.done[sr]
                pred = np.einsum("ij,ij->i", blk.U[sr], thetas[k_i])
                d = {k: [key_vals[k]] * len(sr) for k in keys}
                d.update(
                    {
                        "_out": SCORE,
                        "id": blk.ids[sr],
                        "step": blk.step[sr],
                        "version": v_start + k_i,
                        "prediction": pred,
                        "ts": ts_f[sr],
                        "y": blk.y[sr],
                        "event_ts": blk.ts[sr],
                        "w": _nulls(len(sr)),
                        "b": np.full(len(sr), np.nan),
                        "n": _nulls(len(sr)),
                        "mean": _nulls(len(sr)),
                        "m2": _nulls(len(sr)),
                        "listed": _nulls(len(sr)),
                        "z": _nulls(len(sr)),
                    }
                )
                parts.append(pd.DataFrame(d, columns=cols))
        if want_versions and blk.n_steps:
            er = np.flatnonzero(blk.last_of_step)
            k_i = blk.done[er]
            th = thetas[k_i]
            d = {k: [key_vals[k]] * len(er) for k in keys}
            d.update(
                {
                    "_out": LEARN,
                    "id": blk.ids[er],
                    "step": blk.step[er],
                    "version": v_start + k_i,
                    "prediction": np.full(len(er), np.nan),
                    "ts": ts_f[er],
                    "y": blk.y[er],
                    "event_ts": blk.ts[er],
                    "w": list(th[:, :p]),
                    "b": th[:, p],
                    "n": list(blk.n[er]),
                    "mean": list(blk.mean[er]),
                    "m2": list(blk.m2[er]),
                    "listed": [listed0] * len(er),
                    "z": _nulls(len(er)),
                }
            )
            parts.append(pd.DataFrame(d, columns=cols))
        if want_standardized and len(blk.lrows):
            lr = blk.lrows
            d = {k: [key_vals[k]] * len(lr) for k in keys}
            d.update(
                {
                    "_out": 2,
                    "id": blk.ids[lr],
                    "step": blk.step[lr],
                    "version": np.zeros(len(lr), dtype=np.int64),
                    "prediction": np.full(len(lr), np.nan),
                    "ts": np.full(len(lr), np.nan),
                    "y": blk.y[lr],
                    "event_ts": blk.ts[lr],
                    "w": _nulls(len(lr)),
                    "b": np.full(len(lr), np.nan),
                    "n": _nulls(len(lr)),
                    "mean": _nulls(len(lr)),
                    "m2": _nulls(len(lr)),
                    "listed": _nulls(len(lr)),
                    "z": list(blk.U[lr, :p]),
                }
            )
            parts.append(pd.DataFrame(d, columns=cols))
        if not parts:
            return pd.DataFrame({c: [] for c in cols})
        return pd.concat(parts, ignore_index=True)

    out = (
        ev.groupBy(*keys, "_blk")
        .cogroup(carry3.groupBy(*keys, "_blk"))
        .applyInPandas(replay, out_schema)
    )
    scores = out.where(F.col("_out") == SCORE).select(*keys, "id", "step", "version", "prediction", "ts", "y", "event_ts") if want_scores else None
    versions = (
        out.where(F.col("_out") == LEARN).select(*keys, "id", "step", "version", "w", "b", "n", "mean", "m2", "ts", "listed")
        if want_versions
        else None
    )
    standardized = out.where(F.col("_out") == 2).select(*keys, "id", "step", "z") if want_standardized else None
    return scores, versions, standardized


def state_from_versions(versions: DataFrame, spec: FoldSpec) -> DataFrame:
    """Per-step versions as state frames (``features`` list per version)."""
    names = F.array(*[F.lit(n) for n in spec.features])
    always = F.array(*[F.lit(n in spec.listed) for n in spec.features])
    zipped = F.arrays_zip(
        names.alias("feature"),
        F.col("n").alias("n"),
        F.col("mean").alias("mean"),
        F.col("m2").alias("m2"),
        F.col("w").alias("weight"),
        F.col("listed").alias("listed"),
        always.alias("always"),
    )
    kept = F.filter(zipped, lambda e: (e["n"] > 0) | (e["listed"] > 0) | e["always"])
    feats = F.transform(
        kept,
        lambda e: F.struct(
            e["feature"].alias("feature"),
            e["n"].cast("long").alias("n"),
            F.when(e["n"] > 0, e["mean"]).alias("mean"),
            F.when(e["n"] > 0, e["m2"]).alias("m2"),
            e["weight"].alias("weight"),
        ),
    )
    return versions.select(
        *spec.keys, "id", "step", "version", feats.alias("features"), F.col("b").alias("intercept"), "ts"
    )
