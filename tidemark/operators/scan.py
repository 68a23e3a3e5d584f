"""Exclusive prefix scans over ordered block summaries.

An ordered fold over billions of rows is made parallel by summarising each
block of rows into one element of an associative combine (moment merges,
composed affine maps) and scanning the small table of summaries.  The scan is
hierarchical: when a key has more than ``fanout`` blocks, blocks are grouped
into parents, parents are reduced in parallel, the parents are scanned
recursively, and each parent's prefix is pushed down to its children.  No
group ever holds more than ``fanout`` summaries, however skewed the keys are.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from tidemark.config import materialize
from pyspark.sql import functions as F
from pyspark.sql import types as T

FANOUT = 512
ELEM = "elem"
POS = "pos"


# ----------------------------------------------------------------------------
# Combine functions.  ``left`` precedes ``right`` in order.
# ----------------------------------------------------------------------------


def stats_width(p: int) -> int:
    """Moments (n, mean, m2) per feature, plus has-timestamp and last timestamp."""
    return 3 * p + 2


def stats_combine(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Chan et al. merge of per-feature moments; the later timestamp wins."""
    p = (len(left) - 2) // 3
    nl, ml, ql = left[:p], left[p : 2 * p], left[2 * p : 3 * p]
    nr, mr, qr = right[:p], right[p : 2 * p], right[2 * p : 3 * p]
    n = nl + nr
    safe = np.where(n > 0, n, 1.0)
    delta = mr - ml
    mean = np.where(nl == 0, mr, np.where(nr == 0, ml, ml + delta * nr / safe))
    m2 = np.where(nl == 0, qr, np.where(nr == 0, ql, ql + qr + delta * delta * nl * nr / safe))
    out = np.empty_like(left)
    out[:p], out[p : 2 * p], out[2 * p : 3 * p] = n, mean, m2
    if right[3 * p] > 0:
        out[3 * p], out[3 * p + 1] = right[3 * p], right[3 * p + 1]
    else:
        out[3 * p], out[3 * p + 1] = left[3 * p], left[3 * p + 1]
    return out


def affine_width(q: int) -> int:
    """An affine map theta -> A theta + c on q parameters, plus a step count."""
    return q * q + q + 1


def affine_identity(q: int) -> np.ndarray:
    e = np.zeros(affine_width(q))
    e[: q * q] = np.eye(q).ravel()
    return e


def affine_combine(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Apply ``left`` first, then ``right``."""
    q = int(round((-1 + np.sqrt(1 + 4 * (len(left) - 1))) / 2))
    al = left[: q * q].reshape(q, q)
    cl = left[q * q : q * q + q]
    ar = right[: q * q].reshape(q, q)
    cr = right[q * q : q * q + q]
    out = np.empty_like(left)
    out[: q * q] = (ar @ al).ravel()
    out[q * q : q * q + q] = ar @ cl + cr
    out[-1] = left[-1] + right[-1]
    return out


COMBINES = {
    "stats": stats_combine,
    "affine": affine_combine,
}


IDENTITIES = {
    "stats": lambda width: np.zeros(width),
    "affine": lambda width: affine_identity(int(round((-1 + np.sqrt(1 + 4 * (width - 1))) / 2))),
}


# ----------------------------------------------------------------------------
# Scan driver.
# ----------------------------------------------------------------------------

GROUP = "_g"


def _stack(series: pd.Series) -> np.ndarray:
    return np.stack([np.asarray(v, dtype=np.float64) for v in series.to_numpy()])


def _schema(df: DataFrame, keys: list[str], with_total: bool) -> T.StructType:
    fields = [df.schema[k] for k in keys] + [T.StructField(POS, T.LongType())]
    if with_total:
        fields.append(T.StructField("is_total", T.BooleanType()))
    fields.append(T.StructField(ELEM, T.ArrayType(T.DoubleType())))
    return T.StructType(fields)


def _run_prefix(pdf: pd.DataFrame, keys: list[str], fn, start: np.ndarray, total: bool) -> pd.DataFrame:
    """Exclusive prefixes of one ordered group, beginning at ``start``."""
    pdf = pdf.sort_values(POS, kind="stable")
    acc = start
    out = []
    for e in _stack(pdf[ELEM]):
        out.append(acc)
        acc = fn(acc, e)
    res = pdf[keys].copy()
    res[POS] = pdf[POS].to_numpy()
    res["is_total"] = False
    res[ELEM] = out
    if total:
        tot = res.iloc[:1].copy()
        tot[POS] = -1
        tot["is_total"] = True
        tot[ELEM] = [acc]
        res = pd.concat([res, tot], ignore_index=True)
    return res.reset_index(drop=True)


def exclusive_scan(
    df: DataFrame,
    keys: list[str],
    combine: str,
    width: int,
    fanout: int = FANOUT,
    max_pos: int | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Exclusive prefixes per ``(keys, pos)`` and the total per key.

    ``df`` has the key columns, ``pos`` (ordering, non-negative) and ``elem``
    (array<double> of ``width``).  The first position's prefix is the
    combine's identity.  Returns ``(prefixes, totals)``: prefixes has
    ``keys, pos, elem`` and totals has ``keys, elem``.  ``max_pos``, when
    known, saves a probe of the input.  The result, one small row per block,
    is written to the shared folder: later passes neither rerun the scan nor
    re-plan its lineage.
    """
    if max_pos == 0:
        # One block per key: nothing precedes it and it is its own total.  The
        # summaries are kept in memory for both uses.
        # Keys are re-aliased so the summaries can be co-grouped with the
        # frame they were aggregated from.
        kept = df.select(*[F.col(k).alias(k) for k in keys], POS, ELEM).persist()
        identity = F.array(*[F.lit(float(v)) for v in IDENTITIES[combine](width)])
        return kept.select(*keys, POS, identity.alias(ELEM)), kept.select(*keys, ELEM)
    res = _scan(df.select(*keys, POS, ELEM), list(keys), combine, width, fanout, max_pos)
    res = materialize(res, f"scan-{combine}")
    prefixes = res.where(~F.col("is_total")).drop("is_total")
    totals = res.where(F.col("is_total")).drop("is_total", POS)
    return prefixes, totals


def _scan(df: DataFrame, keys: list[str], combine: str, width: int, fanout: int, max_pos: int | None = None) -> DataFrame:
    fn = COMBINES[combine]
    identity = IDENTITIES[combine](width)
    if max_pos is None:
        max_pos = df.agg(F.max(POS)).first()[0]
    if max_pos is None or max_pos < fanout:
        schema = _schema(df, keys, True)

        def single(pdf: pd.DataFrame) -> pd.DataFrame:
            return _run_prefix(pdf, keys, fn, identity, True)

        return df.withColumn(GROUP, F.lit(0)).groupBy(*keys, GROUP).applyInPandas(single, schema)

    parented = df.withColumn("_parent", F.floor(F.col(POS) / F.lit(fanout)).cast("long"))
    red_schema = _schema(df, keys, False)

    def reduce_children(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(POS, kind="stable")
        acc = identity
        for e in _stack(pdf[ELEM]):
            acc = fn(acc, e)
        res = pdf[keys].iloc[:1].copy().reset_index(drop=True)
        res[POS] = int(pdf["_parent"].iloc[0])
        res[ELEM] = [acc]
        return res

    up = parented.groupBy(*keys, "_parent").applyInPandas(reduce_children, red_schema)
    upper = _scan(up, keys, combine, width, fanout, max_pos // fanout)
    upper_prefix = upper.where(~F.col("is_total")).select(
        *keys, F.col(POS).alias("_parent"), F.col(ELEM).alias("_start")
    )
    upper_total = upper.where(F.col("is_total"))
    down_schema = _schema(df, keys, True)

    def push_down(children: pd.DataFrame, start: pd.DataFrame) -> pd.DataFrame:
        begin = np.asarray(start["_start"].iloc[0], dtype=np.float64)
        return _run_prefix(children, keys, fn, begin, False)

    down = (
        parented.groupBy(*keys, "_parent")
        .cogroup(upper_prefix.groupBy(*keys, "_parent"))
        .applyInPandas(push_down, down_schema)
    )
    return down.unionByName(upper_total)
