"""Correlation across and within subjects, for one pair or all pairs.

Repeated-measures correlation (one common within-subject slope, subjects as
fixed offsets) equals ``sum Sxy / sqrt(sum Sxx * sum Syy)`` with every sum of
squares and products centred within its subject, so no design matrix is
needed: per-subject ``regr_*`` aggregates (combined map-side, so a subject
holding a third of the rows is never gathered on one task) are summed.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _null() -> Column:
    return F.lit(None).cast("double")


def _r(sxy: Column, sxx: Column, syy: Column) -> Column:
    ok = (sxx > 0) & (syy > 0)
    r = sxy / F.sqrt(sxx * syy)
    return F.when(ok, F.least(F.greatest(r, F.lit(-1.0)), F.lit(1.0))).otherwise(_null())


def rmcorr(df: DataFrame, subject: str, x: str, y: str, group_by: Sequence[str] = ()) -> DataFrame:
    """Per group: ``n_pitches``, ``n_athletes``, repeated-measures ``r`` and
    ``df = n_pitches - n_athletes - 1``.  Rows missing subject, x or y are
    dropped; one-row subjects add nothing to the sums."""
    keys = list(group_by)
    rows = df.where(F.col(subject).isNotNull() & F.col(x).isNotNull() & F.col(y).isNotNull())
    per = rows.groupBy(*keys, subject).agg(
        F.count(F.lit(1)).alias("_n"),
        F.regr_sxx(F.col(y), F.col(x)).alias("_sxx"),
        F.regr_syy(F.col(y), F.col(x)).alias("_syy"),
        F.regr_sxy(F.col(y), F.col(x)).alias("_sxy"),
    )
    aggs = [
        F.sum("_n").cast("long").alias("n_pitches"),
        F.count(F.lit(1)).cast("long").alias("n_athletes"),
        F.sum("_sxx").alias("_sxx"),
        F.sum("_syy").alias("_syy"),
        F.sum("_sxy").alias("_sxy"),
    ]
    tot = per.groupBy(*keys).agg(*aggs) if keys else per.agg(*aggs)
    return tot.select(
        *keys,
        F.coalesce(F.col("n_pitches"), F.lit(0).cast("long")).alias("n_pitches"),
        "n_athletes",
        _r(F.col("_sxy"), F.col("_sxx"), F.col("_syy")).alias("r"),
        (F.coalesce(F.col("n_pitches"), F.lit(0).cast("long")) - F.col("n_athletes") - 1).cast("long").alias("df"),
    )


def student_t_sf2(t: float, dof: int) -> float:
    """Two-sided tail probability P(|T| >= |t|) of Student's t with ``dof``
    degrees of freedom, via the regularised incomplete beta function."""
    x = dof / (dof + t * t)
    return _betainc(dof / 2.0, 0.5, x)


def _betainc(a: float, b: float, x: float) -> float:
    """Regularised incomplete beta I_x(a, b) by Lentz's continued fraction."""
    if x <= 0.0:
        return 0.0
    if x >= 1.0:
        return 1.0
    lbeta = math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b) + a * math.log(x) + b * math.log1p(-x)
    if x > (a + 1.0) / (a + b + 2.0):
        return 1.0 - _betainc(b, a, 1.0 - x)
    tiny = 1e-300
    c, d = 1.0, 1.0 - (a + b) * x / (a + 1.0)
    d = 1.0 / (d if abs(d) > tiny else tiny)
    f = d
    for m in range(1, 10000):
        m2 = 2 * m
        num = m * (b - m) * x / ((a + m2 - 1.0) * (a + m2))
        d = 1.0 + num * d
        d = 1.0 / (d if abs(d) > tiny else tiny)
        c = 1.0 + num / c
        c = c if abs(c) > tiny else tiny
        f *= c * d
        num = -(a + m) * (a + b + m) * x / ((a + m2) * (a + m2 + 1.0))
        d = 1.0 + num * d
        d = 1.0 / (d if abs(d) > tiny else tiny)
        c = 1.0 + num / c
        c = c if abs(c) > tiny else tiny
        delta = c * d
        f *= delta
        if abs(delta - 1.0) < 1e-15:
            break
    return math.exp(lbeta) * f / a


def rmcorr_inference(r: float | None, dof: int | None, z: float = 1.959964) -> dict:
    """t-test p-value and Fisher-z 95% interval of a repeated-measures r."""
    out = {"p_value": None, "ci_low": None, "ci_high": None}
    if r is None or dof is None or dof < 2 or abs(r) >= 1.0:
        return out
    t = r * math.sqrt(dof / (1.0 - r * r))
    out["p_value"] = student_t_sf2(t, dof)
    half = z / math.sqrt(dof - 1)
    out["ci_low"] = math.tanh(math.atanh(r) - half)
    out["ci_high"] = math.tanh(math.atanh(r) + half)
    return out


# ----------------------------------------------------------------------------
# All pairs of many metrics in one scan.


def metric_pairs(metrics: Sequence[str]) -> list[tuple[str, str]]:
    """Unordered pairs ``(a, b)`` with ``a < b`` by name."""
    return list(combinations(sorted(metrics), 2))


def _pair_sum_batches(names: list[str], subject: str | None):
    """Per Arrow batch: for each subject in the batch, the count and the five
    sums over rows where both metrics of a pair are present, by matrix
    products (values arrive shifted by their subject mean, missing as NaN)."""
    import numpy as np
    import pandas as pd

    k = len(names)
    iu, ju = np.triu_indices(k, 1)

    def run(batches):
        for pdf in batches:
            if pdf.empty:
                continue
            groups = [(None, pdf)] if subject is None else pdf.groupby(subject, sort=False)
            for key, g in groups:
                vals = g[names].to_numpy(dtype=float)
                mask = ~np.isnan(vals)
                m = mask.astype(float)
                x = np.where(mask, vals, 0.0)
                n = m.T @ m
                sx = x.T @ m
                sxx = (x * x).T @ m
                sxy = x.T @ x
                # Range of each metric over the rows where its partner is present.
                low, high = np.empty((k, k)), np.empty((k, k))
                for j in range(k):
                    both = mask & mask[:, j : j + 1]
                    low[:, j] = np.where(both, vals, np.inf).min(axis=0)
                    high[:, j] = np.where(both, vals, -np.inf).max(axis=0)
                out = {
                    "pair": np.arange(len(iu), dtype=np.int32),
                    "n": n[iu, ju].astype(np.int64),
                    "sx": sx[iu, ju],
                    "sy": sx[ju, iu],
                    "sxx": sxx[iu, ju],
                    "syy": sxx[ju, iu],
                    "sxy": sxy[iu, ju],
                    "x_low": low[iu, ju],
                    "x_high": high[iu, ju],
                    "y_low": low[ju, iu],
                    "y_high": high[ju, iu],
                }
                frame = pd.DataFrame(out)
                frame = frame[frame["n"] > 0]
                if subject is not None:
                    frame.insert(0, subject, key)
                yield frame

    return run


def pairwise_sums(df: DataFrame, metrics: Sequence[str], subject: str | None = None) -> DataFrame:
    """``(subject?, pair, n, sxx, syy, sxy)``: for every metric pair (indexed as
    in :func:`metric_pairs`) and subject, the count of rows with both values and
    their centred sums of squares and products.

    Values are shifted by their subject mean (or overall mean) first, so the
    raw power sums do not cancel.  The per-row work is vectorised matrix
    products inside ``mapInPandas`` over Arrow batches.  Rows are first brought
    together by subject, so the sums per subject do not grow with the number of
    partitions; adaptive execution splits a subject that holds a third of all
    rows over several tasks.  The partial sums are then added exactly by a Spark aggregate.
    """
    names = sorted(metrics)
    keys = [subject] if subject else []
    rows = df.select(*keys, *[F.col(m).cast("double").alias(m) for m in names])
    if subject:
        rows = rows.where(F.col(subject).isNotNull())
        means = rows.groupBy(subject).agg(*[F.avg(m).alias(f"_m_{m}") for m in names])
        shifted = rows.join(means, subject).select(subject, *[(F.col(m) - F.col(f"_m_{m}")).alias(m) for m in names])
        shifted = shifted.hint("rebalance", subject).sortWithinPartitions(subject)
    else:
        avg = rows.agg(*[F.avg(m).alias(m) for m in names]).collect()[0]
        shifted = rows.select(*[(F.col(m) - F.lit(avg[m] if avg[m] is not None else 0.0)).alias(m) for m in names])
    shifted = shifted.select(*keys, *[F.coalesce(F.col(m), F.lit(float("nan"))).alias(m) for m in names])
    key_type = f"{subject} {dict(df.dtypes)[subject]}, " if subject else ""
    schema = key_type + "pair int, n long, sx double, sy double, sxx double, syy double, sxy double"
    schema += ", x_low double, x_high double, y_low double, y_high double"
    parts = shifted.mapInPandas(_pair_sum_batches(names, subject), schema)
    tot = parts.groupBy(*keys, "pair").agg(
        *[F.sum(c).alias(c) for c in ("n", "sx", "sy", "sxx", "syy", "sxy")],
        (F.min("x_low") < F.max("x_high")).alias("x_varies"),
        (F.min("y_low") < F.max("y_high")).alias("y_varies"),
    )
    nd = F.col("n").cast("double")
    return tot.select(
        *keys,
        "pair",
        "n",
        # A constant metric has none, whatever rounding left in the sums.
        F.when(F.col("x_varies"), F.greatest(F.col("sxx") - F.col("sx") * F.col("sx") / nd, F.lit(0.0)))
        .otherwise(0.0)
        .alias("sxx"),
        F.when(F.col("y_varies"), F.greatest(F.col("syy") - F.col("sy") * F.col("sy") / nd, F.lit(0.0)))
        .otherwise(0.0)
        .alias("syy"),
        (F.col("sxy") - F.col("sx") * F.col("sy") / nd).alias("sxy"),
    )


def _pair_names(pairs_col: str, metrics: Sequence[str]) -> list[Column]:
    pairs = metric_pairs(metrics)
    xs = F.array(*[F.lit(a) for a, _ in pairs])
    ys = F.array(*[F.lit(b) for _, b in pairs])
    return [F.get(xs, F.col(pairs_col)).alias("metric_x"), F.get(ys, F.col(pairs_col)).alias("metric_y")]


def _with_every_pair(found: DataFrame, metrics: Sequence[str], counts: Sequence[str]) -> DataFrame:
    """Adds the pairs that share no row, with counts of 0."""
    pairs = found.sparkSession.range(len(metric_pairs(metrics))).select(F.col("id").cast("int").alias("pair"))
    return pairs.join(found, "pair", "left").fillna(0, list(counts))


def correlation_matrix(df: DataFrame, metrics: Sequence[str]) -> DataFrame:
    """Pearson r of every unordered metric pair over pairwise complete rows:
    ``(metric_x, metric_y, n, r)`` with metric_x < metric_y; pairs without any
    complete row have n = 0."""
    g = _with_every_pair(pairwise_sums(df, metrics), metrics, ["n"])
    ok = F.col("n") >= 2
    return g.select(
        *_pair_names("pair", metrics),
        F.col("n").cast("long").alias("n"),
        F.when(ok, _r(F.col("sxy"), F.col("sxx"), F.col("syy"))).alias("r"),
    )


def rmcorr_matrix(df: DataFrame, subject: str, metrics: Sequence[str]) -> DataFrame:
    """Repeated-measures r of every metric pair with ``subject`` as subject:
    ``(metric_x, metric_y, n_pitches, n_athletes, r)``."""
    per = pairwise_sums(df, metrics, subject)
    tot = per.groupBy("pair").agg(
        F.sum("n").cast("long").alias("n_pitches"),
        F.count(F.lit(1)).cast("long").alias("n_athletes"),
        F.sum("sxx").alias("sxx"),
        F.sum("syy").alias("syy"),
        F.sum("sxy").alias("sxy"),
    )
    tot = _with_every_pair(tot, metrics, ["n_pitches", "n_athletes"])
    return tot.select(*_pair_names("pair", metrics), "n_pitches", "n_athletes", _r(F.col("sxy"), F.col("sxx"), F.col("syy")).alias("r"))
