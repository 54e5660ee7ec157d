"""Exact and approximate quantiles, grouped, without collecting a group.

Exact quantiles use the type-7 rule (linear interpolation between order
statistics at ``h = (n - 1) p``).  Spark's exact ``percentile`` aggregate
keeps every distinct value of a group in one buffer, so instead the order
statistics are located with :func:`running_counts`, which never holds a whole
group in one task.  The rank ``h`` is computed in decimal, so ``(n - 1) p``
lands exactly on whole ranks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from armslot.operators.ranking import join_on_keys, running_counts
from armslot.presets import REPORT_PROBS


def prob_name(p: float) -> str:
    """Column name of a probability: 0.05 -> p05, 0.5 -> p50."""
    return "p" + f"{round(p * 100):02d}"


def exact_quantiles(
    df: DataFrame,
    value: str,
    probs: Sequence[float] = REPORT_PROBS,
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Per group: ``n`` (non-null values), ``n_missing`` and one column per
    probability (``p05`` ...), null when n = 0."""
    keys = list(group_by)
    counts = df.groupBy(*keys).agg(
        F.count(F.col(value)).alias("n"),
        F.count_if(F.col(value).isNull()).alias("n_missing"),
    )
    rc = running_counts(df, keys, value)
    prev = F.col("cum") - F.col("cnt")
    aggs = []
    for i, p in enumerate(probs):
        h = (F.col("total") - 1).cast("decimal(20,0)") * F.lit(str(p)).cast("decimal(10,6)")
        lo = F.floor(h)
        hi = F.least(lo + 1, F.col("total") - 1)
        aggs.append(F.max(F.when((prev <= lo) & (lo < F.col("cum")), F.col(value))).alias(f"_lo{i}"))
        aggs.append(F.max(F.when((prev <= hi) & (hi < F.col("cum")), F.col(value))).alias(f"_hi{i}"))
        aggs.append(F.max((h - lo).cast("double")).alias(f"_f{i}"))
    picked = rc.groupBy(*keys).agg(*aggs)
    cols = []
    for i, p in enumerate(probs):
        lo_v, hi_v, frac = F.col(f"_lo{i}"), F.col(f"_hi{i}"), F.col(f"_f{i}")
        cols.append(F.when(frac == 0, lo_v).otherwise(lo_v + frac * (hi_v - lo_v)).alias(prob_name(p)))
    q = picked.select(*keys, *cols)
    # Without keys both sides are single-row global aggregates joined on a
    # constant; with keys a null group matches itself.
    out = join_on_keys(counts, q, keys, "left")
    return out.select(*keys, "n", "n_missing", *[prob_name(p) for p in probs])


def exact_quantiles_long(df: DataFrame, probs: Sequence[float] = REPORT_PROBS) -> DataFrame:
    """Quantiles of a long ``(metric, value)`` table, one row per metric."""
    return exact_quantiles(df, "value", probs, ["metric"])


def approx_quantiles(
    df: DataFrame,
    value: str,
    probs: Sequence[float] = REPORT_PROBS,
    group_by: Sequence[str] = (),
    accuracy: int = 10000,
) -> DataFrame:
    """As :func:`exact_quantiles` with Spark's mergeable quantile sketch: each
    result is a data value whose rank is within ``n / accuracy`` of the target,
    and results never decrease with the probability.  ``n`` and ``n_missing``
    stay exact."""
    keys = list(group_by)
    g = df.groupBy(*keys).agg(
        F.count(F.col(value)).alias("n"),
        F.count_if(F.col(value).isNull()).alias("n_missing"),
        F.percentile_approx(F.col(value), list(probs), accuracy).alias("_q"),
    )
    return g.select(*keys, "n", "n_missing", *[F.col("_q")[i].alias(prob_name(p)) for i, p in enumerate(probs)])
