"""Bootstrap intervals of correlations when rows come in groups."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from armslot.operators.moments import pair_stats
from armslot.operators.ranking import long_form
from armslot.plans.grains import materialized

RESAMPLES = 2_000
LEAST_GROUPS = 10
_SUMS = ("n", "x", "y", "xx", "yy", "xy")


def correlation_intervals(rows: DataFrame, group: str, y: str, metrics: Sequence[str], resamples: int = RESAMPLES) -> DataFrame:
    """Correlation of each metric with ``y``, and its 95% interval over resamples of
    whole groups.

    Columns: metric, n_rows, n_athletes (groups), r, low, high.  In a resample each
    group counts as often as a Poisson draw of mean one says, which stands for
    drawing groups with replacement without having to list them.  The draws depend
    on the group's id alone, so reruns agree and all resamples are done in one pass
    over sums by group.  ``low`` and ``high`` are null below ten groups or without r.
    """
    long = materialized(long_form(rows.select(group, F.col(y).alias("_y"), *[m for m in metrics if m != group]), [group, "_y"], metrics))
    overall = materialized(pair_stats(long, "value", "_y", ["metric"]).select("metric", F.col("n").alias("n_rows"), "r"))
    centres = long.where(F.col("value").isNotNull()).groupBy("metric").agg(F.avg("value").alias("mx"), F.avg("_y").alias("my"))
    x, v = F.col("value") - F.col("mx"), F.col("_y") - F.col("my")
    # One row per metric: small enough for every task.
    present = long.where(F.col("value").isNotNull()).join(F.broadcast(centres), "metric")
    products = {"n": F.lit(1.0), "x": x, "y": v, "xx": x * x, "yy": v * v, "xy": x * v}
    each = materialized(present.groupBy(group, "metric").agg(*[F.sum(c).alias(name) for name, c in products.items()]))
    by_group = each.groupBy(F.col(group).alias("key")).agg(F.collect_list(F.struct("metric", *_SUMS)).alias("parts"))
    names = list(metrics)

    def resample(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((len(names), resamples, len(_SUMS)))
        for batch in batches:
            for key, parts in batch.itertuples(index=False):
                times = np.random.default_rng(int(key) % 2**63).poisson(1.0, resamples)
                for part in parts:
                    total[names.index(part["metric"])] += np.outer(times, [part[s] for s in _SUMS])
        out = pd.DataFrame(total.reshape(-1, len(_SUMS)), columns=list(_SUMS))
        yield out.assign(metric=np.repeat(names, resamples), resample=np.tile(np.arange(resamples), len(names)))

    parts = by_group.mapInPandas(resample, ", ".join([*(f"{s} double" for s in _SUMS), "metric string", "resample int"]))
    summed = parts.groupBy("metric", "resample").agg(*[F.sum(s).alias(s) for s in _SUMS])
    n = F.col("n")
    sxx, syy, sxy = (F.col(ab) - F.try_divide(F.col(ab[0]) * F.col(ab[1]), n) for ab in ("xx", "yy", "xy"))
    # Sums that only rounding keeps from zero belong to a constant.
    varies = (sxx > 1e-12 * F.col("xx")) & (syy > 1e-12 * F.col("yy"))
    drawn = summed.select("metric", F.when(varies, sxy / F.sqrt(sxx * syy)).alias("r"))
    limits = drawn.groupBy("metric").agg(F.percentile("r", F.array(F.lit(0.025), F.lit(0.975))).alias("limits"))
    groups = each.groupBy("metric").agg(F.count("*").alias("n_athletes"))
    told = (F.col("n_athletes") >= LEAST_GROUPS) & F.col("r").isNotNull()
    asked = rows.sparkSession.createDataFrame([(m,) for m in names], "metric string")
    out = asked.join(overall, "metric", "left").join(groups, "metric", "left").join(limits, "metric", "left")
    return out.select(
        "metric",
        F.coalesce("n_rows", F.lit(0)).alias("n_rows"),
        F.coalesce("n_athletes", F.lit(0)).alias("n_athletes"),
        "r",
        *[F.when(told, F.get("limits", F.lit(i))).alias(name) for i, name in enumerate(("low", "high"))],
    )
