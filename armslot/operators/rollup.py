"""Rolling the pitch grain up to the session grain."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from armslot.functions.scalar import EXACT, rounded_mean, velo_bucket
from armslot.presets import MEASURES, SESSION_KEYS

_SHORT = 1e5  # below it, a value is summed in millionths: 90 million such rows fit in a long


def _exact_total(measure: str) -> Column:
    """As :func:`exact_sum`, for values that mostly have up to six decimals.

    These are summed as whole millionths, which takes a fraction of the time of
    decimals.  Other values are summed as decimals next to them.
    """
    value = F.col(measure).cast("double")
    millionths = F.rint(value * 1e6)
    # Fifteen digits name one double only, so this is the value's shortest form.
    short = (F.abs(value) < _SHORT) & (millionths / 1e6 == value)
    some = F.sum(F.when(short, millionths.cast("long"))).cast("decimal(19,0)") * F.lit(Decimal("0.000001"))
    others = F.sum(F.when(~short, value.cast(EXACT)))
    # One digit less before the point keeps all twelve behind it in the sum.
    both = some.cast("decimal(37,12)") + others.cast("decimal(37,12)")
    return F.when(others.isNull(), some.cast(EXACT)).when(some.isNull(), others).otherwise(both)


def rollup_sums(df: DataFrame, keys: Sequence[str] = SESSION_KEYS, measures: Sequence[str] = MEASURES) -> DataFrame:
    """Mergeable group state: exact decimal sums, row count and null counts.

    Rows with a null key are dropped.  The state is exact, so it can be summed
    across partitions, batches or signed deltas in any order and still give
    the same means.  All aggregates combine map-side, so a hot group (one
    athlete's season of in-game pitches) never lands whole on one task.

    Sums take several times the space of the values.  So rows of a group are
    brought together as values first, by a hash so that large ones can be split:
    otherwise nearly every row would start sums of its own in its task.
    """
    keyed = df.dropna(subset=list(keys)).select(*keys, *measures, F.xxhash64(*keys).alias("_group"))
    keyed = keyed.hint("rebalance", F.col("_group"))
    aggs = [F.count(F.lit(1)).alias("_n")]
    for m in measures:
        aggs.append(_exact_total(m).alias(f"_s_{m}"))
        aggs.append(F.count_if(F.col(m).isNull()).alias(f"_z_{m}"))
    return keyed.groupBy(*keys).agg(*aggs)


def means_from_sums(
    state: DataFrame,
    keys: Sequence[str] = SESSION_KEYS,
    measures: Sequence[str] = MEASURES,
    digits: int = 2,
    bucket_on: str | None = "pitch_speed_mph",
) -> DataFrame:
    """Session rows from group state: each mean rounded half-even on its decimal
    value, null if any value of the group was null; empty groups are dropped."""
    cols = [F.col(k) for k in keys]
    for m in measures:
        mean = rounded_mean(F.col(f"_s_{m}"), F.col("_n"), digits)
        cols.append(F.when(F.col(f"_z_{m}") == 0, mean).otherwise(F.lit(None).cast("double")).alias(m))
    out = state.where(F.col("_n") > 0).select(*cols)
    if bucket_on is not None:
        out = out.withColumn("velo_bucket", velo_bucket(bucket_on))
    return out


def session_rollup(
    df: DataFrame,
    keys: Sequence[str] = SESSION_KEYS,
    measures: Sequence[str] = MEASURES,
    digits: int = 2,
) -> DataFrame:
    """Mean of every measure by the session keys, to ``digits`` places.

    One null value makes that group's mean null, rows with a null key are
    dropped, and the speed bucket is taken from the rounded mean speed.
    """
    return means_from_sums(rollup_sums(df, keys, measures), keys, measures, digits)


def merge_sums(state: DataFrame, keys: Sequence[str] = SESSION_KEYS) -> DataFrame:
    """Combine partial group states (from partitions, batches or finer
    groups) into one state row per key; rows with a null key are dropped."""
    cols = [c for c in state.columns if c.startswith("_")]
    return state.dropna(subset=list(keys)).groupBy(*keys).agg(*[F.sum(c).alias(c) for c in cols])
