"""Distributed running counts over sorted values, and the ranks built on them.

A global ``cume_dist`` or ``percent_rank`` window moves every row to one task.
Instead, values are first collapsed to ``(group, value, count)`` rows (a hot
value combines map-side), then running counts are computed within coarse,
order-preserving value buckets, and each bucket is offset by the total of the
buckets before it.  The bucket-total table has at most one row per populated
bucket (a function of the value range, not of the row count), so it is the
only part that is ordered per group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from armslot.functions.scalar import col_of, ratio_round

# Mantissa bits kept by the coarse bucket: 4096 buckets per power of two.
_MANTISSA_STEPS = 4096


def value_bucket(v: str | Column) -> Column:
    """Order-preserving coarse bucket of a double: sign, binary exponent and the
    top 12 mantissa bits.  ``a <= b`` implies ``bucket(a) <= bucket(b)``."""
    v = col_of(v)
    a = F.abs(v)
    e = F.least(F.greatest(F.floor(F.log2(a)), F.lit(-1100)), F.lit(1100))
    frac = F.floor((a / F.pow(F.lit(2.0), e) - F.lit(1.0)) * F.lit(_MANTISSA_STEPS))
    mag = (e + F.lit(1100)) * F.lit(_MANTISSA_STEPS) + frac
    return F.when(v > 0, mag).when(v < 0, -mag).otherwise(F.lit(0)).cast("long")


def prefix_bucket(text: str | Column, chars: int = 2) -> Column:
    """Order-preserving coarse bucket of a string: its first characters.
    Strings compare by code point, so a shorter prefix never breaks order."""
    return F.substring(col_of(text), 1, chars)


def running_counts(df: DataFrame, keys: Sequence[str], value: str, bucket: Column | None = None) -> DataFrame:
    """For each distinct ``(keys, value)`` with a non-null value: ``cnt`` (rows
    holding it), ``cum`` (rows of the group at or below it) and ``total``
    (non-null rows of the group).

    ``bucket`` is an order-preserving coarse key of the value; by default the
    log-scale bucket of a double."""
    keys = list(keys)
    d = df.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("cnt"))
    d = d.withColumn("_b", value_bucket(value) if bucket is None else bucket)
    inner = Window.partitionBy(*keys, "_b").orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    d = d.withColumn("_cum_in", F.sum("cnt").over(inner))
    totals = d.groupBy(*keys, "_b").agg(F.sum("cnt").alias("_bt"))
    before = Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*keys)
    totals = totals.select(
        *keys,
        "_b",
        F.coalesce(F.sum("_bt").over(before), F.lit(0)).alias("_off"),
        F.sum("_bt").over(whole).alias("total"),
    )
    out = join_on_keys(d, totals, [*keys, "_b"])
    return out.select(*keys, value, "cnt", (F.col("_off") + F.col("_cum_in")).alias("cum"), "total")


def join_on_keys(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where a null key matches a null key (a null
    group is a group of its own); the result has one copy of each key."""
    keys = list(keys)
    if not keys:
        return left.withColumn("_g", F.lit(0)).join(right.withColumn("_g", F.lit(0)), "_g", how).drop("_g")
    renamed = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        part = F.col(k).eqNullSafe(F.col(f"_r_{k}"))
        cond = part if cond is None else cond & part
    return left.join(renamed, cond, how).drop(*[f"_r_{k}" for k in keys])


def percentile_at_or_below(cum: str | Column, total: str | Column) -> Column:
    """Whole-number percentile: 100 times the share at or below, the share
    rounded half-even to two places."""
    return (ratio_round(cum, total, 2) * 100).cast("int")


def _steps(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Per group, the smallest value of each percentile as ``_steps``, an array
    of at most 101 ``(low, pct)`` in ascending order."""
    ranks = running_counts(df, keys, value).withColumn("pct", percentile_at_or_below("cum", "total"))
    lows = ranks.groupBy(*keys, "pct").agg(F.min(value).alias("low"))
    return lows.groupBy(*keys).agg(F.array_sort(F.collect_list(F.struct("low", "pct"))).alias("_steps"))


def rank_from_steps(value: str) -> Column:
    """The percentile of a row's value: that of the last step it reaches, found by
    halving the at most 127 ascending steps."""
    halves = F.array(*[F.lit(1 << i) for i in reversed(range(7))])
    reached = F.aggregate(
        halves, F.lit(0), lambda at, half: F.when(F.get("_steps", at + half - 1)["low"] <= F.col(value), at + half).otherwise(at)
    )
    return F.get("_steps", reached - 1)["pct"]


def percentile_rank(df: DataFrame, metrics: Sequence[str], suffix: str = "_pct", group_by: Sequence[str] = ()) -> DataFrame:
    """Adds ``<metric><suffix>``: the share of the group's non-null values at
    or below each row's value (ties count), as a whole percent; null for a
    null value.  Equal values get equal ranks, the maximum gets 100.

    Rows look their rank up in the group's steps, so no row is moved by value.
    """
    out = df
    for m in metrics:
        steps = _steps(df, group_by, m)
        # Without groups there is a single row of steps.
        out = join_on_keys(out, steps if group_by else F.broadcast(steps), group_by, "left").withColumn(m + suffix, rank_from_steps(m)).drop("_steps")
    return out


def long_form(df: DataFrame, ids: Sequence[str], metrics: Sequence[str]) -> DataFrame:
    """Unpivot ``metrics`` into ``(ids..., metric, value)`` double rows,
    keeping nulls; an id column may also be one of the metrics."""
    entries = [F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in metrics]
    return df.select(*ids, F.inline(F.array(*entries)))


def percentile_rank_long(df: DataFrame, ids: Sequence[str], metrics: Sequence[str]) -> DataFrame:
    """Long form ``(ids..., metric, value, pct)`` with the at-or-below rank of
    every row on every metric.  The steps are one row per metric and go to the
    rows, which stay where they are."""
    lf = long_form(df, ids, metrics)
    out = join_on_keys(lf, F.broadcast(_steps(lf, ["metric"], "value")), ["metric"], "left")
    return out.select(*ids, "metric", "value", rank_from_steps("value").alias("pct"))


def share_below(values: Sequence[float], col: str) -> list[Column]:
    """Aggregates giving, for each value v, the whole percent of non-null
    values strictly below v (rounded half-even), or null with no values."""
    out = []
    n = F.count(F.col(col))
    for i, v in enumerate(values):
        below = F.count_if(F.col(col) < F.lit(float(v)))
        pct = F.when(n > 0, ratio_round(below * 100, n, 0).cast("int"))
        out.append(pct.alias(f"_below_{i}"))
    return out
