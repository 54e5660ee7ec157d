"""Gaussian kernel density on an even grid, exact or linearly binned.

Bandwidth is the rule of thumb ``0.9 * min(sd, IQR / 1.34) * n^(-1/5)``.  The
exact form weights each distinct value by its count, so a cohort of rounded
means costs (distinct values x grid points) kernel terms.  The binned form
first spreads each value linearly onto a fine bin grid whose spacing is a
fixed fraction of the bandwidth, so its cost depends on the value range over
the bandwidth, not on the number of rows.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from armslot.operators.quantiles import exact_quantiles

_SCHEMA = "k int, x double, density double"
_ROOT_2PI = math.sqrt(2.0 * math.pi)


def grid_point(k, lo: float, hi: float, points: int):
    """``lo + k * (hi - lo) / (points - 1)``, evaluated in that order."""
    return F.lit(lo) + k.cast("double") * F.lit(hi - lo) / F.lit(float(points - 1))


def density_setup(df: DataFrame, value: str) -> dict | None:
    """n, range and bandwidth of the non-null values; None with fewer than two."""
    q = exact_quantiles(df, value, (0.25, 0.75)).collect()[0]
    if q["n"] < 2:
        return None
    s = df.agg(
        F.stddev_samp(value).alias("sd"),
        F.min(value).alias("lo"),
        F.max(value).alias("hi"),
    ).collect()[0]
    sd = s["sd"] or 0.0
    iqr = q["p75"] - q["p25"]
    spread = min(sd, iqr / 1.34)
    if spread == 0:
        spread = sd or abs(s["lo"]) or 1.0
    n = q["n"]
    h = 0.9 * spread * n ** (-0.2)
    return {"n": n, "lo": s["lo"], "hi": s["hi"], "h": h}


# Beyond this many bandwidths exp(-u^2 / 2) underflows to exactly 0.0 in
# double (at about 38.6), so skipping those grid points leaves every sum
# bit-for-bit unchanged.
_SUPPORT = 40.0


def _grid_contributions(weighted: DataFrame, at: str, weight: str, setup: dict, points: int) -> DataFrame:
    """Sum of weight * Gaussian kernel at every grid point, one row per k.

    Each value emits only the grid points within ``_SUPPORT`` bandwidths of
    it; with a small bandwidth (large n) that is a narrow window of the grid.
    """
    lo, hi, h, n = setup["lo"], setup["hi"], setup["h"], setup["n"]
    step = (hi - lo) / (points - 1) if hi > lo else 1.0
    v = F.col(at)
    every = F.sequence(F.lit(0), F.lit(points - 1))
    first = F.greatest(F.lit(0), F.floor((v - F.lit(_SUPPORT * h) - F.lit(lo)) / F.lit(step)).cast("int") - 1)
    last = F.least(F.lit(points - 1), F.ceil((v + F.lit(_SUPPORT * h) - F.lit(lo)) / F.lit(step)).cast("int") + 1)
    # Equal values: every grid point lies on them.
    near = F.sequence(first, F.greatest(first, last)) if hi > lo else every
    k = F.explode(near).alias("k")
    rows = weighted.select(F.col(at).alias("_v"), F.col(weight).alias("_w"), k)
    gx = grid_point(F.col("k"), lo, hi, points)
    u = (gx - F.col("_v")) / F.lit(h)
    term = F.col("_w") * F.exp(F.lit(-0.5) * u * u)
    dens = rows.groupBy("k").agg(F.sum(term).alias("_s"))
    # Grid points far from every value get no terms: their density is 0.
    grid = weighted.sparkSession.range(points).select(F.col("id").cast("int").alias("k"))
    out = grid.join(dens, "k", "left")
    return out.select(
        "k",
        grid_point(F.col("k"), lo, hi, points).alias("x"),
        (F.coalesce(F.col("_s"), F.lit(0.0)) / F.lit(n * h * _ROOT_2PI)).alias("density"),
    )


def kernel_density(spark: SparkSession, df: DataFrame, value: str, points: int = 512) -> DataFrame:
    """Exact density ``(k, x, density)`` at ``points`` even steps from the
    smallest to the largest value; no rows with fewer than two values."""
    setup = density_setup(df, value)
    if setup is None:
        return spark.createDataFrame([], _SCHEMA)
    weighted = df.where(F.col(value).isNotNull()).groupBy(value).agg(F.count(F.lit(1)).cast("double").alias("_w"))
    return _grid_contributions(weighted, value, "_w", setup, points)


def binned_kernel_density(
    spark: SparkSession,
    df: DataFrame,
    value: str,
    points: int = 512,
    bins_per_bandwidth: int = 32,
) -> DataFrame:
    """Approximate density on the same grid from linearly binned values.

    Each value splits its weight between the two nearest bins of a grid with
    spacing ``h / bins_per_bandwidth``; the kernel sum then runs over bins.
    """
    setup = density_setup(df, value)
    if setup is None:
        return spark.createDataFrame([], _SCHEMA)
    lo, hi, h = setup["lo"], setup["hi"], setup["h"]
    width = h / bins_per_bandwidth
    nbins = max(1, int(math.ceil((hi - lo) / width)))
    width = (hi - lo) / nbins if hi > lo else 1.0
    pos = (F.col(value) - F.lit(lo)) / F.lit(width)
    left = F.least(F.floor(pos), F.lit(nbins - 1))
    frac = pos - left
    parts = df.where(F.col(value).isNotNull()).select(
        F.explode(
            F.array(
                F.struct(left.alias("b"), (F.lit(1.0) - frac).alias("w")),
                F.struct((left + 1).alias("b"), frac.alias("w")),
            )
        ).alias("p")
    )
    bins = parts.groupBy(F.col("p.b").alias("b")).agg(F.sum("p.w").alias("_w"))
    bins = bins.where(F.col("_w") != 0).select((F.lit(lo) + F.col("b").cast("double") * F.lit(width)).alias("_at"), "_w")
    return _grid_contributions(bins, "_at", "_w", setup, points)
