"""Correlation and least-squares fits from mergeable moment aggregates.

Every statistic here is a global or grouped aggregate with map-side partial
aggregation; at most one small row of moments per group reaches the Spark
driver (for the 4x4 polynomial solve).
"""

from __future__ import annotations

from collections.abc import Sequence
from math import comb

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StructField, StructType

from armslot.functions.scalar import round_half_even


def _null():
    return F.lit(None).cast("double")


def pair_stats(df: DataFrame, x: str, y: str, group_by: Sequence[str] = ()) -> DataFrame:
    """Pearson r and the least-squares line of ``y`` on ``x`` over complete pairs.

    Columns: the group keys, ``n`` (rows with both values), ``r``,
    ``intercept``, ``slope`` and ``r2``.  The statistics are null when n < 2 or
    either variable is constant (no exception, unlike a bare ``corr`` under
    ANSI mode).  Uses Spark's single-pass, mergeable ``regr_*`` aggregates.
    """
    xc, yc = F.col(x), F.col(y)
    aggs = [
        F.regr_count(yc, xc).alias("n"),
        F.regr_sxx(yc, xc).alias("_sxx"),
        F.regr_syy(yc, xc).alias("_syy"),
        F.regr_sxy(yc, xc).alias("_sxy"),
        F.regr_avgx(yc, xc).alias("_mx"),
        F.regr_avgy(yc, xc).alias("_my"),
        # Rounding can leave a constant with a tiny sum of squares.
        (F.min(F.when(yc.isNotNull(), xc)) < F.max(F.when(yc.isNotNull(), xc))).alias("_x_varies"),
        (F.min(F.when(xc.isNotNull(), yc)) < F.max(F.when(xc.isNotNull(), yc))).alias("_y_varies"),
    ]
    g = df.groupBy(*group_by).agg(*aggs) if group_by else df.agg(*aggs)
    ok = (F.col("n") >= 2) & F.col("_x_varies") & F.col("_y_varies") & (F.col("_sxx") > 0) & (F.col("_syy") > 0)
    r = F.col("_sxy") / F.sqrt(F.col("_sxx") * F.col("_syy"))
    slope = F.col("_sxy") / F.col("_sxx")
    return g.select(
        *group_by,
        F.col("n").cast("long").alias("n"),
        F.when(ok, r).otherwise(_null()).alias("r"),
        F.when(ok, F.col("_my") - slope * F.col("_mx")).otherwise(_null()).alias("intercept"),
        F.when(ok, slope).otherwise(_null()).alias("slope"),
        F.when(ok, F.col("_sxy") * F.col("_sxy") / (F.col("_sxx") * F.col("_syy"))).otherwise(_null()).alias("r2"),
    )


def pearson(df: DataFrame, x: str, y: str, group_by: Sequence[str] = ()) -> DataFrame:
    """``n`` and Pearson ``r`` over complete pairs, per group."""
    return pair_stats(df, x, y, group_by).select(*group_by, "n", "r")


# ----------------------------------------------------------------------------
# Polynomial least squares (degrees 1..3) on standardised powers of x.


def polynomial_moments(df: DataFrame, x: str, y: str, max_degree: int = 3) -> dict:
    """The moments of one set of rows; see :func:`grouped_polynomial_moments`."""
    rows = df.select(F.lit(0).alias("_group"), F.col(x).alias("_x"), F.col(y).alias("_y"))
    return grouped_polynomial_moments(rows, "_group", "_x", "_y", max_degree).get(0, {"n": 0})


def grouped_polynomial_moments(df: DataFrame, group: str, x: str, y: str, max_degree: int = 3) -> dict[int, dict]:
    """Per group with complete pairs, the moments that serve every degree, from two
    scans of ``df`` for all groups together.

    Pass one: count, mean and sample sd of x, range of x, mean of y.  Pass two:
    sums of z^k (k <= 2d) and z^k * (y - mean y) (k <= d) with z the
    standardised x, the total sum of squares, and the smallest and largest x
    strictly inside the range (to count distinct x values up to d + 1).
    One row per group reaches the Spark driver, so groups must be few.
    """
    pairs = df.where(F.col(x).isNotNull() & F.col(y).isNotNull()).select(F.col(group).alias("g"), F.col(x).alias("x"), F.col(y).alias("y"))
    first = pairs.groupBy("g").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("x").alias("mx"),
        F.stddev_samp("x").alias("sx"),
        F.min("x").alias("xmin"),
        F.max("x").alias("xmax"),
        F.avg("y").alias("my"),
        F.min("y").alias("ymin"),
        F.max("y").alias("ymax"),
    )
    found = {row["g"]: row.asDict() for row in first.collect()}
    if not found:
        return {}
    for m in found.values():
        m["sx_used"] = m["sx"] or 1.0
    centres = [(g, m["mx"], m["sx_used"], m["my"], m["xmin"], m["xmax"]) for g, m in found.items()]
    small = df.sparkSession.createDataFrame(centres, "g long, mx double, sx double, my double, xmin double, xmax double")
    z = (F.col("x") - F.col("mx")) / F.col("sx")
    yc = F.col("y") - F.col("my")
    inner = (F.col("x") > F.col("xmin")) & (F.col("x") < F.col("xmax"))
    aggs = [F.sum(F.pow(z, F.lit(float(k)))).alias(f"s{k}") for k in range(2 * max_degree + 1)]
    aggs += [F.sum(F.pow(z, F.lit(float(k))) * yc).alias(f"t{k}") for k in range(max_degree + 1)]
    aggs += [
        F.sum(yc * yc).alias("sst"),
        F.min(F.when(inner, F.col("x"))).alias("inner_min"),
        F.max(F.when(inner, F.col("x"))).alias("inner_max"),
    ]
    for row in pairs.join(F.broadcast(small), "g").groupBy("g").agg(*aggs).collect():
        m = found[row["g"]]
        m.update(row.asDict())
        if m["ymin"] == m["ymax"]:
            m["sst"] = 0.0
        if m["xmin"] == m["xmax"]:
            m["distinct_x"] = 1
        elif m["inner_min"] is None:
            m["distinct_x"] = 2
        else:
            m["distinct_x"] = 3 if m["inner_min"] == m["inner_max"] else 4
    return found


def solve_polynomial(moments: dict, degree: int) -> tuple[list[float] | None, float | None]:
    """Raw-power coefficients (c0..cd) and R squared for one degree.

    Both ``None`` when there are at most ``degree`` distinct x values; R
    squared alone is ``None`` when y is constant (the fit is then that
    constant).
    """
    n = moments.get("n", 0)
    if n == 0 or moments["distinct_x"] <= degree:
        return None, None
    size = degree + 1
    gram = np.array([[moments[f"s{i + j}"] for j in range(size)] for i in range(size)], dtype=float)
    rhs = np.array([moments[f"t{i}"] for i in range(size)], dtype=float)
    try:
        b = np.linalg.solve(gram, rhs)
    except np.linalg.LinAlgError:
        return None, None
    sst = moments["sst"]
    r2 = min(max(float(b @ rhs) / sst, 0.0), 1.0) if sst else None
    mu, sigma = moments["mx"], moments["sx_used"]
    coef = []
    for j in range(size):
        coef.append(sum(b[k] * comb(k, j) * (-mu) ** (k - j) / sigma**k for k in range(j, size)))
    coef[0] += moments["my"]
    return [float(c) for c in coef], r2


FIT_SCHEMA = StructType(
    [
        StructField("degree", IntegerType()),
        StructField("n", LongType()),
        StructField("r", DoubleType()),
        StructField("c0", DoubleType()),
        StructField("c1", DoubleType()),
        StructField("c2", DoubleType()),
        StructField("c3", DoubleType()),
        StructField("r2", DoubleType()),
    ]
)


def fit_rows(m: dict, degrees: Sequence[int]) -> list[tuple]:
    """``FIT_SCHEMA`` rows, one per degree, from the moments of one group."""
    r = None
    if m["n"] >= 2 and m.get("sst") and m["distinct_x"] >= 2:
        sxx = m["s2"] * m["sx_used"] ** 2
        sxy = m["t1"] * m["sx_used"]
        if sxx > 0:
            r = sxy / np.sqrt(sxx * m["sst"])
            r = float(max(-1.0, min(1.0, r)))
    rows = []
    best = None
    for d in sorted(degrees):
        coef, r2 = solve_polynomial(m, d)
        if r2 is None:
            coef = None
        if r2 is not None:
            best = r2 if best is None else max(best, r2)
            r2 = best
        padded = (coef or []) + [None] * (4 - len(coef or []))
        rows.append((int(d), int(m["n"]), r, *padded[:4], r2))
    return rows


def polynomial_fits(spark: SparkSession, df: DataFrame, x: str, y: str, degrees: Sequence[int] = (1, 2, 3)) -> DataFrame:
    """One row per degree: n, Pearson r, coefficients c0..c3 on raw powers of
    x (unused ones null) and unadjusted R squared, which never decreases with
    the degree."""
    m = polynomial_moments(df, x, y, max(degrees) if degrees else 1)
    return spark.createDataFrame(fit_rows(m, degrees), FIT_SCHEMA)


def model_report(fits: DataFrame) -> DataFrame:
    """Fits rounded as the report prints them: R squared to 3 places; the
    line's intercept and slope to 3; for curves the intercept to 2 and the
    other coefficients to 5; ties to even."""
    lin = F.col("degree") == 1
    return fits.select(
        "degree",
        round_half_even("r2", 3).alias("r2"),
        F.when(lin, round_half_even("c0", 3)).otherwise(round_half_even("c0", 2)).alias("c0"),
        F.when(lin, round_half_even("c1", 3)).otherwise(round_half_even("c1", 5)).alias("c1"),
        round_half_even("c2", 5).alias("c2"),
        round_half_even("c3", 5).alias("c3"),
    )


def fitted_curves(spark: SparkSession, df: DataFrame, x: str, y: str, degrees: Sequence[int] = (1, 2, 3), points: int = 80) -> DataFrame:
    """Each fit evaluated at ``points`` even steps over the data's x range:
    ``(degree, k, x, y_hat)``; undefined fits give no rows."""
    m = polynomial_moments(df, x, y, max(degrees))
    schema = "degree int, k int, x double, y_hat double"
    parts = []
    for d in sorted(degrees):
        coef, _ = solve_polynomial(m, d)
        if coef is None:
            continue
        lo, hi = float(m["xmin"]), float(m["xmax"])
        xk = F.lit(lo) + F.col("id").cast("double") * F.lit(hi - lo) / F.lit(float(points - 1))
        yhat = F.lit(0.0)
        for c in reversed(coef):
            yhat = yhat * xk + F.lit(c)
        parts.append(spark.range(points).select(F.lit(d).alias("degree"), F.col("id").cast("int").alias("k"), xk.alias("x"), yhat.alias("y_hat")))
    if not parts:
        return spark.createDataFrame([], schema)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
