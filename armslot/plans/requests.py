"""Users' own questions, answered together from the stored session grain.

Each request chooses its metrics, cohort and options.  One scan of the stored table
deals its rows out to all requests they belong to; everything else works on that
narrow copy, grouped by request.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from armslot.functions.scalar import ratio_round, round_half_even
from armslot.operators import density, moments
from armslot.operators.quantiles import exact_quantiles, prob_name
from armslot.plans.grains import materialized
from armslot.plans.publish import stored_session_means
from armslot.presets import DEFAULT_BUCKETS, FASTBALLS, REPORT_PROBS, SPEED_LABELS


@dataclass(frozen=True)
class Cohort:
    """Session rows in the chosen speed buckets and of the chosen pitch types
    (``None``: all types).  No bucket chosen means no rows."""

    velo_buckets: Sequence[str] = DEFAULT_BUCKETS
    pitch_types: Sequence[str] | None = FASTBALLS

    def holds(self) -> Column:
        chosen = F.col("velo_bucket").isin(*self.velo_buckets) if self.velo_buckets else F.lit(False)
        return chosen if self.pitch_types is None else chosen & F.col("pitch_type").isin(*self.pitch_types)


@dataclass(frozen=True)
class Comparison:
    """Fit ``y`` on ``x`` by a polynomial inside an inclusive box (x from, x to,
    y from, y to), and rank ``value`` among the cohort's x."""

    x: str
    y: str
    cohort: Cohort = Cohort()
    box: tuple[float, float, float, float] | None = None
    degree: int = 1
    value: float | None = None


@dataclass(frozen=True)
class Distribution:
    """Describe one metric of a cohort, and rank ``value`` in it."""

    metric: str
    cohort: Cohort = Cohort()
    value: float | None = None


COMPARISONS = (
    Comparison("max_torso_rot_velo", "elbow_varus_moment", Cohort(("85-90", "90-94")), value=1100.0),
    Comparison("session_weight", "pitch_speed_mph", Cohort(SPEED_LABELS, None), degree=2, value=200.0),
    Comparison("lead_grf_z_max", "max_shoulder_er", box=(1800.0, 2400.0, 160.0, 190.0), degree=3, value=2000.0),
    Comparison("cog_velo_max", "pitch_speed_mph", Cohort((), None)),
)
DISTRIBUTIONS = (
    Distribution("elbow_varus_moment", Cohort(("85-90", "90-94")), 110.0),
    Distribution("session_weight", Cohort(SPEED_LABELS, None), 200.0),
    Distribution("max_torso_rot_velo", Cohort(DEFAULT_BUCKETS, None)),
    Distribution("arm_angle", Cohort(()), 50.0),
)


def _dealt(stored: DataFrame, cohorts: Sequence[Cohort], values: Sequence[dict[str, Column]]) -> DataFrame:
    """``request`` (from 1) and its values for every row of each request's cohort,
    from one scan of the stored table."""
    entries = [
        F.when(cohort.holds(), F.struct(F.lit(i).cast("long").alias("request"), *[c.alias(name) for name, c in columns.items()]))
        for i, (cohort, columns) in enumerate(zip(cohorts, values), 1)
    ]
    return materialized(stored.select(F.inline(F.array_compact(F.array(*entries)))))


def _shares_below(rows: DataFrame, column: str, values: Sequence[float | None]) -> dict[int, int]:
    """Per request, the whole percent of present values strictly below its value."""
    asked = [(i, float(v)) for i, v in enumerate(values, 1) if v is not None]
    if not asked:
        return {}
    present = rows.where(F.col(column).isNotNull()).join(F.broadcast(rows.sparkSession.createDataFrame(asked, "request long, asked double")), "request")
    share = ratio_round(F.count_if(F.col(column) < F.col("asked")) * 100, F.count("*"), 0).cast("int")
    return {r["request"]: r["share"] for r in present.groupBy("request").agg(share.alias("share")).collect()}


def answer_comparisons(stored: DataFrame, requests: Sequence[Comparison]) -> DataFrame:
    """One row per request with its fit, in the order of the requests.

    ``n`` to ``r2`` cover rows inside the box with both values; ``value_pct`` is the
    share of the cohort's x below the value, whatever the box."""
    columns = []
    for q in requests:
        x, y = F.col(q.x).cast("double"), F.col(q.y).cast("double")
        inside = F.lit(True) if q.box is None else x.between(*q.box[:2]) & y.between(*q.box[2:])
        columns.append({"x": x, "y": y, "inside": F.coalesce(inside, F.lit(False))})
    schema = "request int, x string, y string, degree int, n long, r double, c0 double, c1 double, c2 double, c3 double, r2 double, value_pct int"
    if not requests:
        return stored.sparkSession.createDataFrame([], schema)
    rows = _dealt(stored, [q.cohort for q in requests], columns)
    found = moments.grouped_polynomial_moments(rows.where("inside"), "request", "x", "y", max(q.degree for q in requests))
    below = _shares_below(rows, "x", [q.value for q in requests])
    out = []
    for i, q in enumerate(requests, 1):
        # Lower degrees are fitted too, as R squared never falls with the degree.
        fit = moments.fit_rows(found.get(i, {"n": 0}), range(1, q.degree + 1))[-1]
        out.append((i, q.x, q.y, *fit, below.get(i)))
    return stored.sparkSession.createDataFrame(out, schema)


def answer_distributions(stored: DataFrame, requests: Sequence[Distribution], points: int = 512) -> DataFrame:
    """One row per request: counts, quantiles to one place, the share below the
    value, and the density curve as two lists (empty with fewer than two values)."""
    spark = stored.sparkSession
    rows = _dealt(stored, [q.cohort for q in requests], [{"value": F.col(q.metric).cast("double")} for q in requests])
    below = _shares_below(rows, "value", [q.value for q in requests])
    asked = [(i, q.metric, below.get(i)) for i, q in enumerate(requests, 1)]
    curves = None
    for i in range(1, len(requests) + 1):
        # The bandwidth and the grid differ by request.
        curve = density.kernel_density(spark, rows.where(F.col("request") == i), "value", points)
        curve = curve.agg(F.array_sort(F.collect_list(F.struct("k", "x", "density"))).alias("curve")).withColumn("request", F.lit(i).cast("long"))
        curves = curve if curves is None else curves.unionByName(curve)
    names = [prob_name(p) for p in REPORT_PROBS]
    out = spark.createDataFrame(asked, "request long, metric string, below_pct int")
    out = out.join(exact_quantiles(rows, "value", REPORT_PROBS, ["request"]), "request", "left").join(curves, "request", "left")
    return out.select(
        F.col("request").cast("int").alias("request"),
        "metric",
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n", "n_missing")],
        *[round_half_even(name, 1).alias(name) for name in names],
        "below_pct",
        F.col("curve.x").alias("curve_x"),
        F.col("curve.density").alias("curve_density"),
    )


def comparison_requests(spark: SparkSession, data_dir: str, requests: Sequence[Comparison] = COMPARISONS) -> DataFrame:
    """Answer comparisons from the published session grain."""
    return answer_comparisons(stored_session_means(spark, data_dir), requests)


def distribution_requests(spark: SparkSession, data_dir: str, requests: Sequence[Distribution] = DISTRIBUTIONS) -> DataFrame:
    """Answer questions on distributions from the published session grain."""
    return answer_distributions(stored_session_means(spark, data_dir), requests)
