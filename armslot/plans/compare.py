"""Metric comparison jobs: how two session-grain metrics relate.

Default question: among fastball sessions averaging over 75 mph, how does arm
angle relate to pitch speed?  The comparison reports Pearson r and polynomial
fits, can be zoomed to a range box, evaluates the fitted curves for drawing,
and finds and profiles the cohort row nearest a probe point.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, StringType, StructField, StructType

from armslot.functions.scalar import ordinal_label, round_half_even
from armslot.operators import moments, resampling, within_subject
from armslot.operators.cohort import bucket_filter, fastball_filter, range_box_filter
from armslot.operators.ranking import percentile_at_or_below
from armslot.plans.grains import cohort, session_means
from armslot.presets import SESSION_KEYS, SESSION_METRICS

DEFAULT_X = "arm_angle"
DEFAULT_Y = "pitch_speed_mph"
# The range box of the zoomed comparison: arm angle 40..60, speed 85..95.
ZOOM_BOX = (40.0, 60.0, 85.0, 95.0)


def default_metric_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """n, Pearson r and least-squares line of speed on arm angle in the
    default cohort (one row, unrounded)."""
    return moments.pair_stats(cohort(spark, data_dir), DEFAULT_X, DEFAULT_Y)


def zoomed_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """The default comparison restricted to the zoom range box."""
    zoomed = range_box_filter(cohort(spark, data_dir), DEFAULT_X, DEFAULT_Y, ZOOM_BOX)
    return moments.pair_stats(zoomed, DEFAULT_X, DEFAULT_Y)


def compare_metrics_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linear, quadratic and cubic fits of speed on shoulder internal
    rotation velocity over the default cohort, with R squared and r."""
    c = cohort(spark, data_dir, materialize=True, columns=["max_shoulder_ir_velo", DEFAULT_Y])
    return moments.polynomial_fits(spark, c, "max_shoulder_ir_velo", DEFAULT_Y)


def model_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three fits of :func:`compare_metrics_summary`, rounded as the
    report shows them."""
    return moments.model_report(compare_metrics_summary(spark, data_dir))


def zoomed_model_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rounded report of the three fits of speed on arm angle inside the
    zoom range box."""
    zoomed = range_box_filter(cohort(spark, data_dir, materialize=True, columns=[DEFAULT_X, DEFAULT_Y]), DEFAULT_X, DEFAULT_Y, ZOOM_BOX)
    return moments.model_report(moments.polynomial_fits(spark, zoomed, DEFAULT_X, DEFAULT_Y))


def fitted_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linear, quadratic and cubic fits of speed on arm angle evaluated at
    80 even steps across the cohort's arm-angle range, for drawing."""
    c = cohort(spark, data_dir, materialize=True, columns=[DEFAULT_X, DEFAULT_Y])
    return moments.fitted_curves(spark, c, DEFAULT_X, DEFAULT_Y)


# ----------------------------------------------------------------------------
# Grouped comparisons and the correlation matrix.


def correlation_by_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arm angle versus speed r and line within each speed bucket of the
    fastball session rows (no bucket filter)."""
    rows = fastball_filter(session_means(spark, data_dir)).where(F.col("velo_bucket").isNotNull())
    return moments.pair_stats(rows, DEFAULT_X, DEFAULT_Y, ["velo_bucket"])


def fits_by_pitch_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """With the fastball filter off, arm angle versus speed r and line per
    pitch type over the default speed buckets."""
    rows = bucket_filter(session_means(spark, data_dir))
    return moments.pair_stats(rows, DEFAULT_X, DEFAULT_Y, ["pitch_type"])


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson r of every pair of session metrics over the cohort, pairwise
    complete, in one scan."""
    return within_subject.correlation_matrix(cohort(spark, data_dir, materialize=True), SESSION_METRICS)


def correlation_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How surely each session metric goes with speed: r over the cohort, with an
    interval that respects that one athlete's sessions resemble each other."""
    others = [m for m in SESSION_METRICS if m != DEFAULT_Y]
    return resampling.correlation_intervals(cohort(spark, data_dir), "athlete_id", DEFAULT_Y, others)


# ----------------------------------------------------------------------------
# Hover lookups: the cohort row nearest a probe point on the chart.

# Probe points and per-axis scale (chart units to pixels) of the lookups.
PROBE = (45.0, 90.0)
PROFILE_PROBE = (45.0, 95.0)
SCALE = (4.0, 10.0)
RADIUS = 20.0
TIE_ORDER = ("athlete_id", "session_date", "p_throws", "pitch_type", "session_weight", "name")


def nearest(df: DataFrame, x: str, y: str, probe, scale=SCALE, radius: float = RADIUS, k: int = 1) -> DataFrame:
    """The ``k`` rows closest to ``probe`` in scaled distance, within
    ``radius``; ties broken by the session keys.  A distributed top-k."""
    dx = (F.col(x) - F.lit(probe[0])) * F.lit(scale[0])
    dy = (F.col(y) - F.lit(probe[1])) * F.lit(scale[1])
    dist = F.sqrt(dx * dx + dy * dy)
    rows = df.where(F.col(x).isNotNull() & F.col(y).isNotNull()).withColumn("dist", dist)
    rows = rows.where(F.col("dist") <= F.lit(radius))
    return rows.orderBy(F.col("dist").asc(), *[F.col(c).asc() for c in TIE_ORDER]).limit(k)


def nearest_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cohort row nearest (45, 90) on the arm angle versus speed chart."""
    hit = nearest(cohort(spark, data_dir), DEFAULT_X, DEFAULT_Y, PROBE)
    return hit.select(*SESSION_KEYS, F.col(DEFAULT_X).alias("x"), F.col(DEFAULT_Y).alias("y"), "dist")


PROFILE_SCHEMA = StructType(
    [
        StructField("name", StringType()),
        StructField("session_date", DateType()),
        StructField("x_value", DoubleType()),
        StructField("y_value", DoubleType()),
        StructField("x_rank", StringType()),
        StructField("y_rank", StringType()),
        StructField("speed", DoubleType()),
    ]
)


def row_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tooltip profile of the cohort row nearest (45, 95) on the arm angle
    versus elbow varus moment chart: values to one place and their
    at-or-below percentile ranks as ordinals, plus the row's speed."""
    x, y = DEFAULT_X, "elbow_varus_moment"
    c = cohort(spark, data_dir, materialize=True, columns=[*SESSION_KEYS, x, y, DEFAULT_Y])
    hit = nearest(c, x, y, PROFILE_PROBE).select("name", "session_date", x, y, DEFAULT_Y).collect()
    if not hit:
        return spark.createDataFrame([], PROFILE_SCHEMA)
    row = hit[0]
    ranks = c.agg(
        percentile_at_or_below(F.count_if(F.col(x) <= F.lit(row[x])), F.count(F.col(x))).alias("xr"),
        percentile_at_or_below(F.count_if(F.col(y) <= F.lit(row[y])), F.count(F.col(y))).alias("yr"),
    )
    return ranks.select(
        F.lit(row["name"]).alias("name"),
        F.lit(row["session_date"]).cast("date").alias("session_date"),
        round_half_even(F.lit(row[x]), 1).alias("x_value"),
        round_half_even(F.lit(row[y]), 1).alias("y_value"),
        ordinal_label("xr").alias("x_rank"),
        ordinal_label("yr").alias("y_rank"),
        F.lit(row[DEFAULT_Y]).cast("double").alias("speed"),
    )
