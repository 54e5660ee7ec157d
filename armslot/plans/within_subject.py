"""Within-athlete jobs at pitch grain: do two measures move together inside
an athlete, once each athlete's own level is removed?

The pitch set is fastballs thrown at 75 mph or more (no upper bound), and the
athlete (external athlete id) is the subject.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from armslot.operators import moments, regression, within_subject
from armslot.operators.cohort import speed_threshold_filter
from armslot.plans.grains import materialized, pitch_grain
from armslot.presets import FASTBALLS, MEASURES

X = "max_torso_rot_velo"
Y = "pitch_speed_mph"
SUBJECT = "athlete_id"
# The measures that may drive speed, taken together.
DRIVERS = (
    "stride_length",
    "arm_angle",
    "max_shoulder_ir_velo",
    "max_torso_rot_velo",
    "max_pelvis_rot_velo",
    "max_hip_shoulder_sep",
    "lead_knee_ext_velo_br",
    "cog_velo_max",
    "lead_grf_z_max",
)


def fast_pitches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fastball pitches at or above 75 mph."""
    return speed_threshold_filter(pitch_grain(spark, data_dir), 75.0, FASTBALLS)


def within_athlete_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated-measures r of torso rotation velocity and speed."""
    return within_subject.rmcorr(fast_pitches(spark, data_dir), SUBJECT, X, Y)


def within_athlete_by_pitch_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """As :func:`within_athlete_correlation`, separately for four-seam and
    sinker pitches; both rows always appear."""
    per = within_subject.rmcorr(fast_pitches(spark, data_dir), SUBJECT, X, Y, ["pitch_type"])
    types = spark.createDataFrame([(t,) for t in FASTBALLS], "pitch_type string")
    out = types.join(per, "pitch_type", "left")
    return out.select(
        "pitch_type",
        F.coalesce("n_pitches", F.lit(0).cast("long")).alias("n_pitches"),
        F.coalesce("n_athletes", F.lit(0).cast("long")).alias("n_athletes"),
        "r",
        F.coalesce("df", F.lit(-1).cast("long")).alias("df"),
    )


INFERENCE_SCHEMA = StructType(
    [
        StructField("n_pitches", LongType()),
        StructField("n_athletes", LongType()),
        StructField("r", DoubleType()),
        StructField("df", LongType()),
        StructField("p_value", DoubleType()),
        StructField("ci_low", DoubleType()),
        StructField("ci_high", DoubleType()),
    ]
)


def rmcorr_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated-measures r with its t-test p-value and Fisher-z 95% interval.

    The correlation is aggregated on the cluster; only its one result row
    reaches the Spark driver for the closed-form test statistics.
    """
    row = within_athlete_correlation(spark, data_dir).collect()[0]
    inf = within_subject.rmcorr_inference(row["r"], row["df"])
    return spark.createDataFrame(
        [(row["n_pitches"], row["n_athletes"], row["r"], row["df"], inf["p_value"], inf["ci_low"], inf["ci_high"])],
        INFERENCE_SCHEMA,
    )


def rmcorr_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated-measures r of every pair of the 34 measures."""
    return within_subject.rmcorr_matrix(materialized(fast_pitches(spark, data_dir)), SUBJECT, MEASURES)


def pitch_level_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plain Pearson r of torso rotation velocity and speed over the same
    pitches, ignoring the athlete."""
    return moments.pearson(fast_pitches(spark, data_dir), X, Y)


def correlation_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arm angle versus speed Pearson r per playing level over the same
    pitches (a null level is its own group)."""
    return moments.pearson(fast_pitches(spark, data_dir), "arm_angle", Y, ["playing_level"])


def speed_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which mechanics go with speed when taken together: a within-athlete
    regression of speed on :data:`DRIVERS` over the same pitches."""
    return regression.within_regression(fast_pitches(spark, data_dir), SUBJECT, Y, DRIVERS)
