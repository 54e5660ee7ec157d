"""Jobs that follow athletes over time: trends, workload, shifts in mechanics,
and how far reprocessing alone moves the measures."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from armslot.functions.scalar import nan_to_null, parse_date
from armslot.operators.change_points import SEGMENTS, cut_series
from armslot.operators.enrich import clean_doubles
from armslot.operators.versions import latest_versions
from armslot.plans.grains import session_means
from armslot.presets import ENERGY_MEASURES, FASTBALLS, MEASURES, PITCH_MEASURES, SESSION_KEYS, SESSION_METRICS
from armslot.sources.tables import read_table

# Drift per pitch that counts as none, and the share of a sum of squares that is rounding.
NO_DRIFT = 1e-9
ROUNDING = 1e-13


def metric_trend_by_athlete(
    spark: SparkSession, data_dir: str, metrics: Sequence[str] = SESSION_METRICS
) -> DataFrame:
    """Monthly mean of each metric per athlete over fastball session rows.

    One row per athlete, month with a session row, and metric; ``n`` counts the
    rows that have the metric, and each counts once however many pitches it
    holds.  All metrics come from one grouped aggregate, unpivoted afterwards.
    """
    fast = session_means(spark, data_dir).where(F.col("pitch_type").isin(*FASTBALLS))
    parts = [F.struct(F.count(m).alias("n"), F.avg(m).alias("mean_value")).alias(m) for m in metrics]
    months = fast.groupBy("athlete_id", F.trunc("session_date", "month").alias("month")).agg(*parts)
    entries = [F.struct(F.lit(m).alias("metric"), F.col(m)["n"].alias("n"), F.col(m)["mean_value"].alias("mean_value")) for m in metrics]
    return months.select("athlete_id", "month", F.inline(F.array(*entries)))


def workload_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pitches per athlete and ISO week (UTC) of capture, with their mean elbow
    varus moment.

    Pitches without a capture time share a null week; those without an athlete
    are left out.  Pitches are summed per session and week before the session
    lookup, so a session with very many pitches joins as a few rows.
    """
    day = F.date_from_unix_date(F.floor(F.unix_seconds("captured_at") / 86400).cast("int"))
    moment = nan_to_null("elbow_varus_moment")
    pitches = latest_versions(read_table(spark, data_dir, "pitch_metrics"))
    weeks = pitches.groupBy("session_id", F.trunc(day, "week").alias("week_start")).agg(
        F.count(F.lit(1)).alias("pitches"), F.count(moment).alias("moments"), F.sum(moment).alias("total")
    )
    people = read_table(spark, data_dir, "athletes").where(F.col("athlete_id").isNotNull()).select("user_id", "athlete_id")
    sessions = read_table(spark, data_dir, "sessions").select("session_id", "user_id").join(people, "user_id")
    return weeks.join(sessions, "session_id").groupBy("athlete_id", "week_start").agg(
        F.sum("pitches").alias("n_pitches"),
        F.sum("moments").alias("n_moments"),
        F.try_divide(F.sum("total"), F.sum("moments")).alias("mean_elbow_varus_moment"),
    )


def mechanics_shift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each fastball session row lies from the athlete's earlier ones, in
    their standard deviations, for every measure.

    Earlier rows are those of the same athlete, hand and pitch type with an
    earlier date; rows of one date are not each other's history.  ``shift`` is
    null without two earlier values or where these are all equal.
    """
    rows = session_means(spark, data_dir).where(F.col("pitch_type").isin(*FASTBALLS))
    earlier = (
        Window.partitionBy("athlete_id", "p_throws", "pitch_type")
        .orderBy(F.unix_date("session_date"))
        .rangeBetween(Window.unboundedPreceding, -1)
    )

    def compared(measure: str):
        value = F.col(measure)
        return F.struct(
            F.lit(measure).alias("measure"),
            value.alias("value"),
            F.count(value).over(earlier).alias("n_earlier"),
            F.avg(value).over(earlier).alias("earlier_mean"),
            F.stddev_samp(value).over(earlier).alias("earlier_sd"),
        )

    long = rows.select(*SESSION_KEYS, F.array(*[compared(m) for m in MEASURES]).alias("measures"))
    long = long.select(*SESSION_KEYS, F.inline("measures"))
    shift = F.when(F.col("earlier_sd") > 0, (F.col("value") - F.col("earlier_mean")) / F.col("earlier_sd"))
    return long.withColumn("shift", shift)


def reprocessing_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change of each measure between successive versions of a pitch, per pair of
    model versions, to judge whether old and new values are comparable.

    ``n_lost`` and ``n_gained`` count pairs in which only the older or only the
    newer version has a value.  Repeated deliveries count once.  Versions meet
    their successor in one window per pitch, and the differences are combined
    before the shuffle by model version.
    """
    rows = clean_doubles(read_table(spark, data_dir, "pitch_metrics"))
    rows = rows.select("pitch_id", "processed_at", F.struct("model_version", *PITCH_MEASURES).alias("old"))
    in_order = Window.partitionBy("pitch_id").orderBy("processed_at")
    copy = (F.row_number().over(in_order) > 1) & F.lag("processed_at").over(in_order).eqNullSafe(F.col("processed_at"))
    versions = rows.withColumn("copy", copy).where(~F.col("copy"))
    pairs = versions.withColumn("new", F.lead("old").over(in_order)).where(F.col("new").isNotNull())

    def changes(measure: str):
        old, new = F.col("old")[measure], F.col("new")[measure]
        return F.struct(
            F.lit(measure).alias("measure"),
            F.count(F.lit(1)).alias("n_pairs"),
            F.count(new - old).alias("n_compared"),
            F.count_if(old.isNotNull() & new.isNull()).alias("n_lost"),
            F.count_if(old.isNull() & new.isNotNull()).alias("n_gained"),
            F.avg(new - old).alias("mean_change"),
            F.stddev_samp(new - old).alias("sd_change"),
        )

    by_model = pairs.groupBy(
        F.col("old.model_version").alias("from_version"), F.col("new.model_version").alias("to_version")
    ).agg(F.array(*[changes(m) for m in PITCH_MEASURES]).alias("measures"))
    return by_model.select("from_version", "to_version", F.inline("measures"))


def load_before_session(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pitches and mean elbow varus moment of the athlete in the 7 and 28 days (UTC)
    before each dated session, and the ratio of the weekly rates.

    Pitches of all the athlete's sessions and accounts count, once each.  They are
    summed by day first, so an athlete's window covers calendar days, not pitches.
    """
    day = F.floor(F.unix_seconds("captured_at") / 86400).cast("int")
    moment = nan_to_null("elbow_varus_moment")
    pitches = latest_versions(read_table(spark, data_dir, "pitch_metrics")).where(F.col("captured_at").isNotNull())
    thrown = pitches.groupBy("session_id", day.alias("day")).agg(
        F.count("*").alias("n"), F.count(moment).alias("moments"), F.coalesce(F.sum(moment), F.lit(0.0)).alias("total")
    )
    people = read_table(spark, data_dir, "athletes").where(F.col("athlete_id").isNotNull()).select("user_id", "athlete_id")
    sessions = read_table(spark, data_dir, "sessions").join(people, "user_id")
    sessions = sessions.select("session_id", "athlete_id", parse_date("session_date").alias("session_date"))
    dated = sessions.where(F.col("session_date").isNotNull())
    # Each session date is a day too, even one without pitches.
    asked = dated.select("athlete_id", F.unix_date("session_date").alias("day"), F.lit(0).alias("n"), F.lit(0).alias("moments"), F.lit(0.0).alias("total"))
    days = thrown.join(sessions, "session_id").select(*asked.columns).union(asked)
    days = days.groupBy("athlete_id", "day").agg(*[F.sum(c).alias(c) for c in ("n", "moments", "total")])

    def before(name: str, length: int):
        window = Window.partitionBy("athlete_id").orderBy("day").rangeBetween(-length, -1)
        return F.coalesce(F.sum(name).over(window), F.lit(0))

    sums = days.select("athlete_id", F.date_from_unix_date("day").alias("session_date"), *[
        before(name, length).alias(f"{name}_{length}") for length in (7, 28) for name in ("n", "moments", "total")
    ])
    return dated.join(sums, ["athlete_id", "session_date"]).select(
        "session_id",
        "athlete_id",
        "session_date",
        "n_7",
        "n_28",
        F.try_divide("total_7", "moments_7").alias("mean_moment_7"),
        F.try_divide("total_28", "moments_28").alias("mean_moment_28"),
        F.try_divide(4 * F.col("n_7"), F.col("n_28")).alias("load_ratio"),
    )


def mechanics_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """When an athlete's fastball speed, mechanics or load moved to a lasting new
    level: the segments of every series by athlete, hand, pitch type and measure.

    A series has one value per date, the mean of that date's session rows.
    """
    series = ["athlete_id", "p_throws", "pitch_type"]
    rows = session_means(spark, data_dir).where(F.col("pitch_type").isin(*FASTBALLS))
    dates = rows.groupBy(*series, "session_date").agg(*[F.avg(m).alias(m) for m in MEASURES])
    entries = [F.struct(F.lit(m).alias("measure"), F.col(m).alias("value")) for m in MEASURES]
    long = dates.select(*series, F.unix_date("session_date").alias("day"), F.inline(F.array(*entries))).where(F.col("value").isNotNull())
    # At most one value per calendar day: a series stays small in any corpus.
    listed = long.groupBy(*series, "measure").agg(F.array_sort(F.collect_list(F.struct("day", "value"))).alias("points"))
    found = listed.mapInPandas(cut_series, SEGMENTS)
    before = Window.partitionBy(*series, "measure").orderBy("segment")
    return found.withColumn("change", F.col("mean_value") - F.lag("mean_value").over(before))


def session_fatigue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drift of every measure per pitch thrown, within each outing.

    An outing is a session's pitches of one UTC day, numbered in order of capture;
    those without a capture time are left out.  ``slope`` is the least-squares slope
    of the measure on the pitch number, both centred on their means within a pitch
    type, so that a change in the mix of types is no drift.  It is null where no type
    has two pitches; ``std_error`` also without a degree of freedom.
    """
    pitches = clean_doubles(latest_versions(read_table(spark, data_dir, "pitch_metrics")).where(F.col("captured_at").isNotNull()))
    energy = clean_doubles(latest_versions(read_table(spark, data_dir, "pitch_energy")).select("pitch_id", *ENERGY_MEASURES))
    day = F.date_from_unix_date(F.floor(F.unix_seconds("captured_at") / 86400).cast("int"))
    outing = ["session_id", "outing_date"]
    thrown = Window.partitionBy(*outing).orderBy("captured_at", "pitch_id")
    numbered = (
        pitches.select("pitch_id", "session_id", day.alias("outing_date"), "captured_at", "pitch_type", *PITCH_MEASURES)
        .join(energy, "pitch_id", "left")
        .withColumn("number", F.row_number().over(thrown).cast("double"))
    )

    # Sums of squares and products within a type add up over an outing's types.
    typed = lambda m: F.when(F.col("pitch_type").isNotNull(), F.col(m))
    sums = [
        F.struct(
            F.lit(m).alias("measure"),
            F.count(typed(m)).alias("n"),
            F.regr_sxx(typed(m), "number").alias("xx"),
            F.regr_sxy(typed(m), "number").alias("xy"),
            F.regr_syy(typed(m), "number").alias("yy"),
        )
        for m in MEASURES
    ]
    by_type = numbered.groupBy(*outing, "pitch_type").agg(F.array(*sums).alias("sums")).select(*outing, F.inline("sums"))
    found = by_type.groupBy(*outing, "measure").agg(
        F.sum("n").alias("n"), F.count_if(F.col("n") > 0).alias("n_types"), *[F.coalesce(F.sum(c), F.lit(0.0)).alias(c) for c in ("xx", "xy", "yy")]
    )
    slope, df = F.col("xy") / F.col("xx"), F.col("n") - F.col("n_types") - 1
    rest = F.col("yy") - slope * F.col("xy")
    # What is left of a perfect fit is rounding.
    rest = F.when(rest > ROUNDING * F.col("yy"), rest).otherwise(0.0)
    flat = lambda x: F.when(F.abs(x) < NO_DRIFT, 0.0).otherwise(x)
    return found.select(
        *outing,
        "measure",
        "n",
        "n_types",
        F.when(F.col("xx") > 0, flat(slope)).alias("slope"),
        F.when((F.col("xx") > 0) & (df >= 1), flat(F.sqrt(rest / df / F.col("xx")))).alias("std_error"),
    )
