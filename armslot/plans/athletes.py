"""Per-athlete jobs: identities, overviews and speed profiles."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from armslot.operators.quantiles import exact_quantiles
from armslot.operators.ranking import join_on_keys
from armslot.operators.versions import latest_versions
from armslot.plans.build import curated_path, write_table
from armslot.plans.grains import SESSION_MEANS_SQL, materialized, pitch_grain, session_means
from armslot.presets import FASTBALLS
from armslot.sources.tables import read_table


def athlete_identity_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each external athlete id with its account ids, names and session
    count, exposing duplicate registrations (a person registers a handful of
    accounts at most, so the per-athlete lists stay small)."""
    athletes = read_table(spark, data_dir, "athletes").where(F.col("athlete_id").isNotNull())
    per_user = read_table(spark, data_dir, "sessions").groupBy("user_id").agg(F.count(F.lit(1)).alias("_s"))
    joined = athletes.join(per_user, "user_id", "left")
    return joined.groupBy("athlete_id").agg(
        F.array_sort(F.collect_list("user_id")).alias("user_ids"),
        F.array_sort(F.collect_set("name")).alias("names"),
        F.coalesce(F.sum("_s"), F.lit(0)).cast("long").alias("n_sessions"),
    )


# Items a quantile sketch keeps per level: ranks are within half a percent.
SKETCH_ITEMS = 1000
# First and last month of each period: six years, and all of them together.
YEARS = tuple((dt.date(y, 1, 1), dt.date(y, 12, 1)) for y in range(2019, 2025)) + ((dt.date(2019, 1, 1), dt.date(2024, 12, 1)),)


def speed_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """One summary per athlete and month (UTC) of capture: the number and the top of
    valid fastball speeds, and a sketch of their distribution of limited size.

    Sketches are built per session and then merged, so a session with very many
    pitches joins as a few rows."""
    speed = F.col("pitch_speed_mph")
    day = F.date_from_unix_date(F.floor(F.unix_seconds("captured_at") / 86400).cast("int"))
    pitches = latest_versions(read_table(spark, data_dir, "pitch_metrics"))
    valid = pitches.where(F.col("captured_at").isNotNull() & F.col("pitch_type").isin(*FASTBALLS) & (speed > 0) & (speed <= 110))
    by_session = valid.groupBy("session_id", F.trunc(day, "month").alias("month")).agg(
        F.count("*").alias("n"), F.max(speed).alias("max_speed"), F.kll_sketch_agg_double(speed, SKETCH_ITEMS).alias("sketch")
    )
    people = read_table(spark, data_dir, "athletes").where(F.col("athlete_id").isNotNull()).select("user_id", "athlete_id")
    sessions = read_table(spark, data_dir, "sessions").select("session_id", "user_id").join(people, "user_id")
    return _merged(by_session.join(sessions, "session_id"), "athlete_id", "month")


def _merged(summaries: DataFrame, *keys: str) -> DataFrame:
    return summaries.groupBy(*keys).agg(
        F.sum("n").alias("n"), F.max("max_speed").alias("max_speed"), F.kll_merge_agg_double("sketch", SKETCH_ITEMS).alias("sketch")
    )


def answer_periods(summaries: DataFrame, periods: Sequence[tuple[dt.date, dt.date]]) -> DataFrame:
    """Fastball speed percentiles per athlete and period, a run of whole months, from
    the summaries alone.  Counts and top speeds are exact."""
    asked = F.array(*[F.struct(F.lit(a).alias("first_month"), F.lit(b).alias("last_month")) for a, b in periods])
    inside = F.filter(asked, lambda p: F.col("month").between(p["first_month"], p["last_month"]))
    merged = _merged(summaries.select("*", F.inline(inside)), "first_month", "last_month", "athlete_id")
    quantiles = [F.kll_sketch_get_quantile_double("sketch", F.lit(p)).alias(name) for name, p in (("p10", 0.1), ("p50", 0.5), ("p90", 0.9))]
    return merged.select("first_month", "last_month", "athlete_id", "n", *quantiles, "max_speed")


def athlete_speed_sketches(
    spark: SparkSession, data_dir: str, periods: Sequence[tuple[dt.date, dt.date]] = YEARS
) -> DataFrame:
    """Store the monthly summaries and answer all periods from them."""
    path = curated_path(spark, data_dir, "speed_summaries")
    write_table(speed_summaries(spark, data_dir), path)
    return answer_periods(spark.read.parquet(path), periods)


def athlete_session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per athlete at session grain: rows, first and last date, the names
    seen and the best mean fastball speed."""
    sm = session_means(spark, data_dir)
    fast = F.col("pitch_type").isin(*FASTBALLS)
    return sm.groupBy("athlete_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.min("session_date").alias("first_date"),
        F.max("session_date").alias("last_date"),
        F.array_sort(F.collect_set("name")).alias("names"),
        F.max(F.when(fast, F.col("pitch_speed_mph"))).alias("best_fastball_speed"),
    )


def athlete_speed_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per athlete at pitch grain: 10th, 50th and 90th percentile and top
    fastball speed over valid speeds (above 0, at most 110)."""
    speed = F.col("pitch_speed_mph")
    rows = pitch_grain(spark, data_dir).where(
        F.col("athlete_id").isNotNull() & F.col("pitch_type").isin(*FASTBALLS) & (speed > 0) & (speed <= 110)
    ).select("athlete_id", "pitch_speed_mph")
    rows = materialized(rows)
    q = exact_quantiles(rows, "pitch_speed_mph", (0.10, 0.50, 0.90), ["athlete_id"])
    top = rows.groupBy("athlete_id").agg(F.max("pitch_speed_mph").alias("max_speed"))
    return join_on_keys(q, top, ["athlete_id"]).select("athlete_id", "n", "p10", "p50", "p90", "max_speed")


# The identity map stated in SQL (DuckDB dialect) over the input-table views.
ATHLETE_IDENTITY_MAP_SQL = """
WITH per_user AS (SELECT user_id, COUNT(*) AS s FROM sessions GROUP BY user_id)
SELECT a.athlete_id, list_sort(list(a.user_id)) AS user_ids,
       COALESCE(list_sort(list(DISTINCT a.name) FILTER (WHERE a.name IS NOT NULL)), []) AS names,
       CAST(COALESCE(SUM(p.s), 0) AS BIGINT) AS n_sessions
FROM athletes a LEFT JOIN per_user p ON p.user_id = a.user_id
WHERE a.athlete_id IS NOT NULL
GROUP BY a.athlete_id
"""


def athlete_monthly_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per athlete and calendar month: fastball session rows, their mean and
    best mean speed, to follow an athlete's velocity development over time.

    One grouped aggregate over the session grain (map-side combined); the
    month is the first day of the session date's month.
    """
    sm = session_means(spark, data_dir)
    fast = sm.where(F.col("pitch_type").isin(*FASTBALLS) & F.col("pitch_speed_mph").isNotNull())
    return fast.groupBy("athlete_id", F.trunc("session_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.avg("pitch_speed_mph").alias("mean_speed"),
        F.max("pitch_speed_mph").alias("best_speed"),
    )


def speed_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fastball speed by playing level at pitch grain: pitches, athletes, and
    the exact 10th, 50th and 90th percentiles of valid speeds (above 0, at
    most 110), to compare college, pro, high-school and youth cohorts."""
    speed = F.col("pitch_speed_mph")
    rows = pitch_grain(spark, data_dir).where(F.col("pitch_type").isin(*FASTBALLS) & (speed > 0) & (speed <= 110))
    rows = materialized(rows.select("playing_level", "athlete_id", "pitch_speed_mph"))
    q = exact_quantiles(rows, "pitch_speed_mph", (0.10, 0.50, 0.90), ["playing_level"])
    people = rows.groupBy(F.col("playing_level").alias("_level")).agg(F.count_distinct("athlete_id").alias("n_athletes"))
    joined = q.join(people, F.col("playing_level").eqNullSafe(F.col("_level")), "left")
    return joined.select("playing_level", F.col("n").alias("n_pitches"), "n_athletes", "p10", "p50", "p90")

# The per-athlete overview stated in SQL (DuckDB dialect).
ATHLETE_SESSION_SUMMARY_SQL = f"""
SELECT athlete_id, COUNT(*) AS n_rows, min(session_date) AS first_date, max(session_date) AS last_date,
       list_sort(list(DISTINCT name)) AS names,
       max(pitch_speed_mph) FILTER (WHERE pitch_type IN ('FF', 'SI')) AS best_fastball_speed
FROM ({SESSION_MEANS_SQL}) GROUP BY athlete_id
"""
