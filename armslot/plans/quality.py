"""Validation jobs run before the curated build, and their audit tables."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

from armslot.operators import quality
from armslot.operators.enrich import build_pitch_grain
from armslot.operators.versions import latest_versions
from armslot.plans.grains import PITCH_GRAIN_SQL, is_nan_sql, pitch_grain
from armslot.presets import MEASURES
from armslot.session import job_dir
from armslot.sources.tables import read_inputs, read_table


def _write(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    out = posixpath.join(job_dir(spark, name), "table")
    df.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def data_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per input table and rule, the rows breaking it; written as a table."""
    t = read_inputs(spark, data_dir)
    report = quality.data_quality_report(t["pitch_metrics"], t["pitch_energy"], t["sessions"], t["athletes"])
    return _write(spark, report, "data_quality_report")


def quarantine_bad_pitches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest-version pitches breaking validity rules, with their reasons;
    written as the quarantine table."""
    t = read_inputs(spark, data_dir)
    grain = build_pitch_grain(t["pitch_metrics"], t["pitch_energy"], t["sessions"], t["athletes"], keep_session_flag=True)
    return _write(spark, quality.quarantine_reasons(grain), "quarantine")


def orphan_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dangling references across the four tables."""
    t = read_inputs(spark, data_dir)
    latest = latest_versions(t["pitch_metrics"].select("pitch_id", "session_id", "processed_at"))
    return quality.orphan_rows(t["pitch_metrics"], t["pitch_energy"], t["sessions"], t["athletes"], latest)


def pitch_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pitches delivered more than once and whether their speed changed."""
    return quality.version_history(read_table(spark, data_dir, "pitch_metrics"))


def metric_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of missing values of each measure at pitch grain."""
    return quality.null_profile(pitch_grain(spark, data_dir), MEASURES)


# ----------------------------------------------------------------------------
# The same results stated in SQL (DuckDB dialect) over the input-table views.

DATA_QUALITY_REPORT_SQL = f"""
WITH pm_v AS (SELECT pitch_id, processed_at, COUNT(*) AS copies FROM pitch_metrics GROUP BY ALL),
pe_v AS (SELECT pitch_id, processed_at, COUNT(*) AS copies FROM pitch_energy GROUP BY ALL),
dates AS (
  SELECT COALESCE(try_strptime(substr(session_date, 1, 10), '%Y-%m-%d'),
                  try_strptime(substr(session_date, 1, 10), '%Y/%m/%d')) AS d, *
  FROM sessions)
SELECT 'pitch_metrics' AS table_name, 'repeated_row' AS rule, CAST(SUM(copies - 1) AS BIGINT) AS n FROM pm_v
UNION ALL SELECT 'pitch_metrics', 'superseded', COUNT(*) - COUNT(DISTINCT pitch_id) FROM pm_v
UNION ALL SELECT 'pitch_metrics', 'orphan_session', COUNT(*) FROM pitch_metrics WHERE session_id NOT IN (SELECT session_id FROM sessions)
UNION ALL SELECT 'pitch_metrics', 'null_speed', COUNT(*) FROM pitch_metrics WHERE pitch_speed_mph IS NULL OR {is_nan_sql('pitch_speed_mph')}
UNION ALL SELECT 'pitch_metrics', 'speed_out_of_range', COUNT(*) FROM pitch_metrics
  WHERE NOT {is_nan_sql('pitch_speed_mph')} AND (pitch_speed_mph <= 0 OR pitch_speed_mph > 110)
UNION ALL SELECT 'pitch_energy', 'repeated_row', CAST(SUM(copies - 1) AS BIGINT) FROM pe_v
UNION ALL SELECT 'pitch_energy', 'superseded', COUNT(*) - COUNT(DISTINCT pitch_id) FROM pe_v
UNION ALL SELECT 'pitch_energy', 'unknown_pitch', COUNT(*) FROM pitch_energy WHERE pitch_id NOT IN (SELECT pitch_id FROM pitch_metrics)
UNION ALL SELECT 'sessions', 'orphan_user', COUNT(*) FROM sessions WHERE user_id NOT IN (SELECT user_id FROM athletes WHERE user_id IS NOT NULL)
UNION ALL SELECT 'sessions', 'bad_date', COUNT(*) FROM dates WHERE d IS NULL
UNION ALL SELECT 'sessions', 'null_mass', COUNT(*) FROM sessions WHERE session_mass_kg IS NULL OR {is_nan_sql('session_mass_kg')}
UNION ALL SELECT 'athletes', 'null_athlete_id', COUNT(*) FROM athletes WHERE athlete_id IS NULL
UNION ALL SELECT 'athletes', 'null_name', COUNT(*) FROM athletes WHERE name IS NULL
"""

ORPHAN_ROWS_SQL = """
WITH latest AS (
  SELECT pitch_id, session_id FROM (
    SELECT pitch_id, session_id, row_number() OVER (PARTITION BY pitch_id ORDER BY processed_at DESC) AS rn FROM pitch_metrics)
  WHERE rn = 1)
SELECT DISTINCT 'pitch_without_session' AS kind, pitch_id AS id FROM latest WHERE session_id NOT IN (SELECT session_id FROM sessions)
UNION SELECT DISTINCT 'session_without_athlete', CAST(session_id AS VARCHAR) FROM sessions
  WHERE user_id NOT IN (SELECT user_id FROM athletes WHERE user_id IS NOT NULL)
UNION SELECT DISTINCT 'energy_without_pitch', pitch_id FROM pitch_energy WHERE pitch_id NOT IN (SELECT pitch_id FROM pitch_metrics)
"""

PITCH_VERSION_HISTORY_SQL = """
SELECT pitch_id, COUNT(DISTINCT processed_at) AS n_versions, COUNT(*) AS n_rows,
       min(processed_at) AS first_processed_at, max(processed_at) AS last_processed_at,
       NOT (arg_max_null(pitch_speed_mph, processed_at) IS NOT DISTINCT FROM arg_min_null(pitch_speed_mph, processed_at)) AS speed_changed
FROM pitch_metrics GROUP BY pitch_id HAVING COUNT(*) >= 2
"""

METRIC_NULL_PROFILE_SQL = "\n UNION ALL ".join(
    f"SELECT '{m}' AS metric, COUNT(*) AS n, COUNT(*) FILTER (WHERE {m} IS NULL) AS n_null, "
    f"CASE WHEN COUNT(*) > 0 THEN COUNT(*) FILTER (WHERE {m} IS NULL) / COUNT(*) END AS null_share FROM grain"
    for m in MEASURES
)
METRIC_NULL_PROFILE_SQL = f"WITH grain AS ({PITCH_GRAIN_SQL}) " + METRIC_NULL_PROFILE_SQL

QUARANTINE_BAD_PITCHES_SQL = f"""
WITH g AS (
  SELECT grain.*, s.session_id IS NOT NULL AS found
  FROM ({PITCH_GRAIN_SQL}) grain LEFT JOIN (SELECT DISTINCT session_id FROM sessions) s ON s.session_id = grain.session_id
), r AS (
  SELECT pitch_id, list_sort(list_filter([
      CASE WHEN NOT found THEN 'orphan_session' END,
      CASE WHEN found AND athlete_id IS NULL THEN 'no_athlete' END,
      CASE WHEN found AND session_date IS NULL THEN 'bad_date' END,
      CASE WHEN pitch_speed_mph IS NULL THEN 'null_speed' END,
      CASE WHEN velo_bucket IS NULL AND pitch_speed_mph IS NOT NULL THEN 'speed_out_of_range' END,
      CASE WHEN p_throws IS NULL OR pitch_type IS NULL OR session_weight IS NULL THEN 'missing_key' END
    ], lambda x: x IS NOT NULL)) AS reasons
  FROM g)
SELECT pitch_id, reasons FROM r WHERE len(reasons) > 0
"""
