"""The two curated grains and the default cohort, computed from a data folder.

Each query in ``plans`` starts from one of these.  They are lazy DataFrames:
nothing runs until the query's action, and Catalyst prunes the measure
columns a query does not use all the way down to the Parquet scans.
"""

from __future__ import annotations

from collections.abc import Sequence

import posixpath

from pyspark.sql import DataFrame, SparkSession

from armslot.operators.cohort import default_cohort
from armslot.operators.enrich import build_pitch_grain, build_session_means
from armslot.presets import (
    DEFAULT_BUCKETS,
    ENERGY_MEASURES,
    FASTBALLS,
    MEASURES,
    PITCH_MEASURES,
    SESSION_KEYS,
    SPEED_BREAKS,
    SPEED_LABELS,
)
from armslot.session import job_dir
from armslot.sources.tables import read_inputs


def pitch_grain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curated pitch grain: latest versions, energy, session and athlete."""
    t = read_inputs(spark, data_dir)
    return build_pitch_grain(t["pitch_metrics"], t["pitch_energy"], t["sessions"], t["athletes"])


def session_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Session grain: the pitch grain rolled up by athlete, date, hand, pitch
    type and weight, every measure averaged to two places (pre-aggregated
    per session before the session join)."""
    t = read_inputs(spark, data_dir)
    return build_session_means(t["pitch_metrics"], t["pitch_energy"], t["sessions"], t["athletes"])


def cohort(
    spark: SparkSession,
    data_dir: str,
    buckets: Sequence[str] = DEFAULT_BUCKETS,
    types: Sequence[str] | None = FASTBALLS,
    materialize: bool = False,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Default comparison cohort: fastball session rows whose rounded mean
    speed is in the six buckets above 75 and up to 110 mph.

    ``materialize`` writes it once to the shared checkpoint folder, for jobs
    that scan the cohort several times (moments, then sums; counts, then
    ranks) instead of rebuilding the grain from the raw tables each time.
    ``columns`` projects first, so only the measures a job uses are averaged
    and written.
    """
    out = default_cohort(session_means(spark, data_dir), buckets, types)
    if columns is not None:
        out = out.select(*columns)
    return materialized(out) if materialize else out


def materialized(df: DataFrame) -> DataFrame:
    """``df`` computed once, written as a Parquet table below the shared
    folder named by ``spark.checkpoint.dir`` and read back.

    This cuts the lineage (a lost executor re-reads the table instead of
    recomputing the grain from the raw deliveries) and is much cheaper than
    an RDD checkpoint: columnar, compressed, and read with column pruning.
    """
    path = posixpath.join(job_dir(df.sparkSession, "materialized"), "table")
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


# ----------------------------------------------------------------------------
# The same grains stated in SQL (DuckDB dialect), over views named after the
# input tables.  Used as an independent statement of the results; the means
# sum values scaled to integers (exact for values with up to six decimals) and
# round half-even.


def is_nan_sql(expr: str) -> str:
    """NaN test by the value's text form: DuckDB's statistics propagation
    takes Parquet min/max statistics (which skip NaN) as proof that a column
    holds no NaN and folds ``isnan`` to false."""
    return f"(CAST({expr} AS VARCHAR) = 'nan')"


def _no_nan(expr: str) -> str:
    return f"CASE WHEN {is_nan_sql(expr)} THEN NULL ELSE {expr} END"


def _bucket_sql(expr: str) -> str:
    arms = " ".join(
        f"WHEN {expr} > {lo} AND {expr} <= {hi} THEN '{label}'" for lo, hi, label in zip(SPEED_BREAKS[:-1], SPEED_BREAKS[1:], SPEED_LABELS)
    )
    return f"CASE {arms} END"


PITCH_GRAIN_SQL = f"""
WITH pm AS (
  SELECT * EXCLUDE (_rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY pitch_id ORDER BY processed_at DESC) AS _rn FROM pitch_metrics) WHERE _rn = 1
), pe AS (
  SELECT * EXCLUDE (_rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY pitch_id ORDER BY processed_at DESC) AS _rn FROM pitch_energy) WHERE _rn = 1
), dim AS (
  SELECT s.session_id, s.user_id, a.athlete_id, a.name,
         CAST(COALESCE(try_strptime(substr(s.session_date, 1, 10), '%Y-%m-%d'),
                       try_strptime(substr(s.session_date, 1, 10), '%Y/%m/%d')) AS DATE) AS session_date,
         lower(s.playing_level) AS playing_level, s.session_tag,
         CAST(round_even(CAST({_no_nan('s.session_height_m')} AS DECIMAL(30, 12)) * CAST(39.37 AS DECIMAL(10, 4)), 1) AS DOUBLE) AS session_height,
         {_no_nan('s.session_mass_kg')} * 2.2 AS session_weight
  FROM sessions s LEFT JOIN athletes a ON a.user_id = s.user_id
)
SELECT pm.pitch_id, pm.session_id, dim.user_id, dim.athlete_id, dim.name, dim.session_date, dim.playing_level,
       dim.session_tag, dim.session_height, dim.session_weight, pm.p_throws, pm.pitch_type,
       {", ".join(f"{_no_nan('pm.' + m)} AS {m}" for m in PITCH_MEASURES)},
       {", ".join(f"{_no_nan('pe.' + m)} AS {m}" for m in ENERGY_MEASURES)},
       {_bucket_sql(_no_nan('pm.pitch_speed_mph'))} AS velo_bucket
FROM pm LEFT JOIN pe ON pe.pitch_id = pm.pitch_id LEFT JOIN dim ON dim.session_id = pm.session_id
"""


def _mean_sql(m: str) -> str:
    scaled = f"SUM(TRY_CAST(round_even({m} * 1e6, 0) AS HUGEINT))"
    return f"CASE WHEN COUNT({m}) = COUNT(*) THEN round_even({scaled} / (COUNT(*) * 1e4), 0) / 100 END"


SESSION_MEANS_SQL = f"""
WITH grain AS ({PITCH_GRAIN_SQL}),
means AS (
  SELECT {", ".join(SESSION_KEYS)}, {", ".join(f"{_mean_sql(m)} AS {m}" for m in MEASURES)}
  FROM grain
  WHERE {" AND ".join(f"{k} IS NOT NULL" for k in SESSION_KEYS)}
  GROUP BY {", ".join(SESSION_KEYS)}
)
SELECT *, {_bucket_sql('pitch_speed_mph')} AS velo_bucket FROM means
"""

COHORT_SQL = f"""
SELECT * FROM ({SESSION_MEANS_SQL})
WHERE velo_bucket IN ({", ".join(f"'{b}'" for b in DEFAULT_BUCKETS)}) AND pitch_type IN ({", ".join(f"'{t}'" for t in FASTBALLS)})
"""
