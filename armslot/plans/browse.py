"""Table-viewer jobs: which rows match, at pitch or session grain.

The viewer shows name, date and pitch type plus chosen columns, filters by
speed bucket and pitch type, and offers per-column filters, a search box,
sorted pages, CSV export and the choice lists behind its pickers.
"""

from __future__ import annotations

import datetime as _dt
import posixpath
from collections.abc import Mapping, Sequence
from types import MappingProxyType

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from armslot.operators import browse
from armslot.operators.cohort import athlete_highlight as highlight_rows
from armslot.operators.cohort import default_cohort, fastball_filter
from armslot.operators.ranking import prefix_bucket, running_counts
from armslot.plans.grains import COHORT_SQL, PITCH_GRAIN_SQL, SESSION_MEANS_SQL, cohort, pitch_grain, session_means
from armslot.presets import (
    DEFAULT_BUCKETS,
    EXPORT_PREFIX,
    FASTBALLS,
    SESSION_GRAIN_COLUMNS,
    SESSION_KEYS,
    TABLE_FIXED_COLUMNS,
)
from armslot.session import job_dir
from armslot.sources.csv_export import export_csv

# Columns the viewer shows by default, and those that identify a session row.
SHOWN = ("name", "session_date", "pitch_type", "pitch_speed_mph", "arm_angle", "elbow_varus_moment")
ROW_ID = ("athlete_id", "p_throws", "session_weight")
# Athletes highlighted against the cohort.
HIGHLIGHT_NAMES = ("Orsen Valdrik", "Isik Arski")
# The viewer's example search text and column filters.
SEARCH_TEXT = "ff 2023"
COLUMN_FILTERS = {
    "pitch_speed_mph": ("range", 88.0, 95.0),
    "session_date": ("range", "2021-01-01", "2022-12-31"),
    "pitch_type": ("in", ("FF",)),
    "name": ("contains", "ar"),
}


def grain_rows(
    spark: SparkSession,
    data_dir: str,
    grain: str = "session",
    buckets=DEFAULT_BUCKETS,
    types=FASTBALLS,
) -> DataFrame:
    """The viewer's rows: pitch or session grain, filtered by that grain's own
    speed bucket and by pitch type (``types=None`` switches that off)."""
    if grain == "session":
        rows = session_means(spark, data_dir)
    elif grain == "pitch":
        rows = pitch_grain(spark, data_dir)
    else:
        raise ValueError("grain is 'pitch' or 'session'")
    return default_cohort(rows, buckets, types)


def fastball_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """The default comparison cohort with every session column."""
    return cohort(spark, data_dir).select(*SESSION_GRAIN_COLUMNS)


def athlete_highlight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fastball session rows of the highlighted athletes, any speed bucket."""
    return highlight_rows(session_means(spark, data_dir), HIGHLIGHT_NAMES).select(*SESSION_GRAIN_COLUMNS)


def column_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The viewer's per-column filters applied to the default cohort."""
    shown = cohort(spark, data_dir).select(*SHOWN, *ROW_ID)
    return browse.column_filters(shown, COLUMN_FILTERS)


def global_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The viewer's search box applied to the default cohort's shown columns."""
    shown = cohort(spark, data_dir).select(*SHOWN, *ROW_ID)
    return browse.global_search(shown, SEARCH_TEXT)


def distinct_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct athlete names at session grain with their 1-based position in
    code-point order, numbered without gathering all names on one task."""
    names = session_means(spark, data_dir).select("name")
    rc = running_counts(names.distinct(), [], "name", prefix_bucket("name"))
    return rc.select(F.col("cum").cast("int").alias("position"), "name")


def approx_distinct_athletes_by_bucket(spark: SparkSession, data_dir: str, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct athletes per speed bucket among fastball session rows.

    Uses mergeable HLL sketches (``hll_sketch_agg``), which combine map-side
    and stay a few kilobytes per bucket however many rows there are.  At small
    cardinalities the sketch keeps the hashed ids themselves, so buckets with
    up to a few thousand athletes are counted exactly; beyond that the
    relative standard error is about 1.04 / sqrt(2^lg_config_k).
    """
    fast = fastball_filter(session_means(spark, data_dir))
    sketch = F.hll_sketch_agg(F.col("athlete_id"), lg_config_k)
    # Null athlete ids are skipped by the sketch; a bucket holding only such
    # rows still appears, with 0.
    g = fast.groupBy("velo_bucket").agg(
        F.when(F.count("athlete_id") > 0, F.hll_sketch_estimate(sketch)).otherwise(F.lit(0)).cast("long").alias("n_athletes")
    )
    return g


def cohort_bucket_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fastball session rows per speed bucket (null bucket included)."""
    rows = fastball_filter(session_means(spark, data_dir))
    return rows.groupBy("velo_bucket").agg(F.count(F.lit(1)).alias("n"))


def filter_choices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values and row counts of the categorical filter columns."""
    return browse.value_counts(session_means(spark, data_dir), ["pitch_type", "p_throws", "velo_bucket"])


def table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total and default-filtered row counts at pitch and session grain."""

    def counts(df: DataFrame, grain: str) -> DataFrame:
        keep = F.col("velo_bucket").isin(*DEFAULT_BUCKETS) & F.col("pitch_type").isin(*FASTBALLS)
        return df.agg(
            F.lit(grain).alias("grain"),
            F.count(F.lit(1)).alias("total"),
            F.count_if(F.coalesce(keep, F.lit(False))).alias("filtered"),
        )

    return counts(pitch_grain(spark, data_dir), "pitch").unionByName(counts(session_means(spark, data_dir), "session"))


def default_pitch_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pitch-grain rows filtered by their own bucket and the fastball filter."""
    return grain_rows(spark, data_dir, "pitch")


def pitch_table_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """First 25-row page of the pitch table, newest date first."""
    rows = default_pitch_rows(spark, data_dir).select(*SHOWN, "pitch_id")
    order = browse.sort_columns([("session_date", False)], ["pitch_id"])
    page = browse.table_page(rows, order, page=1, size=25)
    return page.select("position", *SHOWN, "pitch_id")


def table_view_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Second 25-row page of the session table, fastest first."""
    rows = cohort(spark, data_dir).select(*SHOWN, *ROW_ID)
    order = browse.sort_columns([("pitch_speed_mph", False)], ["athlete_id", "session_date", "p_throws", "pitch_type", "session_weight", "name"])
    page = browse.table_page(rows, order, page=2, size=25)
    return page.select("position", *SHOWN, *ROW_ID)


def table_view_request(
    spark: SparkSession,
    data_dir: str,
    grain: str = "pitch",
    columns: Sequence[str] = ("playing_level", "session_tag", "max_shoulder_er", "pitch_speed_mph"),
    buckets: Sequence[str] = ("80-85", "85-90", "90-94"),
    types: Sequence[str] | None = None,
    filters: Mapping[str, tuple] = MappingProxyType({"max_shoulder_er": ("range", 165.0, 195.0)}),
    search: str = "LIVE ff",
    order: Sequence[tuple[str, bool]] = (("pitch_speed_mph", False), ("max_shoulder_er", True)),
    page: int = 2,
    size: int = 25,
) -> DataFrame:
    """One complete request to the table viewer: rows of a grain by speed bucket
    and pitch type, then column filters, search, sort and page.

    The search looks at the shown columns only.  Ties are broken by the grain's
    key, which is returned too.
    """
    key = ["pitch_id"] if grain == "pitch" else list(SESSION_KEYS)
    shown = browse.table_projection(grain_rows(spark, data_dir, grain, buckets, types), [*columns, *key])
    names = [c for c in shown.columns if c in (*TABLE_FIXED_COLUMNS, *columns)]
    found = browse.global_search(browse.column_filters(shown, filters), search, names)
    return browse.table_page(found, browse.sort_columns(order, key), page, size).select("position", *shown.columns)


def _export(spark: SparkSession, df: DataFrame, run_date: _dt.date | None) -> DataFrame:
    run_date = run_date or _dt.date.today()
    folder = posixpath.join(job_dir(spark, "exports"), EXPORT_PREFIX + run_date.isoformat())
    return export_csv(df, folder)


def export_cohort_csv(spark: SparkSession, data_dir: str, run_date: _dt.date | None = None) -> DataFrame:
    """Write the cohort's shown columns to a dated CSV folder and return the
    folder read back."""
    return _export(spark, cohort(spark, data_dir).select(*SHOWN), run_date)


def export_pitch_csv(spark: SparkSession, data_dir: str, run_date: _dt.date | None = None) -> DataFrame:
    """Write the default-filtered pitch rows' shown columns to a dated CSV
    folder and return the folder read back."""
    return _export(spark, default_pitch_rows(spark, data_dir).select(*SHOWN), run_date)


# ----------------------------------------------------------------------------
# The same results stated in SQL (DuckDB dialect) over the input-table views.

_FAST = "pitch_type IN ('FF', 'SI')"
_DEFAULT_BUCKETS_SQL = ", ".join(f"'{b}'" for b in DEFAULT_BUCKETS)

FASTBALL_COHORT_SQL = COHORT_SQL

ATHLETE_HIGHLIGHT_SQL = f"""
SELECT * FROM ({SESSION_MEANS_SQL})
WHERE name IN ({", ".join("'" + n + "'" for n in HIGHLIGHT_NAMES)}) AND {_FAST}
"""

COHORT_BUCKET_COUNTS_SQL = f"""
SELECT velo_bucket, COUNT(*) AS n FROM ({SESSION_MEANS_SQL}) WHERE {_FAST} GROUP BY velo_bucket
"""

FILTER_CHOICES_SQL = f"""
WITH sm AS ({SESSION_MEANS_SQL})
SELECT 'pitch_type' AS column_name, pitch_type AS value, COUNT(*) AS n FROM sm GROUP BY pitch_type
UNION ALL SELECT 'p_throws', p_throws, COUNT(*) FROM sm GROUP BY p_throws
UNION ALL SELECT 'velo_bucket', velo_bucket, COUNT(*) FROM sm GROUP BY velo_bucket
"""

TABLE_COUNTS_SQL = f"""
SELECT 'pitch' AS grain, COUNT(*) AS total,
       COUNT(*) FILTER (WHERE velo_bucket IN ({_DEFAULT_BUCKETS_SQL}) AND {_FAST}) AS filtered
FROM ({PITCH_GRAIN_SQL})
UNION ALL
SELECT 'session', COUNT(*), COUNT(*) FILTER (WHERE velo_bucket IN ({_DEFAULT_BUCKETS_SQL}) AND {_FAST})
FROM ({SESSION_MEANS_SQL})
"""

DISTINCT_NAMES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY name) AS INTEGER) AS position, name
FROM (SELECT DISTINCT name FROM ({SESSION_MEANS_SQL}))
"""

TABLE_VIEW_PAGE_SQL = f"""
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY pitch_speed_mph DESC NULLS LAST, athlete_id, session_date, p_throws,
                                          pitch_type, session_weight, name) AS INTEGER) AS position,
         name, session_date, pitch_type, pitch_speed_mph, arm_angle, elbow_varus_moment, athlete_id, p_throws, session_weight
  FROM ({COHORT_SQL}))
WHERE position BETWEEN 26 AND 50
"""

PITCH_TABLE_PAGE_SQL = f"""
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY session_date DESC NULLS LAST, pitch_id) AS INTEGER) AS position,
         name, session_date, pitch_type, pitch_speed_mph, arm_angle, elbow_varus_moment, pitch_id
  FROM ({PITCH_GRAIN_SQL})
  WHERE velo_bucket IN ({_DEFAULT_BUCKETS_SQL}) AND {_FAST})
WHERE position <= 25
"""
