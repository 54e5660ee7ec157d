"""Building the curated pitch grain from the raw capture tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from armslot.functions.scalar import (
    height_inches,
    nan_to_null,
    normalize_level,
    parse_date,
    velo_bucket,
    weight_pounds,
)
from armslot.operators.versions import latest_versions, latest_versions_grouped
from armslot.presets import ENERGY_MEASURES, PITCH_GRAIN_COLUMNS


def clean_doubles(df: DataFrame) -> DataFrame:
    """Every double column with NaN turned into null."""
    return df.select(
        *[nan_to_null(f.name).alias(f.name) if isinstance(f.dataType, DoubleType) else F.col(f.name) for f in df.schema.fields]
    )


def session_dimension(sessions: DataFrame, athletes: DataFrame) -> DataFrame:
    """Sessions with their athlete, parsed date, converted units and level.

    The dimension is joined once (sessions to athletes on the account id) and
    then to the pitches, so the large pitch table is shuffled at most once for
    both lookups.  Both sides are dimensions; Spark broadcasts them when their
    measured size is under the broadcast threshold and sort-merges otherwise.
    """
    acct = athletes.select("user_id", "athlete_id", "name")
    s = sessions.select(
        "session_id",
        "user_id",
        parse_date("session_date").alias("session_date"),
        normalize_level("playing_level").alias("playing_level"),
        "session_tag",
        height_inches(nan_to_null("session_height_m")).alias("session_height"),
        weight_pounds(nan_to_null("session_mass_kg")).alias("session_weight"),
    )
    return s.withColumn("_session_found", F.lit(True)).join(acct, "user_id", "left")


def build_pitch_grain(
    pitch_metrics: DataFrame,
    pitch_energy: DataFrame,
    sessions: DataFrame,
    athletes: DataFrame,
    resolve_versions: bool = True,
    keep_session_flag: bool = False,
) -> DataFrame:
    """One enriched row per pitch, in the pitch-grain column order.

    Steps: keep each pitch's latest delivered version (and the latest energy
    row), NaN to null, left-join energy by pitch id and the session dimension by
    session id (orphans keep nulls and are never dropped; the pitch's own
    session id wins), then bucket the speed.  ``resolve_versions=False`` skips
    the version step for inputs that already hold one row per pitch;
    ``keep_session_flag`` adds ``_session_found`` (the session row exists).
    """
    pm = latest_versions(pitch_metrics) if resolve_versions else pitch_metrics
    pe = pitch_energy.select("pitch_id", *ENERGY_MEASURES, "processed_at")
    pe = latest_versions_grouped(pe) if resolve_versions else pe
    pm = clean_doubles(pm.drop("captured_at", "processed_at", "model_version"))
    pe = clean_doubles(pe.select("pitch_id", *ENERGY_MEASURES))
    dim = session_dimension(sessions, athletes)
    out = pm.join(pe, "pitch_id", "left").join(dim, "session_id", "left")
    out = out.withColumn("velo_bucket", velo_bucket("pitch_speed_mph"))
    flag = [F.coalesce(F.col("_session_found"), F.lit(False)).alias("_session_found")] if keep_session_flag else []
    return out.select(*PITCH_GRAIN_COLUMNS, *flag)


def build_session_means(
    pitch_metrics: DataFrame,
    pitch_energy: DataFrame,
    sessions: DataFrame,
    athletes: DataFrame,
    digits: int = 2,
) -> DataFrame:
    """The session grain, pre-aggregated before the session join.

    Pitches are first rolled up to (session, hand, pitch type) as exact,
    mergeable sums; that much smaller table is joined to the session
    dimension and the partial sums are added up by the six session keys.  The
    result equals rolling up the enriched pitch grain, but the join reads a
    fraction of the rows, and a session holding a tenth of all pitches
    collapses to a handful of rows before any shuffle by session.
    """
    from armslot.operators.rollup import means_from_sums, merge_sums, rollup_sums

    pm = clean_doubles(latest_versions(pitch_metrics).drop("captured_at", "processed_at", "model_version"))
    pe = latest_versions_grouped(pitch_energy.select("pitch_id", *ENERGY_MEASURES, "processed_at"))
    pe = clean_doubles(pe.select("pitch_id", *ENERGY_MEASURES))
    pitches = pm.join(pe, "pitch_id", "left")
    partial = rollup_sums(pitches, ("session_id", "p_throws", "pitch_type"))
    dim = session_dimension(sessions, athletes).select("session_id", "athlete_id", "name", "session_date", "session_weight")
    keyed = partial.join(dim, "session_id", "inner")
    return means_from_sums(merge_sums(keyed.drop("session_id")), digits=digits)
