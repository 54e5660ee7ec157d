"""Validation of the raw deliveries: repeats, superseded versions, dangling
references, unparsable and out-of-range values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from armslot.functions.scalar import parse_date


def _bad_number(c: Column) -> Column:
    return c.isNull() | F.isnan(c)


def _rule_rows(table: str, counts: dict[str, Column], source: DataFrame) -> DataFrame:
    """One aggregate over ``source`` unpivoted to ``(table_name, rule, n)``."""
    row = source.agg(*[F.coalesce(c, F.lit(0)).cast("long").alias(r) for r, c in counts.items()])
    entries = [F.struct(F.lit(table).alias("table_name"), F.lit(r).alias("rule"), F.col(r).alias("n")) for r in counts]
    return row.select(F.inline(F.array(*entries)))


def version_counts(df: DataFrame, key: str = "pitch_id", order_col: str = "processed_at") -> DataFrame:
    """Rows per ``(key, order_col)``: repeated copies collapse map-side."""
    return df.groupBy(key, order_col).agg(F.count(F.lit(1)).alias("_copies"))


def repeat_and_superseded(df: DataFrame, table: str, key: str = "pitch_id") -> DataFrame:
    """``repeated_row`` (rows beyond the first of identical copies) and
    ``superseded`` (distinct versions that are not their key's latest)."""
    per_version = version_counts(df, key)
    per_key = per_version.groupBy(key).agg(
        F.sum(F.col("_copies") - 1).alias("_rep"),
        (F.count(F.lit(1)) - 1).alias("_sup"),
    )
    return _rule_rows(table, {"repeated_row": F.sum("_rep"), "superseded": F.sum("_sup")}, per_key)


def data_quality_report(
    pitch_metrics: DataFrame,
    pitch_energy: DataFrame,
    sessions: DataFrame,
    athletes: DataFrame,
) -> DataFrame:
    """``(table_name, rule, n)`` for every rule of every input table; rows are
    counted as stored (repeats included) unless the rule says distinct.

    Reference checks are semi/anti joins against key sets, which Spark
    broadcasts when the dimension is small and shuffles otherwise.
    """
    session_ids = sessions.select("session_id").distinct()
    pitch_ids = pitch_metrics.select("pitch_id").distinct()
    user_ids = athletes.select("user_id").distinct()

    pm = pitch_metrics.join(session_ids.withColumn("_known", F.lit(True)), "session_id", "left")
    speed = F.col("pitch_speed_mph")
    pm_rules = _rule_rows(
        "pitch_metrics",
        {
            "orphan_session": F.count_if(F.col("_known").isNull()),
            "null_speed": F.count_if(_bad_number(speed)),
            "speed_out_of_range": F.count_if(~_bad_number(speed) & ((speed <= 0) | (speed > 110))),
        },
        pm,
    )
    pe = pitch_energy.join(pitch_ids.withColumn("_known", F.lit(True)), "pitch_id", "left")
    pe_rules = _rule_rows("pitch_energy", {"unknown_pitch": F.count_if(F.col("_known").isNull())}, pe)
    se = sessions.join(user_ids.withColumn("_known", F.lit(True)), "user_id", "left")
    se_rules = _rule_rows(
        "sessions",
        {
            "orphan_user": F.count_if(F.col("_known").isNull()),
            "bad_date": F.count_if(parse_date("session_date").isNull()),
            "null_mass": F.count_if(_bad_number(F.col("session_mass_kg"))),
        },
        se,
    )
    at_rules = _rule_rows(
        "athletes",
        {"null_athlete_id": F.count_if(F.col("athlete_id").isNull()), "null_name": F.count_if(F.col("name").isNull())},
        athletes,
    )
    parts = [
        repeat_and_superseded(pitch_metrics, "pitch_metrics"),
        pm_rules,
        repeat_and_superseded(pitch_energy, "pitch_energy"),
        pe_rules,
        se_rules,
        at_rules,
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Validity rules of a curated pitch row, by name.
def quarantine_reasons(grain: DataFrame) -> DataFrame:
    """``(pitch_id, reasons)`` for pitch-grain rows breaking at least one rule;
    reasons are rule names sorted ascending.  Needs ``_session_found``."""
    found = F.col("_session_found")
    rules = {
        "orphan_session": ~found,
        "no_athlete": found & F.col("athlete_id").isNull(),
        "bad_date": found & F.col("session_date").isNull(),
        "null_speed": F.col("pitch_speed_mph").isNull(),
        "speed_out_of_range": F.col("velo_bucket").isNull() & F.col("pitch_speed_mph").isNotNull(),
        "missing_key": F.col("p_throws").isNull() | F.col("pitch_type").isNull() | F.col("session_weight").isNull(),
    }
    flags = F.array(*[F.when(cond, F.lit(name)) for name, cond in rules.items()])
    reasons = F.array_sort(F.filter(flags, lambda r: r.isNotNull()))
    out = grain.select("pitch_id", reasons.alias("reasons"))
    return out.where(F.size("reasons") > 0)


def orphan_rows(pitch_metrics: DataFrame, pitch_energy: DataFrame, sessions: DataFrame, athletes: DataFrame, latest: DataFrame) -> DataFrame:
    """``(kind, id)`` for each distinct dangling reference: pitches whose
    latest version names no session, sessions naming no athlete account,
    energy rows naming no pitch."""
    p = latest.join(sessions.select("session_id"), "session_id", "left_anti").select(
        F.lit("pitch_without_session").alias("kind"), F.col("pitch_id").alias("id")
    )
    s = sessions.join(athletes.select("user_id"), "user_id", "left_anti").select(
        F.lit("session_without_athlete").alias("kind"), F.col("session_id").cast("string").alias("id")
    )
    e = pitch_energy.select("pitch_id").join(pitch_metrics.select("pitch_id"), "pitch_id", "left_anti").select(
        F.lit("energy_without_pitch").alias("kind"), F.col("pitch_id").alias("id")
    )
    return p.unionByName(s).unionByName(e).distinct()


def version_history(pitch_metrics: DataFrame) -> DataFrame:
    """Per pitch delivered more than once: distinct versions, all rows, first
    and last processing time, and whether the speed differs between the
    earliest and the latest version (null and NaN equal themselves)."""
    g = pitch_metrics.groupBy("pitch_id").agg(
        F.count_distinct("processed_at").alias("n_versions"),
        F.count(F.lit(1)).alias("n_rows"),
        F.min("processed_at").alias("first_processed_at"),
        F.max("processed_at").alias("last_processed_at"),
        F.max_by("pitch_speed_mph", "processed_at").alias("_last_speed"),
        F.min_by("pitch_speed_mph", "processed_at").alias("_first_speed"),
    )
    return g.where(F.col("n_rows") >= 2).select(
        "pitch_id",
        F.col("n_versions").cast("long").alias("n_versions"),
        F.col("n_rows").cast("long").alias("n_rows"),
        "first_processed_at",
        "last_processed_at",
        (~F.col("_last_speed").eqNullSafe(F.col("_first_speed"))).alias("speed_changed"),
    )


def null_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``(metric, n, n_null, null_share)`` for each column, one scan."""
    row = df.agg(F.count(F.lit(1)).alias("_n"), *[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    entries = [
        F.struct(
            F.lit(c).alias("metric"),
            F.col("_n").cast("long").alias("n"),
            F.col(c).cast("long").alias("n_null"),
            F.when(F.col("_n") > 0, F.col(c) / F.col("_n")).alias("null_share"),
        )
        for c in columns
    ]
    return row.select(F.inline(F.array(*entries)))
