"""Declared schemas of the input tables.

Inputs are always read with these schemas, never inferred, so a delivery that
drifts (a renamed or retyped column) fails loudly at the scan.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from armslot.presets import ENERGY_MEASURES, PITCH_MEASURES


def _doubles(names):
    return [StructField(n, DoubleType()) for n in names]


ATHLETES = StructType(
    [
        StructField("user_id", LongType()),
        StructField("athlete_id", LongType()),
        StructField("name", StringType()),
        StructField("created_at", TimestampType()),
    ]
)

SESSIONS = StructType(
    [
        StructField("session_id", LongType()),
        StructField("user_id", LongType()),
        StructField("session_date", StringType()),
        StructField("playing_level", StringType()),
        StructField("session_tag", StringType()),
        StructField("session_throws", StringType()),
        StructField("session_height_m", DoubleType()),
        StructField("session_mass_kg", DoubleType()),
    ]
)

PITCH_METRICS = StructType(
    [
        StructField("pitch_id", StringType()),
        StructField("session_id", LongType()),
        StructField("p_throws", StringType()),
        StructField("pitch_type", StringType()),
    ]
    + _doubles(PITCH_MEASURES)
    + [
        StructField("captured_at", TimestampType()),
        StructField("processed_at", TimestampType()),
        StructField("model_version", StringType()),
    ]
)

PITCH_ENERGY = StructType(
    [
        StructField("pitch_id", StringType()),
        StructField("session_id", LongType()),
    ]
    + _doubles(ENERGY_MEASURES)
    + [StructField("processed_at", TimestampType())]
)

METRIC_DICTIONARY = StructType(
    [
        StructField("start_colnames", StringType()),
        StructField("clean_colnames", StringType()),
    ]
)

TABLES = {
    "athletes": ATHLETES,
    "sessions": SESSIONS,
    "pitch_metrics": PITCH_METRICS,
    "pitch_energy": PITCH_ENERGY,
    "metric_dictionary": METRIC_DICTIONARY,
}
