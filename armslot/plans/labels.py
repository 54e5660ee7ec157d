"""Dictionary jobs: the column label key, and the labelled output tables."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from armslot.operators import labels
from armslot.plans.grains import pitch_grain, session_means
from armslot.presets import DIMENSION_COLUMNS, SESSION_GRAIN_COLUMNS
from armslot.session import job_dir
from armslot.sources.dictionary import dictionary_scan as scan_dictionary


def dictionary_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The metric dictionary with surrounding spaces and tabs trimmed."""
    return scan_dictionary(spark, data_dir)


def dictionary_rename(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every session-grain column with its dictionary label (or null)."""
    return labels.label_map(spark, SESSION_GRAIN_COLUMNS, scan_dictionary(spark, data_dir))


def drop_unmapped(spark: SparkSession, data_dir: str) -> DataFrame:
    """The session-grain columns that have a label, with their position."""
    return labels.mapped_only(dictionary_rename(spark, data_dir))


def metric_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled session metrics a user may pick (dimensions excluded; the
    weight stays selectable)."""
    kept = drop_unmapped(spark, data_dir)
    return kept.where(~F.col("column_name").isin(*DIMENSION_COLUMNS)).select("column_name", "label")


def _write_labelled(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    out = posixpath.join(job_dir(spark, name), "table")
    df.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def labelled_session_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the session grain with dictionary labels as column names
    (unlabelled columns dropped) and return the written table."""
    return _write_labelled(spark, labels.relabel(session_means(spark, data_dir), scan_dictionary(spark, data_dir)), "labelled_session_means")


def labelled_pitch_grain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pitch grain with dictionary labels as column names
    (unlabelled columns dropped) and return the written table."""
    return _write_labelled(spark, labels.relabel(pitch_grain(spark, data_dir), scan_dictionary(spark, data_dir)), "labelled_pitch_grain")


# The trimmed dictionary stated in SQL (DuckDB dialect).
DICTIONARY_SCAN_SQL = "SELECT trim(start_colnames, ' \t') AS start_colnames, trim(clean_colnames, ' \t') AS clean_colnames FROM metric_dictionary"
