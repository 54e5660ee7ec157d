"""Parquet scans of the input tables with declared schemas."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

from armslot import schemas


def table_path(data_dir: str, name: str) -> str:
    return posixpath.join(data_dir.rstrip("/"), f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table (``<data_dir>/<name>.parquet``) with its declared schema.

    Column pruning and filter pushdown reach the Parquet scan, so a query that
    uses two measures reads two measure columns.
    """
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(data_dir, name))


def read_inputs(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The four capture tables keyed by name."""
    return {n: read_table(spark, data_dir, n) for n in ("pitch_metrics", "pitch_energy", "sessions", "athletes")}
