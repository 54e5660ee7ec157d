"""Streaming sources of the capture tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from armslot import schemas


def pitch_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """pitch_metrics deliveries arriving as Parquet files in ``folder``, read
    with the declared schema; files are taken oldest first."""
    reader = spark.readStream.schema(schemas.PITCH_METRICS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(folder)
