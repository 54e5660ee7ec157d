"""Curated table builds: the pitch grain and the session grain, written.

Both builds overwrite their target folder, so a rerun after a stop replaces
the table rather than appending to it.  The target lives below the shared
folder named by ``spark.checkpoint.dir`` unless a path is given.
"""

from __future__ import annotations

import posixpath
import zlib

from pyspark.sql import DataFrame, SparkSession

from armslot.plans.grains import PITCH_GRAIN_SQL, SESSION_MEANS_SQL, pitch_grain, session_means
from armslot.session import shared_dir


def curated_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Default location of a curated table; each data folder has its own."""
    whole = data_dir.rstrip("/")
    source = f"{posixpath.basename(whole)}-{zlib.crc32(whole.encode()):08x}"
    return posixpath.join(shared_dir(spark), "armslot", "curated", source, name)


def write_table(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> None:
    """Replace the table at ``path`` with ``df``."""
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def build_pitch_grain(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Resolve versions, enrich, convert and bucket, then write the pitch
    grain; returns the written table."""
    path = path or curated_path(spark, data_dir, "pitch_grain")
    write_table(pitch_grain(spark, data_dir), path)
    return spark.read.parquet(path)


def build_session_means(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Roll the pitch grain up to the session grain and write it; returns
    the written table."""
    path = path or curated_path(spark, data_dir, "session_means")
    write_table(session_means(spark, data_dir), path)
    return spark.read.parquet(path)


# The written tables stated in SQL (DuckDB dialect) over the input-table views.
BUILD_PITCH_GRAIN_SQL = PITCH_GRAIN_SQL
BUILD_SESSION_MEANS_SQL = SESSION_MEANS_SQL
