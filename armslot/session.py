"""Session settings and the shared folder jobs write their tables to."""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import SparkSession

# Settings the jobs rely on: UTC timestamps, adaptive execution with skew-join
# splitting (one athlete may throw a third of all pitches) and post-shuffle
# partitions sized to ~256 MB (so spark.sql.shuffle.partitions can be set
# generously, e.g. input bytes / 128 MB, and adaptive execution coalesces), and
# no UI server.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(256 * 1024 * 1024),
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "armslot", conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def compile_wide_rows(spark: SparkSession) -> None:
    """Keep the code that Spark generates for wide rows in methods of at most
    8000 bytes: the JVM interprets longer ones, which takes about twice as long."""
    name = "spark.sql.codegen.hugeMethodLimit"
    spark.conf.set(name, str(min(int(spark.conf.get(name, None) or 8000), 8000)))


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs write curated tables, stream checkpoints and lineage cuts below it.
    It must be a shared file system path (HDFS, S3, a mounted volume); the
    library never falls back to a machine-local temporary folder.
    """
    # Spark adds a folder of its own per application, which a rerun would not
    # find again; tables go to the configured folder itself.
    found = spark.conf.get("spark.checkpoint.dir", None)
    if not found and spark.sparkContext.getCheckpointDir():
        found = posixpath.dirname(spark.sparkContext.getCheckpointDir().rstrip("/"))
    if not found:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(SparkContext.setCheckpointDir) before running jobs that write tables"
        )
    return found.rstrip("/")


def job_dir(spark: SparkSession, name: str, run_id: str | None = None) -> str:
    """A fresh folder for one run of a job below the shared folder."""
    return posixpath.join(shared_dir(spark), "armslot", name, run_id or uuid.uuid4().hex)
