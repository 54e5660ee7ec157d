"""A table written as numbered batches, each with a commit record.

Writes go to ``<root>/data/batch_id=<n>`` with dynamic partition overwrite,
so writing batch ``n`` again (a replay after a stop) replaces exactly that
batch and nothing else.  A batch counts only once its commit record exists
under ``<root>/commits``; a batch whose write was interrupted is invisible
until it is written again.  Readers see the union of committed batches and
resolve it themselves (latest version per key), which makes every write idempotent and order independent.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType, TimestampType

# Commit records keep full microsecond timestamps.
_TS_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

COMMIT_SCHEMA = StructType(
    [
        StructField("batch_id", LongType()),
        StructField("rows", LongType()),
        StructField("max_processed_at", TimestampType()),
    ]
)


class BatchLog:
    """Numbered, idempotently written batches of one table under ``root``."""

    def __init__(self, spark: SparkSession, root: str, schema: StructType):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema

    @property
    def data_path(self) -> str:
        return posixpath.join(self.root, "data")

    @property
    def commit_path(self) -> str:
        return posixpath.join(self.root, "commits")

    def _exists(self, path: str) -> bool:
        jvm = self.spark._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        fs = hpath.getFileSystem(self.spark._jsc.hadoopConfiguration())
        return fs.exists(hpath)

    def commits(self) -> DataFrame:
        """Commit records ``(batch_id, rows, max_processed_at)``."""
        if not self._exists(self.commit_path):
            return self.spark.createDataFrame([], COMMIT_SCHEMA)
        return self.spark.read.schema(COMMIT_SCHEMA).option("timestampFormat", _TS_FORMAT).json(self.commit_path)

    def committed_ids(self) -> list[int]:
        """Ids of committed batches (one small row each)."""
        return sorted(r["batch_id"] for r in self.commits().select("batch_id").distinct().collect())

    def high_watermark(self):
        """Greatest ``processed_at`` over all committed batches, or None."""
        return self.commits().agg(F.max("max_processed_at")).collect()[0][0]

    def write_batch(self, df: DataFrame, batch_id: int, order_col: str | None = "processed_at") -> None:
        """Write ``df`` as batch ``batch_id`` (replacing an earlier attempt),
        then record the commit."""
        out = df.select(*[F.col(f.name).cast(f.dataType) for f in self.schema.fields], F.lit(int(batch_id)).cast("long").alias("batch_id"))
        out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(self.data_path)
        stats = self.batch(batch_id).agg(
            F.count(F.lit(1)).alias("rows"),
            (F.max(order_col) if order_col else F.lit(None)).cast("timestamp").alias("max_processed_at"),
        )
        record = stats.select(F.lit(int(batch_id)).cast("long").alias("batch_id"), "rows", "max_processed_at")
        record.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").option("timestampFormat", _TS_FORMAT).partitionBy(
            "batch_id"
        ).json(self.commit_path)

    def batch(self, batch_id: int) -> DataFrame:
        """Rows of one written batch."""
        part = posixpath.join(self.data_path, f"batch_id={int(batch_id)}")
        # An empty batch writes no partition folder; its commit records 0 rows.
        return self.spark.read.schema(self.schema).parquet(part) if self._exists(part) else self.spark.createDataFrame([], self.schema)

    @property
    def snapshot_path(self) -> str:
        return posixpath.join(self.root, "snapshots")

    @property
    def snapshot_commit_path(self) -> str:
        return posixpath.join(self.root, "snapshot_commits")

    def snapshots(self) -> list[int]:
        """Batch ids up to which a committed snapshot resolves the log."""
        if not self._exists(self.snapshot_commit_path):
            return []
        rows = self.spark.read.schema("upto long, rows long").json(self.snapshot_commit_path).select("upto").distinct().collect()
        return sorted(r["upto"] for r in rows)

    def compact(self, resolve, upto: int | None = None) -> int | None:
        """Write ``resolve(rows of batches <= upto)`` as a snapshot and commit it.

        ``resolve`` must be associative over batches, like the latest row per key
        by ``batch_id``: readers then take the snapshot plus later batches
        instead of every batch.  Batches are never deleted, so a snapshot can
        be rebuilt or skipped at any time.  Returns the snapshot's ``upto``.
        """
        ids = self.committed_ids()
        if upto is not None:
            ids = [i for i in ids if i <= upto]
        if not ids:
            return None
        upto = max(ids)
        resolved = resolve(self.read(before=upto + 1))
        out = posixpath.join(self.snapshot_path, f"upto={upto}")
        resolved.select(*[F.col(f.name).cast(f.dataType) for f in self.schema.fields]).write.mode("overwrite").parquet(out)
        rows = self.spark.read.schema(self.schema).parquet(out).count()
        record = self.spark.createDataFrame([(upto, rows)], "upto long, rows long")
        record.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("upto").json(self.snapshot_commit_path)
        return upto

    def read(self, before: int | None = None) -> DataFrame:
        """Rows of committed batches (all, or those with id below ``before``),
        with their ``batch_id``; partition pruning skips the rest.  When a
        committed snapshot covers a prefix of those batches, its rows (tagged
        with the snapshot's last batch id) replace that prefix."""
        ids = [i for i in self.committed_ids() if before is None or i < before]
        full = StructType(self.schema.fields + [StructField("batch_id", LongType())])
        if not ids:
            return self.spark.createDataFrame([], full)
        usable = [u for u in self.snapshots() if u in ids]
        if usable:
            upto = max(usable)
            base = self.spark.read.schema(self.schema).parquet(posixpath.join(self.snapshot_path, f"upto={upto}"))
            base = base.withColumn("batch_id", F.lit(upto).cast("long"))
            later = [i for i in ids if i > upto]
            if not later:
                return base
            rest = self.spark.read.schema(full).parquet(self.data_path).where(F.col("batch_id").isin(later))
            return base.unionByName(rest)
        return self.spark.read.schema(full).parquet(self.data_path).where(F.col("batch_id").isin(ids))
