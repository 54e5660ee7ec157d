"""Version resolution for tables delivered more than once per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_versions(df: DataFrame, key: str | Sequence[str] = "pitch_id", order_col: str = "processed_at") -> DataFrame:
    """One row per key: the row with the greatest ``order_col``.

    Rows equal in key and ``order_col`` must be identical copies, so any of
    them may be kept.  Planned as a ``row_number`` window partitioned by the
    key: column pruning passes through it (a query using two measures scans
    two measure columns), a key holds only its few versions so no task
    gathers a hot group, and the output stays hash-partitioned on the key,
    so a following join on the same key needs no second shuffle.
    """
    keys = [key] if isinstance(key, str) else list(key)
    w = Window.partitionBy(*keys).orderBy(F.col(order_col).desc())
    ranked = df.withColumn("_version_rank", F.row_number().over(w))
    return ranked.where(F.col("_version_rank") == 1).drop("_version_rank")


def latest_versions_grouped(df: DataFrame, key: str = "pitch_id", order_col: str = "processed_at") -> DataFrame:
    """As :func:`latest_versions`, planned as a grouped ``max_by``.

    The optimizer then knows the result is unique per key, so a left join to
    it whose columns a query never uses is removed from the plan altogether.
    Repeated deliveries combine map-side.  Use it for the narrow side tables
    of a join; for wide tables prefer :func:`latest_versions`, which keeps
    column pruning.
    """
    rest = [c for c in df.columns if c != key]
    packed = F.struct(*[F.col(c) for c in rest])
    out = df.groupBy(key).agg(F.max_by(packed, F.col(order_col)).alias("_latest"))
    return out.select(key, *[F.col("_latest")[c].alias(c) for c in rest])
