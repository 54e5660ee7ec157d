"""Continuous upsert of pitch deliveries into the curated version table.

Each micro-batch is merged into a :class:`BatchLog` under the batch id Spark
assigns it.  Spark's checkpoint replays an unfinished batch with the same id
and the same input files after a restart, and the log overwrites that batch,
so the table never loses or doubles a row.  No watermark drops late pitches:
a backfill processed months after capture is merged like any other row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from armslot.operators.incremental import compact_pitch_log, current_versions, merge_pitch_batch, pitch_log


def start_pitch_ingest(
    spark: SparkSession,
    stream: DataFrame,
    table_root: str,
    checkpoint: str,
    available_now: bool = True,
    compact_every: int = 50,
) -> StreamingQuery:
    """Start the upsert stream; ``available_now`` processes what has arrived
    and stops, otherwise it keeps running.  Every ``compact_every`` batches
    the table is snapshotted so reads stop scanning every earlier batch."""
    log = pitch_log(spark, table_root)

    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_pitch_batch(log, batch, batch_id)
        if compact_every and (batch_id + 1) % compact_every == 0:
            compact_pitch_log(log, batch_id)

    writer = stream.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_curated_pitches(spark: SparkSession, table_root: str) -> DataFrame:
    """The curated table: latest version of every pitch."""
    return current_versions(pitch_log(spark, table_root))
