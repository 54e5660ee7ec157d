"""Late-processing audit over the pitch stream.

Pitch versions processed more than a day after capture are stored with their
lag, in whatever order they are delivered.  Each micro-batch writes its late
rows under its own id, without those that earlier batches stored, so repeated
deliveries, restarts and replays add nothing twice and nothing is too late to
be recorded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType, TimestampType

from armslot.sources.batch_log import BatchLog

LATE_AFTER_HOURS = 24.0
LATE_SCHEMA = StructType(
    [
        StructField("pitch_id", StringType()),
        StructField("processed_at", TimestampType()),
        StructField("session_id", LongType()),
        StructField("captured_at", TimestampType()),
        StructField("lag_hours", DoubleType()),
    ]
)


def late_pitches(pitches: DataFrame, late_after_hours: float = LATE_AFTER_HOURS) -> DataFrame:
    """Distinct late versions of a batch with ``lag_hours``."""
    lag = (F.col("processed_at").cast("double") - F.col("captured_at").cast("double")) / F.lit(3600.0)
    late = pitches.where(F.col("captured_at").isNotNull()).withColumn("lag_hours", lag)
    late = late.where(F.col("lag_hours") > F.lit(late_after_hours)).dropDuplicates(["pitch_id", "processed_at"])
    return late.select(*LATE_SCHEMA.names)


def start_late_audit(stream: DataFrame, sink: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Store late versions below the folder ``sink``."""

    def store(batch: DataFrame, batch_id: int) -> None:
        log = BatchLog(batch.sparkSession, sink, LATE_SCHEMA)
        late = late_pitches(batch)
        low, high = late.agg(F.min("processed_at"), F.max("processed_at")).first()
        # Copies share their processing time: only that range of the sink is read.
        known = log.read(before=batch_id).where(F.col("processed_at").between(F.lit(low), F.lit(high)))
        new = late.join(known.select("pitch_id", "processed_at"), ["pitch_id", "processed_at"], "left_anti")
        log.write_batch(new, batch_id)

    writer = stream.writeStream.foreachBatch(store).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_late_audit(spark: SparkSession, sink: str) -> DataFrame:
    """The late versions of all committed batches."""
    return BatchLog(spark, sink, LATE_SCHEMA).read().drop("batch_id")
