"""Running validity counts over the pitch stream.

A streaming global aggregate keeps one running sum per rule in Spark's
checkpointed state store, so after a restart no row is counted twice.  Each
batch's complete result (six numbers) replaces the previous snapshot.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

RULES = ("null_speed", "speed_out_of_range", "null_pitch_type", "null_hand", "orphan_session", "null_captured_at")


def rule_flags(stream: DataFrame, sessions: DataFrame) -> DataFrame:
    """Per row, one 0/1 flag per rule (the session lookup is a stream-static
    left join against the distinct session ids)."""
    known = sessions.select("session_id").distinct().withColumn("_known", F.lit(True))
    rows = stream.join(known, "session_id", "left")
    speed = F.col("pitch_speed_mph")
    bad_speed = speed.isNull() | F.isnan(speed)
    flags = {
        "null_speed": bad_speed,
        "speed_out_of_range": ~bad_speed & ((speed <= 0) | (speed > 110)),
        "null_pitch_type": F.col("pitch_type").isNull(),
        "null_hand": F.col("p_throws").isNull(),
        "orphan_session": F.col("_known").isNull(),
        "null_captured_at": F.col("captured_at").isNull(),
    }
    return rows.select(*[F.coalesce(c, F.lit(False)).cast("long").alias(r) for r, c in flags.items()])


def running_counts(stream: DataFrame, sessions: DataFrame) -> DataFrame:
    """One streaming row of running sums per rule."""
    return rule_flags(stream, sessions).agg(*[F.sum(r).alias(r) for r in RULES])


def start_quality_counts(stream: DataFrame, sessions: DataFrame, sink: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep ``sink`` holding the latest counts as ``(rule, n)`` rows."""

    def publish(batch: DataFrame, batch_id: int) -> None:
        long = batch.select(F.inline(F.array(*[F.struct(F.lit(r).alias("rule"), F.col(r).cast("long").alias("n")) for r in RULES])))
        long.write.mode("overwrite").parquet(posixpath.join(sink, "snapshot"))

    writer = running_counts(stream, sessions).writeStream.outputMode("complete").foreachBatch(publish)
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_quality_counts(spark: SparkSession, sink: str) -> DataFrame:
    """Latest published counts; every rule appears, 0 if none."""
    snap = spark.read.parquet(posixpath.join(sink, "snapshot"))
    rules = spark.createDataFrame([(r,) for r in RULES], "rule string")
    return rules.join(snap, "rule", "left").select("rule", F.coalesce("n", F.lit(0).cast("long")).alias("n"))
