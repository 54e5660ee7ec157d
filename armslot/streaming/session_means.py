"""Session grain maintained from the pitch stream.

Every micro-batch folds its pitch versions into a :class:`SessionMeansState`,
which rewrites the groups they touch under Spark's batch id.  A restart replays
the unfinished batch without double counting, and the final state equals a batch
rebuild.  A reprocessed pitch leaves its old group and joins its new one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from armslot.operators.incremental import SessionMeansState


def start_session_means(
    spark: SparkSession,
    stream: DataFrame,
    state: SessionMeansState,
    checkpoint: str,
    available_now: bool = True,
    compact_every: int = 50,
) -> StreamingQuery:
    """Start the stream that keeps ``state`` up to date, snapshotting it every
    ``compact_every`` batches."""

    def fold(batch: DataFrame, batch_id: int) -> None:
        state.apply(batch, batch_id)
        if compact_every and (batch_id + 1) % compact_every == 0:
            state.compact(batch_id)

    writer = stream.writeStream.foreachBatch(fold).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_session_means(state: SessionMeansState) -> DataFrame:
    """Current session grain of the state."""
    return state.session_means()
