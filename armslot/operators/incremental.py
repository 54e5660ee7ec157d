"""Incremental maintenance of the curated pitch versions and the session grain.

The curated pitch table is a batch log of pitch versions read as "latest
version per pitch".  The session grain is stored as its rows, next to exact sums
for each session, hand and pitch type.  A batch of deliveries adds its new
versions to those sums and takes the replaced ones off, so stored pitches are
not read again, however many a session has.  Groups of the athletes and dates it
touches follow from the sums; rows that came out different are written, or a
marker for a group that lost all its pitches.  Replaying a batch (same id)
writes the same rows again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType

from armslot import schemas
from armslot.operators.enrich import build_session_means, clean_doubles, session_dimension
from armslot.operators.rollup import means_from_sums, merge_sums, rollup_sums
from armslot.operators.versions import latest_versions, latest_versions_grouped
from armslot.plans.grains import materialized
from armslot.presets import ENERGY_MEASURES, SESSION_KEYS
from armslot.session import compile_wide_rows
from armslot.sources.batch_log import BatchLog


def pitch_log(spark, root: str) -> BatchLog:
    """Batch log of curated pitch versions (pitch_metrics schema)."""
    return BatchLog(spark, root, schemas.PITCH_METRICS)


def current_versions(log: BatchLog, before: int | None = None) -> DataFrame:
    """Latest stored version of every pitch (merge on read)."""
    return latest_versions(log.read(before).drop("batch_id"))


def compact_pitch_log(log: BatchLog, upto: int | None = None) -> int | None:
    """Snapshot the latest version of every pitch up to batch ``upto``."""
    return log.compact(latest_versions, upto)


def merge_pitch_batch(log: BatchLog, batch: DataFrame, batch_id: int) -> None:
    """Upsert one batch of raw pitch rows into the curated version log.

    The batch's latest version of each pitch is appended without reading what
    is stored, so the cost follows the batch and not the table; readers and
    snapshots keep the latest version over all batches.  A replay of
    ``batch_id`` replaces the same rows.
    """
    log.write_batch(latest_versions(batch), batch_id)


# The parts of the session key that a session fixes; hand and pitch type come
# from its pitches.
_OWNER = ["athlete_id", "name", "session_date", "session_weight"]
_PART = ["session_id", "p_throws", "pitch_type"]
_REMOVED = "_removed"


def _taken_off(sums: DataFrame) -> DataFrame:
    """Group state that removes what ``sums`` added."""
    return sums.select(*_PART, *[(-F.col(c)).alias(c) for c in sums.columns if c not in _PART])


class SessionMeansState:
    """Curated pitch versions and the stored session grain under one root."""

    def __init__(self, spark, root: str, pitch_energy: DataFrame, sessions: DataFrame, athletes: DataFrame):
        root = root.rstrip("/")
        self.pitches = pitch_log(spark, root + "/pitches")
        self.energy, self.sessions, self.athletes = pitch_energy, sessions, athletes
        # The pitches' files also hold the energy values that went into the sums.
        rated = StructType([*schemas.PITCH_METRICS, *[pitch_energy.schema[m] for m in ENERGY_MEASURES]])
        self.rated = BatchLog(spark, root + "/pitches", rated)
        self.sums = BatchLog(spark, root + "/sums", rollup_sums(spark.createDataFrame([], rated), _PART).schema)
        empty = spark.createDataFrame([], schemas.PITCH_METRICS)
        grain = build_session_means(empty, pitch_energy, sessions, athletes).schema
        self.groups = BatchLog(spark, root + "/groups", StructType([*grain, StructField(_REMOVED, BooleanType())]))

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Fold one batch of raw pitch rows into the state (idempotent per id)."""
        compile_wide_rows(batch.sparkSession)
        compile_wide_rows(self.pitches.spark)
        energy = self.energy.select("pitch_id", *ENERGY_MEASURES, "processed_at").join(batch.select("pitch_id"), "pitch_id", "left_semi")
        energy = latest_versions_grouped(energy).drop("processed_at")
        self.rated.write_batch(latest_versions(batch).join(energy, "pitch_id", "left"), batch_id)
        parts = materialized(self._changed_sums(batch_id))
        held = self._latest_sums(batch_id, parts)
        self.sums.write_batch(merge_sums(parts.unionByName(held), _PART), batch_id, order_col=None)

        owners = session_dimension(self.sessions, self.athletes).select("session_id", *_OWNER).dropna()
        touched = materialized(owners.join(parts, "session_id", "left_semi").select(*_OWNER).distinct())
        # Sessions of one athlete, date and weight share their groups.
        related = materialized(owners.join(touched, _OWNER, "left_semi"))
        sums = self._latest_sums(batch_id + 1, related, ["session_id"]).join(related, "session_id").drop("session_id")
        means = materialized(means_from_sums(merge_sums(sums)))
        before = materialized(self.session_means(batch_id).join(touched, _OWNER, "left_semi").select(*means.columns))
        rest = [c for c in means.columns if c not in SESSION_KEYS]
        held = before.select(*SESSION_KEYS, F.struct(*rest).alias("_held"))
        changed = means.join(held, list(SESSION_KEYS), "left").where(~F.struct(*rest).eqNullSafe(F.col("_held")))
        changed = changed.drop("_held").withColumn(_REMOVED, F.lit(False))
        emptied = before.join(means, list(SESSION_KEYS), "left_anti").withColumn(_REMOVED, F.lit(True))
        self.groups.write_batch(changed.unionByName(emptied), batch_id, order_col=None)

    def _changed_sums(self, batch_id: int) -> DataFrame:
        """What a written batch adds to the sums and takes off them."""
        new, stored = self.rated.batch(batch_id), self.rated.read(batch_id).drop("batch_id")
        # Few pitches are replaced: only those are looked up with all their values.
        again = stored.select("pitch_id", "processed_at").join(new.select("pitch_id"), "pitch_id", "left_semi")
        known = materialized(again.groupBy("pitch_id").agg(F.max("processed_at").alias("_known")))
        added = new.join(known, "pitch_id", "left").where(F.col("_known").isNull() | (F.col("processed_at") > F.col("_known")))
        later = known.join(new.select("pitch_id", F.col("processed_at").alias("_later")), "pitch_id").where("_later > _known")
        later = materialized(later.select("pitch_id", F.col("_known").alias("processed_at")))
        replaced = latest_versions(stored.join(later, ["pitch_id", "processed_at"], "left_semi"))
        added, replaced = (rollup_sums(clean_doubles(rows), _PART) for rows in (added, replaced))
        return added.unionByName(_taken_off(replaced))

    def _latest_sums(self, before: int, wanted: DataFrame, keys: Sequence[str] = _PART) -> DataFrame:
        """Stored sums of the batches below ``before`` whose ``keys`` are in ``wanted``."""
        stored = self.sums.read(before)
        # A batch has one row for each part, so the first one needs no search for the last.
        several = len([i for i in self.sums.committed_ids() if i < before]) > 1
        stored = stored.join(wanted, list(keys), "left_semi")
        return (latest_versions(stored, _PART, "batch_id") if several else stored).drop("batch_id")

    def compact(self, upto: int | None = None) -> None:
        """Snapshot all logs up to batch ``upto`` (default: the last one), so
        reads and later batches no longer scan every earlier batch."""
        self.rated.compact(latest_versions, upto)
        self.sums.compact(lambda rows: latest_versions(rows, _PART, "batch_id"), upto)
        self.groups.compact(self._current, upto)

    @staticmethod
    def _current(rows: DataFrame) -> DataFrame:
        return latest_versions(rows, SESSION_KEYS, "batch_id").where(~F.col(_REMOVED))

    def session_means(self, before: int | None = None) -> DataFrame:
        """The stored session grain (that of the batches below ``before``): the
        last row written for each key."""
        return self._current(self.groups.read(before)).drop(_REMOVED, "batch_id")
