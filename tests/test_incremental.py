import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from armslot import schemas
from armslot.operators import incremental
from armslot.operators.incremental import SessionMeansState, current_versions, merge_pitch_batch, pitch_log
from armslot.operators.versions import latest_versions
from armslot.plans import grains
from armslot.presets import SESSION_GRAIN_COLUMNS, SESSION_KEYS
from armslot.sources.tables import read_inputs
from armslot.streaming import audit, ingest, quality
from armslot.streaming.sources import pitch_stream


def _rows(df, key):
    return sorted((tuple(r[k] for k in key), r.asDict()) for r in df.collect())


def _split(pm, cuts):
    ts = F.col("processed_at")
    bounds = [None, *cuts, None]
    out = []
    for lo, hi in zip(bounds[:-1], bounds[1:]):
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (ts >= F.lit(lo))
        if hi is not None:
            cond = cond & (ts < F.lit(hi))
        out.append(pm.where(cond))
    return out


CUTS = [dt.datetime(y, 1, 1, tzinfo=dt.timezone.utc) for y in (2021, 2022, 2023, 2024)]


def test_merge_is_order_independent_and_idempotent(spark, odd_dir):
    t = read_inputs(spark, odd_dir)
    parts = _split(t["pitch_metrics"], CUTS)
    log = pitch_log(spark, tempfile.mkdtemp(prefix="merge-"))
    for bid, i in enumerate([3, 0, 4, 1, 2]):
        merge_pitch_batch(log, parts[i], bid)
    merge_pitch_batch(log, parts[1], 5)
    merge_pitch_batch(log, t["pitch_metrics"], 6)
    got = current_versions(log)
    want = latest_versions(t["pitch_metrics"])
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    assert log.high_watermark() == t["pitch_metrics"].agg(F.max("processed_at")).collect()[0][0]


def test_merge_reads_only_the_batch(spark, odd_dir, monkeypatch):
    log = pitch_log(spark, tempfile.mkdtemp(prefix="append-"))
    pitches = read_inputs(spark, odd_dir)["pitch_metrics"]
    merge_pitch_batch(log, pitches, 0)
    with monkeypatch.context() as patched:
        patched.setattr(log, "read", lambda *_: pytest.fail("stored pitches were read"))
        merge_pitch_batch(log, pitches, 1)
    assert current_versions(log).count() == latest_versions(pitches).count()


def test_refresh_equals_full_rebuild(spark, odd_dir):
    t = read_inputs(spark, odd_dir)
    state = SessionMeansState(spark, tempfile.mkdtemp(prefix="refresh-"), t["pitch_energy"], t["sessions"], t["athletes"])
    cut = F.lit(CUTS[-1]).cast("timestamp")
    state.apply(t["pitch_metrics"].where(F.col("processed_at") < cut), 0)
    later = t["pitch_metrics"].where(F.col("processed_at") >= cut)
    state.apply(later, 1)
    state.apply(later, 1)
    got = state.session_means().select(*SESSION_GRAIN_COLUMNS)
    want = grains.session_means(spark, odd_dir)
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_streams_survive_restart(spark, odd_dir):
    t = read_inputs(spark, odd_dir)
    root = tempfile.mkdtemp(prefix="stream-")
    incoming = os.path.join(root, "incoming")
    parts = _split(t["pitch_metrics"], CUTS)
    table, ck1 = os.path.join(root, "curated"), os.path.join(root, "ck1")
    sink, ck2 = os.path.join(root, "audit"), os.path.join(root, "ck2")
    qsink, ck3 = os.path.join(root, "quality"), os.path.join(root, "ck3")
    for half in (parts[:2], parts[2:]):
        for p in half:
            p.write.mode("append").parquet(incoming)
        ingest.start_pitch_ingest(spark, pitch_stream(spark, incoming, 3), table, ck1).awaitTermination()
        audit.start_late_audit(pitch_stream(spark, incoming, 3), sink, ck2).awaitTermination()
        quality.start_quality_counts(pitch_stream(spark, incoming, 3), t["sessions"], qsink, ck3).awaitTermination()
    curated = ingest.read_curated_pitches(spark, table)
    want = latest_versions(t["pitch_metrics"])
    assert curated.exceptAll(want).count() == 0 and want.exceptAll(curated).count() == 0
    late = audit.read_late_audit(spark, sink)
    pm = t["pitch_metrics"]
    lag = (F.col("processed_at").cast("double") - F.col("captured_at").cast("double")) / 3600.0
    expect = pm.where(F.col("captured_at").isNotNull() & (lag > 24)).select("pitch_id", "processed_at").distinct()
    assert late.count() == expect.count() == late.select("pitch_id", "processed_at").distinct().count()
    counts = {r["rule"]: r["n"] for r in quality.read_quality_counts(spark, qsink).collect()}
    assert counts["null_pitch_type"] == pm.where(F.col("pitch_type").isNull()).count()
    assert counts["null_speed"] == pm.where(F.col("pitch_speed_mph").isNull() | F.isnan("pitch_speed_mph")).count()
    assert len(counts) == 6


def test_compaction_keeps_results(spark, odd_dir):
    t = read_inputs(spark, odd_dir)
    parts = _split(t["pitch_metrics"], CUTS)
    state = SessionMeansState(spark, tempfile.mkdtemp(prefix="compact-"), t["pitch_energy"], t["sessions"], t["athletes"])
    for bid, p in enumerate(parts[:3]):
        state.apply(p, bid)
    state.compact()
    for bid, p in enumerate(parts[3:], start=3):
        state.apply(p, bid)
    state.apply(parts[4], 4)
    assert state.pitches.snapshots() == [2] and state.groups.snapshots() == [2]
    got = state.session_means().select(*SESSION_GRAIN_COLUMNS)
    want = grains.session_means(spark, odd_dir)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    curated = current_versions(state.pitches)
    latest = latest_versions(t["pitch_metrics"])
    assert curated.exceptAll(latest).count() == 0 and latest.exceptAll(curated).count() == 0


def test_untouched_groups_are_not_rewritten(spark, odd_dir):
    t = read_inputs(spark, odd_dir)
    state = SessionMeansState(spark, tempfile.mkdtemp(prefix="touched-"), t["pitch_energy"], t["sessions"], t["athletes"])
    state.apply(t["pitch_metrics"], 0)
    before = state.session_means()
    one = before.where(F.col("pitch_speed_mph").isNotNull()).orderBy(*SESSION_KEYS).first()
    grain = grains.pitch_grain(spark, odd_dir)
    for key in SESSION_KEYS:
        grain = grain.where(F.col(key) == F.lit(one[key]))
    # Made up for the test: all pitches of one group arrive again, as another type.
    moved = latest_versions(t["pitch_metrics"]).join(grain.select("pitch_id"), "pitch_id", "left_semi")
    moved = moved.withColumn("pitch_type", F.lit("KN")).withColumn("processed_at", F.lit(dt.datetime(2026, 1, 1)).cast("timestamp"))
    state.apply(moved, 1)
    written = state.groups.read().where("batch_id = 1").select("pitch_type", "_removed").collect()
    assert sorted(map(tuple, written)) == sorted([(one["pitch_type"], True), ("KN", False)])
    assert state.session_means().count() == before.count()


def test_a_reprocessed_pitch_changes_sums_without_the_others(spark, monkeypatch):
    # Made up for the test: three pitches of one session, one of them processed again.
    def table(name, *rows):
        return spark.createDataFrame([tuple(r.get(f.name) for f in schemas.TABLES[name]) for r in rows], schemas.TABLES[name])

    def pitch(i, speed, day):
        at = dt.datetime(2024, 5, day)
        return {"pitch_id": f"p{i}", "processed_at": at, "session_id": 1, "p_throws": "R", "pitch_type": "FF", "pitch_speed_mph": speed}

    sessions = table("sessions", {"session_id": 1, "user_id": 1, "session_date": "2024-05-01", "session_mass_kg": 90.0})
    athletes = table("athletes", {"user_id": 1, "athlete_id": 1, "name": "A", "created_at": dt.datetime(2024, 1, 1)})
    state = SessionMeansState(spark, tempfile.mkdtemp(prefix="sums-"), table("pitch_energy"), sessions, athletes)
    state.apply(table("pitch_metrics", *[pitch(i, 90.0 + i, 2) for i in range(3)]), 0)
    summed, keep = [], incremental.rollup_sums
    monkeypatch.setattr(incremental, "rollup_sums", lambda rows, keys: summed.append(rows.count()) or keep(rows, keys))
    state.apply(table("pitch_metrics", pitch(0, 96.0, 3), pitch(1, 50.0, 1)), 1)
    assert summed == [1, 1]
    assert [r["pitch_speed_mph"] for r in state.session_means().collect()] == [93.0]
