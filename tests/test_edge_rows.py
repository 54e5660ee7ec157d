"""Constant, missing and spaced values, and deliveries out of order."""

import datetime as dt
import posixpath

import pytest

from armslot import schemas
from armslot.operators import density, moments, within_subject
from armslot.sources.csv_export import export_csv
from armslot.streaming import audit
from armslot.streaming.sources import pitch_stream


def test_fits_of_a_constant_are_null(spark):
    rows = [(float(i), 90.1) for i in range(7)]
    df = spark.createDataFrame(rows, "x double, y double").coalesce(1)
    line = moments.pair_stats(df, "x", "y").first()
    assert (line.n, line.r, line.slope, line.r2) == (7, None, None, None)
    for fit in moments.polynomial_fits(spark, df, "x", "y").collect():
        assert (fit.n, fit.r, fit.c0, fit.r2) == (7, None, None, None)


def test_matrix_keeps_pairs_without_rows_and_nulls_constants(spark):
    rows = [(i % 2, float(i), 90.1, 2.0 * i, None) for i in range(9)]
    df = spark.createDataFrame(rows, "who int, a double, b double, c double, d double")
    found = {(r.metric_x, r.metric_y): (r.n, r.r) for r in within_subject.correlation_matrix(df, "abcd").collect()}
    assert len(found) == 6
    assert found["a", "b"] == (9, None)
    assert found["a", "c"] == (9, pytest.approx(1.0))
    assert found["a", "d"] == (0, None)
    repeated = within_subject.rmcorr_matrix(df, "who", "abcd").collect()
    found = {(r.metric_x, r.metric_y): (r.n_pitches, r.n_athletes, r.r) for r in repeated}
    assert found["a", "b"] == (9, 2, None)
    assert found["a", "c"] == (9, 2, pytest.approx(1.0))
    assert found["c", "d"] == (0, 0, None)


def test_density_of_equal_values_is_the_same_everywhere(spark):
    df = spark.createDataFrame([(0.5,)] * 10, "v double")
    found = {round(r.density, 12) for r in density.kernel_density(spark, df, "v").collect()}
    assert len(found) == 1 and found.pop() > 0


def test_csv_keeps_outer_spaces(spark, tmp_path):
    rows = [(" Ann ",), ("Bo\t",), (None,)]
    df = spark.createDataFrame(rows, "name string")
    assert {r.name for r in export_csv(df, str(tmp_path / "csv")).collect()} == {" Ann ", "Bo\t", None}


def test_late_audit_accepts_newest_first(spark, tmp_path):
    start = dt.datetime(2024, 1, 1)
    names = schemas.PITCH_METRICS.names

    def pitch(i, months):
        known = {"pitch_id": str(i), "session_id": i, "captured_at": start}
        known["processed_at"] = start + dt.timedelta(days=30 * months)
        return tuple(known.get(c) for c in names)

    incoming, sink, state = (str(tmp_path / x) for x in ("incoming", "sink", "state"))
    # Newest first, each batch with a copy of a row delivered before it.
    for batch in ([pitch(1, 9)], [pitch(2, 5), pitch(1, 9)], [pitch(3, 1), pitch(2, 5)]):
        df = spark.createDataFrame(batch, schemas.PITCH_METRICS).coalesce(1)
        df.write.mode("append").parquet(posixpath.join(incoming, "files"))
        stream = pitch_stream(spark, posixpath.join(incoming, "files"), 1)
        audit.start_late_audit(stream, sink, state).awaitTermination()
    found = sorted((r.pitch_id, r.lag_hours) for r in audit.read_late_audit(spark, sink).collect())
    assert found == [("1", 6480.0), ("2", 3600.0), ("3", 720.0)]
