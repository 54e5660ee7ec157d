"""The published set, and requests answered from it."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from armslot.plans import build, compare, publish, quality, requests
from tests import brute


@pytest.fixture(scope="module")
def published(spark, odd_dir):
    counts = {r["table_name"]: (r["n_rows"], r["n_pitches"]) for r in publish.publish_curated_tables(spark, odd_dir).collect()}
    return counts, publish.published_tables(spark, odd_dir)


def same(a, b):
    return a.exceptAll(b.select(*a.columns)).isEmpty() and b.select(*a.columns).exceptAll(a).isEmpty()


def test_set_holds_what_each_job_builds(spark, odd_dir, published):
    counts, tables = published
    assert same(tables["pitch_grain"], build.build_pitch_grain(spark, odd_dir))
    assert same(tables["session_means"], build.build_session_means(spark, odd_dir))
    assert same(tables["quarantine"], quality.quarantine_bad_pitches(spark, odd_dir))
    assert same(tables["quality_report"], quality.data_quality_report(spark, odd_dir))
    grain = brute.pitch_grain(brute.load(odd_dir))
    assert counts["pitch_grain"] == (len(grain), grain["pitch_id"].nunique())
    assert counts["session_means"] == (tables["session_means"].count(), len(grain.dropna(subset=brute.KEYS)))
    assert counts["quality_report"] == (13, None) and len(counts) == 4


@pytest.mark.parametrize("step", ["session_rollup", "data_quality_report", "_replace_pointer"])
def test_failed_run_leaves_the_last_set(spark, small_dir, odd_dir, tmp_path, monkeypatch, step):
    root = str(tmp_path / "set")
    publish.publish(spark, small_dir, root)
    before = {name: table.count() for name, table in publish.published_tables(spark, small_dir, root).items()}
    with monkeypatch.context() as broken:
        broken.setattr(publish, step, lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            publish.publish(spark, odd_dir, root)
    assert {name: table.count() for name, table in publish.published_tables(spark, small_dir, root).items()} == before
    publish.publish(spark, small_dir, root)
    assert {name: table.count() for name, table in publish.published_tables(spark, small_dir, root).items()} == before


def test_data_folders_do_not_share_tables(spark, small_dir, odd_dir):
    first = build.build_session_means(spark, small_dir)
    n = first.count()
    build.build_session_means(spark, odd_dir)
    assert first.count() == n


def test_comparisons(spark, odd_dir, published):
    sessions = published[1]["session_means"].toPandas()
    found = requests.comparison_requests(spark, odd_dir).collect()
    assert [r["request"] for r in found] == [1, 2, 3, 4]
    for r, q in zip(found, requests.COMPARISONS):
        rows = sessions[sessions["velo_bucket"].isin(q.cohort.velo_buckets)]
        if q.cohort.pitch_types is not None:
            rows = rows[rows["pitch_type"].isin(q.cohort.pitch_types)]
        x = rows[q.x].dropna()
        pct = round(100 * int((x < q.value).sum()) / len(x)) if q.value is not None and len(x) else None
        assert r["value_pct"] == pct
        rows = rows.dropna(subset=[q.x, q.y])
        if q.box:
            rows = rows[rows[q.x].between(*q.box[:2]) & rows[q.y].between(*q.box[2:])]
        assert r["n"] == len(rows)
        if len(rows) > 4:
            assert r["r"] == pytest.approx(np.corrcoef(rows[q.x], rows[q.y])[0, 1])
            scale = rows[q.x].mean()
            coefs = np.polyfit(rows[q.x] / scale, rows[q.y], q.degree)[::-1] / scale ** np.arange(q.degree + 1)
            assert [r[f"c{k}"] for k in range(q.degree + 1)] == pytest.approx(coefs.tolist(), rel=1e-5)
    assert found[3]["n"] == 0 and found[3]["r"] is None and found[3]["r2"] is None


def test_one_scan_serves_all_comparisons(spark, published, monkeypatch):
    scans = []
    keep = requests.materialized
    monkeypatch.setattr(requests, "materialized", lambda df: scans.append(df._jdf.queryExecution().optimizedPlan().toString()) or keep(df))
    requests.answer_comparisons(published[1]["session_means"], requests.COMPARISONS * 5)
    assert len(scans) == 1 and scans[0].count("Relation [") == 1


def test_a_request_equals_the_single_job(spark, odd_dir, published):
    one = requests.Comparison("max_shoulder_ir_velo", "pitch_speed_mph", degree=3)
    got = requests.answer_comparisons(published[1]["session_means"], [one]).first()
    want = compare.compare_metrics_summary(spark, odd_dir).where("degree = 3").first()
    assert [got[c] for c in ("n", "r", "c0", "c3", "r2")] == pytest.approx([want[c] for c in ("n", "r", "c0", "c3", "r2")])
