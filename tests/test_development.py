"""Trends, workload, shifts and reprocessing drift against pandas."""

import datetime as dt

import pandas as pd
import pytest

from armslot.plans import development
from tests import brute


@pytest.fixture(scope="module")
def tables(odd_dir):
    return brute.load(odd_dir)


@pytest.fixture(scope="module")
def fast(tables):
    rows = brute.session_means(tables)
    return rows[rows["pitch_type"].isin(["FF", "SI"])].copy()


def close(value):
    return None if value is None or pd.isna(value) else pytest.approx(value, rel=1e-9, abs=1e-9)


def test_metric_trend(spark, odd_dir, fast):
    metrics = ("pitch_speed_mph", "peak_rfd_lead", "session_weight")
    found = development.metric_trend_by_athlete(spark, odd_dir, metrics).collect()
    got = {(r.athlete_id, r.month, r.metric): (r.n, r.mean_value) for r in found}
    months = fast.groupby(["athlete_id", fast["session_date"].map(lambda d: d.replace(day=1))])
    want = {
        (int(who), month, m): (rows[m].notna().sum(), close(rows[m].astype(float).mean()))
        for (who, month), rows in months
        for m in metrics
    }
    assert len(found) == len(got) and got == want


def test_workload(spark, odd_dir, tables):
    rows = brute.latest(tables["pitch_metrics"])[["pitch_id", "session_id", "captured_at", "elbow_varus_moment"]]
    people = tables["sessions"][["session_id", "user_id"]].merge(tables["athletes"][["user_id", "athlete_id"]], on="user_id")
    rows = rows.merge(people.dropna(subset=["athlete_id"]), on="session_id")
    monday = [None if pd.isna(x) else x.date() - dt.timedelta(days=x.weekday()) for x in rows["captured_at"]]
    rows["week"] = pd.Series(monday, index=rows.index, dtype=object).where(rows["captured_at"].notna(), "none")
    want = {
        (int(who), None if week == "none" else week): (len(x), x["elbow_varus_moment"].notna().sum(), close(x["elbow_varus_moment"].mean()))
        for (who, week), x in rows.groupby(["athlete_id", "week"])
    }
    found = development.workload_by_week(spark, odd_dir).collect()
    got = {(r.athlete_id, r.week_start): (r.n_pitches, r.n_moments, r.mean_elbow_varus_moment) for r in found}
    assert len(found) == len(got) and got == want


def test_mechanics_shift(spark, odd_dir, fast):
    found = development.mechanics_shift_report(spark, odd_dir).where("measure = 'arm_angle'").collect()
    assert len(found) == len(fast)
    groups = dict(list(fast.groupby(["athlete_id", "p_throws", "pitch_type"])))
    for r in found:
        rows = groups[r.athlete_id, r.p_throws, r.pitch_type]
        before = rows.loc[rows["session_date"] < r.session_date, "arm_angle"].dropna().astype(float)
        sd = before.std() if before.nunique() != 1 or len(before) < 2 else 0.0
        assert (r.n_earlier, r.earlier_mean, r.earlier_sd) == (len(before), close(before.mean()), close(sd))
        shift = (r.value - before.mean()) / sd if r.value is not None and len(before) > 1 and sd > 0 else None
        assert r["shift"] == close(shift)


def test_reprocessing_drift(spark, odd_dir, tables):
    rows = tables["pitch_metrics"].drop_duplicates(["pitch_id", "processed_at"]).sort_values(["pitch_id", "processed_at"])
    want = {}
    for _, versions in rows.groupby("pitch_id"):
        listed = versions[["model_version", "arm_angle"]].to_dict("records")
        for old, new in zip(listed, listed[1:]):
            names = tuple(None if pd.isna(x["model_version"]) else x["model_version"] for x in (old, new))
            want.setdefault(names, []).append((old["arm_angle"], new["arm_angle"]))
    found = development.reprocessing_drift(spark, odd_dir).where("measure = 'arm_angle'").collect()
    assert {(r.from_version, r.to_version) for r in found} == set(want) and len(found) == len(want)
    for r in found:
        pairs = pd.DataFrame(want[r.from_version, r.to_version], columns=["old", "new"]).astype(float)
        change = (pairs["new"] - pairs["old"]).dropna()
        assert (r.n_pairs, r.n_compared) == (len(pairs), len(change))
        assert r.n_lost == (pairs["old"].notna() & pairs["new"].isna()).sum()
        assert r.n_gained == (pairs["old"].isna() & pairs["new"].notna()).sum()
        assert (r.mean_change, r.sd_change) == (close(change.mean()), close(change.std()))
