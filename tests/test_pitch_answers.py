"""Pitch-grain correlations and zoomed fits against NumPy."""

import numpy as np
import pytest

from armslot.plans import compare, within_subject
from tests import brute


@pytest.fixture(scope="module")
def tables(odd_dir):
    return brute.load(odd_dir)


@pytest.fixture(scope="module")
def pitches(tables):
    rows = brute.pitch_grain(tables)
    return rows[(rows["pitch_speed_mph"] >= 75) & rows["pitch_type"].isin(["FF", "SI"])]


@pytest.fixture(scope="module")
def zoomed(tables):
    rows = brute.cohort(brute.session_means(tables)).dropna(subset=["arm_angle", "pitch_speed_mph"])
    rows = rows[rows["arm_angle"].between(40, 60) & rows["pitch_speed_mph"].between(85, 95)]
    return rows["arm_angle"].to_numpy(float), rows["pitch_speed_mph"].to_numpy(float)


def r_of(rows, x, y="pitch_speed_mph"):
    rows = rows.dropna(subset=[x, y])
    return len(rows), pytest.approx(np.corrcoef(rows[x].astype(float), rows[y].astype(float))[0, 1]) if len(rows) > 2 else None


def test_pitch_level_correlation(spark, odd_dir, pitches):
    r = within_subject.pitch_level_correlation(spark, odd_dir).first()
    assert (r["n"], r["r"]) == r_of(pitches, "max_torso_rot_velo")


def test_correlation_by_level(spark, odd_dir, pitches):
    found = {r["playing_level"]: (r["n"], r["r"]) for r in within_subject.correlation_by_level(spark, odd_dir).collect()}
    levels = pitches["playing_level"].astype(object).where(pitches["playing_level"].notna(), "none")
    groups = {None if k == "none" else k: g for k, g in pitches.groupby(levels)}
    assert found.keys() == groups.keys()
    for level, rows in groups.items():
        n, r = r_of(rows, "arm_angle")
        assert found[level][0] == n and (r is None or found[level][1] == r)


def test_within_athlete_by_pitch_type(spark, odd_dir, pitches):
    for r in within_subject.within_athlete_by_pitch_type(spark, odd_dir).collect():
        rows = pitches[pitches["pitch_type"] == r["pitch_type"]].dropna(subset=["athlete_id", "max_torso_rot_velo"])
        assert (r["n_pitches"], r["n_athletes"]) == (len(rows), rows["athlete_id"].nunique())
        assert r["r"] == pytest.approx(brute.rmcorr_dummy(rows, "athlete_id", "max_torso_rot_velo", "pitch_speed_mph"), rel=1e-6)


def test_zoomed_fits(spark, odd_dir, zoomed):
    x, y = zoomed
    line = compare.zoomed_comparison(spark, odd_dir).first()
    slope, intercept = np.polyfit(x, y, 1)
    assert (line["n"], line["r"], line["slope"], line["intercept"]) == pytest.approx((len(x), np.corrcoef(x, y)[0, 1], slope, intercept), rel=1e-6)
    for r in compare.zoomed_model_report(spark, odd_dir).collect():
        fit = np.polynomial.Polynomial.fit(x, y, r["degree"])
        rest = 1 - ((y - fit(x)) ** 2).sum() / ((y - y.mean()) ** 2).sum()
        assert r["r2"] == pytest.approx(rest, abs=0.00051)
        coefs = fit.convert().coef
        assert [r[f"c{k}"] for k in range(r["degree"] + 1)] == pytest.approx(coefs.tolist(), abs=0.0051)
