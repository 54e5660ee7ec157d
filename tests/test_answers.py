"""Chart lookups and grouped answers against pandas, row by row."""

import numpy as np
import pytest

from armslot.plans import compare
from tests import brute


@pytest.fixture(scope="module")
def sessions(odd_dir):
    return brute.session_means(brute.load(odd_dir))


@pytest.fixture(scope="module")
def cohort(sessions):
    return brute.cohort(sessions)


def closest(rows, x, y, probe):
    rows = rows.dropna(subset=[x, y])
    distance = np.hypot((rows[x].astype(float) - probe[0]) * 4, (rows[y].astype(float) - probe[1]) * 10)
    rows = rows.assign(dist=distance)
    order = ["dist", "athlete_id", "session_date", "p_throws", "pitch_type", "session_weight", "name"]
    return rows[rows["dist"] <= 20].sort_values(order)


def test_nearest_row(spark, odd_dir, cohort):
    want = closest(cohort, "arm_angle", "pitch_speed_mph", (45, 90))
    found = compare.nearest_row(spark, odd_dir).collect()
    assert len(found) == min(1, len(want))
    for r in found:
        w = want.iloc[0]
        assert [r[k] for k in brute.KEYS] == [w[k] for k in brute.KEYS]
        assert (r["x"], r["y"], r["dist"]) == pytest.approx((w["arm_angle"], w["pitch_speed_mph"], w["dist"]))


def test_fitted_curves(spark, odd_dir, cohort):
    rows = cohort.dropna(subset=["arm_angle", "pitch_speed_mph"])
    x, y = rows["arm_angle"].to_numpy(float), rows["pitch_speed_mph"].to_numpy(float)
    grid = np.linspace(x.min(), x.max(), 80)
    found = compare.fitted_curves(spark, odd_dir).orderBy("degree", "k").collect()
    want = np.concatenate([np.polynomial.Polynomial.fit(x, y, d)(grid) for d in (1, 2, 3)])
    assert [r["x"] for r in found] == pytest.approx(np.tile(grid, 3).tolist())
    assert [r["y_hat"] for r in found] == pytest.approx(want.tolist(), rel=1e-7)


@pytest.mark.parametrize("job, group", [(compare.correlation_by_bucket, "velo_bucket"), (compare.fits_by_pitch_type, "pitch_type")])
def test_grouped_lines(spark, odd_dir, sessions, job, group):
    rows = sessions[sessions["pitch_type"].isin(["FF", "SI"])] if group == "velo_bucket" else sessions[sessions["velo_bucket"].isin(brute.DEFAULT)]
    found = {r[group]: r for r in job(spark, odd_dir).collect()}
    groups = dict(list(rows.groupby(group)))
    assert found.keys() == groups.keys()
    for key, part in groups.items():
        part = part.dropna(subset=["arm_angle", "pitch_speed_mph"])
        x, y, r = part["arm_angle"].to_numpy(float), part["pitch_speed_mph"].to_numpy(float), found[key]
        assert r["n"] == len(x)
        if len(x) > 2:
            slope, intercept = np.polyfit(x, y, 1)
            assert (r["r"], r["slope"], r["intercept"]) == pytest.approx((np.corrcoef(x, y)[0, 1], slope, intercept), rel=1e-6)
