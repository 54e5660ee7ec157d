"""Regression, likeness, pooled levels, recent load and change points against
plain NumPy and pandas."""

import datetime as dt
import itertools

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from armslot.operators.change_points import best_cuts
from armslot.operators.neighbours import nearest_neighbours
from armslot.operators.regression import within_regression
from armslot.operators.resampling import correlation_intervals
from armslot.plans import athletes, compare, development, profiles, within_subject
from tests import brute


@pytest.fixture(scope="module")
def tables(odd_dir):
    return brute.load(odd_dir)


@pytest.fixture(scope="module")
def cohort(tables):
    return brute.cohort(brute.session_means(tables))


def test_speed_drivers_equal_a_fit_with_a_column_per_athlete(spark, odd_dir, tables):
    drivers = list(within_subject.DRIVERS)
    rows = brute.pitch_grain(tables)
    rows = rows[(rows["pitch_speed_mph"] >= 75) & rows["pitch_type"].isin(["FF", "SI"])].dropna(subset=["athlete_id", *drivers])
    people = pd.get_dummies(rows["athlete_id"]).to_numpy(float)
    design = np.column_stack([rows[drivers].to_numpy(float), people])
    y = rows["pitch_speed_mph"].to_numpy(float)
    coef = np.linalg.lstsq(design, y, rcond=None)[0]
    rest = y - design @ coef
    df = len(y) - people.shape[1] - len(drivers)
    error = np.sqrt(rest @ rest / df * np.diag(np.linalg.inv(design.T @ design)))
    found = {r["measure"]: r for r in within_subject.speed_drivers(spark, odd_dir).collect()}
    assert [found[m]["coef"] for m in drivers] == pytest.approx(coef[:9].tolist(), rel=1e-6)
    assert [found[m]["std_error"] for m in drivers] == pytest.approx(error[:9].tolist(), rel=1e-6)
    centred = y - people @ (people.T @ y / people.sum(axis=0))
    assert [r["r2"] for r in found.values()] == pytest.approx([1 - rest @ rest / (centred @ centred)] * 9)
    assert {(r["n_pitches"], r["n_athletes"]) for r in found.values()} == {(len(y), people.shape[1])}


def test_regression_ignores_subject_levels_and_refuses_dependent_measures(spark):
    draw = np.random.default_rng(1)
    x = draw.normal(size=(60, 2))
    rows = [(i % 4, float(a), float(b), float(a - 2 * b + e), float(a + b)) for i, ((a, b), e) in enumerate(zip(x, draw.normal(size=60)))]
    df = spark.createDataFrame(rows, "who int, a double, b double, y double, both double")
    plain = within_regression(df, "who", "y", ["a", "b"]).collect()
    moved = df.withColumn("a", F.when(F.col("who") == 1, F.col("a") + 1e6).otherwise(F.col("a")))
    for r, s in zip(plain, within_regression(moved, "who", "y", ["a", "b"]).collect()):
        assert (r["coef"], r["std_error"]) == pytest.approx((s["coef"], s["std_error"]), rel=1e-6)
    for measures in (["a", "b", "both"], ["a", "who"]):
        assert all(r["coef"] is None and r["r2"] is None for r in within_regression(df, "who", "y", measures).collect())
    none = within_regression(df.limit(0), "who", "y", ["a"]).first()
    assert (none["coef"], none["n_pitches"], none["n_athletes"]) == (None, 0, 0)


def test_neighbours_across_many_cells_are_exact(spark):
    draw = np.random.default_rng(2)
    at = np.round(draw.normal(size=(400, 3)), 1)
    at[50:80] = at[49]  # points that coincide
    df = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(at)], "id long, point array<double>")
    found = nearest_neighbours(df, 5, cell_points=20).orderBy("id", "rank").collect()
    distance = np.sqrt(((at[:, None] - at[None]) ** 2).sum(axis=2))
    np.fill_diagonal(distance, np.inf)
    best = np.argsort(distance, axis=1, kind="stable")[:, :5]
    assert [r["other"] for r in found] == best.ravel().tolist()
    assert [r["distance"] for r in found] == pytest.approx(np.take_along_axis(distance, best, 1).ravel().tolist())
    few = nearest_neighbours(df.where("id < 3"), 5).groupBy("id").count().collect()
    assert {tuple(r) for r in few} == {(0, 2), (1, 2), (2, 2)} and nearest_neighbours(df.limit(0)).isEmpty()


def test_similar_athletes(spark, odd_dir, cohort):
    means = cohort.groupby("athlete_id")[list(profiles.DELIVERY)].agg(lambda v: v.astype(float).mean()).dropna().sort_index()
    scaled = (means / means.std()).to_numpy(float)
    distance = np.sqrt(((scaled[:, None] - scaled[None]) ** 2).sum(axis=2))
    np.fill_diagonal(distance, np.inf)
    want = np.sort(distance, axis=1)[:, :5]
    found = profiles.similar_athletes(spark, odd_dir).orderBy("athlete_id", "rank").collect()
    assert [r["athlete_id"] for r in found] == np.repeat(means.index.to_numpy(), 5).tolist()
    assert [r["distance"] for r in found] == pytest.approx(want[np.isfinite(want)].tolist())


def test_pooled_levels(spark, odd_dir, cohort):
    found = profiles.athlete_levels_pooled(spark, odd_dir).where("measure = 'elbow_varus_moment'").collect()
    values = cohort.dropna(subset=["elbow_varus_moment"])
    groups = {int(a): g["elbow_varus_moment"].astype(float).to_numpy() for a, g in values.groupby("athlete_id")}
    n, m = np.array([len(g) for g in groups.values()]), np.array([g.mean() for g in groups.values()])
    total, k = n.sum(), len(n)
    within = sum(((g - g.mean()) ** 2).sum() for g in groups.values()) / (total - k)
    mean = (n * m).sum() / total
    between = max(0, ((n * (m - mean) ** 2).sum() / (k - 1) - within) / ((total - (n**2).sum() / total) / (k - 1)))
    trust = 1 / (between + within / n)
    centre = (m * trust).sum() / trust.sum()
    want = {a: (int(x), y, between * t, centre + between * t * (y - centre)) for a, x, y, t in zip(groups, n, m, trust)}
    got = {r["athlete_id"]: (r["n_values"], r["own_mean"], r["own_weight"], r["pooled_mean"]) for r in found}
    assert got.keys() == want.keys() and all(got[a] == pytest.approx(want[a]) for a in want)


def test_load_before_session(spark, odd_dir, tables):
    owner = tables["sessions"].merge(tables["athletes"][["user_id", "athlete_id"]].dropna(), on="user_id")
    pitches = brute.latest(tables["pitch_metrics"]).dropna(subset=["captured_at"]).merge(owner[["session_id", "athlete_id"]], on="session_id")
    day = pitches["captured_at"].dt.tz_localize(None).dt.floor("D") if pitches["captured_at"].dt.tz is not None else pitches["captured_at"].dt.floor("D")
    found = {r["session_id"]: r for r in development.load_before_session(spark, odd_dir).collect()}
    owner["date"] = owner["session_date"].map(brute.parse_date)
    owner = owner[owner["date"].notna()]
    assert found.keys() == set(owner["session_id"])
    for s in owner.itertuples():
        r, end = found[s.session_id], pd.Timestamp(s.date)
        mine = pitches["athlete_id"] == s.athlete_id
        for days in (7, 28):
            rows = pitches[mine & (day >= end - dt.timedelta(days=days)) & (day < end)]
            assert r[f"n_{days}"] == len(rows)
            mean = rows["elbow_varus_moment"].mean()
            assert r[f"mean_moment_{days}"] == (None if pd.isna(mean) else pytest.approx(mean))
        assert r["load_ratio"] == (pytest.approx(4 * r["n_7"] / r["n_28"]) if r["n_28"] else None)


def test_cuts_equal_all_segmentations():
    def cost(v, cuts):
        noise = np.sum(np.diff(v) ** 2) / (2 * (len(v) - 1))
        parts = [v[a:b] for a, b in zip(cuts, [*cuts[1:], len(v)])]
        return sum(((p - p.mean()) ** 2).sum() for p in parts) + 3 * np.log(len(v)) * noise * (len(cuts) - 1)

    draw = np.random.default_rng(3)
    for n in range(1, 13):
        v = draw.normal(size=n) + np.where(np.arange(n) >= n // 2, draw.choice([0, 6]), 0)
        allowed = [
            [0, *cuts] for size in range(n // 3 + 1) for cuts in itertools.combinations(range(3, n - 2), size)
            if all(b - a >= 3 for a, b in zip([0, *cuts], [*cuts, n]))
        ] or [[0]]
        assert cost(v, best_cuts(v)) == pytest.approx(min(cost(v, c) for c in allowed)) if n > 1 else best_cuts(v) == [0]
    assert best_cuts(np.full(50, 0.1)) == [0]
    assert best_cuts(np.repeat([1.0, 9.0, 4.0], 10) + draw.normal(size=30) / 10) == [0, 10, 20]


def test_change_points(spark, odd_dir, tables):
    rows = brute.session_means(tables)
    rows = rows[rows["pitch_type"].isin(["FF", "SI"])]
    found = development.mechanics_change_points(spark, odd_dir).where("measure = 'pitch_speed_mph'").orderBy("segment").collect()
    want = {}
    for key, series in rows.dropna(subset=["pitch_speed_mph"]).groupby(["athlete_id", "p_throws", "pitch_type"]):
        days = series.groupby("session_date")["pitch_speed_mph"].agg(lambda v: v.astype(float).mean()).sort_index()
        want[key] = days
    got = {}
    for r in found:
        got.setdefault((r["athlete_id"], r["p_throws"], r["pitch_type"]), []).append(r)
    assert got.keys() == want.keys()
    for key, segments in got.items():
        assert sum(s["n_dates"] for s in segments) == len(want[key]) and segments[0]["change"] is None
        for s, before in zip(segments, [None, *segments]):
            assert s["mean_value"] == pytest.approx(want[key][s["first_date"] : s["last_date"]].mean())
            assert before is None or s["change"] == pytest.approx(s["mean_value"] - before["mean_value"])


def test_speed_sketches(spark, odd_dir, tables):
    owner = tables["sessions"].merge(tables["athletes"][["user_id", "athlete_id"]].dropna(), on="user_id")
    rows = brute.latest(tables["pitch_metrics"]).dropna(subset=["captured_at"]).merge(owner[["session_id", "athlete_id"]], on="session_id")
    rows = rows[rows["pitch_type"].isin(["FF", "SI"]) & (rows["pitch_speed_mph"] > 0) & (rows["pitch_speed_mph"] <= 110)]
    found = {(r["first_month"], r["last_month"], r["athlete_id"]): r for r in athletes.athlete_speed_sketches(spark, odd_dir).collect()}
    seen = 0
    for first, last in athletes.YEARS:
        inside = rows[(rows["captured_at"].dt.year >= first.year) & (rows["captured_at"].dt.year <= last.year)]
        for who, speeds in inside.groupby("athlete_id")["pitch_speed_mph"]:
            r, v, seen = found[first, last, who], np.sort(speeds.to_numpy()), seen + 1
            assert (r["n"], r["max_speed"]) == (len(v), v[-1]) and r["p10"] <= r["p50"] <= r["p90"]
            for p in (0.1, 0.5, 0.9):
                value = r[f"p{round(100 * p)}"]
                ranks = np.searchsorted(v, value), np.searchsorted(v, value, side="right") - 1
                slack = 0.01 * len(v) + 1
                assert value in v and ranks[0] - slack <= p * (len(v) - 1) <= ranks[1] + slack
    assert seen == len(found)


def test_correlation_intervals(spark):
    draw = np.random.default_rng(7)
    who = np.repeat(np.arange(80), draw.integers(1, 9, 80))
    level = draw.normal(size=80)[who]
    x, y = level + draw.normal(size=len(who)), level + draw.normal(size=len(who))
    rows = [(int(w), float(a) if i % 11 else None, float(b), 3.0) for i, (w, a, b) in enumerate(zip(who, x, y))]
    df = spark.createDataFrame(rows, "who long, x double, y double, flat double")
    found = {r["metric"]: r for r in correlation_intervals(df, "who", "y", ["x", "flat"]).collect()}
    kept = np.arange(len(who)) % 11 > 0
    who, x, y = who[kept], x[kept], y[kept]
    groups = [np.flatnonzero(who == w) for w in np.unique(who)]
    drawn = []
    for _ in range(4000):
        rows = np.concatenate([groups[i] for i in draw.integers(0, len(groups), len(groups))])
        drawn.append(np.corrcoef(x[rows], y[rows])[0, 1])
    low, high = np.quantile(drawn, [0.025, 0.975])
    r = found["x"]
    assert (r["n_rows"], r["n_athletes"]) == (len(x), len(groups)) and r["r"] == pytest.approx(np.corrcoef(x, y)[0, 1])
    assert abs(r["low"] - low) < 0.1 * (high - low) and abs(r["high"] - high) < 0.1 * (high - low)
    assert (found["flat"]["r"], found["flat"]["low"]) == (None, None)
    again = {r["metric"]: r for r in correlation_intervals(df.repartition(5), "who", "y", ["x", "flat"]).collect()}
    assert again["x"]["low"] == pytest.approx(r["low"], rel=1e-9)


def test_correlation_confidence_covers_all_metrics(spark, odd_dir, cohort):
    found = {r["metric"]: r for r in compare.correlation_confidence(spark, odd_dir).collect()}
    assert len(found) == 34 and "pitch_speed_mph" not in found
    weight = found["session_weight"]
    assert (weight["n_rows"], weight["n_athletes"]) == (len(cohort), cohort["athlete_id"].nunique())
    assert all(r["low"] <= r["r"] <= r["high"] for r in found.values() if r["low"] is not None)
