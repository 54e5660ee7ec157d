import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from armslot.operators import density, moments, quantiles, ranking, within_subject
from armslot.plans import compare
from armslot.plans import within_subject as wsplan
from tests import brute


@pytest.fixture(scope="module")
def odd_cohort(odd_dir):
    return brute.cohort(brute.session_means(brute.load(odd_dir)))


def test_default_comparison(spark, odd_dir, odd_cohort):
    row = compare.default_metric_comparison(spark, odd_dir).collect()[0]
    c = odd_cohort.dropna(subset=["arm_angle", "pitch_speed_mph"])
    assert row["n"] == len(c)
    r = np.corrcoef(c["arm_angle"], c["pitch_speed_mph"])[0, 1]
    slope, intercept = np.polyfit(c["arm_angle"], c["pitch_speed_mph"], 1)
    assert row["r"] == pytest.approx(r, rel=1e-10)
    assert row["slope"] == pytest.approx(slope, rel=1e-9)
    assert row["intercept"] == pytest.approx(intercept, rel=1e-9)
    assert row["r2"] == pytest.approx(r * r, rel=1e-10)


def test_pair_stats_degenerate(spark):
    const = spark.createDataFrame([(1.0, 2.0), (1.0, 3.0)], "x double, y double")
    assert moments.pair_stats(const, "x", "y").collect()[0].asDict() == {"n": 2, "r": None, "intercept": None, "slope": None, "r2": None}
    empty = spark.createDataFrame([], "x double, y double")
    assert moments.pair_stats(empty, "x", "y").collect()[0]["n"] == 0


def test_polynomial_fits_match_numpy(spark, odd_dir, odd_cohort):
    got = {r["degree"]: r for r in compare.compare_metrics_summary(spark, odd_dir).collect()}
    c = odd_cohort.dropna(subset=["max_shoulder_ir_velo", "pitch_speed_mph"])
    x, y = c["max_shoulder_ir_velo"].to_numpy(float), c["pitch_speed_mph"].to_numpy(float)
    last = -1
    for d in (1, 2, 3):
        coef = np.polynomial.polynomial.polyfit(x, y, d)
        yhat = np.polynomial.polynomial.polyval(x, coef)
        r2 = 1 - ((y - yhat) ** 2).sum() / ((y - y.mean()) ** 2).sum()
        row = got[d]
        for i in range(d + 1):
            assert row[f"c{i}"] == pytest.approx(coef[i], rel=1e-6, abs=1e-12)
        assert row["r2"] == pytest.approx(r2, rel=1e-9)
        assert row["r2"] >= last
        last = row["r2"]


def test_polynomial_fit_on_cubic_points(spark):
    # x = 0..4 with y = x^3: the cubic is exact, lower degrees are not.
    df = spark.createDataFrame([(float(i), float(i**3)) for i in range(5)], "x double, y double")
    rows = {r["degree"]: r for r in moments.polynomial_fits(spark, df, "x", "y").collect()}
    assert [rows[1]["c0"], rows[1]["c1"]] == pytest.approx([-10.8, 15.4])
    assert rows[1]["r2"] == pytest.approx(0.821, abs=5e-4)
    assert [rows[2][f"c{i}"] for i in range(3)] == pytest.approx([1.2, -8.6, 6.0])
    assert [rows[3][f"c{i}"] for i in range(4)] == pytest.approx([0, 0, 0, 1], abs=1e-9)
    assert rows[3]["r2"] == pytest.approx(1.0)


def test_fit_needs_more_distinct_x_than_degree(spark):
    df = spark.createDataFrame([(1.0, 1.0), (2.0, 3.0), (2.0, 2.0), (1.0, 0.5)], "x double, y double")
    rows = {r["degree"]: r for r in moments.polynomial_fits(spark, df, "x", "y").collect()}
    assert rows[1]["c1"] is not None
    assert rows[2]["c0"] is None and rows[2]["r2"] is None
    assert rows[3]["c0"] is None


def test_model_report_rounding(spark):
    fits = spark.createDataFrame(
        [(1, 10, 0.5, 1.23456, 0.0004999, None, None, 0.12345), (2, 10, 0.5, 1.235, 0.123455, 9e-9, None, 0.5)],
        moments.FIT_SCHEMA,
    )
    r = {x["degree"]: x for x in moments.model_report(fits).collect()}
    assert (r[1]["c0"], r[1]["c1"], r[1]["r2"]) == (1.235, 0.0, 0.123)
    assert (r[2]["c0"], r[2]["c1"], r[2]["c2"]) == (1.24, 0.12346, 0.0)


def test_quantiles_small_cases(spark):
    df = spark.createDataFrame([(float(v),) for v in (10, 20, 30, 40, 50)] + [(None,)], "v double")
    row = quantiles.exact_quantiles(df, "v").collect()[0]
    assert [row[quantiles.prob_name(p)] for p in (0.05, 0.1, 0.25, 0.5, 0.75, 0.9, 0.95)] == pytest.approx([12, 14, 20, 30, 40, 46, 48])
    assert (row["n"], row["n_missing"]) == (5, 1)
    empty = quantiles.exact_quantiles(spark.createDataFrame([], "v double"), "v").collect()[0]
    assert empty["n"] == 0 and empty["p50"] is None


def test_percentile_rank_counts_ties(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (2.0,), (3.0,), (None,)], "v double")
    got = sorted((r["v"], r["v_pct"]) for r in ranking.percentile_rank(df, ["v"]).collect() if r["v"] is not None)
    assert got == [(1.0, 25), (2.0, 75), (2.0, 75), (3.0, 100)]


def test_running_counts_span_many_buckets(spark):
    vals = [(-1000.5,), (-2.0,), (0.0,), (1e-300,), (0.75,), (1.0,), (1.0,), (2.0,), (1024.0,), (1025.0,), (7.5e9,)]
    rc = {r["v"]: r["cum"] for r in ranking.running_counts(spark.createDataFrame(vals, "v double"), [], "v").collect()}
    srt = sorted(v[0] for v in vals)
    for v, c in rc.items():
        assert c == sum(1 for s in srt if s <= v)


def test_density_needs_two_values(spark):
    one = spark.createDataFrame([(3.0,)], "v double")
    assert density.kernel_density(spark, one, "v").count() == 0


def test_rmcorr_matches_dummy_variable_fit(spark, odd_dir):
    row = wsplan.within_athlete_correlation(spark, odd_dir).collect()[0]
    g = brute.pitch_grain(brute.load(odd_dir))
    pitches = g[(g["pitch_speed_mph"] >= 75) & g["pitch_type"].isin(["FF", "SI"])].dropna(subset=["athlete_id", "max_torso_rot_velo", "pitch_speed_mph"])
    assert row["n_pitches"] == len(pitches)
    assert row["n_athletes"] == pitches["athlete_id"].nunique()
    assert row["df"] == len(pitches) - pitches["athlete_id"].nunique() - 1
    assert row["r"] == pytest.approx(brute.rmcorr_dummy(pitches, "athlete_id", "max_torso_rot_velo", "pitch_speed_mph"), rel=1e-8)


def test_rmcorr_ignores_subject_offsets(spark):
    rows = [(s, float(i), 2.0 * i + (i % 3)) for s in range(4) for i in range(6)]
    df = spark.createDataFrame(rows, "s long, x double, y double")
    shifted = df.withColumn("x", F.col("x") + F.col("s") * 100.0).withColumn("y", F.col("y") - F.col("s") * 7.0)
    a = within_subject.rmcorr(df, "s", "x", "y").collect()[0]["r"]
    b = within_subject.rmcorr(shifted, "s", "x", "y").collect()[0]["r"]
    assert a == pytest.approx(b, rel=1e-12)


def test_rmcorr_matrix_and_correlation_matrix_pairs(spark, odd_dir, odd_cohort):
    cm = {(r["metric_x"], r["metric_y"]): r for r in compare.correlation_matrix(spark, odd_dir).collect()}
    assert len(cm) == 35 * 34 // 2
    a, b = "arm_angle", "elbow_varus_moment"
    c = odd_cohort.dropna(subset=[a, b])
    assert cm[(a, b)]["n"] == len(c)
    assert cm[(a, b)]["r"] == pytest.approx(np.corrcoef(c[a], c[b])[0, 1], rel=1e-9)
    rm = {(r["metric_x"], r["metric_y"]): r for r in wsplan.rmcorr_matrix(spark, odd_dir).collect()}
    assert len(rm) == 34 * 33 // 2
    one = wsplan.within_athlete_correlation(spark, odd_dir).collect()[0]
    pair = rm[("max_torso_rot_velo", "pitch_speed_mph")]
    assert (pair["n_pitches"], pair["n_athletes"]) == (one["n_pitches"], one["n_athletes"])
    assert pair["r"] == pytest.approx(one["r"], rel=1e-9)


def test_rmcorr_inference_against_tables():
    # t = 2.228 with 10 df is the two-sided 5% point of Student's t.
    assert within_subject.student_t_sf2(2.228138852, 10) == pytest.approx(0.05, rel=1e-6)
    out = within_subject.rmcorr_inference(0.5, 30)
    assert out["ci_low"] < 0.5 < out["ci_high"]
    assert within_subject.rmcorr_inference(1.0, 30)["p_value"] is None


def test_quantiles_and_ranks_keep_a_null_group(spark):
    df = spark.createDataFrame([(None, 1.0), (None, 3.0), ("a", 2.0), ("a", None)], "g string, v double")
    q = {r["g"]: r for r in quantiles.exact_quantiles(df, "v", (0.5,), ["g"]).collect()}
    assert q[None]["p50"] == 2.0 and q[None]["n"] == 2
    assert q["a"]["p50"] == 2.0 and q["a"]["n_missing"] == 1
    rc = {(r["g"], r["v"]): r["cum"] for r in ranking.running_counts(df, ["g"], "v").collect()}
    assert rc == {(None, 1.0): 1, (None, 3.0): 2, ("a", 2.0): 1}


def test_density_far_grid_points_are_zero(spark):
    # A tight cluster plus two distant outliers: the bandwidth is small, so
    # grid points between them are far beyond every kernel and must still
    # appear, with density 0.
    vals = [(i * 0.01,) for i in range(40)] + [(1000.0,), (1000.5,)]
    df = spark.createDataFrame(vals, "v double")
    rows = sorted(density.kernel_density(spark, df, "v").collect(), key=lambda r: r["k"])
    assert [r["k"] for r in rows] == list(range(512))
    v = np.array([x[0] for x in vals])
    n, sd = len(v), v.std(ddof=1)
    iqr = brute.type7(v, 0.75) - brute.type7(v, 0.25)
    h = 0.9 * min(sd, iqr / 1.34) * n ** (-0.2)
    # The grid is checked against linspace; the densities are evaluated at the
    # job's own grid points, since far in the tails one ulp of x changes them.
    grid = np.array([r["x"] for r in rows])
    assert np.allclose(grid, np.linspace(v.min(), v.max(), 512), rtol=1e-12)
    want = np.exp(-0.5 * ((grid[:, None] - v[None, :]) / h) ** 2).sum(axis=1) / (n * h * math.sqrt(2 * math.pi))
    assert np.allclose([r["density"] for r in rows], want, rtol=1e-9, atol=0)
    assert rows[256]["density"] == 0.0


def test_long_ranks_leave_rows_in_place(spark):
    rows = spark.range(10).select("id", F.col("id").cast("double").alias("a"), F.lit(1.0).alias("b"))
    plan = ranking.percentile_rank_long(rows, ["id"], ["a", "b"])._jdf.queryExecution().executedPlan().toString()
    # The outermost join is the one of the rows with the steps.
    first = next(line for line in plan.splitlines() if "Join" in line)
    assert "BroadcastHashJoin" in first
