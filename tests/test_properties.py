"""Properties that must hold for any input, checked on generated rows."""

import math

import numpy as np
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from armslot.operators import moments, quantiles, ranking, within_subject

SETTINGS = settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
values = st.floats(min_value=-1e4, max_value=1e4, allow_nan=False, allow_infinity=False).map(lambda v: round(v, 2))
pairs = st.lists(st.tuples(values, values), min_size=0, max_size=40)


@SETTINGS
@given(rows=pairs)
def test_fits_survive_repartitioning_and_r2_grows(spark, rows):
    df = spark.createDataFrame(rows, "x double, y double")
    a = {r["degree"]: r for r in moments.polynomial_fits(spark, df, "x", "y").collect()}
    b = {r["degree"]: r for r in moments.polynomial_fits(spark, df.repartition(7), "x", "y").collect()}
    last = -1.0
    for d in (1, 2, 3):
        assert (a[d]["r2"] is None) == (b[d]["r2"] is None)
        if a[d]["r2"] is not None:
            # Normal equations square the conditioning: x values such as
            # 0, 0.5 and 2467 leave R squared exact only to about 1e-9 in
            # double, whatever order the partial sums are added in.
            assert a[d]["r2"] == pytest.approx(b[d]["r2"], abs=1e-6)
            assert a[d]["r2"] >= last - 1e-12
            last = a[d]["r2"]
    lin = moments.pair_stats(df, "x", "y").collect()[0]
    if lin["r"] is not None and a[1]["r2"] is not None:
        assert lin["r2"] == pytest.approx(lin["r"] ** 2, rel=1e-9)
        assert a[1]["r2"] == pytest.approx(lin["r2"], rel=1e-6, abs=1e-9)


@SETTINGS
@given(vals=st.lists(st.one_of(st.none(), values), min_size=0, max_size=40), cut=values)
def test_strictly_below_never_exceeds_at_or_below(spark, vals, cut):
    df = spark.createDataFrame([(v,) for v in vals], "v double")
    present = [v for v in vals if v is not None]
    below = df.agg(*ranking.share_below([cut], "v")).collect()[0][0]
    if not present:
        assert below is None
        return
    ranked = ranking.percentile_rank(df, ["v"]).collect()
    for r in ranked:
        if r["v"] is None:
            assert r["v_pct"] is None
        else:
            le = sum(1 for p in present if p <= r["v"])
            assert r["v_pct"] == round(100 * round(le / len(present), 10), 0) or abs(r["v_pct"] - 100 * le / len(present)) <= 0.5 + 1e-9
            if r["v"] >= cut:
                assert r["v_pct"] >= below - 1


@SETTINGS
@given(vals=st.lists(values, min_size=1, max_size=50), p=st.sampled_from([0.05, 0.1, 0.25, 0.5, 0.75, 0.9, 0.95]))
def test_exact_quantile_is_type7(spark, vals, p):
    df = spark.createDataFrame([(v,) for v in vals], "v double").repartition(5)
    got = quantiles.exact_quantiles(df, "v", (p,)).collect()[0][quantiles.prob_name(p)]
    want = float(np.quantile(np.array(vals), p, method="linear"))
    assert got == pytest.approx(want, rel=1e-9, abs=1e-9)


@SETTINGS
@given(
    rows=st.lists(st.tuples(st.integers(0, 4), values, values), min_size=2, max_size=60),
    shift=st.lists(st.tuples(values, values), min_size=5, max_size=5),
)
def test_rmcorr_ignores_subject_offsets(spark, rows, shift):
    df = spark.createDataFrame(rows, "s long, x double, y double")
    moved = spark.createDataFrame([(s, x + shift[s][0], y + shift[s][1]) for s, x, y in rows], "s long, x double, y double")
    a = within_subject.rmcorr(df, "s", "x", "y").collect()[0]
    b = within_subject.rmcorr(moved, "s", "x", "y").collect()[0]
    assert (a["n_pitches"], a["n_athletes"], a["df"]) == (b["n_pitches"], b["n_athletes"], b["df"])
    if a["r"] is not None and b["r"] is not None:
        assert a["r"] == pytest.approx(b["r"], abs=1e-6)
