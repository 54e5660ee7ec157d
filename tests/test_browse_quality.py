import datetime as dt
import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from armslot.operators import browse, labels
from armslot.plans import athletes, browse as bplan, labels as lplan, quality as qplan
from armslot.sources.csv_export import export_csv
from armslot.sources.dictionary import clean_dictionary
from tests import brute


@pytest.fixture(scope="module")
def odd_tables(odd_dir):
    return brute.load(odd_dir)


@pytest.fixture(scope="module")
def odd_sm(odd_tables):
    return brute.session_means(odd_tables)


def test_column_filters_and_search(spark, odd_dir, odd_sm):
    c = brute.cohort(odd_sm)
    got = bplan.column_filters(spark, odd_dir).collect()
    want = c[
        c["pitch_speed_mph"].between(88, 95)
        & c["session_date"].between(dt.date(2021, 1, 1), dt.date(2022, 12, 31))
        & (c["pitch_type"] == "FF")
        & c["name"].str.lower().str.contains("ar")
    ]
    assert len(got) == len(want)
    found = bplan.global_search(spark, odd_dir).collect()
    for r in found:
        texts = [str(r[k]).lower() for k in ("name", "session_date", "pitch_type", "pitch_speed_mph", "athlete_id", "p_throws", "session_weight", "arm_angle", "elbow_varus_moment") if r[k] is not None]
        assert any("ff" in t for t in texts) and any("2023" in t for t in texts)


def test_global_search_terms(spark):
    df = spark.createDataFrame([("Ann", 1.0), ("Bob", 20.5), (None, 3.0)], "name string, v double")
    assert [r["name"] for r in browse.global_search(df, "an 1.0").collect()] == ["Ann"]
    assert browse.global_search(df, "zz").count() == 0


def test_pages_are_ordered_and_numbered(spark, odd_dir, odd_sm):
    page = bplan.table_view_page(spark, odd_dir).orderBy("position").collect()
    c = brute.cohort(odd_sm).sort_values(
        ["pitch_speed_mph", "athlete_id", "session_date", "p_throws", "pitch_type", "session_weight", "name"],
        ascending=[False, True, True, True, True, True, True],
        na_position="last",
    )
    want = c.iloc[25:50]
    assert [r["position"] for r in page] == list(range(26, 26 + len(want)))
    assert [(r["athlete_id"], r["pitch_speed_mph"]) for r in page] == list(zip(want["athlete_id"], want["pitch_speed_mph"]))
    first = bplan.pitch_table_page(spark, odd_dir).collect()
    assert sorted(r["position"] for r in first) == list(range(1, 26))


def test_distinct_names_positions(spark, odd_dir, odd_sm):
    got = sorted((r["position"], r["name"]) for r in bplan.distinct_names(spark, odd_dir).collect())
    want = sorted(odd_sm["name"].unique(), key=lambda s: [ord(ch) for ch in s])
    assert got == list(enumerate(want, start=1))


def test_counts_and_choices(spark, odd_dir, odd_sm):
    fast = odd_sm[odd_sm["pitch_type"].isin(["FF", "SI"])]
    got = {r["velo_bucket"]: r["n"] for r in bplan.cohort_bucket_counts(spark, odd_dir).collect()}
    want = fast["velo_bucket"].value_counts(dropna=False).to_dict()
    assert {(None if k is None or k != k else k): v for k, v in want.items()} == got
    choices = bplan.filter_choices(spark, odd_dir).collect()
    assert sum(r["n"] for r in choices if r["column_name"] == "pitch_type") == len(odd_sm)
    tc = {r["grain"]: r for r in bplan.table_counts(spark, odd_dir).collect()}
    assert tc["session"]["total"] == len(odd_sm)
    assert tc["session"]["filtered"] == len(brute.cohort(odd_sm))


def test_csv_round_trip(spark, tmp_path):
    # Made-up rows for the test: text with a comma, a quote and a line break, and nulls.
    rows = [("a, b", dt.date(2024, 1, 2), 0.1 + 0.2), ('say "hi"', None, None), ("two\nlines", dt.date(2020, 2, 29), 1e-7), (None, None, 3.0)]
    df = spark.createDataFrame(rows, "t string, d date, x double")
    back = export_csv(df, str(tmp_path / "biomech_data_2024-01-02"))
    assert sorted(map(tuple, back.collect()), key=str) == sorted(rows, key=str)
    text = "".join(open(os.path.join(tmp_path / "biomech_data_2024-01-02", f)).read() for f in os.listdir(tmp_path / "biomech_data_2024-01-02") if f.endswith(".csv"))
    assert "NA" in text and '"say ""hi"""' in text


def test_dictionary_trim_and_labels(spark):
    d = spark.createDataFrame([(" a \t", "A (x) "), ("c", "C"), ("z", "C"), ("q", None)], "start_colnames string, clean_colnames string")
    clean = clean_dictionary(d)
    assert clean.collect()[0].asDict() == {"start_colnames": "a", "clean_colnames": "A (x)"}
    m = labels.label_map(spark, ["a", "b", "c"], clean).orderBy("position").collect()
    assert [(r["position"], r["column_name"], r["label"]) for r in m] == [(1, "a", "A (x)"), (2, "b", None), (3, "c", "C")]
    df = spark.createDataFrame([(1, 2, 3)], "a int, b int, c int")
    assert labels.relabel(df, clean).columns == ["A (x)", "C"]
    bad = clean.unionByName(spark.createDataFrame([("a", "Other")], "start_colnames string, clean_colnames string"))
    with pytest.raises(Exception):
        labels.label_map(spark, ["a"], bad).collect()


def test_dedupe_columns(spark):
    df = spark.createDataFrame([(1, 2, 3)], "a int, b int, c int").toDF("a", "b", "a")
    out = browse.dedupe_columns(df)
    assert out.columns == ["a", "b"] and out.collect()[0][0] == 1


def test_metric_columns(spark, odd_dir):
    cols = {r["column_name"] for r in lplan.metric_columns(spark, odd_dir).collect()}
    assert "session_weight" in cols and "pitch_type" not in cols and "velo_bucket" not in cols


def test_data_quality_report(spark, odd_dir, odd_tables):
    rep = {(r["table_name"], r["rule"]): r["n"] for r in qplan.data_quality_report(spark, odd_dir).collect()}
    pm, pe, se, at = (odd_tables[k] for k in ("pitch_metrics", "pitch_energy", "sessions", "athletes"))
    key = pm.groupby(["pitch_id", "processed_at"]).size()
    assert rep[("pitch_metrics", "repeated_row")] == int((key - 1).sum())
    assert rep[("pitch_metrics", "superseded")] == len(key) - pm["pitch_id"].nunique()
    assert rep[("pitch_metrics", "orphan_session")] == int((~pm["session_id"].isin(se["session_id"])).sum())
    assert rep[("pitch_metrics", "null_speed")] == int(pm["pitch_speed_mph"].isna().sum())
    s = pm["pitch_speed_mph"].dropna()
    assert rep[("pitch_metrics", "speed_out_of_range")] == int(((s <= 0) | (s > 110)).sum())
    assert rep[("pitch_energy", "unknown_pitch")] == int((~pe["pitch_id"].isin(pm["pitch_id"])).sum())
    assert rep[("sessions", "orphan_user")] == int((~se["user_id"].isin(at["user_id"])).sum())
    assert rep[("sessions", "bad_date")] == int(se["session_date"].map(brute.parse_date).isna().sum())
    assert rep[("athletes", "null_name")] == int(at["name"].isna().sum())
    assert len(rep) == 13


def test_quarantine_and_orphans(spark, odd_dir, odd_tables):
    q = {r["pitch_id"]: r["reasons"] for r in qplan.quarantine_bad_pitches(spark, odd_dir).collect()}
    g = brute.pitch_grain(odd_tables)
    for r in g.to_dict("records"):
        found = r["session_id"] in set(odd_tables["sessions"]["session_id"])
        want = set()
        if not found:
            want.add("orphan_session")
        if found and pd.isna(r["athlete_id"]):
            want.add("no_athlete")
        if found and r["session_date"] is None:
            want.add("bad_date")
        if pd.isna(r["pitch_speed_mph"]):
            want.add("null_speed")
        elif r["velo_bucket"] is None:
            want.add("speed_out_of_range")
        if r["p_throws"] is None or r["pitch_type"] is None or pd.isna(r["session_weight"]):
            want.add("missing_key")
        assert sorted(want) == (q.get(r["pitch_id"]) or []), r["pitch_id"]
    kinds = {}
    for r in qplan.orphan_rows(spark, odd_dir).collect():
        kinds.setdefault(r["kind"], set()).add(r["id"])
    se_ids = set(odd_tables["sessions"]["session_id"])
    latest = brute.latest(odd_tables["pitch_metrics"])
    assert kinds.get("pitch_without_session", set()) == set(latest.loc[~latest["session_id"].isin(se_ids), "pitch_id"])


def test_version_history(spark, odd_dir, odd_tables):
    pm = odd_tables["pitch_metrics"]
    got = {r["pitch_id"]: r for r in qplan.pitch_version_history(spark, odd_dir).collect()}
    sizes = pm.groupby("pitch_id").size()
    assert set(got) == set(sizes[sizes >= 2].index)
    for pid, r in list(got.items())[:200]:
        rows = pm[pm["pitch_id"] == pid].sort_values("processed_at")
        a, b = rows["pitch_speed_mph"].iloc[0], rows["pitch_speed_mph"].iloc[-1]
        same = (pd.isna(a) and pd.isna(b)) or a == b
        assert r["speed_changed"] == (not same)
        assert r["n_versions"] == rows["processed_at"].nunique()


def test_identity_map_and_summaries(spark, odd_dir, odd_tables, odd_sm):
    at, se = odd_tables["athletes"], odd_tables["sessions"]
    got = {r["athlete_id"]: r for r in athletes.athlete_identity_map(spark, odd_dir).collect()}
    for aid, grp in at.dropna(subset=["athlete_id"]).groupby("athlete_id"):
        r = got[int(aid)]
        assert r["user_ids"] == sorted(grp["user_id"])
        assert r["names"] == sorted(grp["name"].dropna().unique())
        assert r["n_sessions"] == int(se["user_id"].isin(grp["user_id"]).sum())
    q = {r["athlete_id"]: r for r in athletes.athlete_speed_quantiles(spark, odd_dir).collect()}
    g = brute.pitch_grain(odd_tables)
    fast = g[g["athlete_id"].notna() & g["pitch_type"].isin(["FF", "SI"]) & (g["pitch_speed_mph"] > 0) & (g["pitch_speed_mph"] <= 110)]
    for aid, grp in list(fast.groupby("athlete_id"))[:20]:
        v = grp["pitch_speed_mph"].to_numpy(float)
        assert q[int(aid)]["p90"] == pytest.approx(brute.type7(v, 0.9), rel=1e-12)
        assert q[int(aid)]["max_speed"] == v.max()


def test_approx_distinct_athletes_exact_when_small(spark, odd_dir, odd_sm):
    got = {r["velo_bucket"]: r["n_athletes"] for r in bplan.approx_distinct_athletes_by_bucket(spark, odd_dir).collect()}
    fast = odd_sm[odd_sm["pitch_type"].isin(["FF", "SI"])]
    want = {}
    for b, grp in fast.groupby(fast["velo_bucket"].fillna("<null>")):
        want[None if b == "<null>" else b] = grp["athlete_id"].nunique()
    assert got == want


def test_monthly_speed_and_level_profile(spark, odd_dir, odd_tables, odd_sm):
    got = {(r["athlete_id"], r["month"]): r for r in athletes.athlete_monthly_speed(spark, odd_dir).collect()}
    fast = odd_sm[odd_sm["pitch_type"].isin(["FF", "SI"]) & odd_sm["pitch_speed_mph"].notna()].copy()
    fast["month"] = fast["session_date"].map(lambda d: d.replace(day=1))
    want = fast.groupby(["athlete_id", "month"])["pitch_speed_mph"].agg(["count", "mean", "max"])
    assert len(got) == len(want)
    for (aid, month), w in want.iterrows():
        r = got[(int(aid), month)]
        assert r["n_rows"] == w["count"] and r["best_speed"] == w["max"]
        assert r["mean_speed"] == pytest.approx(w["mean"], rel=1e-12)
    lv = {r["playing_level"]: r for r in athletes.speed_by_level(spark, odd_dir).collect()}
    g = brute.pitch_grain(odd_tables)
    g = g[g["pitch_type"].isin(["FF", "SI"]) & (g["pitch_speed_mph"] > 0) & (g["pitch_speed_mph"] <= 110)]
    for level, grp in g.groupby(g["playing_level"].fillna("<null>")):
        r = lv[None if level == "<null>" else level]
        assert r["n_pitches"] == len(grp) and r["n_athletes"] == grp["athlete_id"].nunique()
        assert r["p50"] == pytest.approx(brute.type7(grp["pitch_speed_mph"].to_numpy(float), 0.5), rel=1e-12)
