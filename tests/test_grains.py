import math

import pandas as pd
import pytest

from armslot.plans import grains
from armslot.presets import MEASURES, PITCH_GRAIN_COLUMNS, SESSION_GRAIN_COLUMNS, SESSION_KEYS
from tests import brute


def _norm(v):
    if v is None or (isinstance(v, float) and math.isnan(v)):
        return None
    if hasattr(v, "item"):
        return v.item()
    return v


def _keyed(rows, keys):
    return {tuple(_norm(r[k]) for k in keys): r for r in rows}


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_session_means_match_brute_force(spark, which, request):
    d = request.getfixturevalue(which)
    got = grains.session_means(spark, d)
    assert tuple(got.columns) == SESSION_GRAIN_COLUMNS
    got_rows = [r.asDict() for r in got.collect()]
    want = brute.session_means(brute.load(d))
    want_rows = want.to_dict("records")
    assert len(got_rows) == len(want_rows)
    g = _keyed(got_rows, SESSION_KEYS)
    w = _keyed(want_rows, SESSION_KEYS)
    assert g.keys() == w.keys()
    for k, wr in w.items():
        gr = g[k]
        for m in (*MEASURES, "velo_bucket"):
            assert _norm(gr[m]) == _norm(wr[m]), (k, m)


def test_pitch_grain_matches_brute_force(spark, odd_dir):
    got = grains.pitch_grain(spark, odd_dir)
    assert tuple(got.columns) == PITCH_GRAIN_COLUMNS
    g = {r["pitch_id"]: r.asDict() for r in got.collect()}
    want = brute.pitch_grain(brute.load(odd_dir))
    assert len(g) == len(want) == want["pitch_id"].nunique()
    for wr in want.to_dict("records"):
        gr = g[wr["pitch_id"]]
        for c in ("session_id", "athlete_id", "name", "session_date", "playing_level", "session_height", "velo_bucket", "pitch_speed_mph", "peak_rfd_lead"):
            gv, wv = _norm(gr[c]), _norm(wr[c])
            if isinstance(wv, pd.Timestamp):
                wv = wv.date()
            if isinstance(gv, float) and isinstance(wv, float):
                assert gv == pytest.approx(wv, rel=1e-12), (wr["pitch_id"], c)
            else:
                assert gv == wv, (wr["pitch_id"], c)
        assert _norm(gr["session_weight"]) == pytest.approx(_norm(wr["session_weight"]), rel=1e-12) if _norm(wr["session_weight"]) is not None else gr["session_weight"] is None
