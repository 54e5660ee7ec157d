"""Drift within outings against a fit with one column per pitch type."""

import numpy as np
import pandas as pd
import pytest

from armslot.plans import development
from armslot.presets import MEASURES
from tests import brute


def test_session_fatigue(spark, odd_dir):
    tables = brute.load(odd_dir)
    rows = brute.pitch_grain(tables).dropna(subset=["captured_at"])
    rows["day"] = pd.to_datetime(rows["captured_at"]).dt.date
    rows = rows.sort_values(["captured_at", "pitch_id"])
    rows["number"] = rows.groupby(["session_id", "day"]).cumcount() + 1.0
    found = {(r["session_id"], r["outing_date"], r["measure"]): r for r in development.session_fatigue(spark, odd_dir).collect()}
    outings = rows.groupby(["session_id", "day"])
    assert len(found) == len(outings) * len(MEASURES)
    fitted = 0
    for (session, day), every in list(outings)[:150]:
        for measure in ("pitch_speed_mph", "elbow_varus_moment", "rear_grf_z_max"):
            known = every.dropna(subset=["pitch_type", measure])
            got = found[session, day, measure]
            types = pd.get_dummies(known["pitch_type"]).to_numpy(float)
            assert (got["n"], got["n_types"]) == (len(known), types.shape[1])
            if len(known) == types.shape[1]:
                assert got["slope"] is None and got["std_error"] is None
                continue
            y = known[measure].to_numpy(float)
            design = np.column_stack([known["number"], types])
            coef = np.linalg.lstsq(design, y, rcond=None)[0]
            assert got["slope"] == pytest.approx(coef[0], rel=1e-6, abs=1e-8)
            df = len(y) - design.shape[1]
            if df < 1:
                assert got["std_error"] is None
                continue
            error = np.sqrt(((y - design @ coef) ** 2).sum() / df * np.linalg.inv(design.T @ design)[0, 0])
            assert got["std_error"] == pytest.approx(error, rel=1e-6, abs=1e-7)
            fitted += 1
    assert fitted > 20
