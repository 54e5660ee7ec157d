"""Independent pandas/NumPy computations the Spark jobs are checked against.

Written row by row in plain Python and pandas, with Decimal arithmetic for
the rounding rules, so they share no code with the library.
"""

from __future__ import annotations

import math
from decimal import ROUND_HALF_EVEN, Decimal

import numpy as np
import pandas as pd

BREAKS = [0, 40, 50, 60, 70, 75, 80, 85, 90, 94, 96, 110]
LABELS = ["<40", "40-50", "50-60", "60-70", "70-75", "75-80", "80-85", "85-90", "90-94", "94-96", "96+"]
DEFAULT = ["75-80", "80-85", "85-90", "90-94", "94-96", "96+"]
KEYS = ["athlete_id", "name", "session_date", "p_throws", "pitch_type", "session_weight"]
PITCH_MEASURES = [
    "pitch_speed_mph", "stride_length", "stride_angle", "arm_angle", "max_shoulder_ir_velo", "max_elbow_ext_velo",
    "max_torso_rot_velo", "max_pelvis_rot_velo", "max_hip_shoulder_sep", "max_shoulder_er", "elbow_flexion_fp",
    "shoulder_abduction_fp", "torso_anterior_tilt_fp", "torso_lateral_tilt_br", "lead_knee_ext_velo_br",
    "elbow_varus_moment", "shoulder_ir_moment", "cog_velo_max", "timing_torso_after_pelvis", "pitch_score", "velo_bw_adj",
]
ENERGY = [
    "shoulder_transfer_fp_br", "shoulder_generation_fp_br", "shoulder_absorption_fp_br", "elbow_transfer_fp_br",
    "elbow_generation_fp_br", "lead_hip_transfer_fp_br", "lead_knee_transfer_fp_br", "rear_grf_z_max", "lead_grf_z_max",
    "lead_grf_x_max", "peak_rfd_lead", "cog_decel_resid", "comp_score_total",
]
MEASURES = PITCH_MEASURES + ENERGY


def load(d: str) -> dict[str, pd.DataFrame]:
    return {t: pd.read_parquet(f"{d}/{t}.parquet") for t in ("pitch_metrics", "pitch_energy", "sessions", "athletes", "metric_dictionary")}


def bucket(s):
    if s is None or s != s:
        return None
    for lo, hi, lab in zip(BREAKS[:-1], BREAKS[1:], LABELS):
        if lo < s <= hi:
            return lab
    return None


def parse_date(s):
    if s is None:
        return None
    head = s[:10]
    import datetime as dt

    for fmt in ("%Y-%m-%d", "%Y/%m/%d"):
        try:
            d = dt.datetime.strptime(head, fmt).date()
            if len(head) == 10:
                return d
        except ValueError:
            pass
    return None


def half_even(x, digits):
    if x is None or (isinstance(x, float) and math.isnan(x)):
        return None
    q = Decimal(1).scaleb(-digits)
    return float(Decimal(repr(float(x))).quantize(q, rounding=ROUND_HALF_EVEN))


def latest(df: pd.DataFrame) -> pd.DataFrame:
    return df.sort_values("processed_at", kind="stable").groupby("pitch_id", sort=False).tail(1)


def pitch_grain(t) -> pd.DataFrame:
    pm = latest(t["pitch_metrics"]).copy()
    pe = latest(t["pitch_energy"])[["pitch_id", *ENERGY]]
    se = t["sessions"].copy()
    se["session_date"] = se["session_date"].map(parse_date)
    se["playing_level"] = se["playing_level"].map(lambda v: v.lower() if isinstance(v, str) else v)
    se["session_height"] = se["session_height_m"].map(lambda m: half_even(float(Decimal(repr(m)) * Decimal("39.37")), 1) if m == m and m is not None else None)
    se["session_weight"] = se["session_mass_kg"] * 2.2
    se = se.merge(t["athletes"][["user_id", "athlete_id", "name"]], on="user_id", how="left")
    g = pm.merge(pe, on="pitch_id", how="left").merge(
        se[["session_id", "user_id", "athlete_id", "name", "session_date", "playing_level", "session_tag", "session_height", "session_weight"]],
        on="session_id",
        how="left",
    )
    g["velo_bucket"] = g["pitch_speed_mph"].map(bucket)
    return g


def session_means(t) -> pd.DataFrame:
    g = pitch_grain(t).dropna(subset=KEYS)
    rows = []
    for key, grp in g.groupby(KEYS, sort=False):
        row = dict(zip(KEYS, key))
        for m in MEASURES:
            v = grp[m]
            if v.isna().any():
                row[m] = None
            else:
                s = sum(Decimal(repr(float(x))) for x in v)
                row[m] = float((s / len(v)).quantize(Decimal("0.01"), rounding=ROUND_HALF_EVEN))
        rows.append(row)
    out = pd.DataFrame(rows)
    out["velo_bucket"] = out["pitch_speed_mph"].map(bucket)
    return out


def cohort(sm: pd.DataFrame) -> pd.DataFrame:
    return sm[sm["velo_bucket"].isin(DEFAULT) & sm["pitch_type"].isin(["FF", "SI"])]


def type7(values, p):
    v = np.sort(np.asarray(values, dtype=float))
    n = len(v)
    h = Decimal(n - 1) * Decimal(str(p))
    lo = int(h)
    frac = float(h - lo)
    if frac == 0:
        return float(v[lo])
    return float(v[lo] + frac * (v[lo + 1] - v[lo]))


def rmcorr_dummy(df: pd.DataFrame, subject: str, x: str, y: str) -> float:
    """Repeated-measures r from the dummy-variable regression y ~ subject + x."""
    d = df.dropna(subset=[subject, x, y])
    subjects = sorted(d[subject].unique())
    design = np.column_stack([d[x].to_numpy(float)] + [(d[subject] == s).to_numpy(float) for s in subjects])
    yv = d[y].to_numpy(float)
    coef, *_ = np.linalg.lstsq(design, yv, rcond=None)
    resid = yv - design @ coef
    sse = float(resid @ resid)
    # SS explained by x after the subject offsets
    design0 = np.column_stack([(d[subject] == s).to_numpy(float) for s in subjects])
    c0, *_ = np.linalg.lstsq(design0, yv, rcond=None)
    r0 = yv - design0 @ c0
    ssx = float(r0 @ r0) - sse
    return math.copysign(math.sqrt(ssx / (ssx + sse)), coef[0])
