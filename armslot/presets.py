"""Pitching presets: the column names, keys, bins and codes the jobs default to.

The operators are generic; these constants describe the motion-capture tables
and the analyses the dashboard this library serves asks by default.
"""

from __future__ import annotations

# Measure columns of pitch_metrics, in table order.
PITCH_MEASURES = (
    "pitch_speed_mph",
    "stride_length",
    "stride_angle",
    "arm_angle",
    "max_shoulder_ir_velo",
    "max_elbow_ext_velo",
    "max_torso_rot_velo",
    "max_pelvis_rot_velo",
    "max_hip_shoulder_sep",
    "max_shoulder_er",
    "elbow_flexion_fp",
    "shoulder_abduction_fp",
    "torso_anterior_tilt_fp",
    "torso_lateral_tilt_br",
    "lead_knee_ext_velo_br",
    "elbow_varus_moment",
    "shoulder_ir_moment",
    "cog_velo_max",
    "timing_torso_after_pelvis",
    "pitch_score",
    "velo_bw_adj",
)

# Measure columns of pitch_energy, in table order.
ENERGY_MEASURES = (
    "shoulder_transfer_fp_br",
    "shoulder_generation_fp_br",
    "shoulder_absorption_fp_br",
    "elbow_transfer_fp_br",
    "elbow_generation_fp_br",
    "lead_hip_transfer_fp_br",
    "lead_knee_transfer_fp_br",
    "rear_grf_z_max",
    "lead_grf_z_max",
    "lead_grf_x_max",
    "peak_rfd_lead",
    "cog_decel_resid",
    "comp_score_total",
)

# The 34 measures averaged into the session grain.
MEASURES = PITCH_MEASURES + ENERGY_MEASURES

# Session-grain key: a row is an athlete on a date, throwing with one hand,
# one pitch type, at one body weight.  Session ids are deliberately not part
# of it, so two same-day sessions at one weight merge.
SESSION_KEYS = ("athlete_id", "name", "session_date", "p_throws", "pitch_type", "session_weight")

# Metrics a user may profile or correlate at session grain: the measures and
# the body weight (a key that is also selectable as a metric).
SESSION_METRICS = MEASURES + ("session_weight",)

# Speed bins: right-closed intervals (lo, hi] on these breaks, with labels.
SPEED_BREAKS = (0.0, 40.0, 50.0, 60.0, 70.0, 75.0, 80.0, 85.0, 90.0, 94.0, 96.0, 110.0)
SPEED_LABELS = ("<40", "40-50", "50-60", "60-70", "70-75", "75-80", "80-85", "85-90", "90-94", "94-96", "96+")

# Default cohort: the six buckets covering (75, 110] mph and fastball codes.
DEFAULT_BUCKETS = ("75-80", "80-85", "85-90", "90-94", "94-96", "96+")
FASTBALLS = ("FF", "SI")

# Unit conversions applied when the pitch grain is built.
INCHES_PER_METRE = 39.37
POUNDS_PER_KG = 2.2

# The seven quantiles of the distribution report.
REPORT_PROBS = (0.05, 0.10, 0.25, 0.50, 0.75, 0.90, 0.95)

# Columns of the pitch grain, in order.
PITCH_GRAIN_COLUMNS = (
    "pitch_id",
    "session_id",
    "user_id",
    "athlete_id",
    "name",
    "session_date",
    "playing_level",
    "session_tag",
    "session_height",
    "session_weight",
    "p_throws",
    "pitch_type",
) + MEASURES + ("velo_bucket",)

# Columns of the session grain, in order.
SESSION_GRAIN_COLUMNS = SESSION_KEYS + MEASURES + ("velo_bucket",)

# Dimension columns of the session grain that are not analysable metrics.
DIMENSION_COLUMNS = ("athlete_id", "name", "session_date", "p_throws", "pitch_type", "velo_bucket")

# Columns every table view shows first, then the chosen ones.
TABLE_FIXED_COLUMNS = ("name", "session_date", "pitch_type")

# Prefix of CSV export folders; the run date (YYYY-MM-DD) is appended.
EXPORT_PREFIX = "biomech_data_"
