"""A complete table viewer request against pandas."""

from armslot.plans import browse
from tests import brute


def test_table_view_request(spark, odd_dir):
    rows = brute.pitch_grain(brute.load(odd_dir))
    rows = rows[rows["velo_bucket"].isin(["80-85", "85-90"]) & rows["max_shoulder_er"].between(150, 200)]

    def shown(row):
        return [row[c] for c in ("name", "session_date", "pitch_type", "max_shoulder_er")]

    found = [r for r in rows.to_dict("records") if any("f" in str(x).lower() for x in shown(r) if x is not None and x == x)]
    found.sort(key=lambda r: (-r["max_shoulder_er"], r["pitch_id"]))
    page = browse.table_view_request(
        spark,
        odd_dir,
        columns=["max_shoulder_er"],
        buckets=["80-85", "85-90"],
        filters={"max_shoulder_er": ("range", 150.0, 200.0)},
        search="F",
        order=[("max_shoulder_er", False)],
        page=2,
        size=7,
    )
    assert page.columns == ["position", "name", "session_date", "pitch_type", "max_shoulder_er", "pitch_id"]
    got = sorted((r.position, r.pitch_id) for r in page.collect())
    assert got and got == [(i + 1, r["pitch_id"]) for i, r in enumerate(found)][7:14]


def test_table_view_request_of_sessions(spark, odd_dir):
    page = browse.table_view_request(spark, odd_dir, grain="session", columns=["arm_angle"], filters={}, search="", order=[("arm_angle", True)], page=1)
    angles = [r.arm_angle for r in page.orderBy("position").collect()]
    assert angles and angles == sorted(angles)
