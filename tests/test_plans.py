"""Physical-plan checks: the jobs stay distributed and JVM-side."""

import re

import pytest

from armslot.operators.rollup import rollup_sums
from armslot.plans import compare


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_pitch_scan_is_pruned(spark, small_dir):
    text = plan_text(compare.default_metric_comparison(spark, small_dir))
    scans = re.findall(r"FileScan parquet \[([^\]]*)\][^\n]*pitch_metrics", text)
    assert scans
    for cols in scans:
        names = {c.split("#")[0] for c in cols.split(",")}
        assert names == {"pitch_id", "session_id", "p_throws", "pitch_type", "pitch_speed_mph", "arm_angle", "processed_at"}


def test_rows_of_a_group_come_together_before_they_are_summed(spark):
    rows = spark.range(10).selectExpr("id % 2 AS g", "CAST(id AS double) AS v", "id AS unused")
    sums = rollup_sums(rows, ["g"], ["v"])
    assert "RebalancePartitions [_group" in sums._jdf.queryExecution().optimizedPlan().toString()
    assert sorted((r["g"], r["_n"], float(r["_s_v"])) for r in sums.collect()) == [(0, 5, 20.0), (1, 5, 25.0)]


def test_short_values_are_summed_as_whole_numbers(spark):
    # Made up for the test: values with more than six decimals, large ones and missing ones beside short ones.
    rows = [("a", 0.1), ("a", 0.2), ("b", 1.5), ("b", 1e-9), ("b", 123456789.25), ("b", None), ("c", None)]
    sums = rollup_sums(spark.createDataFrame(rows, "g string, v double"), ["g"], ["v"])
    assert "rint" in sums._jdf.queryExecution().optimizedPlan().toString().lower()
    got = {r["g"]: (r["_s_v"] if r["_s_v"] is None else str(r["_s_v"]), r["_z_v"]) for r in sums.collect()}
    assert got == {"a": ("0.300000000000", 0), "b": ("123456790.750000001000", 1), "c": (None, 1)}
