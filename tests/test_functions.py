import datetime as dt

import pytest
from pyspark.sql import functions as F

from armslot.functions import scalar


def one(spark, expr):
    return spark.range(1).select(expr.alias("v")).collect()[0]["v"]


def test_height_and_weight(spark):
    assert one(spark, scalar.height_inches(F.lit(1.80))) == 70.9
    assert one(spark, scalar.weight_pounds(F.lit(80.0))) == pytest.approx(176.0)


def test_parse_date(spark):
    assert one(spark, scalar.parse_date(F.lit("2024-03-01 10:11:12"))) == dt.date(2024, 3, 1)
    assert one(spark, scalar.parse_date(F.lit("2024/03/01"))) == dt.date(2024, 3, 1)
    assert one(spark, scalar.parse_date(F.lit("0000-00-00"))) is None
    assert one(spark, scalar.parse_date(F.lit("2023-02-30"))) is None
    assert one(spark, scalar.parse_date(F.lit(None).cast("string"))) is None


@pytest.mark.parametrize(
    "speed,label",
    [(0.0, None), (40.0, "<40"), (75.0, "70-75"), (75.01, "75-80"), (96.0, "94-96"), (110.0, "96+"), (110.1, None), (None, None)],
)
def test_velo_bucket_is_right_closed(spark, speed, label):
    assert one(spark, scalar.velo_bucket(F.lit(speed).cast("double"))) == label


@pytest.mark.parametrize("x,digits,want", [(2.5, 0, 2.0), (0.125, 2, 0.12), (0.15, 1, 0.2), (34.05, 1, 34.0), (-0.04, 1, 0.0)])
def test_round_half_even_on_decimal_value(spark, x, digits, want):
    got = one(spark, scalar.round_half_even(F.lit(x), digits))
    assert got == want
    assert str(got) != "-0.0"


@pytest.mark.parametrize(
    "n,want", [(0, "0th"), (1, "1st"), (2, "2nd"), (3, "3rd"), (11, "11th"), (12, "12th"), (13, "13th"), (21, "21st"), (100, "100th"), (112, "112th")]
)
def test_ordinal_label(spark, n, want):
    assert one(spark, scalar.ordinal_label(F.lit(n))) == want


def test_rounded_mean_ties_to_even_on_decimal(spark):
    # 12.345 is a decimal tie: half-even gives 12.34; 0.125 gives 0.12.
    rows = spark.createDataFrame([(12.34,), (12.35,)], "v double")
    got = rows.agg(scalar.rounded_mean(scalar.exact_sum("v"), F.count("v"), 2).alias("m")).collect()[0]["m"]
    assert got == 12.34
