"""Column expressions used across the jobs.

All are built-in Spark expressions, so they stay inside whole-stage codegen;
none of them is a Python UDF.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from armslot.presets import INCHES_PER_METRE, POUNDS_PER_KG, SPEED_BREAKS, SPEED_LABELS

# Decimal type used for exact sums of measures: shortest-decimal values of the
# doubles, 12 fractional digits, 26 integer digits of headroom.
EXACT = "decimal(38,12)"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes null; other values pass through."""
    c = col_of(c)
    return F.nanvl(c, F.lit(None).cast("double"))


def round_half_even(c: str | Column, digits: int) -> Column:
    """Round to ``digits`` places, ties to even on the decimal value.

    The value is first taken as its shortest decimal form and trimmed of
    floating-point noise at ``digits + 6`` places, so 34.05 rounds to 34.0 and
    0.15 to 0.2.  Values too large for the decimal path are returned as they
    are (their fractional digits are beyond double precision anyway).
    """
    c = col_of(c)
    dec = F.bround(F.bround(c.cast("decimal(38,18)"), digits + 6), digits)
    return F.when(F.abs(c) < F.lit(1e18), dec.cast("double") + F.lit(0.0)).otherwise(c)


def height_inches(metres: str | Column) -> Column:
    """Height in inches to one place (ties to even) from metres."""
    m = col_of(metres)
    exact = F.bround(m.cast("decimal(30,12)") * F.lit(INCHES_PER_METRE).cast("decimal(10,4)"), 1)
    return exact.cast("double")


def weight_pounds(kg: str | Column) -> Column:
    """Body weight in pounds (kilograms times 2.2, unrounded, in double)."""
    return col_of(kg) * F.lit(POUNDS_PER_KG)


def parse_date(text: str | Column) -> Column:
    """Date from its first ten characters, read as YYYY-MM-DD or YYYY/MM/DD.

    Invalid calendar dates (``0000-00-00``, February 30th) and anything else
    give null instead of an error.
    """
    head = F.substring(col_of(text), 1, 10)
    return F.coalesce(
        F.try_to_date(head, "yyyy-MM-dd"),
        F.try_to_date(head, "yyyy/MM/dd"),
    )


def normalize_level(level: str | Column) -> Column:
    """Lower-cased playing level; white space is kept."""
    return F.lower(col_of(level))


def velo_bucket(
    speed: str | Column,
    breaks: Sequence[float] = SPEED_BREAKS,
    labels: Sequence[str] = SPEED_LABELS,
) -> Column:
    """Label of the right-closed bin (lo, hi] holding the speed.

    Null for a null speed, for speeds at or below the first break and above
    the last one.
    """
    if len(labels) != len(breaks) - 1:
        raise ValueError("need one label per pair of adjacent breaks")
    s = col_of(speed)
    expr = None
    for lo, hi, label in zip(breaks[:-1], breaks[1:], labels):
        cond = (s > F.lit(float(lo))) & (s <= F.lit(float(hi)))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(None).cast("string"))


def bucket_order(
    bucket: str | Column,
    labels: Sequence[str] = SPEED_LABELS,
) -> Column:
    """Position of a bucket label in the label list, for sorting by bin."""
    return F.array_position(F.array(*[F.lit(x) for x in labels]), col_of(bucket)).cast("int")


def ordinal_label(n: str | Column) -> Column:
    """Whole number with its English ordinal suffix: 1st, 2nd, 3rd, 11th, 21st."""
    n = col_of(n)
    last2 = F.pmod(n, F.lit(100))
    last = F.pmod(n, F.lit(10))
    suffix = (
        F.when(last2.isin(11, 12, 13), F.lit("th"))
        .when(last == 1, F.lit("st"))
        .when(last == 2, F.lit("nd"))
        .when(last == 3, F.lit("rd"))
        .otherwise(F.lit("th"))
    )
    return F.when(n.isNull(), F.lit(None).cast("string")).otherwise(F.concat(n.cast("string"), suffix))


def exact_sum(c: str | Column) -> Column:
    """Exact sum of the values' shortest decimal forms (order independent)."""
    return F.sum(col_of(c).cast(EXACT))


def rounded_mean(total: str | Column, count: str | Column, digits: int = 2) -> Column:
    """``total / count`` rounded half-even on the decimal value, as double."""
    q = col_of(total).cast(EXACT) / col_of(count).cast("decimal(20,0)")
    return F.bround(q, digits).cast("double")


def ratio_round(numerator: str | Column, denominator: str | Column, digits: int) -> Column:
    """Exact rational ``numerator / denominator`` rounded half-even."""
    q = col_of(numerator).cast("decimal(20,0)") / col_of(denominator).cast("decimal(20,0)")
    return F.bround(q, digits)
