"""Row selections: speed buckets, fastballs, highlights, range boxes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from armslot.presets import DEFAULT_BUCKETS, FASTBALLS


def bucket_filter(df: DataFrame, buckets: Sequence[str] = DEFAULT_BUCKETS, col: str = "velo_bucket") -> DataFrame:
    """Rows whose speed bucket is one of ``buckets``; a null bucket never
    matches and an empty choice keeps nothing."""
    return df.where(F.col(col).isin(list(buckets)))


def fastball_filter(df: DataFrame, types: Sequence[str] | None = FASTBALLS, col: str = "pitch_type") -> DataFrame:
    """Rows whose pitch type is exactly one of ``types``; ``None`` switches
    the filter off."""
    if types is None:
        return df
    return df.where(F.col(col).isin(list(types)))


def default_cohort(
    session_means: DataFrame,
    buckets: Sequence[str] = DEFAULT_BUCKETS,
    types: Sequence[str] | None = FASTBALLS,
) -> DataFrame:
    """The comparison cohort: chosen buckets of the rounded mean speed, then
    the fastball filter."""
    return fastball_filter(bucket_filter(session_means, buckets), types)


def athlete_highlight(
    df: DataFrame,
    names: Sequence[str],
    types: Sequence[str] | None = FASTBALLS,
    col: str = "name",
) -> DataFrame:
    """Rows of the named athletes, matched exactly on the stored name.

    Obeys the fastball filter but not the bucket filter; namesakes all match.
    A short list is an ``IN`` predicate pushed into the scan; for long lists
    pass the names as a DataFrame to :func:`athlete_highlight_join`.
    """
    return fastball_filter(df.where(F.col(col).isin(list(names))), types)


def athlete_highlight_join(df: DataFrame, names: DataFrame, types: Sequence[str] | None = FASTBALLS, col: str = "name") -> DataFrame:
    """As :func:`athlete_highlight` with the names in a one-column DataFrame
    (left semi join, so a name listed twice does not duplicate rows)."""
    return fastball_filter(df.join(names.select(F.col(names.columns[0]).alias(col)), col, "left_semi"), types)


def range_box_filter(df: DataFrame, x: str, y: str, box: tuple[float, float, float, float] | None = None) -> DataFrame:
    """Rows inside the inclusive box ``(x_min, x_max, y_min, y_max)``; a null
    in either column fails.  No box leaves the rows unchanged."""
    if box is None:
        return df
    x0, x1, y0, y1 = box
    return df.where(F.col(x).between(x0, x1) & F.col(y).between(y0, y1))


def speed_threshold_filter(
    df: DataFrame,
    min_speed: float = 75.0,
    types: Sequence[str] | None = FASTBALLS,
    speed: str = "pitch_speed_mph",
) -> DataFrame:
    """Pitches at or above ``min_speed`` (no upper bound, null fails) of the
    given types: the input of the within-athlete analyses."""
    return fastball_filter(df.where(F.col(speed) >= F.lit(float(min_speed))), types)


def complete_pairs(df: DataFrame, x: str, y: str) -> DataFrame:
    """Rows where both ``x`` and ``y`` are present."""
    return df.dropna(subset=[x, y])
